"""Exact top-k search by inner product over an impact-ordered index.

Vectors hold whole numbers, the impacts.  The index of a block of vectors keeps a posting
segment for each component and impact: the vectors with that impact there.  Segments are
processed score at a time, from the largest impact down, for all queries of a chunk at
once.  What a vector has not yet received can't exceed the length of its unprocessed part
times the length of the query (Cauchy-Schwarz).  So processing stops once few vectors can
still be among a query's best, and those are scored exactly.  Nothing is ever dropped
without that proof, and on data that allows none, all segments are processed.

Queries and vectors meet in cells of bounded size, a chunk of queries by a block of
vectors.  Each cell returns its best k for each query, and the best of those are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
CHUNK_ROWS = 1024
# Processing stops when at most this share of a block is left to score exactly.  That is
# looked up each time the impact has fallen by a quarter, for a few queries first.
RESCORE_SHARE = 0.05
NEXT_LOOK = 0.75
FEW_QUERIES = 16


def whole_numbers(column: pa.ChunkedArray, width: int, scale: float) -> np.ndarray:
    """The vectors as a matrix of impacts, floor(scale * component); short ones end in zeros."""
    column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


class ImpactIndex:
    """Posting segments of a block of vectors, by falling size of their impact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        row, component = np.nonzero(vectors)
        impact = vectors[row, component]
        order = np.lexsort((row, component, impact, -np.abs(impact)))
        self.rows, component, impact = row[order], component[order], impact[order]
        new = np.ones(len(order), bool)
        new[1:] = (component[1:] != component[:-1]) | (impact[1:] != impact[:-1])
        self.starts = np.append(np.flatnonzero(new), len(order))
        self.components, self.impacts = component[new], impact[new]

    def search(self, queries: np.ndarray, k: int, own: tuple[np.ndarray, np.ndarray]
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, exact score) of every vector that may be among a query's k best.

        ``own`` lists (row, query) pairs that don't count.
        """
        n, m = len(self.vectors), len(queries)
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
        rest = (self.vectors.astype(np.float64) ** 2).sum(1)
        largest = math.sqrt(rest.max(initial=0)) * lengths.max(initial=0)
        weights = np.ascontiguousarray(queries.T.astype(np.int32 if largest < 2**30 else np.int64))
        scores = np.zeros((n, m), weights.dtype)
        mine = np.zeros((n, m), bool)
        mine[own] = True
        few = slice(None, None, max(1, m // FEW_QUERIES))
        look = math.inf
        for i, (component, impact) in enumerate(zip(self.components, self.impacts, strict=True)):
            if abs(impact) < look:
                look = abs(impact) * NEXT_LOOK
                if i and n > k and all(self.possible(
                        scores[:, some], rest, lengths[some], mine[:, some], k).mean() <= RESCORE_SHARE
                        for some in (few, slice(None))):
                    break
            rows = self.rows[self.starts[i]:self.starts[i + 1]]
            scores[rows] += weights.dtype.type(impact) * weights[component]
            rest[rows] -= float(impact) ** 2
        row, query = np.nonzero(self.possible(scores, rest, lengths, mine, k))
        return query, row, self.exact(queries, row, query)

    def possible(self, scores: np.ndarray, rest: np.ndarray, lengths: np.ndarray, mine: np.ndarray,
                 k: int) -> np.ndarray:
        """Which vectors may still be among the k best of each query.

        ``rest`` is the squared length of each vector's unprocessed part.
        """
        n = len(scores)
        if n <= k:
            return ~mine
        size = np.sqrt(np.maximum(rest, 0)).astype(scores.dtype) + (rest > 0)
        slack = size[:, None] * (lengths.astype(scores.dtype) + 1)
        least = np.where(mine, np.iinfo(scores.dtype).min, scores - slack)
        sure = np.partition(least, n - k, axis=0)[n - k]
        return (scores + slack >= sure) & ~mine

    def exact(self, queries: np.ndarray, row: np.ndarray, query: np.ndarray) -> np.ndarray:
        out = np.zeros(len(row), np.int64)
        for a in range(0, len(row), CHUNK_ROWS * 64):
            some = slice(a, a + CHUNK_ROWS * 64)
            out[some] = np.einsum("ij,ij->i", self.vectors[row[some]], queries[query[some]])
        return out


def best_of(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(
        F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
            block_rows: int = BLOCK_ROWS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The k vectors with the highest inner product for each query, exactly.

    Takes ``vec_id`` (a whole number) and ``embedding``; other columns are ignored.
    ``is_query`` picks the queries by ``vec_id``; each is compared with every other row.
    Components become floor(scale * x).  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``, ties to the smaller ``vec_id``; fewer than k rows where there are fewer
    other vectors.

    Vectors that are NULL or hold a NULL or a number that isn't finite take no part, nor do
    rows without a ``vec_id``.  Of rows that repeat a ``vec_id``, the one with the largest
    vector counts, compared component by component.  Shorter vectors count as ending in
    zeros.  Scores must fit a long.
    """
    rows = (vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
            .groupBy("vec_id").agg(F.max("embedding").alias("embedding")))
    counts = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, chunks = (max(1, math.ceil(n / size)) for n, size in zip(counts, (block_rows, chunk_rows), strict=True))

    def dealt(some: DataFrame, own: int, name: str, others: int, other: str) -> DataFrame:
        """Each row in its own block or chunk, once for every chunk or block it has to meet.

        Both numbers are ints on both sides: equal keys of different types hash differently,
        and their groups would not meet.
        """
        return some.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int").alias(name),
                           F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def cell(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, asked = (t.column("vec_id").to_numpy() for t in (candidates, queries))
        if not len(ids) or not len(asked):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        width = max(np.diff(t.column("embedding").combine_chunks().offsets.to_numpy()).max()
                    for t in (candidates, queries))
        index = ImpactIndex(whole_numbers(candidates.column("embedding"), width, scale))
        _, row, query = np.intersect1d(ids, asked, return_indices=True)
        query, row, scores = index.search(
            whole_numbers(queries.column("embedding"), width, scale), k, (row, query))
        best = best_of(query, ids[row], scores, k)
        return pa.table({"query_id": asked[query[best]], "vec_id": ids[row[best]], "score": scores[best]})

    key = ("block", "chunk")
    found = (dealt(rows, blocks, "block", chunks, "chunk").groupBy(*key)
             .cogroup(dealt(rows.where(is_query), chunks, "chunk", blocks, "block").groupBy(*key))
             .applyInArrow(cell, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
