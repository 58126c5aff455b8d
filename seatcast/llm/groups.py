"""Linking records: whole groups from sorted batches, and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.staging import staged


def changes(*keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys in sorted arrays, and the length at the end."""
    n = len(keys[0])
    new = np.ones(n + 1, bool)
    if n:
        new[1:-1] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new) if n else np.zeros(1, np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by ``keys``, dealt out so that no group of equal keys is cut."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = changes(*(batch.column(k).to_numpy(zero_copy_only=False) for k in keys))[-2]
        goes_on = waiting and all(
            waiting[-1].column(k)[-1] == batch.column(k)[0] for k in keys)
        if last or not goes_on:
            ready = [*waiting, batch.slice(0, last)] if last else waiting
            if ready:
                yield pa.Table.from_batches(ready)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For items 0..n-1 linked pairwise by (a, b), the smallest item each one reaches."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        high = np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (node, root).

    ``links`` has two columns of one orderable type.  Each round first ties every
    larger neighbour of a node to its smallest neighbour, then every smaller one,
    so long chains shorten by half or more.  A round is written to shared
    storage.  Only its row count and checksum reach the driver.  Roots themselves
    are not listed.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where(
        "node != root").distinct()
    before = None
    while True:
        both = stars.unionAll(stars.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        tied = (both.where("root > node").join(least, "node")
                .select(F.col("root").alias("node"), F.least("low", "node").alias("root")))
        tied = tied.distinct()
        least = tied.groupBy("node").agg(F.min("root").alias("low"))
        stars = staged(
            tied.join(least, "node").select(
                F.explode(F.array(F.struct("node", F.col("low").alias("root")),
                                  F.struct(F.col("root").alias("node"),
                                           F.col("low").alias("root")))).alias("link"))
            .select("link.*").where("node != root").distinct(), "components")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return stars
        before = now
