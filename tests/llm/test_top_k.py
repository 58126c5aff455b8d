"""Exact top-k search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def by_scoring_all(rows, step, k, scale=256.0):
    whole = {i: np.floor(scale * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    out = []
    for q in sorted(i for i in whole if i % step == 0):
        scored = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scored[:k])]
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in rows], SCHEMA).repartition(3)


def found(spark, rows, step=5, k=5, **sizes):
    out = top_k.nearest(table(spark, rows), F.col("vec_id") % step == 0, k, **sizes)
    return sorted(map(tuple, out.collect()))


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 40, "chunk_rows": 7}])
def test_equals_scoring_every_pair(spark, sizes):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    vectors = centres[rng.integers(0, 6, 300)] + 0.3 * rng.normal(size=(300, 12))
    vectors[100:140] = vectors[100]  # copies tie
    vectors[200:210] = 0
    rows = [(i, (v / 4).astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    assert found(spark, rows, **sizes) == by_scoring_all(rows, 5, 5)


def test_cells_meet_in_any_number_of_partitions(spark):
    # Small tables usually end in one partition, where all groups meet anyway.
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(120, 6)).astype(np.float32))]
    spark.conf.set(name, "false")
    try:
        assert found(spark, rows, block_rows=40, chunk_rows=7) == by_scoring_all(rows, 5, 5)
        assert found(spark, rows) == by_scoring_all(rows, 5, 5)
    finally:
        spark.conf.set(name, before)


def test_unusable_vectors_repeats_and_small_tables(spark):
    good = [(0, [0.5, -0.25]), (1, [1.0, 0.0]), (2, [0.0, 1.0])]
    odd = [(3, None), (5, [math.nan, 1.0]), (10, [math.inf, 1.0]), (4, [None, 1.0]), (None, [1.0, 1.0])]
    repeats = [(1, [0.5, 9.0]), (1, [1.0, 0.0])]
    assert found(spark, good + odd + repeats) == by_scoring_all(good, 5, 5)
    assert found(spark, []) == []
    assert found(spark, [(0, [1.0])]) == []


def test_stops_early_only_with_proof():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.standard_t(2, size=(2000, 8)) * 100).astype(np.int64)
    queries = vectors[::50]
    own = (np.arange(0, 2000, 50), np.arange(40))
    index = top_k.ImpactIndex(vectors)
    unprocessed = []
    possible = index.possible
    index.possible = lambda scores, rest, *more: unprocessed.append(rest.sum()) or possible(scores, rest, *more)
    query, row, score = index.search(queries, 5, own)
    assert unprocessed[-1] > 0
    best = top_k.best_of(query, row, score, 5)
    every = queries @ vectors.T
    every[own[1], own[0]] = every.min() - 1
    for q in range(40):
        want = np.lexsort((np.arange(2000), -every[q]))[:5]
        assert row[best[query[best] == q]].tolist() == want.tolist()


def test_large_components_use_wide_sums(spark):
    rows = [(i, [1000.0 * i, -2000.0]) for i in range(12)]
    assert found(spark, rows) == by_scoring_all(rows, 5, 5)
