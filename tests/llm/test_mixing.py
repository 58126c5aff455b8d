"""Mixing against a plain re-sharing loop, and the order of the curriculum."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from seatcast.llm import mixing
from seatcast.llm.staging import staged

WEIGHTS, LEANS = (5, 2, 1), (-0.16, 0.0, 0.8)


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, free, rest = {}, set(sizes), float(sum(sizes.values()))
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 3.0 * sizes[s]
            rest -= target[s]
        free -= over
    return target


def schedules(table):
    return mixing.rotating_schedules(table.select("source").distinct(), WEIGHTS, LEANS)


def test_plan_meets_the_targets(docs):
    rng = random.Random(8)
    names = ["b", "a", "", None, "é", "z", "\U0001F600", "�"]
    rows = [(i, rng.choice([None, "", "w " * rng.randrange(60)]), "en",
             rng.choices(names, [50, 9, 3, 2, 1, 1, 1, 1])[0]) for i in range(1500)]
    size = {i: len(re.findall(mixing.WORD, t or "")) for i, t, *_ in rows}
    sizes, taken = Counter(), defaultdict(int)
    for i, *_, s in rows:
        sizes[s] += size[i]
    table = docs(rows).withColumn("size", mixing.word_count(mixing.F.col("text")))
    plan = mixing.training_plan(table.select("doc_id", "source", "size"), schedules(table))
    out = plan.collect()
    assert len(out) == len(rows)
    want = plain_targets(dict(sizes))
    for r in out:
        assert r.size == size[r.doc_id]
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.taken == len(r.positions) * r.size <= 3 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
    for s, n in taken.items():
        assert abs(n - want[s]) <= 30
    again = mixing.training_plan(table.repartition(5).select("doc_id", "source", "size"), schedules(table))
    assert sorted(again.collect(), key=lambda r: r.doc_id) == sorted(out, key=lambda r: r.doc_id)


def test_sources_come_when_their_schedule_says(spark, docs):
    rows = [(i, "w " * 10, "en", "abc"[i % 3]) for i in range(3000)]
    out = [r.source for r in mixing.mixed_documents(docs(rows), schedules(docs(rows))).collect()]
    count = Counter(out)
    assert [round(8 * count[s] / 3000) for s in "abc"] == [5, 2, 1]
    half = Counter(out[:len(out) // 2])
    # A linear weight with lean c puts (2 - c) / 4 of a source's words into the first half;
    # these leans cancel out, so half the documents are due at half the time.
    for s, lean in zip("abc", LEANS, strict=True):
        assert half[s] / count[s] == pytest.approx((2 - lean) / 4, abs=0.03)


def test_odd_tables(docs):
    one = docs([(1, "a b", "en", None), (1, "a b", "en", None), (None, None, None, None)]).selectExpr(
        "*", "1 as size", "2 as position", "3 as bucket")
    out = mixing.mixed_documents(one, schedules(one))
    assert out.columns == one.columns
    assert sorted((r.doc_id or 0) for r in out.collect()) in ([0, 1, 1], [1, 1])
    assert mixing.mixed_documents(one.limit(0), schedules(one)).count() == 0


def test_position_survives_files(spark, docs):
    table = docs([(i, "w " * (i % 9), "en", "abc"[i % 3]) for i in range(3000)]).selectExpr("*", "7 as position")
    mixed = mixing.mixed_documents(table, schedules(table))
    setting = "spark.sql.files.maxRecordsPerFile"
    spark.conf.set(setting, "400")
    try:
        files = staged(mixed, "mixed")
        want = [r.doc_id for r in mixed.collect()]
    finally:
        spark.conf.unset(setting)
    assert len(files.inputFiles()) > 5
    out = mixing.with_position(files)
    assert sorted(out.columns) == sorted(table.columns)
    rows = sorted(out.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(len(want)))
    assert [r.doc_id for r in rows] == want
    assert mixing.with_position(staged(mixed.limit(0), "mixed")).count() == 0
