"""Importance resampling against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from seatcast.llm import resampling

WORDS = "alpha beta Gamma delta7 épée 日本 ünder the of x42 and zeta".split()


def features(text, n):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, [" ".join(words[i:i + k]) for k in range(1, n + 1) for i in range(len(words) - k + 1)]


def plain(rows, target, n=1, buckets=10_000, percent=10, min_words=20):
    def counts(texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t, n)[1])
    s, t = counts(r[1] for r in rows), counts(target)
    big_s, big_t = sum(s.values()), sum(t.values())

    def gain(b):
        return math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets))))
    out, able = [], []
    for i, text in rows:
        words, found = features(text, n)
        weight = sum(gain(zlib.crc32(f.encode()) % buckets) for f in found) // max(1, len(found))
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([i, len(found), weight, score, None])
        if len(words) >= min_words:
            able.append(out[-1])
    able.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * percent // 100]):
        row[4] = rank + 1
    return sorted(map(tuple, out), key=repr)


def texts(n, seed):
    rng = random.Random(seed)
    odd = ["", None, "?! --", "w" * 5000, "A" * 33 + " " + "b" * 32, " ".join(["same"] * 40)]
    return [odd[i % 6] if i % 9 == 0 else rng.choice([" ", ", ", "\n"]).join(
        rng.choices(WORDS, k=rng.randint(1, 80))) for i in range(n)]


def resampled(docs, rows, target, **settings):
    table, wanted = docs([(i, t, "en", "s") for i, t in rows]), docs(target)
    out = resampling.resample(table, wanted, **settings)
    assert out.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    return sorted(map(tuple, out.collect()), key=repr)


@pytest.mark.parametrize(("n", "percent"), [(1, 10), (2, 35), (3, 100)])
def test_equals_plain_version(docs, n, percent):
    rows = [(i - 100, t) for i, t in enumerate(texts(500, 1))]
    target = ["alpha beta gamma " * 20, "épée", None]
    assert resampled(docs, rows, target, words=n, percent=percent) == plain(rows, target, n, percent=percent)


def test_ties_repeated_and_missing_identifiers(docs):
    text = "one text that all rows share " * 5
    rows = [(3, text)] * 40 + [(None, text)] * 5 + [(i, text) for i in range(4, 20)]
    got = resampled(docs, rows, ["other words"], percent=50)
    assert got == plain(rows, ["other words"], percent=50)
    assert sorted(r[4] for r in got if r[4]) == list(range(1, 31))


def test_empty_tables(docs):
    assert resampling.resample(docs([]), docs([])).count() == 0
    assert resampled(docs, [(1, "few words")], []) == plain([(1, "few words")], [])


def test_long_ranges_of_scores_are_narrowed(spark):
    rows = spark.range(0, 2000, numPartitions=4).selectExpr("(id * id - 900000) * 1000003 AS v", "id")
    values = sorted((r["v"] for r in rows.collect()), reverse=True)
    for wanted in (1, 2, 777, 2000):
        assert resampling.largest_reaching(rows, rows["v"], wanted) == (values[wanted - 1], wanted - 1)


def test_ranks_without_one_sorting_task(spark):
    rows = spark.range(0, 5000, numPartitions=7).selectExpr("id", "id % 50 AS v")
    ranked = resampling.numbered(rows, rows["v"].desc(), rows["id"].asc())
    got = [r["id"] for r in ranked.orderBy("rank").collect()]
    assert got == [r["id"] for r in rows.orderBy(rows["v"].desc(), "id").collect()]
    assert ranked.agg({"rank": "max"}).first()[0] == 5000
