"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from seatcast.llm import simhash
from seatcast.llm.groups import connected_components


def plain_print(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42)
              for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance=3):
    label = dict.fromkeys(prints)
    for start in sorted(prints):
        if label[start] is None:
            label[start], queue = start, [start]
            while queue:
                x = queue.pop()
                for y in prints:
                    if label[y] is None and (prints[x] ^ prints[y]).bit_count() <= distance:
                        label[y] = start
                        queue.append(y)
    return label


def test_components_equal_a_comparison_of_all_pairs(spark, docs):
    rng = random.Random(9)
    base = [[rng.choice("ant bee cat dog elk fox gnu hen".split()) + str(rng.randrange(99))
             for _ in range(150)] for _ in range(6)]
    texts = [None, "", "one", "One", "É x", "é x", "a b", "a b c"]
    for words in base:
        for _ in range(14):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(150)] = "new"
            texts.append(" ".join(copy))
    texts.append("word " * 40000)
    prints = {i: plain_print(t) for i, t in enumerate(texts)}
    want = plain_components(prints)
    out = simhash.simhash_components(docs(texts)).collect()
    assert len(out) == len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {
        i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(texts) - 20
    kept = simhash.drop_near_duplicates(docs(texts)).collect()
    assert {r.doc_id for r in kept} == set(want.values())


@pytest.mark.parametrize("distance", range(8))
def test_ring_masks_miss_no_pair(distance):
    rng = np.random.default_rng(2)
    masks = simhash.ring_masks(distance)
    for _ in range(3000):
        flips = rng.choice(64, distance, replace=False)
        differ = sum(1 << int(b) for b in flips)
        starts = [s for s, m in masks if not differ & m]
        fine = simhash.within_budget(np.full(len(starts), differ, np.uint64), np.array(starts), distance)
        assert fine.any()


def test_large_buckets_find_the_same_links(monkeypatch, spark):
    rng = random.Random(1)
    bits = {0}
    while len(bits) < 300:
        bits.add(rng.choice(sorted(bits)) ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20)))
    one = np.array(sorted(bits), np.uint64)
    mask = next(m for _, m in simhash.ring_masks(3) if not m & ((1 << 20) - 1))
    a, b = simhash._lookups(one, mask, 3)
    got = {(min(x, y), max(x, y)) for x, y in zip(a.tolist(), b.tolist(), strict=True)}
    assert got == {(i, j) for i in range(300) for j in range(i + 1, 300)
                   if int(one[i] ^ one[j]).bit_count() <= 3}


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 400)], "a long, b long")
    out = {r.node: r.root for r in connected_components(links).collect()}
    assert out == {i: 0 for i in range(1, 101)} | {500: 400}


def test_empty_and_repeated_rows(docs):
    assert simhash.simhash_components(docs([(1, "a", "", "")]).limit(0)).count() == 0
    table = docs([(3, "a b", "en", "s"), (3, "a b", "en", "s"), (None, "a b", None, None)])
    assert [r.component_id for r in simhash.simhash_components(table).collect()] == [3, 3, 3]
