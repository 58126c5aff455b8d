"""Exact de-duplication against grouping in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from seatcast.llm import exact_dedup
from seatcast.llm.exact_dedup import Owner, PatriciaTrie, _merging


@pytest.mark.parametrize("budget", [1 << 30, 3000])
def test_trie_finds_every_text_also_when_it_spills(budget):
    rng = random.Random(3)
    texts = [b"", b"a" * 5000] + [bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(900)]
    trie, want = PatriciaTrie(_merging(False, True), budget), defaultdict(list)
    for i, text in enumerate(texts * 2):
        trie.insert(text, Owner(i, 1, [i]))
        want[text].append(i)
    got = {t: (o.ident, o.copies, sorted(o.carried)) for t, o in trie.owners()}
    assert got == {t: (min(i), len(i), i) for t, i in want.items()}


@pytest.mark.parametrize("largest", [True, False])
def test_groups_equal_plain_grouping(spark, docs, largest):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, "", "a", "a ", "é", "long " * 9000, "b" * i]), "en", "s")
            for i in range(200)]
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    out = exact_dedup.duplicate_groups(docs(rows, 7), largest, trie_bytes=2000).collect()
    assert len(out) == 200
    for r in out:
        text = rows[r.doc_id][1] or ""
        keep = (max if largest else min)(groups[text])
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[text]), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_and_missing_ids_keep_one(docs):
    table = docs([(7, "x", "en", "s"), (7, "x", "en", "s"), (None, "x", "en", "s"),
                  (None, "y", "en", None), (None, "y", "en", None), (None, None, None, None)])
    out = exact_dedup.duplicate_groups(table, True)
    assert sorted((r.keep_id or 0, r.group_size) for r in out.where("kept").collect()) == [
        (0, 1), (0, 2), (7, 3)]
    assert exact_dedup.duplicate_groups(table.limit(0)).count() == 0


def test_dropping_keeps_whole_rows(docs):
    rows = [(1, "x", "en", "a"), (2, "x", "de", "b"), (3, None, None, None), (5, "", "en", "c")]
    table = docs(rows).selectExpr("*", "doc_id * 2 as row", "array(source) as ident")
    out = exact_dedup.drop_exact_duplicates(table, keep_largest=True)
    assert out.columns == table.columns
    got = sorted((r.doc_id, r.text, r.lang, r.row, r.ident) for r in out.collect())
    assert got == [(2, "x", "de", 4, ["b"]), (5, "", "en", 10, ["c"])]


def test_trie_of_texts_with_one_first_byte_keeps_its_budget():
    rng = random.Random(6)
    texts = {b"x<html>" + rng.randbytes(100) for _ in range(2000)}
    budget = 20_000
    trie = PatriciaTrie(_merging(False, True), budget)
    for i, text in enumerate(texts):
        trie.insert(text, Owner(i, 1, [i]))
        assert trie.size <= budget
    assert {text for text, _ in trie.owners()} == texts
    # One text longer than the budget has nothing to divide.
    trie = PatriciaTrie(_merging(False, True), budget)
    for i in range(3):
        trie.insert(b"y" * 50_000, Owner(i, 1, [i]))
    assert [(o.ident, o.copies) for _, o in trie.owners()] == [(0, 3)]
