"""Removal of repeated strings against a search for every string."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from seatcast.llm import repeats
from seatcast.llm.jobs import documents


def plain(texts, length):
    """What stays of each text, and the removed runs."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = [i for i in range(len(d) + 1)
                 if (gone[i] if i < len(d) else 0) != (gone[i - 1] if i else 0)]
        out.append((bytes(b for b, g in zip(d, gone, strict=True) if not g),
                    list(zip(spans[::2], spans[1::2], strict=True))))
    return out


@pytest.mark.parametrize("length", [64, 71, 200])
def test_equals_a_search_for_every_string(docs, length):
    rng = random.Random(length)

    def noise(n, letters="abcdé \n\0"):
        return "".join(rng.choice(letters) for _ in range(n))
    passages = [noise(rng.randrange(length - 10, 2 * length)) for _ in range(6)]
    texts = [None, "", "a" * (length - 1), "ab" * length, "a" * 700, noise(length)]
    for _ in range(70):
        parts = [noise(rng.randrange(120))]
        for _ in range(rng.randrange(4)):
            passage = rng.choice(passages)
            a, b = rng.randrange(12), rng.randrange(12)
            parts += [passage[a:len(passage) - b], noise(rng.randrange(90))]
        texts.append("".join(parts))
    texts += [texts[9], passages[0][:length], "xy" * 400 + noise(50)]
    out = repeats.drop_repeated_strings(
        docs(texts, 5).selectExpr("*", "1 as row", "2 as at"), length).collect()
    want = plain(texts, length)
    assert len(out) == len(texts)
    assert sum(bool(spans) for _, spans in want) > 30
    for r in out:
        kept, spans = want[r.doc_id]
        assert [(s.start, s.end) for s in r.removed] == spans
        assert bytes(r.kept) == kept
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())


def test_documents(spark, root):
    table = documents(spark, f"{root}/sf0.001")
    texts = {r.doc_id: r.text for r in table.collect()}
    want = dict(zip(texts, plain(texts.values(), 200), strict=True))
    for r in repeats.drop_repeated_strings(table).collect():
        assert bytes(r.kept) == want[r.doc_id][0]


def test_repeated_rows_and_empty_tables(docs):
    text = "".join(map(chr, range(200, 400)))
    table = docs([(1, text, "en", "s"), (1, text, "en", "s"), (None, "b" * 150, None, None)])
    assert sorted((r.doc_id or 0, len(r.kept)) for r in repeats.drop_repeated_strings(
        table).collect()) == [(0, 150), (1, 0), (1, 0)]
    assert repeats.drop_repeated_strings(table.limit(0)).count() == 0


def test_intervals_hold_all_occurrences():
    # What sorted neighbours share among: ab abc abcd abd b bab bac
    assert sorted(repeats.prefix_intervals([2, 3, 2, 0, 1, 2])) == [
        (1, 4, 6), (2, 0, 3), (2, 5, 6), (3, 1, 2)]
