"""Sentence spans against a plain search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from seatcast.llm import sentence_dedup


def plain(rows, span=3, least=4):
    """Sentences that stay in each document."""
    split = {i: [s for line in (t or "").split("\n") for s in re.findall(
        r"\S.*?[.!?]+(?=\s|$)|\S.*?$", line)] for i, t in rows}
    for i, sentences in split.items():
        words = [s.split() for s in sentences]
        split[i] = [" ".join(w[k:k + 16]) for w in words for k in range(0, len(w), 16)]
    seen, gone = set(), set()
    for i in sorted(split):
        sizes, n = [len(s.split()) for s in split[i]], len(split[i])
        ahead = {(k, next((e for e in range(k + span, n + 1) if sum(sizes[k:e]) >= least), None))
                 for k in range(n)}
        back = {(next((k for k in range(e - span, -1, -1) if sum(sizes[k:e]) >= least), None), e)
                for e in range(1, n + 1)}
        for k, e in sorted(r for r in ahead | back if None not in r):
            run = tuple(" ".join(split[i][k:e]).split())
            if run in seen:
                gone |= {(i, j) for j in range(k, e)}
            seen.add(run)
    return {i: [s for k, s in enumerate(split[i]) if (i, k) not in gone] for i in split}


def test_equals_a_plain_search(docs):
    rng = random.Random(2)
    pool = [" ".join(rng.choice("é ab cd ef. gh".split()) for _ in range(rng.randrange(1, 5))) + end
            for end in (".", "!", "?!", "") for _ in range(4)]
    rows = [(i, "".join(rng.choice(pool) + rng.choice([" ", "\n", "\n\n "]) for _ in range(
        rng.randrange(25)))) for i in range(60)] + [(60, None), (61, ""), (62, "One. " * 5000)]
    out = sentence_dedup.drop_repeated_sentences(
        docs([(*r, "en", "s") for r in rows]).selectExpr("*", "1 as at", "2 as places"), 3, 4).collect()
    want = plain(rows)
    assert len(out) == len(rows) and sum(r.n_removed for r in out) > 100
    for r in out:
        text = rows[r.doc_id][1]
        assert (r.text or "").split() == " ".join(want[r.doc_id]).split()
        assert r.n_sentences - r.n_removed == len(want[r.doc_id])
        if text is not None:
            data = text.encode()
            for cut in reversed(r.removed):
                data = data[:cut.start] + data[cut.end:]
            assert data.decode() == r.text


def test_repeated_rows_and_missing_ids(docs):
    text = "The first bus is late. The second bus is full. The third bus is gone."
    table = docs([(1, text, "en", "s"), (1, text, "en", "s"), (None, text, None, None)])
    out = sentence_dedup.drop_repeated_sentences(table).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in out) == [(0, 0), (1, 3), (1, 3)]
    assert sentence_dedup.drop_repeated_sentences(table.limit(0)).count() == 0


def test_long_passages_of_short_lines_go(docs):
    menu = "\n".join(f"dish {i}" for i in range(20))
    out = {r.doc_id: r for r in sentence_dedup.drop_repeated_sentences(
        docs([menu, f"Our menu today\n{menu}\nEnjoy it", "dish 1\ndish 2\ndish 3"])).collect()}
    assert [out[i].n_removed for i in range(3)] == [0, 20, 0]
    assert out[1].text == "Our menu today\nEnjoy it"


def test_passages_without_stops_go_whatever_precedes_them(docs):
    rng = random.Random(5)
    passage = " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))
    chinese = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(60))
    lead = [" ".join(f"l{n}x{i}" for i in range(n)) for n in range(1, 17)]
    out = {r.doc_id: r for r in sentence_dedup.drop_repeated_sentences(docs(
        [f"{x} {passage} end{i}" for i, x in enumerate(lead)] + [
            f"一二三。{chinese}", f"四五{chinese}六"])).collect()}
    for i in range(1, 16):
        assert len(set(passage.split()) & set(out[i].text.split())) < 20
    assert len(set(chinese) & set(out[17].text)) < 20


def test_texts_that_share_an_identifier_are_kept_apart(docs):
    text = "The first bus is late. The second bus is full. The third bus is gone."
    other = "A tram has no wheels. A train has no driver. A ferry has no captain."
    table = docs([(1, text, "en", "s"), (2, text, "en", "s"), (2, other, "en", "s")])
    out = sentence_dedup.drop_repeated_sentences(table).collect()
    assert sorted((r.doc_id, r.n_removed) for r in out) == [(1, 0), (2, 0), (2, 3)]


def test_long_sentences_are_cut_by_their_words_alone():
    rng = random.Random(8)
    size = sentence_dedup.CUT_WORDS
    shared = 0
    for _ in range(300):
        passage = [f"w{rng.randrange(10**6)}" for _ in range(50)]
        spans = []
        for lead in (rng.randrange(1, 30), rng.randrange(1, 30)):
            words = [f"x{rng.randrange(10**6)}" for _ in range(lead)] + passage + [f"y{rng.randrange(10**6)}"] * 3
            text = " ".join(words).encode()
            sentences = sentence_dedup.Sentences(pa.array([text.decode()]))
            hashes = [int(sentence_dedup.RollingHash.of_bytes(np.frombuffer(w.encode(), np.uint8)).slices(
                np.array([0]), np.array([len(w)]))[0]) for w in words]
            # A cut after the smallest hash of every window, and at the end.
            cuts = {i + j for i in range(len(words) - size + 1) for j in range(size)
                    if hashes[i + j] == min(hashes[i:i + size])} | {len(words) - 1}
            assert sentences.word_ends.tolist() == sorted(c + 1 for c in cuts)
            spans.append(set(sentences.spans(sentence_dedup.SPAN, sentence_dedup.MIN_WORDS)[2].tolist()))
        shared += bool(spans[0] & spans[1])
    assert shared == 300
