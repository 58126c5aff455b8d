"""PPM against a plain trie, and the word-count baseline against plain counts."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from seatcast.llm import ppm
from seatcast.llm.jobs import text_likelihood


def stream(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return b"\n" * 5 + b"".join(w + b" " for w in words) + b"\n"


class PlainPpm:
    def __init__(self, texts):
        self.after = defaultdict(Counter)
        for data in map(stream, texts):
            for i in range(5, len(data)):
                for depth in range(6):
                    self.after[data[i - depth:i]][data[i]] += 1

    def log(self, context, byte):
        total, ruled_out = 0.0, set()
        for depth in range(5, -1, -1):
            seen = self.after.get(context[5 - depth:])
            left = {b: n for b, n in (seen or {}).items() if b not in ruled_out}
            if left:
                if byte in left:
                    return total + log10((left[byte] - 0.5) / sum(left.values()))
                total += log10(0.5 * len(left) / sum(left.values()))
            ruled_out |= set(seen or ())
        return total - log10(256 - len(ruled_out))

    def score(self, text):
        data = stream(text)
        return sum(self.log(data[i - 5:i], data[i]) for i in range(5, len(data)))


@pytest.mark.parametrize("head", [1 << 20, 3])
def test_scores_equal_a_plain_trie(docs, monkeypatch, head):
    monkeypatch.setattr(ppm, "HEAD", {ppm.WINDOW: head, ppm.WORD: head})
    rng = random.Random(3)
    texts = [None, "", " \n", "É é漢 A\U0001F600", "the the THE", "x" * 5000]
    texts += [" ".join("".join(rng.choices("abé", k=rng.randrange(1, 5))) for _ in range(
        rng.randrange(40))) for _ in range(60)]
    learn = [i % 3 != 1 for i in range(len(texts))]
    plain = PlainPpm(t for t, x in zip(texts, learn, strict=True) if x)
    count = Counter()
    for t, x in zip(texts, learn, strict=True):
        count.update([*stream(t).split(), b""] if x else [])
    n, v = sum(count.values()), len(count)
    out = ppm.ppm_scores(docs(texts).selectExpr("*", "1 as row"), ppm.F.expr("doc_id % 3 != 1")).collect()
    assert len(out) == len(texts)
    for r in out:
        tokens = [*stream(texts[r.doc_id]).split(), b""]
        assert (r.n_tokens, r.train_tokens) == (len(tokens), n)
        assert r.n_known == sum(count[t] > 0 for t in tokens)
        assert r.base_score == pytest.approx(sum(
            log10((count[t] + 0.5) / (n + 0.5 * (v + 1))) for t in tokens))
        assert r.score == pytest.approx(plain.score(texts[r.doc_id]))


def test_probabilities_add_up_to_one():
    stream_ = ppm.Stream(["the cat sat on the mat", "that hat"])
    keys, learned = ppm.summed(stream_.windows, np.ones(len(stream_.windows), np.int64))
    short = ppm.short_levels(*ppm.summed(ppm.low_bytes(keys, 2), learned))
    for context in (b"\n\n\n\n\n", b"n the", b"zz th", b"zzzzz"):
        code = sum(b << 8 * (i + 1) for i, b in enumerate(reversed(context)))
        every = np.uint64(code) + np.arange(256, dtype=np.uint64)
        # All learned windows with the same last two bytes, and the 256 that are asked for.
        own = ppm.low_bytes(keys >> np.uint64(8), 2) == ppm.low_bytes(every[:1] >> np.uint64(8), 2)
        both = np.concatenate((keys[own], every))
        n = np.concatenate((learned[own], np.zeros(256, np.int64)))
        log = ppm.log_probabilities(both, n, short)[-256:]
        assert (10 ** log).sum() == pytest.approx(1)


def test_beats_word_counts_on_held_out_documents(spark, root):
    rows = text_likelihood(spark, f"{root}/sf0.1").where("held_out").collect()
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_nothing_to_learn_from(docs):
    table = docs([(1, "a b", "en", "s"), (1, "a b", "en", "s"), (None, None, None, None)])
    out = ppm.ppm_scores(table, ppm.F.lit(False)).collect()
    assert sorted(round(-r.score / log10(256)) for r in out) == [1, 5, 5]
    assert ppm.ppm_scores(table.limit(0), ppm.F.lit(True)).count() == 0


def test_counting_takes_little_memory():
    rng = np.random.default_rng(1)
    # Random letters, made up for the test: nearly all windows differ.
    texts = ["".join(map(chr, rng.choice([*range(97, 123), 32], 100_000))) for _ in range(80)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "learn": [True] * len(texts)})
    tracemalloc.start()
    rows = sum(b.num_rows for b in ppm._tally(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 5_000_000
    assert peak < 350 << 20
