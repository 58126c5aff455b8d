"""Quality rules against a plain-Python count, and on texts made up to break them."""

from __future__ import annotations

import base64
import random
import re

from seatcast.llm import quality
from seatcast.llm.jobs import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            covered.update(range(i, i + 8))
    seen, dups = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dups += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dups,
            len(covered))


def test_counts_equal_a_plain_count(spark, docs):
    rng = random.Random(5)
    texts = [None, "", " \n\t", "a", "é ü 漢字 #|<\n", "x\n\nx\n y\nx\n y \n"]
    texts += ["".join(rng.choice("ab \n") for _ in range(n)) for n in range(0, 400, 23)] * 2
    out = {r.doc_id: r for r in quality.quality_report(docs(texts)).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        r = out[i]
        want = plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_noise_and_repetition_go_and_prose_stays(spark, docs, root):
    rng = random.Random(1)
    # Made up for the test: encoded random bytes, and one long line with few changes.
    noise = " ".join(base64.b85encode(rng.randbytes(60)).decode() for _ in range(100))
    dull = " ".join(f"row {i % 7} of {i % 11} is fine" for i in range(3000))
    bad = {r.doc_id for r in quality.quality_report(docs([noise, dull])).where("kept").collect()}
    assert bad == set()
    real = documents(spark, f"{root}/sf0.01")
    good = spark.read.parquet(f"{root}/sf0.01/labels.parquet").where("quality = 1")
    report = quality.quality_report(real).join(good, "doc_id").where("not base_failed")
    assert report.where("kept").count() == report.count() > 100


def test_dropping_keeps_rows_whole_and_bears_clashing_columns(spark, docs):
    prose = "\n".join(f"The {w} bus leaves the old depot near {w}ton at {i}." for i, w in enumerate(
        "red blue green amber violet white black silver".split()))
    table = docs([prose, "short", None, prose]).selectExpr("*", "1 as kept", "'x' as row")
    out = quality.drop_low_quality(table)
    assert out.columns == table.columns
    assert sorted(r.doc_id for r in out.collect()) == [0, 3]
    assert quality.drop_low_quality(table.limit(0)).count() == 0


def test_lines_with_equal_hashes_are_not_copies(docs):
    # This sequence and its complement have equal polynomial hashes modulo 2**64.
    turns = [bin(i).count("1") % 2 for i in range(2048)]
    one, other = ("".join("ab"[t ^ flip] for t in turns) for flip in (0, 1))
    table = docs([f"{one}\n{other}", f"{one}\n{other}\n{one}\n{other}\n{one}"])
    out = {r.doc_id: r.n_dup_lines for r in quality.quality_report(table).collect()}
    assert out == {0: 0, 1: 3}
