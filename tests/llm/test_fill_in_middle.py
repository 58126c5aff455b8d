"""Fill-in-the-middle outputs against plain string slicing, and exact round trips."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from seatcast.llm import fill_in_middle as fim

TEXTS = ["", None, "a", "ab", "Plain words.\nAnd a second line.", "héllo wörld ñ", "日本語のテキスト",
         "😀😀 mixed é 日", "holds <P> itself", "<M>", "< P> <S <<M >", "<", "<P", "S>", "x" * 3000, " \n\t "]


def by_slicing(doc_id, text, seed=1, rate=90, spm_rate=20):
    """The same rearrangement with string slices."""
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < spm_rate:
        return len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_slicing_and_restore_exactly(docs):
    rows = [(i, TEXTS[i % len(TEXTS)], "en", "s") for i in range(400)]
    rows += [(7, "repeated id, other text", "en", "s"), (None, "no id at all", "en", "s")]
    out = fim.fill_in_middle(docs(rows))
    assert out.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    got = sorted(map(tuple, out.collect()), key=repr)
    assert got == sorted([(r[0], *by_slicing(r[0], r[1])) for r in rows], key=repr)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}
    back = fim.restored(out.select("doc_id", "form", "output"))
    assert sorted(map(tuple, back.select("doc_id", "text").collect()), key=repr) == sorted(
        [(r[0], r[1] or "") for r in rows], key=repr)


def test_extra_columns_and_empty_tables(spark, docs):
    table = docs([(1, "some text", "en", "s")]).selectExpr("*", "'x' AS output", "1 AS n", "'y' AS form")
    assert fim.fill_in_middle(table).count() == 1
    assert fim.restored(fim.fill_in_middle(table.limit(0))).count() == 0


@pytest.mark.parametrize("window", [1, 7, 64])
def test_long_texts_move_in_windows(monkeypatch, window):
    monkeypatch.setattr(fim, "WINDOW", window)
    texts = [b"abcdefghij" * 5, b"", b"xyz", b"0123456789"]
    sizes = np.array([[10, 25, 15], [0, 0, 0], [3, 0, 0], [0, 0, 10]])
    layout = fim.Layout(sizes, np.array(["psm", "plain", "plain", "spm"]))
    data = np.frombuffer(b"".join(texts), np.uint8)
    out = layout.scatter(data)
    assert out.tobytes() == (b"<P>" + texts[0][:10] + b"<S>" + texts[0][35:] + b"<M>" + texts[0][10:35]
                             + b"xyz" + b"<S>0123456789<P><M>")
    assert layout.gather(out).tobytes() == data.tobytes()
