"""Byte-level BPE against tiktoken, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from seatcast.llm import byte_bpe
from seatcast.llm.jobs import documents

NAMES = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]


@pytest.fixture(scope="module", params=NAMES)
def ranks(request):
    return byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def peer(ranks):
    return tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_tiktoken_on_odd_text(ranks):
    rng = random.Random(6)
    texts = ["", " ", "\x1c\x1f \x00", "▁ <unk> <|endoftext|>", "\U0001F600é漢字 \t\n  x", "a" * 3000,
             "I'll 12345  don't　​", "\n\n \r\n"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xD800), 32]))
                      for _ in range(60)) for _ in range(800)]
    texts += [t.decode() for t in ranks if t.isascii()]
    bpe = byte_bpe.ByteBpe(ranks)
    got = bpe.encode_all(texts)
    assert got.to_pylist() == peer(ranks).encode_ordinary_batch(texts, num_threads=1)
    assert [data.decode() for data in bpe.decode_all(got).to_pylist()] == texts


def test_documents_round_trip(spark, root, ranks):
    real = documents(spark, f"{root}/sf0.001")
    odd = real.limit(2).selectExpr("doc_id", "cast(null as string) text", "lang", "source", "n_chars")
    both = real.unionByName(odd).selectExpr("*", "1 as decoded", "'x' as token_ids")
    out = byte_bpe.decode_documents(byte_bpe.encode_documents(both, ranks), ranks).collect()
    assert len(out) == real.count() + 2
    tokens = peer(ranks)
    for r in out:
        assert bytes(r.decoded).decode() == (r.text or "")
        assert r.token_ids == tokens.encode_ordinary(r.text or "")
    assert byte_bpe.encode_documents(real.limit(0), ranks).count() == 0


def test_long_words_are_not_remembered(ranks):
    bpe = byte_bpe.ByteBpe(ranks)
    long = "".join(random.Random(5).choices("abcdefgh", k=5000))
    first = bpe.encode_all([f"some {long} words"]).to_pylist()
    assert set(bpe._cut) == {"some", " words"}
    assert bpe.encode_all([f"some {long} words"]).to_pylist() == first
