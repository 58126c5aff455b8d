"""The corpus pipeline from end to end, on real and on odd tables."""

from __future__ import annotations

import corpus_pipeline as pipeline
from seatcast.llm import byte_bpe, jobs


def test_stages_keep_columns_and_clean_documents(spark, root):
    docs = jobs.documents(spark, f"{root}/sf0.001")
    columns = docs.columns
    sizes = [docs.count()]
    for _, stage in pipeline.STAGES[:-1]:
        docs = pipeline.staged(stage(spark, docs, root), "case")
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] >= sizes[2] >= sizes[3] > sizes[0] // 2
    assert sizes[4] > 0


def test_result_decodes_to_the_texts(spark, root):
    out = pipeline.run(spark, f"{root}/sf0.001")
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "position", "token_ids"]
    assert sorted(r.position for r in out.select("position").collect()) == list(range(out.count()))
    for r in byte_bpe.decode_documents(out, jobs.vocabulary()).limit(50).collect():
        assert bytes(r.decoded).decode() == r.text


def test_stages_bear_empty_and_odd_tables(spark, docs):
    odd = docs([(None, None, None, None), (1, "", "en", ""), (2, "a b " * 30, None, "s"),
                (2, "a b " * 30, None, "s")]).selectExpr("*", "1 as size", "2 as kept", "3 as bits")
    for _, stage in pipeline.STAGES:
        assert stage(spark, odd, "").columns[:8] == odd.columns
        assert stage(spark, odd, "").count() <= 6
        assert stage(spark, odd.limit(0), "").count() == 0
