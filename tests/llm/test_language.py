"""Language identification: held-out accuracy, spans of mixed text, and the best path."""

from __future__ import annotations

from itertools import product

import numpy as np

from seatcast.llm import language
from seatcast.llm.jobs import document_language, documents


def test_best_path_equals_trying_all_paths():
    rng = np.random.default_rng(0)
    for _ in range(150):
        scores = rng.normal(0, 4, (6, 3))

        def value(path, scores=scores):
            return scores[range(6), path].sum() - 5.0 * np.count_nonzero(np.diff(path))
        best = max(value(list(p)) for p in product(range(3), repeat=6))
        assert abs(value(language.best_path(scores, 5.0)) - best) < 1e-9


def test_best_path_may_avoid_the_label_with_the_greatest_total():
    scores = np.array([[14.0, -20.0, 0.0], [-20.0, 14.0, 0.0]])
    assert language.best_path(scores, 15.0).tolist() == [0, 1]


def test_held_out_accuracy(spark, root):
    out = document_language(spark, f"{root}/sf0.01")
    truth = documents(spark, f"{root}/sf0.01").select("doc_id", "lang")
    rows = out.where("held_out and lang_pred != 'und'").join(truth, "doc_id").collect()
    assert len(rows) > 250
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_text_gets_spans_and_odd_text_is_unknown(spark, docs):
    english = "the old bus was late again and nobody knew when it would come "
    greek = "το παλιό λεωφορείο άργησε πάλι και κανείς δεν ήξερε πότε θα έρθει "
    dutch = "de oude bus was weer te laat en niemand wist wanneer hij zou komen "
    rows = [(i, t * 3, lang, "s") for i in range(9) for t, lang in (
        (english, "en"), (greek, "el"), (dutch, "nl"))]
    model = language.train(docs(rows))
    texts = [english * 2 + greek + english, dutch * 3 + english * 2, None, "", "12 !? ", "日本語",
             "x" * 200_000]
    out = {r.doc_id: r for r in language.identify(docs(texts), model).collect()}
    assert [s.lang for s in out[0].spans] == ["en", "el", "en"]
    cut = out[0].spans[1]
    assert texts[0][cut.start:cut.end] == greek.strip()
    assert [s.lang for s in out[1].spans] == ["nl", "en"]
    assert (out[0].lang_pred, out[1].lang_pred) == ("en", "nl")
    assert [out[i].lang_pred for i in (2, 3, 4)] == ["und"] * 3
    assert out[5].lang_pred in model.names and out[6].lang_pred in model.names


def test_nothing_to_learn_from(docs):
    table = docs([(1, "a b", None, "s"), (2, None, "en", "s")])
    assert language.train(table) is None
    assert {r.lang_pred for r in language.identify(table, None).collect()} == {"und"}
    assert language.identify(table.limit(0), None).count() == 0
