"""Model laws on the sf0.01 tables: fits beat constant scores, reload scores
identically, curves and early stopping behave, importances add up."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from seatcast.ml import training as TR
from seatcast.ml.pipeline import BoostParams, fit_model, trees_of, truncated
from seatcast.plans import modelling as JM
from seatcast.session import list_names, work_path
from seatcast.sources.tables import Tables, table_version


@pytest.fixture(scope="module")
def data(root):
    return f"{root}/sf0.01"


def test_classifier_beats_constant(spark, data):
    r = JM.fit_standing_classifier(spark, data).first()
    assert r["train_auc"] > 0.6 and r["rounds"] == JM.TRAIN_PARAMS.rounds


def test_regressor_beats_mean(spark, data):
    r = JM.fit_seconds_regressor(spark, data).first()
    _, _, train_b, _ = TR.temporal_frames(Tables(spark, data).roster)
    mean = train_b.agg(F.avg("standing_seconds")).first()[0]
    mad = train_b.agg(F.avg(F.abs(F.col("standing_seconds") - mean))).first()[0]
    assert r["train_mae"] < mad


def test_reload_scores_identically(spark, data):
    pair = JM.training_pair(spark, data)
    rows = TR.clean_rows(Tables(spark, data).roster).limit(500)
    before = TR.score_two_stage(pair.a, pair.b, rows).orderBy("ride_id").collect()
    again = TR.score_two_stage(PipelineModel.load(pair.path_a), PipelineModel.load(pair.path_b),
                               rows).orderBy("ride_id").collect()
    assert before == again


def test_learning_curve_laws(spark, data):
    curves = JM.learning_curves(spark, data).orderBy("model", "round").collect()
    for model in ("A", "B"):
        c = [r for r in curves if r["model"] == model]
        assert [r["round"] for r in c] == list(range(1, JM.TRAIN_PARAMS.rounds + 1))
        for prev, cur in zip(c, c[1:]):
            assert cur["train_loss"] <= prev["train_loss"] * (1 + 1e-9)
    assert [r for r in curves if r["model"] == "A"][0]["train_loss"] < 0.7


def test_early_stopping_laws(spark, data):
    rows = JM.early_stopping_round(spark, data, max_rounds=60).collect()
    assert {r["model"] for r in rows} == {"A", "B"}
    for r in rows:
        assert r["best_round"] <= r["stopped_round"] <= min(60, r["best_round"] + 30)


def test_early_stop_rule_on_a_made_up_curve(spark):
    # Made-up loss curve for the test: best at round 3, then 30 rounds without improvement.
    losses = [5.0, 4.0, 3.0] + [3.5] * 40
    df = spark.createDataFrame([("A", i + 1, 0.0, v) for i, v in enumerate(losses)],
                               "model string, round int, train_loss double, valid_loss double")
    r = TR.early_stop(df, 30).first()
    assert (r["best_round"], r["stopped_round"], r["best_valid_loss"]) == (3, 33, 3.0)


def test_cut_model_scores_like_a_refit(spark, data, scratch):
    params = BoostParams(**{**JM.TRAIN_PARAMS.as_dict(), "rounds": 6})
    shorter = BoostParams(**{**params.as_dict(), "rounds": 3})
    train_a, _, train_b, _ = TR.temporal_frames(Tables(spark, data).roster)
    for kind, train, score in (("A", train_a, TR.score_proba), ("B", train_b, TR.score_seconds)):
        cut = truncated(fit_model(train, kind, params), 3)
        cut.write().save(f"{scratch}/{kind}")
        assert trees_of(cut).getNumTrees == 3
        refit = score(fit_model(train, kind, shorter), train).orderBy("ride_id").collect()
        assert score(cut, train).orderBy("ride_id").collect() == refit
        assert score(PipelineModel.load(f"{scratch}/{kind}"), train).orderBy("ride_id").collect() == refit


def test_importances_add_up(spark, data):
    splits = JM.split_importance(spark, data).collect()
    gains = JM.gain_importance(spark, data).collect()
    pair = JM.training_pair(spark, data)
    for model, m in (("A", pair.a), ("B", pair.b)):
        inner = sum(t.numNodes // 2 for t in m.stages[-1].trees)
        assert sum(r["splits"] for r in splits if r["model"] == model) == inner
        shares = [r["share"] for r in gains if r["model"] == model]
        assert len(shares) == 8 and sum(shares) == pytest.approx(1.0)
        assert all(r["gain"] >= 0 for r in gains if r["model"] == model)


def test_changed_roster_files_are_noticed(spark, data, scratch):
    roster = Tables(spark, data).roster
    roster.limit(10).write.parquet(f"{scratch}/roster.parquet")
    before = table_version(spark, scratch, "roster")
    assert before == table_version(spark, scratch, "roster")
    roster.limit(5).write.mode("append").parquet(f"{scratch}/roster.parquet")
    assert before != table_version(spark, scratch, "roster")


def test_two_stage_zero_below_threshold(spark, data):
    rows = JM.two_stage_scores(spark, data)
    assert rows.where((F.col("proba") < 0.5) & (F.col("seconds") != 0)).count() == 0


def test_equal_features_equal_scores(spark, data):
    scored = JM.score_standing_probability(spark, data)
    roster = TR.clean_rows(Tables(spark, data).roster)
    joined = roster.join(scored, "ride_id")
    spread = (joined.groupBy("route_id", "board_stop_id", "alight_stop_id", "weekday", "weather",
                             "hour", "is_holiday", "headway_sec")
              .agg(F.countDistinct("proba").alias("n")))
    assert spread.where(F.col("n") > 1).count() == 0


def test_sweep_ranks_by_auc(spark, data):
    rows = JM.parameter_sweep(spark, data, grid=((10, 2), (20, 3))).collect()
    assert len(rows) == 2
    best = max(rows, key=lambda r: r["auc"])
    assert best["auc_rank"] == 1


def test_sweep_prepares_its_training_rides_once(spark, data, scratch):
    def tables():
        return len(list_names(spark, work_path(spark, "learning_rows"), "*"))
    # A folder of its own, for which no models are stored yet.
    Tables(spark, data).roster.write.parquet(f"{scratch}/roster.parquet")
    JM.training_pair(spark, scratch, JM._params(1, 1, 0.1))
    before = tables()
    JM.parameter_sweep(spark, scratch, grid=((2, 1), (3, 1)), runs=f"{scratch}/runs")
    assert tables() == before + 2  # one for each model


def test_validation_scores_each_ride_once(spark, data):
    pair = JM.training_pair(spark, data, JM._params(1, 1, 0.1))
    _, valid_a, _, valid_b = TR.temporal_frames(Tables(spark, data).roster)
    read = spark.sparkContext.accumulator(0)

    def counted(hour: int) -> int:
        read.add(1)
        return hour
    hours = F.udf(counted, "tinyint").asNondeterministic()
    rows = [valid.withColumn("hour", hours("hour")) for valid in (valid_a, valid_b)]
    sizes = (valid_a.count(), valid_b.count())
    got = JM.validation_metrics(pair.a, pair.b, *rows).first()
    assert (got["valid_rows_a"], got["valid_rows_b"]) == sizes
    assert read.value == sum(sizes)
