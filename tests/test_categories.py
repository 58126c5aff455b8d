"""Category levels: a ride's own label stays out of what it learns from."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.ml import categories as CT
from seatcast.ml.pipeline import BoostParams, features_of, fit_model


@pytest.fixture(scope="module")
def rides(spark):
    rng = random.Random(3)
    rows = [(i, f"R{rng.randint(0, 3)}", rng.choice(["S1", "S2", None]), "X", "MON", "rain", float(rng.randint(0, 9)),
             rng.randint(1, 4)) for i in range(300)]
    return spark.createDataFrame(rows, "ride_id long, route_id string, board_stop_id string, alight_stop_id string, "
                                       "weekday string, weather string, label double, month int").persist()


def expected(rows, seen, name, smoothing, own_fold):
    """The level of each row from the rows of ``seen`` in other folds (or in all)."""
    out = {}
    for r in rows:
        others = [o for o in seen if not own_fold or o["fold"] != r["fold"]]
        mean = sum(o["label"] for o in others) / len(others)
        same = [o["label"] for o in others if o[name] == r[name]]
        out[r["ride_id"]] = (sum(same) + smoothing * mean) / (len(same) + smoothing)
    return out


@pytest.mark.parametrize("by_fold", [True, False])
def test_levels_equal_direct_means(rides, by_fold):
    sums = CT.category_sums(rides, "label", "month")
    levels = (CT.levels_of_other_folds if by_fold else CT.levels_of_all)(CT.added_up(sums.where("month < 4")), 7.0)
    rows = rides.withColumn("fold", CT.fold()).collect()
    seen = [r for r in rows if r["month"] < 4]
    asked = seen if by_fold else rows
    got = defaultdict(dict)
    for r in CT.with_levels(rides.where("month < 4") if by_fold else rides, levels).collect():
        for name in C.CATEGORICAL_FEATURES:
            got[name][r["ride_id"]] = r[f"{name}_level"]
    for name in C.CATEGORICAL_FEATURES:
        assert got[name] == pytest.approx(expected(asked, seen, name, 7.0, by_fold))


def test_unseen_categories_get_the_overall_mean(spark, rides):
    levels = CT.levels_of_all(CT.category_sums(rides, "label"), 7.0)
    new = rides.limit(1).withColumn("route_id", F.lit("new"))
    mean = rides.agg(F.avg("label")).first()[0]
    assert CT.with_levels(new, levels).first()["route_id_level"] == pytest.approx(mean)


def test_levels_take_one_pass_over_the_rides(spark, rides):
    read = spark.sparkContext.accumulator(0)

    def counted(label: float) -> float:
        read.add(1)
        return label
    labels = F.udf(counted, "double").asNondeterministic()
    sums = CT.category_sums(rides.withColumn("label", labels("label")), "label")
    out = CT.with_levels(rides, CT.levels_of_other_folds(sums, 7.0))
    assert out.count() == len(out.collect()) == 300
    assert read.value == 300


def test_scoring_looks_each_level_up_by_position(spark):
    """Levels of scored rides equal direct means, and finding one takes no test per category."""
    rows = [(i, f"R{i % 150}", None if i % 7 == 0 else f"S{i % 5}", "X", "MON", "rain", i % 24, False, 60.0, i % 3 % 2)
            for i in range(900)]
    train = spark.createDataFrame(rows, "ride_id long, route_id string, board_stop_id string, alight_stop_id string, "
                                        "weekday string, weather string, hour int, is_holiday boolean, "
                                        "headway_sec double, y int")
    model = fit_model(train, "A", BoostParams(rounds=1))
    new = train.limit(1).withColumn("route_id", F.lit("new")).withColumn("ride_id", F.lit(-1).cast("long"))
    scored = features_of(model, train.unionByName(new))
    assert scored._jdf.queryExecution().optimizedPlan().toString().count("WHEN") < 20
    got = {r["ride_id"]: r["features"] for r in scored.collect()}
    mean = sum(r[-1] for r in rows) / len(rows)
    for at in (0, 1):
        for r in rows:
            same = [o[-1] for o in rows if o[at + 1] == r[at + 1]]
            assert got[r[0]][at] == pytest.approx((sum(same) + 100 * mean) / (len(same) + 100))
    assert got[-1][0] == pytest.approx(mean)
