"""Splits, quantiles, metrics, encoding and compaction on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from seatcast.operators import encoding as E
from seatcast.operators import splits as SP
from seatcast.operators.quantiles import exact_quantiles
from seatcast.sources import compaction as CP


def test_quota_arithmetic_matches_largest_remainder(spark):
    counts = spark.createDataFrame([(0, 8_458_443), (1, 920_221)], "_cls int, n long")
    q = {r["_cls"]: r["quota"] for r in SP.class_quotas(counts, 0.2).collect()}
    assert q[0] + q[1] == -(-(8_458_443 + 920_221) * 2 // 10)
    assert (8_458_443 - q[0], 920_221 - q[1]) == (6_766_754, 736_177)


def test_quota_split_is_exact_and_partitioning_free(spark):
    rows = spark.range(0, 5003).select(F.col("id").alias("ride_id"),
                                       (F.col("id") % 7 == 0).cast("int").alias("y"))
    a = SP.quota_split(rows, 0.2, 42, cls="y")
    b = SP.quota_split(rows.repartition(13), 0.2, 42, cls="y")
    got_a = {r["ride_id"]: r["is_valid"] for r in a.collect()}
    got_b = {r["ride_id"]: r["is_valid"] for r in b.collect()}
    assert got_a == got_b and len(got_a) == 5003
    assert sum(got_a.values()) == 1001


def test_exact_quantiles_interpolate(spark):
    df = spark.range(10).select(F.col("id").cast("double").alias("v"))
    r = exact_quantiles(df, "v", [0.01, 0.99], ["lo", "hi"]).first()
    assert r["lo"] == pytest.approx(0.09) and r["hi"] == pytest.approx(8.91)


def test_exact_quantiles_match_numpy_with_ties(spark):
    rng = random.Random(3)
    vals = [float(rng.choice([1, 2, 2, 3, 10, 50])) + rng.random() * (rng.random() < 0.5)
            for _ in range(2000)] + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    qs = [0.0, 0.01, 0.37, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, "v", qs).first()
    clean = np.array([v for v in vals if v is not None and v == v])
    for i, q in enumerate(qs):
        assert got[f"q{i}"] == pytest.approx(float(np.quantile(clean, q)), rel=1e-12)


def test_exact_quantiles_empty_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).first()[0] is None


def test_dictionary_codes_and_unseen(spark):
    train = spark.createDataFrame([("b", "x"), ("a", "x"), ("a", None), (" a", "y")], "f string, g string")
    d = E.category_dictionary(train, ["f", "g"])
    codes = {(r["feature"], r["value"]): r["code"] for r in d.collect()}
    assert codes == {("f", " a"): 0, ("f", "a"): 1, ("f", "b"): 2, ("g", "x"): 0, ("g", "y"): 1}
    rows = spark.createDataFrame([("a", "y"), ("zz", None)], "f string, g string")
    enc = [tuple(r) for r in E.encode(rows, d, ["f", "g"]).orderBy("f").collect()]
    assert sorted(enc) == sorted([(1, 1), (3, 2)])


def test_first_unknown_names_first_failing_feature(spark):
    a = spark.createDataFrame([("f", "1"), ("g", "1"), ("g", "2")], "feature string, value string")
    b = spark.createDataFrame([("f", "1"), ("g", "1")], "feature string, value string")
    rows = spark.createDataFrame([(1, "1", "1"), (2, "1", "2"), (3, "9", "2")], "id int, f string, g string")
    got = {r["id"]: r["reason"] for r in E.first_unknown(rows, [a, b], ["f", "g"]).collect()}
    assert got == {1: None, 2: "g", 3: "f"}


def _roster_days(spark, days):
    # Made-up roster rows for the test, one ride per listed day.
    rows = [(i, dt.date(2024, 3, d), dt.datetime(2024, 3, d, 8)) for i, d in enumerate(days)]
    return spark.createDataFrame(rows, "ride_id long, service_date date, board_datetime timestamp_ntz")


def test_every_nth_day_goes_by_position(spark):
    df = _roster_days(spark, [1, 2, 4, 5, 6])
    kept = sorted(r["service_date"].day for r in CP.every_nth_day(df, 2).collect())
    assert kept == [1, 4, 6]
    assert CP.every_nth_day(df, None).count() == 5 and CP.every_nth_day(df, 1).count() == 5


def test_compaction_is_idempotent(spark, root, scratch):
    from seatcast.sources.tables import read_table

    roster = read_table(spark, f"{root}/sf0.001", "roster")
    out = f"{scratch}/compact"
    assert CP.compact(roster, out) == roster.count()
    assert CP.compact(roster, out) is None
    assert CP.read_compacted(spark, out).count() == roster.count()


def test_compaction_replaces_unfinished_output(spark, root, scratch):
    import os

    from seatcast.sources.tables import read_table

    roster = read_table(spark, f"{root}/sf0.001", "roster")
    out = f"{scratch}/compact"
    CP.compact(roster, out)
    os.remove(f"{out}/_SUCCESS")
    assert CP.compact(roster, out) == roster.count()
    assert CP.read_compacted(spark, out).count() == roster.count()


def test_exact_quantiles_with_an_extreme_outlier(spark):
    # Made-up values for the test: a dense cluster plus one far outlier.
    vals = [float(i % 997) + i / 1e5 for i in range(5000)] + [1e12]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    qs = [0.01, 0.5, 0.99, 1.0]
    got = exact_quantiles(df, "v", qs).first()
    for i, q in enumerate(qs):
        assert got[f"q{i}"] == pytest.approx(float(np.quantile(np.array(vals), q)), rel=1e-12)


def test_broadcast_only_within_the_byte_budget(spark):
    from seatcast.functions.broadcast import broadcast_row_bound, fits_broadcast

    df = spark.range(1000).select(F.col("id"), F.lit("x").alias("s"))
    bound = broadcast_row_bound(df, 16_000)
    assert bound < 1000 and not fits_broadcast(df, 16_000)
    assert fits_broadcast(df.limit(bound), 16_000)


def test_validated_taps_split_into_clean_and_quarantine(spark, root, scratch):
    from seatcast.plans import taps as J

    d = f"{root}/odd"
    out = f"{scratch}/validated"
    status = J.validate_card_taps(spark, d, out)
    counts = {r["status"]: r["count"] for r in status.groupBy("status").count().collect()}
    assert J.clean_taps(spark, out).count() == counts.get("ok", 0)
    assert J.quarantined_taps(spark, out).count() == sum(counts.values()) - counts.get("ok", 0)
    assert status.select("tap_id").distinct().count() == status.count()


def test_the_two_random_splits_are_independent(spark, root):
    from seatcast.plans import roster

    held = [split(spark, f"{root}/sf0.1").where("is_valid").select("ride_id").distinct()
            for split in (roster.random_standing_split, roster.stratified_split)]
    share = held[0].join(held[1], "ride_id").count() / held[0].count()
    assert 0.15 < share < 0.25
