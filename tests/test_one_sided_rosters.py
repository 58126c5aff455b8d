"""Jobs that compare old rides with new ones, on rosters that lack one kind or a whole feature."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.plans import monitoring, roster
from seatcast.plans.sql import reference_sql
from seatcast.sources.tables import read_table
from tests.oracle import assert_same_rows, duckdb_frame

OLD = "board_datetime < TIMESTAMP_NTZ '2024-12-01'"
CASES = {
    "new rides only": lambda rows: rows.where(f"NOT {OLD}"),
    "old rides only": lambda rows: rows.where(OLD),
    "no weather": lambda rows: rows.withColumn("weather", F.lit(None).cast("string")),
    "no rides": lambda rows: rows.limit(0),
}


@pytest.mark.parametrize("case", CASES)
def test_encoding_and_drift(spark, root, scratch, case):
    rows = CASES[case](read_table(spark, f"{root}/sf0.01", "roster")).coalesce(1).persist()
    rows.write.parquet(f"{scratch}/roster.parquet")
    encoded = roster.encode_features(spark, scratch)
    assert encoded.count() == rows.where("alight_stop_id IS NOT NULL").count()
    drift = {r["feature"]: r for r in monitoring.feature_drift(spark, scratch).collect()}
    if case == "new rides only":
        assert encoded.where(" OR ".join(f"{c} <> 0" for c in C.CATEGORICAL_FEATURES)).count() == 0
    if case in ("new rides only", "old rides only"):
        assert {(r["unseen_share"], r["distance"]) for r in drift.values()} == {(None, None)}
    if case == "no weather":
        assert (drift["weather"]["missing_old"], drift["weather"]["unseen_share"]) == (1.0, None)
        assert drift["route_id"]["unseen_share"] is not None
    for name, job in (("encode_features", roster.encode_features), ("feature_drift", monitoring.feature_drift)):
        assert_same_rows(job(spark, scratch), duckdb_frame(reference_sql(name), scratch))
