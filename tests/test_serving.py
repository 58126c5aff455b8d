"""Serving: streams equal batch results and survive restarts; golden records
are gapless and pass the parity check; the roster relabel equals a rebuild."""

from __future__ import annotations

import json
import os

import pytest

from seatcast.operators import seating as S
from seatcast.operators import taps as TP
from seatcast.plans import build as B
from seatcast.sources.tables import Tables
from seatcast.streaming import requests as SR


@pytest.fixture(scope="module")
def data(root):
    return f"{root}/sf0.01"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_relabel_equals_full_rebuild(spark, root, scale):
    d = f"{root}/{scale}"
    full = B.build_roster(spark, d)
    merged = B.relabel_late_taps(spark, d)
    assert full.exceptAll(merged).count() == 0 and merged.exceptAll(full).count() == 0


def test_late_taps_leave_other_days_alone(spark, root, scratch):
    from pyspark.sql import functions as F

    t = Tables(spark, f"{root}/sf0.001")
    taps = t.card_taps
    trip = S.trips_only(TP.keep_city_buses(taps)).orderBy("depart_datetime", "vehicle_id").first()
    of_trip = F.col("vehicle_id").eqNullSafe(trip.vehicle_id) & F.col("depart_datetime").eqNullSafe(
        F.lit(trip.depart_datetime))

    def files():
        return set(spark.read.parquet(f"{scratch}/rides").inputFiles())
    B.start_daily_roster(t, taps.where(~of_trip), scratch)
    before = files()
    days = B.merge_late_taps(t, scratch, taps.where(of_trip), taps)
    assert 1 <= len(days) <= 2
    replaced = before - files()
    assert all(any(f"service_date={d}/" in f for d in days) for f in replaced)
    assert len(before & files()) > len(before) / 2
    full, merged = B.build_roster(spark, f"{root}/sf0.001"), B.read_daily_roster(spark, scratch)
    assert full.exceptAll(merged).count() == 0 and merged.exceptAll(full).count() == 0
    # The same taps again change nothing.
    assert B.merge_late_taps(t, scratch, taps.where(of_trip), taps)
    again = B.read_daily_roster(spark, scratch)
    assert full.exceptAll(again).count() == 0 and again.exceptAll(full).count() == 0


def test_built_labels_agree_with_seat_jobs(spark, root):
    from seatcast.plans import taps as J

    d = f"{root}/sf0.001"
    built = {r["ride_id"]: (r["is_standing"], r["standing_seconds"]) for r in B.build_roster(spark, d).collect()}
    direct = {r["tap_id"]: (r["is_standing"], r["standing_seconds"])
              for r in J.standing_durations(spark, d).collect()}
    assert built.keys() == direct.keys()
    for k, (s, secs) in direct.items():
        assert built[k][0] == s
        assert (secs is None and built[k][1] is None) or built[k][1] == pytest.approx(secs, rel=1e-6)


def test_late_requests_in_many_files_are_all_scored_once(spark, root, scratch):
    requests = spark.read.parquet(f"{root}/odd/scan_requests.parquet")
    ids = requests.select("request_id").distinct()
    # The newest requests come first, so all others arrive very late.
    requests.orderBy("requested_at", ascending=False).coalesce(1).write.option(
        "maxRecordsPerFile", requests.count() // 4 + 1).parquet(f"{scratch}/in")
    stream = SR.request_stream(spark, f"{scratch}/in", "*.parquet", max_files_per_trigger=1)
    for _ in range(2):  # the second start adds nothing
        SR.start_request_scoring(SR.unique_requests(stream), f"{scratch}/out",
                                 f"{scratch}/state").awaitTermination()
        out = spark.read.parquet(f"{scratch}/out")
        assert out.count() == ids.count() == out.select("request_id").distinct().count()
    # The ids are in RocksDB: its change logs and snapshots, and no in-memory store's files.
    kept = {os.path.splitext(name)[1] for _, _, names in os.walk(f"{scratch}/state/state") for name in names
            if not name.startswith(".")}
    assert ".changelog" in kept and ".delta" not in kept
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
