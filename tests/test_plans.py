"""Plan checks: filters reach the scan, lookups broadcast, no Python UDFs,
and no window over rides without a partition key."""

from __future__ import annotations

import pytest

from seatcast.plans import reports, roster, taps


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [taps.standing_durations, taps.boarding_weather, taps.standing_flags,
                                 roster.encode_features, reports.baseline_auc,
                                 roster.stratified_split, roster.headway_tail_bounds])
def test_no_python_udfs(spark, root, job):
    text = plan(job(spark, f"{root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_city_bus_filter_is_pushed_to_the_scan(spark, root):
    df = taps.standing_durations(spark, f"{root}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(transport_code" in text or "PushedFilters: [IsNotNull" in text


def test_lookups_are_broadcast(spark, root):
    text = plan(taps.taps_with_bus_type(spark, f"{root}/sf0.001"))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_seat_window_is_partitioned_by_trip(spark, root):
    text = plan(taps.standing_durations(spark, f"{root}/sf0.001"))
    assert "Window" in text and "vehicle_id" in text.split("Window", 1)[1][:600]


@pytest.mark.parametrize("job", [taps.trip_occupancy, taps.peak_load_by_trip,
                                 taps.standing_durations])
def test_trip_windows_never_span_a_whole_trip_of_riders(spark, root, job):
    # Every window keyed by the trip is either per trip-hour (the block
    # follows the trip key in the partition) or runs over one row per
    # trip-hour (ordered by the block): no window sorts a whole trip's riders.
    import re
    df = job(spark, f"{root}/sf0.001")
    df.collect()
    text = plan(df)
    after_trip = re.findall(r"windowspecdefinition\(vehicle_id#\d+, depart_datetime#\d+, (\w+)#", text)
    assert after_trip, "no window keyed by the trip"
    assert set(after_trip) <= {"_eblock", "_block"}, after_trip
