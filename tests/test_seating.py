"""Seat labels: a hand-made trip, and random trips against a naive FIFO queue."""

from __future__ import annotations

import datetime as dt
import heapq
import random

import pytest
from pyspark.sql import functions as F

from seatcast.operators import seating as S

T0 = dt.datetime(2024, 5, 1, 8, 0, 0)
SCHEMA = ("tap_id long, vehicle_id string, depart_datetime timestamp_ntz, "
          "board_datetime timestamp_ntz, alight_datetime timestamp_ntz, seat_capacity int")


def rides(spark, rows, seats=2, vehicle="V1"):
    # Made-up trip for the test: (tap_id, board second, alight second or None).
    data = [(i, vehicle, T0, T0 + dt.timedelta(seconds=b),
             None if a is None else T0 + dt.timedelta(seconds=a), seats) for i, b, a in rows]
    return spark.createDataFrame(data, SCHEMA)


HAND_MADE = [(1, 0, 300), (2, 10, 100), (3, 20, 400), (4, 30, 80), (5, 40, 500), (6, 400, 600)]


def test_hand_made_trip_two_seats(spark):
    df = rides(spark, HAND_MADE)
    occ = {r["tap_id"]: r["onboard_before"] for r in S.with_occupancy(df).collect()}
    assert occ == {1: 0, 2: 1, 3: 2, 4: 3, 5: 4, 6: 1}
    lab = {r["tap_id"]: (r["is_standing"], r["standing_seconds"])
           for r in S.with_standing_seconds(df).collect()}
    assert lab == {1: ("N", 0.0), 2: ("N", 0.0), 3: ("Y", 80.0), 4: ("Y", 50.0),
                   5: ("Y", 260.0), 6: ("N", 0.0)}
    flags = {r["tap_id"]: r["is_standing"] for r in S.with_is_standing(S.with_occupancy(df)).collect()}
    assert flags == {k: v[0] for k, v in lab.items()}


def test_unusable_riders_take_no_seat(spark):
    df = rides(spark, [(1, 0, 100), (2, 5, None), (3, 10, 10), (4, 20, 90)], seats=1)
    lab = {r["tap_id"]: (r["is_standing"], r["standing_seconds"])
           for r in S.with_standing_seconds(df).collect()}
    assert lab[2] == (None, None) and lab[3] == (None, None)
    assert lab[4] == ("Y", 70.0)


def naive_fifo(rows, seats):
    """Event-by-event simulation: riders queue in boarding order (tap id on
    ties); at each instant alightings are processed first, then boardings;
    the first `seats` riders still on board are seated."""
    usable = [r for r in rows if r[2] is not None and r[2] > r[1]]
    order = sorted(usable, key=lambda r: (r[1], r[0]))
    times = sorted({t for r in usable for t in (r[1], r[2])})
    onboard, seated_at, standing = [], {}, {}
    for t in times:
        onboard = [r for r in onboard if r[2] != t]
        for r in order:
            if r[1] == t:
                onboard.append(r)
                standing[r[0]] = len(onboard) > seats
        for pos, r in enumerate(onboard):
            if pos < seats and r[0] not in seated_at:
                seated_at[r[0]] = t
    out = {}
    for rid, b, a in rows:
        if a is None or a <= b:
            out[rid] = (None, None)
        elif not standing[rid]:
            out[rid] = ("N", 0.0)
        else:
            out[rid] = ("Y", float(min(seated_at.get(rid, a), a) - b))
    return out


def test_random_trips_match_naive_queue(spark):
    rng = random.Random(7)
    all_rows, expected = [], {}
    for trip in range(12):
        seats = rng.choice([1, 2, 3, 5])
        rows = []
        for k in range(rng.randint(1, 30)):
            b = rng.randint(0, 600)
            a = None if rng.random() < 0.1 else b + rng.randint(-20, 900)
            rows.append((trip * 1000 + k, b, a))
        expected.update(naive_fifo(rows, seats))
        all_rows.append(rides(spark, rows, seats, f"V{trip}"))
    df = all_rows[0]
    for other in all_rows[1:]:
        df = df.unionByName(other)
    got = {r["tap_id"]: (r["is_standing"], r["standing_seconds"])
           for r in S.with_standing_seconds(df.repartition(5)).collect()}
    assert got == expected


def test_null_trip_keys_are_excluded(spark):
    df = rides(spark, HAND_MADE).withColumn("vehicle_id", F.lit(None).cast("string"))
    assert S.with_standing_seconds(df).count() == 0


@pytest.mark.parametrize("run_riders", [1, 3, S.RUN_RIDERS])
def test_trips_spanning_many_hour_blocks_match_naive_queue(spark, monkeypatch, run_riders):
    monkeypatch.setattr(S, "RUN_RIDERS", run_riders)
    rng = random.Random(23)
    frames, expected = [], {}
    for trip in range(6):
        seats = rng.choice([1, 2, 4])
        rows = []
        for k in range(rng.randint(20, 60)):
            b = rng.randint(0, 5 * 3600)
            a = None if rng.random() < 0.05 else b + rng.randint(-60, 3 * 3600)
            rows.append((trip * 1000 + k, b, a))
        expected.update(naive_fifo(rows, seats))
        frames.append(rides(spark, rows, seats, f"W{trip}"))
    df = frames[0]
    for other in frames[1:]:
        df = df.unionByName(other)
    got = {r["tap_id"]: (r["is_standing"], r["standing_seconds"])
           for r in S.with_standing_seconds(df.repartition(4)).collect()}
    assert got == expected


def test_occupancy_and_peak_load_across_hour_blocks_match_counting(spark):
    rng = random.Random(31)
    rows = []
    for k in range(150):
        b = rng.randint(0, 6 * 3600)
        a = None if rng.random() < 0.05 else b + rng.choice([0, rng.randint(-30, 4 * 3600)])
        rows.append((k, b, a))
    df = rides(spark, rows, seats=3).unionByName(
        # Made-up rider with no boarding time: counted as a rider of nobody's load.
        spark.createDataFrame([(999, "V1", T0, None, T0, 3)], SCHEMA))
    usable = [r for r in rows if r[2] is not None and r[2] > r[1]]
    want = {}
    for i, b, _ in rows:
        want[i] = sum(1 for j, bj, aj in usable if (bj, j) < (b, i) and aj > b)
    want[999] = 0
    got = {r["tap_id"]: r["onboard_before"] for r in S.with_occupancy(df).collect()}
    assert got == want
    instants = {t for r in usable for t in (r[1], r[2])}
    peak = max(sum(1 for _, b, a in usable if b <= t < a) for t in instants)
    (row,) = S.peak_load(df).collect()
    assert (row["riders"], row["peak_load"]) == (len(usable), peak)


def test_seat_bound_table_gives_the_same_labels(spark):
    rng = random.Random(5)
    rows = [(k, rng.randint(0, 2 * 3600), None) for k in range(80)]
    rows = [(i, b, b + rng.randint(1, 5400)) for i, b, _ in rows]
    df = rides(spark, rows, seats=2)
    # Seat counts of every bus type, including larger buses than this trip.
    bound = spark.createDataFrame([(2,), (4,), (45,)], "seat_capacity int")
    plain = sorted(S.with_standing_seconds(df).collect())
    bounded = sorted(S.with_standing_seconds(df, seat_bound=bound).collect())
    assert plain == bounded
    assert {r["is_standing"] for r in plain} == {"Y", "N"}


def test_an_hour_with_very_many_riders_of_one_trip(spark):
    n, seats = 100_000, 25
    df = spark.range(n, numPartitions=4).selectExpr(
        "id AS tap_id", "'V' AS vehicle_id", "TIMESTAMP_NTZ '2024-01-01 08:00:00' AS depart_datetime",
        "TIMESTAMP_NTZ '2024-01-01 08:00:00' + make_dt_interval(0, 0, 0, id div 28) AS board_datetime",
        "TIMESTAMP_NTZ '2024-01-01 08:00:00' + make_dt_interval(0, 0, 0, id div 28 + 1 + id * 7919 % 600) "
        "AS alight_datetime", f"{seats} AS seat_capacity")
    latest, want = [], 0  # the latest alighting times so far, smallest first
    for i in range(n):
        board, alight = i // 28, i // 28 + 1 + i * 7919 % 600
        if len(latest) == seats and latest[0] > board:
            want += min(latest[0], alight) - board
        (heapq.heappush if len(latest) < seats else heapq.heappushpop)(latest, alight)
    assert S.with_standing_seconds(df).agg(F.sum("standing_seconds")).first()[0] == want


def test_alighting_times_are_sorted_once_for_both_labels(spark):
    labelled = S.with_standing_seconds(rides(spark, HAND_MADE))
    plan = labelled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("element_at(sort_array(") == 1
