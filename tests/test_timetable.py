"""The next vehicle after a request, against a plain search, and outcomes of warnings."""

from __future__ import annotations

import datetime
import random

from seatcast.operators.timetable import boarded_vehicles, with_next_vehicle
from seatcast.plans.outcomes import outcomes_by_level, past_warning_outcomes

DAY = datetime.datetime(2024, 12, 3)


def minute(n: int) -> datetime.datetime:
    return DAY + datetime.timedelta(minutes=n)


def test_next_vehicle_equals_a_plain_search(spark):
    rng = random.Random(9)
    rides = [(i, f"trip{rng.randrange(60):02}", rng.choice("ab"), rng.choice("xy"), minute(rng.randrange(2880)),
              rng.choice(["Y", "N", "y", None])) for i in range(400)]
    rides += rides[:50]
    asked = [(i, rng.choice("abc"), rng.choice("xy"), rng.choice([None, *[minute(rng.randrange(2880))] * 9]))
             for i in range(300)]
    asked += [(300 + i, r[2], r[3], r[4]) for i, r in enumerate(rides[:40])]
    roster = spark.createDataFrame(rides, "ride_id long, trip_round_id string, route_id string, "
                                          "board_stop_id string, board_datetime timestamp_ntz, is_standing string")
    requests = spark.createDataFrame(asked, "request_id long, route_id string, board_stop_id string, "
                                            "board_datetime timestamp_ntz")
    out = {r.request_id: (r.trip_round_id, r.arrival, r.boarded, r.standing)
           for r in with_next_vehicle(requests, boarded_vehicles(roster)).collect()}
    assert len(out) == len(asked)
    vehicles = {}
    for ride, trip, route, stop, at, stood in set(rides):
        vehicles.setdefault((route, stop, trip), []).append((at, stood))
    for request, route, stop, at in asked:
        came = [(min(a for a, _ in riders), trip, len(riders),
                 sum(s == "Y" for _, s in riders))
                for (r, s_, trip), riders in vehicles.items() if (r, s_) == (route, stop)]
        came = sorted(v for v in came if at and v[0] >= at and v[0].date() == at.date())
        want = (came[0][1], came[0][0], *came[0][2:]) if came else (None,) * 4
        assert out[request] == want


def test_every_request_has_a_warning_and_levels_add_up(spark, root):
    data = f"{root}/sf0.01"
    out = past_warning_outcomes(spark, data).collect()
    requests = spark.read.parquet(f"{data}/scan_requests.parquet").select("request_id").distinct().count()
    assert len(out) == len({r.request_id for r in out}) == requests
    assert {r.risk_level for r in out} <= {"LOW", "MEDIUM", "HIGH", "INSUFFICIENT_DATA"}
    assert all((r.arrival is None) == (r.boarded is None) and (r.standing or 0) <= (r.boarded or 0) for r in out)
    rows = [("LOW", DAY, DAY, 3, 1), ("LOW", DAY, None, None, None), ("HIGH", DAY, DAY, 2, 2),
            ("LOW", datetime.datetime(2024, 11, 1), DAY, 9, 9)]
    levels = outcomes_by_level(spark.createDataFrame(
        rows, "risk_level string, board_datetime timestamp_ntz, arrival timestamp_ntz, boarded long, standing long"))
    assert [tuple(r) for r in levels.collect()] == [("HIGH", 1, 1, 1.0), ("LOW", 2, 1, 1 / 3)]
