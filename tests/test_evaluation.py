"""Judging jobs against plain Python over a few made-up scored rides."""

from __future__ import annotations

import pytest

from seatcast.plans import evaluation as EV

# Made up for the test: rider type, stood, standing seconds, probability, seconds, support.
RIDES = [("01", 1, 100.0, 0.9, 650.0, 120), ("01", 0, None, 0.9, 200.0, 50), ("01", 0, None, 0.2, 310.0, 9),
         ("01", 1, None, 0.4, 180.0, 10), ("04", 0, None, 1.0, 90.0, None), ("04", 0, None, 0.0, 0.0, 100),
         ("02", 1, float("nan"), 0.5, 300.0, 99), ("02", 0, None, 0.5, 601.0, 100), ("02", 1, 40.0, 0.7, 50.0, 11)]


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(RIDES, "usertype_code string, y int, standing_seconds float, proba double, "
                                        "seconds double, support bigint")


def test_quality_by_rider_type(scored):
    got = {r["usertype_code"]: r for r in EV.quality_by_rider_type(scored).collect()}
    for code in ("01", "02", "04"):
        rides = [r for r in RIDES if r[0] == code]
        pairs = [(a[3] > b[3]) + 0.5 * (a[3] == b[3]) for a in rides for b in rides if a[1] > b[1]]
        assert got[code]["auc"] == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
        assert got[code]["riders"] == len(rides)
        assert got[code]["accuracy"] == pytest.approx(sum((r[3] >= 0.5) == r[1] for r in rides) / len(rides))
    assert [got[c]["mae"] for c in ("01", "02", "04")] == [550.0, 10.0, None]
    assert [got[c]["is_vulnerable"] for c in ("01", "02", "04")] == [False, True, True]


def test_threshold_tradeoffs(scored):
    rows = EV.threshold_tradeoffs(scored).collect()
    assert len(rows) == 18
    for r in rows:
        def level(ride):
            if (ride[5] or 0) < r["min_support"]:
                return "insufficient"
            if ride[3] < r["proba_threshold"]:
                return "low"
            return "medium" if ride[4] <= r["medium_seconds"] else "high"
        levels = [(level(x), x[1]) for x in RIDES]
        for name in ("insufficient", "low", "medium", "high"):
            assert r[name] == sum(lv == name for lv, _ in levels)
        warned = [y for lv, y in levels if lv in ("medium", "high")]
        known = [y for lv, y in levels if lv != "insufficient" and y]
        assert r["precision"] == (pytest.approx(sum(warned) / len(warned)) if warned else None)
        assert r["recall"] == (pytest.approx(sum(warned) / len(known)) if known else None)


def test_no_rides_give_zero_counts(scored):
    rows = EV.threshold_tradeoffs(scored.limit(0)).collect()
    assert len(rows) == 18 and all(r["riders"] == 0 and r["precision"] is None for r in rows)
