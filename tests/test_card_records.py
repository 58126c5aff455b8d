"""Import of raw card records, written by Python's csv module."""

from __future__ import annotations

import csv
import datetime
import os

from seatcast.sources import card_records as CR

# Made up for the test: values that a careless reader would change.
ODD = ["007", " padded ", "a,b", 'say "hi"', '"', '""', "two\nlines", "cr\r\nlf", "cr\ronly", "back\\slash", "\\",
       "tab\t", "ünïcode 정류장", "#note", "NULL", "null", "x" * 20_000, "  ", "'", "a\n\nb"]


def write(folder, rows, name="a.csv", quoting=csv.QUOTE_MINIMAL):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", newline="") as f:
        csv.writer(f, lineterminator="\n", quoting=quoting).writerows(rows)


def test_text_stays_as_it_was(spark, scratch):
    rows = [[str(i), "20240229235959", text, "08", text, "", "04", "115"] for i, text in enumerate(ODD)]
    write(f"{scratch}/in", rows)
    write(f"{scratch}/in", rows, "b.csv", csv.QUOTE_ALL)
    assert CR.import_records(spark, f"{scratch}/in", f"{scratch}/out") == CR.ImportReport(2 * len(ODD), 0)
    out = CR.imported(spark, f"{scratch}/out")
    assert out.columns == ["tap_id", "board_datetime", "route_id", "settle_id", "board_stop_id", "alight_stop_id",
                           "usertype_code", "transport_code"]
    when = datetime.datetime(2024, 2, 29, 23, 59, 59)
    want = [(i, when, text, "08", text, None, "04", "115") for i, text in enumerate(ODD) for _ in range(2)]
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(want, key=repr)


def test_unusable_records_go_to_quarantine_unchanged(spark, scratch):
    def record(tap, time):
        return [tap, time, "R1", "08", " 01", "", "04", "115"]
    bad = [record("1", time) for time in (
        "20241301000000", "20230229000000", "20240101240000", "20240101006000", "20240101000060", "2024010100000",
        "2024-01-01", "", "20240101000000\n", " 20240101000000", "２０２４0101000000")]
    bad += [record("", "20240101000000"), record("x1", "20240101000000"), record("9" * 30, "20240101000000")]
    write(f"{scratch}/in", [*bad, record("5", "20240101000000")])
    write(f"{scratch}/in", [["7", "20240101000000", "R1"], [*record("8", "20240101000000"), "more"]], "short.csv")
    report = CR.import_records(spark, f"{scratch}/in", f"{scratch}/out")
    assert report == CR.ImportReport(1, len(bad) + 2)
    assert [r["tap_id"] for r in CR.imported(spark, f"{scratch}/out").collect()] == [5]
    kept = CR.quarantined(spark, f"{scratch}/out").collect()
    assert sorted([v or "" for v in r[:8]] for r in kept if r[CR.MALFORMED] is None) == sorted(bad)
    assert sorted(r[CR.MALFORMED].strip() for r in kept if r[CR.MALFORMED] is not None) == [
        "7,20240101000000,R1", "8,20240101000000,R1,08, 01,,04,115,more"]
