"""Merging daily roster files: nothing lost, nothing twice, also after a run that stopped."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from seatcast.sources import merged
from seatcast.sources.tables import read_table


@pytest.fixture
def days(spark, root):
    """The first service days of the roster, one frame each, busy and repeated ones included."""
    roster = read_table(spark, os.path.join(root, "sf0.01"), "roster")
    dates = [r[0] for r in roster.select("service_date").distinct().orderBy("service_date").limit(5).collect()]
    return {d: roster.where(F.col("service_date") == d) for d in dates}


def deliver(rows, folder, name):
    os.makedirs(folder, exist_ok=True)
    written = f"{os.path.dirname(folder)}/written-{name}"
    rows.coalesce(1).write.parquet(written)
    part, = (f for f in os.listdir(written) if f.startswith("part-"))
    os.rename(f"{written}/{part}", f"{folder}/roster_{name}.parquet")


def contents(spark, table):
    rows = merged.read_merged(spark, table).drop("run")
    return sorted(map(repr, rows.collect()))


def test_merges_only_new_files(spark, scratch, days):
    folder, table = f"{scratch}/daily", f"{scratch}/merged"
    dates = list(days)
    counts = {d: rows.count() for d, rows in days.items()}
    for d in dates[:3]:
        deliver(days[d], folder, d)
    assert merged.merge_new_files(spark, folder, table) == merged.MergeReport(1, 3, sum(counts[d] for d in dates[:3]))
    assert merged.merge_new_files(spark, folder, table) == merged.MergeReport(1, 0, 0)
    for d in dates[3:]:
        deliver(days[d], folder, d)
    deliver(days[dates[0]].limit(0), folder, "empty")
    assert merged.merge_new_files(spark, folder, table) == merged.MergeReport(2, 3, sum(counts[d] for d in dates[3:]))
    report = {r["service_date"]: (r["rows"], r["merged_in_run"]) for r in merged.merged_days(spark, table).collect()}
    assert report == {d: (counts[d], 1 if d in dates[:3] else 2) for d in dates}
    once = f"{scratch}/once"
    merged.merge_new_files(spark, folder, once)
    assert contents(spark, table) == contents(spark, once)
    assert os.listdir(f"{table}/rows")  # partitioned by month below each batch
    assert {m.split("=")[0] for b in os.listdir(f"{table}/rows") for m in os.listdir(f"{table}/rows/{b}")
            if not m.startswith((".", "_"))} == {"month"}


def test_a_stopped_run_is_made_up_for(spark, scratch, days, monkeypatch):
    folder, table = f"{scratch}/daily", f"{scratch}/merged"
    first, second, *_ = days
    deliver(days[first], folder, first)
    merged.merge_new_files(spark, folder, table)
    before = contents(spark, table)
    deliver(days[second], folder, second)

    def stop(*args):
        raise KeyboardInterrupt
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(merged, "commit", stop)  # after the rows are written, before the ledger is
        merged.merge_new_files(spark, folder, table)
    assert contents(spark, table) == before

    # A file that can't be read stops the run while it writes rows.
    with open(f"{folder}/roster_broken.parquet", "w") as f:
        f.write("made up: not a Parquet file")
    with pytest.raises(Exception, match="roster_broken"):
        merged.merge_new_files(spark, folder, table)
    assert contents(spark, table) == before
    os.rename(f"{folder}/roster_broken.parquet", f"{folder}/broken")

    assert merged.merge_new_files(spark, folder, table).run == 2
    assert len(contents(spark, table)) == days[first].count() + days[second].count()


def test_an_empty_folder_gives_an_empty_table(spark, scratch):
    assert merged.merge_new_files(spark, f"{scratch}/none", f"{scratch}/merged") == merged.MergeReport(0, 0, 0)
    assert merged.merged_days(spark, f"{scratch}/merged").count() == 0
