"""One merged roster, kept current from a folder of daily roster files.

Each run merges the files that no earlier run has merged.  It writes their rows as a batch
of its own, partitioned by month, and then appends the names of the files to the ledger.
That append is a single file, which appears whole or not at all, and only batches in the
ledger belong to the table.  So a run that stops anywhere before leaves the table as it was,
and the next one merges the same files again.

    <table>/rows/batch=<id>/month=<first day>/*.parquet
    <table>/ledger/*.parquet

A file is known by its name.  Runs on one table must not overlap in time.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatcast.operators.roster import COMPACT_COLUMNS, compaction_columns
from seatcast.session import list_names, path_exists
from seatcast.sources.tables import read_daily_roster

log = logging.getLogger(__name__)

LEDGER = "run int, batch string, file string, batch_rows bigint, merged_at timestamp_ntz"
MERGED_COLUMNS = ", ".join(f"{name} {kind}" for name, kind in COMPACT_COLUMNS) + (
    ", service_date date, batch string, month date")


@dataclass(frozen=True)
class MergeReport:
    """What one run merged.  ``run`` counts the runs that merged something, from 1."""

    run: int
    files: int
    rows: int


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """One row per merged file, with its run, batch and the rows of that batch."""
    path = f"{table}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(path)


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """The merged rows: modelling columns, ``service_date``, ``month`` and the ``run`` they came with."""
    batches = read_ledger(spark, table).where("batch_rows > 0").select("batch", "run").distinct().collect()
    if not batches:
        return spark.createDataFrame([], MERGED_COLUMNS).withColumn("run", F.lit(0)).drop("batch")
    rows = (spark.read.schema(T._parse_datatype_string(MERGED_COLUMNS)).option("basePath", f"{table}/rows")
            .parquet(*[f"{table}/rows/batch={b['batch']}" for b in batches]))
    runs = spark.createDataFrame(batches, "batch string, run int")  # one row for each run
    return rows.join(F.broadcast(runs), "batch").drop("batch")


def merge_new_files(spark: SparkSession, folder: str, table: str,
                    pattern: str = "roster_*.parquet") -> MergeReport:
    """Append the rows of all files in ``folder`` that are not merged yet.

    Repeated rows are kept.  Files without rows count as merged too.  Where no file is new,
    nothing is written.
    """
    ledger = read_ledger(spark, table)
    known = {r["file"] for r in ledger.select("file").collect()}  # one name for each day
    new = sorted(set(list_names(spark, folder, pattern)) - known)
    last = ledger.agg(F.max("run")).first()[0] or 0
    if not new:
        log.info("%s: no new roster files", table)
        return MergeReport(last, 0, 0)
    run, batch = last + 1, uuid.uuid4().hex
    counted = Observation("merged roster")
    rows = read_daily_roster(spark, folder, new)
    # Rebalancing gives each month as many files as its rows fill, also in a one-day batch.
    (compaction_columns(rows, "service_date").observe(counted, F.count(F.lit(1)).alias("rows"))
     .hint("rebalance", "month").write.partitionBy("month").parquet(f"{table}/rows/batch={batch}"))
    n = counted.get["rows"]
    commit(spark, table, run, batch, new, n)
    log.info("%s: run %d merged %d files with %d rows", table, run, len(new), n)
    return MergeReport(run, len(new), n)


def commit(spark: SparkSession, table: str, run: int, batch: str, files: list[str], rows: int) -> None:
    """Make a written batch part of the table, by one new file in the ledger."""
    entries = spark.createDataFrame([(run, batch, name, rows) for name in files],
                                    "run int, batch string, file string, batch_rows bigint")
    (entries.withColumn("merged_at", F.localtimestamp()).coalesce(1)
     .write.mode("append").parquet(f"{table}/ledger"))


def merged_days(spark: SparkSession, table: str) -> DataFrame:
    """Rows and standing riders of each service day in the merged table, and the run that brought it."""
    return read_merged(spark, table).groupBy("service_date").agg(
        F.count("*").alias("rows"), F.count_if(F.col("is_standing").eqNullSafe("Y")).alias("standing_rows"),
        F.min("run").alias("merged_in_run"))
