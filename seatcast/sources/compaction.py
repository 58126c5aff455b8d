"""Compaction of daily roster deliveries into one month-partitioned table.

The write is idempotent: a finished output (its ``_SUCCESS`` marker present)
is left alone; an unfinished one, from a run that stopped part-way, is
replaced in full by an overwrite, so rows are never appended twice.  The row
count is observed during the write itself rather than by a second scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from seatcast.functions.broadcast import sized_broadcast
from seatcast.functions.columns import file_salt
from seatcast.operators.roster import compaction_columns
from seatcast.session import path_exists

log = logging.getLogger(__name__)

# Months in a year: the output partition values the writer spreads over.
MONTHS_PER_YEAR = 12


def is_complete_output(df_or_spark, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def compact(roster: DataFrame, path: str) -> int | None:
    """Write the modelling columns partitioned by month, without de-duplication.

    Returns the number of rows written, or None when a finished output was
    already there and nothing was written.
    """
    if is_complete_output(roster, path):
        log.info("compacted roster already complete at %s; nothing written", path)
        return None
    obs = Observation("compaction")
    out = compaction_columns(roster).observe(obs, F.count(F.lit(1)).alias("rows"))
    # Spread each month over several writer tasks (see file_salt).
    out = out.repartition(F.col("month"), file_salt("ride_id", MONTHS_PER_YEAR))
    out.write.mode("overwrite").partitionBy("month").parquet(path)
    rows = obs.get["rows"]
    log.info("compacted roster: %d rows written to %s", rows, path)
    return rows


def read_compacted(spark, path: str) -> DataFrame:
    """Read a compacted roster; ``month`` comes back as a date partition column."""
    from pyspark.sql import types as T

    from seatcast.operators.roster import COMPACT_COLUMNS

    fields = [T.StructField(n, T._parse_datatype_string(t), True) for n, t in COMPACT_COLUMNS]
    fields.append(T.StructField("month", T.DateType(), True))
    return spark.read.schema(T.StructType(fields)).parquet(path)


def every_nth_day(roster: DataFrame, n: int | None = 2, date_col: str = "service_date") -> DataFrame:
    """Rows of the days at positions 0, n, 2n ... among the distinct days present.

    Goes by position, so a missing day shifts the phase.  ``n`` None or at most
    1 keeps every day.  The day list is bounded by the calendar.
    """
    if n is None or n <= 1:
        return roster
    days = roster.select(date_col).distinct()
    # One row per service day: an unpartitioned window over a calendar is small.
    pos = F.row_number().over(Window.orderBy(date_col)) - 1
    kept = days.withColumn("_pos", pos).where(F.col("_pos") % n == 0).select(date_col)
    return roster.join(sized_broadcast(kept), date_col, "left_semi")
