"""Roster operators: cleaning, labels, feature rows, segment support, narrow types.

The roster has one row per rider per boarding.  Repeated deliveries repeat
rows; unless an operator says otherwise, repeats are kept and counted, as
the training data sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast

# Columns of the compacted modelling table, in order, with their storage types.
COMPACT_COLUMNS = (
    ("ride_id", "bigint"), ("route_id", "string"), ("board_stop_id", "string"),
    ("alight_stop_id", "string"), ("board_datetime", "timestamp_ntz"), ("weekday", "string"),
    ("hour", "tinyint"), ("is_holiday", "tinyint"), ("weather", "string"),
    ("headway_sec", "float"), ("bus_type_code", "string"), ("seat_capacity", "tinyint"),
    ("is_standing", "string"), ("standing_seconds", "float"),
)


def drop_unalighted(roster: DataFrame) -> DataFrame:
    """Clean rows: an alighting stop is known.  Missing headways stay."""
    return roster.where(F.col("alight_stop_id").isNotNull())


def with_label(roster: DataFrame, out: str = "y_standing") -> DataFrame:
    """Binary standing label: 1 for exactly 'Y', else 0 (NULL and 'y' give 0)."""
    return roster.withColumn(out, C.standing_label())


def labelled_roster(roster: DataFrame) -> DataFrame:
    """Clean rows with the label; NaN headways become NULL."""
    return (with_label(drop_unalighted(roster))
            .withColumn("headway_sec", C.nan_to_null("headway_sec"))
            .select("ride_id", "board_datetime", *C.FEATURES, "standing_seconds", "y_standing"))


def standing_population(roster: DataFrame) -> DataFrame:
    """Rows model B learns from: clean riders who really stood with a known time."""
    ss = F.col("standing_seconds")
    return (drop_unalighted(roster)
            .where((F.col("is_standing") == "Y") & ss.isNotNull() & ~F.isnan(ss)))


def complete_rows(roster: DataFrame) -> DataFrame:
    """Rows with every model feature present (NaN headway counts as missing)."""
    return roster.where(C.is_complete())


def segment_support(roster: DataFrame, key=C.SEGMENT_KEY) -> DataFrame:
    """Clean rows per route, stop pair and hour, repeats counted."""
    return drop_unalighted(roster).groupBy(*key).agg(F.count(F.lit(1)).alias("support"))


def with_segment_support(rows: DataFrame, support: DataFrame, key=C.SEGMENT_KEY,
                         out: str = "support") -> DataFrame:
    """Attach the support of each row's segment (0 when the segment is absent).

    The support table is aggregated first (partial aggregation absorbs hot
    segments) and broadcast when its size allows, else joined by shuffle
    with adaptive skew handling.
    """
    s = support.withColumnRenamed("support", out)
    return (rows.join(sized_broadcast(s), list(key), "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(0).cast("bigint"))))


def compaction_columns(roster: DataFrame, *more: str) -> DataFrame:
    """Modelling columns with narrow types, those in ``more`` as they are, and a ``month``
    partition column.

    hour and seat_capacity become tinyint, is_holiday 1/0, NaN headways and
    standing times NULL.  Casts that would overflow fail under ANSI mode.
    """
    cols = []
    for name, typ in COMPACT_COLUMNS:
        c = F.col(name)
        if name in ("headway_sec", "standing_seconds"):
            c = C.nan_to_null(name)
        cols.append(c.cast(typ).alias(name))
    return roster.select(*cols, *more, C.month_start().alias("month"))
