"""Roster reports for planners: who stands, when, where and for how long.

All are single aggregations over clean roster rows (hash aggregates with
partial aggregation, so a busy route only adds rows to pre-aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.operators.quantiles import approx_quantiles
from seatcast.operators.roster import drop_unalighted


def _stands() -> F.Column:
    return F.coalesce(F.col("is_standing") == "Y", F.lit(False))


def _share() -> F.Column:
    return F.avg(_stands().cast("double"))


def _standing_secs() -> F.Column:
    return F.when(_stands() & F.col("standing_seconds").isNotNull(),
                  F.col("standing_seconds").cast("double"))


def vulnerable_standing_exposure(roster: DataFrame) -> DataFrame:
    """Per route and vulnerable rider type: riders, standing, share, total seconds."""
    rows = drop_unalighted(roster).where(F.col("usertype_code").isin(*C.VULNERABLE_CODES))
    return (rows.groupBy("route_id", "usertype_code")
            .agg(F.count(F.lit(1)).alias("riders"),
                 F.count_if(_stands()).alias("standing"),
                 F.coalesce(F.sum(_standing_secs()), F.lit(0.0)).alias("total_standing_seconds"))
            .withColumn("standing_share", F.col("standing") / F.col("riders"))
            .select("route_id", "usertype_code", "riders", "standing", "standing_share",
                    "total_standing_seconds"))


def headway_regularity(roster: DataFrame) -> DataFrame:
    """Per route and hour: rows, missing headways, mean and sample stddev."""
    h = C.nan_to_null("headway_sec").cast("double")
    return (roster.groupBy("route_id", "hour")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(h.isNull()).alias("missing"),
                 F.avg(h).alias("mean_headway"),
                 F.stddev_samp(h).alias("stddev_headway")))


def standing_by_weather(roster: DataFrame) -> DataFrame:
    """Per weather and bus type: riders, standing share, mean standing time."""
    return (drop_unalighted(roster).groupBy("weather", "bus_type_code")
            .agg(F.count(F.lit(1)).alias("riders"), _share().alias("standing_share"),
                 F.avg(_standing_secs()).alias("mean_standing_seconds")))


def holiday_standing_gap(roster: DataFrame) -> DataFrame:
    """Standing share per kind of day (holiday, weekend, workday) and hour."""
    kind = (F.when(F.col("is_holiday"), "holiday")
            .when(F.col("weekday").isin("SAT", "SUN"), "weekend").otherwise("workday"))
    return (drop_unalighted(roster).groupBy(kind.alias("day_kind"), "hour")
            .agg(F.count(F.lit(1)).alias("riders"), F.count_if(_stands()).alias("standing"))
            .withColumn("standing_share", F.col("standing") / F.col("riders")))


def monthly_standing_trend(roster: DataFrame) -> DataFrame:
    """Per bus type and month: riders, standing share, standing hours, and the
    change in share from the previous month present."""
    monthly = (drop_unalighted(roster).groupBy("bus_type_code", C.month_start().alias("month"))
               .agg(F.count(F.lit(1)).alias("riders"), _share().alias("standing_share"),
                    (F.sum(_standing_secs()) / 3600.0).alias("standing_hours")))
    # The monthly table has bus types x months rows.
    w = Window.partitionBy("bus_type_code").orderBy("month")
    return monthly.withColumn("share_change",
                              F.col("standing_share") - F.lag("standing_share").over(w))


def redelivered_days(roster: DataFrame, date_col: str = "service_date") -> DataFrame:
    """Service days holding rides delivered more than once, with extra rows."""
    per_ride = roster.groupBy(date_col, "ride_id").agg(F.count(F.lit(1)).alias("_n"))
    return (per_ride.groupBy(date_col)
            .agg(F.sum("_n").alias("rows"), F.count_if(F.col("_n") > 1).alias("repeated_rides"),
                 (F.sum("_n") - F.count(F.lit(1))).alias("extra_rows"))
            .where(F.col("repeated_rides") > 0))


def standing_quantiles(roster: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per route: standing riders and approximate median and 90th percentile
    of standing seconds."""
    ss = F.col("standing_seconds")
    rows = drop_unalighted(roster).where(_stands() & ss.isNotNull() & ~F.isnan(ss))
    return approx_quantiles(rows, "standing_seconds", [0.5, 0.9], ["p50", "p90"],
                            accuracy=accuracy, by=["route_id"])


def segment_drift(roster: DataFrame) -> DataFrame:
    """Monthly standing share per segment and its month-over-month change.

    The monthly table is aggregated first; the window then runs over each
    segment's months, a few rows per partition.
    """
    monthly = (drop_unalighted(roster)
               .groupBy(*C.SEGMENT_KEY, C.month_start().alias("month"))
               .agg(F.count(F.lit(1)).alias("riders"), _share().alias("standing_share")))
    w = Window.partitionBy(*C.SEGMENT_KEY).orderBy("month")
    return monthly.withColumn("share_change", F.col("standing_share") - F.lag("standing_share").over(w))
