"""Build the labelled daily roster from raw card taps, and merge late taps.

The roster has one row per city-bus ride: route, stop pair, calendar,
holiday, weather at boarding, the headway of its vehicle at the boarding
stop, the seat labels (``is_standing``, ``standing_seconds``) and the
support of its segment.  It is written partitioned by service day.

Taps can arrive days late.  :func:`merge_late_taps` recomputes only what they
can change: the labels of the trips they belong to, the headways of the (route,
stop, day) groups those trips touch, and the support of those days.  Other days
keep their files, so the result equals a full rebuild at a fraction of the work.
"""

from __future__ import annotations

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast
from seatcast.operators import headways as H
from seatcast.operators import seating as S
from seatcast.operators import taps as TP
from seatcast.session import fresh_path
from seatcast.sources.tables import ROSTER, Tables

log = logging.getLogger(__name__)

SUPPORT_COLUMN = "sample_count_route_segment_hour"
ROSTER_COLUMNS = tuple(ROSTER.fieldNames()) + (SUPPORT_COLUMN,)
_TRIP_STOP = ("route_id", "board_stop_id", "vehicle_id", "depart_datetime")
_RIDE_COLUMNS = ["tap_id", "route_id", "vehicle_id", "depart_datetime", "board_stop_id",
                 "alight_stop_id", "board_datetime", "alight_datetime", "usertype_code",
                 "transport_code"]


def city_rides(taps: DataFrame) -> DataFrame:
    """Distinct city-bus taps with a complete trip key."""
    return S.trips_only(TP.distinct_taps(TP.keep_city_buses(taps), _RIDE_COLUMNS))


def headways(rides: DataFrame) -> DataFrame:
    """(route, stop, vehicle, departure, headway_sec) of every trip at every stop."""
    return H.vehicle_headways(rides).select(*_TRIP_STOP, F.col("headway_sec").cast("float"))


def labelled_rides(t: Tables, rides: DataFrame, trip_headways: DataFrame) -> DataFrame:
    """Roster rows (without support) for ``rides``: codes, calendar, holiday,
    weather, headway from ``trip_headways`` and seat labels.

    Seats are labelled and headways joined first, while rows are narrow: both deal
    the rides out anew and sort them."""
    r = rides.withColumnRenamed("transport_code", "bus_type_code")
    r = TP.with_bus_type(r, t.transport_codes)
    r = S.with_standing_seconds(r, seat_bound=t.transport_codes)
    r = r.join(trip_headways, list(_TRIP_STOP), "left")
    r = TP.with_rider_type(r, t.rider_types)
    r = (TP.with_calendar(r).withColumn("service_date", C.service_date())
         .withColumn("trip_round_id", C.trip_round_id()))
    r = TP.with_holiday(r, t.holidays, "board_date")
    r = TP.with_weather(r, t.stops, t.weather_obs).drop("area_id", "observed_at")
    return r.select(
        F.col("tap_id").alias("ride_id"), "service_date", "trip_round_id", "route_id",
        "board_stop_id", "alight_stop_id", "board_datetime", "weekday", "hour", "is_holiday",
        "weather", "headway_sec", "bus_type_code", "bus_type_name", "seat_capacity",
        "usertype_code", "usertype_name", "is_standing",
        F.col("standing_seconds").cast("float").alias("standing_seconds"),
        "vehicle_id", "depart_datetime")


def segment_counts(rows: DataFrame) -> DataFrame:
    """Rows with a known alighting stop per route, stop pair and boarding hour."""
    hour = F.hour("board_datetime").cast("tinyint").alias("hour")
    return (rows.where(F.col("alight_stop_id").isNotNull())
            .groupBy("route_id", "board_stop_id", "alight_stop_id", hour)
            .agg(F.count(F.lit(1)).cast("int").alias(SUPPORT_COLUMN)))


def with_support(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Attach segment support from ``counts`` (0 for rows without a segment).

    The count table is aggregated with partial aggregation, so hot segments
    cost nothing extra, and broadcast when its size allows; above the bound
    both sides are shuffled by segment with adaptive skew handling."""
    return (rows.join(sized_broadcast(counts), list(C.SEGMENT_KEY), "left")
            .withColumn(SUPPORT_COLUMN, F.coalesce(F.col(SUPPORT_COLUMN), F.lit(0))))


def stage_rides(taps: DataFrame, path: str) -> DataFrame:
    """De-duplicate city-bus taps once and keep them as a table.

    Labels, headways and support all start from these rides; staging them
    means the de-duplicating shuffle runs once instead of once per branch,
    and a lost executor re-reads the table instead of recomputing it.
    """
    city_rides(taps).write.mode("overwrite").parquet(path)
    return taps.sparkSession.read.parquet(path)


def build_rows(t: Tables, taps: DataFrame, stage_path: str) -> DataFrame:
    """Full roster rows, with trip keys, from a set of raw taps."""
    rides = stage_rides(taps, stage_path)
    return with_support(labelled_rides(t, rides, headways(rides)), segment_counts(rides))


# Service days in a year: the number of output partition values the writer spreads over.
DAYS_PER_YEAR = 366


def write_roster(rows: DataFrame, path: str) -> DataFrame:
    """Write roster rows as daily partitions and read them back.

    Rows are first spread by (service day, hashed trip) so each day lands in
    a few files written by different tasks, rather than every task writing a
    small file for every day it holds.
    """
    (rows.select(*ROSTER_COLUMNS)
     .repartition(F.col("service_date"), C.file_salt("trip_round_id", DAYS_PER_YEAR))
     .write.mode("overwrite").partitionBy("service_date").parquet(path))
    return rows.sparkSession.read.parquet(path).select(*ROSTER_COLUMNS)


def build_roster(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Turn raw card taps into the labelled roster, written by service day."""
    t = Tables(spark, data_dir)
    base = fresh_path(spark, "roster_build")
    rows = build_rows(t, t.card_taps, f"{base}/rides")
    return write_roster(rows, out_path or f"{base}/roster")


def label_deadline(ts: str = "board_datetime", grace_hours: int = 6) -> F.Column:
    """When a boarding day's labels are built: midnight ending the day plus grace."""
    day_end = F.to_timestamp_ntz(F.date_add(F.to_date(F.col(ts)), 1).cast("string"))
    return day_end + F.make_dt_interval(F.lit(0), F.lit(grace_hours))


def write_days(rows: DataFrame, path: str) -> None:
    """Write the service days that ``rows`` hold; files of other days stay as they are."""
    (rows.repartition(F.col("service_date"), C.file_salt(F.col("route_id"), DAYS_PER_YEAR))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("service_date").parquet(path))


def daily_support(rows: DataFrame) -> DataFrame:
    """Rides with a known alighting stop per service day and segment."""
    return (rows.where(F.col("alight_stop_id").isNotNull())
            .groupBy("service_date", *C.SEGMENT_KEY).agg(F.count(F.lit(1)).alias("rides")))


def start_daily_roster(t: Tables, taps: DataFrame, path: str) -> None:
    """Build a roster that late taps can be merged into.

    ``path/rides`` holds the labelled rides and ``path/support`` the rides of each
    segment, both by service day.  Support is kept apart, as one late tap changes
    it for rides of every day.
    """
    rides = stage_rides(taps, fresh_path(taps.sparkSession, "rides"))
    write_days(labelled_rides(t, rides, headways(rides)), f"{path}/rides")
    write_days(daily_support(taps.sparkSession.read.parquet(f"{path}/rides")), f"{path}/support")


def read_daily_roster(spark: SparkSession, path: str) -> DataFrame:
    """The roster at ``path``, each ride with the support of its segment."""
    counts = spark.read.parquet(f"{path}/support").groupBy(*C.SEGMENT_KEY).agg(
        F.sum("rides").cast("int").alias(SUPPORT_COLUMN))
    return with_support(spark.read.parquet(f"{path}/rides"), counts).select(*ROSTER_COLUMNS)


def merge_late_taps(t: Tables, path: str, late: DataFrame, all_taps: DataFrame) -> list[datetime.date]:
    """Merge ``late`` taps into the roster at ``path`` and return the days rewritten.

    Recomputes seat labels of the trips the late taps belong to and headways of
    every (route, stop, day) group those trips touch, and rewrites only the service
    days whose rides change.  A tap that is sent again keeps its trip and boarding
    time.  A merge that was stopped halfway is completed by running it again.
    """
    spark, trip = late.sparkSession, list(S.TRIP_KEY)
    stage = fresh_path(spark, "late_taps")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{stage}/{name}")
        return spark.read.parquet(f"{stage}/{name}")
    existing = spark.read.parquet(f"{path}/rides")
    affected = sized_broadcast(kept(S.trips_only(late).select(*trip).distinct(), "trips"))
    rides = kept(city_rides(all_taps.join(affected, trip, "left_semi")), "rides")

    # (route, stop, day) groups whose order of arrivals the affected trips can change.
    day = F.to_date("board_datetime")
    touched = kept(rides.select("route_id", "board_stop_id", day.alias("_day")).distinct(), "groups")
    near = touched.withColumn("_day", F.explode(F.array(
        F.date_sub("_day", 1), "_day", F.date_add("_day", 1)))).distinct()
    # Filter raw taps to these groups first, so that only they are de-duplicated.
    group_rides = city_rides(all_taps.withColumn("_day", day).join(
        sized_broadcast(near), ["route_id", "board_stop_id", "_day"], "left_semi").drop("_day"))
    fresh = kept(H.vehicle_headways(group_rides).withColumn("_day", F.to_date("arrival"))
                 .join(sized_broadcast(touched), ["route_id", "board_stop_id", "_day"], "left_semi")
                 .select(*_TRIP_STOP, F.col("headway_sec").cast("float").alias("headway_sec")), "headways")

    new = kept(labelled_rides(t, rides, fresh), "labelled")
    again = sized_broadcast(fresh.withColumnsRenamed({"headway_sec": "_headway"}))
    moved = (existing.join(again, list(_TRIP_STOP))
             .where(~F.col("headway_sec").eqNullSafe(F.col("_headway"))))
    # One row per service day.
    days = [r[0] for r in new.select("service_date").unionByName(moved.select("service_date"))
            .distinct().orderBy("service_date").collect()]
    carried = (existing.where(F.col("service_date").isin(days)).join(affected, trip, "left_anti")
               .join(again.withColumn("_recomputed", F.lit(True)), list(_TRIP_STOP), "left")
               .withColumn("headway_sec", F.when(F.col("_recomputed"), F.col("_headway"))
                           .otherwise(F.col("headway_sec"))))
    write_days(carried.select(*new.columns).unionByName(new), f"{path}/rides")
    changed = spark.read.parquet(f"{path}/rides").where(F.col("service_date").isin(days))
    write_days(daily_support(changed), f"{path}/support")
    return days


def relabel_late_taps(spark: SparkSession, data_dir: str, grace_hours: int = 6,
                      out_path: str | None = None) -> DataFrame:
    """Build the roster from taps that arrived before each day's labels were
    built, then merge the taps that arrived later; kept by service day."""
    t = Tables(spark, data_dir)
    on_time = F.col("ingest_ts") <= label_deadline(grace_hours=grace_hours)
    path = out_path or fresh_path(spark, "daily_roster")
    start_daily_roster(t, t.card_taps.where(on_time), path)
    days = merge_late_taps(t, path, t.card_taps.where(~on_time), t.card_taps)
    log.info("late taps changed %d service days", len(days))
    return read_daily_roster(spark, path)
