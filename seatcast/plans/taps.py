"""Jobs over raw card taps: cleaning, enrichment, seat labels, tap reports.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the input
tables, and returns a lazy DataFrame.  Jobs that also write (validation
tables) write below the session workspace and still return their result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast
from seatcast.operators import headways as H
from seatcast.operators import seating as S
from seatcast.operators import taps as TP
from seatcast.operators import timetable as TT
from seatcast.session import fresh_path
from seatcast.sources.tables import Tables

log = logging.getLogger(__name__)


def _city_rides(t: Tables, columns) -> DataFrame:
    """Distinct city-bus taps with a complete trip key, over ``columns``."""
    return S.trips_only(TP.distinct_taps(TP.keep_city_buses(t.card_taps), columns))


def _with_seats(rides: DataFrame, t: Tables) -> DataFrame:
    """Seats of each tap's own transport code from the code table."""
    seats = t.transport_codes.select(
        "transport_code", F.col("seat_capacity").cast("tinyint").alias("seat_capacity"))
    return rides.join(sized_broadcast(seats), "transport_code", "left")


def city_bus_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct village, trunk and branch bus taps with named ride fields."""
    return TP.city_bus_taps(Tables(spark, data_dir).card_taps)


def taps_with_bus_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """City bus taps with bus type name and seat count from the code table."""
    t = Tables(spark, data_dir)
    taps = (TP.distinct_taps(TP.keep_city_buses(t.card_taps), ["tap_id", "transport_code"])
            .withColumnRenamed("transport_code", "bus_type_code"))
    return TP.with_bus_type(taps, t.transport_codes).select(
        "tap_id", "bus_type_code", "bus_type_name", "seat_capacity")


def taps_with_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tap with its rider type name (NULL for unknown codes)."""
    t = Tables(spark, data_dir)
    taps = TP.distinct_taps(t.card_taps, ["tap_id", "usertype_code"])
    return TP.with_rider_type(taps, t.rider_types).select("tap_id", "usertype_code", "usertype_name")


def vulnerable_rider_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tap flagged when the rider is a child, senior or disabled."""
    taps = TP.distinct_taps(Tables(spark, data_dir).card_taps, ["tap_id", "usertype_code"])
    return TP.flag_vulnerable(taps)


def ride_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boarding date, weekday and hour of every distinct tap."""
    taps = TP.distinct_taps(Tables(spark, data_dir).card_taps, ["tap_id", "board_datetime"])
    return TP.with_calendar(taps).select("tap_id", "board_date", "weekday", "hour")


def trip_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip key per vehicle run and its number of distinct taps."""
    taps = S.trips_only(TP.distinct_taps(Tables(spark, data_dir).card_taps,
                                         ["tap_id", "vehicle_id", "depart_datetime"]))
    return (TP.with_trip_id(taps).groupBy("trip_round_id")
            .agg(F.count(F.lit(1)).alias("taps")))


def holiday_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct tap flagged when it boards on a public holiday."""
    t = Tables(spark, data_dir)
    taps = (TP.distinct_taps(t.card_taps, ["tap_id", "board_datetime"])
            .withColumn("board_date", F.to_date("board_datetime")))
    return TP.with_holiday(taps, t.holidays).select("tap_id", "board_date", "is_holiday")


def boarding_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather at boarding in the boarding stop's area (as-of join, 3 h max age)."""
    t = Tables(spark, data_dir)
    taps = TP.distinct_taps(t.card_taps, ["tap_id", "board_stop_id", "board_datetime"])
    return TP.with_weather(taps, t.stops, t.weather_obs).select(
        "tap_id", "area_id", "observed_at", "weather")


def vehicle_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds between consecutive vehicles of a route at a stop, per trip."""
    rides = _city_rides(Tables(spark, data_dir),
                        ["tap_id", "route_id", "board_stop_id", "vehicle_id",
                         "depart_datetime", "board_datetime"])
    return H.vehicle_headways(rides).select(
        "route_id", "board_stop_id", "vehicle_id", "depart_datetime", "arrival", "headway_sec")


def trip_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders already on board when each city bus rider boarded."""
    rides = _city_rides(Tables(spark, data_dir),
                        ["tap_id", "vehicle_id", "depart_datetime", "board_datetime",
                         "alight_datetime"])
    return S.with_occupancy(rides).select("tap_id", "vehicle_id", "depart_datetime",
                                          "onboard_before")


def standing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """City bus riders labelled standing when no seat was free at boarding."""
    t = Tables(spark, data_dir)
    rides = _with_seats(_city_rides(t, ["tap_id", "vehicle_id", "depart_datetime",
                                        "board_datetime", "alight_datetime",
                                        "transport_code"]), t)
    return S.with_is_standing(S.with_occupancy(rides)).select(
        "tap_id", "seat_capacity", "onboard_before", "is_standing")


def standing_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds each city bus rider stood before a seat freed up (first come, first seated)."""
    t = Tables(spark, data_dir)
    rides = _with_seats(_city_rides(t, ["tap_id", "vehicle_id", "depart_datetime",
                                        "board_datetime", "alight_datetime",
                                        "transport_code"]), t)
    return S.with_standing_seconds(rides, seat_bound=t.transport_codes).select(
        "tap_id", "is_standing", "standing_seconds")


def standing_share_by_route_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route and boarding hour: riders, standing riders, share and mean standing time."""
    t = Tables(spark, data_dir)
    rides = _city_rides(t, ["tap_id", "route_id", "vehicle_id", "depart_datetime",
                            "board_datetime", "alight_datetime", "transport_code"])
    rides = rides.where(F.col("alight_datetime") > F.col("board_datetime"))
    labelled = S.with_standing_seconds(_with_seats(rides, t), seat_bound=t.transport_codes)
    standing = F.col("is_standing") == "Y"
    return (labelled.groupBy("route_id", F.hour("board_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("riders"),
                 F.count(F.when(standing, 1)).alias("standing"),
                 F.avg(F.when(standing, F.col("standing_seconds"))).alias("avg_standing_seconds"))
            .withColumn("standing_share", F.col("standing") / F.col("riders"))
            .select("route_id", "hour", "riders", "standing", "standing_share",
                    "avg_standing_seconds"))


def peak_load_by_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most riders on board at once per city bus trip, against the trip's seats."""
    t = Tables(spark, data_dir)
    rides = _city_rides(t, ["tap_id", "vehicle_id", "depart_datetime", "board_datetime",
                            "alight_datetime", "transport_code"])
    rides = rides.where(F.col("alight_datetime") > F.col("board_datetime"))
    loads = S.peak_load(rides)
    codes = (rides.groupBy(*S.TRIP_KEY).agg(F.min("transport_code").alias("transport_code")))
    trips = _with_seats(codes, t)
    return (loads.join(trips, list(S.TRIP_KEY))
            .withColumn("overcrowded", F.col("peak_load") > F.col("seat_capacity"))
            .select("vehicle_id", "depart_datetime", "riders", "peak_load", "seat_capacity",
                    "overcrowded"))


def stop_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination counts per route and stop pair, with vulnerable riders."""
    taps = TP.distinct_taps(TP.keep_city_buses(Tables(spark, data_dir).card_taps),
                            ["tap_id", "route_id", "board_stop_id", "alight_stop_id",
                             "usertype_code"])
    return (taps.where(F.col("alight_stop_id").isNotNull())
            .groupBy("route_id", "board_stop_id", "alight_stop_id")
            .agg(F.count(F.lit(1)).alias("riders"),
                 F.count(F.when(C.is_vulnerable(), 1)).alias("vulnerable_riders")))


def route_stop_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's stops in order, with the usual seconds from departure and the trips seen.

    Stands in for a timetable, so that riders can pick an alighting stop.
    """
    rides = TP.distinct_taps(Tables(spark, data_dir).card_taps,
                             ["tap_id", "route_id", "vehicle_id", "depart_datetime", "board_stop_id",
                              "alight_stop_id", "board_datetime", "alight_datetime", "transport_code"])
    return TT.stop_order(TT.stop_visits(S.trips_only(TP.keep_city_buses(rides))))


def daily_ridership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taps and distinct cards per route and boarding date, all transport modes."""
    taps = TP.distinct_taps(Tables(spark, data_dir).card_taps,
                            ["tap_id", "card_id", "route_id", "board_datetime", "transport_code"])
    return (taps.groupBy("route_id", F.to_date("board_datetime").alias("board_date"))
            .agg(F.min("transport_code").alias("transport_code"),
                 F.count(F.lit(1)).alias("taps"),
                 F.count_distinct("card_id").alias("cards")))


def late_tap_report(spark: SparkSession, data_dir: str, grace_hours: int = 6) -> DataFrame:
    """Per boarding date: taps, taps that arrived after the date's labels were
    built (midnight ending the date plus ``grace_hours``), and the largest delay."""
    taps = TP.distinct_taps(Tables(spark, data_dir).card_taps, ["tap_id", "board_datetime"],
                            with_arrival=True)
    board_date = F.to_date("board_datetime")
    deadline = (F.to_timestamp_ntz(F.date_add(board_date, 1).cast("string"))
                + F.make_dt_interval(F.lit(0), F.lit(grace_hours)))
    delay_h = C.seconds_between("board_datetime", "first_ingest_ts") / 3600.0
    return (taps.groupBy(board_date.alias("board_date"))
            .agg(F.count(F.lit(1)).alias("taps"),
                 F.count(F.when(F.col("first_ingest_ts") > deadline, 1)).alias("late_taps"),
                 F.max(delay_h).alias("max_delay_hours")))


def approx_distinct_riders(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cards per route and month.

    Repeats need no de-duplication: they do not change a distinct count.
    """
    taps = Tables(spark, data_dir).card_taps
    return (taps.groupBy("route_id", C.month_start().alias("month"))
            .agg(F.approx_count_distinct("card_id", rsd).alias("approx_cards")))


def validate_card_taps(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tag each distinct tap 'ok' or with the first rule it breaks.

    Writes the taps once, partitioned by status: ``<out>/status=ok`` is the
    clean table and the other partitions are the quarantine.  Returns
    tap_id, status, copies, first_ingest_ts.
    """
    t = Tables(spark, data_dir)
    checked = TP.validate_taps(t.card_taps, t.rider_types)
    out = out_dir or fresh_path(spark, "validated_taps")
    return write_validated(checked, out)


def write_validated(checked: DataFrame, out: str) -> DataFrame:
    """Write checked taps partitioned by status and return the status table.

    One write serves both outputs: readers of the clean table read the
    ``status=ok`` folder, quarantine readers filter ``status != 'ok'``.
    Row counts per status are logged.
    """
    spark = checked.sparkSession
    checked.write.mode("overwrite").partitionBy("status").parquet(out)
    table = spark.read.parquet(out)
    counts = table.groupBy("status").count().collect()  # one row per rule: at most six rows
    log.info("validated taps per status: %s", {r["status"]: r["count"] for r in counts})
    return table.select("tap_id", "status", "copies", "first_ingest_ts")


def clean_taps(spark: SparkSession, validated: str) -> DataFrame:
    """Taps that passed validation, from a folder written by :func:`write_validated`."""
    return spark.read.parquet(f"{validated.rstrip('/')}/status=ok")


def quarantined_taps(spark: SparkSession, validated: str) -> DataFrame:
    """Taps that broke a rule, with their status."""
    return spark.read.parquet(validated).where(F.col("status") != "ok")


def stop_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route, boarding stop and hour: boardings, mean and peak riders
    already on board, and the share of boardings that found every seat taken.

    Shows where along a route buses fill up; built on the occupancy sweep.
    """
    t = Tables(spark, data_dir)
    rides = _with_seats(_city_rides(t, ["tap_id", "route_id", "board_stop_id", "vehicle_id",
                                        "depart_datetime", "board_datetime", "alight_datetime",
                                        "transport_code"]), t)
    occ = S.with_occupancy(rides)
    full = F.col("onboard_before") >= F.col("seat_capacity")
    return (occ.groupBy("route_id", "board_stop_id", F.hour("board_datetime").alias("hour"))
            .agg(F.count(F.lit(1)).alias("boardings"),
                 F.avg("onboard_before").alias("mean_onboard"),
                 F.max("onboard_before").alias("max_onboard"),
                 F.avg(full.cast("double")).alias("full_share")))
