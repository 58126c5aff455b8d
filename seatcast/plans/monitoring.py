"""Jobs that watch incoming data: deliveries that break the column rules, drift
from what the models learned, stop ids that match no stop, and missing tap-offs.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast
from seatcast.operators import taps as TP
from seatcast.operators.ranking import prefix_sums
from seatcast.operators.roster import drop_unalighted
from seatcast.session import fresh_path
from seatcast.sources.tables import ROSTER, Tables

log = logging.getLogger(__name__)

STOP_ID_LENGTH = 8
EARTH_RADIUS_M = 6_371_000.0
# Farthest walk from the inferred alighting stop to the next boarding.
WALK_M = 1000.0


def unknown_scan_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop ids in scan requests that equal no stop, with the likely cause:
    stray spaces, lost leading zeros, or unknown."""
    t = Tables(spark, data_dir)
    stops = sized_broadcast(t.stops.select("stop_id").where("stop_id IS NOT NULL").distinct())
    scanned = t.scan_requests.select(
        "request_id", F.explode(F.array("board_stop_id", "alight_stop_id")).alias("scanned_stop_id"))
    unknown = (scanned.where(F.col("scanned_stop_id").isNotNull())
               .join(stops, F.col("scanned_stop_id") == F.col("stop_id"), "left_anti")
               .groupBy("scanned_stop_id").agg(F.countDistinct("request_id").alias("requests")))
    trimmed = F.trim("scanned_stop_id")
    filled = F.when(F.length(trimmed) < STOP_ID_LENGTH, F.lpad(trimmed, STOP_ID_LENGTH, "0"))
    found = (unknown.withColumn("_trimmed", trimmed).withColumn("_filled", filled)
             .join(stops.select(F.col("stop_id").alias("_a")), F.col("_trimmed") == F.col("_a"), "left")
             .join(stops.select(F.col("stop_id").alias("_b")), F.col("_filled") == F.col("_b"), "left"))
    cause = (F.when(F.col("_a").isNotNull(), "spaces").when(F.col("_b").isNotNull(), "lost_zeros")
             .otherwise("unknown"))
    return found.select("scanned_stop_id", "requests", cause.alias("cause"),
                        F.coalesce("_a", "_b").alias("likely_stop_id"))


def feature_drift(spark: SparkSession, data_dir: str, cutoff: str = C.TEMPORAL_CUTOFF) -> DataFrame:
    """Per model feature, how far rides from the cutoff on differ from earlier ones.

    Categories are compared by total variation, headways by the largest gap
    between the two cumulative distributions.
    """
    rows = drop_unalighted(Tables(spark, data_dir).roster).where("board_datetime IS NOT NULL")
    old = C.is_training(cutoff=cutoff).cast("long")
    discrete = [f for f in C.FEATURES if f != "headway_sec"]
    values = (rows.select(*[F.col(f).cast("string").alias(f) for f in discrete], old.alias("_old"))
              .unpivot("_old", discrete, "feature", "value")
              .groupBy("feature", "value")
              .agg(F.sum("_old").alias("old"), F.sum(1 - F.col("_old")).alias("new")))
    # One row per value of a category, so a feature's window is small.
    every = Window.partitionBy("feature")
    known = F.col("value").isNotNull()

    def share(count: str) -> Column:
        return F.try_divide(F.when(known, F.col(count)), F.sum(F.when(known, F.col(count))).over(every))

    def missing(count: str) -> Column:
        return F.try_divide(F.coalesce(F.sum(F.when(~known, F.col(count))), F.lit(0)), F.sum(count))

    discrete_drift = (
        values.withColumn("_old_share", share("old")).withColumn("_new_share", share("new"))
        .groupBy("feature").agg(
            missing("old").alias("missing_old"), missing("new").alias("missing_new"),
            F.sum(F.when(F.col("_old_share").isNotNull() & F.col("_new_share").isNotNull(), F.when(
                F.col("old") == 0, F.col("_new_share")).otherwise(0.0))).alias("unseen_share"),
            (F.sum(F.abs(F.col("_old_share") - F.col("_new_share"))) / 2).alias("distance")))

    headways = (rows.select(C.nan_to_null("headway_sec").cast("double").alias("value"), old.alias("old"))
                .withColumn("new", 1 - F.col("old")))
    present = headways.where(known)
    totals = headways.agg(
        missing("old").alias("missing_old"), missing("new").alias("missing_new"),
        F.sum(F.when(known, F.col("old"))).alias("_olds"), F.sum(F.when(known, F.col("new"))).alias("_news"))
    gap = F.abs(F.try_divide(F.col("before_old") + F.col("old"), F.col("_olds"))
                - F.try_divide(F.col("before_new") + F.col("new"), F.col("_news")))
    distance = (prefix_sums(present, "value", ["old", "new"]).crossJoin(F.broadcast(totals))
                .agg(F.max(gap).alias("distance")))
    headway_drift = totals.crossJoin(distance).select(
        F.lit("headway_sec").alias("feature"), "missing_old", "missing_new",
        F.lit(None).cast("double").alias("unseen_share"), "distance")
    # A roster without rides has no row for a category; every feature gets one.
    features = spark.createDataFrame([(f,) for f in C.FEATURES], "feature string")
    return features.join(discrete_drift.unionByName(headway_drift), "feature", "left")


def delivery_status(roster: DataFrame, rider_types: DataFrame, holidays: DataFrame) -> DataFrame:
    """Roster rows with ``status``: the first column rule broken, or 'ok'."""
    known = rider_types.select(F.col("usertype_code").alias("_known")).distinct()
    rows = roster.withColumn("_date", F.to_date("board_datetime"))
    rows = TP.with_holiday(rows, holidays, "_date", "_holiday").join(
        sized_broadcast(known), F.col("usertype_code") == F.col("_known"), "left")

    def broken(rule: Column) -> Column:
        """True unless the rule holds; a NULL does not hold."""
        return ~F.coalesce(rule, F.lit(False))

    seconds = F.col("standing_seconds")
    status = (
        F.when(broken(F.col("bus_type_code").isin(*C.CITY_BUS_CODES)), "bad_bus_type")
        .when(broken(F.col("seat_capacity") == C.seats_for_code("bus_type_code")), "bad_seats")
        .when(F.col("_known").isNull(), "bad_rider_type")
        .when(broken((F.col("weekday") == C.weekday_label())
                     & (F.col("hour") == F.hour("board_datetime"))), "bad_calendar")
        .when(broken(F.col("is_holiday") == F.col("_holiday")), "bad_holiday")
        .when(broken(F.col("is_standing").isin("Y", "N")), "bad_label")
        .when(broken((seconds >= 0) & ~F.isnan(seconds)
                     & ((F.col("is_standing") == "Y") | (seconds == 0))), "bad_seconds")
        .when(F.col("alight_stop_id").isNull(), "no_alight_stop").otherwise("ok"))
    return rows.withColumn("status", status).drop("_date", "_holiday", "_known")


def validate_roster_delivery(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Status of each delivered ride.  Below ``out_path``, ``rides/accepted=true``
    holds the good rides, ``rides/accepted=false`` the quarantined ones, and
    ``report`` the rides per service day and status."""
    t = Tables(spark, data_dir)
    out = out_path or fresh_path(spark, "roster_delivery")
    rides = (delivery_status(t.roster, t.rider_types, t.holidays)
             .groupBy(*ROSTER.fieldNames(), "status").agg(F.count(F.lit(1)).alias("copies"))
             .withColumn("accepted", F.col("status") == "ok"))
    rides.write.partitionBy("accepted").parquet(f"{out}/rides")
    written = spark.read.parquet(f"{out}/rides")
    written.groupBy("service_date", "status").agg(F.count(F.lit(1)).alias("rides")).write.parquet(
        f"{out}/report")
    log.info("roster delivery checked; rides and report are in %s", out)
    return written.select("ride_id", "service_date", "status", "copies")


def metres_between(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Great-circle distance (haversine)."""
    a, b = F.radians(lat_a), F.radians(lat_b)
    h = (F.pow(F.sin((b - a) / 2), 2)
         + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2))
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def infer_missing_alightings(spark: SparkSession, data_dir: str, walk_m: float = WALK_M) -> DataFrame:
    """Where riders without a tap-off probably got out: the stop of their trip
    that is nearest to their next boarding on the same day.

    A rider is compared with the stops of the trip, not with its other riders.
    """
    t = Tables(spark, data_dir)
    trip = ["vehicle_id", "depart_datetime"]
    taps = TP.distinct_taps(t.card_taps, ["card_id", *trip, "board_datetime", "board_stop_id",
                                          "alight_stop_id", "alight_datetime"])
    # By card and day, so that a card with very many taps is split.
    day = Window.partitionBy("card_id", F.to_date("board_datetime")).orderBy("board_datetime", "tap_id")
    next_stop = F.when(F.col("card_id").isNotNull() & F.col("board_datetime").isNotNull(),
                       F.lead("board_stop_id").over(day))
    riders = (taps.withColumn("next_stop_id", next_stop)
              .where("alight_stop_id IS NULL AND vehicle_id IS NOT NULL AND depart_datetime IS NOT NULL")
              .select("tap_id", *trip, "board_datetime", "next_stop_id"))
    places = t.stops.where((F.abs("lat") < float("inf")) & (F.abs("lon") < float("inf")))
    exits = (taps.where("alight_stop_id IS NOT NULL AND alight_datetime IS NOT NULL")
             .groupBy(*trip, F.col("alight_stop_id").alias("stop_id"))
             .agg(F.collect_set("alight_datetime").alias("times"))
             .join(sized_broadcast(places.select("stop_id", "lat", "lon")), "stop_id"))
    targets = places.select(F.col("stop_id").alias("next_stop_id"), F.col("lat").alias("next_lat"),
                            F.col("lon").alias("next_lon"))
    pairs = riders.join(sized_broadcast(targets), "next_stop_id", "left").join(exits, trip, "left")
    pairs = (pairs.withColumn("at", F.array_min(F.filter("times", lambda x: x > F.col("board_datetime"))))
             .withColumn("metres", metres_between("lat", "lon", "next_lat", "next_lon")))
    nearest = F.min(F.when(F.col("at").isNotNull() & (F.col("metres") <= walk_m),
                           F.struct("metres", "stop_id", "at")))
    return pairs.groupBy("tap_id", "next_stop_id").agg(nearest.alias("best")).select(
        "tap_id", "next_stop_id", F.col("best.stop_id").alias("inferred_stop_id"),
        F.col("best.metres").alias("distance_m"), F.col("best.at").alias("inferred_alight_datetime"))
