"""When trips reach stops: usual running times, and the next vehicle after a given time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.operators.seating import TRIP_KEY


def stop_visits(rides: DataFrame) -> DataFrame:
    """Seconds from departure until each trip reaches each stop of a route.

    A trip reaches a stop when its first rider boards or alights there.  An
    alighting without a stop, or not after its boarding, tells nothing.
    """
    board = F.struct(F.col("board_stop_id").alias("stop_id"), F.col("board_datetime").alias("at"))
    alight = F.struct(F.col("alight_stop_id").alias("stop_id"), F.col("alight_datetime").alias("at"))
    seen = rides.withColumn("visit", F.explode(F.array(
        board, F.when(F.col("alight_datetime") > F.col("board_datetime"), alight))))
    return (seen.where(F.col("visit.stop_id").isNotNull())
            .groupBy("route_id", F.col("visit.stop_id").alias("stop_id"), *TRIP_KEY)
            .agg(F.min("visit.at").alias("reached"))
            .withColumn("seconds", C.seconds_between("depart_datetime", "reached")))


def stop_order(visits: DataFrame) -> DataFrame:
    """Stops of each route by their median running time, with the trips behind it.

    Equal running times are counted first, so a busy stop sends one row for each
    different time and not one for each trip.
    """
    stop = ["route_id", "stop_id"]
    counts = visits.groupBy(*stop, "seconds").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy(*stop).orderBy("seconds").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.withColumn("end", F.sum("n").over(upto))
              .withColumn("trips", F.sum("n").over(Window.partitionBy(*stop))))

    def at(rank: Column) -> Column:
        return F.max(F.when((rank >= F.col("end") - F.col("n")) & (rank < F.col("end")), F.col("seconds")))
    medians = ranked.groupBy(*stop, "trips").agg(
        ((at(F.floor((F.col("trips") - 1) / 2)) + at(F.floor(F.col("trips") / 2))) / 2).alias("median_seconds"))
    # One row per stop of a route.
    place = F.row_number().over(Window.partitionBy("route_id").orderBy("median_seconds", "stop_id"))
    return medians.select(*stop, place.alias("stop_order"), "trips", "median_seconds")


def boarded_vehicles(roster: DataFrame) -> DataFrame:
    """Each trip's arrival at each stop of a route, who boarded it there, and how many of them stood."""
    trip = ["route_id", "board_stop_id", "trip_round_id"]
    rides = roster.groupBy(*trip, "ride_id").agg(
        F.min("board_datetime").alias("at"), F.max(C.standing_label()).alias("stood"))
    return rides.groupBy(*trip).agg(F.min("at").alias("arrival"), F.count(F.lit(1)).alias("boarded"),
                                    F.sum("stood").cast("long").alias("standing"))


def with_next_vehicle(requests: DataFrame, vehicles: DataFrame) -> DataFrame:
    """``requests`` with the first vehicle at or after ``board_datetime``, on its route, stop and date.

    Adds ``trip_round_id``, ``arrival``, ``boarded`` and ``standing``, NULL when no
    vehicle came.  Requests and vehicles of one stop and date are put in order
    together, latest first, and each request takes the vehicle last met, so nothing
    is paired.
    """
    found = ["trip_round_id", "arrival", "boarded", "standing"]
    keys = ["route_id", "board_stop_id"]
    asked = requests.select(*keys, F.col("board_datetime").alias("at"), F.struct(*requests.columns).alias("request"))
    came = vehicles.select(*keys, F.col("arrival").alias("at"), F.struct(*found).alias("vehicle"))
    line = (Window.partitionBy(*keys, F.to_date("at"))
            .orderBy(F.col("at").desc(), F.col("vehicle").isNotNull().desc(), F.col("vehicle.trip_round_id").desc())
            .rowsBetween(Window.unboundedPreceding, 0))
    return (asked.unionByName(came, allowMissingColumns=True)
            .withColumn("next", F.last("vehicle", ignorenulls=True).over(line))
            .where(F.col("request").isNotNull())
            .select("request.*", *[F.col(f"next.{c}").alias(c) for c in found]))
