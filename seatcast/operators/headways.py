"""Vehicle headways: seconds between consecutive vehicles at a stop.

A trip's arrival at a stop on a route is the earliest boarding there.  Taps
are first reduced to one row per (route, stop, trip) with a hash
aggregation, so the window that follows sorts trips, not riders; a busy
route only adds trips to its (route, stop, day) partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.operators.seating import TRIP_KEY, trips_only


def trip_arrivals(rides: DataFrame, trip=TRIP_KEY) -> DataFrame:
    """Earliest boarding of each trip at each (route, stop)."""
    return (trips_only(rides, trip)
            .groupBy("route_id", "board_stop_id", *trip)
            .agg(F.min("board_datetime").alias("arrival")))


def with_headway(arrivals: DataFrame, trip=TRIP_KEY) -> DataFrame:
    """``headway_sec`` since the previous arrival on the same route, stop and
    calendar day, ordered by arrival then trip key; NULL for the day's first."""
    w = Window.partitionBy("route_id", "board_stop_id", F.to_date("arrival")).orderBy(
        "arrival", *trip)
    prev = F.lag("arrival").over(w)
    return arrivals.withColumn("headway_sec", C.seconds_between(prev, F.col("arrival")))


def vehicle_headways(rides: DataFrame, trip=TRIP_KEY) -> DataFrame:
    """Per route, stop and trip: arrival time and headway in seconds."""
    return with_headway(trip_arrivals(rides, trip), trip)
