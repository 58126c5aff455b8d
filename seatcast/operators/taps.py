"""Operators on raw card taps: de-duplication, naming, filtering, enrichment.

Raw taps arrive with exact repeats and re-sends that differ only in
``ingest_ts``.  :func:`distinct_taps` collapses them with one hash
aggregation over the projected columns (partial aggregation runs map-side,
so repeats never cross the network twice).  Lookups join small checked
tables by broadcast, so the tap table itself is never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast

def distinct_taps(taps: DataFrame, columns: Sequence[str] | None = None,
                  with_arrival: bool = False) -> DataFrame:
    """One row per ``tap_id`` over ``columns`` (tap_id is always kept).

    Repeats of a tap are exact copies or re-sends with a later ``ingest_ts``;
    when a re-send differs (a tap-off filled in later, say) the latest
    arrival wins.  One aggregation keyed by tap_id does this, with partial
    aggregation before the shuffle.  With ``with_arrival`` the result also
    carries ``first_ingest_ts`` (earliest arrival) and ``copies`` (input rows).
    """
    cols = [c for c in (columns or taps.columns) if c not in ("tap_id", "ingest_ts")]
    aggs = [F.max_by(F.struct(*cols), F.col("ingest_ts")).alias("_latest")] if cols else []
    if with_arrival:
        aggs += [F.min("ingest_ts").alias("first_ingest_ts"), F.count(F.lit(1)).alias("copies")]
    if not aggs:
        return taps.select("tap_id").distinct()
    out = taps.groupBy("tap_id").agg(*aggs)
    extra = ["first_ingest_ts", "copies"] if with_arrival else []
    return out.select("tap_id", *[F.col(f"_latest.{c}").alias(c) for c in cols], *extra)


def keep_city_buses(taps: DataFrame, code: str = "transport_code") -> DataFrame:
    """Village, trunk and branch bus taps only (exact code match)."""
    return taps.where(F.col(code).isin(*C.CITY_BUS_CODES))


def city_bus_taps(taps: DataFrame) -> DataFrame:
    """Distinct city-bus taps with the ride columns and ``bus_type_code``."""
    cols = ["tap_id", "route_id", "vehicle_id", "depart_datetime", "board_stop_id",
            "alight_stop_id", "board_datetime", "alight_datetime", "usertype_code",
            "transport_code"]
    return (distinct_taps(keep_city_buses(taps), cols)
            .withColumnRenamed("transport_code", "bus_type_code"))


def with_bus_type(taps: DataFrame, transport_codes: DataFrame,
                  code: str = "bus_type_code") -> DataFrame:
    """Attach ``bus_type_name`` and ``seat_capacity`` from the code table."""
    types = transport_codes.select(
        F.col("transport_code").alias(code),
        F.col("type_name").alias("bus_type_name"),
        F.col("seat_capacity").cast("tinyint").alias("seat_capacity"))
    return taps.join(sized_broadcast(types), code, "left")


def with_rider_type(taps: DataFrame, rider_types: DataFrame) -> DataFrame:
    """Attach ``usertype_name``; unknown codes keep the tap with a NULL name."""
    return taps.join(sized_broadcast(rider_types.select("usertype_code", "usertype_name")),
                     "usertype_code", "left")


def flag_vulnerable(taps: DataFrame, code: str = "usertype_code") -> DataFrame:
    """``is_vulnerable`` for child, senior and disabled riders; drops nothing."""
    return taps.withColumn("is_vulnerable", C.is_vulnerable(code))


def with_calendar(taps: DataFrame, ts: str = "board_datetime") -> DataFrame:
    """``board_date``, ``weekday`` (MON..SUN) and ``hour`` of the boarding time."""
    return (taps.withColumn("board_date", F.to_date(F.col(ts)))
            .withColumn("weekday", C.weekday_label(ts))
            .withColumn("hour", F.hour(F.col(ts)).cast("tinyint")))


def with_trip_id(taps: DataFrame) -> DataFrame:
    """``trip_round_id`` from vehicle and departure (NULL if either is NULL)."""
    return taps.withColumn("trip_round_id", C.trip_round_id())


def with_holiday(taps: DataFrame, holidays: DataFrame, date_col: str = "board_date",
                 out: str = "is_holiday") -> DataFrame:
    """True when ``date_col`` is a listed holiday; a date listed twice counts once."""
    dates = (holidays.select(F.col("holiday_date").alias("_hday")).distinct()
             .withColumn("_is_hday", F.lit(True)))
    joined = taps.join(sized_broadcast(dates), F.col(date_col) == F.col("_hday"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_is_hday"), F.lit(False))).drop("_hday", "_is_hday")


def weather_intervals(weather_obs: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Observations turned into validity intervals per area.

    Weather is trimmed and lower-cased; observations sharing a time keep the
    smallest value.  An observation is valid from its time until the next
    observation of the area or ``max_age_hours`` later, whichever is first.
    Each interval is repeated once per hour bucket it touches, so taps can
    find it with an equi-join on (area, hour) instead of a range join.
    The table is bounded by areas x hours, not by ride volume.
    """
    from pyspark.sql import Window

    obs = (weather_obs
           .select("area_id", "observed_at", F.lower(F.trim(F.col("weather"))).alias("weather"))
           .groupBy("area_id", "observed_at").agg(F.min("weather").alias("weather")))
    w = Window.partitionBy("area_id").orderBy("observed_at")
    horizon = F.make_dt_interval(F.lit(0), F.lit(max_age_hours))
    iv = (obs.withColumn("next_at", F.lead("observed_at").over(w))
          .withColumn("max_at", F.col("observed_at") + horizon))
    start_hour = F.date_trunc("hour", F.col("observed_at"))
    end_hour = F.date_trunc("hour", F.least(F.coalesce(F.col("next_at"), F.col("max_at")),
                                            F.col("max_at")))
    return iv.withColumn(
        "hour_bucket",
        F.explode(F.sequence(start_hour, end_hour, F.make_dt_interval(F.lit(0), F.lit(1)))))


def with_area(taps: DataFrame, stops: DataFrame, stop_col: str = "board_stop_id") -> DataFrame:
    """``area_id`` of the stop whose id equals ``stop_col`` exactly, else NULL."""
    areas = stops.select(F.col("stop_id").alias("_stop"), "area_id")
    return (taps.join(sized_broadcast(areas), F.col(stop_col) == F.col("_stop"), "left")
            .drop("_stop"))


def with_weather(taps: DataFrame, stops: DataFrame, weather_obs: DataFrame,
                 max_age_hours: int = 3, ts: str = "board_datetime") -> DataFrame:
    """As-of join: weather at boarding in the boarding stop's area.

    Adds ``area_id``, ``observed_at`` (latest observation at or before the
    boarding time and at most ``max_age_hours`` old) and ``weather``.  The
    interval table is broadcast after a size check; taps are never shuffled.
    """
    iv = weather_intervals(weather_obs, max_age_hours).select(
        F.col("area_id").alias("_area"), "hour_bucket",
        F.col("observed_at"), F.col("next_at").alias("_next"), F.col("max_at").alias("_max"),
        F.col("weather"))
    t = with_area(taps, stops).withColumn("_bucket", F.date_trunc("hour", F.col(ts)))
    cond = ((F.col("area_id") == F.col("_area")) & (F.col("_bucket") == F.col("hour_bucket"))
            & (F.col(ts) >= F.col("observed_at")) & (F.col(ts) <= F.col("_max"))
            & (F.col("_next").isNull() | (F.col(ts) < F.col("_next"))))
    return (t.join(sized_broadcast(iv), cond, "left")
            .drop("_area", "hour_bucket", "_next", "_max", "_bucket"))


# Validation rules in the order they are checked; the first broken rule names the status.
VALIDATION_RULES = ("missing_trip", "not_city_bus", "unknown_rider_type", "no_tap_out",
                    "bad_alight_time")


def validate_taps(taps: DataFrame, rider_types: DataFrame) -> DataFrame:
    """One row per tap with ``status``: 'ok' or the first rule it breaks.

    Also ``copies`` (input rows of the tap) and ``first_ingest_ts``.  Other
    tap columns are kept so 'ok' rows can be written as the clean table and
    the rest as quarantine.
    """
    known = (rider_types.select(F.col("usertype_code").alias("_known_code")).distinct()
             .withColumn("_known", F.lit(True)))
    t = distinct_taps(taps, with_arrival=True)
    t = t.join(sized_broadcast(known), F.col("usertype_code") == F.col("_known_code"), "left")
    status = (F.when(F.col("vehicle_id").isNull() | F.col("depart_datetime").isNull(), "missing_trip")
              .when(~F.coalesce(F.col("transport_code").isin(*C.CITY_BUS_CODES), F.lit(False)),
                    "not_city_bus")
              .when(F.col("_known").isNull(), "unknown_rider_type")
              .when(F.col("alight_stop_id").isNull() | F.col("alight_datetime").isNull(), "no_tap_out")
              .when(F.col("alight_datetime") <= F.col("board_datetime"), "bad_alight_time")
              .otherwise("ok"))
    return t.withColumn("status", status).drop("_known_code", "_known")


def earliest_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``: its earliest ``requested_at`` copy.

    Retried scans repeat the id with a later arrival time.  One aggregation
    keyed by request_id picks the earliest, with partial aggregation first.
    """
    cols = [c for c in requests.columns if c != "request_id"]
    return (requests.groupBy("request_id")
            .agg(F.min_by(F.struct(*cols), F.col("requested_at")).alias("_first"))
            .select("request_id", *[F.col(f"_first.{c}").alias(c) for c in cols]))
