"""Column expressions and domain constants shared by the operators.

Everything here returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transport codes of city buses kept for seat labelling: village 105 and 151,
# trunk 115, branch 120, 121 and 122.
CITY_BUS_CODES = ("105", "151", "115", "120", "121", "122")
# Village buses seat 20 riders; trunk and branch buses seat 25.
VILLAGE_BUS_CODES = ("105", "151")
VILLAGE_SEATS = 20
STANDARD_SEATS = 25
# Rider types the warning serves: child 02, senior 04, disabled 05.
VULNERABLE_CODES = ("02", "04", "05")
# Weekday labels as the roster writes them, Monday first.
WEEKDAY_LABELS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")

# Model features: categoricals first, then numbers, in the order models see them.
CATEGORICAL_FEATURES = ("route_id", "board_stop_id", "alight_stop_id", "weekday", "weather")
NUMERIC_FEATURES = ("hour", "is_holiday", "headway_sec")
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
# Segment key: route, stop pair and boarding hour.
SEGMENT_KEY = ("route_id", "board_stop_id", "alight_stop_id", "hour")
# Training rows board before this local time; the rest validate.
TEMPORAL_CUTOFF = "2024-12-01 00:00:00"
# A service day runs from 04:00 to 04:00 the next morning.
SERVICE_DAY_START_HOUR = 4


def cutoff_literal(cutoff: str = TEMPORAL_CUTOFF) -> Column:
    """The cutoff as a TIMESTAMP_NTZ literal (local wall-clock time)."""
    return F.to_timestamp_ntz(F.lit(cutoff))


def is_training(ts: str = "board_datetime", cutoff: str = TEMPORAL_CUTOFF) -> Column:
    """True strictly before the cutoff; NULL times are not training."""
    return F.coalesce(F.col(ts) < cutoff_literal(cutoff), F.lit(False))


def standing_label(col: str = "is_standing") -> Column:
    """1 when the label is exactly 'Y', else 0 (lower-case and NULL give 0)."""
    return F.col(col).eqNullSafe(F.lit("Y")).cast("int")


def nan_to_null(col: str) -> Column:
    """NULL where a floating column holds NaN; other values unchanged."""
    c = F.col(col)
    return F.when(F.isnan(c), F.lit(None).cast("float")).otherwise(c)


def is_complete(features=FEATURES) -> Column:
    """All features present; a NaN headway counts as missing."""
    cond = F.lit(True)
    for name in features:
        cond = cond & F.col(name).isNotNull()
        if name == "headway_sec":
            cond = cond & ~F.isnan(F.col(name))
    return cond


def seats_for_code(code: str = "transport_code") -> Column:
    """Seats of a city bus from its transport code (20 village, else 25)."""
    return (F.when(F.col(code).isin(*VILLAGE_BUS_CODES), F.lit(VILLAGE_SEATS))
            .otherwise(F.lit(STANDARD_SEATS)).cast("tinyint"))


def weekday_label(ts: str = "board_datetime") -> Column:
    """'MON' .. 'SUN' of a local timestamp, independent of locale settings."""
    # weekday(): 0 = Monday .. 6 = Sunday
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    # Guard NULL explicitly: element_at over a literal array does not return
    # NULL for a NULL index.
    return F.when(F.col(ts).isNotNull(), F.element_at(labels, F.weekday(F.col(ts)) + 1))


def service_date(ts: str = "board_datetime") -> Column:
    """Service day: rides boarding before 04:00 belong to the previous day."""
    return F.to_date(F.col(ts) - F.make_dt_interval(F.lit(0), F.lit(SERVICE_DAY_START_HOUR)))


def month_start(ts: str = "board_datetime") -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(F.col(ts)), "month")


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Wall-clock seconds from ``start`` to ``end``, fractions kept."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e).cast("double") / F.lit(1e6)


def trip_round_id(vehicle: str = "vehicle_id", depart: str = "depart_datetime") -> Column:
    """Trip key ``VEHICLE_yyyyMMddHHmmss``; NULL when either part is NULL."""
    return F.concat(F.col(vehicle), F.lit("_"), F.date_format(F.col(depart), "yyyyMMddHHmmss"))


def is_vulnerable(code: str = "usertype_code") -> Column:
    """Child, senior or disabled rider; unknown codes are not vulnerable."""
    return F.coalesce(F.col(code).isin(*VULNERABLE_CODES), F.lit(False))


def seeded_order_key(seed: int | str, key: str = "ride_id") -> Column:
    """Repeatable pseudo-random sort key of a row: md5 of seed and key.

    It depends only on the seed and the key value, never on partitioning,
    and plain SQL engines compute the same digest.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def seeded_bucket(order_key: Column, hex_digits: int = 4) -> Column:
    """Leading hex digits of a seeded order key as an integer bucket.

    Buckets follow the order of the key, so a global rank is the running
    count of earlier buckets plus the rank inside the bucket.
    """
    return F.conv(F.substring(order_key, 1, hex_digits), 16, 10).cast("int")


def file_salt(key: str | Column, partition_values: int) -> Column:
    """Spread rows of one output partition value over several writer tasks.

    With ``spark.sql.shuffle.partitions`` reduce tasks and ``partition_values``
    distinct values of the output partition column (days, months), each value
    is split by a hash of ``key`` into about shuffle_partitions /
    partition_values files, so no single task writes a whole day.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions")) if spark else 200
    salts = max(1, -(-parts // max(1, partition_values)))
    k = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(k), F.lit(salts))
