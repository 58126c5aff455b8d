"""Declared schemas and readers for the input tables.

Schemas are declared rather than inferred, so a job fails early on a changed
feed and Parquet column pruning and filter pushdown apply from the first
operator.  A table is a Parquet file or folder named ``<name>.parquet`` below
a data folder; daily roster files are read with :func:`read_daily_roster`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _TS, _D = T.StringType(), T.LongType(), T.TimestampNTZType(), T.DateType()
_F, _B, _DBL, _BOOL = T.FloatType(), T.ByteType(), T.DoubleType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CARD_TAPS = _schema(
    ("tap_id", _L), ("card_id", _L), ("board_datetime", _TS), ("settle_id", _S),
    ("transport_code", _S), ("route_id", _S), ("vehicle_id", _S), ("depart_datetime", _TS),
    ("board_stop_id", _S), ("alight_stop_id", _S), ("alight_datetime", _TS),
    ("usertype_code", _S), ("ingest_ts", _TS))

ROSTER = _schema(
    ("ride_id", _L), ("service_date", _D), ("trip_round_id", _S), ("route_id", _S),
    ("board_stop_id", _S), ("alight_stop_id", _S), ("board_datetime", _TS), ("weekday", _S),
    ("hour", _B), ("is_holiday", _BOOL), ("weather", _S), ("headway_sec", _F),
    ("bus_type_code", _S), ("bus_type_name", _S), ("seat_capacity", _B),
    ("usertype_code", _S), ("usertype_name", _S), ("is_standing", _S),
    ("standing_seconds", _F))

SCAN_REQUESTS = _schema(
    ("request_id", _L), ("requested_at", _TS), ("route_id", _S), ("board_stop_id", _S),
    ("alight_stop_id", _S), ("board_datetime", _TS), ("usertype_code", _S),
    ("weather", _S), ("headway_sec", _F))

TRANSPORT_CODES = _schema(
    ("transport_code", _S), ("settle_id", _S), ("mode", _S), ("type_name", _S),
    ("seat_capacity", _B))

RIDER_TYPES = _schema(("usertype_code", _S), ("usertype_name", _S))

STOPS = _schema(("stop_id", _S), ("area_id", _S), ("stop_name", _S), ("lat", _DBL), ("lon", _DBL))

HOLIDAYS = _schema(("holiday_date", _D), ("holiday_name", _S))

WEATHER_OBS = _schema(("area_id", _S), ("observed_at", _TS), ("weather", _S), ("temperature_c", _F))

SCHEMAS = {
    "card_taps": CARD_TAPS,
    "roster": ROSTER,
    "scan_requests": SCAN_REQUESTS,
    "transport_codes": TRANSPORT_CODES,
    "rider_types": RIDER_TYPES,
    "stops": STOPS,
    "holidays": HOLIDAYS,
    "weather_obs": WEATHER_OBS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` below ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> int:
    """A number that changes when the table's files do.  Lists them without reading them."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(table_path(data_dir, name)))
    return files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]


class Tables:
    """Lazy access to the input tables of one data folder.

    ``Tables(spark, d).card_taps`` reads ``d/card_taps.parquet``; nothing is
    scanned until an action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def read_daily_roster(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """The rows of the named daily roster files in ``folder``.

    The folder is listed once, whatever the number of files, and others are not opened.
    """
    return spark.read.schema(ROSTER).parquet(folder).where(F.col("_metadata.file_name").isin(names))
