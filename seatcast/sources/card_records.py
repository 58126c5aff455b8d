"""Import of raw card records: delimited text with numbered fields.

One pass over the files reads every record as text, types the fields the library uses and
writes both kinds of record: those that can be used as a typed table, the others with
their fields unchanged as a quarantine.

    <out>/readable=true/    tap_id, board_datetime, route_id, ...
    <out>/readable=false/   record: all fields as they were, and ``malformed``, the whole
                            record where it does not have the expected fields

Fields may be quoted, and then hold separators, doubled quotes and line breaks.  As a line
break may be text, one task reads each file; deliver large histories as many files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# Numbered fields that the library uses: boarding time, route, settlement company,
# boarding stop, alighting stop, rider type, transport code.
FIELD_NAMES = {
    9: "board_datetime",
    24: "route_id",
    25: "settle_id",
    28: "board_stop_id",
    30: "alight_stop_id",
    34: "usertype_code",
    45: "transport_code",
}
# The fields of a record file, in order.  Files with further fields pass their own list.
FILE_FIELDS = ("tap_id", *(f"field_{n}" for n in FIELD_NAMES))
MALFORMED = "malformed"

TYPED = T.StructType([T.StructField("tap_id", T.LongType()), T.StructField("board_datetime", T.TimestampNTZType()),
                      *(T.StructField(name, T.StringType()) for name in FIELD_NAMES.values()
                        if name != "board_datetime")])


@dataclass(frozen=True)
class ImportReport:
    readable: int
    quarantined: int


def read_records(spark: SparkSession, path: str, fields: Sequence[str] = FILE_FIELDS,
                 separator: str = ",") -> DataFrame:
    """All records as text, one column per field, exactly as written.

    ``malformed`` holds the text of a record with too few or too many fields.
    """
    schema = T.StructType([T.StructField(name, T.StringType()) for name in (*fields, MALFORMED)])
    return (spark.read.schema(schema).option("sep", separator).option("quote", '"').option("escape", '"')
            # A set line end keeps other line breaks inside fields as they are.
            .option("multiLine", True).option("lineSep", "\n").option("maxCharsPerColumn", -1)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", MALFORMED).csv(path))


def local_time(text: Column) -> Column:
    """The time that 14 digits name, yyyyMMddHHmmss; NULL where there is no such time."""
    parts = F.regexp_replace(text, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3 $4:$5:$6")
    return F.when(text.rlike(r"\A\d{14}\z"), parts.try_cast("timestamp_ntz"))


def typed_records(records: DataFrame) -> DataFrame:
    """The named, typed fields of each record, and ``readable``.

    A record is readable when it has the expected fields, a whole-number ``tap_id`` and a real
    boarding time.  Empty text becomes NULL; all other text stays as it is.
    """
    columns = {name: F.nullif(F.col(f"field_{n}"), F.lit("")) for n, name in FIELD_NAMES.items()}
    columns["board_datetime"] = local_time(columns["board_datetime"])
    columns["tap_id"] = F.when(F.col("tap_id").rlike(r"\A-?\d+\z"), F.col("tap_id").try_cast("bigint"))
    readable = F.col(MALFORMED).isNull() & columns["tap_id"].isNotNull() & columns["board_datetime"].isNotNull()
    return records.select(*[columns[name].alias(name) for name in TYPED.names], readable.alias("readable"),
                          F.when(~readable, F.struct(*records.columns)).alias("record"))


def import_records(spark: SparkSession, path: str, out: str, fields: Sequence[str] = FILE_FIELDS,
                   separator: str = ",") -> ImportReport:
    """Write the records below ``path`` to ``out``, readable ones typed and the others unchanged."""
    counted = Observation("card records")
    rows = typed_records(read_records(spark, path, fields, separator)).observe(
        counted, F.count_if("readable").alias("readable"), F.count_if(~F.col("readable")).alias("quarantined"))
    rows.write.partitionBy("readable").parquet(out)
    report = ImportReport(**counted.get)
    log.info("%s: %d records imported, %d quarantined", path, report.readable, report.quarantined)
    return report


def written(spark: SparkSession, out: str, schema: T.StructType, readable: bool) -> DataFrame:
    whole = T.StructType([*schema, T.StructField("readable", T.BooleanType())])
    return spark.read.schema(whole).parquet(out).where(F.col("readable") == readable).drop("readable")


def imported(spark: SparkSession, out: str) -> DataFrame:
    """The typed table of an import."""
    return written(spark, out, TYPED, True)


def quarantined(spark: SparkSession, out: str, fields: Sequence[str] = FILE_FIELDS) -> DataFrame:
    """The records of an import that can't be used, with their fields unchanged."""
    record = T.StructType([T.StructField(name, T.StringType()) for name in (*fields, MALFORMED)])
    return written(spark, out, T.StructType([T.StructField("record", record)]), False).select("record.*")
