"""Schemas of task results, and intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from seatcast.session import fresh_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage and survives lost executors, as the files lie below
    ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_columns(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` with the columns of ``ddl`` after its own."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])
