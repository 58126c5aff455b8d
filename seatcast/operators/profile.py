"""Profiles printed before training: missing values, class balance, split sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatcast.functions import columns as C
from seatcast.operators.roster import drop_unalighted, with_label


def null_profile(df: DataFrame, nan_columns=("headway_sec", "standing_seconds")) -> DataFrame:
    """One row per column: total rows and missing values (NaN too where listed).

    A single aggregation pass computes every count; ``unpivot`` turns the
    one-row result into a row per column.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if f.name in nan_columns and isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            miss = miss | F.isnan(F.col(f.name))
        aggs.append(F.count_if(miss).alias(f"m_{f.name}"))
    wide = df.agg(*aggs)
    long = wide.unpivot("rows", [f"m_{f.name}" for f in df.schema.fields], "column_name", "missing")
    return long.select(F.expr("substring(column_name, 3)").alias("column_name"), "rows", "missing")


def class_balance(roster: DataFrame) -> DataFrame:
    """Clean rows per label with their share, most frequent first."""
    counts = with_label(drop_unalighted(roster)).groupBy("y_standing").agg(
        F.count(F.lit(1)).alias("rows"))
    # The grouped result has one row per class, so an unpartitioned window is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("rows") / total)
            .orderBy(F.col("rows").desc(), "y_standing"))


def split_summary(roster: DataFrame) -> DataFrame:
    """Per temporal split: rows for A, standing riders, rows for B and their mean time."""
    y = C.standing_label() == 1
    b = y & F.col("standing_seconds").isNotNull()
    return (drop_unalighted(roster)
            .withColumn("is_valid", ~C.is_training())
            .groupBy("is_valid")
            .agg(F.count(F.lit(1)).alias("rows_a"),
                 F.count_if(y).alias("standing"),
                 F.count_if(b).alias("rows_b"),
                 F.avg(F.when(b, F.col("standing_seconds").cast("double"))).alias(
                     "mean_standing_seconds")))
