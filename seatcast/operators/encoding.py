"""Category dictionaries and feature encoding.

A dictionary maps each categorical value, as an exact string, to a dense
zero-based code in binary string order.  It is derived from the data with a
distributed distinct, so it costs one aggregation; its size is bounded by
the number of routes and stops, not by ride volume.  Unseen and NULL values
share one extra code equal to the feature's number of categories.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast


def category_values(rows: DataFrame, features: Sequence[str] = C.CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct non-NULL (feature, value) pairs; values kept as exact strings."""
    long = rows.select(*[F.col(f).cast("string").alias(f) for f in features]).unpivot(
        [], list(features), "feature", "value")
    return long.where(F.col("value").isNotNull()).distinct()


def category_dictionary(rows: DataFrame,
                        features: Sequence[str] = C.CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, value, code): dense codes from 0 in binary string order."""
    w = Window.partitionBy("feature").orderBy("value")
    return (category_values(rows, features)
            .withColumn("code", (F.row_number().over(w) - 1).cast("int")))


def cardinalities(dictionary: DataFrame) -> DataFrame:
    """(feature, categories): the number of codes per feature."""
    return dictionary.groupBy("feature").agg(F.count(F.lit(1)).alias("categories"))


def encode(rows: DataFrame, dictionary: DataFrame,
           features: Sequence[str] = C.CATEGORICAL_FEATURES) -> DataFrame:
    """Replace each categorical by its code; NULL or unseen values get the
    feature's extra code (its number of categories).  Other columns pass."""
    dictionary = dictionary.select("feature", "value", "code")
    out = rows
    for f in features:
        codes = dictionary.where(F.col("feature") == f).select(
            F.col("value").alias(f"_v_{f}"), F.col("code").alias(f"_c_{f}"))
        # Always one row, also for a feature without any category.
        size = codes.agg(F.count(F.lit(1)).alias(f"_n_{f}"))
        out = (out.join(sized_broadcast(codes), F.col(f).cast("string") == F.col(f"_v_{f}"), "left")
               .crossJoin(F.broadcast(size)))
        out = out.withColumn(f, F.coalesce(F.col(f"_c_{f}"), F.col(f"_n_{f}").cast("int"))).drop(
            f"_v_{f}", f"_c_{f}", f"_n_{f}")
    return out


def first_unknown(rows: DataFrame, dictionaries: Sequence[DataFrame],
                  features: Sequence[str] = C.CATEGORICAL_FEATURES, out: str = "reason") -> DataFrame:
    """Add ``out``: the first feature whose value is NULL or missing from any
    of the dictionaries, NULL when every dictionary knows every value."""
    known = None
    for d in dictionaries:
        vals = d.select("feature", "value").distinct()
        known = vals if known is None else known.join(vals, ["feature", "value"], "left_semi")
    known = known.withColumn("_known", F.lit(True))
    res = rows
    for f in features:
        k = known.where(F.col("feature") == f).select(
            F.col("value").alias(f"_kv_{f}"), F.col("_known").alias(f"_k_{f}"))
        res = res.join(sized_broadcast(k), F.col(f).cast("string") == F.col(f"_kv_{f}"), "left")
    reason = None
    for f in features:
        cond = F.col(f"_k_{f}").isNull()
        reason = F.when(cond, F.lit(f)) if reason is None else reason.when(cond, F.lit(f))
    drop = [c for f in features for c in (f"_kv_{f}", f"_k_{f}")]
    return res.withColumn(out, reason).drop(*drop)
