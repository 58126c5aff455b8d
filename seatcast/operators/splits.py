"""Train / validation splits: temporal, and exact-quota seeded random splits.

The random splits hold out exactly ``ceil(f * n)`` rows, shared among classes
by largest remainder, and choose rows by a seeded md5 of ``ride_id``: the
same rows on every run and under any partitioning.

A global rank over the whole table would put every row of a class in one
task.  Instead rows are bucketed by the leading hex digits of their order
key, and running totals of the bucket counts find the one bucket per class
in which the quota is reached.  Earlier buckets are held out whole, later ones
not at all; only the rows of that bucket are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C

# 16**5 order-key buckets: the bucket table stays ~1M rows per class at most,
# and the straddling bucket holds about n / 1M rows.
BUCKET_HEX_DIGITS = 5


def temporal_split(df: DataFrame, cutoff: str = C.TEMPORAL_CUTOFF,
                   ts: str = "board_datetime") -> DataFrame:
    """``is_valid`` false strictly before the cutoff, true otherwise (NULL too)."""
    return df.withColumn("is_valid", ~C.is_training(ts, cutoff))


def class_quotas(counts: DataFrame, fraction: float, cls: str = "_cls") -> DataFrame:
    """Validation quota per class: floor(f * n_c) plus largest-remainder seats.

    ``counts`` has one row per class with column ``n``.  The total is
    ``ceil(f * n)``; ties in remainder go to the larger class value.
    Decimal arithmetic keeps f * n exact.
    """
    f = F.lit(str(fraction)).cast("decimal(20,10)")
    exact = F.col("n").cast("decimal(38,10)") * f
    q = counts.withColumn("_base", F.floor(exact)).withColumn("_rem", exact - F.col("_base"))
    everything = Window.partitionBy()
    total = F.ceil(F.sum(F.col("n").cast("decimal(38,10)")).over(everything) * f)
    extra = total - F.sum("_base").over(everything)
    order = Window.orderBy(F.col("_rem").desc(), F.col(cls).desc())
    return (q.withColumn("_extra", extra)
            .withColumn("_pos", F.row_number().over(order))
            .withColumn("quota", (F.col("_base") + F.when(F.col("_pos") <= F.col("_extra"), 1)
                                  .otherwise(0)).cast("bigint"))
            .select(cls, "n", "quota"))


def quota_split(df: DataFrame, fraction: float = 0.2, seed: int | str = 42, cls: str | None = None,
                key: str = "ride_id", out: str = "is_valid") -> DataFrame:
    """Seeded exact-quota split; stratified by ``cls`` when given.

    Adds ``out``: true for the first ``quota`` rows of each class in
    (md5(seed, key), key) order.  Copies of a row share an order key; they
    are interchangeable, so which copy falls on which side does not matter.
    """
    cls_col = F.col(cls) if cls else F.lit(0)
    okey = C.seeded_order_key(seed, key)
    rows = (df.withColumn("_cls", cls_col).withColumn("_okey", okey)
            .withColumn("_bucket", C.seeded_bucket(F.col("_okey"), BUCKET_HEX_DIGITS)))
    buckets = rows.groupBy("_cls", "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    per_class = buckets.groupBy("_cls").agg(F.sum("_cnt").alias("n"))
    quotas = class_quotas(per_class, fraction)
    running = Window.partitionBy("_cls").orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_cnt").over(running), F.lit(0))
    # One row per class: the bucket that reaches the quota, and its rows still to hold out.
    cuts = (buckets.withColumn("_before", before).join(F.broadcast(quotas), "_cls")
            .where((F.col("_before") < F.col("quota")) & (F.col("_before") + F.col("_cnt") >= F.col("quota")))
            .select("_cls", F.col("_bucket").alias("_cut"), (F.col("quota") - F.col("_before")).alias("_room")))
    tagged = rows.join(F.broadcast(cuts), "_cls", "left")
    at_cut = F.coalesce(F.col("_bucket") == F.col("_cut"), F.lit(False))
    # A class without a cut has a quota of 0.
    decided = tagged.where(~at_cut).withColumn(out, F.coalesce(F.col("_bucket") < F.col("_cut"), F.lit(False)))
    in_bucket = Window.partitionBy("_cls", "_bucket").orderBy("_okey", key)
    ranked = tagged.where(at_cut).withColumn(out, F.row_number().over(in_bucket) <= F.col("_room"))
    drop = ["_cls", "_okey", "_bucket", "_cut", "_room"]
    return decided.drop(*drop).unionByName(ranked.drop(*drop))
