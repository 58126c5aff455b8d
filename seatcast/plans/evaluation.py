"""Jobs that judge the models on rides from the cutoff on, which they did not learn from."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast
from seatcast.ml import training as TR
from seatcast.operators import metrics as M
from seatcast.operators.risk import segment_stats
from seatcast.plans.modelling import training_pair
from seatcast.sources.tables import Tables

# Settings compared by :func:`warning_threshold_tradeoffs`, each in rising order.
PROBA_THRESHOLDS = (0.3, 0.5, 0.7)
MEDIUM_SECONDS = (180, 300, 600)
MIN_SUPPORTS = (10, 100)


def judged_rides(spark: SparkSession, data_dir: str, keep) -> DataFrame:
    """Validation rides with ``keep``, model A's ``proba`` and model B's ``seconds`` for every ride."""
    pair = training_pair(spark, data_dir)
    _, valid, _, _ = TR.temporal_frames(Tables(spark, data_dir).roster)
    return TR.score_two_stage(pair.a, pair.b, valid, 0.0, keep=keep)


def quality_by_rider_type(scored: DataFrame, threshold: float = TR.THRESHOLD) -> DataFrame:
    """Both models' quality for each ``usertype_code`` of scored rides."""
    right = (F.col("proba") >= threshold).cast("int") == F.col("y")
    stood = (F.col("y") == 1) & ~F.isnan("standing_seconds")
    error = F.abs(F.col("seconds") - F.col("standing_seconds"))
    rates = scored.groupBy("usertype_code").agg(
        F.count(F.lit(1)).alias("riders"), F.avg("y").alias("standing_share"),
        F.avg(right.cast("int")).alias("accuracy"), F.avg(F.when(stood, error)).alias("mae"))
    return (rates.join(M.roc_auc_by(scored, "usertype_code", "y", "proba"), "usertype_code")
            .select("usertype_code", C.is_vulnerable().alias("is_vulnerable"), "riders", "standing_share",
                    "auc", "accuracy", "mae"))


def model_quality_by_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the models predict as well for children, seniors and disabled riders as for others."""
    return quality_by_rider_type(judged_rides(spark, data_dir, ("usertype_code", "y", "standing_seconds")))


def threshold_tradeoffs(scored: DataFrame) -> DataFrame:
    """Riders at each warning level, precision and recall for every choice of thresholds.

    Rides are first counted by how many thresholds of each kind they pass, at most
    96 groups; the choices are then compared on those counts.
    """
    def passed(conditions):
        return sum((c.cast("int") for c in conditions), F.lit(0))

    bands = scored.groupBy(
        "y", passed(F.col("proba") >= t for t in PROBA_THRESHOLDS).alias("p"),
        passed(F.col("seconds") > t for t in MEDIUM_SECONDS).alias("s"),
        passed(F.coalesce("support", F.lit(0)) >= t for t in MIN_SUPPORTS).alias("n")).agg(F.count(F.lit(1)).alias("rides"))
    choices = [(p, s, n, i, j, k) for (i, p), (j, s), (k, n) in product(
        enumerate(PROBA_THRESHOLDS), enumerate(MEDIUM_SECONDS), enumerate(MIN_SUPPORTS))]
    grid = scored.sparkSession.createDataFrame(
        choices, "proba_threshold double, medium_seconds int, min_support int, i int, j int, k int")
    level = (F.when(F.col("n") <= F.col("k"), "insufficient").when(F.col("p") <= F.col("i"), "low")
             .when(F.col("s") <= F.col("j"), "medium").otherwise("high"))

    def rides(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("rides"))), F.lit(0))

    at = F.col("level")
    warned, stood = at.isin("medium", "high"), F.col("y") == 1
    known = stood & (at != "insufficient")
    return (grid.join(F.broadcast(bands), how="left").withColumn("level", level)
            .groupBy("proba_threshold", "medium_seconds", "min_support")
            .agg(rides(F.lit(True)).alias("riders"),
                 *[rides(at == name).alias(name) for name in ("insufficient", "low", "medium", "high")],
                 F.try_divide(rides(warned & stood), rides(warned)).alias("precision"),
                 F.try_divide(rides(warned & stood), rides(known)).alias("recall")))


def warning_threshold_tradeoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many riders each choice of warning thresholds would warn, and how often rightly."""
    support = segment_stats(Tables(spark, data_dir).roster).select(*C.SEGMENT_KEY, "support")
    scored = judged_rides(spark, data_dir, ("y", *C.SEGMENT_KEY))
    return threshold_tradeoffs(scored.join(sized_broadcast(support), list(C.SEGMENT_KEY), "left"))
