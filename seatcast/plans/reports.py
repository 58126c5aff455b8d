"""Report and baseline jobs over the roster and scan requests.

The baselines score validation rides with a group-mean of the training
target (route and hour), which any model must beat; they double as exact,
model-free checks of the metric operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast
from seatcast.operators import metrics as M
from seatcast.operators import reports as RP
from seatcast.operators import roster as R
from seatcast.operators.baseline import group_mean_score
from seatcast.operators.risk import risk_level, segment_stats
from seatcast.plans.roster import request_features
from seatcast.sources.tables import Tables


def vulnerable_standing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often children, seniors and disabled riders stand, and for how long, per route."""
    return RP.vulnerable_standing_exposure(Tables(spark, data_dir).roster)


def headway_regularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of headways per route and hour, with missing counts."""
    return RP.headway_regularity(Tables(spark, data_dir).roster)


def standing_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing share and mean standing time per weather and bus type."""
    return RP.standing_by_weather(Tables(spark, data_dir).roster)


def holiday_standing_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standing share on holidays, weekends and workdays per hour."""
    return RP.holiday_standing_gap(Tables(spark, data_dir).roster)


def monthly_standing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders, standing share and standing hours per bus type and month, with change."""
    return RP.monthly_standing_trend(Tables(spark, data_dir).roster)


def approx_standing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of standing seconds per route."""
    return RP.standing_quantiles(Tables(spark, data_dir).roster)


def _split_rows(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = R.with_label(R.drop_unalighted(roster), "y")
    return rows.where(C.is_training()), rows.where(~C.is_training())


def _standing_rows(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    ss = F.col("standing_seconds")
    rows = (R.drop_unalighted(roster)
            .where((F.col("is_standing") == "Y") & ss.isNotNull() & ~F.isnan(ss)))
    return rows.where(C.is_training()), rows.where(~C.is_training())


def base_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training positive rate, its log-odds, and mean standing seconds."""
    train, _ = _split_rows(Tables(spark, data_dir).roster)
    return M.base_scores(train, "y", "standing_seconds")


def baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC on December rides of the group-mean standing score."""
    train, valid = _split_rows(Tables(spark, data_dir).roster)
    return M.roc_auc(group_mean_score(train, valid, "y", "score"), "y", "score")


def baseline_accuracy(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy on December rides of the group-mean score at the threshold."""
    train, valid = _split_rows(Tables(spark, data_dir).roster)
    scored = group_mean_score(train, valid, "y", "score").withColumn(
        "pred", (F.col("score") >= threshold).cast("int"))
    return M.accuracy(scored, "y", "pred")


def baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE on December standing riders of the group-mean standing seconds."""
    train, valid = _standing_rows(Tables(spark, data_dir).roster)
    return M.mae(group_mean_score(train, valid, "standing_seconds", "pred"), "standing_seconds", "pred")


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on December standing riders of the group-mean standing seconds."""
    train, valid = _standing_rows(Tables(spark, data_dir).roster)
    return M.rmse(group_mean_score(train, valid, "standing_seconds", "pred"), "standing_seconds", "pred")


def baseline_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and squared error of the group-mean baseline on both splits."""
    roster = Tables(spark, data_dir).roster
    rows = R.with_label(R.drop_unalighted(roster), "y").withColumn(
        "split", F.when(C.is_training(), "train").otherwise("valid"))
    train = rows.where(F.col("split") == "train")
    standing_train = train.where((F.col("y") == 1) & F.col("standing_seconds").isNotNull())
    scored = group_mean_score(train, rows, "y", "p")
    scored = group_mean_score(standing_train, scored, "standing_seconds", "s")
    b_row = (F.col("y") == 1) & F.col("standing_seconds").isNotNull()
    err = F.col("standing_seconds").cast("double") - F.col("s")
    return (scored.groupBy("split")
            .agg(F.avg(M.log_loss_terms("y", "p")).alias("log_loss"),
                 F.avg(F.when(b_row, err * err)).alias("l2")))


def baseline_risk_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warning level of each scan request from segment statistics alone."""
    t = Tables(spark, data_dir)
    stats = segment_stats(t.roster).select(
        *C.SEGMENT_KEY, "support", F.col("standing_share").alias("proba"),
        F.col("mean_standing_seconds").alias("seconds"))
    reqs = request_features(t.scan_requests)
    scored = (reqs.join(sized_broadcast(stats), list(C.SEGMENT_KEY), "left")
              .withColumn("support", F.coalesce(F.col("support"), F.lit(0).cast("bigint"))))
    return scored.select("request_id", "support", "proba", "seconds",
                         risk_level().alias("risk_level"))


def segment_risk_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment (route, stop pair, hour) and month: clean rides, standing
    share, and its change from the segment's previous month present.

    A segment whose share moves a lot is one whose served warning goes stale.
    """
    return RP.segment_drift(Tables(spark, data_dir).roster)
