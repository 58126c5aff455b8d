"""Training, scoring, learning curves, early stopping and tree importances.

Scores come out as ordinary columns (``proba``, ``seconds``) so the metric
operators in :mod:`seatcast.operators.metrics` evaluate them like any other
table.  Importances are read from a saved model's tree table, one Parquet
row per node, and aggregated with Spark.
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.ml.pipeline import BoostParams, features_of, fit_model, learning_rows, trees_of
from seatcast.operators.roster import drop_unalighted, with_label

# Probability threshold for the standing class.
THRESHOLD = 0.5
# Rounds without validation improvement before boosting stops.
PATIENCE = 30


def clean_rows(roster: DataFrame) -> DataFrame:
    """Clean rows with label ``y`` (1 for exactly 'Y')."""
    return with_label(drop_unalighted(roster), "y")


def b_rows(rows: DataFrame) -> DataFrame:
    """Model B's rows: riders who stood, with a known standing time."""
    return rows.where((F.col("y") == 1) & F.col("standing_seconds").isNotNull() & ~F.isnan("standing_seconds"))


def temporal_frames(roster: DataFrame, cutoff: str = C.TEMPORAL_CUTOFF):
    """(train_a, valid_a, train_b, valid_b) under the temporal split."""
    rows = clean_rows(roster)
    train = rows.where(C.is_training(cutoff=cutoff))
    valid = rows.where(~C.is_training(cutoff=cutoff))
    return train, valid, b_rows(train), b_rows(valid)


def timed_fit(train: DataFrame, kind: str, params: BoostParams) -> tuple[PipelineModel, float]:
    """Fit a model and report the wall-clock seconds it took."""
    start = time.perf_counter()
    model = fit_model(train, kind, params)
    return model, time.perf_counter() - start


def score_proba(model: PipelineModel, rows: DataFrame, threshold: float = THRESHOLD,
                keep=("ride_id",)) -> DataFrame:
    """``proba`` of standing and ``predicted`` 'Y' when the unrounded proba
    reaches the threshold, else 'N'."""
    out = model.transform(rows).withColumn("proba", vector_to_array("probability")[1])
    return out.select(*keep, "proba",
                      F.when(F.col("proba") >= threshold, "Y").otherwise("N").alias("predicted"))


def score_seconds(model: PipelineModel, rows: DataFrame, keep=("ride_id",)) -> DataFrame:
    """Predicted standing ``seconds`` for every row, not clipped at 0."""
    return model.transform(rows).select(*keep, F.col("prediction").alias("seconds"))


def score_two_stage(model_a: PipelineModel, model_b: PipelineModel, rows: DataFrame,
                    threshold: float = THRESHOLD, keep=("ride_id",)) -> DataFrame:
    """``proba`` from A; ``seconds`` from B where proba reaches the threshold, else 0.

    Both models run in one pass over ``rows``: A's output columns are renamed
    before B's stages add their own.
    """
    a = model_a.transform(rows).withColumn("proba", vector_to_array("probability")[1])
    a = a.select(*rows.columns, "proba")
    b = model_b.transform(a)
    seconds = F.when(F.col("proba") >= threshold, F.col("prediction")).otherwise(F.lit(0.0))
    return b.select(*keep, "proba", seconds.alias("seconds"))


def learning_curve(model: PipelineModel, kind: str, train: DataFrame, valid: DataFrame,
                   params: BoostParams) -> DataFrame:
    """(model, round, train_loss, valid_loss) for every boosting round.

    Losses are mean log loss for A and mean squared error for B.  MLlib's
    per-round evaluation runs distributed and returns one number per round;
    its logistic loss is twice the usual log loss, hence the halving.
    """
    trees = trees_of(model)
    scale = 0.5 if kind == "A" else 1.0
    loss = () if kind == "A" else ("squared",)
    tr = trees.evaluateEachIteration(learning_rows(train, kind, params), *loss)
    va = trees.evaluateEachIteration(features_of(model, valid), *loss)
    spark = train.sparkSession
    rows = [(kind, i + 1, float(t) * scale, float(v) * scale) for i, (t, v) in enumerate(zip(tr, va))]
    return spark.createDataFrame(rows, "model string, round int, train_loss double, valid_loss double")


def early_stop(curves: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Per model: the best round (first lowest validation loss up to the stop),
    its loss, and the stop (first round ``patience`` rounds after the last
    improvement, or the last round).  Curves have one row per round."""
    upto = Window.partitionBy("model").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    c = curves.withColumn("_best_loss", F.min("valid_loss").over(upto))
    # The running minimum only changes on an improvement, so the first round
    # holding a running-minimum value is where that best loss was reached.
    same_best = Window.partitionBy("model", "_best_loss")
    c = c.withColumn("_first_of_min", F.min("round").over(same_best))
    last = F.max("round").over(Window.partitionBy("model"))
    c = c.withColumn("_last", last)
    stop_here = (F.col("round") - F.col("_first_of_min") >= patience) | (F.col("round") == F.col("_last"))
    stops = (c.where(stop_here).groupBy("model")
             .agg(F.min("round").alias("stopped_round")))
    chosen = c.join(stops, "model").where(F.col("round") == F.col("stopped_round"))
    best = chosen.select("model", F.col("_first_of_min").alias("best_round"), "stopped_round",
                         F.col("_best_loss").alias("best_valid_loss"))
    return best.select("model", F.col("best_round").cast("int"), "best_valid_loss",
                       F.col("stopped_round").cast("int"))


def tree_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """The saved boosted-tree stage of a pipeline as a node table."""
    return spark.read.parquet(f"{model_path.rstrip('/')}/stages/*_GBT*/data")


def split_importance(spark: SparkSession, model_path: str, model: str) -> DataFrame:
    """(model, feature, splits): inner nodes per feature over all trees, zeros kept."""
    nodes = tree_nodes(spark, model_path).where(F.col("nodeData.leftChild") >= 0)
    counts = nodes.groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(
        F.count(F.lit(1)).alias("splits"))
    return (_feature_table(spark).join(counts, "idx", "left")
            .select(F.lit(model).alias("model"), "feature",
                    F.coalesce(F.col("splits"), F.lit(0).cast("bigint")).alias("splits")))


def gain_importance(spark: SparkSession, model_path: str, model: str) -> DataFrame:
    """(model, feature, gain, share): loss reduction per feature summed over
    every split (gain per row times the node's training rows), unnormalised,
    and its share of the model's total."""
    nodes = tree_nodes(spark, model_path).where(F.col("nodeData.leftChild") >= 0)
    gains = nodes.groupBy(F.col("nodeData.split.featureIndex").alias("idx")).agg(
        F.sum(F.col("nodeData.gain") * F.col("nodeData.rawCount")).alias("gain"))
    per = (_feature_table(spark).join(gains, "idx", "left")
           .withColumn("gain", F.greatest(F.coalesce(F.col("gain"), F.lit(0.0)), F.lit(0.0))))
    total = F.sum("gain").over(Window.partitionBy())  # eight rows
    return per.select(F.lit(model).alias("model"), "feature", "gain",
                      F.when(total > 0, F.col("gain") / total).otherwise(F.lit(0.0)).alias("share"))


def _feature_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(enumerate(C.FEATURES)), "idx int, feature string")
