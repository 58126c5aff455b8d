"""Model jobs: fit, evaluate, explain, stop early, sweep and deploy models A and B.

Model A predicts whether a rider stands (boosted trees, log loss, no class
weights); model B predicts standing seconds for riders who stood (squared
loss).  Fits are cached in the workspace's model store, so scoring and
explanation jobs reuse them.

Models for deployment take ``DEPLOY_PARAMS``, 3,000 rounds of 127-leaf trees, which
fits take hours for.  All other jobs default to ``TRAIN_PARAMS``, 40 rounds of
depth-3 trees, which one machine fits in seconds; any job can be given others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.ml import training as TR
from seatcast.ml.pipeline import BoostParams, depth_for_leaves, learning_table, trees_of, truncated
from seatcast.ml.store import StoredPair, stored_pair
from seatcast.operators import metrics as M
from seatcast.session import fresh_path, stored, work_path
from seatcast.sources.runs import append_run
from seatcast.sources.tables import Tables

log = logging.getLogger(__name__)

TRAIN_PARAMS = BoostParams()
DEPLOY_PARAMS = BoostParams(rounds=3000, max_depth=depth_for_leaves(127),
                            learning_rate=0.1, min_rows_per_leaf=20)
# Grid of (rounds, depth) compared by the parameter sweep.
SWEEP_GRID = ((20, 2), (40, 3), (40, 4))


def runs_path(spark: SparkSession) -> str:
    """Where run records are appended."""
    return work_path(spark, "runs")


def _params(rounds: int, max_depth: int, learning_rate: float) -> BoostParams:
    return BoostParams(**{**TRAIN_PARAMS.as_dict(), "rounds": rounds, "max_depth": max_depth,
                          "learning_rate": learning_rate})


def training_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Learning tables of A and B: training rows (before the temporal cutoff)."""
    train_a, _, train_b, _ = TR.temporal_frames(Tables(spark, data_dir).roster)
    return learning_table(train_a, "A"), learning_table(train_b, "B")


def training_pair(spark: SparkSession, data_dir: str, params: BoostParams = TRAIN_PARAMS,
                  tables: Callable[[], tuple[DataFrame, DataFrame]] | None = None) -> StoredPair:
    """A and B fitted on training rows.  ``tables`` gives the learning tables, if several fits share them."""
    return stored_pair(spark, data_dir, "train", params, tables or (lambda: training_tables(spark, data_dir)))


def deployed_pair(spark: SparkSession, data_dir: str, params: BoostParams = TRAIN_PARAMS) -> StoredPair:
    """A and B fitted on every clean ride, as deployed."""
    def tables():
        rows = TR.clean_rows(Tables(spark, data_dir).roster)
        return learning_table(rows, "A"), learning_table(TR.b_rows(rows), "B")
    return stored_pair(spark, data_dir, "deploy", params, tables)


def fit_standing_classifier(spark: SparkSession, data_dir: str, rounds: int = TRAIN_PARAMS.rounds,
                            max_depth: int = TRAIN_PARAMS.max_depth,
                            learning_rate: float = TRAIN_PARAMS.learning_rate) -> DataFrame:
    """Fit and save model A on training rows; report rows, rounds and training AUC."""
    pair = training_pair(spark, data_dir, _params(rounds, max_depth, learning_rate))
    train_a, _, _, _ = TR.temporal_frames(Tables(spark, data_dir).roster)
    scored = TR.score_proba(pair.a, train_a, keep=("y",))
    auc = M.roc_auc(scored, "y", "proba")
    return auc.select((F.col("positives") + F.col("negatives")).alias("train_rows"),
                      F.lit(trees_of(pair.a).getNumTrees).cast("int").alias("rounds"),
                      F.col("auc").alias("train_auc"))


def fit_seconds_regressor(spark: SparkSession, data_dir: str, rounds: int = TRAIN_PARAMS.rounds,
                          max_depth: int = TRAIN_PARAMS.max_depth,
                          learning_rate: float = TRAIN_PARAMS.learning_rate) -> DataFrame:
    """Fit and save model B on training riders who stood; report rows, rounds, training MAE."""
    pair = training_pair(spark, data_dir, _params(rounds, max_depth, learning_rate))
    _, _, train_b, _ = TR.temporal_frames(Tables(spark, data_dir).roster)
    scored = TR.score_seconds(pair.b, train_b, keep=("standing_seconds",))
    err = M.mae(scored, "standing_seconds", "seconds")
    return err.select(F.col("rows").alias("train_rows"),
                      F.lit(trees_of(pair.b).getNumTrees).cast("int").alias("rounds"),
                      F.col("mae").alias("train_mae"))


def learning_curves(spark: SparkSession, data_dir: str, rounds: int = TRAIN_PARAMS.rounds) -> DataFrame:
    """Training and validation loss of both models after every boosting round."""
    params = _params(rounds, TRAIN_PARAMS.max_depth, TRAIN_PARAMS.learning_rate)
    pair = training_pair(spark, data_dir, params)
    train_a, valid_a, train_b, valid_b = TR.temporal_frames(Tables(spark, data_dir).roster)
    return (TR.learning_curve(pair.a, "A", train_a, valid_a, params)
            .unionByName(TR.learning_curve(pair.b, "B", train_b, valid_b, params)))


def early_stopping_round(spark: SparkSession, data_dir: str, max_rounds: int = 60,
                         patience: int = TR.PATIENCE) -> DataFrame:
    """Best round per model under early stopping; both models are cut to their
    best round, which equals a refit with as many rounds, and saved."""
    params = _params(max_rounds, TRAIN_PARAMS.max_depth, TRAIN_PARAMS.learning_rate)
    pair = training_pair(spark, data_dir, params)
    train_a, valid_a, train_b, valid_b = TR.temporal_frames(Tables(spark, data_dir).roster)
    curves = (TR.learning_curve(pair.a, "A", train_a, valid_a, params)
              .unionByName(TR.learning_curve(pair.b, "B", train_b, valid_b, params)))
    stops = TR.early_stop(curves, patience).persist()
    best = {r["model"]: r["best_round"] for r in stops.collect()}  # two rows
    out = fresh_path(spark, "early_stopped")
    truncated(pair.a, best["A"]).write().overwrite().save(f"{out}/A")
    truncated(pair.b, best["B"]).write().overwrite().save(f"{out}/B")
    return stops


def score_standing_probability(spark: SparkSession, data_dir: str, threshold: float = TR.THRESHOLD) -> DataFrame:
    """Model A's standing probability and class for every clean ride."""
    pair = training_pair(spark, data_dir)
    rows = TR.clean_rows(Tables(spark, data_dir).roster)
    return TR.score_proba(pair.a, rows, threshold)


def score_standing_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model B's predicted standing seconds for every clean ride."""
    pair = training_pair(spark, data_dir)
    return TR.score_seconds(pair.b, TR.clean_rows(Tables(spark, data_dir).roster))


def two_stage_scores(spark: SparkSession, data_dir: str, threshold: float = TR.THRESHOLD) -> DataFrame:
    """Probability from A, and B's seconds only where A expects the rider to stand."""
    pair = training_pair(spark, data_dir)
    return TR.score_two_stage(pair.a, pair.b, TR.clean_rows(Tables(spark, data_dir).roster), threshold)


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree splits per feature of both models, zeros included."""
    pair = training_pair(spark, data_dir)
    return (TR.split_importance(spark, pair.path_a, "A")
            .unionByName(TR.split_importance(spark, pair.path_b, "B")))


def gain_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total loss reduction per feature of both models, with shares."""
    pair = training_pair(spark, data_dir)
    return (TR.gain_importance(spark, pair.path_a, "A")
            .unionByName(TR.gain_importance(spark, pair.path_b, "B")))


def _gains(spark: SparkSession, path: str, model: str) -> dict:
    return {r["feature"]: r["gain"] for r in TR.gain_importance(spark, path, model).collect()}


def validation_metrics(model_a: PipelineModel, model_b: PipelineModel, valid_a: DataFrame,
                       valid_b: DataFrame) -> DataFrame:
    """One row: AUC and accuracy of model A, MAE and RMSE of model B, and how many rows each was tried on.

    Every ride is scored once; the scores are stored for the metrics, which read them several times.
    """
    scored_a = stored(TR.score_proba(model_a, valid_a, keep=("y",)).withColumn(
        "pred", (F.col("predicted") == "Y").cast("int")), "validation_scores")
    scored_b = stored(TR.score_seconds(model_b, valid_b, keep=("standing_seconds",)), "validation_scores")
    return (M.roc_auc(scored_a, "y", "proba").select("auc")
            .crossJoin(M.accuracy(scored_a, "y", "pred").withColumnRenamed("rows", "valid_rows_a"))
            .crossJoin(M.mae(scored_b, "standing_seconds", "seconds").withColumnRenamed("rows", "valid_rows_b"))
            .crossJoin(M.rmse(scored_b, "standing_seconds", "seconds").select("rmse")))


def train_holdout_models(spark: SparkSession, data_dir: str, max_rounds: int = 60,
                         patience: int = TR.PATIENCE, run_label: str = "holdout") -> DataFrame:
    """Train both models before December, stop early on December, evaluate,
    save the stopped models and append a run record."""
    params = _params(max_rounds, TRAIN_PARAMS.max_depth, TRAIN_PARAMS.learning_rate)
    pair = training_pair(spark, data_dir, params)
    train_a, valid_a, train_b, valid_b = TR.temporal_frames(Tables(spark, data_dir).roster)
    curves = (TR.learning_curve(pair.a, "A", train_a, valid_a, params)
              .unionByName(TR.learning_curve(pair.b, "B", train_b, valid_b, params)))
    best = {r["model"]: r["best_round"] for r in TR.early_stop(curves, patience).collect()}
    model_a, model_b = truncated(pair.a, best["A"]), truncated(pair.b, best["B"])
    out = fresh_path(spark, "holdout_models")
    model_a.write().overwrite().save(f"{out}/A")
    model_b.write().overwrite().save(f"{out}/B")

    row = {"train_rows_a": pair.train_rows["A"], "train_rows_b": pair.train_rows["B"],
           **validation_metrics(model_a, model_b, valid_a, valid_b).first().asDict()}
    append_run(spark, runs_path(spark), run_label=run_label, run_kind="holdout", dataset=data_dir,
               params={**params.as_dict(), "patience": patience}, split_type="temporal",
               temporal_cutoff=C.TEMPORAL_CUTOFF,
               **row, trees_a=best["A"], trees_b=best["B"],
               fit_seconds_a=pair.fit_seconds["A"], fit_seconds_b=pair.fit_seconds["B"],
               gains_a=_gains(spark, f"{out}/A", "A"), gains_b=_gains(spark, f"{out}/B", "B"))
    return spark.createDataFrame([row], "train_rows_a bigint, valid_rows_a bigint, train_rows_b bigint, "
                                        "valid_rows_b bigint, auc double, accuracy double, mae double, rmse double")


def train_deploy_models(spark: SparkSession, data_dir: str, params: BoostParams = DEPLOY_PARAMS,
                        run_label: str = "deploy", note: str = "all clean rides, no holdout") -> DataFrame:
    """Refit both models on every clean ride, save them and append a run record."""
    pair = deployed_pair(spark, data_dir, params)
    append_run(spark, runs_path(spark), run_label=run_label, note=note, run_kind="deploy",
               dataset=data_dir, params=params.as_dict(), split_type="none",
               train_rows_a=pair.train_rows["A"], train_rows_b=pair.train_rows["B"],
               trees_a=params.rounds, trees_b=params.rounds,
               fit_seconds_a=pair.fit_seconds["A"], fit_seconds_b=pair.fit_seconds["B"],
               gains_a=_gains(spark, pair.path_a, "A"), gains_b=_gains(spark, pair.path_b, "B"))
    row = [(pair.train_rows["A"], pair.train_rows["B"], trees_of(pair.a).getNumTrees,
            trees_of(pair.b).getNumTrees, pair.fit_seconds["A"], pair.fit_seconds["B"])]
    return spark.createDataFrame(row, "train_rows_a bigint, train_rows_b bigint, trees_a int, "
                                      "trees_b int, fit_seconds_a double, fit_seconds_b double")


def train_trial_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployment refit with the few rounds of ``TRAIN_PARAMS``, to try out a release."""
    return train_deploy_models(spark, data_dir, TRAIN_PARAMS, run_label="trial")


def parameter_sweep(spark: SparkSession, data_dir: str, grid=SWEEP_GRID,
                    runs: str | None = None) -> DataFrame:
    """Fit both models for every (rounds, depth) point on one temporal split,
    rank by validation AUC and append one run record per point to ``runs``."""
    _, valid_a, _, valid_b = TR.temporal_frames(Tables(spark, data_dir).roster)
    tables = cache(lambda: training_tables(spark, data_dir))
    results = []
    for rounds, depth in grid:
        params = _params(rounds, depth, TRAIN_PARAMS.learning_rate)
        pair = training_pair(spark, data_dir, params, tables)
        metrics = validation_metrics(pair.a, pair.b, valid_a, valid_b).first().asDict()
        append_run(spark, runs or runs_path(spark), run_label="sweep", run_kind="sweep", dataset=data_dir,
                   params=params.as_dict(), split_type="temporal", temporal_cutoff=C.TEMPORAL_CUTOFF,
                   **metrics, trees_a=rounds, trees_b=rounds,
                   train_rows_a=pair.train_rows["A"], train_rows_b=pair.train_rows["B"],
                   fit_seconds_a=pair.fit_seconds["A"], fit_seconds_b=pair.fit_seconds["B"])
        results.append((rounds, depth, metrics["auc"], metrics["mae"]))
    table = spark.createDataFrame(results, "num_trees int, max_depth int, auc double, mae double")
    # One row per grid point.
    rank = F.dense_rank().over(Window.orderBy(F.col("auc").desc_nulls_last()))
    return table.withColumn("auc_rank", rank.cast("int"))


def load_pair(path: str) -> tuple[PipelineModel, PipelineModel]:
    """Reload a saved (A, B) pair written by these jobs."""
    return PipelineModel.load(f"{path}/A"), PipelineModel.load(f"{path}/B")
