"""Feature pipeline and boosted-tree estimators for models A and B.

Model A (classifier) predicts whether a rider stands; model B (regressor)
predicts for how many seconds, trained only on riders who stood.  Both see
the same eight features: five categoricals indexed in binary string order
(unseen and NULL values share one extra index, so any row can be scored)
and three numbers.  A missing headway is encoded as -1, below every real
headway, so trees can split it off without dropping the row.

The trees see every categorical as the smoothed mean label of its category, so
they can group any number of categories.  While they learn, a ride's own label
stays out of the means that it sees (see :mod:`seatcast.ml.categories`).

A fitted model is one ``PipelineModel``: preparer (SQL), category indexers,
category levels, vector assembler, boosted trees.  It scores raw roster-shaped
rows directly and saves and reloads as a unit.

Node ids are cached (with periodic checkpoints to the workspace) only for
deep trees, where re-walking every tree per level would cost more than the
cache.  Trees are grown level by level by MLlib; depth d allows up to 2**d leaves, so
a leaf budget maps to the nearest depth (31 -> 5, 63 -> 6, 127 -> 7).
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass

from pyspark import SparkContext, StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.ml.categories import (LEVELS, MISSING, category_sums, levels_of_all, levels_of_other_folds,
                                    with_levels)
from seatcast.session import stored

MISSING_HEADWAY = -1.0
# Columns the preparer adds (raw features as model inputs) and the indexed categoricals.
INPUTS = {c: f"{c}_in" for c in C.FEATURES}
INDEXED = tuple(f"{c}_idx" for c in C.CATEGORICAL_FEATURES)
# Most rows per partition while fitting: every boosting round scans the cached
# rows, so partitions spread them over all cores without tiny tasks.
ROWS_PER_FIT_PARTITION = 250_000


@dataclass(frozen=True)
class BoostParams:
    """Boosting settings shared by both models."""

    rounds: int = 40
    max_depth: int = 3
    learning_rate: float = 0.1
    min_rows_per_leaf: int = 100
    subsampling_rate: float = 1.0
    seed: int = 42
    # Training rows' worth of the overall mean label mixed into each category's mean.  Standing
    # times vary far more from ride to ride than whether a rider stands, so B needs more.
    standing_smoothing: float = 100.0
    seconds_smoothing: float = 1000.0

    def as_dict(self) -> dict:
        return asdict(self)

    def smoothing(self, kind: str) -> float:
        return self.standing_smoothing if kind == "A" else self.seconds_smoothing


def depth_for_leaves(leaves: int) -> int:
    """Nearest level-wise depth for a leaf budget (31 -> 5, 127 -> 7)."""
    return max(1, round(math.log2(leaves + 1)))


def _prepare_sql() -> str:
    cats = ", ".join(f"CAST({c} AS STRING) AS {INPUTS[c]}" for c in C.CATEGORICAL_FEATURES)
    return (f"SELECT *, {cats}, coalesce(CAST(hour AS DOUBLE), {MISSING_HEADWAY}) AS {INPUTS['hour']}, "
            f"coalesce(CAST(is_holiday AS DOUBLE), {MISSING_HEADWAY}) AS {INPUTS['is_holiday']}, "
            f"CASE WHEN headway_sec IS NULL OR isnan(headway_sec) THEN {MISSING_HEADWAY} "
            f"ELSE CAST(headway_sec AS DOUBLE) END AS {INPUTS['headway_sec']} FROM __THIS__")


def preparer() -> SQLTransformer:
    """Stage turning raw rows into model inputs: categoricals as strings,
    numbers as doubles, a missing number (headway, or the hour of a request
    without a time) as -1."""
    return SQLTransformer(statement=_prepare_sql())


def fit_categories(sums: DataFrame, smoothing: float) -> tuple[StringIndexerModel, SQLTransformer]:
    """Two stages, from the category sums of the training rows: one gives each category its
    index, alphabetical, with a shared extra index for unseen or NULL values; the other
    replaces the index by the category's smoothed mean label.  The extra index gets that of
    the NULL values, or the overall mean if no training row had one.

    The levels stand in one constant array per feature, where a row finds its own by
    position.  (MLlib's target encoder tries a row's category against all of them in turn.)
    """
    # As many as routes and stops, like the labels of the indexers.
    known: dict[str, dict[str | None, float]] = {c: {} for c in C.CATEGORICAL_FEATURES}
    for row in levels_of_all(sums, smoothing).collect():
        known[row["feature"]][row["value"]] = row["level"]
    # A row per category, with its value in the feature's own column.
    values = [tuple(value if c == name else None for c in C.CATEGORICAL_FEATURES)
              for name, levels in known.items() for value in levels if value not in (None, MISSING)]
    columns = [INPUTS[c] for c in C.CATEGORICAL_FEATURES]
    indexers = StringIndexer(inputCols=columns, outputCols=list(INDEXED), stringOrderType="alphabetAsc",
                             handleInvalid="keep").fit(sums.sparkSession.createDataFrame(
                                 values, ", ".join(f"{c} string" for c in columns)))
    lookups = []
    for name, labels, index, out in zip(C.CATEGORICAL_FEATURES, indexers.labelsArray, INDEXED, LEVELS, strict=True):
        levels = known[name]
        extra = levels.get(MISSING, levels.get(None, 0.0))
        numbers = ",".join(map(repr, [*(levels[label] for label in labels), extra]))
        lookups.append(f"get(CAST(split('{numbers}', ',') AS ARRAY<DOUBLE>), CAST({index} AS INT)) AS {out}")
    return indexers, SQLTransformer(statement=f"SELECT *, {', '.join(lookups)} FROM __THIS__")


def assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(LEVELS) + [INPUTS[c] for c in C.NUMERIC_FEATURES],
                           outputCol="features", handleInvalid="error")


# Histogram bins per feature (as many as a byte-coded histogram holds).
FEATURE_BINS = 256


def classifier(params: BoostParams, label: str = "y") -> GBTClassifier:
    """Model A: log-loss boosted trees, no class weights."""
    return GBTClassifier(labelCol=label, featuresCol="features", maxIter=params.rounds,
                         maxDepth=params.max_depth, stepSize=params.learning_rate,
                         minInstancesPerNode=params.min_rows_per_leaf,
                         subsamplingRate=params.subsampling_rate, featureSubsetStrategy="all",
                         maxBins=FEATURE_BINS, seed=params.seed, cacheNodeIds=params.max_depth > 5,
                         checkpointInterval=10, lossType="logistic")


def regressor(params: BoostParams, label: str = "standing_seconds") -> GBTRegressor:
    """Model B: squared-error boosted trees."""
    return GBTRegressor(labelCol=label, featuresCol="features", maxIter=params.rounds,
                        maxDepth=params.max_depth, stepSize=params.learning_rate,
                        minInstancesPerNode=params.min_rows_per_leaf,
                        subsamplingRate=params.subsampling_rate, featureSubsetStrategy="all",
                        maxBins=FEATURE_BINS, seed=params.seed, cacheNodeIds=params.max_depth > 5,
                        checkpointInterval=10, lossType="squared")


def label_of(kind: str) -> str:
    return "y" if kind == "A" else "standing_seconds"


def fit_partitions(spark: SparkSession, rows: int) -> int:
    """Every core gets a share; partitions only multiply once they would exceed
    ROWS_PER_FIT_PARTITION rows."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_FIT_PARTITION))


def learning_table(train: DataFrame, kind: str, *more: str) -> DataFrame:
    """What a fit needs of its training rows, stored: every stage reads them again.

    They are spread evenly, however few files or row groups they came from.
    """
    parts = fit_partitions(train.sparkSession, train.count())
    return stored(train.select("ride_id", *more, *C.FEATURES, label_of(kind)).repartition(parts, "ride_id"),
                  "learning_rows")


def fit_trees(assembled: DataFrame, kind: str, params: BoostParams, count: int):
    """Boosted trees for ``count`` rides with ``features`` and a label.

    The rides are spread over all cores in partitions of bounded size.  Within one, those of the
    same route and stops follow each other: they add to the same histogram bins, which then stay
    in the processor's cache.  The rows are kept on disk while MLlib bins them; memory is left to
    the binned rows, which every boosting round reads.
    """
    label = label_of(kind)
    dealt = assembled.repartition(fit_partitions(assembled.sparkSession, count), "ride_id")
    prepared = (dealt.sortWithinPartitions(*LEVELS).select("features", F.col(label).cast("double").alias(label))
                .persist(StorageLevel.DISK_ONLY))
    try:
        return (classifier(params) if kind == "A" else regressor(params)).fit(prepared)
    finally:
        prepared.unpersist()


def learning_rows(train: DataFrame, kind: str, params: BoostParams, sums: DataFrame | None = None) -> DataFrame:
    """Training rows with ``features`` as the trees see them while they learn.

    ``sums`` are the rows' category sums, if they are known already.
    """
    rows = preparer().transform(train)
    sums = sums or category_sums(rows, label_of(kind))
    return assembler().transform(with_levels(rows, levels_of_other_folds(sums, params.smoothing(kind))))


def fit_model(train: DataFrame, kind: str, params: BoostParams) -> PipelineModel:
    """Fit preparer, indexers, category levels, assembler and boosted trees as one pipeline.

    ``kind`` is 'A' (label ``y``) or 'B' (label ``standing_seconds``).  One pass sums the
    rows by category; indexers and levels come from these sums.
    """
    sums = stored(category_sums(train, label_of(kind)), "category_sums")
    indexers, levels = fit_categories(sums, params.smoothing(kind))
    trees = fit_trees(learning_rows(train, kind, params, sums), kind, params, train.count())
    return PipelineModel(stages=[preparer(), indexers, levels, assembler(), trees])


def truncated(model: PipelineModel, rounds: int) -> PipelineModel:
    """The model with only its first ``rounds`` trees; nothing is fitted.

    Boosting adds trees one by one, so this is the model that stopping there would have given.
    """
    trees = trees_of(model)
    if rounds >= trees.getNumTrees:
        return model
    whole, gateway = trees._java_obj, SparkContext._active_spark_context._gateway
    tree_type = gateway.jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel
    kept, weights = gateway.new_array(tree_type, rounds), gateway.new_array(gateway.jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(whole.trees(), trees.treeWeights[:rounds])):
        kept[i], weights[i] = tree, weight
    package = gateway.jvm.org.apache.spark.ml
    package = package.classification if isinstance(trees, GBTClassificationModel) else package.regression
    cut = type(trees)(getattr(package, type(trees).__name__)(whole.uid(), kept, weights))
    return with_trees(model, trees._copyValues(cut))


def features_of(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with the ``features`` vector the model's trees see."""
    out = rows
    for stage in model.stages[:-1]:
        out = stage.transform(out)
    return out


def trees_of(model: PipelineModel):
    """The boosted-tree stage of a fitted pipeline."""
    return model.stages[-1]


def indexers_of(model: PipelineModel) -> StringIndexerModel:
    """The category indexer stage of a fitted pipeline."""
    return model.stages[1]


def with_trees(model: PipelineModel, trees) -> PipelineModel:
    """The same pipeline with another boosted-tree stage."""
    return PipelineModel(stages=[*model.stages[:-1], trees])
