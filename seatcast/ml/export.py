"""Models as files that any system can score with, and a second scorer that reads only those.

    <out>/<model>/trees/*.json       one line per tree: weight, depth and nodes
    <out>/<model>/categories/*.json  one line per category: feature, value, code and level

To score a ride, each categorical becomes its level (that of the line without a value where
the category is unknown or missing) and each number stays, or becomes -1 where it is missing.
A tree is walked from node 0: left where the feature is at most the threshold, else right,
until a node without children.  The margin is the weighted sum of the values reached; it is
model B's seconds, and 1 / (1 + exp(-2 * margin)) is model A's probability.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast
from seatcast.ml.categories import LEVELS
from seatcast.ml.pipeline import INDEXED, MISSING_HEADWAY, indexers_of, trees_of
from seatcast.ml.training import tree_nodes

TREES = ("tree int, weight double, depth int, "
         "nodes array<struct<feature: int, threshold: double, left: int, right: int, value: double>>")
CATEGORIES = "feature string, value string, code int, level double"


def category_table(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """(feature, value, code, level) of a model; value NULL stands for all unknown ones."""
    labels = dict(zip(C.CATEGORICAL_FEATURES, indexers_of(model).labelsArray, strict=True))
    values = [(name, value, code) for name, known in labels.items() for code, value in enumerate([*known, None])]
    codes = spark.createDataFrame(values, "feature string, value string, code int")
    # The model's own stage turns codes into levels; each row asks for one feature's.
    asked = codes.select("*", *[F.when(F.col("feature") == name, F.col("code")).otherwise(0).cast("double").alias(index)
                                for name, index in zip(C.CATEGORICAL_FEATURES, INDEXED, strict=True)])
    level = F.coalesce(*[F.when(F.col("feature") == name, F.col(level))
                         for name, level in zip(C.CATEGORICAL_FEATURES, LEVELS, strict=True)])
    return model.stages[2].transform(asked).select("feature", "value", "code", level.alias("level"))


def export_model(spark: SparkSession, saved: str, out: str) -> None:
    """Write the model saved at ``saved`` as trees and categories below ``out``."""
    model = PipelineModel.load(saved)
    trees = trees_of(model)
    weights = spark.createDataFrame(
        [(i, float(w), t.depth) for i, (w, t) in enumerate(zip(trees.treeWeights, trees.trees, strict=True))],
        "tree int, weight double, depth int")
    node = F.col("nodeData")
    nodes = tree_nodes(spark, saved).groupBy(F.col("treeID").alias("tree")).agg(F.array_sort(F.collect_list(F.struct(
        node["id"].alias("id"), node["split"]["featureIndex"].alias("feature"),
        F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"),
        node["leftChild"].alias("left"), node["rightChild"].alias("right"), node["prediction"].alias("value"))))
        .alias("nodes"))
    (weights.join(nodes, "tree").select("tree", "weight", "depth", F.transform("nodes", lambda n: n.dropFields("id"))
                                        .alias("nodes")).write.json(f"{out}/trees"))
    category_table(spark, model).write.option("ignoreNullFields", False).json(f"{out}/categories")


def margin(trees: list[Row]) -> Callable[..., Column]:
    """A function of the feature columns: the weighted sum of the leaves that a row reaches.

    All rows of a batch walk down a tree together, one level at a time.
    """
    walks = []
    for tree in trees:
        feature, threshold, left, right, value = (np.array([node[name] for node in tree["nodes"]]) for name in (
            "feature", "threshold", "left", "right", "value"))
        leaf, own = left < 0, np.arange(len(left))
        # A row that has reached a leaf stays there.
        walks.append((tree["weight"], tree["depth"], np.where(leaf, 0, feature), threshold.astype(float),
                      np.where(leaf, own, left), np.where(leaf, own, right), value))

    def total(*columns: pd.Series) -> pd.Series:
        features = np.column_stack(columns)
        rows, out = np.arange(len(features)), np.zeros(len(features))
        for weight, depth, feature, threshold, left, right, value in walks:
            at = np.zeros(len(features), int)
            for _ in range(depth):
                at = np.where(features[rows, feature[at]] <= threshold[at], left[at], right[at])
            out += weight * value[at]
        return pd.Series(out)
    return F.pandas_udf(total, "double")


def exported_margin(rides: DataFrame, exported: str, out: str) -> DataFrame:
    """Adds the margin of an exported model to rides, from its files alone."""
    spark = rides.sparkSession
    categories = spark.read.schema(CATEGORIES).json(f"{exported}/categories")
    # As large as the model, whatever the number of rides.
    trees = spark.read.schema(TREES).json(f"{exported}/trees").orderBy("tree").collect()
    unknown = {r["feature"]: r["level"] for r in categories.where("value IS NULL").collect()}  # one per feature
    rows, levels = rides, []
    for name in C.CATEGORICAL_FEATURES:
        known = categories.where((F.col("feature") == name) & F.col("value").isNotNull()).select(
            F.col("value").alias("_value"), F.col("level").alias(f"_{name}"))
        rows = rows.join(sized_broadcast(known), F.col(name) == F.col("_value"), "left").drop("_value")
        levels.append(F.coalesce(f"_{name}", F.lit(unknown[name])))
    numbers = [F.col(name).cast("double") for name in C.NUMERIC_FEATURES]
    numbers = [F.when(x.isNotNull() & ~F.isnan(x), x).otherwise(MISSING_HEADWAY) for x in numbers]
    return rows.select(*rides.columns, margin(trees)(*levels, *numbers).alias(out))


def score_exported(rides: DataFrame, exported: str, keep=("ride_id",)) -> DataFrame:
    """``proba`` and ``seconds`` of every ride from the exported models A and B below ``exported``."""
    scored = exported_margin(exported_margin(rides, f"{exported}/A", "_a"), f"{exported}/B", "_b")
    return scored.select(*keep, (1 / (1 + F.exp(-2 * F.col("_a")))).alias("proba"), F.col("_b").alias("seconds"))
