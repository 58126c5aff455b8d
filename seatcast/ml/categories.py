"""Category levels: what trees see in place of a route, a stop or another categorical.

A category's level is the mean label of its training rides, pulled towards the overall mean
where they are few.  Plain means would give a ride's own label away, all the more the fewer
rides share its category.  So training rides are dealt into folds, and each sees the means
of the other folds only.  Rides to be scored see the means of all.

Both come from one table of sums per category and fold, which is as small as the lists of
routes and stops.  Sums also add up over time, so the sums of each month serve every later
training period without another pass over the rides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.functions.broadcast import sized_broadcast
from seatcast.session import stored

FOLDS = 5
LEVELS = tuple(f"{c}_level" for c in C.CATEGORICAL_FEATURES)
# Stands for a missing value among the categories.
MISSING = "\0"


def fold(key: str = "ride_id") -> Column:
    """A ride's fold.  Repeated deliveries of a ride share it."""
    return F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int")


def category_sums(rides: DataFrame, label: str, *by: str) -> DataFrame:
    """(feature, value, fold, *by, total, n): summed labels and rides of each category."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), category(c).alias("value"))
                       for c in C.CATEGORICAL_FEATURES])
    return (rides.select(F.inline(values), fold().alias("fold"), *by, F.col(label).cast("double").alias("label"))
            .groupBy("feature", "value", "fold", *by)
            .agg(F.sum("label").alias("total"), F.count("*").alias("n")))


def category(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(MISSING))


def added_up(sums: DataFrame) -> DataFrame:
    """One row per category and fold, from sums that were also split by something else."""
    return sums.groupBy("feature", "value", "fold").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def smoothed(total: Column, n: Column, all_total: Column, all_n: Column, smoothing: float) -> Column:
    overall = F.coalesce(all_total / F.nullif(all_n, F.lit(0)), F.lit(0.0))
    return (total + smoothing * overall) / (n + smoothing)


def levels_of_other_folds(sums: DataFrame, smoothing: float) -> DataFrame:
    """(feature, value, fold, level) for training rides."""
    def others(name: str, *key: str) -> Column:
        """The sum over all folds but the row's own."""
        return F.sum(name).over(Window.partitionBy(*key)) - F.sum(name).over(Window.partitionBy(*key, "fold"))
    level = smoothed(others("total", "feature", "value"), others("n", "feature", "value"),
                     others("total", "feature"), others("n", "feature"), smoothing)
    return sums.select("feature", "value", "fold", level.alias("level"))


def levels_of_all(sums: DataFrame, smoothing: float) -> DataFrame:
    """(feature, value, level) for rides to be scored; value NULL has the overall mean."""
    every = sums.groupBy("feature").agg(F.sum("total").alias("all_total"), F.sum("n").alias("all_n"))
    known = sums.groupBy("feature", "value").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    level = smoothed(F.col("total"), F.col("n"), F.col("all_total"), F.col("all_n"), smoothing)
    unknown = every.select("feature", F.lit(None).cast("string").alias("value"),
                           (F.col("all_total") / F.col("all_n")).alias("level"))
    return known.join(every, "feature").select("feature", "value", level.alias("level")).unionByName(unknown)


def with_levels(rides: DataFrame, levels: DataFrame, features: Sequence[str] = C.CATEGORICAL_FEATURES) -> DataFrame:
    """Adds each categorical's level as ``<name>_level``.

    ``levels`` comes from one of the two functions above.  A value that it doesn't have gets
    the level of value NULL.  They are stored first, as each feature looks them up and
    deriving them can take a pass over all rides.
    """
    levels = stored(levels, "levels")
    by_fold = "fold" in levels.columns
    out = rides.withColumn("_fold", fold()) if by_fold else rides
    for name in features:
        own = levels.where(F.col("feature") == name)
        table = own.select(F.col("value").alias("_value"), F.col("level").alias(f"{name}_level"),
                           *([F.col("fold").alias("_of")] if by_fold else []))
        match = category(name) == F.col("_value")
        out = out.join(sized_broadcast(table), match & (F.col("_fold") == F.col("_of")) if by_fold else match, "left")
        out = out.drop("_value", "_of")
    if by_fold:
        return out.drop("_fold")
    # One number per feature.
    unseen = {r["feature"]: r["level"] for r in levels.where(F.col("value").isNull()).collect()}
    return out.withColumns({f"{name}_level": F.coalesce(f"{name}_level", F.lit(unseen.get(name, 0.0)))
                            for name in features})
