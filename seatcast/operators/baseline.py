"""Group-mean baseline: the bar any model must clear.

A row's score is the mean of the training target over training rows of the
same group (route and hour by default), or the overall training mean when
its group has no training rows.  The group table is bounded by routes x 24
hours and joins by broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.functions.broadcast import sized_broadcast

GROUP = ("route_id", "hour")


def group_mean_score(train: DataFrame, rows: DataFrame, target: str, out: str,
                     group: Sequence[str] = GROUP) -> DataFrame:
    """Add ``out`` to ``rows``: the training mean of ``target`` in its group,
    else the overall training mean.  NULL targets are skipped."""
    t = F.col(target).cast("double")
    means = train.groupBy(*group).agg(F.avg(t).alias("_gmean"))
    overall = train.agg(F.avg(t).alias("_omean"))
    return (rows.join(sized_broadcast(means), list(group), "left")
            .crossJoin(F.broadcast(overall))  # one row
            .withColumn(out, F.coalesce(F.col("_gmean"), F.col("_omean")))
            .drop("_gmean", "_omean"))
