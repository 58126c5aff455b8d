"""Quantiles: exact (linearly interpolated) and approximate.

Spark's exact ``percentile`` keeps every value of a group in one buffer, which
for a whole-table quantile means one task holding the column.  The exact
quantiles here take two passes instead:

1. an approximate quantile on either side of each wanted one gives a narrow
   range of values that must hold it;
2. values inside those ranges are counted one by one, those between the ranges
   only as a whole, and running totals find the wanted ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Approximate ranks are within n / ACCURACY of the exact ones.
ACCURACY = 20_000

def _values(df: DataFrame, col: str) -> DataFrame:
    v = F.col(col).cast("double")
    return df.select(v.alias("v")).where(v.isNotNull() & ~F.isnan(v))


def exact_quantiles(df: DataFrame, col: str, qs: Sequence[float],
                    names: Sequence[str] | None = None) -> DataFrame:
    """One row with the q-quantile of ``col`` for each q in ``qs``.

    With n non-NULL, non-NaN values sorted ascending, the q-quantile is
    interpolated at 0-based position q * (n - 1).  NULL when n is 0.
    """
    names = list(names or [f"q{i}" for i in range(len(qs))])
    values = _values(df, col)
    margin = 2 / ACCURACY
    edges = sorted({min(max(q + side, 0.0), 1.0) for q in qs for side in (-margin, margin)})
    bounds = values.agg(F.count(F.lit(1)).alias("n"),
                        F.percentile_approx("v", edges, ACCURACY).alias("edges"))

    # Slot: how many edges lie below the value.  Slots that hold a wanted quantile keep
    # their values apart; the others keep their count and extremes.
    placed = values.crossJoin(F.broadcast(bounds)).withColumn(
        "slot", F.size(F.filter("edges", lambda e: e < F.col("v"))))
    inside = F.lit(False)
    for q in qs:
        lo, hi = (edges.index(min(max(q + side, 0.0), 1.0)) for side in (-margin, margin))
        inside |= (F.col("v") >= F.col("edges")[lo]) & (F.col("v") <= F.col("edges")[hi])
    counts = (placed.groupBy("n", "slot", F.when(inside, F.col("v")).alias("own"))
              .agg(F.count(F.lit(1)).alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi")))
    # About 4 n / ACCURACY rows for each quantile at most, and fewer where values repeat.
    upto = Window.orderBy("lo").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (counts.withColumn("end", F.sum("c").over(upto))
              .withColumn("start", F.col("end") - F.col("c")))

    def value_at(rank):
        held = (rank >= F.col("start")) & (rank < F.col("end"))
        return F.max(F.when(held, F.when(rank == F.col("start"), F.col("lo")).otherwise(F.col("hi"))))

    picked = []
    for q, name in zip(qs, names):
        pos = F.lit(float(q)) * (F.col("n") - 1)
        below = F.floor(pos)
        v0, v1 = value_at(below), value_at(F.least(below + 1, F.col("n") - 1))
        picked.append((v0 + F.max(pos - below) * (v1 - v0)).alias(name))
    return ranked.agg(*picked)


def approx_quantiles(df: DataFrame, col: str, qs: Sequence[float],
                     names: Sequence[str] | None = None, accuracy: int = ACCURACY,
                     by: Sequence[str] = ()) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketch, partial aggregation).

    Each result is a value of the column whose rank is within n / accuracy
    of the exact rank.  Grouped by ``by`` when given.
    """
    names = list(names or [f"q{i}" for i in range(len(qs))])
    vals = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col)))
    p = F.percentile_approx(F.col(col).cast("double"), list(qs), accuracy)
    agg = vals.groupBy(*by).agg(p.alias("_p"), F.count(F.lit(1)).alias("rows"))
    return agg.select(*by, "rows", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
