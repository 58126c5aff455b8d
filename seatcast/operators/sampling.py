"""Golden-sample pools and seeded draws.

Pools are filters over complete roster rows (all eight features present):
common segments, rare segments and the edges of the feature space.  Draws
are seeded top-k selections ordered by md5(seed, ride_id): Spark plans them
as a distributed top-k (``TakeOrderedAndProject``), the same rows on every
run and partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatcast.functions import columns as C
from seatcast.operators.quantiles import exact_quantiles
from seatcast.operators.roster import complete_rows, segment_support, with_segment_support

# Pool sizes drawn for golden samples, per sample type.
DRAWS = {"common": 10, "rare": 5, "boundary": 5}
# Support bounds: common segments have at least 100 rows; rare ones 1 to 9.
COMMON_MIN_SUPPORT = 100
RARE_SUPPORT = (1, 10)
# Boundary hours (night service) and headway tail quantiles.
BOUNDARY_HOURS = (0, 1, 23)
TAIL_QUANTILES = (0.01, 0.99)


def supported_complete_rows(roster: DataFrame) -> DataFrame:
    """Complete rows with the support of their segment (all dates, repeats counted)."""
    return with_segment_support(complete_rows(roster), segment_support(roster))


def common_pool(roster: DataFrame, min_support: int = COMMON_MIN_SUPPORT) -> DataFrame:
    """Complete rows on segments with support of at least ``min_support``."""
    return supported_complete_rows(roster).where(F.col("support") >= min_support)


def rare_pool(roster: DataFrame, lo: int = RARE_SUPPORT[0], hi: int = RARE_SUPPORT[1]) -> DataFrame:
    """Complete rows on segments with ``lo <= support < hi``."""
    return supported_complete_rows(roster).where(
        (F.col("support") >= lo) & (F.col("support") < hi))


def headway_tails(roster: DataFrame, lo: float = TAIL_QUANTILES[0],
                  hi: float = TAIL_QUANTILES[1]) -> DataFrame:
    """One row (p_lo, p_hi): exact interpolated headway quantiles of complete rows."""
    return exact_quantiles(complete_rows(roster), "headway_sec", [lo, hi], ["p_lo", "p_hi"])


def _at_edge() -> F.Column:
    """Night hours, or a headway in either tail given by ``p_lo`` and ``p_hi``."""
    return (F.col("hour").isin(*BOUNDARY_HOURS) | (F.col("headway_sec") <= F.col("p_lo"))
            | (F.col("headway_sec") >= F.col("p_hi")))


def boundary_pool(roster: DataFrame) -> DataFrame:
    """Complete rows at night hours or with a headway in either 1 % tail."""
    # headway_tails is a single row, so the cross join only appends two columns.
    tails = F.broadcast(headway_tails(roster))
    return complete_rows(roster).crossJoin(tails).where(_at_edge()).drop("p_lo", "p_hi")


def pooled_rows(roster: DataFrame) -> DataFrame:
    """Complete rows once for each pool they belong to, named in ``sample_type``.

    All pools share one pass over the rows and one join with segment support.
    """
    support = F.col("support")
    types = F.array(F.when(support >= COMMON_MIN_SUPPORT, "common"),
                    F.when((support >= RARE_SUPPORT[0]) & (support < RARE_SUPPORT[1]), "rare"),
                    F.when(_at_edge(), "boundary"))
    rows = supported_complete_rows(roster).crossJoin(F.broadcast(headway_tails(roster)))
    return (rows.withColumn("sample_type", F.explode(F.array_compact(types)))
            .drop("support", "p_lo", "p_hi"))


def seeded_sample(rows: DataFrame, n: int, seed: int = 42, key: str = "ride_id") -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable from ``seed``."""
    return (rows.withColumn("_okey", C.seeded_order_key(seed, key))
            .orderBy("_okey", key).limit(n).drop("_okey"))


def _draws() -> F.Column:
    """Rows to draw for the row's ``sample_type``."""
    return F.element_at(F.create_map(*[F.lit(x) for kv in DRAWS.items() for x in kv]), F.col("sample_type"))


def golden_draws(roster: DataFrame, seed: int = 42, columns=None) -> DataFrame:
    """Draw common, rare and boundary rows and stack them with ``sample_type``.

    A row may appear under two types.  Each task passes on only its own first
    rows of each type, so a large pool does not reach one task.
    """
    cols = list(columns or roster.columns)
    order = Window.partitionBy("sample_type").orderBy("_okey", "ride_id")
    return (pooled_rows(roster).select("sample_type", C.seeded_order_key(seed).alias("_okey"), *cols)
            .withColumn("_pos", F.row_number().over(order))
            .where(F.col("_pos") <= max(DRAWS.values())).where(F.col("_pos") <= _draws())
            .select("sample_type", *cols))


def pool_draw_counts(roster: DataFrame) -> DataFrame:
    """Rows drawn per sample type: min(draws, pool size); empty pools give 0."""
    sizes = pooled_rows(roster).groupBy("sample_type").agg(F.count(F.lit(1)).alias("n"))
    types = roster.sparkSession.createDataFrame([(t,) for t in DRAWS], "sample_type string")
    return types.join(sizes, "sample_type", "left").select(
        "sample_type", F.least(F.coalesce("n", F.lit(0)), _draws()).cast("bigint").alias("drawn"))
