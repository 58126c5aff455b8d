"""Mixing sources to target weights along a training curriculum.

Every source has a weight that changes over training time t from 0 to 1,

    weight(t) = weight * (1 + lean * (2 t - 1)),  -1 <= lean <= 1,

so a source with a positive lean comes later in training.  Its integral over the
whole run is ``weight``, which sets the source's share of all words.  (Leans that
cancel out when multiplied by the weights keep the pace of training even.)  Within a
source, documents queue in a fixed pseudo-random order, and the queue repeats
until the share is used up.  A document's place in the queue is the word demand
at which it is due; inverting the integrated schedule gives its position in
training.

All of this is DataFrame code.  A running sum over one source never sits in one
task: documents fall into ``BUCKETS`` ranges of the queue, whose totals are
summed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
BUCKETS = 4096
KEY = ["named", "name"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _keyed(df: DataFrame) -> DataFrame:
    """Source as two columns that are never NULL, so that it can be a join key."""
    return df.withColumns({"named": F.col("source").isNotNull(),
                           "name": F.coalesce("source", F.lit(""))})


def rotating_schedules(sources: DataFrame, weights: tuple[float, ...],
                       leans: tuple[float, ...]) -> DataFrame:
    """Schedules dealt to sources in code-point order, NULL last, starting over when used up."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1

    def dealt(values: tuple[float, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]),
                            (place % len(values) + 1).cast("int"))
    return sources.select("source", dealt(weights).alias("weight"), dealt(leans).alias("lean"))


def source_targets(sizes: DataFrame, schedules: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """Words that each source gives: its weight's share of all words.

    No source gives more than ``repeats`` times its size; what it can't give is
    shared among the others by weight.  In order of size by weight the capped
    sources come first, so the level of the rest follows from running sums.  The
    windows here run over one row per source.
    """
    both = (_keyed(sizes).join(_keyed(schedules).drop("source"), KEY, "left")
            .withColumn("weight", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)))
            .withColumn("cap", F.lit(float(repeats)) * F.col("source_size"))
            .withColumn("turn", F.when(F.col("weight") > 0, F.col("cap") / F.col("weight"))))
    line = Window.orderBy(F.col("turn").asc_nulls_last(), *KEY)
    before = F.coalesce(F.sum("cap").over(line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(line.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    level = F.when(F.col("left") > 0, (F.col("total") - F.col("before")) / F.col("left"))
    return (both.withColumns({"total": F.sum("source_size").over(everything),
                              "before": before, "left": left})
            .withColumn("level", F.when(level <= F.col("turn"), level))
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.when(F.col("weight") > 0, F.least(
                "cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap")))).otherwise(0.0))
            .select("source", *KEY, "source_size", "target",
                    F.least(F.greatest(F.coalesce("lean", F.lit(0.0)), F.lit(-1.0)), F.lit(1.0))
                    .alias("lean")))


def training_plan(rows: DataFrame, schedules: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """How often and when each document is due.

    ``rows`` has ``doc_id``, ``source``, ``size`` (words) and any other columns but
    those added here: ``source_size``, ``target`` (words, of the source), ``taken``
    (words, repeats counted) and ``positions`` (one in 0..1 for each time the
    document is taken).  A document is taken when the middle of its place in the
    queue comes before the target, so a source misses its target by half a
    document at most.  Documents without words are due like others but take
    none; a source without words, or without a schedule, gives nothing.
    """
    rows = _keyed(rows).withColumn("ticket", F.xxhash64("doc_id", "size"))
    # The top 12 bits of the ticket, from lowest to highest: ranges of the queue.
    rows = rows.withColumn("bucket", F.shiftright("ticket", 52))
    assert BUCKETS == 1 << 12
    totals = rows.groupBy(*KEY, "bucket").agg(F.sum("size").alias("held"))
    sizes = totals.groupBy(*KEY).agg(F.sum("held").alias("source_size")).withColumn(
        "source", F.when(F.col("named"), F.col("name"))).drop(*KEY)
    targets = source_targets(sizes, schedules, repeats).drop("source")
    earlier = Window.partitionBy(*KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*KEY, "bucket", F.coalesce(F.sum("held").over(earlier), F.lit(0))
                            .alias("ahead")).join(targets, KEY)
    queue = Window.partitionBy(*KEY, "bucket").orderBy("ticket", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    middle = F.col("ahead") + F.sum("size").over(queue) - F.col("size") / 2
    times = F.when(F.col("source_size") > 0, F.least(F.lit(repeats), F.greatest(
        F.lit(0), F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))))).otherwise(0)
    lean = F.col("lean")

    def due(time: Column) -> Column:
        share = (time * F.col("source_size") + F.col("middle")) / F.col("target")
        return 2 * share / (1 - lean + F.sqrt((1 - lean) * (1 - lean) + 4 * lean * share))
    turns = F.slice(F.array(*[F.lit(i) for i in range(repeats)]), 1, F.col("times").cast("int"))
    return (rows.join(offsets, [*KEY, "bucket"])
            .withColumn("middle", middle).withColumn("times", times)
            .withColumn("positions", F.transform(turns, due))
            .withColumn("taken", F.col("times") * F.col("size"))
            .drop(*KEY, "ticket", "bucket", "ahead", "lean", "middle", "times"))


def mixed_documents(docs: DataFrame, schedules: DataFrame, repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents in training order: all columns of ``docs``, a row for each time one is taken.

    NULL and empty texts are due like others; a source without words, or without a
    schedule, gives nothing.  Repeated rows are taken one by one.  An empty table
    gives an empty result.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    due = training_plan(rows, schedules, repeats).select(
        "row", F.explode("positions").alias("position"))
    return due.orderBy("position", "row.doc_id").select("row.*")


def with_position(mixed: DataFrame) -> DataFrame:
    """Adds ``position``, each row's place in training from 0 without gaps.

    ``mixed`` is what ``mixed_documents`` returned, written as Parquet and just read
    back: a row's file, in the order of writing, and its place there give its position.
    A column of that name is replaced; an empty table gives an empty result.
    """
    place = mixed.metadataColumn("_metadata")
    file = place["file_name"].alias("file")
    files = mixed.select(file).groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
    # One row per file.  Names hold the number of the task and of its file.
    task = F.regexp_extract("file", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(task, F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("ahead"))
    names = [c for c in mixed.columns if c.lower() != "position"]
    rows = mixed.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), file,
                        place["row_index"].alias("at"))
    return rows.join(offsets, "file").select(
        "row.*", (F.col("ahead") + F.col("at")).alias("position"))
