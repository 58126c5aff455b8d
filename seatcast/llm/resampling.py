"""Importance resampling towards a target distribution.

Texts are bags of hashed features, runs of one or more words.  A feature that is more
common in the target texts than in the corpus has a positive gain, and a document's weight
is its mean gain.  Adding Gumbel noise and taking the highest scores draws documents
without replacement, in proportion to the exponential of their weights.

The draw needs no global sort.  The scores are written once; a numeric search for the
cutoff then counts, in each round, how many rows reach some evenly spaced thresholds, and
narrows the range until one score is left.  Rows that tie there are cut by identifier in
the same way.  Only the drawn rows are range-partitioned, to number them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatcast.llm.staging import staged
from seatcast.llm.texts import per_text, pieces, runs, text_bytes

BUCKETS = 10_000
# Thresholds counted in one pass over the scores; 15 make four steps of halving.
THRESHOLDS = 15
# Words up to this size are hashed side by side, the few longer ones on their own.
SIDE_BY_SIDE = 32

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
# Words are runs of ASCII letters and digits and of all bytes beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True
# What each byte does to the register of a CRC-32.
CRC_STEPS = np.array([zlib.crc32(bytes([0xFF ^ i])) ^ 0xFF000000 for i in range(256)], np.uint32)


def crc32_of(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each slice of ``data``."""
    out = np.zeros(len(starts), np.uint32)
    sizes = ends - starts
    long = np.flatnonzero(sizes > SIDE_BY_SIDE)
    for i in long:
        out[i] = zlib.crc32(data[starts[i]:ends[i]])
    order = np.argsort(sizes, kind="stable")[:len(sizes) - len(long)]
    register, at = np.full(len(order), 0xFFFFFFFF, np.uint32), starts[order]
    firsts = np.searchsorted(sizes[order], np.arange(SIDE_BY_SIDE), side="right")
    for step, first in enumerate(firsts):
        if first == len(order):
            break
        part = register[first:]
        register[first:] = CRC_STEPS[(part ^ data[at[first:] + step]) & 0xFF] ^ (part >> np.uint32(8))
    out[order] = ~register
    return out


class Features:
    """Buckets of the features of several texts, and how many each text has."""

    def __init__(self, texts: pa.Array, words: int, buckets: int) -> None:
        data, bounds = text_bytes(texts)
        data = LOWER[data]
        starts, ends = runs(IN_WORD[data], bounds)
        self.words = np.diff(np.searchsorted(starts, bounds))
        if words > 1:
            # Words end to end, one space after each, so that every run is one slice.
            sizes = ends - starts + 1
            after = np.cumsum(sizes)
            joined = np.full(after[-1] if len(after) else 0, ord(" "), np.uint8)
            at = np.arange(len(joined)) - np.repeat(after - sizes, sizes)
            inside = at < np.repeat(sizes - 1, sizes)
            joined[inside] = data[(np.repeat(starts, sizes) + at)[inside]]
            data, starts, ends = joined, after - sizes, after - 1
        owner = np.repeat(np.arange(len(self.words)), self.words)
        first, last = [], []
        for n in range(1, words + 1):
            one = np.arange(len(starts) - n + 1)
            one = one[owner[one] == owner[one + n - 1]]
            first.append(one)
            last.append(one + n - 1)
        first, last = np.concatenate(first), np.concatenate(last)
        order = np.argsort(first, kind="stable") if words > 1 else slice(None)
        first, last = first[order], last[order]
        self.buckets = crc32_of(data, starts[first], ends[last]) % buckets
        self.bounds = np.searchsorted(owner[first], np.arange(len(self.words) + 1))


def bucket_counts(texts: DataFrame, words: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for piece in pieces(batches):
            counts += np.bincount(Features(piece.column("text"), words, buckets).buckets, minlength=buckets)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": some, "n": counts[some]})

    counts = np.zeros(buckets, np.int64)
    # At most one row for each bucket.
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of each bucket says for the target: thousandths of a log ratio, whole."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    n = len(s)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def weighed(docs: DataFrame, gain: np.ndarray, words: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            features = Features(piece.column("text"), words, len(gain))
            n = np.diff(features.bounds)
            total = per_text(gain[features.buckets], features.bounds)
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"), "n_words": features.words.astype(np.int64),
                "n_features": n, "weight": total // np.maximum(n, 1)})
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """Gumbel noise in whole thousandths, fixed by the document's identifier."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((h + 0.5) / 2.0**32)))


def largest_reaching(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The largest whole number that ``wanted`` values reach, and how many exceed it.

    ``wanted`` is at least 1 and at most the number of rows.  Each round is one count over
    all rows, for several thresholds at once.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0  # values over ``high``
    while low < high:
        step = -((low - high) // (THRESHOLDS + 1))
        marks = list(range(low + step, high + 1, step))
        counts = rows.agg(*[F.count_if(value >= F.lit(mark).cast("long")) for mark in marks]).first()
        enough = [mark for mark, n in zip(marks, counts, strict=True) if n >= wanted]
        short = [(mark, n) for mark, n in zip(marks, counts, strict=True) if n < wanted]
        low = enough[-1] if enough else low
        if short:
            high, above = short[0][0] - 1, short[0][1]
    return low, above


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """Adds ``rank``, from 1 in the given order, without sorting in one task."""
    parts = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("at", 33)
    # One row for each partition.
    sizes = parts.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return parts.withColumn("part", part).join(F.broadcast(before), "part").withColumn(
        "rank", F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1).drop("part", "before", "at")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: int = 2024,
             words: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Draws ``percent`` percent of the documents, preferring those like the target texts.

    ``docs`` has ``doc_id`` (a whole number) and ``text``, ``target`` has ``text``; other
    columns are ignored.  Features are runs of 1 to ``words`` words.  Documents of fewer than
    ``min_words`` words are weighed but not drawn.  Returns one row per input row: ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank``, which counts the drawn rows from 1 by
    falling score, ties to the smaller ``doc_id``, and is NULL for the others.

    A NULL text counts as empty and has weight 0.  Rows without a ``doc_id`` share one noise
    and come after all others in ties.  Rows that repeat a ``doc_id`` are drawn independently;
    which of two equal ones is drawn makes no difference.  Empty tables give empty results, and
    without target texts only the corpus decides.
    """
    gain = gains(bucket_counts(docs, words, buckets), bucket_counts(target, words, buckets))
    scored = staged(weighed(docs, gain, words).withColumn("score", F.col("weight") + noise(seed)), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    wanted = able.count() * percent // 100
    result = ("doc_id", "n_features", "weight", "score")
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    score, late = F.col("score"), -F.coalesce(F.col("doc_id"), F.lit(2**63 - 1))
    cutoff, above = largest_reaching(able, score, wanted)
    last, _ = largest_reaching(able.where(score == cutoff), late, wanted - above)
    drawn = (F.col("n_words") >= min_words) & ((score > cutoff) | ((score == cutoff) & (late >= last)))
    ranked = numbered(scored.where(drawn).select(*result), F.desc("score"), F.asc_nulls_last("doc_id"))
    rest = scored.where(~drawn).select(*result, F.lit(None).cast("long").alias("rank"))
    # Equal rows at the cutoff all come this far; those beyond the number wanted stay undrawn.
    return ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionByName(rest)
