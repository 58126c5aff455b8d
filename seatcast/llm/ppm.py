"""Scoring texts by prediction by partial matching (PPM).

A trie of byte contexts, up to ``ORDER`` bytes deep, counts which byte follows.
A byte is predicted from the longest context that the training texts hold.  If
it never followed there, an escape leads to the next shorter context, where the
bytes already ruled out are excluded.  Escapes cost half a count for each
distinct byte seen (method D).  At the end all 256 bytes are equally likely, so
every text has a positive probability.

A text is read as its words in lower case (A-Z), each followed by a space, and a
line feed as the end.  The probability of a byte depends only on it and the
``ORDER`` bytes before, its window.  So each distinct window is scored once, in
partitions that hold all contexts with the same last two bytes.  Scores of the
most frequent windows, ``HEAD`` at most, go to every task; the rare rest is joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.llm.groups import whole_groups
from seatcast.llm.staging import staged
from seatcast.llm.texts import RollingHash, pieces, runs

ORDER = 5
END = b"\n"
SLOT_BITS = 22
# Texts are read in pieces of so many bytes, and a task holds about so many counts before it merges
# them.  Each byte of a piece takes over 100 bytes of arrays while its windows and words are formed.
READ_BYTES = 512 << 10
MERGE_AT = 1_500_000
WINDOW, WORD = 0, 1
HEAD = {WINDOW: 1 << 19, WORD: 1 << 18}


class Stream:
    """Texts as PPM reads them: windows, words, and the text that each belongs to."""

    def __init__(self, texts: list[str | None]) -> None:
        parts = []
        for text in texts:
            words = (text or "").encode().lower().split()  # A-Z and ASCII spaces only, on bytes
            parts.append(END * ORDER + b" ".join([*words, END]))
        bounds = np.cumsum([0, *map(len, parts)])
        data = np.frombuffer(b"".join(parts), np.uint8)
        read = np.ones(len(data), bool)
        for i in range(ORDER):
            read[bounds[:-1] + i] = False
        at = np.flatnonzero(read)
        self.windows = data[at].astype(np.uint64)
        for back in range(1, ORDER + 1):
            self.windows |= data[at - back].astype(np.uint64) << np.uint64(8 * back)
        self.window_bounds = bounds - ORDER * np.arange(len(bounds))
        starts, ends = runs((data != 0x20) & (data != 0x0A), bounds)
        self.words = RollingHash.of_bytes(data).slices(starts, ends)
        self.word_bounds = np.searchsorted(starts, bounds)


def summed(keys: np.ndarray, *counts: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, and the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return [keys[starts], *(np.add.reduceat(c[order], starts) if len(keys) else c for c in counts)]


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of a task's windows and words: in texts to learn from, and in all."""
    held: dict[int, list[list[np.ndarray]]] = {WINDOW: [], WORD: []}

    def merged(kind: int) -> list[np.ndarray]:
        return summed(*(np.concatenate(x) for x in zip(*held[kind], strict=True)))

    def out(kind: int) -> Iterator[pa.RecordBatch]:
        keys, learned, seen = merged(kind)
        for i in range(0, len(keys), 100_000):
            s = slice(i, i + 100_000)
            yield pa.RecordBatch.from_pydict({
                "kind": np.full(len(keys[s]), kind, np.int8), "key": keys[s].view(np.int64),
                "learned": learned[s], "seen": seen[s]})

    for piece in pieces(batches, size=READ_BYTES):
        stream = Stream(piece.column("text").to_pylist())
        learn = piece.column("learn").to_numpy(zero_copy_only=False).astype(np.int64)
        for kind, keys, bounds in ((WINDOW, stream.windows, stream.window_bounds),
                                   (WORD, stream.words, stream.word_bounds)):
            held[kind].append(summed(keys, np.repeat(learn, np.diff(bounds)),
                                     np.ones(len(keys), np.int64)))
            if sum(len(x[0]) for x in held[kind]) > MERGE_AT:
                held[kind] = [merged(kind)]
                if len(held[kind][0][0]) > MERGE_AT // 2:
                    yield from out(kind)
                    held[kind] = []
    for kind in held:
        if held[kind]:
            yield from out(kind)


def low_bytes(codes: np.ndarray, n: int) -> np.ndarray:
    return codes & np.uint64((1 << (8 * n)) - 1)


class Level:
    """The trie's nodes at one depth: contexts with the bytes that follow them.

    A code holds the following byte in its lowest 8 bits, then the context's
    bytes from the last to the first.
    """

    def __init__(self, depth: int, codes: np.ndarray, counts: np.ndarray,
                 shorter: Level | None = None) -> None:
        self.codes, self.counts = codes, counts
        contexts = codes >> np.uint64(8)
        starts = np.flatnonzero(np.concatenate(([True], contexts[1:] != contexts[:-1])))
        self.contexts = contexts[starts]
        self.total = np.add.reduceat(counts, starts)
        self.distinct = np.diff(np.append(starts, len(codes)))
        if shorter:
            # How often the bytes that follow here follow the next shorter context.
            self.excluded = np.add.reduceat(shorter.count(low_bytes(codes, depth)), starts)

    def count(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.counts[at], 0)


def short_levels(codes: np.ndarray, counts: np.ndarray) -> list[Level]:
    """The two lowest levels, from the counts of all pairs of a byte and the one before it."""
    if not len(codes):
        return []
    lowest = Level(0, *summed(low_bytes(codes, 1), counts))
    return [lowest, Level(1, codes, counts, lowest)]


def log_probabilities(windows: np.ndarray, learned: np.ndarray, short: list[Level]) -> np.ndarray:
    """Log10 probability of the last byte of each window after its other bytes.

    ``windows`` must hold every window that was learned with the same last two
    context bytes; ``short`` has the levels over all windows.
    """
    if not short:
        return np.full(len(windows), -np.log10(256))
    levels = list(short)
    known = learned > 0
    if known.any():
        for depth in range(2, ORDER + 1):
            codes, counts = summed(low_bytes(windows[known], depth + 1), learned[known])
            levels.append(Level(depth, codes, counts, levels[-1]))
    log, open_ = np.zeros(len(windows)), np.ones(len(windows), bool)
    # Counts and distinct bytes that the longer context has ruled out.
    out_count, out_distinct = np.zeros(len(windows)), np.zeros(len(windows))
    for depth in range(len(levels) - 1, -1, -1):
        level, codes = levels[depth], low_bytes(windows, depth + 1)
        context = codes >> np.uint64(8)
        at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
        here = open_ & (level.contexts[at] == context)
        total, distinct = level.total[at] - out_count, level.distinct[at] - out_distinct
        count = level.count(codes)
        hit, miss = here & (count > 0), here & (count == 0) & (distinct > 0)
        log[hit] += np.log10((count[hit] - 0.5) / total[hit])
        log[miss] += np.log10(0.5 * distinct[miss] / total[miss])
        open_ &= ~hit
        if depth:
            out_count = np.where(here, level.excluded[at], 0)
            out_distinct = np.where(here, level.distinct[at], 0)
    log[open_] -= np.log10(256 - levels[0].distinct[0])
    return log


def _window_scores(short: list[Level]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["context"]):
            keys, learned = table.column("key").to_numpy(), table.column("learned").to_numpy()
            yield pa.RecordBatch.from_pydict({
                "kind": np.full(len(keys), WINDOW, np.int8), "key": keys,
                "seen": table.column("seen").combine_chunks(), "known": learned > 0,
                "score": log_probabilities(keys.view(np.uint64), learned, short)})
    return run


SCORED = "kind byte, key long, seen long, known boolean, score double"


class Head:
    """Scores of frequent windows or words, found by hash in a table without chains.

    Of keys that fall into one slot the last stays; the others count as rare.
    """

    def __init__(self, rows: pd.DataFrame) -> None:
        self.rows = rows
        self.slots: tuple[np.ndarray, ...] | None = None

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each key is here, its score, and whether it was learned."""
        def slot(keys: np.ndarray) -> np.ndarray:
            return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        if self.slots is None:
            own = self.rows["key"].to_numpy().view(np.uint64)
            # Row numbers from 1; an empty slot leads to a row that matches no key.
            table = np.zeros(1 << SLOT_BITS, np.int32)
            table[slot(own)] = np.arange(1, len(own) + 1)
            self.slots = (table, np.append(np.uint64(0), own),
                          np.append(0.0, self.rows["score"]), np.append(False, self.rows["known"]))
        table, own, score, known = self.slots
        at = table[slot(keys)]
        return (at > 0) & (own[at] == keys), score[at], known[at]

    def __getstate__(self) -> dict:
        return {"rows": self.rows, "slots": None}


def _score(heads: dict[int, Head]):
    """Sums over frequent windows and words of each text, and its rare ones with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=READ_BYTES):
            stream = Stream(piece.column("text").to_pylist())
            out: dict = {c: piece.column(c) for c in piece.schema.names if c != "text"}
            for kind, name, keys, bounds in (
                    (WINDOW, "window", stream.windows, stream.window_bounds),
                    (WORD, "word", stream.words, stream.word_bounds)):
                here, score, known = heads[kind].find(keys)
                sums = np.concatenate(([0.0], np.cumsum(np.where(here, score, 0.0))))
                rare = np.flatnonzero(~here)
                cuts = np.searchsorted(rare, bounds).astype(np.int32)
                out[f"{name}_score"] = np.diff(sums[bounds])
                out[f"{name}_known"] = np.diff(np.concatenate(([0], np.cumsum(known & here)))[bounds])
                out[f"rare_{name}s"] = pa.ListArray.from_arrays(cuts, keys[rare].view(np.int64))
            out["n_words"] = np.diff(stream.word_bounds)
            yield pa.RecordBatch.from_pydict(out)
    return run


def ppm_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Scores all documents with a PPM model and a word-count baseline.

    Takes ``doc_id`` and ``text``; ``learn`` says which rows to learn from (NULL: no).
    Returns one row per input row: ``doc_id``, ``n_tokens`` (words, and one end),
    ``n_known`` (tokens that the training texts hold), ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities.  A NULL text is empty and
    consists of its end.  Rows are scored one by one, also repeated ones.
    """
    learned = F.coalesce(learn, F.lit(False))
    counts = staged(
        docs.select("text", learned.alias("learn"))
        .mapInArrow(_tally, "kind byte, key long, learned long, seen long")
        .groupBy("kind", "key").agg(F.sum("learned").alias("learned"), F.sum("seen").alias("seen")),
        "ppm-counts")
    windows, words = counts.where(f"kind = {WINDOW}"), counts.where(f"kind = {WORD}")

    # At most 65,536 pairs of bytes.
    pairs = (windows.where("learned > 0").groupBy((F.col("key").bitwiseAND(0xFFFF)).alias("code"))
             .agg(F.sum("learned").alias("n")).orderBy("code").toPandas())
    short = short_levels(pairs["code"].to_numpy().astype(np.uint64), pairs["n"].to_numpy())
    ends = docs.where(learned).count()
    total = words.agg(F.sum("learned"), F.sum((F.col("learned") > 0).cast("long"))).first()
    train_tokens, distinct = (total[0] or 0) + ends, (total[1] or 0) + (ends > 0)

    def base(count: Column) -> Column:
        return F.log10((count + 0.5) / F.lit(train_tokens + 0.5 * (distinct + 1)))
    context = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    scored = staged(
        windows.withColumn("context", context).repartition("context").sortWithinPartitions("context")
        .mapInArrow(_window_scores(short), SCORED)
        .unionAll(words.select("kind", "key", "seen", (F.col("learned") > 0).alias("known"),
                               base(F.col("learned")).alias("score"))), "ppm-scores")

    # The lowest of a row of bounds such that at most HEAD keys are seen as often.
    power = F.floor(8 * F.log2("seen"))
    sizes = scored.groupBy("kind", power.alias("power")).count().toPandas()
    heads = {}
    for kind in (WINDOW, WORD):
        part = sizes[sizes["kind"] == kind].sort_values("power", ascending=False)
        fits = part["power"][part["count"].cumsum() <= HEAD[kind]]
        least = int(fits.min()) if len(fits) else 1 << 10
        heads[kind] = Head(scored.where((F.col("kind") == kind) & (power >= least))
                           .select("key", "score", "known").toPandas())

    rows = staged(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        _score(heads),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row long, "
        "window_score double, window_known long, rare_windows array<long>, "
        "word_score double, word_known long, rare_words array<long>, n_words long"), "ppm-texts")
    rare = rows.select("row", F.lit(WINDOW).cast("byte").alias("kind"), F.explode("rare_windows").alias(
        "key")).unionAll(rows.select("row", F.lit(WORD).cast("byte"), F.explode("rare_words")))
    more = rare.join(scored, ["kind", "key"]).groupBy("row").agg(
        F.sum(F.when(F.col("kind") == WINDOW, F.col("score"))).alias("more_score"),
        F.sum(F.when(F.col("kind") == WORD, F.col("score"))).alias("more_base"),
        F.sum(F.when((F.col("kind") == WORD) & F.col("known"), 1)).alias("more_known"))

    def plus(column: str, other: str) -> Column:
        return F.col(column) + F.coalesce(other, F.lit(0))
    return rows.join(more, "row", "left").select(
        "doc_id", (F.col("n_words") + 1).alias("n_tokens"),
        (plus("word_known", "more_known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (plus("word_score", "more_base") + base(F.lit(ends))).alias("base_score"),
        plus("window_score", "more_score").alias("score"))
