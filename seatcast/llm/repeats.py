"""Removal of repeated strings with a suffix array and its common-prefix intervals.

A byte goes if it lies in a string of ``length`` bytes that also starts anywhere
else.  The suffix array is sparse: every string of that length holds an anchor, a
place picked by the text inside the string alone (the ``GRAM`` bytes with the
smallest hash), so equal strings share an anchor at the same offset.

1. Anchors whose whole surroundings (all strings that hold the anchor) equal
   those of another anchor repeat entirely.  Hashes show this, and one anchor of
   each such group goes on.
2. The others, next to the ends of repeats, are sorted by the text that follows
   them.  A stack scan over the common prefixes of neighbours yields the tree of
   intervals, one for each repeated continuation with all its occurrences.
   Within an interval, occurrences are compared by the text before them: where
   left extensions part, a maximal repeat begins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.groups import changes, whole_groups
from seatcast.llm.staging import staged
from seatcast.llm.texts import RollingHash, mix, pieces, text_bytes

LENGTH = 200
GRAM = 32
# Interval members compared at a time.
AT_ONCE = 1 << 17


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or greatest value of each window, from running ones within blocks."""
    n = len(values)
    blocks = np.pad(values, (0, -n % width), mode="edge").reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n - width + 1], ahead[width - 1:n])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, place, gram hash and hash of the surroundings of each anchor."""
    width = length - GRAM + 1
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    hashes = RollingHash.of_bytes(data)
    at = np.arange(len(data) - GRAM + 1)
    grams = hashes.slices(at, at + GRAM)
    least = sliding(np.minimum, grams, width)
    for end in bounds[1:-1]:
        # Strings that would cross into the next text pick nothing.
        least[max(0, end - length + 1):end] = 0
    least = np.pad(least, width - 1)
    at = np.flatnonzero(sliding(np.maximum, least, width) == grams)
    text = np.searchsorted(bounds, at, side="right") - 1
    start = np.maximum(bounds[text], at + GRAM - length)
    end = np.minimum(bounds[text + 1], at + length)
    fits = (at + GRAM <= bounds[text + 1]) & (end - start >= length)
    at, text, start, end = at[fits], text[fits], start[fits], end[fits]
    around = mix(hashes.slices(start, end) + ((at - start) * 4 * length + end - at).astype(np.uint64))
    return text, at - bounds[text], grams[at], around


def _find_anchors(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            text, at, gram, around = anchors(*text_bytes(piece.column("text")), length)
            yield pa.RecordBatch.from_pydict({
                "row": piece.column("row").take(pa.array(text)), "at": at.astype(np.int32),
                "gram": gram.view(np.int64), "around": around.view(np.int64)})
    return run


def _surroundings(length: int) -> Callable:
    """Cuts out the text before (closest byte first) and after each wanted anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            for row, text, wanted in zip(*(piece.column(c).to_pylist() for c in (
                    "row", "text", "wanted")), strict=True):
                data = text.encode()
                places = [w["at"] for w in wanted]
                for i in range(0, len(places), 2000):
                    part = places[i:i + 2000]
                    yield pa.RecordBatch.from_pydict({
                        "row": pa.array([row] * len(part), pa.int64()),
                        "at": pa.array(part, pa.int32()),
                        "gram": pa.array([w["gram"] for w in wanted[i:i + 2000]], pa.int64()),
                        "before": [data[max(0, p + GRAM - length):p][::-1] for p in part],
                        "after": [data[p:p + length] for p in part]})
    return run


class Strings:
    """Byte strings as rows of a matrix, to compare many pairs at once."""

    def __init__(self, strings: list[bytes], width: int) -> None:
        self.sizes = np.array([len(s) for s in strings])
        self.rows = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in strings),
                                  np.uint8).reshape(len(strings), width)

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common prefix of each pair."""
        differ = self.rows[a] != self.rows[b]
        first = np.where(differ.any(1), differ.argmax(1), differ.shape[1])
        return np.minimum(first, np.minimum(self.sizes[a], self.sizes[b]))


def prefix_intervals(common: list[int]) -> Iterator[tuple[int, int, int]]:
    """(shared length, first, last) of each common-prefix interval, inner ones first.

    ``common[i]`` is what sorted suffixes i and i + 1 share.
    """
    stack: list[tuple[int, int]] = []
    for i, shared in enumerate([*common, 0]):
        first = i
        while stack and stack[-1][0] > shared:
            size, first = stack.pop()
            yield size, first, i
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def maximal_repeats(group: np.ndarray, before: list[bytes], after: list[bytes],
                    length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(occurrence, bytes before its anchor, bytes after) for repeats of ``length`` or more.

    Rows are sorted by ``group`` (the gram) and ``after``.
    """
    n = len(group)
    left, right = Strings(before, length - GRAM), Strings(after, length)
    pairs = np.arange(n - 1)
    common = np.concatenate([right.common(p, p + 1) for p in np.split(
        pairs, range(AT_ONCE, n - 1, AT_ONCE))])
    common[group[1:] != group[:-1]] = 0
    rank = np.empty(n, np.int64)
    rank[sorted(range(n), key=before.__getitem__)] = np.arange(n)
    found: list[tuple[int, int, int]] = []
    held = 0

    def occurrences() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shared, first, last = np.array(found).T
        sizes = last - first + 1
        interval = np.repeat(np.arange(len(found)), sizes)
        member = np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes - first, sizes)
        order = np.lexsort((rank[member], interval))
        member = member[order]
        # In order of left extension, an occurrence shares most with a neighbour.
        same = np.flatnonzero(interval[1:] == interval[:-1])
        extends = np.zeros(len(member), np.int64)
        reach = np.concatenate([left.common(member[s], member[s + 1]) for s in np.split(
            same, range(AT_ONCE, len(same), AT_ONCE))])
        extends[same] = reach
        extends[same + 1] = np.maximum(extends[same + 1], reach)
        long = extends + shared[interval] >= length
        return member[long], extends[long], shared[interval][long]

    for interval in prefix_intervals(common.tolist()):
        found.append(interval)
        held += interval[2] - interval[1] + 1
        if held > AT_ONCE:
            yield occurrences()
            found, held = [], 0
    if found:
        yield occurrences()


def _scan(length: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["gram"]):
            gram = table.column("gram").to_numpy()
            bounds = changes(gram)
            alone = np.repeat(np.diff(bounds) == 1, np.diff(bounds))
            table, gram = table.filter(pa.array(~alone)), gram[~alone]
            if not len(gram):
                continue
            row, at = table.column("row").to_numpy(), table.column("at").to_numpy()
            for member, left, right in maximal_repeats(
                    gram, table.column("before").to_pylist(), table.column("after").to_pylist(), length):
                yield pa.RecordBatch.from_pydict({
                    "row": row[member], "start": (at[member] - left).astype(np.int32),
                    "end": (at[member] + right).astype(np.int32)})
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the covers of each text to spans and removes them."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for piece in pieces(batches):
        sizes, removed, kept = [], [], []
        for text, covers in zip(piece.column("text").to_pylist(), piece.column("covers").to_pylist(),
                                strict=True):
            data, spans = (text or "").encode(), []
            for start, end in sorted((c["start"], min(c["end"], len(data))) for c in covers or []):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            rest, at = [], 0
            for start, end in spans:
                rest.append(data[at:start])
                at = end
            sizes.append(len(data))
            removed.append([{"start": a, "end": b} for a, b in spans])
            kept.append(b"".join([*rest, data[at:]]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": piece.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
            "removed": pa.array(removed, kind), "kept": pa.array(kept, pa.binary())})


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Each document without the bytes of strings that start twice or more in the table.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal removed runs: start and
    end in UTF-8 bytes, end exclusive) and ``kept``, the remaining bytes.  Strings
    are judged on the input, overlapping ones included, and never cross documents.
    A NULL text is empty.  Repeated rows are copies like any other, so they lose
    every string of ``length`` bytes.
    """
    if length < 2 * GRAM:
        raise ValueError(f"repeats of under {2 * GRAM} bytes are not supported")
    # Copies share the row number, so one of them speaks for all.
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    found = staged(texts.select("row", "text").mapInArrow(
        _find_anchors(length), "row long, at int, gram long, around long"), "anchors")
    # Most anchors occur once and are done with here.
    often = found.groupBy("gram").count().where("count > 1").select("gram")
    shared = staged(found.join(often, "gram"), "shared-anchors")
    # Any one anchor of a group will do; staging settles which.
    alike = staged(shared.groupBy("gram", "around").agg(
        F.count("*").alias("n"), F.first("row").alias("row"), F.first("at").alias("at")),
        "surroundings")
    entire = shared.join(alike.where("n > 1").select("gram", "around"), ["gram", "around"]).select(
        "row", (F.col("at") + GRAM - length).alias("start"), (F.col("at") + length).alias("end"))
    parting = alike.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = alike.join(parting, "gram").groupBy("row").agg(
        F.collect_list(F.struct("at", "gram")).alias("wanted"))
    # With the same columns as in the last join, so that texts are shuffled once for both.
    edges = (texts.join(wanted, "row").select("row", "doc_id", "text", "wanted")
             .mapInArrow(_surroundings(length),
                         "row long, at int, gram long, before binary, after binary")
             .repartition("gram").sortWithinPartitions("gram", "after")
             .mapInArrow(_scan(length), "row long, start int, end int"))
    covers = entire.unionAll(edges).groupBy("row").agg(
        F.collect_set(F.struct(F.greatest("start", F.lit(0)).alias("start"), "end")).alias("covers"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.join(covers, "row", "left").select("doc_id", "text", "covers").mapInArrow(
        _cut, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
