"""Near-duplicates by SimHash, with pigeonring filtering of candidates.

A fingerprint has 64 bits in 8 segments on a ring.  If two fingerprints differ
in at most ``distance`` bits, then from some segment on every chain of l
consecutive segments holds at most l * distance / 8 of the differences.  For 3
bits this forces two neighbouring segments to be equal and at most one of the
next three to differ.  So candidates meet by equality on 32 bits, for each of 8
starts and 3 choices of the odd segment.  Pairs whose chain breaks its budget
further on are dropped before the full Hamming check.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.groups import changes, connected_components, roots, whole_groups
from seatcast.llm.staging import staged
from seatcast.llm.texts import pieces

SEGMENTS = 8
WIDTH = 64 // SEGMENTS
SEED = 42
# From this many fingerprints in a bucket on, looking up every fingerprint within
# the distance costs less than comparing all of them.
PAIRWISE_LIMIT = 8192


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bits set in over half of the shingles' hashes; 0 for a text without words."""
    words = text.lower().split()  # on bytes: A-Z, and the six ASCII spaces
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts, ends[width - 1:].tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 14):
        part = hashes[i:i + (1 << 14)].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit integer."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            bits = [fingerprint((t or "").encode(), shingle_words)
                    for t in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"),
                "bits": pa.array(np.array(bits, np.uint64).view(np.int64))})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, bits long")


def ring_masks(distance: int) -> list[tuple[int, int]]:
    """(start, bits that must be equal) for each chain that the budgets leave open."""
    if not 0 <= distance < SEGMENTS:
        raise ValueError(f"the distance must lie between 0 and {SEGMENTS - 1}")
    equal = sum(n * distance < SEGMENTS for n in range(1, SEGMENTS + 1))
    one_odd = sum(n * distance < 2 * SEGMENTS for n in range(1, SEGMENTS + 1))
    masks = {}
    for start in range(SEGMENTS):
        for odd in range(equal, one_odd) or [None]:
            agree = [(start + k) % SEGMENTS for k in range(one_odd) if k != odd]
            masks.setdefault(sum(((1 << WIDTH) - 1) << (WIDTH * k) for k in agree), start)
    return [(start, mask) for mask, start in masks.items()]


def within_budget(differ: np.ndarray, start: np.ndarray, distance: int) -> np.ndarray:
    """Whether each chain from ``start`` stays within its proportional budget."""
    fine, total = np.ones(len(differ), bool), np.zeros(len(differ), np.int64)
    for n in range(SEGMENTS):
        shift = ((start + n) % SEGMENTS * WIDTH).astype(np.uint64)
        total += np.bitwise_count((differ >> shift) & np.uint64((1 << WIDTH) - 1))
        fine &= total * SEGMENTS <= (n + 1) * distance
    return fine


def _pairs(bits: np.ndarray, start: np.ndarray, bounds: np.ndarray,
           distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs within the groups that ``bounds`` cut."""
    sizes = np.diff(bounds)
    end = np.repeat(bounds[1:], sizes)
    left = np.flatnonzero(np.repeat(sizes <= PAIRWISE_LIMIT, sizes))
    found, step = [], 1
    while len(left := left[left + step < end[left]]):
        differ = bits[left] ^ bits[left + step]
        near = np.flatnonzero(np.bitwise_count(differ) <= distance)
        near = near[within_budget(differ[near], start[left[near]], distance)]
        found.append((left[near], left[near] + step))
        step += 1
    return (np.concatenate([f[0] for f in found] or [left]),
            np.concatenate([f[1] for f in found] or [left]))


def _lookups(bits: np.ndarray, mask: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within one very large bucket, by looking up every neighbour within the distance."""
    order = np.argsort(bits)
    ranked = bits[order]
    free = [1 << i for i in range(64) if not mask >> i & 1]
    found = []
    for n in range(1, distance + 1):
        for flips in combinations(free, n):
            wanted = ranked ^ np.uint64(sum(flips))
            at = np.minimum(np.searchsorted(ranked, wanted), len(ranked) - 1)
            hit = np.flatnonzero((ranked[at] == wanted) & (ranked < wanted))
            if len(hit):
                found.append((order[hit], order[at[hit]]))
    return (np.concatenate([f[0] for f in found] or [order[:0]]),
            np.concatenate([f[1] for f in found] or [order[:0]]))


def _linking(masks: list[tuple[int, int]], distance: int) -> Callable:
    starts = np.array([s for s, _ in masks])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["ring", "part"]):
            ring, part, bits = (table.column(c).to_numpy() for c in ("ring", "part", "bits"))
            bits = bits.view(np.uint64)
            bounds = changes(ring, part)
            a, b = _pairs(bits, starts[ring], bounds, distance)
            for k in np.flatnonzero(np.diff(bounds) > PAIRWISE_LIMIT):
                at = slice(bounds[k], bounds[k + 1])
                more = _lookups(bits[at], masks[ring[bounds[k]]][1], distance)
                a, b = (np.concatenate((x, y + bounds[k])) for x, y in zip((a, b), more, strict=True))
            # Each group's links shrink to one link for each member, however many pairs it has.
            root = roots(len(bits), a, b)
            linked = np.flatnonzero(root != np.arange(len(bits)))
            yield pa.RecordBatch.from_pydict({
                "a": pa.array(bits[linked].view(np.int64)),
                "b": pa.array(bits[root[linked]].view(np.int64))})
    return run


def near_links(bits: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits, directly or in steps.

    ``bits`` holds distinct fingerprints.
    """
    masks = ring_masks(distance)
    signed = [m - (1 << 64) if m >> 63 else m for _, m in masks]
    parts = bits.select("bits", F.posexplode(F.array(
        *[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("ring", "part"))
    return (parts.repartition("ring", "part").sortWithinPartitions("ring", "part")
            .mapInArrow(_linking(masks, distance), "a long, b long").distinct())


def simhash_components(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints link at ``distance`` or fewer differing bits.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the
    smallest doc_id that links reach, itself included).  NULL and wordless texts
    have fingerprint zero and link like any other; copies share a fingerprint and
    enter the search once.  A component whose ids are all NULL has a NULL id.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first"))
    stars = connected_components(near_links(distinct.select("bits"), distance))
    labelled = (distinct.join(stars, F.col("bits") == F.col("node"), "left")
                .select("bits", "first", F.coalesce("root", "bits").alias("root")))
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    found = labelled.join(smallest, "root").select("bits", "component_id")
    return prints.join(found, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """The document with the smallest id of each component, with all columns of ``docs``.

    Rows without an id stay, and so does a row that repeats the id of a kept one.
    """
    extra = simhash_components(docs, shingle_words, distance).where("doc_id != component_id")
    return docs.join(extra.select("doc_id").distinct(), "doc_id", "left_anti").select(
        *[F.col(f"`{c}`") for c in docs.columns])
