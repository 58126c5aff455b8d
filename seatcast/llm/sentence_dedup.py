"""Substring de-duplication by sliding sentence spans.

Every run of ``SPAN`` consecutive sentences is hashed, and the hashes are joined
over the whole table.  The first place of a span, in order of document and
position, stays; sentences covered by any later place of a repeated span go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatcast.functions.broadcast import fits_broadcast
from seatcast.llm.staging import staged
from seatcast.llm.texts import SPACE, RollingHash, mix, pieces, runs, text_bytes

SPAN = 3
# Spans of fewer words, such as three one-word sentences, may repeat by chance, so
# they are lengthened by further sentences.
MIN_WORDS = 12
# A longer sentence counts as several, so that a repeated passage holds a whole span
# however long its sentences are.  It is cut after the word with the smallest hash of
# every ``CUT_WORDS`` in a row, so equal passages are cut alike whatever precedes them.
LONGEST = 16
CUT_WORDS = 12
STOPS = [int.from_bytes(stop.encode(), "big") for stop in ".!?։؟۔।॥။።។。！？．｡"]


def split_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of words; characters of scripts without spaces are words of their own."""
    starts, ends = runs(~SPACE[data], bounds)
    # First bytes of three- and four-byte characters, but for general punctuation.
    alone = np.flatnonzero((data >= 0xE0) & (data != 0xE2))
    if not len(alone):
        return starts, ends
    after = alone + np.where(data[alone] >= 0xF0, 4, 3)
    return np.union1d(starts, np.concatenate((alone, np.setdiff1d(after, ends)))), np.union1d(
        ends, np.concatenate((after, np.setdiff1d(alone, starts))))


def ends_sentence(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the last character before each end is a full stop of some script."""
    last = np.zeros(len(ends), bool)
    tail = np.zeros(len(ends), np.int64)
    for size in (1, 2, 3):
        tail += data[np.maximum(ends - size, 0)].astype(np.int64) << (8 * (size - 1))
        last |= np.isin(tail, [stop for stop in STOPS if stop.bit_length() > 8 * (size - 1)
                               and stop < 1 << (8 * size)])
    return last


def content_cuts(hashes: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Words after which sentences of over ``LONGEST`` words are cut."""
    ends = np.flatnonzero(last) + 1
    sizes = np.diff(ends, prepend=0)
    cut = np.zeros(len(hashes), bool)
    if not (sizes > LONGEST).any():
        return cut
    windows = np.lib.stride_tricks.sliding_window_view(hashes, CUT_WORDS)
    at = np.arange(len(windows))
    sentence = np.repeat(np.arange(len(ends)), sizes)
    at = at[(sentence[at] == sentence[at + CUT_WORDS - 1]) & (sizes[sentence[at]] > LONGEST)]
    least = windows[at].min(1)
    for i in range(CUT_WORDS):
        cut[at[hashes[at + i] == least] + i] = True
    return cut


# Identifiers may be missing or used twice, so the text tells rows apart too.
def row_id() -> Column:
    return F.xxhash64("doc_id", "text")


class Sentences:
    """Sentences of several texts, as ranges of words and of bytes.

    A sentence ends at a word that ends in a full stop, ! or ? of any script, and at
    a line break.  One of over ``LONGEST`` words is cut further.
    """

    def __init__(self, texts: pa.Array) -> None:
        data, self.bounds = text_bytes(texts)
        starts, ends = split_words(data, self.bounds)
        lines = np.concatenate(([0], np.cumsum(data == 0x0A)))
        text_ends = np.searchsorted(starts, self.bounds[1:]) - 1
        last = np.zeros(len(starts), bool)
        hashes = RollingHash.of_bytes(data).slices(starts, ends)
        if len(starts):
            last |= ends_sentence(data, ends)
            last[:-1] |= lines[starts[1:]] > lines[ends[:-1]]
            last[text_ends[text_ends >= 0]] = True
            last |= content_cuts(hashes, last)
        self.word_ends = np.flatnonzero(last) + 1
        self.word_starts = np.concatenate(([0], self.word_ends[:-1])) if len(
            self.word_ends) else self.word_ends
        self.starts, self.ends = starts[self.word_starts], ends[self.word_ends - 1]
        self.cuts = np.searchsorted(self.starts, self.bounds)
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.cuts))
        self.words = RollingHash(hashes)

    def spans(self, n: int, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First sentence, end (exclusive) and hash of each span within a text.

        From each sentence on, and back from each, the span is the shortest run of
        ``n`` sentences or more with ``min_words`` words.  Together they cover all of
        any repeated passage of that size.  The hash covers the words, so differences
        in white space don't matter.
        """
        one = np.arange(len(self.starts))
        ends = np.maximum(one + n, np.searchsorted(self.word_ends, self.word_starts + min_words) + 1)
        firsts = np.minimum(one + 1 - n, np.searchsorted(
            self.word_starts, self.word_ends - min_words, side="right") - 1)
        ahead, back = ends <= self.cuts[self.owner + 1], firsts >= self.cuts[self.owner]
        extra = back.copy()
        # Most spans are the shortest from both sides; those count once.
        extra[back] = ends[firsts[back]] != one[back] + 1
        first = np.concatenate((one[ahead], firsts[extra]))
        end = np.concatenate((ends[ahead], one[extra] + 1))
        a, b = self.word_starts[first], self.word_ends[end - 1]
        return first, end, mix(self.words.slices(a, b) + (b - a).astype(np.uint64))


def repeated_spans(docs: DataFrame, span: int = SPAN, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, place): sentences of each span that has an earlier place.

    ``place`` packs two sentence numbers, the first and the end (exclusive), into one long.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            sentences = Sentences(piece.column("text"))
            first, end, hashes = sentences.spans(span, min_words)
            owner = sentences.owner[first]
            start = sentences.cuts[owner]
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id").take(pa.array(owner)),
                "row": piece.column("row").take(pa.array(owner)),
                "place": pa.array((first - start << 32) + end - start),
                "span": pa.array(hashes.view(np.int64))})
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = staged(docs.select("doc_id", "text", row_id().alias("row")).mapInArrow(
        run, f"doc_id {kind}, row long, place long, span long"), "sentence-spans")
    # Counts come first, so that a span in a third of all documents is one row in the join.
    firsts = (spans.groupBy("span").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "place"))
                                        .alias("first")).where("n > 1")
              .select("span", F.col("first.row").alias("first_row"), F.col("first.place").alias("first_place")))
    return spans.drop("doc_id").join(firsts, "span").where(
        (F.col("row") != F.col("first_row")) | (F.col("place") != F.col("first_place"))).select("row", "place")


def drop_repeated_sentences(docs: DataFrame, span: int = SPAN,
                            min_words: int = MIN_WORDS) -> DataFrame:
    """Each document without the sentences that repeat earlier ones.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``n_sentences``, ``n_removed``, ``removed`` (start and end
    of each removed stretch, in bytes, end exclusive) and ``text``, the rest.
    Removed sentences take the white space after them along.  A NULL text stays
    NULL and has no sentences.  Rows that repeat an identifier with its text count
    as one document; rows without an identifier come before all others.
    """
    places = staged(repeated_spans(docs, span, min_words).groupBy("row").agg(
        F.collect_set("place").alias("places")), "repeated-places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for piece in pieces(batches):
            sentences = Sentences(piece.column("text"))
            counts, texts, removed = [], [], []
            for i, (text, places) in enumerate(zip(piece.column("text").to_pylist(), piece.column(
                    "places").to_pylist(), strict=True)):
                a, b = sentences.cuts[i], sentences.cuts[i + 1]
                gone = np.zeros(b - a, bool)
                for place in places or []:
                    gone[place >> 32:place & 0xFFFFFFFF] = True
                counts.append(int(gone.sum()))
                if not counts[-1]:
                    texts.append(text)
                    removed.append([])
                    continue
                edges = np.flatnonzero(np.diff(np.concatenate(([False], gone, [False]))))
                offset, data = sentences.bounds[i], text.encode()
                starts = np.append(sentences.starts[a:b] - offset, len(data))
                cuts = [(int(starts[x]), int(starts[y])) for x, y in edges.reshape(-1, 2)]
                kept, at = [], 0
                for x, y in cuts:
                    kept.append(data[at:x])
                    at = y
                texts.append(b"".join([*kept, data[at:]]).decode())
                removed.append([{"start": x, "end": y} for x, y in cuts])
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"), "n_sentences": np.diff(sentences.cuts),
                "n_removed": pa.array(counts, pa.int64()), "removed": pa.array(removed, kind),
                "text": pa.array(texts, pa.string())})
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text", row_id().alias("row"))
    touched = places.select("row")
    if fits_broadcast(touched):
        # Only texts that lose something are shuffled to where their places are.
        touched = F.broadcast(touched)
        kept = texts.join(touched, "row", "left_anti").withColumn("places", F.lit(None).cast("array<long>"))
        texts = texts.join(touched, "row", "left_semi").join(places, "row").unionByName(kept)
    else:
        texts = texts.join(places, "row", "left")
    return texts.select("doc_id", "text", "places").mapInArrow(
        run, f"doc_id {kind}, n_sentences long, n_removed long, "
             "removed array<struct<start: long, end: long>>, text string")
