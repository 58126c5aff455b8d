"""Quality rules: compression bands.

Zstandard shrinks ordinary prose by a factor that depends on its length.  Text
that shrinks far more repeats itself; text that hardly shrinks is noise, such as
encoded binary data.  A document passes when the ratio of its whole text lies in
the band for its length and at most half of its fixed-size chunks lie outside
the band for a chunk.  A basic check on length and repeated word windows comes
first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.staging import with_columns
from seatcast.llm.texts import SPACE, RollingHash, mix, per_text, pieces, runs, text_bytes

# From this many bytes of text on: the least and greatest ratio of plain to
# compressed size.  Very short texts never compress, so only the length rule
# judges them.
BANDS = ((0, 0.0, 2.6), (200, 1.0, 3.0), (400, 1.2, 3.5), (1000, 1.35, 4.0),
         (4000, 1.45, 5.0), (20000, 1.5, 6.0))
CHUNK_BYTES = 4096
LEVEL = 3
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30

SYMBOLS = np.zeros(256, bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", np.uint8)] = True

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, ratio double, n_chunks long, n_odd_chunks long")


def in_band(size: int, packed: int) -> bool:
    _, low, high = next(b for b in reversed(BANDS) if size >= b[0])
    return low <= size / packed <= high


def _repeats(keys: np.ndarray, all_of_them: bool) -> np.ndarray:
    """Marks keys that occur twice or more; the first of each only on request."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    marked = np.zeros(len(keys), bool)
    marked[order[1:][same]] = True
    if all_of_them:
        marked[order[:-1][same]] = True
    return marked


def _equal_to_earlier(data: np.ndarray, owner: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                      lines: np.ndarray) -> np.ndarray:
    """Marks those of ``lines`` whose bytes equal an earlier one of the same text."""
    marked, met = np.zeros(len(starts), bool), set()
    for line, text, start, end in zip(lines.tolist(), owner[lines].tolist(), starts[lines].tolist(),
                                      ends[lines].tolist(), strict=True):
        key = (text, data[start:end].tobytes())
        marked[line] = key in met
        met.add(key)
    return marked


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text."""
    data, bounds = text_bytes(texts)
    inside = ~SPACE[data]
    hashes = RollingHash.of_bytes(data)
    starts, ends = runs(inside, bounds)
    word_bounds = np.searchsorted(starts, bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(word_bounds))
    salt = mix(np.arange(len(texts), dtype=np.uint64))

    windows = np.zeros(0, np.int64)
    if len(starts) >= WINDOW:
        windows = np.flatnonzero(owner[WINDOW - 1:] == owner[:len(owner) - WINDOW + 1])
    words = RollingHash(hashes.slices(starts, ends))
    again = windows[_repeats(words.slices(windows, windows + WINDOW) ^ salt[owner[windows]], True)]
    steps = np.zeros(len(starts) + 1, np.int64)
    steps[again] += 1
    steps[again + WINDOW] -= 1
    repeated = np.cumsum(steps[:-1]) > 0

    line_starts, line_ends = runs(data != 0x0A, bounds)
    line_owner = np.searchsorted(bounds, line_starts, side="right") - 1
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    alike = with_word & _repeats(hashes.slices(line_starts, line_ends) ^ salt[line_owner], True)
    dup = _equal_to_earlier(data, line_owner, line_starts, line_ends, np.flatnonzero(alike))
    return {
        "n_words": np.diff(word_bounds),
        "word_chars": per_text(inside & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": per_text(SYMBOLS[data], bounds),
        "n_dup_lines": np.bincount(line_owner, dup, len(texts)).astype(np.int64),
        "n_repeat_words": per_text(repeated, word_bounds),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    for piece in pieces(batches):
        texts = piece.column("text")
        counts = _counts(texts)
        data, bounds = text_bytes(texts)
        plain = data.tobytes()
        ratio, chunks, odd = [], [], []
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            ratio.append((end - start) / len(pack(plain[start:end])))
            # The rest of a text joins its last chunk, so no chunk is too short to judge.
            n = max(1, (end - start) // CHUNK_BYTES)
            cuts = [start + i * CHUNK_BYTES for i in range(n)] + [end]
            chunks.append(n)
            odd.append(sum(not in_band(b - a, len(pack(plain[a:b])))
                           for a, b in zip(cuts, cuts[1:], strict=False)))
        yield pa.RecordBatch.from_pydict(
            {c: piece.column(c) for c in piece.schema.names if c != "text"}
            | counts | {"ratio": ratio, "n_chunks": chunks, "n_odd_chunks": odd})


def judged(measures: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured documents."""
    size, band = F.col("n_bytes"), F.lit(False)
    for i, (least, low, high) in enumerate(BANDS):
        here = size >= least if i + 1 == len(BANDS) else (size >= least) & (size < BANDS[i + 1][0])
        band = band | (here & F.col("ratio").between(low, high))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (measures.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & band & (2 * F.col("n_odd_chunks") <= F.col("n_chunks"))))


def quality_report(docs: DataFrame) -> DataFrame:
    """Measures and verdict for each document.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, the counts, ``ratio``, ``base_failed``, ``kept``.
    NULL and empty texts have no words and fail the basic check; repeated rows
    are judged alike; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return judged(texts.mapInArrow(_measure, with_columns(texts.drop("text"), MEASURES)))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns, in one pass without a shuffle."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select("text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
                       rest.alias("row"))
    measures = rows.mapInArrow(_measure, with_columns(rows.drop("text"), MEASURES))
    return judged(measures).where("kept").select("row.*")
