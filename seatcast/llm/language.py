"""Language identification of mixed-language text.

A word is a run of letters.  Its script, found by code-point range, narrows the
candidate languages.  Letter n-grams score it under each candidate, and Viterbi's
algorithm labels the words of a text with the best path, where each change of
language costs a penalty.  Runs of equal labels are the text's language spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatcast.llm.texts import mix, pieces, runs

# First code point of each script's range; the None ranges between belong to no listed script.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, None), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, None), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, None),
    (0x0E00, "thai"), (0x0E80, None), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, None),
    (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, None), (0x3040, "kana"), (0x3100, None),
    (0x3400, "han"), (0xA000, None), (0xAC00, "hangul"), (0xD7B0, None), (0xF900, "han"),
    (0xFB00, None), (0x20000, "han"), (0x32000, None))
NAMES = sorted({name for _, name in SCRIPTS if name})
ORDERS = 4
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
# Labelled documents that a language's statistics come from, on average.
SAMPLE_DOCUMENTS = 5000
# A language is a candidate for a script that holds this share of its training letters.
MIN_SCRIPT_SHARE = 0.01
SWITCH_PENALTY = 15.0
UNKNOWN = "und"


@cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code point of each letter, 0 for all else; and each code point's script."""
    lower = np.zeros(0x110000, np.uint32)
    for point in range(0x32000):
        char = chr(point)
        if char.isalpha():
            small = char.lower()
            lower[point] = ord(small) if len(small) == 1 else point
    starts = [start for start, _ in SCRIPTS]
    names = np.array([NAMES.index(name) + 1 if name else 0 for _, name in SCRIPTS], np.uint8)
    return lower, names[np.searchsorted(starts, np.arange(0x110000), side="right") - 1]


class Words:
    """Words of several texts, with the n-gram buckets that end at each character."""

    def __init__(self, texts: list[str | None]) -> None:
        lower, script = _letters()
        joined = "".join(f"{text or ''}\n" for text in texts)
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        self.bounds = np.cumsum([0, *(len(text or "") + 1 for text in texts)])
        self.chars = lower[points]
        self.starts, self.ends = runs(self.chars > 0, self.bounds)
        self.word_bounds = np.searchsorted(self.starts, self.bounds)
        self.script = np.maximum.reduceat(script[points] * (self.chars > 0), self.starts) if len(
            self.starts) else np.zeros(0, np.uint8)

    def buckets(self) -> Iterator[np.ndarray]:
        """For n = 1 to ORDERS, the bucket of the n-gram that ends at each character.

        An n-gram never reaches over the gap before its word.
        """
        gram = self.chars.astype(np.uint64)
        before = self.chars
        yield (mix(gram) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        for n in range(1, ORDERS):
            earlier = np.zeros_like(self.chars)
            earlier[n:] = self.chars[:-n]
            # The gap itself counts once, as the word's edge.
            before = earlier if n == 1 else earlier * (before > 0)
            gram = gram * np.uint64(0x100000001B3) + before + np.uint64(n << 40)
            yield (mix(gram) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


class LanguageModel:
    """N-gram log probabilities and candidate scripts of each learned language."""

    def __init__(self, names: list[str], grams: np.ndarray, scripts: np.ndarray) -> None:
        self.names = names
        self.logp = np.log((grams + 0.5) / (grams.sum(0) + 0.5 * BUCKETS)).astype(np.float32)
        share = scripts / np.maximum(scripts.sum(0), 1)
        self.candidate = share >= MIN_SCRIPT_SHARE

    def word_scores(self, words: Words) -> np.ndarray:
        """Log score of each word under each language; 0 where its script tells nothing."""
        if not len(words.starts):
            return np.zeros((0, len(self.names)))
        total = np.zeros((len(words.chars) + 1, len(self.names)), np.float32)
        for bucket in words.buckets():
            total[:-1] += self.logp[bucket]
        # A word's n-grams end at its letters and at the gap after it.
        edges = np.stack((words.starts, words.ends + 1), 1).ravel()
        scores = np.add.reduceat(total, edges, axis=0)[::2].astype(float) / ORDERS
        fits = self.candidate[words.script]
        scores = np.where(fits, scores, scores.min(1, keepdims=True) - 2 * SWITCH_PENALTY)
        return np.where(fits.any(1, keepdims=True), scores, 0.0)


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The labels with the greatest sum of scores, less ``penalty`` for each change of label."""
    best = int(np.argmax(scores.sum(0)))
    # Two stretches under other labels need only one change between them, so no change
    # can pay only if every stretch gains less than half a penalty.
    gain = np.cumsum(np.vstack((np.zeros((1, scores.shape[1])), scores - scores[:, [best]])), 0)
    if (gain - np.minimum.accumulate(gain, 0)).max() < penalty / 2:
        return np.full(len(scores), best)
    came = np.empty(scores.shape, np.int64)
    stay, value = np.arange(scores.shape[1]), np.zeros(scores.shape[1])
    for i, row in enumerate(scores):
        top = int(value.argmax())
        came[i] = np.where(value >= value[top] - penalty, stay, top)
        value = np.maximum(value, value[top] - penalty) + row
    path = np.empty(len(scores), np.int64)
    at = int(value.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came[i, at]
    return path


def train(labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel | None:
    """Learns from ``doc_id``, ``text`` and ``lang``; rows without a text or lang are left out.

    Uses about ``sample_documents`` documents of each language, chosen by a hash of
    the identifier.  Only the counts, of a fixed size for each language, reach the
    driver.  Returns None if there is nothing to learn from.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(
        "text is not null and lang is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(sample_documents)) / F.count("*")).alias("share"))
    ticket = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    sample = labelled.join(F.broadcast(share), "lang").where(ticket < F.col("share"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for piece in pieces(batches):
            langs = np.array(piece.column("lang").to_pylist(), object)
            texts = np.array(piece.column("text").to_pylist(), object)
            for lang in set(langs):
                words = Words(texts[langs == lang].tolist())
                near = (words.chars > 0) | np.concatenate(([False], words.chars[:-1] > 0))
                found = held.setdefault(lang, np.zeros(BUCKETS + len(NAMES) + 1, np.int64))
                for bucket in words.buckets():
                    found[:BUCKETS] += np.bincount(bucket[near], minlength=BUCKETS)
                found[BUCKETS:] += np.bincount(words.script, words.ends - words.starts,
                                               len(NAMES) + 1).astype(np.int64)
        for lang, found in held.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "at": at, "n": found[at]})

    counts = (sample.select("text", "lang").mapInArrow(count, "lang string, at long, n long")
              .groupBy("lang", "at").agg(F.sum("n").alias("n")).toPandas())
    if counts.empty:
        return None
    names = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(NAMES) + 1, len(names)))
    table[counts["at"], np.searchsorted(names, counts["lang"])] = counts["n"]
    return LanguageModel(names, table[:BUCKETS], table[BUCKETS:])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Language spans and the main language of each document, from its text alone.

    Takes ``doc_id`` and ``text``; returns one row per input row: ``doc_id``,
    ``lang_pred`` (the language of most letters; ``und`` for a NULL text, one without
    letters, or if nothing was learned), ``score`` (that language's share of letters
    times its probability over these letters) and ``spans`` (start, end, lang; in
    code points, end exclusive, from first to last word of a span).
    """
    # Scores take four bytes for each character and language.
    size = (4 << 20) // len(model.names) if model else 4 << 20

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=size):
            words = Words(piece.column("text").to_pylist())
            scores = model.word_scores(words) if model else None
            preds, sure, spans = [], [], []
            for i, (a, b) in enumerate(zip(words.word_bounds[:-1], words.word_bounds[1:], strict=True)):
                if a == b or model is None:
                    preds.append(UNKNOWN)
                    sure.append(0.0)
                    spans.append([])
                    continue
                path = best_path(scores[a:b])
                starts, ends = words.starts[a:b], words.ends[a:b]
                letters = np.bincount(path, ends - starts, len(model.names))
                top = int(letters.argmax())
                odds = scores[a:b][path == top].sum(0)
                preds.append(model.names[top])
                sure.append(float(letters[top] / letters.sum() / np.exp(
                    np.minimum(odds - odds[top], 700)).sum()))
                cuts = np.flatnonzero(np.diff(path)) + 1
                spans.append([{"start": int(starts[x] - words.bounds[i]),
                               "end": int(ends[y - 1] - words.bounds[i]), "lang": model.names[path[x]]}
                              for x, y in zip([0, *cuts], [*cuts, b - a], strict=True)])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))
            yield pa.RecordBatch.from_pydict({
                "doc_id": piece.column("doc_id"), "lang_pred": pa.array(preds, pa.string()),
                "score": pa.array(sure, pa.float64()), "spans": pa.array(spans, kind)})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double, "
             "spans array<struct<start: long, end: long, lang: string>>")
