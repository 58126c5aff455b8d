"""Corpus jobs over the ``documents`` table, with production settings.

Each takes ``(spark, data_dir)`` and returns a DataFrame with one row per document;
``nearest_vectors`` searches the ``embeddings`` table instead.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seatcast.llm import (byte_bpe, exact_dedup, fill_in_middle, language, mixing, personal_data, ppm, quality,
                          repeats, resampling, sentence_dedup, simhash, top_k)
from seatcast.llm.staging import staged

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Weight and lean of the sources' schedules, dealt to the sources in turn.
MIX_WEIGHTS = (5, 2, 1)
MIX_LEANS = (-0.1, 0.0, 0.5)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and repetition counts, and whether the document passes the quality rules."""
    return quality.quality_report(documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest document (largest id) of each group of equal texts stays."""
    return exact_dedup.duplicate_groups(documents(spark, data_dir), keep_largest=True)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.simhash_components(documents(spark, data_dir), shingle_words=3, distance=3)


def mix_schedules(docs: DataFrame) -> DataFrame:
    return mixing.rotating_schedules(docs.select("source").distinct(), MIX_WEIGHTS, MIX_LEANS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, and when they are due."""
    rows = staged(documents(spark, data_dir).select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    return mixing.training_plan(rows, mix_schedules(rows)).select(
        "doc_id", "size", "source_size", "target", "taken", "positions")


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in ``folder`` (default: TOKENIZER_DIR)."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the bytes they decode to."""
    ranks = vocabulary()
    texts = documents(spark, data_dir).select("doc_id", "text")
    encoded = byte_bpe.encode_documents(texts, ranks).drop("text")
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def fold(folds: int) -> Column:
    """A document's fold, from its identifier; fold 1 is held out from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document and its language spans.

    Learns from two thirds of the labelled documents; ``held_out`` marks the others.
    """
    docs = documents(spark, data_dir)
    model = language.train(docs.where(~F.coalesce(fold(3) == 1, F.lit(False))))
    return language.identify(docs, model).select(
        "doc_id", F.coalesce(fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score",
        "spans")


def repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the sentence spans that repeat earlier ones."""
    return sentence_dedup.drop_repeated_sentences(documents(spark, data_dir))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without strings of 200 bytes that also start elsewhere."""
    cut = repeats.drop_repeated_strings(documents(spark, data_dir), length=200)
    spans = F.col("removed")
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        spans)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of each document under a PPM model and under word counts.

    Learns from four fifths of the documents; ``held_out`` marks the others.
    """
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold(5) == 1, F.lit(False))
    return ppm.ppm_scores(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document, with terms that reveal it."""
    found = personal_data.find_personal_data(documents(spark, data_dir))

    def count(rank: int) -> Column:
        return F.size(F.filter("found", lambda s: s["rank"] == rank)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.PATTERNS)]
    everything = F.array_sort(F.concat("found", "terms"))
    return found.select(
        "doc_id", *counts, F.sha2(personal_data.described(F.col("found")).cast("binary"), 256)
        .alias("base_sha256"), personal_data.described(everything).alias("spans"))


def rearranged_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of each document for fill-in-the-middle training, with digests of the
    rearranged text and of the text restored from it."""
    moved = fill_in_middle.fill_in_middle(documents(spark, data_dir)).withColumn(
        "output_sha256", F.sha2(F.col("output").cast("binary"), 256))
    return fill_in_middle.restored(moved).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2(F.col("text").cast("binary"), 256).alias("restored_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, by exact inner product."""
    return top_k.nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each document towards the benchmark texts, and the rank of those drawn by it."""
    target = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return resampling.resample(documents(spark, data_dir), target)
