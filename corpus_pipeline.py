"""From raw documents to tokenised training text.

``run`` applies the stages in order; each is written as Parquet, and the next one
reads it.  A stage takes ``(spark, docs, data_dir)`` and works on all documents
that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatcast.llm import byte_bpe, exact_dedup, jobs, mixing, quality, simhash
from seatcast.llm.staging import staged


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The newest document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs, keep_largest=True)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in training order, as often as their source's weight asks for."""
    return mixing.mixed_documents(docs, jobs.mix_schedules(docs))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document with its token ids."""
    return byte_bpe.encode_documents(docs, jobs.vocabulary())


STAGES = [
    ("quality rules", keep_good_text),
    ("exact dedup", drop_copies),
    ("near-duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table.

    ``position`` in the result is each row's place in training order, which the
    order of rows in files would not keep.
    """
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
        if stage is mix_sources:
            docs = mixing.with_position(docs)
    return docs
