"""Corpus preprocessing pipeline: quality filtering, deduplication, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the columns of ``docs``. Null text is treated as an empty string,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sojourn.llm import queries
from sojourn.llm.exact_dedup import index_texts
from sojourn.llm.near_dedup import drop_near_duplicates
from sojourn.llm.runtime import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labels in ``sf_dir``."""
    return queries.train_quality_model(docs, sf_dir).accepted(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return index_texts(docs).survivors()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the default source mix, emitting each document zero to three times."""
    return queries.plan_default_mix(docs).rows()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids, with digests of the ids and the decoded text."""
    return queries.round_trip_bpe(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
