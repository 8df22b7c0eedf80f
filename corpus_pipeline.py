"""Pipeline that turns raw documents into training batch assignments.

Each stage takes a SparkSession, the previous stage's output, and the data directory. Its output is
materialized to shared storage, so losing an executor never recomputes a completed stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roster_analytics.llm.decontamination import drop_contaminated
from roster_analytics.llm.language import drop_unidentified, train_dictionaries
from roster_analytics.llm.near_duplicates import drop_near_duplicates
from roster_analytics.llm.packing import pack_into_batches
from roster_analytics.llm.pii import redact_personal_data, train_tagger
from roster_analytics.llm.pii_examples import generate_labelled_examples
from roster_analytics.llm.queries import (
    CONTEXT_TOKENS,
    read_corpus_table,
    estimate_token_count,
)
from roster_analytics.sources.scratch import materialize


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or whose language cannot be confidently identified."""
    return drop_unidentified(docs, train_dictionaries(docs))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at a similarity threshold of 0.8, keeping the lowest ID per cluster."""
    return drop_near_duplicates(docs, similarity=0.8, shingle_words=5)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or near match of a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`."""
    redacted = redact_personal_data(
        docs, train_tagger(generate_labelled_examples(spark))
    )
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document's sequences to a length bucket, batch and slot."""
    return pack_into_batches(docs, estimate_token_count(), max_length=CONTEXT_TOKENS)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_dedup", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
