"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input data directory.
The two classifiers are trained on the labelled tables in that directory and score the input.

Every stage processes texts without truncation and returns empty output for empty input. The first
three pass all columns through unchanged, regardless of their names. The classifiers make the same
prediction for duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratelens.llm import language, near_duplicates, queries, toxicity
from ratelens.sources.store import ArtifactStore


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which a language known to the model has a share of at least one third.

    Null texts and texts without letters are dropped. Letters from a script that no known language
    uses count against every language.
    """
    model = queries.train_language_network(spark, sf_dir)
    return language.filter_by_language_score(queries.ensure_min_partitions(docs), model)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Texts with no words get no toxic vote."""
    return toxicity.drop_toxic(
        queries.ensure_min_partitions(docs), queries.train_toxicity_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Documents are linked when their three-word shingle fingerprints are within Hamming distance 2.
    Duplicate rows collapse to one row, and all null and blank texts form a single cluster.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. A null text yields only its end-of-text token."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` and return the packed chunks with their token ids.

    Each stage's output is written as Parquet under `spark.checkpoint.dir` and read back, so
    executor loss does not recompute earlier stages. Empty input produces empty output.
    """
    store = ArtifactStore.scratch(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        store.write_table(name, stage(spark, docs, sf_dir))
        docs = store.read_table(name)
    return docs
