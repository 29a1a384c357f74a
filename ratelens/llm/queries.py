"""Predefined corpus queries. Each takes a SparkSession and data directory and returns a DataFrame.

The directory contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars),
`labels` (doc_id, quality, toxic), `pages` (page_id, url) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.llm import (
    fingerprints,
    hamming_search,
    language,
    near_duplicates,
    packing,
    quality,
    sentence_pieces,
    sharding,
    toxicity,
    urls,
)
from ratelens.llm.token_ids import resolve_tokenizer_path
from ratelens.sources.scratch import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
N_SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ensure_min_partitions(docs: DataFrame) -> DataFrame:
    """Repartition to the default parallelism. Inputs with enough partitions are not shuffled."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism, "doc_id")
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def in_holdout_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate matching documents in the fold held out from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def train_language_network(spark: SparkSession, data_dir: str) -> language.ByteNetwork:
    """Train the language identification model on two thirds of the documents."""
    return language.fit(
        table(spark, data_dir, "documents").filter(~in_holdout_fold(1, 3))
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on two thirds of the labels."""
    labels = table(spark, data_dir, "labels").filter(~in_holdout_fold(1, 3))
    return toxicity.fit(table(spark, data_dir, "documents"), labels)


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack `docs` into sequences and return each chunk with its token ids and their CRC32."""
    chunks = packing.pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    placement_cols = ("doc_tokens", "sequence_id", "offset")
    return chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) ids_crc32", *placement_cols, "ids"
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize every document, checking the round trip and parity with sentencepiece."""
    docs = ensure_min_partitions(table(spark, data_dir, "documents"))
    encoded = sentence_pieces.encode(
        docs, resolve_tokenizer_path(PIECE_MODEL), verify=True
    )
    return encoded.selectExpr(
        "doc_id", "ids", "size(ids) AS n_tokens", "parity", "round_trip"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle fingerprint and the first document in its duplicate group."""
    groups = near_duplicates.find_duplicate_groups(
        ensure_min_partitions(table(spark, data_dir, "documents"))
    )
    return groups.withColumn("fingerprint", fingerprints.to_hex(F.col("fingerprint")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag the documents held out from training."""
    docs = ensure_min_partitions(table(spark, data_dir, "documents"))
    predictions = language.identify_language(
        docs, train_language_network(spark, data_dir)
    )
    return predictions.select(
        "doc_id", in_holdout_fold(1, 3).alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, including its matched terms and nearest neighbours."""
    docs = ensure_min_partitions(table(spark, data_dir, "documents"))
    return toxicity.score(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        in_holdout_fold(1, 3).alias("held_out"),
        "score",
        "predicted",
        "terms",
        "neighbours",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Spam-like hostnames seed the training labels."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    model = urls.fit(urls.seed_labels(pages))
    classified = urls.classify(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return one row per chunk."""
    return pack_with_checksums(table(spark, data_dir, "documents")).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by sign-code Hamming distance."""
    code = hamming_search.sign_code("embedding").alias("code")
    codes = table(spark, data_dir, "embeddings").select("vec_id", code)
    return hamming_search.nearest(codes.filter("vec_id % 100 = 0"), codes, k=10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using a model trained on three quarters of the labels."""
    docs = table(spark, data_dir, "documents")
    model = quality.fit(
        docs, table(spark, data_dir, "labels").filter(~in_holdout_fold(2, 4))
    )
    scored = quality.score(ensure_min_partitions(docs), model)
    return scored.select(
        "doc_id",
        in_holdout_fold(2, 4).alias("held_out"),
        "score",
        "predicted",
        "margin",
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as 24 shards balanced by row count and return a manifest of the rows."""
    docs = table(spark, data_dir, "documents")
    sharded_df = sharding.assign_shards(
        docs, SHARD_DIMENSIONS, N_SHARDS, size=F.col("n_chars")
    )
    output_dir = new_scratch_path(spark, "shards")
    sharding.write_shards(sharded_df, output_dir)
    return spark.read.load(output_dir, "parquet", sharded_df.schema).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )
