"""Read and build the JSON documents that record model run metrics."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.numbers import finite_or_null
from ratelens.operators.union import union_by_name
from ratelens.sources.scratch import checkpoint_and_observe

log = logging.getLogger(__name__)

SCORE_FIELDS = ("r2", "mae", "mean_target", "std_target")
DOCUMENT_SCHEMA = """struct<
    n_cities: bigint,
    results: array<struct<
        spec: string, model: string, r2: double, mae: double,
        mean_target: double, std_target: double, n_train: bigint, n_test: bigint>>>"""


def read_documents(spark: SparkSession, directories: Sequence[str]) -> DataFrame:
    """Read one document per directory as a row of `doc_id` (the directory name) and `body`."""
    files_df = spark.read.text(list(directories), wholetext=True)
    return files_df.selectExpr(
        "split_part(_metadata.file_path, '/', -2) AS doc_id", "value AS body"
    )


def model_scores(docs_df: DataFrame) -> DataFrame:
    """Explode each document's `results` into rows and log how many documents failed to parse."""
    parsed_df, counts = checkpoint_and_observe(
        docs_df.select(
            "doc_id", _parse_with_envelope("body").alias("envelope")
        ).selectExpr(
            "doc_id",
            "if(envelope.closed AND array_size(envelope.docs) = 1, envelope.docs[0], NULL) AS doc",
        ),
        n_docs=F.count("*"),
        n_unreadable=F.expr("count_if(doc IS NULL)"),
    )
    log.info("%(n_unreadable)d of %(n_docs)d metrics documents are unreadable", counts)
    return parsed_df.selectExpr(
        "doc_id", "doc.n_cities", "posexplode(doc.results) AS (place, result)"
    ).select(
        "doc_id",
        F.expr("place + 1 AS position"),
        "result.spec",
        "result.model",
        *(finite_or_null(f"result.{name}").alias(name) for name in SCORE_FIELDS),
        "result.n_train",
        "result.n_test",
        "n_cities",
    )


def _parse_with_envelope(body_column: str) -> Column:
    """Parse the JSON body wrapped in an envelope that ends with a sentinel field.

    Spark returns partial results for truncated JSON and ignores text after a complete document.
    The sentinel is reached only if the body is complete and has no trailing content.
    """
    return F.from_json(
        F.concat(F.lit('{"docs": ['), body_column, F.lit('], "closed": true}')),
        f"docs array<{DOCUMENT_SCHEMA}>, closed boolean",
        {"allowSingleQuotes": "false"},
    )


def collect_sorted_records(
    order_by: str, fields: Sequence[str], where: str = "true"
) -> Column:
    """Collect a small group's distinct records into an array sorted by `order_by`."""
    struct_sql = f"struct({order_by}, struct({', '.join(fields)}) AS record)"
    return F.expr(
        f"sort_array(collect_set({struct_sql}) FILTER (WHERE {where})).record"
    )


def build_model_documents(
    scores_df: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Build one document per run with the best model's name and every model's scores."""
    return (
        scores_df.groupBy(*group_keys)
        .agg(
            F.expr("max(if(is_best, model, NULL)) AS best_model"),
            collect_sorted_records("position", ["model", *SCORE_FIELDS]).alias(
                "results"
            ),
        )
        .filter("best_model IS NOT NULL")
    )


def build_feature_set_documents(
    scores_df: DataFrame, gains: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Build one document per city study with `n_cities`, scores and R-squared gains.

    Scores are sorted by `position`. A group counts as a city study if `n_cities` is non-null or
    any of its scores names a feature set.
    """
    result_fields = ["spec", "model", "r2", "mae", "n_train", "n_test"]
    gain_fields = ["model", "enriched", "structural", "delta"]
    return (
        union_by_name(
            [
                scores_df.select(*group_keys, "n_cities", "position", *result_fields),
                gains.select(*group_keys, *gain_fields),
            ]
        )
        .groupBy(*group_keys)
        .agg(
            F.expr("max(n_cities) AS n_cities"),
            collect_sorted_records(
                "position", result_fields, where="position IS NOT NULL"
            ).alias("results"),
            collect_sorted_records(
                "model", gain_fields, where="position IS NULL"
            ).alias("delta_r2"),
        )
        .filter(
            "n_cities IS NOT NULL OR exists(results, result -> result.spec IS NOT NULL)"
        )
    )
