"""Read well-formed CSV files that share a header, using Spark's built-in CSV source.

Use this module for individual files larger than 2 GB. For files that may be malformed or have
differing headers, use `deliveries` instead.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.numbers import number, whole_number
from ratelens.schemas import (
    ENRICHMENT_HEADERS,
    ENRICHMENT_TYPES,
    FILING_HEADERS,
    require_columns,
)

# Tokens that spreadsheets and exports use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
    "<NA>",
    "#N/A",
)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_filings(
    spark: SparkSession, path: str, line_separator: str | None = None
) -> DataFrame:
    """Read raw filings from UTF-16 release files and add `source_order`.

    By default, multiline fields are supported and each file is read by a single task. Setting
    `line_separator` lets Spark split the files, but requires that no field contains a line break.
    """
    if line_separator:
        options = {"encoding": "UTF-16LE", "lineSep": line_separator}
    else:
        options = {"encoding": "UTF-16", "multiLine": True}
    return _read_csv(spark, path, FILING_HEADERS, **options)


def read_enrichment(
    spark: SparkSession, path: str, splittable: bool = False
) -> DataFrame:
    """Read typed wage and economic indicators from UTF-8 files and add `source_order`.

    `splittable` lets Spark split the files, but requires that no field contains a line break.
    """
    return cast_enrichment_types(
        _read_csv(spark, path, ENRICHMENT_HEADERS, multiLine=not splittable)
    )


def file_order() -> Column:
    """Return a sort key that orders scanned rows by file path, then by position in the file."""
    return F.expr(
        "struct(_metadata.file_path, _metadata.file_block_start,"
        " monotonically_increasing_id() AS place)"
    )


def normalize_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Trim the column names and rename those in `headers`. Other columns pass through."""
    names = [name.removeprefix(_BYTE_ORDER_MARK).strip() for name in df.columns]
    renamed_df = df.toDF(*(headers.get(name, name) for name in names))
    require_columns(renamed_df, headers.values(), "CSV header")
    return renamed_df


def missing_to_null(field: Column) -> Column:
    """Replace values that exactly match a missing-value token with null."""
    return F.when(~field.isin(*MISSING_TOKENS), field)


def cast_enrichment_types(raw_df: DataFrame) -> DataFrame:
    """Cast indicator columns to their declared types. Values such as '$85,000' become null."""
    parsers = {"double": number, "bigint": whole_number}
    return raw_df.withColumns(
        {
            name: parsers[dtype](name)
            for name, dtype in ENRICHMENT_TYPES.items()
            if dtype in parsers
        }
    )


def _read_csv(
    spark: SparkSession, path: str, headers: Mapping[str, str], **options: str | bool
) -> DataFrame:
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, **options
    )
    renamed_df = normalize_headers(
        raw_df.withColumn("source_order", file_order()), headers
    )
    return renamed_df.withColumns(
        {name: missing_to_null(renamed_df[name]) for name in headers.values()}
    )
