"""Parse and validate delivered CSV files, which may be malformed or have differing headers.

Spark's CSV source applies one header to all files and silently corrupts wrongly encoded text.
Here each file is a row of `file_id` and `content`, so it is validated independently. Large files
are split into blocks at record boundaries and repartitioned before their fields are parsed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.evaluation import pushdown_barrier
from ratelens.functions.literals import array_literal
from ratelens.functions.text import OUTER_WHITESPACE_PATTERN
from ratelens.operators.lookup import join_lookup
from ratelens.schemas import ENRICHMENT_HEADERS, FILING_HEADERS
from ratelens.session import get_shuffle_partitions
from ratelens.sources.csv_files import missing_to_null, cast_enrichment_types
from ratelens.sources.scratch import checkpoint

STATUS_OK = "ok"
STATUS_TOO_LONG = "too_long"
RECORDS_PER_BLOCK = 1000

# A quote opens a quoted section only at the start of a field. All quantifiers are possessive,
# which keeps stack depth constant regardless of field or file length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,]*+"
_RECORD_PATTERN = rf'[\r\n]*+((?:[^"\n]++|(?<![^,\n]){_QUOTED_PATTERN}|")++)'
_HEADER_OR_BLOCK_PATTERN = (
    rf"\A{_RECORD_PATTERN}|\G(?:{_RECORD_PATTERN}){{1,{RECORDS_PER_BLOCK}}}+"
)
# Matches bytes decoded as ISO-8859-1: requires a UTF-16LE BOM and no unpaired surrogates.
_UTF16_BYTES_PATTERN = (
    r"(?s)\A\xFF\xFE(?:[^\xD8-\xDF]*+|(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+)\z"
)


@dataclass(frozen=True)
class FileLayout:
    """A file format: its required headers and the SQL to validate and decode `content`."""

    source: str
    headers: Mapping[str, str]
    is_decodable: str
    decoded: str


FILINGS_LAYOUT = FileLayout(
    source="filings",
    headers=FILING_HEADERS,
    is_decodable=(
        f"length(content) % 2 = 0 AND decode(content, 'ISO-8859-1') RLIKE r'{_UTF16_BYTES_PATTERN}'"
    ),
    decoded="decode(substring(content, 3), 'UTF-16LE')",
)
ENRICHMENT_LAYOUT = FileLayout(
    source="enrichment",
    headers=ENRICHMENT_HEADERS,
    is_decodable="is_valid_utf8(string(content))",
    decoded="string(if(startswith(content, X'EFBBBF'), substring(content, 4), content))",
)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path or glob as one row each, using the file path as `file_id`."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("path AS file_id", "content")
    )


def parse(files_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse batch or streaming files into one row per record, or one row if a file has none.

    `status` is 'ok', 'too_long' for a record with more fields than its header, or the reason
    the file is invalid. `fields` holds all of a record's fields, and `places` holds the
    1-based position of each declared column in the file.
    """
    n_partitions = get_shuffle_partitions(files_df.sparkSession)
    if files_df.isStreaming or len(files_df.inputFiles()) < n_partitions:
        # A few Parquet row groups can hold many files; repartition to decode them on all cores.
        files_df = files_df.repartition(n_partitions, "file_id")
    blocks_df = _split_into_blocks(files_df, layout)
    records = F.regexp_extract_all("block", F.lit(_RECORD_PATTERN), 1)
    return (
        blocks_df.repartition(n_partitions, "file_id", "block_no")
        .select(
            "*",
            F.posexplode_outer(F.transform(records, _split_fields)).alias(
                "offset", "fields"
            ),
        )
        .selectExpr(
            "file_id",
            f"block_no * {RECORDS_PER_BLOCK}L + offset + 1 AS record_no",
            f"if(array_size(fields) > n_headers, '{STATUS_TOO_LONG}', status) AS status",
            "fields",
            "places",
        )
    )


def get_valid_records(parsed_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return valid records with the declared columns as strings. Short records are null-padded."""
    values = F.transform(
        "places", lambda pos: missing_to_null(F.try_element_at("fields", pos))
    )
    return (
        parsed_df.filter(f"status = '{STATUS_OK}' AND record_no IS NOT NULL")
        .select("file_id", "record_no", pushdown_barrier(declared=values))
        .selectExpr(
            "file_id",
            "record_no",
            *(
                f"declared[{index}] AS {name}"
                for index, name in enumerate(layout.headers.values())
            ),
        )
    )


def get_quarantined_records(parsed_df: DataFrame) -> DataFrame:
    """Return invalid files and records with too many fields, for manual review."""
    return parsed_df.filter(f"status != '{STATUS_OK}'").select(
        "file_id", "record_no", "status", "fields"
    )


def extract_filing_records(parsed_df: DataFrame) -> DataFrame:
    """Extract raw filings from parsed release files."""
    return get_valid_records(parsed_df, FILINGS_LAYOUT)


def extract_enrichment_records(parsed_df: DataFrame) -> DataFrame:
    """Extract typed wage and economic indicators from parsed enrichment files."""
    return cast_enrichment_types(get_valid_records(parsed_df, ENRICHMENT_LAYOUT))


def add_source_order(records_df: DataFrame) -> DataFrame:
    """Add `source_order`, the sort key used to select each city's first value."""
    return records_df.withColumn("source_order", F.struct("file_id", "record_no"))


def validate_files(files_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Return each file's size, status, record counts and the first file it duplicates, if any."""
    validation_df = (
        parse(files_df, layout)
        .groupBy(
            "file_id",
            F.expr(
                f"if(status = '{STATUS_TOO_LONG}', '{STATUS_OK}', status) AS verdict"
            ),
        )
        .agg(
            F.expr("count(record_no) AS n_records"),
            F.expr(f"count_if(status = '{STATUS_TOO_LONG}') AS n_too_long"),
        )
    )
    digests_df = checkpoint(
        files_df.selectExpr(
            "file_id",
            "bigint(ifnull(length(content), 0)) AS n_bytes",
            "sha2(ifnull(content, X''), 256) AS digest",
        )
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.expr("min(file_id) AS original"), F.expr("count(*) AS n_copies")
    )
    return (
        join_lookup(digests_df, originals_df, ["digest"], group_size="n_copies")
        .join(validation_df, "file_id")
        .selectExpr(
            f"'{layout.source}' AS source",
            "file_id",
            "n_bytes",
            "verdict AS status",
            f"if(verdict = '{STATUS_OK}', n_records, NULL) AS n_records",
            f"if(verdict = '{STATUS_OK}', n_too_long, NULL) AS n_too_long",
            "if(n_bytes > 0 AND original != file_id, original, NULL) AS copy_of",
        )
    )


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Records without quotes use a plain comma split."""
    line = F.rtrim(record, F.lit("\r"))
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _split_into_blocks(files_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Decode each file, validate its header and split valid files into numbered record blocks."""
    text = F.expr(f"if({layout.is_decodable}, {layout.decoded}, NULL)")
    chunks = F.regexp_extract_all(text, F.lit(_HEADER_OR_BLOCK_PATTERN), 0)
    raw_headers = _split_fields(
        F.regexp_extract(F.get("pieces", 0), _RECORD_PATTERN, 1)
    )
    headers = F.transform(
        raw_headers, lambda name: F.regexp_replace(name, OUTER_WHITESPACE_PATTERN, "")
    )
    status_sql = f"""
        CASE WHEN ifnull(n_bytes, 0) = 0 THEN 'empty'
             WHEN pieces IS NULL THEN 'bad_encoding'
             WHEN forall(required, name -> array_size(filter(headers, h -> h = name)) = 1)
                  THEN '{STATUS_OK}'
             ELSE 'bad_header' END"""
    return (
        files_df.select(
            "file_id",
            F.expr("length(content) AS n_bytes"),
            pushdown_barrier(pieces=chunks),
        )
        .select(
            "*",
            pushdown_barrier(
                headers=headers, required=array_literal(layout.headers, "string")
            ),
        )
        .selectExpr(
            "*",
            f"{status_sql} AS status",
            "array_size(headers) AS n_headers",
            "transform(required, name -> int(array_position(headers, name))) AS places",
        )
        .selectExpr(
            "file_id",
            "status",
            "n_headers",
            "places",
            f"posexplode_outer(if(status = '{STATUS_OK}', slice(pieces, 2, array_size(pieces)), NULL))"
            " AS (block_no, block)",
        )
    )
