"""Batch and streaming readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.schemas import TABLE_SCHEMAS, require_columns
from ratelens.sources import filesystem

BYTES_PER_BATCH = 256 * 2**30


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load `<data_dir>/<table>.parquet` and validate it against its declared schema."""
    return read_table(spark, f"{data_dir}/{table}.parquet", table)


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or directory and validate it against the schema of `table`."""
    return _cast_to_schema(spark.read.parquet(path), table)


def load_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Load a table as a file stream, processing any backlog in size-limited micro-batches."""
    path = f"{data_dir}/{table}.parquet"
    schema = spark.read.parquet(path).schema
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{data_dir}/{{{table}.parquet}}"
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return _cast_to_schema(reader.parquet(path), table)


def ensure_parallelism(df: DataFrame, id_col: str = "filing_id") -> DataFrame:
    """Repartition an under-partitioned scan across all cores before expensive per-row work.

    Larger tables already have enough input splits and are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    has_few_partitions = 2 * df.rdd.getNumPartitions() < parallelism
    return df.repartition(parallelism, id_col) if has_few_partitions else df


def _cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast columns to their declared types, converting TIMESTAMP to TIMESTAMP_NTZ in UTC."""
    expected_schema = TABLE_SCHEMAS[table]
    require_columns(df, expected_schema, table)
    casts = {}
    for name, actual_type in df.dtypes:
        expected_type = expected_schema.get(name, actual_type)
        if (actual_type, expected_type) == ("timestamp", "timestamp_ntz"):
            casts[name] = F.expr(
                f"timestampadd(MICROSECOND, unix_micros({name}), TIMESTAMP_NTZ '1970-01-01')"
            )
        elif actual_type != expected_type:
            casts[name] = F.col(name).cast(expected_type)
    return df.withColumns(casts) if casts else df
