"""Helpers for embedding small Python values in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM as one JSON string and constant-folded."""
    json_literal = F.lit(json.dumps(list(values)))
    return F.from_json(json_literal, f"array<{element_type}>", {"mode": "FAILFAST"})


def map_literal(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map literal. Spark scans the keys linearly, so put frequent keys first."""
    keys = array_literal(entries.keys(), key_type)
    return F.map_from_arrays(keys, array_literal(entries.values(), value_type))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def empty_df_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of `df`, which may be streaming."""
    null_exprs = (f"cast(NULL AS {dtype}) AS `{name}`" for name, dtype in df.dtypes)
    return df.sparkSession.range(0).selectExpr(*null_exprs)
