"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratelens.functions.literals import create_local_df
from ratelens.operators.lookup import BROADCAST_SETTING
from ratelens.queries import sql
from ratelens.schemas import TABLE_SCHEMAS
from ratelens.settings import DEFAULTS, apply_overrides

# Disable broadcast joins and AQE partition coalescing.
LARGE_TABLE_SETTINGS = {
    BROADCAST_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# Small ensembles exercise the same code paths as the default ones.
_SMALL_ENSEMBLE_OVERRIDES = {
    "forest": {"n_trees": 3, "max_depth": 3},
    "boosting": {"n_trees": 2, "max_depth": 2},
}
FAST_OVERRIDES = {
    "filing_study": _SMALL_ENSEMBLE_OVERRIDES,
    "city_study": _SMALL_ENSEMBLE_OVERRIDES,
}
FAST_SETTINGS = apply_overrides(DEFAULTS, FAST_OVERRIDES)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_filing(approvals: object = 1, denials: object = 0, **columns: object) -> dict:
    """Build a raw filing with synthetic defaults and optional column overrides."""
    return {
        "fiscal_year": "2024",
        "employer": "Acme",
        "tax_id": "1234",
        "naics": "54 - Services",
        "city": "Springfield",
        "state": "CA",
        "zip": "94105",
        "total_approvals": None if approvals is None else str(approvals),
        "total_denials": None if denials is None else str(denials),
        **columns,
    }


def update(
    update_id: int, filing_id: int, day: int, withdrawn: bool = False, **columns
) -> dict:
    """Build a filing update issued on `day` of January 2025 and, by default, received that day."""
    issued_at = datetime(2025, 1, day)
    metadata = {
        "issued_at": issued_at,
        "received_at": issued_at,
        "withdrawn": withdrawn,
    }
    return make_filing(
        **{"update_id": update_id, "filing_id": filing_id, **metadata, **columns}
    )


def create_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table. The first column defaults to a 1-based row number."""
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in TABLE_SCHEMAS[table_name].items()
        ]
    )
    records_with_ids = [
        {schema.names[0]: row_id, **record}
        for row_id, record in enumerate(records, start=1)
    ]
    return pa.Table.from_pylist(records_with_ids, schema)


def create_table_df(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    rows = [
        tuple(record.values())
        for record in create_arrow_table(table_name, records).to_pylist()
    ]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table_name].items()
    )
    return create_local_df(spark, rows, schema)


def create_raw_filings_df(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return create_table_df(spark, "filings_raw", records)


def append_table_file(
    data_dir: Path, table_name: str, records: Iterable[Mapping]
) -> None:
    """Append records to a table as a new Parquet file."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, records),
        path / f"{len(list(path.iterdir())):04}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables and return their directory. Omitted tables get an empty file."""
    for table_name in TABLE_SCHEMAS:
        append_table_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect a DataFrame as dictionaries, sorted by the `order_by` columns."""
    rows = [row.asDict(recursive=True) for row in df.collect()]
    return sorted(
        rows, key=lambda record: _sort_key([record[name] for name in order_by])
    )


def column(df: DataFrame, name: str, order_by: str = "filing_id") -> list:
    return [record[name] for record in records(df, order_by)]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the input tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return connection.sql(statement).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL query in DuckDB and return its rows."""
    return run_sql(sql.build_statement(name), data_dir).to_pylist()


def assert_df_matches_table(df: DataFrame, expected: pa.Table) -> None:
    """Assert that the DataFrame has the Arrow table's column names, non-nested types and rows."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(
        actual.schema, expected.schema, strict=True
    ):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), (actual_field, expected_field)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Sequence[Mapping], expected: Sequence[Mapping]) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}\nwanted {expected_row}"


def _sort_key(value: object) -> tuple:
    if isinstance(value, Mapping):
        values = [value[name] for name in sorted(value)]
        exact_values = [
            None if isinstance(item, float | list) else item for item in values
        ]
        return (_sort_key(exact_values), _sort_key(values))
    if isinstance(value, list):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, Mapping) and isinstance(theirs, Mapping):
        return ours.keys() == theirs.keys() and all(
            _is_close(ours[k], theirs[k]) for k in ours
        )
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_is_close, ours, theirs))
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-11)
    return ours == theirs
