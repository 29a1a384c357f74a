"""Helpers for adding columns to a DataFrame of any schema without name collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def sanitize_text(name: str) -> Column:
    """Sanitise a text column for all operators: replace null with '' and repair invalid UTF-8."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns in `field_names`.

    The struct is expanded through a generator so that downstream filters cannot recompute it.
    """
    return df.select(
        *map(column, df.drop(*field_names).columns), F.inline(F.array(struct))
    )


def wrap_rows(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns in a `row` struct and add `extra_cols` as top-level columns."""
    return df.select(
        F.struct("*").alias("row"),
        *(col.alias(name) for name, col in extra_cols.items()),
    )


def unwrap_rows(
    wrapped_df: DataFrame, original_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Undo `wrap_rows`, keeping `extra_cols` in place of any original columns of the same name."""
    original_cols = original_df.drop(*extra_cols).columns
    return wrapped_df.select(
        *(F.col("row")[name].alias(name) for name in original_cols), *extra_cols
    )
