"""Predicate pushdown barriers that stop the optimiser from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pushdown_barrier(**columns: Column) -> Column:
    """Project the named columns through a generator so downstream filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot do that with the output of a generator.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )


def with_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Apply `pushdown_barrier` to the named columns, leaving the data unchanged."""
    barrier_df = df.select(
        "*", pushdown_barrier(**{f"_{name}": F.expr(name) for name in names})
    )
    restored_df = barrier_df.withColumns({name: F.expr(f"_{name}") for name in names})
    return restored_df.drop(*(f"_{name}" for name in names))
