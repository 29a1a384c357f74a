"""Data quality checks that report what cleaning drops, alters or silently accepts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.evaluation import with_pushdown_barrier
from ratelens.functions.numbers import number, whole_number
from ratelens.functions.text import trim_whitespace
from ratelens.operators.cleaning import (
    has_outcome,
    is_usable,
    recompute_rate,
    standardize_filings,
)
from ratelens.operators.lookup import is_hot_key_candidate
from ratelens.schemas import (
    CITY_KEYS,
    COUNT_COLUMNS,
    FILING_COLUMNS,
    RATE_COLUMNS,
    get_filing_keys,
)

NATURAL_KEY = ("employer", *CITY_KEYS, "fiscal_year")
PUBLISHED_RATE_TOLERANCE = 0.0001
# Cleaning derives these from columns that it retains, so duplicate detection can ignore them.
_DERIVED_COLUMNS = (
    "naics_code",
    "naics_label",
    "zip3",
    "approval_rate",
    "employer_known",
)


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the unmodified raw rows that cleaning drops, with a rejection `reason`.

    `unreadable_total` flags unparseable totals such as '1,234', which cleaning treats as 0.
    """
    rejected = standardize_filings(raw_df.withColumn("_raw", F.struct("*"))).filter(
        ~is_usable()
    )
    reason = F.when(has_outcome(), "bad_state").otherwise("no_outcome")
    approvals_unparseable, denials_unparseable = (
        F.isnotnull(name) & F.isnull(number(name))
        for name in ("total_approvals", "total_denials")
    )
    return rejected.select("_raw.*", reason.alias("reason")).withColumn(
        "unreadable_total", approvals_unparseable | denials_unparseable
    )


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count null, blank, padded, unparseable and distinct values per raw column and year.

    Rows are aggregated by value first, so each distinct value is checked only once.
    """
    value_counts = (
        raw_df.withColumn("year", whole_number("fiscal_year"))
        .unpivot("year", list(FILING_COLUMNS), "column_name", "value")
        .groupBy("year", "column_name", "value")
        .agg(F.expr("count(*) AS n"))
    )
    is_numeric = F.col("column_name").isin(*COUNT_COLUMNS, *RATE_COLUMNS)
    is_unparseable = F.when(
        is_numeric, F.isnotnull("value") & F.isnull(number("value"))
    )
    return (
        value_counts.withColumns(
            {"bare": trim_whitespace("value"), "unreadable": is_unparseable}
        )
        .groupBy(F.expr("year AS fiscal_year"), "column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            F.expr("sum(if(bare = '', n, 0)) AS n_blank"),
            F.expr("sum(if(bare != value, n, 0)) AS n_padded"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(value)) AS max_length"),
            F.expr("sum(n * int(unreadable)) AS n_not_number"),
        )
    )


def find_inconsistent_counts(
    raw_df: DataFrame, tolerance: float = PUBLISHED_RATE_TOLERANCE
) -> DataFrame:
    """Return filings whose totals or published rate do not match the recomputed values."""
    filings = standardize_filings(
        raw_df.withColumn("published_rate", number("approval_rate"))
    )
    return (
        with_pushdown_barrier(filings, *COUNT_COLUMNS, "published_rate")
        .transform(recompute_rate)
        .filter(is_usable())
        .selectExpr(
            *get_filing_keys(raw_df),
            "total_approvals - initial_approval - continuing_approval AS approval_gap",
            "total_denials - initial_denial - continuing_denial AS denial_gap",
            "published_rate",
            "approval_rate",
            f"coalesce(abs(published_rate - approval_rate) > {tolerance}D, false) AS rate_differs",
        )
        .filter("approval_gap != 0 OR denial_gap != 0 OR rate_differs")
    )


def find_duplicate_keys(filings: DataFrame) -> DataFrame:
    """Find natural keys with multiple cleaned filings, and the petitions added by exact duplicates.

    A single shuffle by key co-locates all duplicates. Hot keys would overload a task, so they use
    a two-stage aggregation instead.
    """
    value_cols = filings.drop(
        *get_filing_keys(filings), *NATURAL_KEY, *_DERIVED_COLUMNS
    ).columns
    is_hot = is_hot_key_candidate(filings, NATURAL_KEY)
    non_hot_counts = _count_non_hot_key_duplicates(filings.filter(~is_hot), value_cols)
    return non_hot_counts.unionByName(
        _count_hot_key_duplicates(filings.filter(is_hot), value_cols)
    )


def _count_non_hot_key_duplicates(
    filings: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Count duplicates with a window ordered by `value_cols`, where identical rows tie in rank."""
    ordered_window = Window.partitionBy(*NATURAL_KEY).orderBy(*value_cols)
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_number = F.row_number().over(ordered_window)
    aggregates = {
        "first_filing_id": F.min("filing_id"),
        "petitions": F.sum("total_petitions"),
        "n_versions": F.expr("sum(int(NOT _is_copy))"),
        "surplus_petitions": F.expr("sum(int(_is_copy) * total_petitions)"),
    }
    return (
        filings.withColumn("_n_rows", F.count("*").over(full_window))
        .filter("_n_rows > 1")
        .withColumns(
            {
                "_place": row_number,
                "_is_copy": row_number > F.rank().over(ordered_window),
            }
        )
        .withColumns(
            {
                name: aggregate.over(full_window)
                for name, aggregate in aggregates.items()
            }
        )
        .filter("_place = 1")
        .selectExpr(*NATURAL_KEY, "_n_rows AS n_rows", *aggregates)
    )


def _count_hot_key_duplicates(
    filings: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Count duplicates, pre-aggregating by key and `value_cols` to spread hot keys across tasks."""
    version_counts = filings.groupBy(*NATURAL_KEY, *value_cols).agg(
        F.expr("count(*) AS copies"), F.expr("min(filing_id) AS first_id")
    )
    return (
        version_counts.groupBy(*NATURAL_KEY)
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.expr("min(first_id) AS first_filing_id"),
            F.expr("sum(copies * total_petitions) AS petitions"),
            F.expr("count(*) AS n_versions"),
            F.expr("sum((copies - 1) * total_petitions) AS surplus_petitions"),
        )
        .filter("n_rows > 1")
    )
