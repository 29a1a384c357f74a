"""Convert raw, all-string filings into typed rows that can be grouped and joined.

Every step is a row-level transformation, so cleaning needs no shuffle and also works on streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.evaluation import with_pushdown_barrier
from ratelens.functions.numbers import whole_number
from ratelens.functions.text import (
    extract_code,
    extract_label,
    normalize_key,
    extract_zip_code,
)
from ratelens.schemas import COUNT_COLUMNS, FILING_COLUMNS, require_columns
from ratelens.settings import MISSING_INDUSTRY, MISSING_KEY, WITHHELD_EMPLOYER


def clean(raw: DataFrame) -> DataFrame:
    """Standardize filings and keep those with an outcome and a state code. Does not deduplicate."""
    typed = with_pushdown_barrier(
        _with_types(raw), "state", "total_approvals", "total_denials"
    )
    return _with_outcome(typed).filter(is_usable())


def standardize_filings(raw: DataFrame) -> DataFrame:
    """Apply every cleaning rule without dropping rows. Undeclared columns pass through."""
    return _with_outcome(_with_types(raw))


def _with_types(raw: DataFrame) -> DataFrame:
    require_columns(raw, FILING_COLUMNS, "raw filings")
    return (
        raw.transform(cast_fiscal_year)
        .transform(normalize_keys)
        .transform(split_industry)
        .transform(normalize_zip)
        .transform(coerce_counts)
    )


def _with_outcome(typed: DataFrame) -> DataFrame:
    return typed.transform(recompute_rate).transform(flag_known_employer)


def has_outcome() -> Column:
    """Return whether a filing has a decided petition; without one, its rate is undefined."""
    return F.expr("total_petitions > 0")


def has_state_code() -> Column:
    """Return whether the state is any two characters, so territories and 'XX' also pass."""
    return F.expr("length(state) = 2")


def is_usable() -> Column:
    """Return whether a standardized filing passes the cleaning filters."""
    return has_outcome() & has_state_code()


def cast_fiscal_year(filings: DataFrame) -> DataFrame:
    """Parse years such as '2021.0' and ' 2021'. Unparseable years become null."""
    return filings.withColumn("fiscal_year", whole_number("fiscal_year"))


def cleaned_key(name: str) -> Column:
    """Normalize an employer, state or city key, grouping missing values under `MISSING_KEY`."""
    return F.coalesce(normalize_key(name), F.lit(MISSING_KEY))


def normalize_keys(filings: DataFrame) -> DataFrame:
    """Trim and upper-case employer, state and city."""
    return filings.withColumns(
        {name: cleaned_key(name) for name in ("employer", "state", "city")}
    )


def split_industry(filings: DataFrame) -> DataFrame:
    """Add `naics_code` and `naics_label` from the industry description."""
    return filings.withColumns(
        {
            "naics_code": F.coalesce(extract_code("naics"), F.lit(MISSING_INDUSTRY)),
            "naics_label": extract_label("naics"),
        }
    )


def normalize_zip(filings: DataFrame) -> DataFrame:
    """Normalize `zip` and add its three-digit prefix, `zip3`."""
    return filings.withColumn("zip", extract_zip_code("zip")).withColumn(
        "zip3", F.expr("left(zip, 3)")
    )


def coerce_counts(filings: DataFrame) -> DataFrame:
    """Parse the six count columns. Missing or unparseable values, including '1,234', become 0."""
    zero = F.lit(0)
    return filings.withColumns(
        {name: F.coalesce(whole_number(name), zero) for name in COUNT_COLUMNS}
    )


def recompute_rate(filings: DataFrame) -> DataFrame:
    """Add `total_petitions` and recompute the rate, which the source adjusts away from 0 and 1."""
    return filings.withColumns(
        {
            "total_petitions": F.expr("total_approvals + total_denials"),
            "approval_rate": F.expr(
                "try_divide(total_approvals, greatest(total_approvals + total_denials, 0))"
            ),
        }
    )


def flag_known_employer(filings: DataFrame) -> DataFrame:
    """Add `employer_known`, which is false where the source withheld the name."""
    return filings.withColumn("employer_known", F.col("employer") != WITHHELD_EMPLOYER)
