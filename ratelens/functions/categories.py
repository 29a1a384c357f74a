"""Expressions that categorise filings by region, sector and size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.literals import array_literal
from ratelens.settings import PLACEHOLDER_EMPLOYERS

# State postal codes for each of the four US Census Bureau regions.
CENSUS_REGIONS = {
    "Northeast": "CT MA ME NH NJ NY PA RI VT",
    "Midwest": "IA IL IN KS MI MN MO ND NE OH SD WI",
    "South": "AL AR DC DE FL GA KY LA MD MS NC OK SC TN TX VA WV",
    "West": "AK AZ CA CO HI ID MT NM NV OR UT WA WY",
}
OTHER_REGION = "Other"


def census_region(state: str) -> Column:
    """Map an uppercase state code to its region; 'Other' for territories, invalid codes and null."""
    cases = " ".join(
        f"WHEN {state} IN {tuple(states.split())} THEN '{region}'"
        for region, states in CENSUS_REGIONS.items()
    )
    return F.expr(f"CASE {cases} ELSE '{OTHER_REGION}' END")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true and 0 otherwise, so that the mean is a proportion."""
    return F.when(condition, 1).otherwise(0)


def stem_flag(industry_code: str, prefixes: Sequence[str]) -> Column:
    """Flag codes that start with one of the two-digit prefixes, e.g. '31-33' matches 31."""
    return flag(F.expr(f"left({industry_code}, 2)").isin(*prefixes))


def size_bucket(petitions: str, edges: Sequence[int], labels: Sequence[str]) -> Column:
    """Return the bucket label. Edges are inclusive upper bounds; the last bucket is unbounded."""
    if len(labels) != len(edges) + 1:
        raise ValueError("size buckets need one label more than they have edges")
    index_sql = " + ".join(["1", *(f"int({petitions} > {edge})" for edge in edges)])
    return F.element_at(array_literal(labels, "string"), F.expr(index_sql))


def is_named_employer(employer: str) -> Column:
    """Check that a cleaned employer name is not a placeholder for a withheld or missing name."""
    return ~F.expr(employer).isin(*PLACEHOLDER_EMPLOYERS)
