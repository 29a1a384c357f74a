"""Suggest spelling corrections for city names at edit distance 1 from a known city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.schemas import CITY_KEYS
from ratelens.session import get_shuffle_partitions
from ratelens.settings import MISSING_KEY

# Edit codes for insertions and deletions. A substitution is encoded as its 1-based position.
_KNOWN_IS_LONGER = -1
_KNOWN_IS_SHORTER = -2
_JOIN_KEYS = ["key_high", "key_low"]


def suggest_city_corrections(
    filing_cities: DataFrame, enrichment_cities: DataFrame
) -> DataFrame:
    """Suggest a same-state city at edit distance 1 for each filing city without enrichment data.

    The candidate with the most LCA applications is chosen. To avoid pairwise comparison, names
    are joined on deletion variants: two names are one edit apart if deleting a character from
    one gives the other, or deleting the same position from both gives the same string. Each
    such pair shares exactly one join key, so known names can be aggregated per key before the
    join and the counts summed without double counting.
    """
    known_cities = enrichment_cities.filter("state IS NOT NULL AND city != ''")
    unmatched_cities = filing_cities.filter(~F.col("city").isin(MISSING_KEY, "")).join(
        known_cities, list(CITY_KEYS), "left_anti"
    )
    candidates = (
        _generate_edit_keys(
            known_cities, "lca_applications", _KNOWN_IS_LONGER, _KNOWN_IS_SHORTER
        )
        .repartition(*_JOIN_KEYS)
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(struct(-lca_applications, city)) AS best"),
        )
    )
    return (
        _generate_edit_keys(
            unmatched_cities, "total_petitions", _KNOWN_IS_SHORTER, _KNOWN_IS_LONGER
        )
        .join(candidates, _JOIN_KEYS)
        .groupBy(*CITY_KEYS)
        .agg(
            F.expr("min(best).city AS suggested_city"),
            F.expr("sum(n) AS n_candidates"),
            F.expr("max(total_petitions) AS total_petitions"),
        )
    )


def _generate_edit_keys(
    cities: DataFrame, value_col: str, deletion_code: int, full_name_code: int
) -> DataFrame:
    """Generate about two join keys per character of each city name, each hashed to 128 bits.

    Position 0 represents the full name. Deleting any character in a run of repeated characters
    gives the same string, so only the first one emits a key with `deletion_code`.
    """
    return (
        cities.select(*CITY_KEYS, value_col)
        .repartition(get_shuffle_partitions(cities.sparkSession), "city", "state")
        .selectExpr(
            *CITY_KEYS, value_col, "explode(sequence(0, length(city))) AS place"
        )
        .selectExpr(
            *CITY_KEYS,
            value_col,
            "concat(left(city, place - 1), substring(city, place + 1)) AS rest",
            f"""explode(CASE
                WHEN place = 0 THEN array({full_name_code})
                WHEN place > 1 AND substring(city, place, 1) = substring(city, place - 1, 1)
                    THEN array(place)
                ELSE array(place, {deletion_code}) END) AS edit""",
        )
        .selectExpr(
            *CITY_KEYS,
            value_col,
            *(f"xxhash64('{k}', edit, state, rest) AS {k}" for k in _JOIN_KEYS),
        )
    )
