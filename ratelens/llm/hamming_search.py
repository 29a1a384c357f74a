"""Exact k-nearest-neighbour search by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Binary codes are split into m segments and indexed by each. In pass r, a query probes every value
at Hamming distance exactly r from one of its segments. A code not found by then differs by more
than r bits in every segment, so its total distance is at least m * (r + 1). A query whose k-th
verified distance is below that bound is finished and is excluded from later passes.

Duplicate codes are collapsed before the search. Near-duplicates share segment values and skew the
join, so hot keys are salted and each probe is replicated across all salts.
"""

from __future__ import annotations

import logging
import math
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.evaluation import pushdown_barrier
from ratelens.llm.columns import column
from ratelens.operators.lookup import join_lookup, salt_count_per_key
from ratelens.operators.ranking import get_top_k_per_group
from ratelens.operators.union import union_by_name
from ratelens.session import get_shuffle_partitions
from ratelens.sources.scratch import materialize_and_observe

log = logging.getLogger(__name__)

# Bounds on segment width in bits. A segment should have about as many values as there are codes.
_NARROWEST, _WIDEST = 16, 32


def sign_code(vector: str) -> Column:
    """Binary-quantise a vector to a hex string, with a 1 bit for each positive element.

    Null and NaN elements map to 0. A null vector returns null.
    """
    values = column(vector)

    def to_hex_digit(position: Column) -> Column:
        elements = [
            F.nanvl(F.get(values, 4 * position + i), F.lit(0.0)) for i in range(4)
        ]
        return F.hex(
            sum(F.when(x > 0, 8 >> i).otherwise(0) for i, x in enumerate(elements))
        )

    last_digit = F.floor((F.greatest(F.size(values), F.lit(1)) - 1) / 4).cast("int")
    digits = F.array_join(
        F.transform(F.sequence(F.lit(0), last_digit), to_hex_digit), ""
    )
    return F.when(values.isNotNull(), F.lower(digits))


def nearest(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    code: str = "code",
    segment_bits: int | None = None,
) -> DataFrame:
    """Return each query's `k` nearest neighbours: `query_id`, `rank`, `neighbour_id`, `distance`.

    Both DataFrames need a `key` and a hexadecimal `code`; shorter codes are right-padded with
    zeros. Ties are broken by key, and a query that is also in the corpus matches itself. In both
    inputs, rows with a null key or code are dropped and the rest are deduplicated. If the corpus
    has fewer than `k` rows, all are returned, so an empty corpus gives an empty result. Other
    columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    n_digits = F.coalesce(F.max(F.length("code")), F.lit(0))
    query_codes, query_metrics = materialize_and_observe(
        _select_distinct_codes(queries, key, code), "queries", n_digits=n_digits
    )
    # Among rows with the same code, only the k smallest keys can be in any query's top k.
    corpus_codes, corpus_metrics = materialize_and_observe(
        get_top_k_per_group(
            _select_distinct_codes(corpus, key, code), ["code"], ["id"], k
        ).drop("rank"),
        "codes",
        n_digits=n_digits,
        n_rows=F.count("*"),
    )
    n_rows = corpus_metrics["n_rows"]
    max_digits = max(query_metrics["n_digits"], corpus_metrics["n_digits"], 1)
    segment_bits = segment_bits or min(max(n_rows.bit_length(), _NARROWEST), _WIDEST)
    n_segments = min(math.ceil(4 * max_digits / segment_bits), max_digits)
    boundaries = [max_digits * i // n_segments for i in range(n_segments + 1)]

    query_codes = query_codes.select(
        F.col("id").alias("query_id"), _split_segments(boundaries).alias("query")
    )
    index = corpus_codes.select("id", _split_segments(boundaries).alias("segments"))
    widths = [4 * (end - start) for start, end in pairwise(boundaries)]
    neighbours = _search_neighbours(
        query_codes.select("query").distinct(), index, n_rows, widths, k
    )
    return join_lookup(query_codes, neighbours, ["query"], "inner").select(
        "query_id", F.inline("neighbours")
    )


def _select_distinct_codes(df: DataFrame, key: str, code: str) -> DataFrame:
    return (
        df.select(pushdown_barrier(id=column(key), code=column(code)))
        .dropna()
        .distinct()
    )


def _split_segments(boundaries: list[int]) -> Column:
    padded = F.rpad("code", boundaries[-1], "0")
    hex_segments = (
        F.substring(padded, start + 1, end - start)
        for start, end in pairwise(boundaries)
    )
    return F.array(*(F.conv(segment, 16, 10).cast("long") for segment in hex_segments))


def _search_neighbours(
    queries: DataFrame, index: DataFrame, n_rows: int, widths: list[int], k: int
) -> DataFrame:
    """Find the `neighbours` of each distinct `query`.

    The state holds the current top k for each unfinished query. It is initialised with a sentinel
    row beyond the maximum possible distance, which is evicted once k real rows are found.
    """
    sentinel_id = F.lit(None).cast(index.schema["id"].dataType).alias("id")
    top_k = queries.select(
        "query", sentinel_id, F.lit(sum(widths) + 1).alias("distance")
    )
    unfinished = top_k.select("query", F.col("distance").alias("worst"))
    entries = index.selectExpr(
        "id", "segments", "posexplode(segments) AS (segment, value)"
    )
    n_salts = salt_count_per_key(entries, ["segment", "value"])
    entries = entries.withColumn("part", F.pmod(F.hash("id"), n_salts))
    all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    finished = []
    for radius in count():
        probes = _generate_probes(unfinished, widths, radius).withColumn(
            "part", all_salts
        )
        candidates = top_k.unionByName(
            _find_candidates(probes, entries, len(widths), radius)
        )
        min_unseen_distance = len(widths) * (radius + 1)
        state, metrics = materialize_and_observe(
            get_top_k_per_group(candidates, ["query"], ["distance", "id"], k)
            .groupBy("query")
            .agg(
                F.collect_list(F.struct("rank", "id", "distance")).alias("best"),
                F.max("distance").alias("worst"),
                (
                    (F.max("distance") < min_unseen_distance)
                    | (F.count("id") == n_rows)
                ).alias("is_finished"),
            ),
            "search",
            n_open=F.count_if(~F.col("is_finished")),
        )
        log.info(
            "%d queries are open after segment radius %d", metrics["n_open"], radius
        )
        finished.append(state.filter("is_finished"))
        if not metrics["n_open"]:
            break
        unfinished = state.filter("NOT is_finished")
        top_k = unfinished.select("query", F.inline("best")).drop("rank")

    neighbours_sql = """transform(
        filter(best, row -> row.id IS NOT NULL),
        row -> struct(row.rank AS rank, row.id AS neighbour_id, row.distance AS distance))"""
    return union_by_name(finished).select(
        "query", F.expr(neighbours_sql).alias("neighbours")
    )


def _generate_probes(queries: DataFrame, widths: list[int], radius: int) -> DataFrame:
    """Generate every `value` at Hamming distance exactly `radius` from each query `segment`."""
    probes = queries.selectExpr(
        "query", "worst", "posexplode(query) AS (segment, value)"
    )
    probes = probes.repartition(
        get_shuffle_partitions(queries.sparkSession), "query", "segment"
    )
    probes = probes.withColumn("bit", F.lit(widths)[F.col("segment")])
    for remaining_flips in reversed(range(radius)):
        # Flip bits in descending order so that each combination is generated once.
        lower_bits = F.expr(f"explode(sequence({remaining_flips}, bit - 1))")
        probes = probes.filter(F.col("bit") > remaining_flips).withColumn(
            "bit", lower_bits
        )
        probes = probes.withColumn("value", F.expr("value ^ shiftleft(1L, bit)"))
    return probes


def _find_candidates(
    probes: DataFrame, entries: DataFrame, n_segments: int, radius: int
) -> DataFrame:
    """Return the rows first matched at `radius` whose distance is at most the query's `worst`."""
    segment_distances = [
        f"bit_count(query[{i}] ^ segments[{i}])" for i in range(n_segments)
    ]
    # Avoid duplicates by matching a row only on its first segment with the minimum distance.
    is_new = " AND ".join(
        f"{d} >= {radius} + int({i} < segment)" for i, d in enumerate(segment_distances)
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and would broadcast probes.
    return (
        probes.hint("merge")
        .join(entries, ["segment", "value", "part"])
        .withColumn("distance", F.expr(" + ".join(segment_distances)))
        .filter(f"distance <= worst AND {is_new}")
        .select("query", "id", "distance")
    )
