"""Decompose approval rate variance into between-group and within-group components.

Filings are unweighted throughout. All groupings share one scan, and sums of squares come from
Spark's numerically stable variance. The between-group sum is the total minus the within-group sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelens.operators.lookup import SizedLookup, join_lookup
from ratelens.schemas import CITY_KEYS
from ratelens.sources.scratch import checkpoint_and_observe

GROUPINGS = ("state", "region", "naics_code", "size_bucket")
YEARLY_GROUPINGS = (*GROUPINGS, "zip3", "employer")
GROUP_MEANS = {
    "state": "state_mean",
    "region": "region_mean",
    "naics_code": "naics_mean",
    "size_bucket": "size_mean",
}
BASELINES = {
    "none": (),
    **{name: (name,) for name in GROUPINGS},
    "city": CITY_KEYS,
    "employer": ("employer",),
}


def decompose_variance(
    features: DataFrame, groupings: Sequence[str] = GROUPINGS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the between-group variance share for each grouping column, within each `by` group.

    The share is the mean squared deviation of a filing's group mean from the overall mean, divided
    by the sample variance. Filings with a null key form no group but count in the overall statistics.
    """
    keys = [*by, *groupings]
    grouping_sets = [list(by), *([*by, name] for name in groupings)]
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in groupings
    )
    group_stats = features.groupingSets(grouping_sets, *keys).agg(
        F.expr(f"CASE {when_clauses} END AS grouped_by"),
        F.expr(" OR ".join(f"{name} IS NOT NULL" for name in groupings)).alias(
            "has_key"
        ),
        F.expr("count(*) AS n"),
        F.expr("avg(approval_rate) AS mean"),
        F.expr("count(*) * var_pop(approval_rate) AS squares"),
        F.expr("min(approval_rate) < max(approval_rate) AS varies"),
    )
    # The grouping set without a grouping column holds the overall statistics. Aggregate each
    # grouping into a struct alongside them, so it yields a row even when the input is empty.
    grouping_structs = ", ".join(
        f"""struct(
            '{name}' AS grouping,
            count_if(grouped_by = '{name}' AND has_key) AS n_groups,
            sum(if(grouped_by = '{name}', squares, 0D)) AS within,
            sum(if(grouped_by = '{name}' AND NOT has_key, n, 0)) AS n_keyless,
            sum(if(grouped_by = '{name}' AND NOT has_key, mean, 0D)) AS keyless_mean)"""
        for name in groupings
    )
    overall_aggs = (
        F.expr(f"max(if(grouped_by IS NULL, {name}, NULL)) AS {name}")
        for name in ("n", "mean", "squares", "varies")
    )
    ss_between = (
        "greatest(0D, squares - within - n_keyless * pow(keyless_mean - mean, 2))"
    )
    return (
        group_stats.groupBy(*by)
        .agg(*overall_aggs, F.expr(f"array({grouping_structs}) AS parts"))
        .selectExpr("*", "inline(parts)")
        .selectExpr(
            *by,
            "grouping",
            "coalesce(n, 0) AS n_filings",
            "n_groups",
            f"if(varies, try_divide({ss_between} * (n - 1), squares * (n - n_keyless)), NULL)"
            " AS between_variance_share",
        )
    )


def decompose_variance_by_year(
    features: DataFrame, groupings: Sequence[str] = YEARLY_GROUPINGS
) -> DataFrame:
    """Decompose variance per fiscal year, adding the share expected by chance for the group count."""
    shares = decompose_variance(
        features.filter("fiscal_year IS NOT NULL"), groupings, by=["fiscal_year"]
    )
    return shares.withColumn(
        "chance_share", F.expr("(nullif(n_groups, 0) - 1) / n_filings")
    )


def decompose_nested_variance(
    filings: DataFrame, levels: Sequence[str] = (*CITY_KEYS, "employer")
) -> DataFrame:
    """Decompose the sum of squares across nested levels; the last layer, 'filing', is the residual."""
    depth_expr = " + ".join(f"(1 - grouping({name}))" for name in levels)
    group_stats = filings.rollup(*levels).agg(
        F.expr(f"{depth_expr} AS depth"),
        F.expr("count(*) AS n"),
        F.expr("count(*) * var_pop(approval_rate) AS squares"),
        F.expr("min(approval_rate) < max(approval_rate) AS varies"),
    )
    # Each layer explains its parent level's within-group sum of squares minus its own.
    depths = range(len(levels) + 1)
    group_counts = [*(f"count_if(depth = {depth})" for depth in depths), "max(n)"]
    ss_within = [*(f"sum(if(depth = {depth}, squares, 0D))" for depth in depths), "0D"]
    layer_structs = ", ".join(
        f"""struct('{name}' AS layer, {group_counts[depth + 1]} AS n_groups,
                   if(bool_or(varies) AND {group_counts[depth + 1]} > {group_counts[depth]},
                      greatest(0D, {ss_within[depth]} - {ss_within[depth + 1]}), 0D) AS sum_squares)"""
        for depth, name in enumerate([*levels, "filing"])
    )
    return (
        group_stats.agg(
            F.expr(f"if(count(*) > 0, array({layer_structs}), NULL) AS layers"),
            F.expr(f"if(bool_or(varies), {ss_within[0]}, NULL) AS total"),
        )
        .selectExpr("total", "inline(layers)")
        .selectExpr(
            "layer",
            "n_groups",
            "sum_squares",
            "try_divide(sum_squares, total) AS share",
        )
    )


def add_group_means(
    features: DataFrame, mean_columns: Mapping[str, str] = GROUP_MEANS
) -> DataFrame:
    """Add group mean approval rates. `mean_columns` maps grouping columns to output columns."""
    means_lookup = SizedLookup.of(
        features.unpivot("approval_rate", list(mean_columns), "grouping", "level")
        .groupBy("grouping", "level")
        .agg(F.expr("count(*) AS _n"), F.expr("avg(approval_rate) AS mean"))
    )
    for group_col, output_col in mean_columns.items():
        columns = (f"level AS {group_col}", f"mean AS {output_col}", "_n")
        group_means = means_lookup.part(*columns, where=f"grouping = '{group_col}'")
        features = join_lookup(features, group_means, [group_col], group_size="_n")
    return features


def score_leave_one_out_baselines(
    features: DataFrame, baselines: Mapping[str, Sequence[str]] = BASELINES
) -> DataFrame:
    """Evaluate leave-one-out group means as predictors of approval rate.

    A filing in a singleton group falls back to the mean of all other filings. Filings with the
    same group and rate get the same prediction, so they are scored once and weighted by count.
    """
    grouping_structs = ", ".join(
        f"struct('{name}' AS grouping, {_group_key(columns)} AS level)"
        for name, columns in baselines.items()
    )
    is_first_baseline = f"grouping = '{next(iter(baselines))}'"
    rate_counts, overall_stats = checkpoint_and_observe(
        features.selectExpr("approval_rate AS y", f"inline(array({grouping_structs}))")
        .groupBy("grouping", "level", "y")
        .agg(F.expr("count(*) AS n")),
        n_all=F.expr(f"sum(if({is_first_baseline}, n, 0))"),
        mean=F.expr("sum(n * y) / sum(n)"),
        varies=F.expr("coalesce(min(y) < max(y), false)"),
    )
    rate_counts = rate_counts.withColumns(
        {name: F.lit(value) for name, value in overall_stats.items()}
    )
    group_stats = rate_counts.groupBy("grouping", "level").agg(
        F.expr("count(*) AS n_rates"),
        F.expr("sum(n) AS n_group"),
        F.expr("sum(n * y) / sum(n) AS group_mean"),
    )
    error_expr = """CASE WHEN NOT varies THEN 0D
                    WHEN n_group > 1 THEN (y - group_mean) * n_group / (n_group - 1)
                    ELSE try_divide((y - mean) * n_all, n_all - 1) END"""
    unexplained_share = "try_divide(sum(n * pow(error, 2)), sum(n * pow(y - mean, 2)))"
    return (
        join_lookup(
            rate_counts, group_stats, ["grouping", "level"], group_size="n_rates"
        )
        .filter("n_all > 1")
        .withColumn("error", F.expr(error_expr))
        .groupBy("grouping")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count_if(n_group = 1) AS n_alone"),
            F.expr(f"1 - coalesce({unexplained_share}, 0D) AS r2"),
            F.expr("sum(n * abs(error)) / sum(n) AS mae"),
        )
    )


def _group_key(columns: Sequence[str]) -> str:
    """Build the SQL for a composite key of non-null columns, length-prefixed to avoid collisions."""
    lengths = [f"length({name})" for name in columns[:-1]]
    return f"concat_ws(':', {', '.join([*lengths, *columns])})" if columns else "''"
