"""Approval rates by state, industry, year and size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.aggregates import petition_sums, pooled_approval_rate
from ratelens.functions.text import short_label
from ratelens.operators.histogram import compute_histogram
from ratelens.operators.lookup import join_lookup
from ratelens.operators.ranking import add_row_number
from ratelens.settings import DEFAULTS, MISSING_INDUSTRY, ReportConfig

CUBE_DIMENSIONS = ("fiscal_year", "region", "naics_code", "size_bucket")
_LOW_CARDINALITY_DIMENSIONS = ("fiscal_year", "region", "size_bucket")
_MEASURES = ("n_filings", "petitions", "approvals")
# The industry is free text, but releases publish NAICS sectors: two digits or one of three ranges.
_SECTOR_PATTERN = rf"\A([0-9][0-9]|31-33|44-45|48-49|{MISSING_INDUSTRY})\z"
_STANDARD_VALUE_PREDICATES = {"naics_code": f"naics_code RLIKE r'{_SECTOR_PATTERN}'"}


def compute_pooled_rates(filings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute total petitions, total approvals and the pooled approval rate for each group."""
    return filings.groupBy(*group_cols).agg(
        *petition_sums(), pooled_approval_rate().alias("approval_rate")
    )


def compute_mean_group_rate(rates: DataFrame) -> DataFrame:
    """Compute the mean of the group rates. Unlike the pooled rate, it weights groups equally."""
    return rates.agg(F.expr("avg(approval_rate) AS mean_group_rate"))


def rank_states_by_rate(filings: DataFrame) -> DataFrame:
    """Rank states by ascending approval rate.

    An unpartitioned window is safe because two-character state codes have low cardinality.
    """
    position = F.row_number().over(Window.orderBy("approval_rate", "state"))
    return compute_pooled_rates(filings, "state").withColumn(
        "position", position.cast("long")
    )


def get_top_and_bottom_states(
    state_rates: DataFrame, config: ReportConfig = DEFAULTS.report
) -> DataFrame:
    """Return the states with the lowest and highest rates. With few states, the two can overlap."""
    k = config.n_extreme_states
    return (
        state_rates.selectExpr(
            "*",
            "count(*) OVER () AS n_states",
            "avg(approval_rate) OVER () AS mean_group_rate",
        )
        .withColumn("side", F.expr("explode(array('lowest', 'highest'))"))
        .filter(f"if(side = 'lowest', position <= {k}, position > n_states - {k})")
        .select(
            "side", "state", "position", "petitions", "approval_rate", "mean_group_rate"
        )
    )


def get_reportable_industries(
    filings: DataFrame, config: ReportConfig = DEFAULTS.report
) -> DataFrame:
    """Return pooled rates for labelled industries that meet the minimum petition count."""
    rates = compute_pooled_rates(filings, "naics_label")
    return rates.filter(
        f"naics_label IS NOT NULL AND petitions >= {config.min_industry_petitions}"
    )


def rank_industries_by_rate(
    filings: DataFrame, config: ReportConfig = DEFAULTS.report
) -> DataFrame:
    """Rank reportable industries by ascending approval rate.

    The ranking is distributed because free-text labels have unbounded cardinality.
    """
    ranked = add_row_number(
        get_reportable_industries(filings, config), ["approval_rate", "naics_label"]
    )
    return join_lookup(ranked, compute_mean_group_rate(ranked), keys=[]).select(
        "naics_label",
        short_label("naics_label", config.label_length).alias("short_label"),
        "petitions",
        "approvals",
        "approval_rate",
        "position",
        "mean_group_rate",
    )


def compute_state_trend(filings: DataFrame) -> DataFrame:
    """Compute each state's yearly rate, year-over-year change, rolling three-year rate and rank."""
    state_window = Window.partitionBy("state").orderBy("fiscal_year")
    rolling_window = state_window.rangeBetween(-2, 0)
    previous_rate = F.max("approval_rate").over(state_window.rangeBetween(-1, -1))
    rate_3y = F.sum("approvals").over(rolling_window) / F.sum("petitions").over(
        rolling_window
    )
    year_window = Window.partitionBy("fiscal_year").orderBy("approval_rate", "state")
    return compute_pooled_rates(
        filings.filter("fiscal_year IS NOT NULL"), "state", "fiscal_year"
    ).select(
        "state",
        "fiscal_year",
        "petitions",
        "approval_rate",
        previous_rate.alias("previous_rate"),
        (F.col("approval_rate") - previous_rate).alias("rate_change"),
        rate_3y.alias("rate_3y"),
        F.row_number().over(year_window).cast("long").alias("position"),
    )


def cube(features: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Compute rates and exact distinct employer counts for every subset of the dimensions.

    The built-in cube with a distinct count would shuffle every employer once per grouping set.
    Instead, each employer's cells are collected into a set, and the grouping sets are expanded
    and deduplicated within that row.
    """
    measure_sums = [F.sum(name).alias(name) for name in _MEASURES]
    cell_totals = (
        _expand_grouping_sets(build_employer_cells(features, dimensions), dimensions)
        .groupBy("subset", *dimensions)
        .agg(*measure_sums, F.expr("count(*) AS n_employers"))
    )

    # After summing across employers, roll up the finest-grain measures into every subtotal.
    target_masks = (
        f"if(n_filings IS NULL, array(subset), sequence(0, {2 ** len(dimensions) - 1}))"
    )
    is_grouped = {
        name: F.expr(f"getbit(target, {bit}) = 1")
        for bit, name in enumerate(dimensions)
    }
    grouped_names = (F.when(is_grouped[name], name) for name in dimensions)
    return (
        cell_totals.selectExpr("*", f"explode({target_masks}) AS target")
        .withColumns(
            {name: F.when(is_grouped[name], F.col(name)) for name in dimensions}
        )
        .groupBy("target", *dimensions)
        .agg(
            *measure_sums,
            F.expr(
                "ifnull(sum(if(target = subset, n_employers, 0)), 0) AS n_employers"
            ),
        )
        .withColumn("grouped_by", F.concat_ws(",", *grouped_names))
        .selectExpr(
            "if(grouped_by = '', 'all', grouped_by) AS grouped_by",
            *dimensions,
            "n_filings",
            "n_employers",
            "petitions",
            "approvals",
            "approvals / petitions AS approval_rate",
        )
    )


def build_employer_cells(
    features: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Collect each employer's finest-grain cube `cells` into sets of bounded size.

    Set size is independent of free-text cardinality. The few standard values of a free-text
    dimension share the employer's main set. Any other value gets its own set, keyed by
    `rare_<dimension>`, and is nulled in the main set. Only cells with a rare value are shuffled
    twice.
    """
    free_text_dimensions = [
        name for name in dimensions if name not in _LOW_CARDINALITY_DIMENSIONS
    ]
    cells = features.groupBy("employer", *dimensions).agg(
        F.expr("count(*) AS n_filings"), *petition_sums()
    )
    for name in free_text_dimensions:
        is_standard = _STANDARD_VALUE_PREDICATES.get(name, "false")
        # Wrap the value in a struct to distinguish a null value from the main set's null key.
        set_keys = f"if({is_standard}, array(NULL), array(NULL, struct({name})))"
        is_finest_grain = F.expr(f"{name} IS NOT NULL OR rare_{name} IS NOT NULL")
        cells = (
            cells.selectExpr("*", f"explode({set_keys}) AS rare_{name}")
            .withColumn(name, F.expr(f"if({is_standard}, {name}, NULL)"))
            .withColumns(
                {
                    measure: F.when(is_finest_grain, F.col(measure))
                    for measure in _MEASURES
                }
            )
        )
    return cells.groupBy(
        "employer", *(f"rare_{name}" for name in free_text_dimensions)
    ).agg(F.collect_set(F.struct(*dimensions, *_MEASURES)).alias("cells"))


def _expand_grouping_sets(cell_sets: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Expand the output of `build_employer_cells` to one row per employer and subtotal.

    Each dimension is either grouped on or rolled up to null, as recorded in the `subset` bitmask.
    Only finest-grain cells keep their measures, so rolled-up cells can be deduplicated and the
    sets shrink at every step.
    """
    cell_sets = cell_sets.withColumn("subset", F.lit(0))
    rare_values = {}
    for bit, name in enumerate(dimensions):
        fields = ", ".join(
            f"if({field in (name, *_MEASURES)}, NULL, cell.{field}) AS {field}"
            for field in (*dimensions, *_MEASURES)
        )
        rolled_up_cells = f"array_distinct(transform(cells, cell -> struct({fields})))"
        grouping_flags = "array(true, false)"
        grouped_cells = "cells"
        if name not in _LOW_CARDINALITY_DIMENSIONS:
            # A rare value is grouped on in its own set and rolled up only in the main set.
            is_main_set = f"rare_{name} IS NULL"
            grouping_flags = f"if({is_main_set}, {grouping_flags}, array(true))"
            grouped_cells = f"if({is_main_set}, filter(cells, cell -> cell.{name} IS NOT NULL), cells)"
            rare_values[name] = F.coalesce(name, f"rare_{name}.{name}")
        cell_sets = (
            cell_sets.withColumn("is_held", F.expr(f"explode({grouping_flags})"))
            .withColumn(
                "cells", F.expr(f"if(is_held, {grouped_cells}, {rolled_up_cells})")
            )
            .withColumn("subset", F.expr(f"subset + if(is_held, {2**bit}, 0)"))
        )
    return cell_sets.selectExpr("*", "inline(cells)").withColumns(rare_values)


def rate_histogram(
    filings: DataFrame, config: ReportConfig = DEFAULTS.report
) -> DataFrame:
    """Count filings in equal-width bins of approval rate."""
    return compute_histogram(
        filings, "approval_rate", config.rate_bins
    ).withColumnRenamed("n", "n_filings")


def target_summary(features: DataFrame, n_raw: int | None) -> DataFrame:
    """Return one row of summary statistics for the cleaned filings and their approval rate.

    `n_raw` is the row count before cleaning. Filings are pre-aggregated by employer, state and
    industry because multiple distinct counts replicate their input rows. The variance combines
    within-group and between-group terms. It uses 1 - approval_rate, which is small and so loses
    little precision when squared.
    """
    group_stats = features.groupBy("employer", "state", "naics_code").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(1 - approval_rate) AS shortfall"),
        F.expr("var_pop(approval_rate) AS spread"),
        F.expr("min(approval_rate) AS lowest"),
        F.expr("max(approval_rate) AS highest"),
        F.expr("sum(near_perfect) AS n_near_perfect"),
        F.expr("sum(any_denial) AS n_any_denial"),
        *petition_sums(),
    )
    sum_squares = (
        "sum(n * (spread + pow(shortfall, 2))) - pow(sum(n * shortfall), 2) / sum(n)"
    )
    sum_squares = f"if(min(lowest) = max(highest), 0D, abs({sum_squares}))"
    return group_stats.agg(
        F.lit(n_raw).cast("long").alias("n_raw"),
        F.expr("coalesce(sum(n), 0) AS n_filings"),
        F.expr("count(DISTINCT state) AS n_states"),
        F.expr("count(DISTINCT naics_code) AS n_industries"),
        F.expr("count(DISTINCT employer) AS n_employers"),
        F.expr("1 - sum(n * shortfall) / sum(n) AS mean_rate"),
        F.expr(f"sqrt(try_divide({sum_squares}, sum(n) - 1)) AS std_rate"),
        F.expr("sum(approvals) / sum(petitions) AS pooled_rate"),
        F.expr("sum(n_near_perfect) / sum(n) AS near_perfect_share"),
        F.expr("sum(n_any_denial) / sum(n) AS any_denial_share"),
    )
