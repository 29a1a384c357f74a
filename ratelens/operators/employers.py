"""Employer profiles, filing history, top petitioners and employer name resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelens.functions.aggregates import petition_sums
from ratelens.functions.categories import is_named_employer
from ratelens.operators.components import connected_components
from ratelens.operators.lookup import SizedLookup, join_lookup
from ratelens.operators.ranking import get_top_k_per_group
from ratelens.schemas import CITY_KEYS
from ratelens.sources.scratch import checkpoint

HISTORY_COLUMNS = (
    "prior_petitions",
    "prior_denials",
    "prior_rate",
    "last_year",
    "last_rate",
    "last_denial_year",
)


def build_employer_profiles(filings: DataFrame) -> DataFrame:
    """Return each named employer's volume, rate, city count, active years and main industry.

    Grouping sets aggregate each employer's filings by city and by industry. A second aggregation
    counts the city rows and derives the other metrics, which avoids a join.
    """
    grouping_sets = [["employer", *CITY_KEYS], ["employer", "naics_code"]]
    subtotals = (
        filings.filter(is_named_employer("employer"))
        .groupingSets(grouping_sets, "employer", *CITY_KEYS, "naics_code")
        .agg(
            F.expr("grouping(naics_code) = 0 AS is_industry"),
            F.expr("count(*) AS n"),
            F.expr("min(fiscal_year) AS first_year"),
            F.expr("max(fiscal_year) AS last_year"),
            *petition_sums(),
        )
    )
    return subtotals.groupBy("employer").agg(
        F.expr("sum(n) FILTER (WHERE is_industry) AS n_filings"),
        F.expr("sum(petitions) FILTER (WHERE is_industry) AS petitions"),
        F.expr("sum(approvals) / sum(petitions) AS approval_rate"),
        F.expr("count_if(NOT is_industry) AS n_cities"),
        F.expr("min(first_year) AS first_year"),
        F.expr("max(last_year) AS last_year"),
        F.expr(
            "min(if(is_industry, struct(-petitions, naics_code), NULL)).naics_code"
            " AS main_naics_code"
        ),
    )


def add_employer_history(filings: DataFrame) -> DataFrame:
    """Add `HISTORY_COLUMNS`, which summarize the employer's filings in all prior years.

    Filings without a year or a named employer neither receive nor contribute to a history. The
    window runs over yearly aggregates to avoid shuffling a large employer's filings to one task.
    """
    join_keys = ["employer", "fiscal_year"]
    employer_window = Window.partitionBy("employer").orderBy("fiscal_year")
    prior_window = employer_window.rowsBetween(Window.unboundedPreceding, -1)
    petitions, approvals = (
        F.sum(name).over(prior_window) for name in ("petitions", "approvals")
    )
    history = (
        filings.filter(is_named_employer("employer") & F.isnotnull("fiscal_year"))
        .groupBy(*join_keys)
        .agg(
            F.expr("count(*) AS _n"),
            *petition_sums(),
            F.expr("max(if(total_denials > 0, fiscal_year, NULL)) AS denial_year"),
        )
        .select(
            *join_keys,
            "_n",
            petitions.alias("prior_petitions"),
            (petitions - approvals).alias("prior_denials"),
            (approvals / petitions).alias("prior_rate"),
            F.lag("fiscal_year").over(employer_window).alias("last_year"),
            F.lag(F.expr("approvals / petitions"))
            .over(employer_window)
            .alias("last_rate"),
            F.max("denial_year").over(prior_window).alias("last_denial_year"),
        )
    )
    with_history = join_lookup(filings, history, join_keys, group_size="_n")
    return with_history.fillna(0, ["prior_petitions", "prior_denials"])


def get_top_employers_by_state(filings: DataFrame, k: int = 10) -> DataFrame:
    """Return each state's top `k` named employers by petitions, and its rate excluding each one."""
    employer_totals = checkpoint(
        filings.groupBy("state", "employer").agg(*petition_sums())
    )
    state_totals = employer_totals.groupBy("state").agg(
        F.expr("sum(petitions) AS all_petitions"),
        F.expr("sum(approvals) AS all_approvals"),
    )
    named_employers = employer_totals.filter(is_named_employer("employer"))
    return (
        get_top_k_per_group(
            named_employers, ["state"], [F.desc("petitions"), "employer"], k
        )
        .join(state_totals, "state")
        .selectExpr(
            "state",
            "rank",
            "employer",
            "petitions",
            "approvals / petitions AS approval_rate",
            "petitions / all_petitions AS state_share",
            "try_divide(all_approvals - approvals, all_petitions - petitions) AS rate_of_others",
        )
    )


def cluster_employer_names(filings: DataFrame) -> DataFrame:
    """Cluster employer names into connected components linked by a shared tax ID and ZIP code.

    The ZIP code is needed because unrelated employers can share the published four-digit tax ID.
    """
    link_key = F.expr("if(tax_id != '', concat(zip, ':', tax_id), NULL) AS link")
    employer_links = checkpoint(
        filings.filter(is_named_employer("employer"))
        .groupBy("employer", link_key)
        .agg(F.expr("sum(total_petitions) AS petitions"))
    )
    nodes = SizedLookup.of(
        employer_links.groupBy("employer")
        .agg(F.expr("sum(petitions) AS petitions"), F.expr("count(*) AS n_links"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    node_ids = nodes.part("employer", "node", "n_links")
    edges = join_lookup(
        employer_links.filter("link IS NOT NULL"),
        node_ids,
        ["employer"],
        group_size="n_links",
    )
    labelled_nodes = checkpoint(
        nodes.table.join(connected_components(edges), "node", "left").selectExpr(
            "employer", "petitions", "coalesce(component, string(node)) AS component"
        )
    )
    clusters = labelled_nodes.groupBy("component").agg(
        F.expr("min(employer) AS group_name"),
        F.expr("count(*) AS n_names"),
        F.expr("sum(petitions) AS group_petitions"),
        F.expr("count(*) AS _n"),
    )
    return join_lookup(labelled_nodes, clusters, ["component"], group_size="_n").select(
        "employer", "group_name", "n_names", "petitions", "group_petitions"
    )
