"""Queries that expose individual pipeline steps, to inspect each transformation in isolation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.numbers import null_above
from ratelens.functions.text import short_label
from ratelens.models.comparison import compare_on_filings
from ratelens.models.design import model_columns
from ratelens.models.encoding import PooledEncoder, describe_rows
from ratelens.operators import cities, cleaning, features, rates, scoring
from ratelens.operators.ranking import add_row_number
from ratelens.operators.union import union_by_name
from ratelens.plans import reports, stages
from ratelens.queries import archive, inputs
from ratelens.schemas import CITY_KEYS, COUNT_COLUMNS, SEGMENT_COLUMNS
from ratelens.settings import DEFAULTS, EMPLOYER_FEATURES, Settings, apply_overrides
from ratelens.sources import metric_docs
from ratelens.sources.store import ArtifactStore
from ratelens.sources.tables import load


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw filings and validate them against the declared schema."""
    return load(spark, data_dir, "filings_raw")


def cast_fiscal_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw filing's fiscal year to a number."""
    raw_df = scan_parquet(spark, data_dir)
    return cleaning.cast_fiscal_year(raw_df.select("filing_id", "fiscal_year"))


def normalize_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase each raw filing's employer, state and city."""
    raw_df = scan_parquet(spark, data_dir)
    return cleaning.normalize_keys(raw_df.select("filing_id", "employer", *CITY_KEYS))


def split_code_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each raw filing's NAICS industry into code and label."""
    return cleaning.split_industry(
        scan_parquet(spark, data_dir).select("filing_id", "naics")
    )


def normalize_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw filing's ZIP code and derive its area."""
    return cleaning.normalize_zip(
        scan_parquet(spark, data_dir).select("filing_id", "zip")
    )


def coerce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the six raw count columns to numbers, defaulting non-numeric values to 0."""
    return cleaning.coerce_counts(
        scan_parquet(spark, data_dir).select("filing_id", *COUNT_COLUMNS)
    )


def recompute_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each raw filing's petition count and approval rate from its totals."""
    rates_df = cleaning.recompute_rate(coerce_counts(spark, data_dir))
    return rates_df.select("filing_id", "total_petitions", "approval_rate")


def filter_has_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to raw filings with at least one approved or denied petition."""
    return recompute_rate(spark, data_dir).filter(cleaning.has_outcome())


def filter_state_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to raw filings whose state is a two-character code."""
    states_df = normalize_keys(spark, data_dir).select("filing_id", "state")
    return states_df.filter(cleaning.has_state_code())


def flag_known_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the raw filings whose employer name was published."""
    employers_df = normalize_keys(spark, data_dir).select("filing_id", "employer")
    return cleaning.flag_known_employer(employers_df)


def stem_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the clean filings from STEM sectors."""
    return inputs.load_row_features(spark, data_dir).select(
        "filing_id", "naics_code", "is_stem"
    )


def region_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the census region for each clean filing."""
    return inputs.load_row_features(spark, data_dir).select(
        "filing_id", "state", "region"
    )


def application_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each clean filing's shares of initial and continuing petitions."""
    features_df = inputs.load_row_features(spark, data_dir)
    return features_df.select("filing_id", "share_initial", "share_continuing")


def size_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each clean filing to one of five size buckets by petition count."""
    features_df = inputs.load_row_features(spark, data_dir)
    return features_df.select("filing_id", "total_petitions", "size_bucket")


def outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the clean filings with a near-perfect approval rate, and those with any denial."""
    return inputs.load_row_features(spark, data_dir).select(
        "filing_id", "near_perfect", "any_denial"
    )


def employer_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the employer's petition total across all years and cities to each clean filing."""
    totals_df = features.add_employer_total(inputs.filings(spark, data_dir))
    return totals_df.select("filing_id", "employer", "employer_total")


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform each clean filing's petition count and employer total for the models."""
    features_df = features.add_features(inputs.filings(spark, data_dir))
    return features_df.select("filing_id", "log_petitions", "log_employer_total")


def near_perfect_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of filings with an approval rate of at least 99.9%."""
    features_df = inputs.load_row_features(spark, data_dir)
    return features_df.agg(F.expr("avg(near_perfect) AS near_perfect_share"))


def null_above_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set wages above the cap to null without dropping their rows."""
    wage = null_above("avg_annual_wage", DEFAULTS.merge.wage_cap).alias(
        "avg_annual_wage"
    )
    return load(spark, data_dir, "enrichment_raw").select("source_order", wage)


def first_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first non-null value of each economic indicator per city."""
    return inputs.load_enrichment_cities(spark, data_dir).select(
        *CITY_KEYS, *cities.INDICATORS.values()
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to enrichment cities that have every required indicator."""
    complete_df = inputs.load_enrichment_cities(spark, data_dir).filter(
        cities.is_complete()
    )
    return complete_df.select(*CITY_KEYS, *DEFAULTS.merge.required)


def city_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two city rollups, including cities with missing indicators."""
    merge_config = apply_overrides(DEFAULTS.merge, {"required": ()})
    return cities.merge(*inputs.load_city_rollups(spark, data_dir), merge_config)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the raw, clean, feature and merged tables in one pass."""
    raw_df = scan_parquet(spark, data_dir)
    city_counts_df = (
        cleaning.standardize_filings(raw_df)
        .groupBy(*CITY_KEYS)
        .agg(
            F.count("*").alias("n_raw"),
            F.count_if(cleaning.is_usable()).alias("n_clean"),
        )
    )
    complete_df = complete_cases(spark, data_dir).selectExpr(
        *CITY_KEYS, "true AS is_complete"
    )
    n_clean_columns = len(cleaning.clean(raw_df).columns)
    stage_shapes = {
        "raw": ("sum(n_raw)", len(raw_df.columns)),
        stages.CLEAN: ("sum(n_clean)", n_clean_columns),
        stages.FEATURES: (
            "sum(n_clean)",
            n_clean_columns + len(features.FEATURE_COLUMNS),
        ),
        stages.CITY_MERGED: (
            "count_if(n_clean > 0 AND is_complete)",
            len(inputs.load_merged_cities(spark, data_dir).columns),
        ),
    }
    structs_sql = ", ".join(
        f"struct('{stage}' AS stage, coalesce({row_count_sql}, 0) AS n_rows, {n_columns} AS n_columns)"
        for stage, (row_count_sql, n_columns) in stage_shapes.items()
    )
    return city_counts_df.join(complete_df, list(CITY_KEYS), "left").selectExpr(
        f"inline(array({structs_sql}))"
    )


def sort_by_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cities by pooled approval rate in ascending order."""
    city_rates_df = rates.compute_pooled_rates(
        inputs.filings(spark, data_dir), *CITY_KEYS
    )
    return add_row_number(city_rates_df, ["approval_rate", *CITY_KEYS])


def mean_group_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unweighted mean of the per-state approval rates."""
    return rates.compute_mean_group_rate(
        rates.compute_pooled_rates(inputs.filings(spark, data_dir), "state")
    )


def truncate_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the reported industries' labels to fit a chart axis."""
    truncated_label = short_label("naics_label", DEFAULTS.report.label_length).alias(
        "short_label"
    )
    return rates.get_reportable_industries(inputs.filings(spark, data_dir)).select(
        "naics_label", truncated_label
    )


def select_model_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the feature and target columns of the filing-level models."""
    return model_columns(
        inputs.features(spark, data_dir), "filing_id", *EMPLOYER_FEATURES.columns
    )


def one_hot_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each filing's active one-hot features, using an encoder fitted on all filings."""
    features_df = inputs.load_row_features(spark, data_dir)
    encoding = PooledEncoder(apply_overrides(EMPLOYER_FEATURES, {"numeric": ()})).fit(
        features_df
    )
    return describe_rows(features_df, encoding).select("filing_id", "ones")


def residuals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit all three models and return the best model's residuals on the test set."""
    filings_df = inputs.features(spark, data_dir, settings)
    residuals_df = compare_on_filings(
        filings_df, settings.filing_study
    ).best_residuals()
    return residuals_df.select(
        "filing_id", "model", "y_true", "y_pred", *SEGMENT_COLUMNS, "residual"
    )


def union_spec_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the archived scores and top feature importances of both city feature sets."""
    scores_df = archive.read_metric_docs(spark, data_dir).selectExpr(
        "'score' AS kind",
        "spec",
        "doc_id",
        "position",
        "model",
        "r2",
        "mae",
        "n_train",
        "n_test",
    )
    importances_df = archive.top_features(spark, data_dir).selectExpr(
        "'importance' AS kind",
        "spec",
        "study_id",
        "rank AS position",
        "feature",
        "importance",
    )
    specs = [feature_set.name for feature_set in DEFAULTS.city_study.feature_sets]
    return union_by_name([scores_df, importances_df]).filter(F.col("spec").isin(specs))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model with the highest test R-squared for each archived run."""
    scores_df = archive.regression_metrics(spark, data_dir)
    return scores_df.filter("is_best").select("run_id", "model", "r2")


def scan_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the filing-level scores from the archived JSON documents."""
    scores_df = archive.read_metric_docs(spark, data_dir).filter("spec IS NULL")
    return scores_df.select("doc_id", "position", "model", *metric_docs.SCORE_FIELDS)


def sink_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archived city studies with their R-squared gains as JSON and read them back."""
    scores_df = archive.read_metric_docs(spark, data_dir)
    gains_df = scoring.compute_r2_gain(scores_df, ["doc_id"])
    docs_df = metric_docs.build_feature_set_documents(scores_df, gains_df, ["doc_id"])
    store = ArtifactStore.scratch(spark, "city-docs")
    store.write_json(stages.CITY_METRICS, docs_df)
    return store.read_json(stages.CITY_METRICS, docs_df.schema)


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the city rollup as Parquet partitioned by region and read it back."""
    rollup_df = inputs.load_filing_cities(spark, data_dir)
    store = ArtifactStore.scratch(spark, "city-filings")
    store.write_table("city_filings", rollup_df, partition_by=["region"])
    return store.read_table("city_filings").select(*rollup_df.columns)


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the industry report as sorted CSV and read it back."""
    industries_df = rates.get_reportable_industries(inputs.filings(spark, data_dir))
    store = ArtifactStore.scratch(spark, "industry-report")
    store.write_csv(
        reports.INDUSTRY_REPORT, industries_df.orderBy("approval_rate", "naics_label")
    )
    return reports.read_report(store, reports.INDUSTRY_REPORT)
