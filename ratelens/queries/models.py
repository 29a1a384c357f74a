"""Train/test splits, feature encoding and approval rate models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.concurrency import map_concurrently
from ratelens.models import classifiers, effects, encoding, shrinkage, trees, validation
from ratelens.models.comparison import build_city_designs
from ratelens.models.design import Design, split_cities
from ratelens.models.split import train_test_split
from ratelens.operators.union import union_by_name
from ratelens.plans import extracts, stages
from ratelens.queries import inputs
from ratelens.schemas import CITY_KEYS
from ratelens.settings import DEFAULTS, EMPLOYER_FEATURES, Settings
from ratelens.sources.scratch import checkpoint
from ratelens.sources.store import ArtifactStore

_PREDICTION_COLUMNS = ("filing_id", "is_test", "y_true", "y_pred")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign clean filings to an exact, reproducible 80/20 train/test split."""
    filing_ids = checkpoint(inputs.filings(spark, data_dir).select("filing_id"))
    return train_test_split(filing_ids, ["filing_id"]).rows


def city_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the cities usable by both feature sets to a reproducible 80/20 train/test split."""
    return split_cities(inputs.load_merged_cities(spark, data_dir)).rows.select(
        *CITY_KEYS, "is_test"
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the latest year's category levels as common, rare or unseen in prior years."""
    features = inputs.load_row_features(spark, data_dir)
    (latest_year,) = features.agg(F.max("fiscal_year")).first()
    is_latest_year = F.coalesce(
        F.col("fiscal_year") == F.lit(latest_year), F.lit(False)
    )
    return encoding.describe_levels(features, is_latest_year, EMPLOYER_FEATURES)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's model inputs: four numeric features and its one-hot categories."""
    design = inputs.load_filing_design(spark, data_dir)
    return encoding.describe_rows(design.split.rows, design.encoding).select(
        "filing_id",
        "is_test",
        "approval_rate",
        "numbers",
        "ones",
        "slots",
        "n_features",
    )


def fit_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the OLS baseline on the training set and return predictions for all filings."""
    design = inputs.load_filing_design(spark, data_dir)
    return design.predict(design.fit_least_squares()).select(*_PREDICTION_COLUMNS)


def fit_random_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a 200-tree random forest on the training set and return predictions for all filings."""
    design = inputs.load_filing_design(spark, data_dir, settings)
    model = design.fit(trees.RandomForest(settings.filing_study.forest))
    return design.predict(model).select(*_PREDICTION_COLUMNS)


def fit_boosted_trees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit 400 boosted trees on the training set and return predictions for all filings."""
    design = inputs.load_filing_design(spark, data_dir, settings)
    model = design.fit(trees.boosted_trees(settings.filing_study.boosting))
    return design.predict(model).select(*_PREDICTION_COLUMNS)


def feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 30 most important features of the filing-level random forest."""
    config = settings.filing_study
    design = inputs.load_filing_design(spark, data_dir, settings)
    model = design.fit(trees.RandomForest(config.forest))
    return trees.importances(model, design, config.n_top_features).drop("spec")


def city_ols_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each city's approval rate using OLS, with and without enrichment features."""

    def fit_and_predict(design: Design) -> DataFrame:
        spec = F.lit(design.encoding.features.name).alias("spec")
        predictions = design.predict(design.fit_least_squares())
        return predictions.select(spec, *CITY_KEYS, "is_test", "y_true", "y_pred")

    designs = build_city_designs(inputs.load_merged_cities(spark, data_dir))
    return union_by_name(map_concurrently(spark, fit_and_predict, designs))


def city_feature_importance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write and return the city-level random forest's top 20 features for each feature set."""
    config = settings.city_study

    def compute_importances(design: Design) -> DataFrame:
        model = design.fit(trees.RandomForest(config.forest))
        return trees.importances(model, design, config.n_top_features)

    designs = build_city_designs(
        inputs.load_merged_cities(spark, data_dir, settings), config
    )
    importances = union_by_name(map_concurrently(spark, compute_importances, designs))
    stages.write_city_importances(
        importances, ArtifactStore.scratch(spark, "city-importance")
    )
    return importances


def cross_validated_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold OLS predictions for all filings, with folds grouped by employer."""
    return validation.cross_validate(inputs.features(spark, data_dir))


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear model on each fiscal year, training on the prior years."""
    return validation.backtest(inputs.features(spark, data_dir))


def city_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the enriched city model's drop in explained variance when each feature is removed."""
    return validation.ablate_features(inputs.load_merged_cities(spark, data_dir))


def employer_city_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate employer and city effects on the approval rate."""
    return effects.fit_effects(inputs.filings(spark, data_dir)).table


def shrunk_city_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink city rates toward the overall mean so that small samples do not dominate rankings."""
    return shrinkage.shrink_rates(inputs.load_filing_cities(spark, data_dir))


def denial_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a filing has at least one denial."""
    return classifiers.predict_denial_probability(inputs.features(spark, data_dir))


def petition_approval_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a petition-level approval model and write each feature's odds ratio."""
    store = ArtifactStore.scratch(spark, "petitions")
    return extracts.write_petition_model(inputs.features(spark, data_dir), store)


def city_demand_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify city petition volume as low, medium or high from wage and economic features."""
    return classifiers.classify_city_demand(inputs.load_merged_cities(spark, data_dir))
