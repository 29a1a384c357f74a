"""Thresholds, feature sets and model hyperparameters for the analysis, with their defaults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

TARGET = "approval_rate"

# Sentinel values written by cleaning for missing keys, and by the source for withheld names.
MISSING_KEY = "NAN"
MISSING_INDUSTRY = "nan"
WITHHELD_EMPLOYER = "UNKNOWN"
PLACEHOLDER_EMPLOYERS = (WITHHELD_EMPLOYER, MISSING_KEY, "")


@dataclass(frozen=True)
class FeatureConfig:
    """Feature engineering settings for clean filings."""

    # Two-digit NAICS codes classified as STEM sectors.
    stem_prefixes: tuple[str, ...] = ("33", "51", "52", "54", "61")
    # Size buckets and their inclusive upper bounds in petitions; the last bucket is unbounded.
    size_labels: tuple[str, ...] = ("single", "small", "medium", "large", "mega")
    size_edges: tuple[int, ...] = (1, 5, 25, 100)
    near_perfect_rate: float = 0.999


@dataclass(frozen=True)
class MergeConfig:
    """City merge settings: the maximum valid wage and the indicators required to keep a city."""

    wage_cap: float = 500_000.0
    required: tuple[str, ...] = (
        "avg_wage",
        "population",
        "density",
        "avg_rent",
        "employed_pct",
    )


@dataclass(frozen=True)
class FeatureSet:
    """Model features. Categories with fewer than `min_frequency` training rows are pooled."""

    name: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    min_frequency: int

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical)


@dataclass(frozen=True)
class HoldoutConfig:
    """Test set percentage and random seed for the train/test split."""

    test_percent: int = 20
    seed: int = 42


@dataclass(frozen=True)
class RandomForestConfig:
    """Random forest hyperparameters. Trees are trained in parallel in `n_groups` groups."""

    n_trees: int
    max_depth: int = 12
    max_bins: int = 32
    n_groups: int = 8
    seed: int = 42


@dataclass(frozen=True)
class BoostingConfig:
    """Gradient boosting hyperparameters. `step` is the learning rate."""

    n_trees: int
    max_depth: int
    step: float = 0.05
    row_share: float = 0.9
    feature_share: float = 0.9
    min_leaf_rows: int = 1
    max_bins: int = 32
    seed: int = 42


EMPLOYER_FEATURES = FeatureSet(
    name="employer",
    numeric=("share_continuing", "log_petitions", "log_employer_total", "is_stem"),
    categorical=("state", "naics_code", "region", "size_bucket"),
    min_frequency=20,
)
STRUCTURAL_FEATURES = FeatureSet(
    name="structural",
    numeric=("share_stem", "share_continuing", "log_petitions", "log_employers"),
    categorical=("state", "region"),
    min_frequency=10,
)
ECONOMY_COLUMNS = (
    "log_wage",
    "log_population",
    "log_density",
    "log_rent",
    "employed_pct",
    "unemployed_z",
)
ENRICHED_FEATURES = replace(
    STRUCTURAL_FEATURES,
    name="enriched",
    numeric=(*STRUCTURAL_FEATURES.numeric, *ECONOMY_COLUMNS, "log_lca"),
)


@dataclass(frozen=True)
class FilingStudyConfig:
    """Settings for comparing model families at the filing level."""

    features: FeatureSet = EMPLOYER_FEATURES
    holdout: HoldoutConfig = HoldoutConfig()
    forest: RandomForestConfig = RandomForestConfig(n_trees=200)
    boosting: BoostingConfig = BoostingConfig(n_trees=400, max_depth=6)
    n_top_features: int = 30


@dataclass(frozen=True)
class CityStudyConfig:
    """Settings for comparing city-level models with and without wage and economic indicators."""

    structural: FeatureSet = STRUCTURAL_FEATURES
    enriched: FeatureSet = ENRICHED_FEATURES
    holdout: HoldoutConfig = HoldoutConfig()
    forest: RandomForestConfig = RandomForestConfig(n_trees=300)
    boosting: BoostingConfig = BoostingConfig(n_trees=500, max_depth=5)
    n_top_features: int = 20

    @property
    def feature_sets(self) -> tuple[FeatureSet, FeatureSet]:
        return (self.structural, self.enriched)


@dataclass(frozen=True)
class ReportConfig:
    """Thresholds and size limits for the report tables."""

    min_industry_petitions: int = 100
    label_length: int = 45
    n_extreme_states: int = 10
    min_city_petitions: int = 10
    rate_bins: int = 50
    residual_bins: int = 60
    large_residual: float = 0.05
    n_shown_features: int = 15


@dataclass(frozen=True)
class Settings:
    """Settings for a pipeline run, with one section per configurable stage."""

    features: FeatureConfig = FeatureConfig()
    filing_study: FilingStudyConfig = FilingStudyConfig()
    merge: MergeConfig = MergeConfig()
    city_study: CityStudyConfig = CityStudyConfig()
    report: ReportConfig = ReportConfig()


DEFAULTS = Settings()

Section = TypeVar("Section")


def apply_overrides(section: Section, overrides: Mapping[str, Any]) -> Section:
    """Return a copy of `section` with nested overrides, e.g. `{"merge": {"wage_cap": 100000}}`."""
    field_names = {field.name for field in fields(section)}
    values = {}
    for name, value in overrides.items():
        if name not in field_names:
            raise ValueError(f"{type(section).__name__} has no setting {name!r}")
        current = getattr(section, name)
        if is_dataclass(current):
            value = apply_overrides(current, value)
        values[name] = tuple(value) if isinstance(value, list) else value
    return replace(section, **values)
