"""URL-based page filtering with allow/block rules and a gradient-boosted tree fallback."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratelens.functions.evaluation import pushdown_barrier
from ratelens.llm.columns import column, sanitize_text, unwrap_rows, wrap_rows
from ratelens.sources.scratch import checkpoint, checkpoint_and_observe

ALLOW, BLOCK = "allow", "block"
OUTPUT_COLUMNS = ("host", "path", "rule", "block_score", "verdict")
# Keywords common in the hostnames of gambling, drug, adult and counterfeit sites.
SPAM_WORDS = (
    "bet bets betting casino casinos jackpot lottery poker roulette slots "
    "cialis pills steroids viagra escort escorts porn porno xxx keygen replica warez"
).split()

_LEXICAL_FEATURES = {
    "url_length": "length(url)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(url, '[0-9]') / greatest(length(url), 1)",
    "host_digit_ratio": "regexp_count(host, '[0-9]') / greatest(length(host), 1)",
    "entropy": """aggregate(
        transform(
            array_remove(array_distinct(split(url, '')), ''),
            symbol -> 1 - length(replace(url, symbol)) / length(url)),
        0D,
        (bits, share) -> bits - coalesce(share * log2(share), 0))""",
    "n_parameters": "regexp_count(regexp_extract(url, '^[^?#]*[?]([^#]*)'), '[^&]+')",
    "has_fragment": "int(contains(url, '#'))",
}
# The host's last label, its last two labels, and the path's file extension. Label lengths follow
# the DNS limits.
_SUFFIXES = {
    "top_level": r"regexp_extract(host, r'\.([^.]{1,63})\z')",
    "domain": r"regexp_extract(host, r'(?:^|\.)([^.]{1,63}\.[^.]{1,63})\z')",
    "extension": r"regexp_extract(path, r'\.(\w{1,8})\z')",
}
_SAMPLE_HASH_RANGE = 2**48


class Rule(NamedTuple):
    """Matches URLs on the lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlSettings:
    """Training settings for the URL classifier.

    `max_examples` caps the training sample, and therefore the size of the suffix tables. Suffixes
    with fewer than `min_suffix_examples` examples get no statistics, to avoid target leakage.
    """

    max_examples: int = 100_000
    min_suffix_examples: int = 10
    n_trees: int = 20
    max_depth: int = 3
    step: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class UrlModel:
    """A fitted URL classifier.

    If either class is missing from the sample, `trees` is None and every score is `block_share`.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_share: float


def seed_labels(
    pages: DataFrame, words: Sequence[str] = SPAM_WORDS, url: str = "url"
) -> DataFrame:
    """Generate weak labels (`url`, `verdict`) for `fit` when no labelled data is available.

    The verdict is `block` if an alphabetic token in the host is one of the lowercase `words`, else
    `allow`. The keywords are not model features, so the trees learn the structure of these URLs
    and generalise beyond the list. Null URLs and URLs without a host are dropped.
    """
    parsed = _with_url_parts(pages.select(sanitize_text(url).alias("url"))).filter(
        "host != ''"
    )
    keywords = F.lit(list(words)).cast("array<string>")
    is_spam = F.arrays_overlap(F.split("host", r"\P{L}+"), keywords)
    return parsed.select(
        "url", F.when(is_spam, BLOCK).otherwise(ALLOW).alias("verdict")
    )


def fit(
    labelled: DataFrame,
    settings: UrlSettings = UrlSettings(),
    url: str = "url",
    label: str = "verdict",
) -> UrlModel:
    """Train on a bounded sample of the distinct URLs whose `label` is `allow` or `block`.

    Rows are sampled and ordered by URL hash, so the model does not depend on the input
    partitioning. A model trained on no examples blocks nothing.
    """
    valid_rows = labelled.filter(
        column(label).isin(ALLOW, BLOCK) & column(url).isNotNull()
    )
    deduplicated, metrics = checkpoint_and_observe(
        valid_rows.select(
            column(url).alias("url"),
            (column(label) == BLOCK).cast("double").alias("label"),
        ).distinct(),
        n_rows=F.count("*"),
    )
    url_hash = F.pmod(F.xxhash64("url"), F.lit(_SAMPLE_HASH_RANGE))
    fraction = min(1.0, 1.1 * settings.max_examples / max(metrics["n_rows"], 1))
    candidates = deduplicated.filter(url_hash < fraction * _SAMPLE_HASH_RANGE).orderBy(
        url_hash, "url", "label"
    )
    sample, metrics = checkpoint_and_observe(
        _with_url_parts(candidates.limit(settings.max_examples)),
        block_share=F.coalesce(F.avg("label"), F.lit(0.0)),
    )
    suffix_stats = checkpoint(
        sample.unpivot("label", list(_SUFFIXES), "kind", "suffix")
        .groupBy("kind", "suffix")
        .agg(F.count("*").alias("n_examples"), F.avg("label").alias("block_rate"))
        .filter(F.col("n_examples") >= settings.min_suffix_examples)
    )
    baseline = UrlModel(None, suffix_stats, metrics["block_share"])
    if baseline.block_share in (0, 1):
        return baseline

    vectors = checkpoint(_with_features(sample, baseline).select("features", "label"))
    classifier = GBTClassifier(
        maxIter=settings.n_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.step,
        minInstancesPerNode=5,
        seed=settings.seed,
    )
    return UrlModel(classifier.fit(vectors), suffix_stats, baseline.block_share)


def apply_rules(pages: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add or replace `host`, `path`, and the longest matching `rule` with its `verdict`.

    The host follows the first `://` and ends at `/`, `?` or `#`; ASCII letters are lowercased. The
    path then runs to `?` or `#`. Both are empty if the URL is null or lacks `://`. Ties in rule
    length go to the first rule listed. `rule` and `verdict` are null if no rule matches.
    """
    with_rules = _with_matching_rule(
        _with_url_parts(wrap_rows(pages, url=sanitize_text(url))), rules
    )
    return unwrap_rows(
        with_rules, pages, [name for name in OUTPUT_COLUMNS if name != "block_score"]
    )


def classify(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    url: str = "url",
) -> DataFrame:
    """Like `apply_rules`, but also add `block_score` and fall back to it when no rule matches.

    Only scores strictly above `threshold` block. Null URLs are scored as empty strings, and long
    URLs are not truncated. All rows are kept, including duplicates; empty input gives empty output.
    """
    with_rules = _with_matching_rule(
        _with_url_parts(wrap_rows(pages, url=sanitize_text(url))), rules
    )
    if model.trees is None:
        scored = with_rules.withColumn("block_score", F.lit(model.block_share))
    else:
        scored = model.trees.transform(_with_features(with_rules, model))
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return unwrap_rows(
        scored.withColumn("verdict", F.coalesce("verdict", model_verdict)),
        pages,
        OUTPUT_COLUMNS,
    )


def lexical_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add or replace the lexical feature and suffix columns used by the model, for inspection."""
    features = {
        name: F.expr(expr).cast("double") for name, expr in _LEXICAL_FEATURES.items()
    }
    with_features = _with_url_parts(
        wrap_rows(pages, url=sanitize_text(url))
    ).withColumns(features)
    return unwrap_rows(with_features, pages, [*_LEXICAL_FEATURES, *_SUFFIXES])


def _with_url_parts(df: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    parsed = df.select(
        "*", pushdown_barrier(host=F.translate(host, upper, upper.lower()), path=path)
    )
    return parsed.withColumns({kind: F.expr(expr) for kind, expr in _SUFFIXES.items()})


def _with_matching_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{host}")
            & F.col("path").startswith(path),
            F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, host, path in sorted(
            rules, key=lambda rule: -len(rule.host + rule.path)
        )
    ]
    longest_match = F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    return df.withColumns(
        {"rule": longest_match["rule"], "verdict": longest_match["verdict"]}
    )


def _with_features(df: DataFrame, model: UrlModel) -> DataFrame:
    features: list[Column] = [F.expr(expr) for expr in _LEXICAL_FEATURES.values()]
    for kind in _SUFFIXES:
        suffix_stats = model.suffixes.filter(F.col("kind") == kind).selectExpr(
            f"suffix AS {kind}",
            f"n_examples AS {kind}_examples",
            f"block_rate AS {kind}_rate",
        )
        df = df.join(F.broadcast(suffix_stats), kind, "left")
        features.append(F.coalesce(f"{kind}_examples", F.lit(0)))
        features.append(F.coalesce(f"{kind}_rate", F.lit(model.block_share)))
    return df.withColumn(
        "features", array_to_vector(F.array(*features).cast("array<double>"))
    )
