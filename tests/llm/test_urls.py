"""Tests for URL parsing, rules, features and the tree-based classifier. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ratelens.functions.literals import create_local_df
from ratelens.llm import queries, urls
from tests.llm.corpus import assert_input_columns_preserved, add_conflicting_columns
from tests.support import read_records, records

LONG_PATH = "/" + "ab1/" * 20_000
# Expected (host, path, matching rule) for each URL.
CASES = {
    "http://a.net/x": ("a.net", "/x", "net/"),
    "https://WWW.Example.NET/en/Up?q=/de/#top": (
        "www.example.net",
        "/en/Up",
        "example.net/en/",
    ),
    "http://example.net/EN/": ("example.net", "/EN/", "net/"),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/"),
    "http://example.com/de/1": ("example.com", "/de/1", "example.com/de/"),
    "http://example.com/de": ("example.com", "/de", None),
    "ftp://org/fr/\n": ("org", "/fr/\n", "org/fr/"),
    "http://planet/": ("planet", "/", None),
    "http://a.net?next=http://b.org/fr/": ("a.net", "", None),
    "http://É.net:80/#/x": ("É.net:80", "/", None),
    f"http://a.org{LONG_PATH}": ("a.org", LONG_PATH, None),
    "example.net/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def create_url_df(spark, url_values):
    return add_conflicting_columns(
        create_local_df(spark, enumerate(url_values), "n int, url string")
    )


def create_labelled_url_df(spark, seed: int):
    rng = random.Random(seed)
    words = ["news", "garden", "library", "recipes", "weather", "museum"]
    rows = []
    for _ in range(200):
        site, page = rng.sample(words, 2)
        rows.append((f"https://{site}.example/{page}/{rng.randrange(99)}", urls.ALLOW))
        rows.append((f"https://{site}.invalid/{page}/{rng.randrange(99)}", urls.BLOCK))
        rows.append(
            (f"https://{site}.example/{rng.getrandbits(40)}?a=1&b=2", urls.BLOCK)
        )
    return create_local_df(
        spark, [*rows, (None, urls.BLOCK), ("x", None)], "url string, truth string"
    )


@pytest.fixture(scope="module")
def model(spark) -> urls.UrlModel:
    return urls.fit(
        create_labelled_url_df(spark, 0),
        urls.UrlSettings(max_examples=500),
        label="truth",
    )


def test_classify_uses_longest_matching_rule_and_falls_back_to_model(spark, model):
    rule_verdicts = {rule.host + rule.path: rule.verdict for rule in queries.URL_RULES}
    results = records(
        urls.classify(create_url_df(spark, [*CASES, *CASES]), model, queries.URL_RULES)
    )
    assert len(results) == 2 * len(CASES)
    for row in results:
        assert (row["host"], row["path"], row["rule"]) == CASES[row["url"]]
        model_verdict = urls.BLOCK if row["block_score"] > 0.5 else urls.ALLOW
        assert row["verdict"] == rule_verdicts.get(row["rule"], model_verdict)
    assert_input_columns_preserved(results, replaced=["host"])


def test_model_learns_from_tld_and_digit_features(spark, model):
    results = records(urls.classify(create_labelled_url_df(spark, 1).dropna(), model))
    assert np.mean([row["verdict"] == row["truth"] for row in results]) > 0.98


def test_lexical_features_match_expected_values(spark):
    url = "https://a-1.shop.example/x/y/22.html?p=1&q=2&r#s&t"
    row, null_url_row = records(
        urls.lexical_features(create_url_df(spark, [url, None])), "n"
    )
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert row["entropy"] == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert (row["url_length"], row["digit_ratio"]) == (len(url), 5 / len(url))
    assert (row["host_depth"], row["path_depth"], row["n_parameters"]) == (3, 3, 3)
    assert (row["top_level"], row["domain"]) == ("example", "shop.example")
    assert row["extension"] == "html"
    assert null_url_row["entropy"] == null_url_row["digit_ratio"] == 0


def test_untrained_model_blocks_nothing(spark, model):
    untrained = urls.fit(urls.apply_rules(create_url_df(spark, []), queries.URL_RULES))
    classified_df = urls.classify(create_url_df(spark, CASES), untrained)
    assert {row.verdict for row in classified_df.collect()} == {urls.ALLOW}
    assert urls.classify(create_url_df(spark, []), model).collect() == []


def test_every_sample_page_gets_a_verdict(spark, small_dir):
    results = records(queries.url_verdicts(spark, small_dir))
    assert len(results) == len(read_records(small_dir, "pages"))
    assert {row["verdict"] for row in results} == {"allow", "block"}


def test_seed_labels_match_whole_words_in_host(spark):
    expected = {
        "http://Best-CASINO24.example/": urls.BLOCK,
        "http://alphabets.example/": urls.ALLOW,
        "http://news.example/casino": urls.ALLOW,
    }
    url_df = create_url_df(spark, [*expected, "casino", "", None])
    assert dict(urls.seed_labels(url_df).collect()) == expected
    assert {row.verdict for row in urls.seed_labels(url_df, []).collect()} == {
        urls.ALLOW
    }


def tokenize_host(row: dict) -> set[str]:
    return set(re.findall("[a-z]+", row["host"]))


def test_blocks_spam_and_allows_other_sites_when_no_rule_matches(spark, medium_dir):
    results = records(queries.url_verdicts(spark, medium_dir).filter("rule IS NULL"))
    is_spam = np.array(
        [not tokenize_host(row).isdisjoint(urls.SPAM_WORDS) for row in results]
    )
    is_blocked = np.array([row["verdict"] == urls.BLOCK for row in results])
    assert is_blocked[is_spam].mean() > 0.9 and is_blocked[~is_spam].mean() < 0.02


def test_model_detects_held_out_spam_with_unlisted_keyword(spark, medium_dir):
    pages_df = queries.table(spark, medium_dir, "pages").select("page_id", "url")
    train_filter = "page_id % 3 > 0 AND NOT contains(url, 'casino')"
    seed_words = [word for word in urls.SPAM_WORDS if word != "casino"]
    url_model = urls.fit(urls.seed_labels(pages_df.filter(train_filter), seed_words))
    results = records(
        urls.classify(pages_df.filter(f"NOT ({train_filter})"), url_model)
    )
    unlisted_spam = [row for row in results if "casino" in tokenize_host(row)]
    non_spam = [
        row for row in results if tokenize_host(row).isdisjoint(urls.SPAM_WORDS)
    ]
    assert np.mean([row["verdict"] == urls.BLOCK for row in unlisted_spam]) > 0.9
    assert np.mean([row["verdict"] == urls.BLOCK for row in non_spam]) < 0.02
