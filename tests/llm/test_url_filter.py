import math
import random

import pytest

from sojourn.llm import queries
from sojourn.llm.url_filter import fit_url_model, classify_urls, lexical_features
from tests.support import assert_same_rows, make_dataframe, collect_tuples

PAGES_SCHEMA = "page_id long, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"

# (url, host, path, rule); all URLs in this module are synthetic.
CASES = [
    (
        "https://Shop.EXAMPLE.com/en/A?b#c",
        "shop.example.com",
        "/en/A",
        "example.com/en/",
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/"),
    ("http://example.com", "example.com", "", None),
    ("http://example.com?to=http://x.net/es/", "example.com", "", None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None),
    ("ftp://net/fr/\nx#y", "net", "/fr/\nx", "net/fr/"),
    ("http://ÉCOLE.internet/fr/", "École.internet", "/fr/", None),
    (
        "http://x.net/es/" + "long/" * 20_000,
        "x.net",
        "/es/" + "long/" * 20_000,
        "net/es/",
    ),
    ("example.com/en/", "", "", None),
    ("://", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
    (None, "", "", None),
]


def generate_urls(seed, count):
    """Yield labelled URLs of three types: allowed, blocked by TLD, blocked by lexical features."""
    rng = random.Random(seed)
    for _ in range(count):
        subdomain, topic = rng.sample(
            ["news", "garden", "library", "travel", "music"], 2
        )
        page = rng.randrange(10_000)
        yield f"https://{subdomain}.example.org/{topic}/{page}", False
        yield f"https://{subdomain}.example.biz/{topic}/{page}", True
        yield f"https://{rng.getrandbits(64):x}.example.org/{topic}/{page}?a=1&b=2", True


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_urls(0, 200), (None, True), ("https://example.org/", None)]
    return fit_url_model(
        make_dataframe(spark, rows, LABELLED_URLS_SCHEMA),
        max_rows=400,
        trees=3,
        depth=2,
    )


def test_applies_longest_matching_rule_and_preserves_other_columns(spark, model):
    rows = [(1, case[0], "own", "own", "own") for case in CASES]
    pages_df = make_dataframe(
        spark, rows, f"{PAGES_SCHEMA}, host string, features string, domain string"
    )
    classified_rows = classify_urls(pages_df, queries.URL_RULES, model).collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule) for row in classified_rows], CASES
    )
    verdict_by_rule = {rule.name: rule.verdict for rule in queries.URL_RULES}
    for row in classified_rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.risk > 0.5 else "allow"
        )
        assert row.features == row.domain == "own"


def test_model_classifies_unseen_urls(spark, model):
    classified_rows = classify_urls(
        make_dataframe(spark, generate_urls(1, 100), LABELLED_URLS_SCHEMA), [], model
    ).collect()
    assert sum(
        (row.verdict == "block") == row.blocked for row in classified_rows
    ) >= 0.98 * len(classified_rows)


def test_lexical_features_match_expected_values(spark):
    url_parts = [("aabb12c3", "a-b.c.d", "/x//y/", "p=1&&q")]
    urls_df = make_dataframe(
        spark, url_parts, "url string, host string, path string, query string"
    )
    features = urls_df.withColumns(lexical_features()).first()
    assert (features.host_depth, features.path_depth, features.parameters) == (3, 2, 2)
    assert features.digit_ratio == 3 / 8
    assert math.isclose(features.entropy, 2.5)


def test_untrained_model_blocks_only_by_rule_and_empty_input_returns_no_rows(
    spark, model
):
    untrained_model = fit_url_model(make_dataframe(spark, [], LABELLED_URLS_SCHEMA))
    pages_df = make_dataframe(
        spark, [(1, "http://a.net/es/"), (2, "http://a.net/en/")], PAGES_SCHEMA
    )
    classified_df = classify_urls(pages_df, queries.URL_RULES, untrained_model)
    assert_same_rows(
        collect_tuples(classified_df, "page_id", "verdict"),
        [(1, "block"), (2, "allow")],
    )
    assert (
        classify_urls(
            make_dataframe(spark, [], PAGES_SCHEMA), queries.URL_RULES, model
        ).count()
        == 0
    )


def test_model_agrees_with_rules_and_blocks_few_unmatched_urls_on_sample(
    spark, sample_extract
):
    classified_df = queries.url_filter(spark, sample_extract)
    assert classified_df.columns == [
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "risk",
    ]
    rows = classified_df.collect()
    unmatched_verdicts = [row.verdict for row in rows if not row.rule]
    assert 0 < unmatched_verdicts.count("block") < 0.2 * len(unmatched_verdicts)
    matched_rows = [row for row in rows if row.rule]
    assert sum(
        (row.risk > 0.5) == (row.verdict == "block") for row in matched_rows
    ) >= 0.9 * len(matched_rows)
