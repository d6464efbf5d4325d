import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislewise.execution import BROADCAST_THRESHOLD_KEY, create_local_df
from aislewise.llm import markov, reports
from aislewise.llm.inputs import URL_RULES
from aislewise.llm.markov import fit_markov_model, with_log_likelihood_ratio
from aislewise.llm.urls import UrlRule, filter_urls, fit_platt_scaling

# All URLs in this module are synthetic test data.
EXPECTED_URL_PARTS = {
    "https://WWW.Example.ORG/es/1?x=/y": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    "http://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1"),
    "http://example.org/EN/1": ("example.org", "/EN/1", "org/"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/"),
    "http://org/\n": ("org", "/\n", "org/"),
    "http://example.org": ("example.org", "", None),
    "http://example.org:80/": ("example.org:80", "/", None),
    "x://É.example.com/de/?to=http://example.org/": (
        "É.example.com",
        "/de/",
        "com/de/",
    ),
    "http://example.com/fr/"
    + "a" * 100_000: ("example.com", "/fr/" + "a" * 100_000, "com/fr/"),
    "example.org/es/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def make_pages_df(spark, urls):
    pages = create_local_df(spark, zip(urls), "url string")
    return pages.withColumns(
        dict.fromkeys(["host", "rule", "verdict", "ratio", "text"], F.lit("mine"))
    )


def witten_bell_score(training, text, order):
    def extract_ngrams(string):
        padded = (None,) * order + (*string.encode(), None)
        return [
            (padded[start : start + order], padded[start + order])
            for start in range(len(padded) - order)
        ]

    def estimate_probability(context, symbol):
        estimate = 1 / 257
        for skip in range(order, -1, -1):
            counts = Counter(
                next_symbol
                for sample in training
                for history, next_symbol in extract_ngrams(sample)
                if history[skip:] == context[skip:]
            )
            estimate = (
                (counts[symbol] + len(counts) * estimate)
                / (counts.total() + len(counts))
                if counts
                else estimate
            )
        return estimate

    return np.mean(
        [math.log(estimate_probability(*ngram)) for ngram in extract_ngrams(text)]
    )


def test_log_likelihoods_match_witten_bell_reference(spark):
    training = ["abcab", "abd", "", "é/ab", "abd"]
    texts = ["abcd", "", "zé", "abcab"]
    model = fit_markov_model(make_pages_df(spark, training), "url", order=3).collected()
    assert model.mean_log_likelihood(pa.array(texts)) == pytest.approx(
        [witten_bell_score(training, text, 3) for text in texts]
    )


def test_ngram_and_escape_weights_match_expected_values(spark):
    model = fit_markov_model(
        make_pages_df(spark, ["aaaaaaaab"]), "url", order=1
    ).collected()
    no_context = [8 / 13, 1 / 13, 1 / 13, 3 / 13]
    after_a = [0.7, 0.1, 0.2]
    after_b = [0.5, 0.5]
    at_start = [0.5, 0.5]
    assert model.weights == pytest.approx([*no_context, *after_a, *after_b, *at_start])


def test_word_seen_once_in_a_million_symbols_determines_verdict(spark):
    common_urls = [
        f"http://{site}.test/{'a' * 5_000}/{index}"
        for site in ("good", "bad")
        for index in range(200)
    ]
    rare_words = {"good": "vwxyz", "bad": "jklmn"}
    rare_urls = [f"http://{site}.test/{word}" for site, word in rare_words.items()]
    unseen = {"vwxyz": "allow", "jklmn": "block"}
    rules = [UrlRule("allow", "good.test", "/"), UrlRule("block", "bad.test", "/")]
    rows = (
        filter_urls(make_pages_df(spark, [*common_urls, *rare_urls, *unseen]), rules)
        .filter("rule IS NULL")
        .collect()
    )
    assert {row.url: row.verdict for row in rows} == unseen


@pytest.mark.parametrize("others", [["abd", "zz"], []])
def test_log_likelihood_ratios_match_reference_with_broadcast_or_shuffle_join(
    spark, either_join, monkeypatch, others
):
    monkeypatch.setattr(markov, "BLOCK_BYTES", 30)
    if either_join == "shuffle":
        monkeypatch.delattr(markov.MarkovModel, "collected")
    training = ["abcab", "abd", "", "é/ab", "abd"]
    texts = ["abcd", "", "zé", "abcab", "abcd", None]
    models = [
        fit_markov_model(make_pages_df(spark, urls), "url", order=3)
        for urls in (training, others)
    ]
    rows = with_log_likelihood_ratio(
        make_pages_df(spark, texts), "url", *models, "ratio"
    ).collect()
    assert Counter(row.url for row in rows) == Counter(texts)
    expected = [
        witten_bell_score(training, row.url or "", 3)
        - witten_bell_score(others, row.url or "", 3)
        for row in rows
    ]
    assert [row.ratio for row in rows] == pytest.approx(expected)


@pytest.mark.parametrize(
    "urls", [[], [*EXPECTED_URL_PARTS, *EXPECTED_URL_PARTS]], ids=["none", "odd"]
)
def test_verdicts_do_not_depend_on_broadcast_threshold(spark, urls):
    expected = filter_urls(make_pages_df(spark, urls), URL_RULES).collect()
    spark.conf.set(BROADCAST_THRESHOLD_KEY, -1)
    try:
        assert Counter(
            filter_urls(make_pages_df(spark, urls), URL_RULES).collect()
        ) == Counter(expected)
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)


def test_platt_scaling_recovers_sigmoid_and_stays_finite_on_separable_data():
    scores = np.linspace(-2, 2, 41)
    positives = 1e6 / (1 + np.exp(-(3 * scores - 1)))
    assert fit_platt_scaling(scores, positives, 1e6 - positives) == pytest.approx(
        (3, -1), abs=1e-3
    )
    separable = fit_platt_scaling(
        np.array([-1.0, 1.0]), np.array([0, 8]), np.array([8, 0])
    )
    assert separable == pytest.approx((math.log(9), 0), abs=1e-6)


def test_unmatched_urls_get_the_verdict_of_similar_urls(spark):
    rng = random.Random(3)
    topics = {
        "allow": ["news", "garden", "science", "recipe"],
        "block": ["casino", "bonus", "jackpot", "slots"],
    }

    def generate_urls(verdict, site, count):
        return [
            f"http://{site}.test/{'-'.join(rng.choices(topics[verdict], k=4))}/{n}"
            for n in range(count)
        ]

    unseen = {
        url: verdict
        for verdict in topics
        for url in generate_urls(verdict, "other", 50)
    }
    pages = make_pages_df(
        spark,
        [
            *generate_urls("allow", "good", 300),
            *generate_urls("block", "bad", 100),
            *unseen,
        ],
    )
    rules = [UrlRule("allow", "good.test", "/"), UrlRule("block", "bad.test", "/")]
    assert {
        row.url: row.verdict
        for row in filter_urls(pages, rules).collect()
        if row.rule is None
    } == unseen


def test_edge_case_urls_are_parsed_and_longest_matching_rule_applies(spark):
    rows = filter_urls(
        make_pages_df(spark, [*EXPECTED_URL_PARTS, *EXPECTED_URL_PARTS]), URL_RULES
    ).collect()
    assert Counter(
        (row.url, (row.host, row.path, row.rule)) for row in rows
    ) == Counter([*EXPECTED_URL_PARTS.items()] * 2)
    verdicts = {rule.host + rule.path: {rule.verdict} for rule in URL_RULES} | {
        None: {"allow", "block"}
    }
    assert all(
        row.verdict in verdicts[row.rule] and 0 <= row.block_probability <= 1
        for row in rows
    )


@pytest.mark.parametrize(
    "urls", [[], [None, "http://example.org/", "http://example.net/"]]
)
def test_all_urls_are_allowed_without_blocked_examples(spark, urls):
    assert [
        row.verdict
        for row in filter_urls(make_pages_df(spark, urls), URL_RULES).collect()
    ] == ["allow"] * len(urls)


def test_model_mostly_agrees_with_rules_on_sample_pages(spark, medium_dir):
    matched_rows = [
        row for row in reports.url_verdicts(spark, medium_dir).collect() if row.rule
    ]
    assert (
        np.mean(
            [
                (row.block_probability > 0.5) == (row.verdict == "block")
                for row in matched_rows
            ]
        )
        > 0.8
    )
