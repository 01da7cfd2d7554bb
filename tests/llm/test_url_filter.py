"""Test URL rules and compare the language model with a reference model. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import get_executed_plan, read_rows
from tests.records import create_df
from tidelog.llm.calibration import Calibration, fit_calibration
from tidelog.llm.queries import URL_RULES, url_filter_decisions
from tidelog.llm.url_filter import Rule, fit_url_model, classify_urls, score_urls

WORDS = {
    False: ["news", "library", "science", "garden", "recipes", "history", "travel"],
    True: ["casino", "pills", "bets", "xxx", "win4u", "free-cash", "b0nus"],
}


def random_url(rng: random.Random, is_spam: bool, tld: str) -> str:
    first, second, third = rng.choices(WORDS[is_spam], k=3)
    return f"https://{first}{second}.{tld}/{third}/{rng.randrange(1000)}"


def log_likelihood(corpus: list[str], frequent_contexts: set[str], url: str) -> float:
    counts = defaultdict(Counter)
    for context, symbol in (
        pair for train_url in corpus for pair in context_symbol_pairs(train_url)
    ):
        for depth in range(5):
            counts[context[4 - depth :]][symbol] += 1
    total = 0.0
    for context, symbol in context_symbol_pairs(url):
        prob = 1 / 71
        for suffix in (context[4 - depth :] for depth in range(5)):
            if suffix in frequent_contexts and (symbol_counts := counts[suffix]):
                prob = (symbol_counts[symbol] + len(symbol_counts) * prob) / (
                    symbol_counts.total() + len(symbol_counts)
                )
        total += math.log(prob)
    return total


def context_symbol_pairs(url: str) -> list[tuple[str, str]]:
    padded = "\x02" * 4 + re.sub("[^ -~]", "\x7f", url).lower() + "\x03"
    return [(padded[i - 4 : i], padded[i]) for i in range(4, len(padded))]


def test_longest_matching_rule_applies_to_edge_case_and_duplicate_rows(spark):
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/x?a#b",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("x://com/de/\n://a.org/", "com", "/de/\n://a.org/", "com/de/", "block"),
        ("http://É.com/FR/", "É.com", "/FR/", None, None),
        ("http://a.org?x=/", "a.org", "", None, None),
        ("http://a.org:80/", "a.org:80", "/", None, None),
        ("a.org/" + "é" * 50_000, "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ] * 2
    pages_df = create_df(spark, [case[:1] for case in cases], "url string")
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS page", "3 AS gram"), URL_RULES
    )

    assert {
        verdict for (verdict,) in collect_rows(classified_df.select("verdict"))
    } == {"allow", "block"}
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", rule_verdict), cases
    )


def test_model_generalizes_to_urls_with_no_matching_rule(spark):
    rng = random.Random(0)
    rows = [
        (random_url(rng, is_spam, tld), is_spam)
        for is_spam in (False, True)
        for tld in ["invalid" if is_spam else "test"] * 300 + ["example"] * 100
    ]
    rules = [Rule("allow", "test"), Rule("block", "invalid")]
    classified_pdf = classify_urls(
        create_df(spark, rows, "url string, is_spam boolean"), rules
    ).toPandas()
    unmatched_pdf = classified_pdf[classified_pdf.rule.isna()]
    assert len(unmatched_pdf) == 200
    assert ((unmatched_pdf.verdict == "block") == unmatched_pdf.is_spam).mean() > 0.97


def test_scores_match_reference_witten_bell_model(spark):
    rng = random.Random(1)
    rows = [(random_url(rng, i % 3 == 0, "test"), i % 3 == 0) for i in range(60)]
    examples_df = create_df(spark, rows, "url string, rejected boolean")
    train_rows = collect_rows(examples_df.where(F.xxhash64("url") % 5 != 0))
    context_counts = Counter(
        c[depth:]
        for url, _ in train_rows
        for c, _ in context_symbol_pairs(url)
        for depth in range(5)
    )
    frequent_contexts = {
        context for context, count in context_counts.items() if count >= 2
    }

    urls_df = create_df(
        spark, [(rows[0][0],), ("HTTPS://Casino.例/news",), ("",)], "url string"
    )
    for url, score, _ in score_urls(urls_df, fit_url_model(examples_df)).collect():
        accepted_log_prob, rejected_log_prob = (
            log_likelihood(
                [train_url for train_url, label in train_rows if label == target],
                frequent_contexts,
                url,
            )
            for target in (False, True)
        )
        assert score == pytest.approx(
            (rejected_log_prob - accepted_log_prob) / (len(url) + 1), abs=1e-5
        )


def test_model_trained_on_single_class_blocks_nothing(spark):
    pages_df = create_df(
        spark, [("http://a.com/de/1",), ("http://a.net/de/1",)], "url string"
    )
    verdicts_df = classify_urls(pages_df, URL_RULES).select("host", "verdict")
    assert_same_rows(verdicts_df, [("a.com", "block"), ("a.net", "allow")])
    assert classify_urls(pages_df.limit(0), URL_RULES).collect() == []


def test_calibration_recovers_true_parameters_and_handles_separable_data():
    true_calibration = Calibration(3.0, -1.0)
    probabilities = {
        score / 10: true_calibration.probability_at(score / 10)
        for score in range(-20, 20)
    }
    fitted = fit_calibration(
        [(score, 1e6 * p, 1e6 * (1 - p)) for score, p in probabilities.items()]
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((3.0, -1.0), abs=1e-3)
    assert fit_calibration([(1.0, 0, 50), (3.0, 50, 0)]).probability_at(
        2.0
    ) == pytest.approx(0.5)
    assert fit_calibration([]) == Calibration()


def test_all_sample_pages_are_classified_without_python_udfs(spark, sample_dir):
    verdicts_df = url_filter_decisions(spark, sample_dir)
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(verdicts_df))
    assert_same_rows(
        verdicts_df.select("page_id"), read_rows(sample_dir, "pages", "page_id")
    )
