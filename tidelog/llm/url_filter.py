"""Classify URLs with allow/block rules, falling back to a model for unmatched URLs.

Two variable-order, character-level Markov models are trained, one on accepted and one on rejected
URLs. Contexts below a minimum count are pruned, and each prediction is interpolated with those of
the shorter contexts (Witten and Bell, 1991). A URL's score is its per-character log-likelihood
ratio, which is calibrated into a probability on held-out URLs.

Counting and scoring are DataFrame operations. Only a bounded histogram of scores is collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.calibration import Calibration, fit_calibration
from tidelog.llm.columns import ascii_lower, named, null_to_empty
from tidelog.operators.broadcast import broadcast_if_small
from tidelog.scratch import materialize

_START, _END, _OTHER = "\x02", "\x03", "\x7f"
# Printable ASCII minus uppercase letters, plus the end marker and one out-of-vocabulary symbol.
_ALPHABET_SIZE = 95 - 26 + 2
_CLASSES = ("accepted", "rejected")
# Sum log-likelihoods as fixed-point integers so the result does not depend on summation order.
_UNITS_PER_NAT = 1_000_000
_BINS_PER_NAT = 200
_MAX_BINNED_SCORE = 20


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """N-gram counts, one row per context of up to `order` characters, and the score calibration."""

    contexts: DataFrame
    order: int
    calibration: Calibration = Calibration()


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    *,
    url: str = "url",
    block_above: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `score` and `p_rejected` to every row.

    The longest matching rule sets the verdict, with ties going to the first. URLs that match a
    rule train the model, which blocks unmatched URLs whose `p_rejected` exceeds `block_above`. The
    model blocks nothing unless the rules produce both allowed and blocked examples.

    A null URL is treated as empty. Without `://`, host and path are empty and no rule matches.
    Duplicate rows are preserved, and existing columns with an output column's name are replaced.
    """
    output_columns = ["host", "path", "rule", "verdict", "score", "p_rejected"]
    passthrough = F.struct(*map(named, pages_df.drop(*output_columns).columns))
    verdicts_df = _with_matching_rule(
        pages_df.select(passthrough.alias("page"), null_to_empty(url).alias("url")),
        rules,
    )
    is_rejected = (F.col("verdict") == "block").alias("rejected")
    urls_df = materialize(verdicts_df.select("url", is_rejected).distinct())
    model = fit_url_model(urls_df)
    has_both_classes = urls_df.select(F.count_distinct("rejected")).first()[0] == 2
    should_block = (F.col("p_rejected") > block_above) & F.lit(has_both_classes)
    predicted_verdict = F.when(should_block, "block").otherwise("allow")
    return (
        verdicts_df.join(materialize(score_urls(urls_df, model)), "url")
        .withColumn("verdict", F.coalesce("verdict", predicted_verdict))
        .select("page.*", *output_columns)
    )


def fit_url_model(
    examples_df: DataFrame,
    *,
    order: int = 4,
    min_context_count: int = 2,
    folds: int = 5,
) -> UrlModel:
    """Fit a model on the `url` and `rejected` columns, ignoring rows where `rejected` is null.

    One in `folds` URLs, selected by hash, is held out from training to calibrate the scores.
    """
    examples_df = examples_df.filter(F.col("rejected").isNotNull()).withColumn(
        "url", null_to_empty("url")
    )
    held_out = F.xxhash64("url") % folds == 0
    model = UrlModel(
        _count_contexts(examples_df.filter(~held_out), order, min_context_count), order
    )

    limit = F.lit(_MAX_BINNED_SCORE)
    score_bin = (
        F.round(F.greatest(F.least("score", limit), -limit) * _BINS_PER_NAT)
        / _BINS_PER_NAT
    )
    histogram = (
        _compute_scores(examples_df.filter(held_out).select("url", "rejected"), model)
        .groupBy(score_bin)
        .agg(F.count_if("rejected"), F.count_if(~F.col("rejected")))
        .collect()
    )
    return UrlModel(model.contexts, order, fit_calibration(histogram))


def score_urls(urls_df: DataFrame, model: UrlModel) -> DataFrame:
    """Return one row per distinct `url`, with `score` (nats per character) and `p_rejected`."""
    scored_df = _compute_scores(
        urls_df.select(null_to_empty("url").alias("url")), model
    )
    return scored_df.withColumn(
        "p_rejected", model.calibration.probability(F.col("score"))
    )


def _with_matching_rule(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    url_pattern = "://([^/?#]*)([^?#]*)"
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return (
        df.withColumn("host", ascii_lower(F.regexp_extract("url", url_pattern, 1)))
        .withColumn("path", F.regexp_extract("url", url_pattern, 2))
        .withColumns({"rule": longest_match[0], "verdict": longest_match[1]})
    )


def _with_ngrams(urls_df: DataFrame, order: int) -> DataFrame:
    """Explode `url` into n-grams of length `order + 1`, one per character and one for the end."""
    symbols = F.lower(F.regexp_replace("url", "[^ -~]", _OTHER))
    padded = F.concat(F.lit(_START * order), symbols, F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))."), 1)
    return urls_df.withColumn("gram", F.explode_outer(ngrams))


def _with_contexts(ngrams_df: DataFrame, order: int) -> DataFrame:
    """Return one row per `gram` and `depth`, with the last `symbol` and its preceding `context`."""
    contexts = [
        F.substring("gram", order + 1 - depth, depth) for depth in range(order + 1)
    ]
    return ngrams_df.select(
        "*",
        F.substring("gram", order + 1, 1).alias("symbol"),
        F.posexplode(F.array(*contexts)).alias("depth", "context"),
    )


def _count_contexts(examples_df: DataFrame, order: int, min_count: int) -> DataFrame:
    """Count the next symbols for each context and class, with total and distinct counts."""
    is_rejected = F.col("rejected")
    ngram_counts_df = (
        _with_ngrams(examples_df, order)
        .groupBy("gram")
        .agg(
            F.count_if(~is_rejected).alias("accepted"),
            F.count_if(is_rejected).alias("rejected"),
        )
    )
    transitions_df = (
        _with_contexts(ngram_counts_df, order)
        .groupBy("context", "symbol")
        .agg(*(F.sum(class_name).alias(class_name) for class_name in _CLASSES))
    )
    class_counts = (
        F.struct(
            F.map_from_entries(F.collect_list(F.struct("symbol", class_name))).alias(
                "followers"
            ),
            F.sum(class_name).alias("total"),
            F.count_if(F.col(class_name) > 0).alias("kinds"),
        ).alias(class_name)
        for class_name in _CLASSES
    )
    contexts_df = transitions_df.groupBy("context").agg(*class_counts)
    context_count = F.col("accepted.total") + F.col("rejected.total")
    return broadcast_if_small(contexts_df.filter(context_count >= min_count))


def _compute_scores(urls_df: DataFrame, model: UrlModel) -> DataFrame:
    """Return the distinct rows of `urls_df` with a `score`, smoothing each distinct n-gram once."""
    ngrams_df = _with_ngrams(urls_df, model.order)
    class_counts = (
        F.struct(
            F.coalesce(
                F.try_element_at(f"{class_name}.followers", "symbol"), F.lit(0)
            ).alias("seen"),
            f"{class_name}.total",
            f"{class_name}.kinds",
        ).alias(class_name)
        for class_name in _CLASSES
    )
    log_ratio = F.log(
        _smoothed_probability("rejected") / _smoothed_probability("accepted")
    )
    log_ratios_df = (
        _with_contexts(ngrams_df.select("gram").distinct(), model.order)
        .join(model.contexts, "context", "left")
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("depth", *class_counts))).alias(
                "levels"
            )
        )
        .select(
            "gram", F.rint(log_ratio * _UNITS_PER_NAT).cast("bigint").alias("units")
        )
    )
    return (
        ngrams_df.join(broadcast_if_small(log_ratios_df), "gram", "left")
        .groupBy(*urls_df.columns)
        .agg((F.sum("units") / F.count("*") / _UNITS_PER_NAT).alias("score"))
    )


def _smoothed_probability(class_name: str) -> Column:
    """Return an n-gram's Witten-Bell probability for a class, from shortest context to longest."""

    def interpolate(lower_order_prob: Column, level: Column) -> Column:
        smoothed = (level["seen"] + level["kinds"] * lower_order_prob) / (
            level["total"] + level["kinds"]
        )
        return F.when(level["total"] > 0, smoothed).otherwise(lower_order_prob)

    return F.aggregate(f"levels.{class_name}", F.lit(1 / _ALPHABET_SIZE), interpolate)
