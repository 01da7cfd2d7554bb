"""Train a classifier that selects which candidate PII spans to redact."""

import functools
import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.calibration import Calibration, fit_calibration
from tidelog.llm.pii.boosting import Tree, fit_trees, predict_margins
from tidelog.llm.pii.candidates import PII_KINDS, candidate_spans
from tidelog.llm.pii.examples import generate_annotated_sentences
from tidelog.scratch import materialize

ANNOTATED_SCHEMA = (
    "text string, spans array<struct<start: int, end: int, kind: string>>"
)


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their margin calibration, and a probability threshold per PII kind."""

    trees: list[Tree]
    calibration: Calibration
    thresholds: dict[str, float]


def fit_span_model(
    annotated_df: DataFrame,
    *,
    min_precision: float = 0.99,
    max_candidates: int = 200_000,
) -> SpanModel:
    """Fit a span classifier on `ANNOTATED_SCHEMA` documents in which all PII is annotated.

    A candidate is positive if an annotated span of the same kind contains it. At most
    `max_candidates` are sampled by hash. Candidates from two thirds of the texts train the trees.
    The rest are held out to calibrate the scores and to find, for each kind, the lowest threshold
    of at least 0.5 that meets `min_precision`. Null texts and spans are treated as empty. If there
    are no candidates, the model selects nothing.
    """

    def matches_candidate(span: Column) -> Column:
        covers = (span["start"] <= F.col("start")) & (F.col("end") <= span["end"])
        return covers & (span["kind"] == F.col("kind"))

    sample = (
        annotated_df.select("spans", F.xxhash64("text").alias("ticket"), "text")
        .select("spans", "ticket", F.inline(candidate_spans("text")))
        .withColumn(
            "label", F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
        )
        .withColumn("held_out", F.col("ticket") % 3 == 0)
        .withColumn("ticket", F.xxhash64("ticket", "start"))
        .select("ticket", "held_out", "kind", "features", "label")
        .orderBy("ticket", "features", "label")
        .limit(max_candidates)
        .collect()
    )
    if not sample:
        return SpanModel([0.0], Calibration(), dict.fromkeys(PII_KINDS, 0.5))
    _, held_out, kinds, features, labels = map(np.array, zip(*sample))
    trees = fit_trees(features[~held_out], labels[~held_out])

    scores, kinds, labels = (
        predict_margins(trees, features[held_out]),
        kinds[held_out],
        labels[held_out],
    )
    calibration = fit_calibration(list(zip(scores, labels, ~labels)))
    probs = np.array([calibration.probability_at(score) for score in scores])
    thresholds = {
        kind: _lowest_threshold(
            probs[kinds == kind], labels[kinds == kind], min_precision
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, calibration, thresholds)


@functools.cache
def default_span_model(spark: SparkSession, sentences: int = 6000) -> SpanModel:
    """Fit a model on the built-in examples. Prefer fitting your own if you have annotated data."""
    examples_json = F.lit(json.dumps(list(generate_annotated_sentences(sentences))))
    examples_df = spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(examples_json, f"array<struct<{ANNOTATED_SCHEMA}>>"))
    )
    return fit_span_model(materialize(examples_df))


def _lowest_threshold(
    probs: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that meets `min_precision` or selects no spans."""
    for threshold in np.unique(np.append(probs[~labels & (probs > 0.5)], 0.5)).tolist():
        selected_labels = labels[probs > threshold]
        if selected_labels.sum() >= min_precision * len(selected_labels):
            break
    return threshold
