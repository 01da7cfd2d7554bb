"""Test the quality classifier's accuracy on held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_rows
from tests.records import create_df
from tidelog.llm.additive_model import fit_additive_model
from tidelog.llm.quality import (
    FEATURES,
    fit_quality_model,
    quality_score,
    extract_text_features,
)
from tidelog.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def evaluate_accuracy(num_pairs: int) -> float:
        model = fit_additive_model(features[:3000], labels[:3000], pairs=num_pairs)
        assert [term for term in model.tables if len(term) == 2] == [(1, 3)] * num_pairs
        return np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:])

    assert evaluate_accuracy(0) < 0.6 and evaluate_accuracy(1) > 0.95


def test_main_effect_learns_interval_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    features = rng.uniform(size=(20_000, 1))
    true_probabilities = np.where(np.abs(features[:, 0] - 0.5) < 0.2, 0.8, 0.1)
    model = fit_additive_model(
        features, (rng.uniform(size=20_000) < true_probabilities).astype(float)
    )
    assert np.abs(model.probability(features) - true_probabilities).mean() < 0.02


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    predictions = {
        row.doc_id: row for row in quality_scores(spark, larger_sample_dir).collect()
    }
    labels = read_rows(larger_sample_dir, "labels", "doc_id", "quality")
    assert all(
        row.held_out == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in predictions.values())
    assert (
        np.mean(
            [
                predictions[doc_id].predicted == label
                for doc_id, label in labels
                if is_held_out(doc_id)
            ]
        )
        > 0.95
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id)}
        for doc_id, label in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        f"{larger_sample_dir}/documents.parquet"
    )
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == predictions


def test_training_and_scoring_handle_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "no id")]
    docs_df = create_documents_df(spark, rows, "key label ticket features quality")
    labels = [
        (0, 0),
        (1, 0),
        (3, 1),
        (3, 1),
        (4, None),
        (5, 7),
        (6, 0),
        (None, 1),
        (99, 1),
    ]
    model = fit_quality_model(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    scores = [score for (score,) in docs_df.select(quality_score(model)).collect()]

    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] < 0.5 < scores[3]
    assert extract_text_features(b"") == [0] * len(FEATURES)


def test_training_sample_is_capped_and_untrained_model_scores_one_half(spark):
    docs_df = create_documents_df(spark, [(n, "word " * n) for n in range(40)])
    labels_df = create_df(spark, [(n, 1) for n in range(40)], LABEL_SCHEMA)
    assert fit_quality_model(docs_df, labels_df, max_rows=9).intercept == np.log(10)

    untrained_score = quality_score(
        fit_quality_model(docs_df, create_df(spark, [], LABEL_SCHEMA))
    )
    assert {score for (score,) in docs_df.select(untrained_score).collect()} == {0.5}
    assert create_documents_df(spark, []).select(untrained_score).collect() == []
