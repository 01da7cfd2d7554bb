"""Scoring the quality of texts with an additive model of language-neutral statistics.

Tasks compute the statistics of whole texts. The model is fitted to those of a bounded sample of
labelled documents, and its tables then score every document in one pass without a shuffle.
"""

import math
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm.additive_model import AdditiveModel, fit_additive_model
from tidelog.llm.columns import named, to_utf8_bytes
from tidelog.llm.tasks import use_small_batches
from tidelog.llm.words import shingle_set, split_words, word_hashes

# The bytes whose shares of a text are features.
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "other_punctuation": b"!\"'()-:;?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_BYTE_CLASS_MASKS = np.array(
    [[byte in kind for byte in range(256)] for kind in _BYTE_CLASSES.values()]
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

FEATURES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_bigrams",
    "repeated_fivegrams",
    "words_per_line",
    "repeated_lines",
    "finished_lines",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_rows: int = 50_000,
) -> AdditiveModel:
    """Learn `label` from the texts of at most `max_rows` documents, chosen by a hash of `key`.

    Labels other than 0 and 1 and null keys are ignored, and a repeated row counts each time. The
    model sees nothing of a document but its text. Without usable labels it scores all texts 0.5.
    """
    ticket = F.xxhash64("key")
    chosen = (
        labels.select(
            named(key).alias("key"), named(label).cast("double").alias("label")
        )
        .filter(F.col("key").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(ticket, "label")
        .limit(max_rows)
    )
    width = len(FEATURES)
    as_lists = _make_feature_batch_fn(
        lambda rows: pa.array(list(rows), pa.list_(pa.float64()))
    )
    sample = (
        docs.select(named(key).alias("key"), to_utf8_bytes(text).alias("text"))
        .join(F.broadcast(chosen), "key")
        .select(
            ticket.alias("ticket"),
            "label",
            F.arrow_udf(as_lists, "array<double>")("text"),
        )
        .toDF("ticket", "label", "features")
        .orderBy("ticket", "label", "features")
        .limit(max_rows)
        .toArrow()
    )
    features = (
        sample["features"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    )
    return fit_additive_model(features, sample["label"].to_numpy())


def quality_score(model: AdditiveModel, text: str = "text") -> Column:
    """The chance, from 0 to 1, that `text` has label 1. Null is scored as the empty text."""
    score = _make_feature_batch_fn(lambda rows: pa.array(model.probability(rows)))
    return F.arrow_udf(score, "double")(to_utf8_bytes(text))


def extract_text_features(text: bytes) -> list[float]:
    """The values of `FEATURES`. All are 0 for the empty text."""
    words = split_words(text)
    hashes = word_hashes(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    uses = np.unique(hashes, return_counts=True)[1]
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)

    def repeated(width: int) -> float:
        runs = len(words) - width + 1
        return 1 - len(shingle_set(hashes, width)) / runs if runs > 0 else 0

    return [
        *(_BYTE_CLASS_MASKS @ byte_counts / max(len(text), 1)),
        math.log1p(len(words)),
        lengths.sum() / n_words,
        np.count_nonzero(lengths <= 3) / n_words,
        len(uses) / n_words,
        (uses.max(initial=1) - 1) / n_words,
        np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        repeated(2),
        repeated(5),
        len(words) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    ]


def _make_feature_batch_fn(
    finish: Callable[[np.ndarray], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """A function of a batch of texts that hands their feature matrix to `finish`."""
    use_small_batches(SparkSession.active())

    def run(texts: pa.Array) -> pa.Array:
        rows = [extract_text_features(text.as_py()) for text in texts]
        return finish(np.array(rows, np.float64).reshape(-1, len(FEATURES)))

    return run
