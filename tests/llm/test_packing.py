"""Test sequence packing against the tokenizers library and least-squares optimality conditions."""

import itertools
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_rows
from tests.records import create_df
from tidelog.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from tidelog.llm.packing_plan import (
    exact_fit_combinations,
    plan_packing,
    solve_repeat_counts,
)
from tidelog.llm.queries import WORD_TOKENIZER, packed_chunks, vocabulary_file

TOKENIZER_FILE = vocabulary_file(WORD_TOKENIZER)
COUNTS = st.integers(0, 5) | st.integers(0, 10**12)
HISTOGRAMS = st.lists(COUNTS, min_size=1, max_size=32).map(
    lambda counts: np.array([0, *counts])
)


def validated_sequence_lengths(chunks: list, window: int) -> list[int]:
    """Assert that each sequence is contiguous and fits the window, then return the lengths."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    assert max(lengths.values()) <= window
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(HISTOGRAMS, st.integers(1, 4))
def test_plan_assigns_each_chunk_once_without_exceeding_window(histogram, depth):
    assigned_counts = Counter()
    for sizes, count in plan_packing(histogram, depth):
        assert sum(sizes) < len(histogram)
        for size in sizes:
            assigned_counts[size] += count
    assert [
        assigned_counts[size] for size in range(len(histogram))
    ] == histogram.tolist()


def test_exact_fit_combinations_match_brute_force():
    sizes = [12, 9, 7, 5, 4, 3, 1]
    candidates = (
        c for n in (1, 2, 3) for c in itertools.combinations_with_replacement(sizes, n)
    )
    assert sorted(exact_fit_combinations(sizes, 12, 3)) == sorted(
        c for c in candidates if sum(c) == 12
    )


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_are_a_least_squares_optimum(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 1000, 40))
    padded = [
        c + (0,) * (3 - len(c)) for c in exact_fit_combinations(range(40, 0, -1), 40, 3)
    ]
    repeats = solve_repeat_counts(np.array(padded), histogram)

    packing_matrix = np.array(
        [np.bincount(sizes, minlength=41)[1:] for sizes in padded]
    ).T
    negative_gradient = packing_matrix.T @ (histogram[1:] - packing_matrix @ repeats)
    assert repeats.min() >= 0 and negative_gradient.max() < 1e-5
    assert np.abs(negative_gradient[repeats > 0]).max() < 1e-5


@pytest.mark.parametrize("vocabulary", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_tokenizers_library(spark, vocabulary):
    path = vocabulary_file(vocabulary)
    docs_df = create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS)))
    ids_by_doc = defaultdict(list)
    for chunk in tokenize_and_chunk(docs_df, path, end_id=1).collect():
        assert chunk.start == len(ids_by_doc[chunk.doc_id])
        ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert ids_by_doc[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]


def test_edge_case_and_duplicate_rows_are_assembled_and_padded(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:6]),
        (3, "a"),
        (None, "no id " * 70),
        (None, "no id " * 70),
    ]
    docs_df = create_documents_df(
        spark, rows, "offset length size row piece rank ticket"
    )
    packed_df = pack_chunks(
        tokenize_and_chunk(docs_df, TOKENIZER_FILE, end_id=1, window=50),
        window=50,
        size_classes=16,
    )
    chunks = packed_df.collect()
    assert Counter(c.doc_id for c in chunks if c.start == 0) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert {chunk["size"] for chunk in chunks} == {"extra"}

    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, pad_id=7, window=50).collect()
    }
    assert sorted(row.n_tokens for row in sequences.values()) == sorted(
        validated_sequence_lengths(chunks, 50)
    )
    for chunk in chunks:
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 50 - row.n_tokens
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [7] * padding


def test_packing_of_frequent_sizes_is_independent_of_partitioning(spark):
    chunks_df = spark.range(3000).withColumn(
        "length", F.lit([5, 11, 16])[F.col("id") % 3]
    )
    packed_df = pack_chunks(chunks_df, window=32)
    assert validated_sequence_lengths(packed_df.collect(), 32) == [32] * 1000
    assert_same_rows(packed_df, pack_chunks(chunks_df.repartition(3), window=32))


def test_packing_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(create_documents_df(spark, []), TOKENIZER_FILE, end_id=1)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_chunks(
            create_df(spark, [(None,), (0,), (8,), (9,)], "length bigint"), window=8
        )


def test_sample_documents_are_fully_packed_with_little_padding(spark, sample_dir):
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    texts = read_rows(sample_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts
    }
    chunks = packed_chunks(spark, sample_dir).collect()
    for chunk in chunks:
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length], "<u4"
        )
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(expected_ids),
            len(ids_by_doc[chunk.doc_id]),
        )
    lengths = validated_sequence_lengths(chunks, 2048)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values())) > 0.97 * 2048 * len(lengths)
    )
