"""Tests for the Jaccard similarity join against a brute-force all-pairs baseline."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpus import create_documents_df, expected_components, random_words
from tests.records import create_df
from tidelog.llm import jaccard_join
from tidelog.llm.expected import SIMILAR_DOCUMENTS_SQL
from tidelog.llm.jaccard_join import (
    SimilarityConfig,
    choose_prefix_boundary,
    drop_near_duplicates,
    find_near_duplicates,
    find_similar_pairs,
)
from tidelog.llm.queries import near_duplicate_documents


def generate_near_duplicates(seed: int, vocab_size: int) -> list[tuple]:
    """Generate texts of varying length, with successive edits spanning a range of similarities."""
    rng, texts = random.Random(seed), []
    for length in (1, 2, 3, 4, 6, 9, 14, 25, 60, 200) * 2:
        words = random_words(rng, length, vocab_size)
        for _ in range(7):
            texts.append(" ".join(words))
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randrange(2)] = random_words(
                rng, 1, vocab_size
            )
    rng.shuffle(texts)
    return list(enumerate(texts))


def brute_force_similar_pairs(
    rows: list[tuple], similarity: SimilarityConfig
) -> dict[tuple, Fraction]:
    def get_shingles(words: list[str]) -> set:
        starts = range(max(len(words) - similarity.words + 1, 1))
        return {tuple(words[start : start + similarity.words]) for start in starts}

    shingle_sets = [(doc_id, get_shingles(text.split())) for doc_id, text in rows]
    pairs = itertools.combinations(shingle_sets, 2)
    scores = {
        (id_a, id_b): Fraction(len(a & b), len(a | b)) for (id_a, a), (id_b, b) in pairs
    }
    return {pair: score for pair, score in scores.items() if score >= similarity.ratio}


@pytest.mark.parametrize(
    ("similarity", "vocabulary", "boundary"),
    [
        (SimilarityConfig(1, 0.5), 150, 5),
        (SimilarityConfig(2, 0.8), 12, 1000),
        (SimilarityConfig(3, 0.9), 5000, 0),
    ],
    ids=["both ways", "subsets only", "scans only"],
)
def test_finds_all_similar_pairs_for_any_prefix_boundary(
    spark, similarity, vocabulary, boundary
):
    rows = generate_near_duplicates(boundary, vocabulary)
    edges_df, members_df = find_similar_pairs(
        create_documents_df(spark, rows), similarity, boundary=boundary
    )
    set_id_by_doc = dict(collect_rows(members_df))
    expected = {
        (*sorted(map(set_id_by_doc.get, pair)), float(score))
        for pair, score in brute_force_similar_pairs(rows, similarity).items()
    }
    assert all(
        (left_id == right_id) == (score == 1) for left_id, right_id, score in expected
    )
    assert_same_rows(edges_df, [edge for edge in expected if edge[2] < 1])


@pytest.mark.parametrize("boundary", [None, 6])
def test_duplicate_groups_match_connected_components(spark, boundary):
    rows = generate_near_duplicates(7, 40)
    similarity = SimilarityConfig(1, 0.75)
    groups_df = find_near_duplicates(
        create_documents_df(spark, rows), similarity, boundary=boundary
    )
    expected = expected_components(
        list(dict(rows)), list(brute_force_similar_pairs(rows, similarity))
    )
    assert dict(collect_rows(groups_df.select("doc_id", "component_id"))) == expected


def test_large_cluster_and_shared_boilerplate_require_few_comparisons(
    spark, monkeypatch
):
    rng = random.Random(0)
    pair_counts = []
    original_verified = jaccard_join._SimilarityJoin.verified
    base_words = random_words(rng, 300)
    boilerplate = random_words(rng, 60)
    near_duplicates = [
        [*base_words[:i], f"edit{i}", *base_words[i + 1 :]] for i in range(300)
    ]
    boilerplate_docs = [boilerplate + random_words(rng, 100) for _ in range(300)]

    def verified_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(jaccard_join._SimilarityJoin, "verified", verified_spy)
    docs = create_documents_df(
        spark, list(enumerate(map(" ".join, near_duplicates + boilerplate_docs)))
    )
    groups = collect_rows(find_near_duplicates(docs).select("doc_id", "component_id"))
    assert dict(groups) == {
        doc_id: 0 if doc_id < 300 else doc_id for doc_id in range(600)
    }
    assert sum(pair_counts) < 900


def test_handles_edge_cases_and_duplicate_rows(spark):
    long_text = " ".join(random_words(random.Random(0), 50_000))
    rows = [
        (1, None),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Short  TEXT"),
        (4, "Short  TEXT"),
    ]
    rows += [
        (None, "short\ttext"),
        (5, "É"),
        (6, "é"),
        (8, long_text),
        (7, f"{long_text} more"),
    ]
    docs = create_documents_df(
        spark, rows, "id node size group row digest head doc key"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [rows[i] for i in (0, 1, 2, 3, 4, 7, 8, 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_prefix_boundary_increases_for_frequent_shingles_with_rare_pairs(spark):
    def get_boundary(prefixes: list[tuple]) -> int:
        prefixes_df = create_df(
            spark, enumerate(prefixes), "group bigint, shingle array<bigint>"
        )
        return choose_prefix_boundary(
            prefixes_df.withColumn("prefix", F.arrays_zip("shingle"))
        )

    assert get_boundary(list(itertools.combinations(range(20), 3))) == 3
    assert get_boundary([tuple(range(10))] * 50) == 0


def test_sample_documents_match_reference_sql(spark, larger_sample_dir):
    groups_df = near_duplicate_documents(spark, larger_sample_dir)
    assert_matches_sql(groups_df, larger_sample_dir, SIMILAR_DOCUMENTS_SQL)
