"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import base64
import functools
import itertools
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    read_rows,
)
from tests.records import create_df
from tidelog.llm import byte_bpe
from tidelog.llm.byte_bpe import SPLIT_PATTERN, Codec
from tidelog.llm.queries import BYTE_RANKS, token_round_trip, vocabulary_file
from tidelog.llm.splitting import PreTokenizer, unassigned_characters
from tidelog.llm.tasks import BoundedCache

RANKS = vocabulary_file(BYTE_RANKS)
FRAGMENTS = [
    "a",
    "aa",
    "b",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    "the",
    "é",
    "日",
    "0",
    "-",
    "=" * 40,
]
# Two letters and a digit that were added in Unicode 17.
RECENT_UNICODE_CHARS = "\u088f\U000323b0\U00011de0"
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, *RECENT_UNICODE_CHARS, "ab" * 200]), max_size=12
).map("".join)


@functools.cache
def codec() -> Codec:
    return Codec(
        Path(RANKS).read_bytes(), PreTokenizer(SPLIT_PATTERN, unassigned_characters())
    )


@functools.cache
def library() -> tiktoken.Encoding:
    lines = map(bytes.split, Path(RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def expected_ids(text: str | None) -> bytes:
    return np.array(library().encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, max_examples=400)
@given(TEXTS | st.text(st.characters(exclude_categories=["Cs"])))
def test_encoding_matches_tiktoken_and_round_trips(text):
    ids = codec().encode(text.encode())
    assert ids == expected_ids(text)
    assert codec().decode(ids) == text.encode()


@settings(deadline=None, max_examples=300)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_encoding(prefix, old, new, suffix):
    before = (prefix + old + suffix).encode()
    after = prefix + new + suffix
    _, last_tokens = codec().edit(b"", b"", 0, 0, before)
    start = len(prefix.encode())
    edited = codec().edit(
        before, last_tokens, start, start + len(old.encode()), new.encode()
    )
    assert edited == codec().edit(b"", b"", 0, 0, after.encode())
    assert edited[0] == expected_ids(after)


def test_pretokenization_matches_tiktoken_across_unicode_versions():
    for start in itertools.chain(
        range(0, 0xD800, 0x800), range(0xE000, 0x40000, 0x800)
    ):
        text = "".join(
            f"{chr(code_point)}'s" for code_point in range(start, start + 0x800)
        )
        assert codec().encode(text.encode()) == expected_ids(text), hex(start)


def test_edit_inside_long_pretoken_recomputes_few_entries(monkeypatch):
    text = b"wordswithoutspaces" * 1000
    entry_counts = []
    original_extend = codec().extend
    _, last_tokens = codec().edit(b"", b"", 0, 0, text)

    def extend_spy(piece, last, upto=None):
        initial_length = len(last)
        entry_counts.append(len(original_extend(piece, last, upto)) - initial_length)
        return last

    monkeypatch.setattr(codec(), "extend", extend_spy)
    ids, _ = codec().edit(text, last_tokens, 9000, 9003, b"q")
    assert ids == expected_ids((text[:9000] + b"q" + text[9003:]).decode())
    assert sum(entry_counts) < 400


def test_edge_cases_and_duplicate_rows_round_trip_without_shuffle(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (None, "no id"),
        (9, f"{RECENT_UNICODE_CHARS}'s"),
    ]
    encoded_df = byte_bpe.encode(
        create_documents_df(spark, rows, "ids decoded c0"), RANKS
    )

    assert "Exchange" not in get_executed_plan(encoded_df)
    assert encoded_df.columns == ["doc_id", "decoded", "c0", "odd.`name", "ids"]
    assert [(r.doc_id, r.ids) for r in encoded_df.collect()] == [
        (doc_id, expected_ids(text)) for doc_id, text in rows
    ]
    decoded_rows = byte_bpe.decode(encoded_df, RANKS).collect()
    assert [row.decoded for row in decoded_rows] == [
        (text or "").encode() for _, text in rows
    ]
    assert byte_bpe.encode(create_documents_df(spark, []), RANKS).collect() == []


def test_null_ids_decode_to_empty_bytes_and_unknown_ids_raise(spark):
    assert (
        byte_bpe.decode(create_df(spark, [(None,)], "ids binary"), RANKS)
        .first()
        .decoded
        == b""
    )
    with pytest.raises(PySparkException):
        byte_bpe.decode(
            create_df(spark, [(b"\xff" * 4,)], "ids binary"), RANKS
        ).collect()


def test_edits_append_insert_replace_and_delete(spark):
    cases = [
        ("Héllo wor", None, None, "ld", "Héllo world"),
        ("Héllo world", 2, None, "é ", "Héé llo world"),
        ("it's here", 3, 4, "ll be", "it'll be here"),
        ("one two", -5, 4, None, "two"),
        (None, 7, 99, "new", "new"),
    ]
    edits_df = create_df(
        spark, cases, "text string, start int, end int, replacement string, goal string"
    )
    for row in byte_bpe.apply_edits(
        byte_bpe.encode_for_editing(edits_df, RANKS), RANKS
    ).collect():
        assert (row.text, row.ids) == (row.goal, expected_ids(row.goal))
        assert len(row.last_tokens) == 4 * len(row.goal.encode())


def test_rejects_vocabulary_with_token_unreachable_by_merges():
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = b"\n".join(
        b"%s %d" % (base64.b64encode(t), rank) for rank, t in enumerate(tokens)
    )
    with pytest.raises(ValueError, match="token 256 is not a merge"):
        Codec(lines, PreTokenizer(SPLIT_PATTERN, ""))


def test_cache_stays_bounded_and_retains_oldest_entries():
    cache = BoundedCache(str.upper, entries=10, longest_key=3)
    assert [cache[word] for word in ("a", "long", *map(str, range(99)))][:2] == [
        "A",
        "LONG",
    ]
    assert len(cache) <= 10 and "a" in cache and "long" not in cache


def test_sample_document_token_counts_match_tiktoken(spark, sample_dir):
    counts = {
        row.doc_id: row.n_tokens
        for row in token_round_trip(spark, sample_dir).collect()
    }
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    assert counts == {doc_id: len(expected_ids(text)) // 4 for doc_id, text in rows}
