"""Tests for streaming exact deduplication: SQL parity, restarts and hash collisions."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import create_documents_df
from tidelog.llm.exact_dedup import (
    ExactDeduplicator,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)
from tidelog.llm.expected import EQUAL_DOCUMENTS_SQL
from tidelog.llm.queries import exact_duplicate_documents, read_table
from tidelog.sources.folder_log import FolderLog

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def add_file(input_dir: Path, file_stem: str, rows: list[tuple]) -> None:
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        pa.table(list(zip(*rows)), names=["doc_id", "text"]),
        input_dir / f"{file_stem}.parquet",
    )


def length_as_digest(content):
    return F.length(content).cast("string").cast("binary")


def test_sample_documents_match_reference_sql(spark, larger_sample_dir):
    actual_df = exact_duplicate_documents(spark, larger_sample_dir)
    assert_matches_sql(actual_df, larger_sample_dir, EQUAL_DOCUMENTS_SQL)
    assert not spark.streams.active


def test_respects_filter_on_file_backed_dataframe(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").filter("doc_id < 5")
    assert find_exact_duplicates(docs).count() == 5


def test_keeps_one_row_per_text_for_edge_cases_and_duplicate_rows(spark):
    long_text = "x" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "a b"),
        (4, "a b"),
        (None, "ab "),
    ]
    rows += [
        (5, "a\u00a0b"),
        (6, "A b"),
        (7, long_text),
        (8, f"{long_text} "),
        (None, "c"),
        (None, "c"),
    ]
    docs = create_documents_df(spark, rows, "id digest file row doc key row_hash kept")
    assert_same_rows(
        find_exact_duplicates(docs).select(RESULT_COLUMNS),
        [(1, 3, 3, False), (2, 3, 3, False), (3, 3, 3, True)]
        + [
            (4, 4, 3, True),
            (4, 4, 3, False),
            (None, 4, 3, False),
            (5, 5, 1, True),
            (6, 6, 1, True),
        ]
        + [
            (7, 8, 2, False),
            (8, 8, 2, True),
            (None, None, 2, True),
            (None, None, 2, False),
        ],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"), [rows[i] for i in (2, 3, 6, 7, 9, 10)]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("digest", [sha256, length_as_digest])
def test_state_survives_restarts_and_hash_collisions_are_not_duplicates(
    spark, folder, digest
):
    input_dir = Path(folder.path, "in box [1]")
    batches = [
        [(5, "aa"), (6, "bb"), (7, "b b")],
        [(1, "a a"), (2, "cc"), (3, "bb")],
        [(4, "c c"), (0, "ddd")],
    ]
    for batch_id, rows in enumerate(batches):
        add_file(input_dir, str(batch_id), rows)
        deduplicator = ExactDeduplicator(
            str(input_dir), folder / "work", digest=digest
        ).catch_up()

    first_seen_ids = {5: 5, 6: 6, 7: 6, 1: 5, 2: 2, 3: 6, 4: 2, 0: 0}
    assert_same_rows(
        deduplicator.sightings(),
        [
            (doc_id, first_id, doc_id == first_id)
            for doc_id, first_id in first_seen_ids.items()
        ],
    )
    groups = {1: [1, 5], 7: [3, 6, 7], 4: [2, 4], 0: [0]}
    assert_same_rows(
        deduplicator.verdicts().select(RESULT_COLUMNS),
        [
            (doc_id, keep_id, len(group), doc_id == keep_id)
            for keep_id, group in groups.items()
            for doc_id in group
        ],
    )
    state_df = spark.read.format("statestore").load((folder / "work/state").path)
    assert state_df.count() == (4 if digest is sha256 else 2)


def test_batch_replay_is_idempotent(folder, monkeypatch):
    input_dir = Path(folder.path, "inbox")
    original_append = FolderLog.append
    add_file(input_dir, "a", [(1, "same"), (2, "same")])
    add_file(input_dir, "b", [(3, "same")])
    deduplicator = ExactDeduplicator(str(input_dir), folder / "work", batch_bytes=1)

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(FolderLog, "append", append_and_crash)
        deduplicator.catch_up()
    actual_df = deduplicator.catch_up().verdicts().select(RESULT_COLUMNS)
    assert_same_rows(actual_df, [(doc_id, 1, 3, doc_id == 1) for doc_id in (1, 2, 3)])
    assert len((folder / "work/sightings").names()) == 2
