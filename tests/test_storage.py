"""Tests for logs, tables, read positions and scratch storage."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.records import at, create_df, create_log_df
from tidelog.operators.sharding import shard_by_key
from tidelog.scratch import (
    SHARED_DIR_SETTING,
    materialize,
    get_shared_dir,
    get_work_folder,
)
from tidelog.sources import positions
from tidelog.sources.daily_table import DailyTable
from tidelog.sources.folder_log import FolderLog, derive_load_name
from tidelog.sources.inputs import COMMIT_SCHEMA
from tidelog.sources.json_archive import JsonArchive
from tidelog.sources.keyed_table import KeyedTable
from tidelog.streaming.runner import StreamSettings, drain_and_stop, start_stream
from tidelog.topics import LOGINS

PAIRS = "key string, amount bigint"


def create_login_log(spark, *seqs: int):
    return create_log_df(spark, LOGINS, [(seq, "u", "{}") for seq in seqs])


def test_append_is_idempotent_per_load(spark, folder):
    log = FolderLog(folder, PAIRS)
    assert log.read().isEmpty()
    for load_name, amount in (("first", 1), ("first", 2), ("second", 3)):
        log.append(create_df(spark, [("a", amount)], PAIRS), load_name)
    assert_same_rows(log.read(), [("a", 1), ("a", 3)])
    assert collect_rows(log.read(["second"])) == [("a", 3)]


def test_failed_load_commits_nothing_and_can_be_retried(spark, folder):
    log = FolderLog(folder, "id bigint")
    df = spark.range(0, 100, numPartitions=4)
    with pytest.raises(PySparkException):
        log.append(df.filter(F.isnull(F.assert_true(F.col("id") < 99))), "only")
    assert log.loads() == []
    log.append(df, "only")
    assert log.read().count() == spark.read.parquet(folder.path).count() == 100


def test_append_rejects_path_traversal_in_load_name(spark, folder):
    with pytest.raises(ValueError, match="load"):
        FolderLog(folder).append(create_login_log(spark, 1), "../elsewhere")


def test_overlapping_loads_are_deduplicated(spark, folder):
    log = FolderLog(folder)
    for df in (
        create_login_log(spark, 1, 2, 4),
        create_login_log(spark, 2, 3, 4, 5),
        create_login_log(spark),
    ):
        log.append_unseen(df, derive_load_name(df))
    assert_same_rows(log.read(), create_login_log(spark, 1, 2, 3, 4, 5))


def test_load_name_depends_only_on_positions(spark):
    load_name = derive_load_name(create_login_log(spark, 1, 2, 3))
    assert load_name == derive_load_name(
        create_login_log(spark, 3, 1, 2).repartition(2)
    )
    assert load_name != derive_load_name(create_login_log(spark, 1, 2, 4))


def test_upsert_inserts_updates_and_deletes(spark, folder):
    table = KeyedTable(folder, PAIRS, ["key"])
    is_zero = F.col("amount") == 0
    initial_df = create_df(spark, [("a", 1), ("b", 2), ("c", 3)], PAIRS)
    table.upsert(initial_df, "one")
    snapshot_df = table.read()
    table.upsert(
        create_df(spark, [("a", None), ("b", 0), ("d", 4), ("e", 0)], PAIRS),
        "two",
        is_zero,
    )
    table.upsert(initial_df, "one")

    assert_same_rows(table.read(), [("a", None), ("c", 3), ("d", 4)])
    assert_same_rows(snapshot_df, initial_df)


def test_table_auto_compacts_and_still_skips_applied_loads(spark, folder):
    table = KeyedTable(folder, PAIRS, ["key"])
    for load_id in [*range(18), 0]:
        df = create_df(spark, [("all", 1), (f"k{load_id % 2}", 10)], PAIRS).coalesce(1)
        table.accumulate(df, f"load-{load_id}", ["amount"])

    assert_same_rows(table.read(), [("all", 18), ("k0", 90), ("k1", 90)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_replace_days_overwrites_whole_range_and_preserves_other_partitions(
    spark, folder
):
    schema = "day date, run int"
    days = [date(2025, 2, day) for day in range(1, 6)]
    table = DailyTable(folder, schema, "day")
    table.replace_days(create_df(spark, [(day, 1) for day in days], schema))
    before = table.day_folders()
    for _ in range(2):
        table.replace_days(
            create_df(spark, [(days[0], 2), (days[1], 2)], schema), days[1], days[3]
        )
        assert_same_rows(table.read(), [(days[0], 1), (days[1], 2), (days[4], 1)])
    assert [table.day_folders()[day] for day in days[::4]] == [
        before[day] for day in days[::4]
    ]


def test_archive_appends_to_day_partition_without_duplicates(spark, folder):
    archive = JsonArchive(folder)
    archive.add(create_login_log(spark, 1, 2))
    JsonArchive(folder, "gzip").add(create_login_log(spark, 2, 3, 90_000))

    assert_same_rows(
        archive.read().drop("log_day"), create_login_log(spark, 1, 2, 3, 90_000)
    )
    partitions = (folder / f"topic={LOGINS.name}").names()
    assert partitions == ["log_day=2025-01-01", "log_day=2025-01-02"]
    assert {Path(file).suffix for file in archive.read().inputFiles()} == {
        ".json",
        ".gz",
    }


def test_archive_ignores_uncommitted_files_from_crashed_run(spark, folder):
    uncommitted = JsonArchive(folder / "_temporary/0/task_202501010000_0001_m_000000")
    uncommitted.add(create_login_log(spark, 1))
    JsonArchive(folder).add(create_login_log(spark, 1, 2))
    assert_same_rows(
        JsonArchive(folder).read().drop("log_day"), create_login_log(spark, 1, 2)
    )


def test_archive_can_be_read_as_a_stream(spark, folder):
    archive = JsonArchive(folder / "archive")
    output = FolderLog(folder / "copy")
    archive.add(create_login_log(spark, 1, 90_000))

    def write_batch(batch):
        batch.append(output, batch.records)

    drain_and_stop(
        start_stream(archive.stream(), write_batch, StreamSettings(folder / "state"))
    )
    assert_same_rows(output.read(), create_login_log(spark, 1, 90_000))


@pytest.mark.parametrize("most_in_filter", [128, 1], ids=["as filter", "as join"])
def test_positions_use_latest_commit(spark, monkeypatch, most_in_filter):
    monkeypatch.setattr(positions, "MAX_POSITIONS_IN_FILTER", most_in_filter)
    rewound = [(0, 9, 1), (0, 1, 2)]
    tied = [(1, None, 1), (1, 2, 1)]
    expired = [(2, 9, 1)]
    job_commits = [*rewound, *tied, *expired, (2, None, 2), (7, 0, 1)]
    rows = [
        ("job", LOGINS.name, shard, seq, at(time)) for shard, seq, time in job_commits
    ]
    commits_df = create_df(
        spark, [*rows, ("other", LOGINS.name, 3, 9, at(1))], COMMIT_SCHEMA
    )
    log_positions = [(shard, seq) for shard in range(4) for seq in range(3)]
    log_df = create_df(spark, log_positions, "shard int, seq bigint")

    consumed = [(0, 0), (1, 0), (1, 1)]
    pending = [position for position in log_positions if position not in consumed]
    split = positions.split_at_positions(
        log_df, positions.get_job_positions(commits_df, "job", LOGINS)
    )
    assert_same_rows(split.consumed, consumed)
    assert_same_rows(split.pending, pending)


def test_new_commit_supersedes_future_dated_commit(spark):
    log_df = create_login_log(spark, 1, 2)
    commits_df = create_df(
        spark, [("job", LOGINS.name, 0, None, at(10**10))], COMMIT_SCHEMA
    )
    combined_df = commits_df.unionByName(
        positions.build_commits_after(log_df, commits_df, "job", LOGINS)
    )
    assert positions.get_pending_records(log_df, combined_df, "job", LOGINS).isEmpty()


def test_keys_are_evenly_distributed_across_shards(spark):
    df = spark.range(8000).select(
        F.nullif("id", F.lit(0)).cast("string").alias("record_key")
    )
    sizes = dict(collect_rows(shard_by_key(df, 8, "shard").groupBy("shard").count()))
    assert sorted(sizes) == list(range(8))
    assert sum(sizes.values()) == 7999
    assert all(850 < size < 1150 for size in sizes.values())


def test_scratch_data_is_written_to_shared_dir(spark):
    shared_dir = Path(spark.conf.get(SHARED_DIR_SETTING))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert Path(get_work_folder(spark, None).path).parent == shared_dir


def test_shared_dir_is_required_outside_local_mode():
    def make_fake_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_shared_dir(make_fake_session("local[2]")).startswith("file://")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match=SHARED_DIR_SETTING):
            get_shared_dir(make_fake_session(master))


def test_archive_round_trips_payload_over_twenty_million_characters(spark, folder):
    df = create_log_df(spark, LOGINS, [(1, "u1", "")])
    archive = JsonArchive(folder)
    archive.add(
        df.repartition(1).withColumn("payload", F.expr("repeat('x', seq * 21e6)"))
    )
    assert collect_rows(archive.read().select("seq", F.length("payload"))) == [
        (1, 21_000_000)
    ]
