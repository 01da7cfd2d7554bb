"""End-to-end tests that compare job output with independent reference SQL."""

import json
from datetime import UTC, datetime, timedelta

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, sql_rows
from tidelog.plans.catalog import JOBS
from tidelog.plans.expected import load_expected_sql
from tidelog.session import session_settings

EXPECTED = load_expected_sql()


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_the_expected_rows(spark, data_dir, job):
    assert_matches_sql(JOBS[job](spark, data_dir), data_dir, EXPECTED[job])
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("job", "setting", "in_sql"),
    [
        (
            "late_customer_recovery",
            {"wait": timedelta(seconds=5)},
            ("3_600_000_000", "5_000_000"),
        ),
        (
            "race_prone_orders",
            {"margin": timedelta(minutes=30)},
            ("5_000_000", "1_800_000_000"),
        ),
        (
            "login_sessions",
            {"gap": timedelta(seconds=5)},
            ("1_800_000_000", "5_000_000"),
        ),
        (
            "login_counts_coalesced",
            {"flush_interval": timedelta(days=1)},
            ("1 HOUR", "1 DAY"),
        ),
        (
            "display_orders_state_loss",
            {"lost_at": datetime(2025, 2, 1, tzinfo=UTC)},
            ("2025-02-15", "2025-02-01"),
        ),
    ],
)
def test_job_applies_setting_override(spark, awkward_dir, job, setting, in_sql):
    assert in_sql[0] in EXPECTED[job]
    result_df = JOBS[job](spark, awkward_dir, **setting)
    assert_matches_sql(result_df, awkward_dir, EXPECTED[job].replace(*in_sql))


def test_no_shard_halts_under_the_skip_policy(spark, data_dir):
    expected_sql = (
        "SELECT topic, shard, NULL, count(*), 0 FROM input_logs GROUP BY topic, shard"
    )
    shards_df = JOBS["decode_strict"](spark, data_dir, "skip")
    assert_same_rows(shards_df, sql_rows(data_dir, expected_sql))


def test_input_is_split_into_quarantined_and_clean_records(spark, data_dir, tmp_path):
    quarantined_df = JOBS["malformed_quarantine"](spark, data_dir, str(tmp_path))
    columns = "topic, shard, seq, ts, record_key, payload"
    sql_prefix = f"SELECT {columns} FROM decoded WHERE source = 'input' AND status"

    assert_same_rows(
        quarantined_df.drop("reason"), sql_rows(data_dir, f"{sql_prefix} = 'corrupt'")
    )
    assert all(reason for (reason,) in collect_rows(quarantined_df.select("reason")))
    reader = spark.read.schema(quarantined_df.schema.add("destination", "string"))
    clean_df = reader.parquet(str(tmp_path / "sorted-records")).filter(
        "destination = 'clean'"
    )
    assert_same_rows(
        clean_df.select(columns.split(", ")),
        sql_rows(data_dir, f"{sql_prefix} <> 'corrupt'"),
    )


def test_rekeyed_orders_keep_each_customer_in_one_shard(spark, data_dir):
    rekeyed_df = JOBS["orders_rekeyed_by_customer"](spark, data_dir)
    expected_sql = """
        SELECT shard, seq, ts, customer_id,
               json_object('orderId', order_id, 'eventType', 'RAISED', 'customerId', customer_id)
        FROM submissions WHERE customer_id IS NOT NULL
    """
    assert_same_rows(rekeyed_df.drop("out_shard"), sql_rows(data_dir, expected_sql))
    shard_assignments = set(collect_rows(rekeyed_df.select("record_key", "out_shard")))
    assert len(shard_assignments) == len(dict(shard_assignments))
    assert {shard for _, shard in shard_assignments} <= set(range(16))


def test_published_snapshot_round_trips(spark, data_dir):
    published = collect_rows(JOBS["publish_customer_snapshot"](spark, data_dir))
    decoded = [(key, *json.loads(payload).items()) for key, payload, _ in published]
    expected = [
        (key, ("customerId", key), ("customerName", name))
        for key, name in sql_rows(data_dir, "FROM customer_snapshot")
    ]
    assert_same_rows(decoded, expected)
    assert {shard for _, _, shard in published} <= set(range(16))


def test_coalesced_stream_emits_final_count_for_each_user(spark, data_dir):
    published = collect_rows(JOBS["login_counts_coalesced_stream"](spark, data_dir))
    running_counts_sql = (
        "SELECT shard, seq, ts, user_id, login_count, payload FROM logins"
    )
    totals = sql_rows(
        data_dir,
        f"{running_counts_sql} QUALIFY login_count = count(*) OVER (PARTITION BY user_id)",
    )
    assert set(totals) <= set(published) <= set(sql_rows(data_dir, running_counts_sql))


@pytest.mark.parametrize(
    "job", ["login_counts_coalesced_stream", "display_orders_live"]
)
def test_commit_points_are_independent_of_input_and_cluster_size(
    spark, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr("tidelog.streaming.replay.SLICE_ROWS_PER_CORE", 10)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert_matches_sql(JOBS[job](spark, awkward_dir), awkward_dir, EXPECTED[job])
