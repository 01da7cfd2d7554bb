"""Tests for rerunning a completed or interrupted job in the same work folder."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tests.awkward import write_table
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, sql_rows
from tests.records import at, compact, create_df
from tidelog.plans.catalog import JOBS
from tidelog.plans.customers.table import start_customer_table, get_customer_table
from tidelog.plans.expected import load_expected_sql
from tidelog.plans.logs.ingest import LandingZone
from tidelog.plans.logs.routing import RouteDestinations, start_routing
from tidelog.plans.orders.recovery import DAILY_SCHEMA, get_daily_display_orders_table
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.inputs import FETCH_SCHEMA, read_fetch, read_log
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import StreamSettings, drain_and_stop, start_stream
from tidelog.topics import CUSTOMERS, DISPLAY_ORDERS, ORDERS

EXPECTED = load_expected_sql()


@pytest.mark.parametrize(
    "job",
    [
        "broker_ingest",
        "customer_table_merge",
        "display_order_table",
        "display_orders",
        "display_orders_state_rebuild",
        "hourly_logins_stream",
        "log_archive_json",
        "login_counts",
        "login_counts_restart",
        "login_totals_merge",
        "order_flow_metrics",
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, folder, job):
    JOBS[job](spark, awkward_dir, folder.path)
    assert_matches_sql(
        JOBS[job](spark, awkward_dir, folder.path), awkward_dir, EXPECTED[job]
    )


def test_reused_work_folder_rejects_different_input_settings_or_job(
    spark, awkward_dir, sample_dir, folder
):
    JOBS["display_orders"](spark, awkward_dir, folder.path)
    for job, data_dir, settings in (
        ("display_orders", sample_dir, {}),
        ("display_orders", awkward_dir, {"on_malformed": "fail"}),
        ("order_flow_metrics", awkward_dir, {}),
    ):
        with pytest.raises(ValueError, match="take a new work_dir"):
            JOBS[job](spark, data_dir, folder.path, **settings)


@pytest.mark.parametrize("log", ["metrics", DISPLAY_ORDERS.name])
def test_metrics_recover_from_crash_at_either_write(
    spark, awkward_dir, folder, monkeypatch, log
):
    job = "order_flow_metrics"
    original_publish_as = Folder.publish_as

    def publish_or_crash(staged: Folder, target: Folder) -> None:
        if target.path.startswith((folder / log).path):
            raise OSError("simulated crash")
        original_publish_as(staged, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="simulated crash"
    ):
        patch.setattr(Folder, "publish_as", publish_or_crash)
        JOBS[job](spark, awkward_dir, folder.path)
    assert_matches_sql(
        JOBS[job](spark, awkward_dir, folder.path), awkward_dir, EXPECTED[job]
    )


def test_live_orders_resume_steps_in_one_stream_after_crash(
    spark, awkward_dir, folder, monkeypatch
):
    job, start_calls = "display_orders_live", []
    original_start = DataStreamWriter.start
    original_publish_as = Folder.publish_as

    def spy_start(writer: DataStreamWriter, **kwargs):
        start_calls.append(kwargs)
        return original_start(writer, **kwargs)

    def publish_or_crash(staged: Folder, target: Folder) -> None:
        if target.path.startswith((folder / DISPLAY_ORDERS.name).path):
            raise OSError("simulated crash")
        original_publish_as(staged, target)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(Folder, "publish_as", publish_or_crash)
        JOBS[job](spark, awkward_dir, folder.path)
    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    assert_matches_sql(
        JOBS[job](spark, awkward_dir, folder.path), awkward_dir, EXPECTED[job]
    )
    assert len(start_calls) == 1


def test_merge_preserves_inserted_status_after_log_grows(spark, tmp_path):
    write_table(tmp_path, "customer_snapshot", [("old", "Alder")])
    payload = compact(customerName="Birch")
    log = [("new", payload, 0, 1, at(1)), ("old", payload, 0, 2, at(2))]
    for length in (1, 2):
        write_table(tmp_path, "customer_log", log[:length])
        merged_df = JOBS["customer_table_merge"](
            spark, str(tmp_path), str(tmp_path / "work")
        )
    assert_same_rows(
        merged_df, [("new", "Birch", "inserted"), ("old", "Birch", "updated")]
    )


def test_incremental_merge_is_idempotent(spark, awkward_dir, folder):
    job = "display_orders_incremental"
    expected_sql = """
        SELECT record_key, customer_name FROM decoded
        WHERE topic = 'customer-events-v1' AND record_key IS NOT NULL AND status <> 'corrupt'
        QUALIFY status = 'ok' AND row_number() OVER (
            PARTITION BY record_key ORDER BY source = 'fetch' DESC, seq DESC, shard DESC) = 1
    """
    for _ in range(2):
        assert_matches_sql(
            JOBS[job](spark, awkward_dir, folder.path), awkward_dir, EXPECTED[job]
        )
        stored_df = (
            get_customer_table(folder / "customers")
            .read()
            .select("customer_id", "customer_name")
        )
        assert_same_rows(stored_df, sql_rows(awkward_dir, expected_sql))


def test_overlapping_backfills_cover_combined_range(spark, awkward_dir, folder):
    backfill = JOBS["backfill_display_orders"]
    backfill(spark, awkward_dir, folder.path, date(2025, 2, 1), date(2025, 2, 21))
    stored_df = backfill(
        spark, awkward_dir, folder.path, date(2025, 2, 15), date(2025, 2, 28)
    )
    february_sql = """
        SELECT shard, seq, ts, order_id, customer_name, utc_day, true
        FROM matched_orders WHERE date_trunc('month', utc_day) = DATE '2025-02-01'
    """
    assert_same_rows(stored_df, sql_rows(awkward_dir, february_sql))


def test_backfill_overwrites_only_partitions_in_range(spark, awkward_dir, folder):
    days = [date(2025, 1, 31), date(2025, 2, 1), date(2025, 2, 28), date(2025, 3, 1)]
    bad_rows = [
        (0, n, at(n), "o", "wrong name", day, False) for n, day in enumerate(days)
    ]
    get_daily_display_orders_table(folder).replace_days(
        create_df(spark, bad_rows, DAILY_SCHEMA)
    )

    stored_df = JOBS["backfill_display_orders"](
        spark, awkward_dir, folder.path, days[1], days[2]
    )
    february_sql = """
        SELECT shard, seq, ts, order_id, customer_name, utc_day, true
        FROM matched_orders WHERE date_trunc('month', utc_day) = DATE '2025-02-01'
    """
    assert_same_rows(
        stored_df, [bad_rows[0], bad_rows[3], *sql_rows(awkward_dir, february_sql)]
    )


def test_log_compaction_is_idempotent_and_preserves_table(spark, awkward_dir, folder):
    source_bytes = Path(awkward_dir, "customer_log.parquet").read_bytes()
    compacted_df = JOBS["customer_log_compaction"](spark, awkward_dir, folder.path)

    assert_same_rows(JOBS["customer_log_compaction"](spark, folder.path), compacted_df)
    customers_df = JOBS["customer_table"](spark, folder.path)
    assert_matches_sql(customers_df, awkward_dir, EXPECTED["customer_table"])
    assert Path(awkward_dir, "customer_log.parquet").read_bytes() == source_bytes


def test_landing_zone_deduplicates_overlapping_fetches(spark, awkward_dir, folder):
    fetch_df = read_fetch(spark, awkward_dir)
    landing = LandingZone(folder)
    for remainder in (0, 1):
        landing.land(fetch_df.filter(F.col("seq") % 3 != remainder))

    orders_sql = (
        "SELECT shard, seq FROM fetched WHERE topic = 'order-events-v1' AND readable"
    )
    stored_df = landing.log(ORDERS).read().select("shard", "seq")
    assert_same_rows(stored_df, sql_rows(awkward_dir, orders_sql))
    unreadable_sql = """
        SELECT DISTINCT b.* EXCLUDE (headers)
        FROM broker_fetch b JOIN fetched USING (topic, shard, seq) WHERE known AND NOT readable
    """
    assert_same_rows(landing.unreadable.read(), sql_rows(awkward_dir, unreadable_sql))


def test_routing_detects_duplicates_after_restart(spark, awkward_dir, folder):
    fetch_df = read_fetch(spark, awkward_dir)
    routes = RouteDestinations(folder / "routed")
    input_log = FolderLog(folder / "inbox", FETCH_SCHEMA)
    for remainder in (0, 1):
        input_log.append(
            fetch_df.filter(F.col("seq") % 3 != remainder), f"fetch-{remainder}"
        )
        drain_and_stop(
            start_routing(input_log.stream(), routes, StreamSettings(folder / "state"))
        )
    assert_matches_sql(
        routes.stored_outcomes(), awkward_dir, EXPECTED["broker_route_stream"]
    )


def test_replay_resumes_after_crash(spark, awkward_dir, folder, monkeypatch):
    table = get_customer_table(folder / "customers")
    replay = Replay(folder)
    original_upsert = table.upsert

    def upsert_and_crash(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("simulated crash")

    monkeypatch.setattr(table, "upsert", upsert_and_crash)
    replay.queue(customers=read_log(spark, awkward_dir, CUSTOMERS))
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        drain_and_stop(
            start_customer_table(replay.stream("customers"), table, replay.settings)
        )

    resumed_df = JOBS["customer_table_stream"](spark, awkward_dir, folder.path)
    assert_matches_sql(resumed_df, awkward_dir, EXPECTED["customer_table"])


@pytest.mark.parametrize(("slice_rows", "batches"), [(None, 3), (100, 6)])
def test_replay_delivers_one_slice_per_batch_in_order(
    spark, awkward_dir, folder, slice_rows, batches
):
    log_df = read_log(spark, awkward_dir, ORDERS)
    replay = Replay(folder)
    seen = []

    def collect_batch(batch):
        seen.append(collect_rows(batch.records.orderBy("seq", "shard")))

    replay.queue(slice_rows=slice_rows, orders=log_df)
    drain_and_stop(
        start_stream(replay.stream("orders"), collect_batch, replay.settings)
    )
    assert len(seen) == batches
    assert [row for batch in seen for row in batch] == collect_rows(
        log_df.orderBy("seq", "shard")
    )


def test_replay_file_count_scales_with_data_size_not_task_count(
    spark, awkward_dir, folder
):
    repartitioned_df = read_log(spark, awkward_dir, ORDERS).repartition(20)
    Replay(folder).queue(min_slices=10, orders=repartitioned_df)
    assert len(list(Path(folder.path).rglob("*.parquet"))) == 10
