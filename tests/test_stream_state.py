"""Tests for streaming state across micro-batches, restarts and recomputation."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.records import LogProducer, at, compact, create_df
from tidelog.operators.stepping import KeyedStep
from tidelog.plans.logins.activity import HOURLY_SCHEMA, start_hourly_logins
from tidelog.plans.logins.counts import USER_KEY, decode_login_records, logins
from tidelog.plans.orders.current import (
    OPEN_ORDERS_SCHEMA,
    open_orders_stream,
    start_open_order_counts,
    start_open_order_deltas,
)
from tidelog.plans.orders.held import get_held_order_state, held_orders_stream
from tidelog.plans.orders.resends import start_resend_deduplication
from tidelog.plans.orders.streams import display_orders_stream, get_customer_state
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.keyed_table import KeyedTable
from tidelog.streaming.counts import with_batch_running_counts, aggregate_running_totals
from tidelog.streaming.runner import StreamSettings, drain_and_stop
from tidelog.streaming.state import (
    get_state_table,
    start_with_state_table,
    start_with_state,
)
from tidelog.streaming.steps import start_keyed_step
from tidelog.topics import LOG_SCHEMA, LOGINS, ORDERS


@pytest.fixture
def settings(folder) -> StreamSettings:
    return StreamSettings(folder / "state")


def test_resends_are_deduplicated_after_restart(spark, folder, settings):
    contents = [
        ("a", "b:c", 0),
        ("a:b", "c", 0),
        (None, "a", 0),
        ("a", None, 0),
        ("a", "", 0),
    ]
    originals = [
        (ORDERS.name, 1, seq, at(ts), *fields)
        for seq, (*fields, ts) in enumerate(contents)
    ]
    duplicates = [(topic, 0, seq + 10, *rest) for topic, _, seq, *rest in originals]
    later_record = (ORDERS.name, 0, 20, at(0.000001), "a", "b:c")

    input_log = FolderLog(folder / "inbox")
    output = FolderLog(folder / "clean")
    for load_name, records in (
        ("first", originals),
        ("second", [*duplicates, later_record]),
    ):
        input_log.append(create_df(spark, records, LOG_SCHEMA), load_name)
        drain_and_stop(start_resend_deduplication(input_log.stream(), output, settings))
    assert_same_rows(output.read(), [*originals, later_record])


def test_open_orders_are_retracted_when_reassigned_raised_or_deleted(folder, settings):
    orders = LogProducer(folder, ORDERS)
    deltas = FolderLog(folder / "moves", OPEN_ORDERS_SCHEMA)
    table = KeyedTable(folder / "open", OPEN_ORDERS_SCHEMA, ["customer_id"])

    def send_and_count(*records: tuple) -> dict[str, int]:
        orders.send(*records)
        drain_and_stop(start_open_order_deltas(orders.log.stream(), deltas, settings))
        drain_and_stop(
            start_open_order_counts(
                deltas.stream(), table, StreamSettings(folder / "counts")
            )
        )
        return dict(collect_rows(table.read()))

    update_a, update_b = (
        compact(eventType="UPDATED", customerId=customer) for customer in "ab"
    )
    assert send_and_count(
        (1, "o1", update_a), (2, "o2", update_a), (3, "o3", update_b)
    ) == {"a": 2, "b": 1}
    raised = compact(eventType="RAISED", customerId="a")
    assert send_and_count((4, "o1", update_b), (5, "o2", raised), (6, "o3", None)) == {
        "b": 1
    }


def test_state_is_one_parquet_table_of_current_values(spark, folder, settings):
    schema = "key string, value bigint"
    input_log = FolderLog(folder / "inbox", schema)
    loads = {
        "first": [("kept", 1), ("changed", 2), ("removed", 3), (None, 4)],
        "second": [("changed", 5), ("removed", None), ("unknown", None), (None, 6)],
    }

    def select_keys(df):
        return df.select("key")

    def update_state(batch, initial_df):
        return batch.records

    for load_name, rows in loads.items():
        input_log.append(create_df(spark, rows, schema), load_name)
        drain_and_stop(
            start_with_state_table(
                input_log.stream(), select_keys, "bigint", update_state, settings
            )
        )
    snapshots = get_state_table(settings.state, {"key": "string"}, "bigint").folder
    latest_df = spark.read.parquet((snapshots / snapshots.names()[-1]).path)
    assert_same_rows(latest_df, [("kept", 1), ("changed", 5), (None, 6)])


def test_run_deletes_only_its_own_stale_snapshots(spark, folder):
    for load_ids in ([0], [1, 2, 3]):
        state = get_state_table(folder, {"key": "int"}, "int")
        for n in load_ids:
            state.update(create_df(spark, [(n, n)], "key int, value int"), f"load{n}")
    assert [name.partition("-")[2] for name in state.folder.names()] == [
        "load0",
        "load2",
        "load3",
    ]
    assert_same_rows(state.read(before="load3"), [(0, 0), (1, 1), (2, 2)])


def test_legacy_state_format_is_rejected_not_treated_as_empty(folder):
    (folder / "remembered/000000000000-inherited").create()
    with pytest.raises(ValueError, match="earlier format"):
        get_customer_state(folder)


def test_order_stream_state_matches_live_customers(spark, awkward_dir, folder):
    display_orders_stream(spark, awkward_dir, folder.path)
    state_df = (
        get_customer_state(folder / "state").read().select("customer_id", "value.*")
    )
    expected_sql = "SELECT customer_id, customer_name FROM last_changes WHERE live"
    assert_same_rows(state_df, sql_rows(awkward_dir, expected_sql))


def test_open_order_stream_state_matches_open_orders(spark, awkward_dir, folder):
    open_orders_stream(spark, awkward_dir, folder.path)
    state_df = get_state_table(
        folder / "move/state", {"order_key": "string"}, "string"
    ).read()
    expected_sql = """
        SELECT record_key, customer_id FROM last_order_changes
        WHERE event_type = 'UPDATED' AND customer_id IS NOT NULL
    """
    assert_same_rows(state_df, sql_rows(awkward_dir, expected_sql))


def test_held_order_state_contains_only_pending_orders(spark, awkward_dir, folder):
    published = set(
        collect_rows(
            held_orders_stream(spark, awkward_dir, folder.path)["shard", "seq"]
        )
    )
    held_df = get_held_order_state(folder / "state").read().selectExpr("inline(value)")
    raised = set(sql_rows(awkward_dir, "SELECT shard, seq FROM raised_orders"))
    assert_same_rows(held_df.select("shard", "seq"), list(raised - published))


def test_late_logins_update_their_event_time_window(spark, folder, settings):
    input_log = FolderLog(folder / "inbox")
    table = KeyedTable(folder / "hours", HOURLY_SCHEMA, ["hour_start"])
    loads = {
        "early": [(1, 10, "u1"), (2, 900_000, "u1")],
        "late": [(3, 5, "u1"), (4, 5, "u2")],
    }
    for load_name, records in loads.items():
        rows = [
            (LOGINS.name, 0, seq, at(time), user, "{}") for seq, time, user in records
        ]
        input_log.append(create_df(spark, rows, LOG_SCHEMA), load_name)
        drain_and_stop(start_hourly_logins(input_log.stream(), table, settings))
    assert_same_rows(table.read(), [(at(0), 3, 2), (at(900_000), 1, 1)])


def test_cache_eviction_does_not_update_state_twice(spark, folder, settings):
    producer = LogProducer(folder, LOGINS)
    output = FolderLog(folder / "output", "seq bigint, n bigint")

    def clear_cache_and_publish(batch, totals_df):
        spark.catalog.clearCache()
        batch.append(
            output, with_batch_running_counts(batch.records, totals_df, USER_KEY, "n")
        )

    for seq in (1, 3):
        producer.send((seq, "u1", "{}"), (seq + 1, "u1", "{}"))
        events_df = logins(decode_login_records(producer.log.stream()))
        totals_df = aggregate_running_totals(events_df, USER_KEY, "n")
        drain_and_stop(
            start_with_state(events_df, totals_df, clear_cache_and_publish, settings)
        )
    assert_same_rows(output.read(), [(n, n) for n in (1, 2, 3, 4)])


def test_task_failing_mid_key_retries_from_same_state(folder, settings):
    producer = LogProducer(folder, LOGINS)
    output = FolderLog(folder / "output", "seq bigint, n bigint")
    failure_marker = Path(folder.path, "has-died")

    def count_and_fail_once(count, login):
        if login.seq == 4 and not failure_marker.exists():
            failure_marker.touch()
            raise OSError("simulated loss of a task")
        return (count or 0) + 1, ((count or 0) + 1,)

    def publish(batch, emitted_df):
        batch.append(output, emitted_df)

    step = KeyedStep(count_and_fail_once, "bigint", "n bigint", ["seq"])
    for seq in (1, 3):
        producer.send((seq, "u1", "{}"), (seq + 1, "u1", "{}"))
        drain_and_stop(
            start_keyed_step(
                producer.log.stream(), ["record_key"], step, publish, settings
            )
        )
    assert failure_marker.exists()
    assert_same_rows(output.read(), [(n, n) for n in (1, 2, 3, 4)])
