"""Tests that a stream's plan size, task count and file count match its data volume."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.records import FailOnceLog, LogProducer, at, compact
from tidelog.operators.segments import row_bound_hint
from tidelog.operators.stepping import KeyedStep, apply_step_by_key
from tidelog.plans.job_logs import JobLogs, get_quarantine_log
from tidelog.plans.orders.held import (
    RELEASE_LOG_SCHEMA,
    get_held_order_state,
    start_held_orders,
)
from tidelog.plans.orders.streams import get_customer_state
from tidelog.session import session_settings
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import StreamSettings, drain_and_stop
from tidelog.topics import CUSTOMERS, ORDERS


class OrderStreamHarness:
    """Test harness that sends synthetic customers and orders to the held-orders stream."""

    def __init__(self, folder: Folder, output: FolderLog) -> None:
        self.customers = LogProducer(folder, CUSTOMERS)
        self.orders = LogProducer(folder, ORDERS)
        self.logs = JobLogs(output, get_quarantine_log(folder))
        self.state = folder / "state"

    def raise_orders(self, customer_by_seq: dict[int, str]) -> None:
        records = (
            (
                seq,
                f"o{seq}",
                compact(orderId=f"o{seq}", eventType="RAISED", customerId=customer),
            )
            for seq, customer in customer_by_seq.items()
        )
        self.orders.send(*records)

    def add_customers(self, customer_by_seq: dict[int, str]) -> None:
        self.customers.send(
            *((seq, customer, "{}") for seq, customer in customer_by_seq.items())
        )

    def run(self) -> None:
        streams = self.customers.log.stream(), self.orders.log.stream()
        drain_and_stop(
            start_held_orders(*streams, self.logs, StreamSettings(self.state))
        )


@pytest.mark.usefixtures("tiny_segments")
def test_hot_key_release_does_not_duplicate_upstream_plans(folder, capsys):
    class ExplainOnAppendLog(FolderLog):
        def append(self, rows, load, once_written=None):
            rows.explain()
            super().append(rows, load, once_written)

    output = ExplainOnAppendLog(folder / "output", RELEASE_LOG_SCHEMA)
    harness = OrderStreamHarness(folder, output)
    harness.raise_orders(dict.fromkeys([*range(1, 41), 200], "hot"))
    harness.add_customers(dict.fromkeys(range(100, 140), "hot"))
    harness.run()

    window_count = capsys.readouterr().out.count("Window [")
    assert window_count == 2
    expected = [*((seq, at(100), seq) for seq in range(1, 41)), (200, None, None)]
    assert_same_rows(output.read().select("seq", "released_at", "release_no"), expected)


def test_small_batch_file_count_is_independent_of_shuffle_partitions(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    output = FolderLog(folder / "output", RELEASE_LOG_SCHEMA)
    harness = OrderStreamHarness(folder, output)
    harness.add_customers({n: f"c{n}" for n in range(20 * cores)})
    harness.raise_orders({n: f"c{n}" for n in range(40 * cores)})
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(10 * cores)}):
        harness.run()

    for table in (
        output,
        get_held_order_state(harness.state),
        get_customer_state(harness.state),
    ):
        file_count = len(table.read().inputFiles())
        assert file_count <= 2 * cores
        assert table.read().count() == 20 * cores


def test_failed_release_is_retried_and_leaves_no_scratch_files(folder):
    output = FailOnceLog(folder / "output", RELEASE_LOG_SCHEMA)
    harness = OrderStreamHarness(folder, output)
    harness.raise_orders({1: "late", 2: "late"})
    harness.run()

    harness.add_customers({3: "late"})
    output.fail = "before"
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        harness.run()
    harness.run()
    assert_same_rows(output.read().select("seq", "release_no"), [(1, 1), (2, 2)])
    assert get_held_order_state(harness.state).read().isEmpty()
    assert (harness.state / "scratch").names() == []


def test_step_uses_fewer_partitions_only_with_small_row_bound_hint(spark):
    cores = spark.sparkContext.defaultParallelism
    step = KeyedStep(lambda state, record: (state, None), "int", "n int")

    def count_partitions() -> int:
        return apply_step_by_key(
            spark.range(10), ["id"], step, ["id"]
        ).rows.rdd.getNumPartitions()

    with session_settings(spark, {"spark.sql.shuffle.partitions": str(10 * cores)}):
        assert count_partitions() == 10 * cores
        with row_bound_hint(spark, 10**12):
            assert count_partitions() == 10 * cores
        with row_bound_hint(spark, 10):
            assert count_partitions() == cores


def test_replay_slices_large_balanced_input_without_shuffle(spark, folder):
    cores = spark.sparkContext.defaultParallelism
    log_df = spark.range(0, 70_000 * cores, numPartitions=cores).select(
        (F.col("id") % 70_000).alias("seq"), F.spark_partition_id().alias("task")
    )
    replay = Replay(folder, "seq bigint, task int")
    replay.queue(min_slices=2, orders=log_df)
    replay.deliver_after(0)

    delivered_df = replay.inbox("orders").read()
    writer_partition = F.regexp_extract(F.input_file_name(), r"/part-(\d+)", 1).cast(
        "int"
    )
    counts_df = delivered_df.groupBy("task", writer_partition).count()
    assert_same_rows(counts_df, [(task, task, 70_000) for task in range(cores)])
