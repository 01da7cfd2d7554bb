"""Streaming order job that buffers orders with a missing customer until that customer arrives.

Held orders are stored in buckets (the `shelf` column), each covering one customer, one micro-batch
and a short sequence range of one shard. This bounds the size of a state row, regardless of how
many orders are waiting for a customer.
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.codec import decode, encode, get_rejected_records
from tidelog.operators.lookup import as_of_join, build_version_table
from tidelog.operators.stepping import KeyedStep, apply_step_by_key
from tidelog.operators.tables import running_count
from tidelog.plans.customers.changes import (
    extract_customer_changes,
    with_effective_time,
)
from tidelog.plans.job_logs import JobLogs, get_quarantine_log
from tidelog.plans.orders.display import (
    DISPLAY_COLUMNS,
    build_customer_versions,
    extract_raised_orders,
)
from tidelog.plans.orders.streams import (
    read_time_aligned_logs,
    start_with_customer_state,
)
from tidelog.scratch import guard_work_dir, get_work_folder
from tidelog.session import SideJobs
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import MicroBatch, StreamSettings, drain_and_stop
from tidelog.streaming.state import StateTable, filter_by_keys, get_state_table
from tidelog.topics import DISPLAY_ORDERS, LOG_ORDER, LOG_SCHEMA, ORIGIN_COLUMNS

RELEASE_LOG_SCHEMA = f"{LOG_SCHEMA}, released_at timestamp, release_no bigint"

_BUCKET_KEY = ["customer_id", "shelf"]
_SEQS_PER_BUCKET = 1024
_ORDER_TYPE = "struct<shard: int, seq: bigint, ts: timestamp, order_id: string>"


def hold_or_release(held: list | None, record: Any) -> tuple[list | None, list[tuple]]:
    """Buffer an order without emitting it, or emit all buffered orders on a customer arrival."""
    if record.order:
        return [*(held or []), record.order], []
    return None, [(order,) for order in held or []]


HOLD_STEP = KeyedStep(
    hold_or_release, f"array<{_ORDER_TYPE}>", f"freed {_ORDER_TYPE}", ["order"]
)


def get_held_order_state(state_folder: Folder) -> StateTable:
    """Return the state table of held-order buckets under `state_folder`."""
    key_types = dict(zip(_BUCKET_KEY, ("string", "bigint"), strict=True))
    return get_state_table(state_folder / "held", key_types, HOLD_STEP.state_type)


def start_held_orders(
    customer_stream: DataFrame,
    order_stream: DataFrame,
    logs: JobLogs,
    settings: StreamSettings,
    step: KeyedStep = HOLD_STEP,
) -> StreamingQuery:
    """Publish orders with a live customer immediately, and route the rest through `step`.

    The step receives a bucket's orders and the customer changes that release them, in time order.
    """
    held_state = get_held_order_state(settings.state)

    def load_buckets(arrivals: DataFrame, batch: MicroBatch) -> DataFrame:
        buckets = held_state.read(before=batch.load)
        return batch.store(
            filter_by_keys(buckets, arrivals.select("customer_id"), "left_semi")
        )

    def publish(batch: MicroBatch, known_customers: DataFrame) -> None:
        batch.append(logs.quarantine, get_rejected_records(batch.records))
        with SideJobs(batch.records.sparkSession) as jobs:
            customers_future = jobs.start(batch.store, known_customers)
            raw_changes = extract_customer_changes(batch.records.filter("is_customer"))
            changes = batch.store(with_effective_time(raw_changes))
            arrivals = changes.filter("live")
            buckets_future = jobs.start(load_buckets, arrivals, batch)
            customers = build_customer_versions(changes, customers_future.result())
            orders = batch.store(
                _lookup_customers(extract_raised_orders(batch.records), customers)
            )

        buckets = buckets_future.result()
        events = _build_bucket_events(
            orders.filter("NOT live"), buckets, arrivals, batch.number
        )
        sort_cols = ["time", "is_order", *LOG_ORDER]
        result = apply_step_by_key(
            events, _BUCKET_KEY, step, sort_cols, buckets
        ).kept_by(batch.store)
        batch.start(held_state.update, result.closing, batch.load)

        released = result.emitted.select("customer_id", "freed.*", "arrival.*")
        release_key = ["customer_id", "released_at"]
        numbered = running_count(
            released, release_key, "release_no", ["ts", *LOG_ORDER]
        )
        matched = orders.filter("live").select(*DISPLAY_COLUMNS)
        published = numbered.unionByName(matched, allowMissingColumns=True)
        batch.append(logs.output, encode(published, DISPLAY_ORDERS, "order_id"))

    return start_with_customer_state(customer_stream, order_stream, publish, settings)


def _lookup_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's `live` flag and `customer_name` as of each order's timestamp."""
    joined = as_of_join(orders, "customer_id", F.col("ts"), found=customers)
    is_live = F.col("found.live").eqNullSafe(True)
    return joined.select(*orders.columns, is_live.alias("live"), "found.customer_name")


def _build_bucket_events(
    unmatched_orders: DataFrame,
    stored_buckets: DataFrame,
    arrivals: DataFrame,
    batch_number: int,
) -> DataFrame:
    """Union the new orders to hold with the next customer arrivals after each bucket's orders."""
    seq_range = F.floor(F.col("seq") / _SEQS_PER_BUCKET)
    new_orders = unmatched_orders.select(
        "customer_id",
        F.xxhash64(F.lit(batch_number), "shard", seq_range).alias("shelf"),
        F.col("ts").alias("time"),
        *LOG_ORDER,
        F.struct(*ORIGIN_COLUMNS, "order_id").alias("order"),
    )
    stored_keys = stored_buckets.select(*_BUCKET_KEY, F.col("shelf").alias("seq"))
    pending = new_orders.drop("order").unionByName(
        stored_keys, allowMissingColumns=True
    )
    value_cols = ["customer_name", F.col("effect_ts").alias("released_at")]
    versions = build_version_table(
        arrivals, "customer_id", value_cols, since=F.col("effect_ts")
    )
    releases = (
        as_of_join(
            pending, "customer_id", F.col("time"), upcoming=True, arrival=versions
        )
        .filter(F.isnotnull("arrival"))
        .select(*_BUCKET_KEY, F.col("arrival.released_at").alias("time"), "arrival")
        .distinct()
    )
    events = new_orders.unionByName(releases, allowMissingColumns=True)
    return events.withColumn("is_order", F.isnotnull("order"))


@guard_work_dir("customer_log", "order_log")
def held_orders_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the order job, holding unmatched orders until their customer arrives.

    `released_at` is the effective time of the change that triggered the release, and `release_no`
    numbers the orders within that release. Both are null for orders published immediately.
    """
    work_folder = get_work_folder(spark, work_dir)
    output = FolderLog(work_folder / DISPLAY_ORDERS.name, RELEASE_LOG_SCHEMA)
    replay = Replay(work_folder)
    replay.queue(by=F.unix_micros("due"), **read_time_aligned_logs(spark, data_dir))
    streams = replay.stream("customers"), replay.stream("orders")
    drain_and_stop(
        start_held_orders(
            *streams, JobLogs(output, get_quarantine_log(work_folder)), replay.settings
        )
    )
    published = decode(output.read(), DISPLAY_ORDERS)
    return published.select(*DISPLAY_COLUMNS, "released_at", "release_no")
