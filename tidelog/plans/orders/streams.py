"""Streaming version of the order job, which keeps live customers as its state."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.codec import (
    CORRUPT,
    OnMalformed,
    decode,
    encode,
    has_status,
    is_change,
    get_rejected_records,
)
from tidelog.operators.running import running_max, with_running_aggregates
from tidelog.operators.tables import latest_by_key
from tidelog.plans.customers.changes import (
    extract_customer_changes,
    with_effective_time,
)
from tidelog.plans.job_logs import JobLogs, RunLog, get_quarantine_log
from tidelog.plans.orders.display import (
    DISPLAY_COLUMNS,
    is_raised,
    match_customers,
    filter_customer_job_records,
    filter_order_job_records,
    extract_raised_orders,
    read_order_job_inputs,
)
from tidelog.scratch import guard_work_dir, materialize, get_work_folder
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.streaming.counts import with_batch_running_counts, aggregate_running_totals
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import (
    MicroBatch,
    StreamSettings,
    drain_and_stop,
    finishing,
)
from tidelog.streaming.state import (
    StateTable,
    get_state_table,
    start_with_state_table,
    start_with_state,
)
from tidelog.topics import (
    CUSTOMERS,
    DISPLAY_ORDERS,
    LOG_COLUMNS,
    LOG_ORDER,
    ORDERS,
    Field,
    Topic,
)

RESTART_AT = datetime(2025, 2, 15, tzinfo=UTC)

_CUSTOMER_TYPE = "struct<customer_name: string>"

CUSTOMER_ORDER_COUNTS = Topic(
    "customer-order-count-events-v1",
    (
        *DISPLAY_ORDERS.fields,
        Field("customerId", "customer_id"),
        Field("count", "order_count", "bigint"),
    ),
)


def start_display_orders(
    customer_stream: DataFrame,
    order_stream: DataFrame,
    logs: JobLogs,
    settings: StreamSettings,
    on_malformed: str = OnMalformed.SKIP,
    key: str = "order_id",
    *,
    in_processing_order: bool = False,
    metrics: FolderLog | None = None,
) -> StreamingQuery:
    """Run the order job on streams of the customer log and the order log.

    Across micro-batches, records are processed in arrival order, and late data is never dropped.
    Within a micro-batch they are processed in event-time order, as in the batch job.
    `in_processing_order` ignores event time and applies a batch's customer changes before its
    orders.

    The output is keyed by the column `key`. `metrics` receives each micro-batch's counts by stage.
    """

    def publish(batch: MicroBatch, known_customers: DataFrame) -> None:
        batch.append(logs.quarantine, get_rejected_records(batch.records))
        changes = extract_customer_changes(batch.records.filter("is_customer"))
        if in_processing_order:
            latest_changes = latest_by_key(changes, ["customer_id"])
            timed_changes = latest_changes.withColumn(
                "effect_ts", F.lit(None).cast("timestamp")
            )
            known_customers = known_customers.join(
                latest_changes, "customer_id", "left_anti"
            )
        else:
            timed_changes = batch.cache(with_effective_time(changes))
        matched = match_customers(
            extract_raised_orders(batch.records), timed_changes, known_customers
        )
        encoded = encode(matched, DISPLAY_ORDERS, key)
        batch.publish(logs.output, encoded, "orders_published", metrics)

    return start_with_customer_state(
        customer_stream, order_stream, publish, settings, on_malformed
    )


def start_with_customer_state(
    customer_stream: DataFrame,
    order_stream: DataFrame,
    handler: Callable[[MicroBatch, DataFrame], None],
    settings: StreamSettings,
    on_malformed: str = OnMalformed.SKIP,
) -> StreamingQuery:
    """Maintain live customer state and call `handler(batch, known_customers)` per micro-batch.

    The batch contains the decoded customer changes, raised orders and rejected records, with
    `is_customer` set on rows from the customer log. `known_customers` contains the pre-batch state
    of the customers referenced by the batch's orders.
    """
    customers = filter_customer_job_records(
        decode(customer_stream, CUSTOMERS, on_malformed)
    )
    orders = filter_order_job_records(decode(order_stream, ORDERS, on_malformed))
    combined = customers.withColumn("is_customer", F.lit(True)).unionByName(
        orders, allowMissingColumns=True
    )

    def apply_batch(batch: MicroBatch, previous_state: DataFrame) -> DataFrame:
        handler(batch, previous_state.select("customer_id", "value.customer_name"))
        changes = extract_customer_changes(batch.records.filter("is_customer"))
        state_value = F.when(F.col("live"), F.struct("customer_name")).alias("value")
        return latest_by_key(changes, ["customer_id"]).select(
            "customer_id", state_value
        )

    def get_lookup_keys(records: DataFrame) -> DataFrame:
        return extract_raised_orders(records).select("customer_id")

    is_customer = F.isnotnull("is_customer")
    is_corrupt = has_status(CORRUPT)
    stages = {
        "customers_corrupt": is_customer & is_corrupt,
        "customer_changes": is_customer & is_change(),
        "orders_corrupt": ~is_customer & is_corrupt,
        "orders_raised": is_raised(),
    }
    return start_with_state_table(
        combined, get_lookup_keys, _CUSTOMER_TYPE, apply_batch, settings, stages
    )


def get_customer_state(state_folder: Folder) -> StateTable:
    """Return the order stream's state table of live customers under `state_folder`."""
    return get_state_table(state_folder, {"customer_id": "string"}, _CUSTOMER_TYPE)


def start_order_counts(
    orders_by_customer: DataFrame, output: FolderLog, settings: StreamSettings
) -> StreamingQuery:
    """Publish each customer's running order count by time, from display orders keyed by customer."""
    key = ["customer_id"]
    orders = decode(orders_by_customer, DISPLAY_ORDERS).select(
        *DISPLAY_COLUMNS, F.col("record_key").alias("customer_id")
    )

    def publish(batch: MicroBatch, totals: DataFrame) -> None:
        order_counts = with_batch_running_counts(
            batch.records, totals, key, "order_count", ["ts", *LOG_ORDER]
        )
        batch.append(output, encode(order_counts, CUSTOMER_ORDER_COUNTS, "customer_id"))

    return start_with_state(
        orders, aggregate_running_totals(orders, key, "order_count"), publish, settings
    )


def read_time_aligned_logs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the `customers` and `orders` logs with a `due` timestamp for replay.

    `due` is a customer change's effective time or an order's `ts`. Splitting a replay by `due`
    makes the streaming results match the batch job exactly.
    """
    customer_log, order_log = read_order_job_inputs(spark, data_dir)
    change_ts = F.when(is_change(), F.col("ts")).alias("change_ts")
    customers = materialize(
        decode(customer_log, CUSTOMERS).select(*LOG_COLUMNS, change_ts)
    )
    timed_customers = with_running_aggregates(
        customers, ["record_key"], LOG_ORDER, effect_ts=running_max("change_ts")
    )
    return {
        "customers": timed_customers.withColumn("due", F.coalesce("effect_ts", "ts")),
        "orders": order_log.withColumn("due", F.col("ts")),
    }


@guard_work_dir("customer_log", "order_log")
def display_orders_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay both logs through the order stream and return the published display orders."""
    replay = Replay(get_work_folder(spark, work_dir))
    replay.queue(by=F.unix_micros("due"), **read_time_aligned_logs(spark, data_dir))
    logs = JobLogs.under(replay.folder, DISPLAY_ORDERS)
    customers = replay.stream("customers")
    orders = replay.stream("orders")
    drain_and_stop(start_display_orders(customers, orders, logs, replay.settings))
    return decode(logs.output.read(), DISPLAY_ORDERS).select(
        *DISPLAY_COLUMNS, "payload"
    )


@guard_work_dir("customer_log", "order_log")
def display_orders_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    restart_at: datetime = RESTART_AT,
) -> DataFrame:
    """Simulate an upgrade of the order stream: stop it, add a stateless step, and restart it.

    State is identified by the checkpoint folder rather than by a step's position in the job, so
    the second run recovers all customers. `run_no` identifies the run that published each order.
    """
    work_folder = get_work_folder(spark, work_dir)
    replay = Replay(work_folder)
    inputs = read_time_aligned_logs(spark, data_dir)
    is_before_restart = F.col("due") < F.lit(restart_at)
    for run_no, run_filter in ((1, is_before_restart), (2, ~is_before_restart)):
        run_inputs = {name: log.filter(run_filter) for name, log in inputs.items()}
        replay.queue(
            f"run-{run_no}", by=F.unix_micros("due"), min_slices=1, **run_inputs
        )
        customers = replay.stream("customers")
        orders = replay.stream("orders")
        if run_no == 2:
            customers = _validate_positions(customers)
        logs = JobLogs(
            RunLog(work_folder / DISPLAY_ORDERS.name, run_no),
            get_quarantine_log(work_folder),
        )
        drain_and_stop(start_display_orders(customers, orders, logs, replay.settings))
    return decode(logs.output.read(), DISPLAY_ORDERS).select(*DISPLAY_COLUMNS, "run_no")


@guard_work_dir("customer_log", "order_log")
def customer_order_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Chain two streams through a log: enrich orders, then add a running count per customer."""
    work_folder = get_work_folder(spark, work_dir)
    enriched_log = FolderLog(work_folder / "display-orders-by-customer")
    count_log = FolderLog(work_folder / CUSTOMER_ORDER_COUNTS.name)
    replay = Replay(work_folder / "enrich")
    replay.queue(by=F.unix_micros("due"), **read_time_aligned_logs(spark, data_dir))

    customers = replay.stream("customers")
    orders = replay.stream("orders")
    logs = JobLogs(enriched_log, get_quarantine_log(work_folder))
    count_settings = StreamSettings(work_folder / "count/state")
    with finishing(
        start_order_counts(enriched_log.stream(), count_log, count_settings)
    ):
        drain_and_stop(
            start_display_orders(
                customers, orders, logs, replay.settings, key="customer_id"
            )
        )
    order_counts = decode(count_log.read(), CUSTOMER_ORDER_COUNTS)
    return order_counts.select(*DISPLAY_COLUMNS, "customer_id", "order_count")


def _validate_positions(records: DataFrame) -> DataFrame:
    """Pass records through unchanged, failing the query on a null `shard` or `seq`."""
    has_position = F.isnotnull("shard") & F.isnotnull("seq")
    return records.filter(
        F.isnull(F.assert_true(has_position, "record without shard or seq"))
    )
