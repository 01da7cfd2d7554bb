"""Current-state tables for orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.codec import OK, decode, has_status, is_change
from tidelog.operators.lookup import as_of_join, build_version_table
from tidelog.operators.segments import with_slices
from tidelog.operators.tables import latest_by_key
from tidelog.plans.customers.table import customer_table
from tidelog.plans.orders.display import (
    DISPLAY_COLUMNS,
    match_customers,
    read_lookup_inputs,
)
from tidelog.scratch import (
    guard_work_dir,
    materialize,
    materialize_all,
    get_work_folder,
)
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.inputs import read_log
from tidelog.sources.keyed_table import KeyedTable
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import (
    MicroBatch,
    StreamSettings,
    drain_and_stop,
    finishing,
    start_stream,
)
from tidelog.streaming.state import start_with_state_table
from tidelog.topics import LOG_ORDER, ORDERS, ORIGIN_COLUMNS, UPDATED

DISPLAY_TABLE_SCHEMA = (
    "order_id string, customer_name string, ts timestamp, times_published bigint"
)
OPEN_ORDERS_SCHEMA = "customer_id string, open_orders bigint"


def extract_order_changes(order_log: DataFrame) -> DataFrame:
    """Extract order upserts and deletes, identified by record key. `live` is false for a delete."""
    return (
        decode(order_log, ORDERS)
        .filter(is_change())
        .select(
            F.col("record_key").alias("order_key"),
            "event_type",
            "customer_id",
            has_status(OK).alias("live"),
            *ORIGIN_COLUMNS,
        )
    )


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each non-deleted order, with its customer's current name."""
    changes = extract_order_changes(read_log(spark, data_dir, ORDERS)).drop("ts")
    orders, customers = materialize_all(
        latest_by_key(changes, ["order_key"]).filter("live"),
        build_version_table(
            customer_table(spark, data_dir), "customer_id", ["customer_name"]
        ),
    )
    return as_of_join(orders, "customer_id", customer=customers).select(
        "order_key",
        "event_type",
        "customer_id",
        F.isnotnull("customer").alias("customer_found"),
        "customer.customer_name",
    )


def upsert_display_orders(table: KeyedTable, orders: DataFrame, load_name: str) -> None:
    """Upsert display orders into `table`. All must be later in the log than previous loads."""
    latest_values = F.max_by(F.struct("customer_name", "ts"), F.struct(*LOG_ORDER))
    updates = (
        orders.groupBy("order_id")
        .agg(latest_values.alias("last"), F.count("*").alias("times_published"))
        .select("order_id", "last.*", "times_published")
    )
    table.accumulate(updates, load_name, counters=["times_published"])


@guard_work_dir("customer_log", "order_log")
def display_order_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the display orders in `loads` batches into a table with one row per order."""
    folder = get_work_folder(spark, work_dir) / "display-orders"
    table = KeyedTable(folder, DISPLAY_TABLE_SCHEMA, ["order_id"])
    matched_orders = match_customers(*read_lookup_inputs(spark, data_dir))
    sliced_orders = with_slices(
        materialize(matched_orders.select(*DISPLAY_COLUMNS)), F.col("seq"), loads
    )
    for index in range(loads):
        upsert_display_orders(
            table, sliced_orders.filter(F.col("slice") == index), f"part-{index}"
        )
    return table.read()


def start_open_order_deltas(
    order_stream: DataFrame, changelog: FolderLog, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that appends each micro-batch's per-customer open order deltas to `changelog`.

    The state maps each open order to its customer, so that customer's count can be decremented
    when the order is raised, deleted or reassigned.
    """
    open_order_customer = F.when(
        F.col("event_type") == UPDATED, F.col("customer_id")
    ).alias("open_for")
    changes = extract_order_changes(order_stream).select(
        "order_key", open_order_customer, *LOG_ORDER
    )

    def write_deltas(batch: MicroBatch, previous_state: DataFrame) -> DataFrame:
        changed_orders = batch.cache(
            latest_by_key(batch.records, ["order_key"])
            .join(previous_state, "order_key", "left")
            .filter(~F.col("open_for").eqNullSafe(F.col("value")))
        )
        order_deltas = F.stack(F.lit(2), "value", F.lit(-1), "open_for", F.lit(1))
        customer_deltas = (
            changed_orders.select(order_deltas.alias("customer_id", "step"))
            .dropna()
            .groupBy("customer_id")
            .agg(F.sum("step").alias("open_orders"))
        )
        batch.append(changelog, customer_deltas.filter(F.col("open_orders") != 0))
        return changed_orders.select("order_key", F.col("open_for").alias("value"))

    return start_with_state_table(
        changes, lambda df: df.select("order_key"), "string", write_deltas, settings
    )


def start_open_order_counts(
    deltas: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that sums deltas per customer into `table`, deleting counts that reach zero."""

    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(batch.records, batch.load, delete_where=F.col("open_orders") == 0)

    counts = deltas.groupBy("customer_id").agg(
        F.sum("open_orders").alias("open_orders")
    )
    return start_stream(counts, upsert_batch, settings)


@guard_work_dir("order_log")
def open_orders_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the order log into a table of open (UPDATED) order counts per customer."""
    work_folder = get_work_folder(spark, work_dir)
    changelog = FolderLog(work_folder / "open-order-moves", OPEN_ORDERS_SCHEMA)
    table = KeyedTable(work_folder / "open-orders", OPEN_ORDERS_SCHEMA, ["customer_id"])
    replay = Replay(work_folder / "move")
    replay.queue(orders=read_log(spark, data_dir, ORDERS))

    count_settings = StreamSettings(work_folder / "count/state")
    with finishing(start_open_order_counts(changelog.stream(), table, count_settings)):
        drain_and_stop(
            start_open_order_deltas(replay.stream("orders"), changelog, replay.settings)
        )
    return table.read()
