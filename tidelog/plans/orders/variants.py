"""Variants of the order job with different initial state and time semantics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.codec import OK, decode, has_status, is_change
from tidelog.operators.running import running_max, with_running_aggregates
from tidelog.plans.customers.changes import (
    extract_customer_changes,
    read_customer_changes,
)
from tidelog.plans.customers.table import apply_changes, get_customer_table
from tidelog.plans.job_logs import JobLogs
from tidelog.plans.logs.ingest import LandingZone
from tidelog.plans.orders.display import (
    DISPLAY_COLUMNS,
    has_both_ids,
    is_raised,
    match_customers,
    publish_display_orders,
    read_lookup_inputs,
    read_order_job_inputs,
)
from tidelog.scratch import materialize, get_work_folder
from tidelog.session import SideJobs
from tidelog.sources.folder_log import FULL_LOAD
from tidelog.sources.inputs import read_customer_snapshot, read_fetch
from tidelog.sources.keyed_table import KeyedTable
from tidelog.topics import CUSTOMERS, DISPLAY_ORDERS, ORDERS, ORIGIN_COLUMNS


def display_orders_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display orders, bootstrapping from the snapshot for customers that predate the log.

    The snapshot applies until a customer's first change. `name_source` is 'snapshot' or 'log'.
    """
    orders, changes = read_lookup_inputs(spark, data_dir)
    matched = match_customers(
        orders, changes, known=read_customer_snapshot(spark, data_dir)
    )
    name_source = F.when(F.isnull("effect_ts"), "snapshot").otherwise("log")
    return matched.select(*DISPLAY_COLUMNS, name_source.alias("name_source"))


def display_orders_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build display orders, joining each order to its customer as of the order's arrival time.

    A record's arrival time is inferred as the running maximum of `ts` within its shard.
    """
    customer_log, order_log = read_order_job_inputs(spark, data_dir)
    change = F.struct(
        F.col("record_key").alias("customer_id"),
        "customer_name",
        has_status(OK).alias("live"),
    )
    order = F.when(is_raised() & has_both_ids(), F.struct("order_id", "customer_id"))
    with SideJobs(spark) as jobs:
        customers = decode(customer_log, CUSTOMERS)
        changes_future = jobs.start(
            _select_with_arrival_time,
            customers,
            F.when(is_change(), change),
            "effect_ts",
        )
        orders = _select_with_arrival_time(
            decode(order_log, ORDERS), order, "arrived_at"
        )
    matched = match_customers(orders, changes_future.result(), at="arrived_at")
    return matched.select(*DISPLAY_COLUMNS, "arrived_at")


def _select_with_arrival_time(
    records: DataFrame, wanted: Column, name: str
) -> DataFrame:
    """Select the fields of each non-null `wanted` struct, with the arrival time in column `name`.

    Arrival time is computed before filtering, so all records contribute to the running maximum.
    """
    projected = materialize(records.select(*ORIGIN_COLUMNS, wanted.alias("wanted")))
    with_arrival = with_running_aggregates(
        projected, ["shard"], ["seq"], **{name: running_max("ts")}
    )
    return materialize(
        with_arrival.dropna(subset="wanted").select(*ORIGIN_COLUMNS, "wanted.*", name)
    )


def process_fetch(
    fetch: DataFrame, landing: LandingZone, customers: KeyedTable, logs: JobLogs
) -> None:
    """Publish a fetch's new orders, then store its customer changes, as one scheduled run.

    Records delivered by an earlier fetch are skipped. A run that fails partway must be retried
    before the next fetch is processed; the retry performs only the remaining steps.
    """
    load_name = landing.land(fetch)
    customer_log = landing.log(CUSTOMERS).read([load_name])
    order_log = landing.log(ORDERS).read([load_name])
    publish_display_orders(customer_log, order_log, logs, load_name, known=customers)
    apply_changes(
        customers, extract_customer_changes(decode(customer_log, CUSTOMERS)), load_name
    )


def display_orders_incremental(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Populate the customer table, then run the order job on only the new broker fetch."""
    work_folder = get_work_folder(spark, work_dir)
    customers = get_customer_table(work_folder / "customers")
    logs = JobLogs.under(work_folder, DISPLAY_ORDERS)
    apply_changes(customers, read_customer_changes(spark, data_dir), FULL_LOAD)
    landing = LandingZone(work_folder / "landing", (CUSTOMERS, ORDERS))
    process_fetch(read_fetch(spark, data_dir), landing, customers, logs)
    return decode(logs.output.read(), DISPLAY_ORDERS).select(*DISPLAY_COLUMNS)
