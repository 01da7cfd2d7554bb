"""The order job: enrich each raised order with its customer's name as of the order timestamp.

Only orders trigger output. Orders with an unknown or deleted customer are dropped permanently,
later renames do not update published output, and an order raised twice is published twice.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.codec import (
    CORRUPT,
    NULL,
    OnMalformed,
    decode,
    encode,
    has_status,
    is_change,
    get_rejected_records,
    drop_valid_payloads,
)
from tidelog.operators.lookup import as_of_join, build_version_table
from tidelog.operators.meter import (
    STAGE_COUNT_SCHEMA,
    StageMetricsCollector,
    create_stage_counts_df,
)
from tidelog.operators.sharding import DEFAULT_SHARDS, shard_by_key
from tidelog.plans.customers.changes import (
    extract_customer_changes,
    read_timed_changes,
    with_effective_time,
)
from tidelog.plans.job_logs import JobLogs
from tidelog.scratch import (
    guard_work_dir,
    materialize,
    materialize_all,
    get_work_folder,
)
from tidelog.session import SideJobs
from tidelog.sources.folder_log import FULL_LOAD, FolderLog
from tidelog.sources.inputs import read_log
from tidelog.sources.keyed_table import KeyedTable
from tidelog.topics import (
    CUSTOMERS,
    DISPLAY_ORDERS,
    ORDER_JOB,
    ORDERS,
    ORIGIN_COLUMNS,
    RAISED,
)

logger = logging.getLogger(__name__)

DISPLAY_COLUMNS = (*ORIGIN_COLUMNS, "order_id", "customer_name")
REKEYED_SCHEMA = "shard int, seq bigint, ts timestamp, record_key string, payload string, out_shard int"


def is_raised() -> Column:
    """Check whether a decoded order record is a submission (a RAISED event)."""
    return F.col("event_type") == RAISED


def has_both_ids() -> Column:
    """Check whether a submission has the order ID and customer ID required for publishing."""
    return F.isnotnull("order_id") & F.isnotnull("customer_id")


def extract_submissions(decoded: DataFrame) -> DataFrame:
    """Return RAISED records with their payload's order and customer IDs. Either may be null."""
    return decoded.filter(is_raised()).select(
        *ORIGIN_COLUMNS, "order_id", "customer_id"
    )


def extract_raised_orders(decoded: DataFrame) -> DataFrame:
    """Return the submissions with non-null order and customer IDs."""
    return extract_submissions(decoded).filter(has_both_ids())


def read_raised_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raised orders from the stored order log."""
    return extract_raised_orders(decode(read_log(spark, data_dir, ORDERS), ORDERS))


def read_order_job_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the stored customer log and order log."""
    return read_log(spark, data_dir, CUSTOMERS), read_log(spark, data_dir, ORDERS)


def read_lookup_inputs(
    spark: SparkSession, data_dir: str, wanted: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Materialize the submissions and the customer changes with their effective timestamps.

    `wanted` filters the submissions. By default, only those with both IDs are returned.
    """
    orders = extract_submissions(decode(read_log(spark, data_dir, ORDERS), ORDERS))
    with SideJobs(spark) as jobs:
        changes_future = jobs.start(read_timed_changes, spark, data_dir)
        orders = materialize(
            orders.filter(has_both_ids() if wanted is None else wanted)
        )
    return orders, changes_future.result()


def build_customer_versions(
    customer_changes: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Build customer versions for `as_of_join`: structs of `live`, `customer_name` and `effect_ts`.

    Customers in the initial snapshot `known` have a null `effect_ts` and are live until their
    first change.
    """
    value_cols = ["live", "customer_name", "effect_ts"]
    versions = build_version_table(
        customer_changes, "customer_id", value_cols, since=F.col("effect_ts")
    )
    if known is None:
        return versions
    snapshot = known.withColumns(
        {"live": F.lit(True), "effect_ts": F.lit(None).cast("timestamp")}
    )
    return versions.unionByName(
        build_version_table(snapshot, "customer_id", value_cols),
        allowMissingColumns=True,
    )


def match_customers(
    orders: DataFrame,
    customer_changes: DataFrame,
    known: DataFrame | None = None,
    at: str = "ts",
) -> DataFrame:
    """Return orders whose customer is live as of `at`, adding `customer_name` and `effect_ts`."""
    customer_versions = build_customer_versions(customer_changes, known)
    return (
        as_of_join(orders, "customer_id", F.col(at), customer=customer_versions)
        .filter("customer.live")
        .select(*orders.columns, "customer.customer_name", "customer.effect_ts")
    )


def filter_customer_job_records(decoded: DataFrame) -> DataFrame:
    """Filter the customer log to changes for the order job and corrupt records to quarantine."""
    return drop_valid_payloads(decoded.filter(is_change() | has_status(CORRUPT)))


def filter_order_job_records(decoded: DataFrame) -> DataFrame:
    """Filter the order log to submissions for the order job and corrupt records to quarantine."""
    return drop_valid_payloads(decoded.filter(is_raised() | has_status(CORRUPT)))


def publish_display_orders(
    customer_log: DataFrame,
    order_log: DataFrame,
    logs: JobLogs,
    load_name: str = FULL_LOAD,
    known: KeyedTable | None = None,
    on_malformed: str = OnMalformed.SKIP,
    metrics: FolderLog | None = None,
) -> dict[str, int]:
    """Run the order job over stored logs, and return the record count for each stage.

    `known` is an optional customer snapshot from before `customer_log`; only customers referenced
    by orders are read from it. Each log is decoded once. Counts are written to `metrics` before
    the output is committed. If the output already contains `load_name`, this is a no-op and
    returns an empty dict.
    """
    if logs.output.has(load_name):
        logger.info("%s: load %s is published already", ORDER_JOB, load_name)
        return {}

    collector = StageMetricsCollector()
    customers = collector.tap(
        decode(customer_log, CUSTOMERS, on_malformed),
        customers_read=F.lit(True),
        customers_corrupt=has_status(CORRUPT),
        customer_changes=is_change(),
    )
    orders = collector.tap(
        decode(order_log, ORDERS, on_malformed),
        orders_read=F.lit(True),
        orders_corrupt=has_status(CORRUPT),
        orders_null=has_status(NULL),
        orders_raised=is_raised(),
        orders_keyed=is_raised() & F.isnotnull("customer_id"),
    )
    customers, orders = materialize_all(
        filter_customer_job_records(customers), filter_order_job_records(orders)
    )
    with SideJobs(order_log.sparkSession) as jobs:
        jobs.start(
            logs.quarantine.append,
            get_rejected_records(customers).unionByName(get_rejected_records(orders)),
            load_name,
        )
        customer_changes = materialize(
            with_effective_time(extract_customer_changes(customers))
        )

    keyed_orders = extract_submissions(orders).dropna(subset="customer_id")
    matched_orders = collector.tap(
        match_customers(
            keyed_orders, customer_changes, known and known.read(keyed_orders)
        ),
        orders_matched=F.lit(True),
        orders_published=F.isnotnull("order_id"),
    )

    def write_metrics() -> None:
        if metrics is not None:
            metrics.append(
                create_stage_counts_df(order_log.sparkSession, collector.counts()),
                load_name,
            )

    output_records = encode(
        matched_orders.dropna(subset="order_id"), DISPLAY_ORDERS, "order_id"
    )
    logs.output.append(output_records, load_name, write_metrics)

    counts = collector.counts()
    logger.info("%s: load %s: %s", ORDER_JOB, load_name, counts)
    return counts


@guard_work_dir("customer_log", "order_log")
def display_orders(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    on_malformed: str = OnMalformed.SKIP,
) -> DataFrame:
    """Publish each raised order with its point-in-time customer name, and return the output log."""
    logs = JobLogs.under(get_work_folder(spark, work_dir), DISPLAY_ORDERS)
    customer_log, order_log = read_order_job_inputs(spark, data_dir)
    publish_display_orders(customer_log, order_log, logs, on_malformed=on_malformed)
    return decode(logs.output.read(), DISPLAY_ORDERS).select(
        *DISPLAY_COLUMNS, "payload"
    )


@guard_work_dir("customer_log", "order_log")
def order_flow_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the order job, writing and returning the record count for each stage."""
    work_folder = get_work_folder(spark, work_dir)
    logs = JobLogs.under(work_folder, DISPLAY_ORDERS)
    metrics = FolderLog(work_folder / "metrics", STAGE_COUNT_SCHEMA)
    publish_display_orders(
        *read_order_job_inputs(spark, data_dir), logs, metrics=metrics
    )
    return metrics.read()


@guard_work_dir("order_log")
def orders_rekeyed_by_customer(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Write submitted orders to a log keyed by customer ID, with one `out_shard` per key."""
    folder = get_work_folder(spark, work_dir) / "orders-by-customer"
    output_log = FolderLog(folder, REKEYED_SCHEMA, divide_by=["out_shard"])
    submissions = decode(read_log(spark, data_dir, ORDERS), ORDERS).filter(is_raised())
    records = encode(submissions, ORDERS, key="customer_id").select(
        *ORIGIN_COLUMNS, "record_key", "payload"
    )
    output_log.append(shard_by_key(records, shards, "out_shard"), FULL_LOAD)
    return output_log.read()
