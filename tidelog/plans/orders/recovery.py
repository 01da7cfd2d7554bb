"""Repair the display-order log after state loss, a faulty run or a late customer record."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import utc
from tidelog.operators.codec import decode, encode
from tidelog.operators.lookup import as_of_join
from tidelog.plans.customers.changes import read_timed_changes
from tidelog.plans.orders.display import (
    DISPLAY_COLUMNS,
    build_customer_versions,
    has_both_ids,
    match_customers,
    extract_raised_orders,
    read_lookup_inputs,
)
from tidelog.scratch import guard_work_dir, materialize, get_work_folder
from tidelog.sources.daily_table import DailyTable
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog, derive_load_name
from tidelog.sources.inputs import COMMIT_SCHEMA, read_commits, read_log
from tidelog.sources.positions import build_commits_after, get_pending_records
from tidelog.topics import DISPLAY_ORDERS, LOG_SCHEMA, ORDER_JOB, ORDERS

STATE_LOST_AT = datetime(2025, 2, 15, tzinfo=UTC)

DAILY_SCHEMA = (
    "shard int, seq bigint, ts timestamp, order_id string, customer_name string, "
    "order_day date, backfilled boolean"
)


@guard_work_dir("customer_log", "order_log")
def display_orders_state_loss(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    lost_at: datetime = STATE_LOST_AT,
) -> DataFrame:
    """Write a repair log of the display orders dropped after a restart with empty customer state.

    These are the orders at or after `lost_at` whose customer was last upserted before that time.
    """
    since_loss = has_both_ids() & (F.col("ts") >= F.lit(lost_at))
    matched = match_customers(*read_lookup_inputs(spark, data_dir, since_loss))
    missing = matched.filter(F.col("effect_ts") < F.lit(lost_at))

    folder = get_work_folder(spark, work_dir) / "display-order-repairs"
    repair_log = FolderLog(folder, f"{LOG_SCHEMA}, customer_id string")
    repair_log.append(encode(missing, DISPLAY_ORDERS, "order_id"), FULL_LOAD)
    return decode(repair_log.read(), DISPLAY_ORDERS).select(
        *DISPLAY_COLUMNS, "customer_id"
    )


def display_orders_state_rebuild(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Resume the order job without saved state: read all customers, but only pending orders.

    New read positions are committed after the output is written. A run that fails in between is
    safe to retry, since orders already in the output are not appended again.
    """
    work_folder = get_work_folder(spark, work_dir)
    output = FolderLog(work_folder / DISPLAY_ORDERS.name)
    commit_log = FolderLog(work_folder / "read-positions", COMMIT_SCHEMA)
    commits = read_commits(spark, data_dir).unionByName(commit_log.read())
    pending = get_pending_records(
        read_log(spark, data_dir, ORDERS), commits, ORDER_JOB, ORDERS
    )

    load_name = derive_load_name(pending)
    orders = materialize(extract_raised_orders(decode(pending, ORDERS)))
    matched = match_customers(orders, read_timed_changes(spark, data_dir))
    output.append_unseen(encode(matched, DISPLAY_ORDERS, "order_id"), load_name)
    commit_log.append(
        build_commits_after(pending, commits, ORDER_JOB, ORDERS), load_name
    )
    return decode(output.read(), DISPLAY_ORDERS).select(*DISPLAY_COLUMNS)


def get_daily_display_orders_table(work_folder: Folder) -> DailyTable:
    """Return the display-order table in `work_folder`, partitioned by the UTC date of `ts`."""
    return DailyTable(work_folder / "display-orders-by-day", DAILY_SCHEMA, "order_day")


def backfill_display_orders(
    spark: SparkSession, data_dir: str, work_dir: str, first_day: date, last_day: date
) -> DataFrame:
    """Recompute and overwrite the display orders in a date range, and return the full table.

    Only orders in that range are read. Customer changes apply regardless of their age.
    """
    start = datetime.combine(first_day, time.min, UTC)
    end = datetime.combine(last_day, time.max, UTC)
    in_range = has_both_ids() & F.col("ts").between(start, end)
    matched = match_customers(*read_lookup_inputs(spark, data_dir, in_range))
    backfill = matched.withColumns(
        {"order_day": utc.to_utc_date("ts"), "backfilled": F.lit(True)}
    )

    table = get_daily_display_orders_table(Folder(spark, work_dir))
    table.replace_days(backfill, first_day, last_day)
    return table.read()


def late_customer_recovery(
    spark: SparkSession, data_dir: str, wait: timedelta = utc.HOUR
) -> DataFrame:
    """Return dropped orders whose customer was upserted at most `wait` after the order.

    Each order takes its customer name from the first such upsert.
    """
    orders, changes = read_lookup_inputs(spark, data_dir)
    dropped = materialize(
        as_of_join(
            orders,
            "customer_id",
            F.col("ts"),
            customer=build_customer_versions(changes),
        )
        .filter(~F.col("customer.live").eqNullSafe(True))
        .drop("customer")
    )
    arrivals = build_customer_versions(changes.filter("live"))
    return (
        as_of_join(
            dropped, "customer_id", F.col("ts"), upcoming=True, customer=arrivals
        )
        .select(
            "*",
            "customer.customer_name",
            F.col("customer.effect_ts").alias("recovered_at"),
        )
        .filter(F.col("recovered_at") <= utc.add_duration("ts", wait))
        .select(*DISPLAY_COLUMNS, "recovered_at")
    )
