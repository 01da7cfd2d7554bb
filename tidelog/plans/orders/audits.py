"""Audits of the order job: dropped orders, stale output and race conditions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import utc
from tidelog.operators.lookup import as_of_join, build_version_table
from tidelog.operators.tables import latest_by_key
from tidelog.plans.orders.display import build_customer_versions, read_lookup_inputs
from tidelog.scratch import guard_work_dir, get_work_folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog
from tidelog.topics import ORIGIN_COLUMNS

UNMATCHED_SCHEMA = "shard int, seq bigint, ts timestamp, order_id string, customer_id string, reason string"
RACE_MARGIN = timedelta(seconds=5)


@guard_work_dir("customer_log", "order_log")
def unmatched_orders(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the submissions that the order job drops to a dead-letter log, each with a reason."""
    submissions, changes = read_lookup_inputs(spark, data_dir, wanted=F.lit(True))
    joined = as_of_join(
        submissions,
        "customer_id",
        F.col("ts"),
        customer=build_customer_versions(changes),
        ever=build_version_table(
            changes.select("customer_id").distinct(), "customer_id", [F.lit(True)]
        ),
    )
    reason = (
        F.when(F.isnull("customer_id"), "no_customer_id")
        .when(F.isnull("ever"), "unknown")
        .when(F.isnull("customer"), "too_early")
        .when(~F.col("customer.live"), "deleted")
        .when(F.isnull("order_id"), "no_order_id")
    )
    output_log = FolderLog(
        get_work_folder(spark, work_dir) / "unmatched-orders", UNMATCHED_SCHEMA
    )
    output_log.append(
        joined.withColumn("reason", reason).dropna(subset="reason"), FULL_LOAD
    )
    return output_log.read()


def stale_display_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published orders whose customer has since been 'renamed' or 'deleted'."""
    orders, changes = read_lookup_inputs(spark, data_dir)
    latest_changes = latest_by_key(changes, ["customer_id"])
    joined = as_of_join(
        orders,
        "customer_id",
        F.col("ts"),
        shown=build_customer_versions(changes),
        present=build_version_table(
            latest_changes, "customer_id", ["live", "customer_name"]
        ),
    )
    published_name = F.col("shown.customer_name")
    current_name = F.col("present.customer_name")
    is_renamed = ~current_name.eqNullSafe(published_name)
    cause = F.when(~F.col("present.live"), "deleted").when(is_renamed, "renamed")
    return joined.filter(F.col("shown.live") & cause.isNotNull()).select(
        "shard",
        "seq",
        "order_id",
        "customer_id",
        published_name.alias("shown_name"),
        current_name.alias("current_name"),
        cause.alias("cause"),
    )


def race_prone_orders(
    spark: SparkSession, data_dir: str, margin: timedelta = RACE_MARGIN
) -> DataFrame:
    """Find orders whose customer lookup result would change if they were delayed by `margin`."""
    orders, changes = read_lookup_inputs(spark, data_dir)
    # Shifting changes earlier is equivalent to delaying orders, and both lookups share one shuffle.
    shifted_changes = changes.withColumn(
        "effect_ts", utc.add_duration("effect_ts", -margin)
    )
    joined = as_of_join(
        orders,
        "customer_id",
        F.col("ts"),
        on_time=build_customer_versions(changes),
        later=build_customer_versions(shifted_changes),
    )
    outcomes = joined.select(
        *ORIGIN_COLUMNS,
        "order_id",
        _is_live("on_time").alias("matched"),
        F.col("on_time.customer_name").alias("customer_name"),
        _is_live("later").alias("matched_later"),
        F.col("later.customer_name").alias("later_name"),
    )
    is_same_name = F.col("customer_name").eqNullSafe(F.col("later_name"))
    return outcomes.filter((F.col("matched") != F.col("matched_later")) | ~is_same_name)


def _is_live(customer_col: str) -> Column:
    return F.col(customer_col)["live"].eqNullSafe(True)
