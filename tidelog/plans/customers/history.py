"""Customer table history: change feed, validity periods and month-end snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions import utc
from tidelog.operators.running import running_last, with_running_aggregates
from tidelog.operators.tables import latest_by_key
from tidelog.plans.customers.changes import read_customer_changes, with_effective_time
from tidelog.scratch import guard_work_dir, materialize, get_work_folder
from tidelog.sources.folder_log import FULL_LOAD
from tidelog.sources.keyed_table import KeyedTable
from tidelog.topics import LOG_ORDER, ORIGIN_COLUMNS

HISTORY_SCHEMA = (
    "customer_id string, customer_name string, valid_from timestamp, valid_to timestamp"
)


def customer_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each change 'insert', 'update', 'delete' or 'none', with the old and new names."""
    changes = materialize(read_customer_changes(spark, data_dir))
    with_previous = with_running_aggregates(
        changes,
        ["customer_id"],
        LOG_ORDER,
        old=running_last(_customer_state()).before_this_row(),
    )
    was_live = F.col("old.live").eqNullSafe(True)
    is_live = F.col("live")
    change_type = (
        F.when(was_live & ~is_live, "delete")
        .when(~was_live & is_live, "insert")
        .when(is_live & ~_customer_state().eqNullSafe(F.col("old")), "update")
        .otherwise("none")
    )
    return with_previous.select(
        *ORIGIN_COLUMNS,
        "customer_id",
        change_type.alias("change_type"),
        F.col("old.customer_name").alias("old_name"),
        F.col("customer_name").alias("new_name"),
    )


def build_name_history(timed_changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per continuous period a customer had a name.

    `valid_to` is exclusive, and null for the current period. A delete leaves a gap.
    """
    key, order = ["customer_id"], ["effect_ts"]
    deduplicated = materialize(latest_by_key(timed_changes.drop("ts"), [*key, *order]))
    transitions = materialize(
        with_running_aggregates(
            deduplicated,
            key,
            order,
            old=running_last(_customer_state()).before_this_row(),
        )
        .filter(~_customer_state().eqNullSafe(F.col("old")))
        .select("customer_id", "customer_name", "live", "effect_ts")
    )
    return (
        with_running_aggregates(
            transitions,
            key,
            order,
            backwards=True,
            valid_to=running_last("effect_ts").before_this_row(),
        )
        .filter("live")
        .select(
            "customer_id",
            "customer_name",
            F.col("effect_ts").alias("valid_from"),
            "valid_to",
        )
    )


@guard_work_dir("customer_log")
def customer_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the validity periods of each customer name for point-in-time lookups."""
    folder = get_work_folder(spark, work_dir) / "customer-history"
    table = KeyedTable(folder, HISTORY_SCHEMA, ["customer_id", "valid_from"])
    changes = materialize(read_customer_changes(spark, data_dir))
    table.upsert(build_name_history(with_effective_time(changes)), FULL_LOAD)
    return table.read()


def customer_month_end_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a month-end customer snapshot for each UTC month in which a change took effect."""
    changes = with_effective_time(materialize(read_customer_changes(spark, data_dir)))
    by_month = changes.withColumn(
        "month", F.trunc(utc.to_utc_date("effect_ts"), "month")
    )
    month_end_states = materialize(
        latest_by_key(by_month.drop("ts", "effect_ts"), ["customer_id", "month"])
    )

    # Both the collected set and each customer's window are bounded by the number of months.
    all_months = month_end_states.select(F.collect_set("month")).scalar()
    next_change = F.lead("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )

    def is_valid_in_month(month: Column) -> Column:
        before_next_change = F.isnull("next_change") | (month < F.col("next_change"))
        return (month >= F.col("month")) & before_next_change

    return (
        month_end_states.withColumn("next_change", next_change)
        .filter("live")
        .withColumn("months", all_months)
        .select(
            F.explode(F.filter("months", is_valid_in_month)).alias("month_start"),
            "customer_id",
            "customer_name",
        )
    )


def _customer_state() -> Column:
    """Return the state after a change, as a struct to distinguish a delete from a null name."""
    return F.struct("live", "customer_name")
