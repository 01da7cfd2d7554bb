"""Extract customer changes (upserts and deletes) from the customer log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.codec import OK, decode, has_status, is_change
from tidelog.operators.running import running_max, with_running_aggregates
from tidelog.scratch import materialize
from tidelog.sources.inputs import read_log
from tidelog.topics import CUSTOMERS, LOG_ORDER, ORIGIN_COLUMNS


def extract_customer_changes(decoded_df: DataFrame) -> DataFrame:
    """Extract the changes from decoded customer records. `live` is false for a delete.

    Customers are identified by the record key. The ID in the payload is ignored.
    """
    return decoded_df.filter(is_change()).select(
        F.col("record_key").alias("customer_id"),
        "customer_name",
        has_status(OK).alias("live"),
        *ORIGIN_COLUMNS,
    )


def with_effective_time(changes: DataFrame) -> DataFrame:
    """Add `effect_ts`, the running maximum of `ts` over each customer's changes.

    This ensures that a backdated change never takes effect before the one it replaces.
    """
    return with_running_aggregates(
        changes, ["customer_id"], LOG_ORDER, effect_ts=running_max("ts")
    )


def read_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the changes from the stored customer log."""
    return extract_customer_changes(
        decode(read_log(spark, data_dir, CUSTOMERS), CUSTOMERS)
    )


def read_timed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored customer changes, add effective times and materialize the result."""
    return materialize(
        with_effective_time(materialize(read_customer_changes(spark, data_dir)))
    )
