"""Volume, key skew and lateness in the input logs, for choosing shard counts and sizing state."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.running import running_max, with_running_aggregates
from tidelog.operators.tables import count_by_key
from tidelog.plans.customers.changes import read_customer_changes
from tidelog.plans.logins.counts import read_logins
from tidelog.plans.orders.display import read_raised_orders
from tidelog.sources.inputs import read_input_logs

LATENESS_PERCENTILES = (50, 90, 99)

# Minimum estimated share of a flow for a key to be reported. The sketches overcount by less than
# 0.1% of the flow, so every key with at least 1% is reported and none with less than 0.5%.
HOT_KEY_SHARE = 0.0075
_TRACKED_KEYS = 3000
_SKETCHES_PER_FLOW = 256

_SHARD_KEY = ["topic", "shard"]


def find_late_records(records: DataFrame) -> DataFrame:
    """Find records that arrived out of timestamp order in their shard, with their `lateness_us`."""
    prev_max_ts = running_max("ts").before_this_row()
    with_max_ts = with_running_aggregates(
        records.select(*_SHARD_KEY, "seq", "ts"), _SHARD_KEY, ["seq"], clock=prev_max_ts
    )
    lateness = F.unix_micros("clock") - F.unix_micros("ts")
    return with_max_ts.filter(lateness > 0).select(
        *_SHARD_KEY, "seq", lateness.alias("lateness_us")
    )


def shard_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input shard's record, key and late record counts, and its most frequent key."""
    records = read_input_logs(spark, data_dir)
    has_key = F.isnotnull("record_key")
    records_per_key = F.col("key_records")
    frequency_desc = F.when(has_key, F.struct(-records_per_key, "record_key"))
    key_stats = (
        count_by_key(records, [*_SHARD_KEY, "record_key"], "key_records")
        .groupBy(*_SHARD_KEY)
        .agg(
            F.sum(records_per_key).alias("records"),
            F.sum(F.when(has_key, 0).otherwise(records_per_key)).alias("null_keys"),
            F.count("record_key").alias("distinct_keys"),
            F.min_by("record_key", frequency_desc).alias("top_key"),
            F.max(F.when(has_key, records_per_key).otherwise(0)).alias(
                "top_key_records"
            ),
        )
    )
    late_counts = count_by_key(find_late_records(records), _SHARD_KEY, "late_records")
    return key_stats.join(late_counts, _SHARD_KEY, "left").select(
        *_SHARD_KEY,
        "records",
        "null_keys",
        "distinct_keys",
        F.zeroifnull("late_records").alias("late_records"),
        "top_key",
        "top_key_records",
    )


def split_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that span multiple shards of a log and therefore have no ordering guarantee."""
    keyed_records = read_input_logs(spark, data_dir).filter(F.isnotnull("record_key"))
    num_records = F.col("records")
    return (
        count_by_key(keyed_records, ["topic", "record_key", "shard"], "records")
        .groupBy("topic", "record_key")
        .agg(
            F.count("*").alias("shards"),
            F.min_by("shard", F.struct(-num_records, "shard")).alias("home_shard"),
            (F.sum(num_records) - F.max(num_records)).alias("stray_records"),
        )
        .filter(F.col("shards") > 1)
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lateness of each log's late records."""
    probabilities = [percentile / 100 for percentile in LATENESS_PERCENTILES]
    topic_stats = (
        find_late_records(read_input_logs(spark, data_dir))
        .groupBy("topic")
        .agg(
            F.count("*").alias("late_records"),
            F.percentile_approx("lateness_us", probabilities).alias("lateness_us"),
        )
        .withColumn("pct", F.lit(list(LATENESS_PERCENTILES)))
    )
    exploded = topic_stats.select(
        "topic", "late_records", F.inline(F.arrays_zip("pct", "lateness_us"))
    )
    return exploded.select("topic", "pct", "late_records", "lateness_us")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot keys in the login, raised order and customer change flows.

    Each task builds a fixed-size top-k sketch, and the sketches are merged in two stages.
    """
    keys_by_flow = {
        "logins": read_logins(spark, data_dir).select("user_id"),
        "raised_orders": read_raised_orders(spark, data_dir).select("customer_id"),
        "changes": read_customer_changes(spark, data_dir).select("customer_id"),
    }
    labelled_keys = (
        df.toDF("key").withColumn("flow", F.lit(flow))
        for flow, df in keys_by_flow.items()
    )
    max_hot_keys = int(1 / HOT_KEY_SHARE) + 1
    sketch = F.call_function("approx_top_k_accumulate", "key", F.lit(_TRACKED_KEYS))
    merged_sketch = F.call_function(
        "approx_top_k_combine", "sketch", F.lit(_TRACKED_KEYS)
    )
    top_keys = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_hot_keys)
    )
    return (
        functools.reduce(DataFrame.unionByName, labelled_keys)
        .withColumn("part", F.spark_partition_id() % _SKETCHES_PER_FLOW)
        .groupBy("flow", "part")
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
        .groupBy("flow")
        .agg(F.sum("records").alias("flow_records"), top_keys.alias("heaviest"))
        .select(
            "flow", F.inline("heaviest").alias("hot_key", "key_records"), "flow_records"
        )
        .filter(F.col("key_records") >= HOT_KEY_SHARE * F.col("flow_records"))
    )
