"""Consumer lag: the records that each job has not yet consumed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.broadcast import broadcast_if_small
from tidelog.sources.inputs import read_commits, read_input_logs
from tidelog.sources.positions import (
    get_current_positions,
    is_pending,
    get_pending_records,
)
from tidelog.topics import CUSTOMERS, LOGIN_JOB, LOGINS, ORDER_JOB, ORDERS, Topic

CONSUMERS = {CUSTOMERS: ORDER_JOB, ORDERS: ORDER_JOB, LOGINS: LOGIN_JOB}


def log_scan_from_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each input log from its consumer's committed offsets, to resume where it left off."""
    commits = read_commits(spark, data_dir)

    def filter_pending(log: DataFrame, topic: Topic) -> DataFrame:
        return get_pending_records(log, commits, CONSUMERS[topic], topic)

    return read_input_logs(spark, data_dir, filter_pending)


def job_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending record count and oldest pending timestamp per job, topic and shard."""
    records = read_input_logs(spark, data_dir).select("topic", "shard", "seq", "ts")
    positions = get_current_positions(read_commits(spark, data_dir)).drop(
        "committed_at"
    )
    consumer_shards = (
        positions.select("job_name", "topic")
        .distinct()
        .join(records.select("topic", "shard").distinct(), "topic")
        .join(positions, ["job_name", "topic", "shard"], "left")
    )
    return (
        records.join(broadcast_if_small(consumer_shards), ["topic", "shard"])
        .groupBy("job_name", "topic", "shard", "next_seq")
        .agg(
            F.count_if(is_pending()).alias("pending"),
            F.min(F.when(is_pending(), F.col("ts"))).alias("oldest_ts"),
        )
    )
