"""Readers for the input tables in a data folder, each with an explicit schema."""

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.topics import (
    CUSTOMERS,
    INPUT_TOPICS,
    LOG_COLUMNS,
    LOGIN_COUNTS,
    LOGINS,
    ORDERS,
    Topic,
)

STORED_LOG_SCHEMA = (
    "record_key string, payload string, shard int, seq bigint, ts timestamp"
)
FETCH_SCHEMA = (
    "topic string, shard int, seq bigint, ts timestamp, key_bytes binary, payload_bytes binary, "
    "headers array<struct<header_key: string, header_bytes: binary>>"
)
SNAPSHOT_SCHEMA = "customer_id string, customer_name string"
COMMIT_SCHEMA = (
    "job_name string, topic string, shard int, next_seq bigint, committed_at timestamp"
)

LOG_TABLES = {
    CUSTOMERS: "customer_log",
    ORDERS: "order_log",
    LOGINS: "login_log",
    LOGIN_COUNTS: "login_count_archive",
}


def read_log(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    """Read the stored records of one topic."""
    log_df = _read(spark, data_dir, LOG_TABLES[topic], STORED_LOG_SCHEMA)
    return log_df.withColumn("topic", F.lit(topic.name)).select(*LOG_COLUMNS)


def read_input_logs(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Topic], DataFrame] = lambda log, topic: log,
) -> DataFrame:
    """Union the customer, order and login logs after applying `transform` to each."""
    logs = (
        transform(read_log(spark, data_dir, topic), topic) for topic in INPUT_TOPICS
    )
    return functools.reduce(DataFrame.unionByName, logs)


def read_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw binary records a consumer fetched across topics, including redeliveries."""
    return _read(spark, data_dir, "broker_fetch", FETCH_SCHEMA)


def read_customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer snapshot exported just before the start of the customer log."""
    return _read(spark, data_dir, "customer_snapshot", SNAPSHOT_SCHEMA)


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the positions committed by consumer jobs, one row per commit."""
    return _read(spark, data_dir, "read_positions", COMMIT_SCHEMA)


def _read(spark: SparkSession, data_dir: str, table: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
