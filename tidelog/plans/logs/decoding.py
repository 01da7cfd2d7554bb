"""Decoded views of the logs, and corrupt record handling: quarantine or fail fast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.codec import (
    CORRUPT,
    REJECT_SCHEMA,
    OnMalformed,
    decode,
    has_status,
)
from tidelog.operators.tables import count_by_key
from tidelog.scratch import guard_work_dir, materialize, get_work_folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog
from tidelog.sources.inputs import read_input_logs, read_log
from tidelog.sources.positions import split_at_positions
from tidelog.topics import CUSTOMERS, LOGIN_COUNTS, LOGINS, ORDERS, Topic

CLASSIFIED_RECORDS_SCHEMA = f"{REJECT_SCHEMA}, destination string"
_SHARD_KEY = ["topic", "shard"]


def decode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every customer record into typed fields and a status (ok, null or corrupt)."""
    return _read_decoded_log(spark, data_dir, CUSTOMERS)


def decode_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every order record into typed fields and a status (ok, null or corrupt)."""
    return _read_decoded_log(spark, data_dir, ORDERS)


def decode_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every login record into typed fields and a status (ok, null or corrupt)."""
    return _read_decoded_log(spark, data_dir, LOGINS)


def decode_login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every archived count record into typed fields and a status (ok, null or corrupt)."""
    return _read_decoded_log(spark, data_dir, LOGIN_COUNTS)


@guard_work_dir("customer_log", "order_log", "login_log")
def malformed_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Split each input log into clean and quarantined records, and return the quarantined ones.

    Both outputs come from a single write, partitioned as
    `destination=<clean|quarantine>/topic=<topic>`, so they are committed together and always
    reconcile with the input.
    """
    folder = get_work_folder(spark, work_dir) / "sorted-records"
    output_log = FolderLog(
        folder, CLASSIFIED_RECORDS_SCHEMA, divide_by=["destination", "topic"]
    )
    destination = F.when(has_status(CORRUPT), "quarantine").otherwise("clean")
    records = read_input_logs(spark, data_dir, _with_status)
    output_log.append(records.withColumn("destination", destination), FULL_LOAD)
    return (
        output_log.read()
        .filter(F.col("destination") == "quarantine")
        .drop("destination")
    )


def decode_strict(
    spark: SparkSession, data_dir: str, on_malformed: str = OnMalformed.FAIL
) -> DataFrame:
    """Report where decoding stops in each input shard, and how many records are blocked.

    Under the fail policy, a shard stops at its first corrupt record, `stop_seq`. The `accepted`
    records before it are decoded with the same `on_malformed` policy; the rest are `blocked`.
    """
    should_stop = has_status(CORRUPT) & F.lit(
        OnMalformed(on_malformed) is OnMalformed.FAIL
    )
    shard_stats = materialize(
        read_input_logs(spark, data_dir, _with_status)
        .groupBy(*_SHARD_KEY)
        .agg(
            F.min(F.when(should_stop, F.col("seq"))).alias("stop_seq"),
            F.count("*").alias("records"),
        )
    )

    def decode_until_stop(log: DataFrame, topic: Topic) -> DataFrame:
        stop_positions = shard_stats.filter(
            F.col("topic") == topic.name
        ).withColumnRenamed("stop_seq", "next_seq")
        return decode(
            split_at_positions(log, stop_positions).consumed, topic, on_malformed
        ).select(*_SHARD_KEY)

    accepted_counts = count_by_key(
        read_input_logs(spark, data_dir, decode_until_stop), _SHARD_KEY, "accepted"
    )
    stop_seq = F.max("stop_seq")
    num_records = F.max("records")
    num_accepted = F.when(stop_seq.isNull(), num_records).otherwise(
        F.zeroifnull(F.max("accepted"))
    )
    return (
        accepted_counts.unionByName(shard_stats, allowMissingColumns=True)
        .groupBy(*_SHARD_KEY)
        .agg(
            stop_seq.alias("stop_seq"),
            num_accepted.alias("accepted"),
            (num_records - num_accepted).alias("blocked"),
        )
    )


def _with_status(log: DataFrame, topic: Topic) -> DataFrame:
    return decode(log, topic).drop(*topic.columns)


def _read_decoded_log(spark: SparkSession, data_dir: str, topic: Topic) -> DataFrame:
    decoded = decode(read_log(spark, data_dir, topic), topic)
    return decoded.select("shard", "seq", "record_key", "status", *topic.columns)
