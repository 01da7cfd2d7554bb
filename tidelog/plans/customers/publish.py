"""Write customer logs by compacting the existing log or publishing a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.codec import decode, encode, is_change
from tidelog.operators.sharding import DEFAULT_SHARDS, shard_by_key
from tidelog.operators.tables import latest_by_key
from tidelog.scratch import guard_work_dir, get_work_folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog
from tidelog.sources.inputs import STORED_LOG_SCHEMA, read_customer_snapshot, read_log
from tidelog.sources.kafka import to_binary_records
from tidelog.topics import CUSTOMERS

SEED_SCHEMA = "record_key string, payload string, shard int"
OUTBOX_SCHEMA = "topic string, shard int, key_bytes binary, payload_bytes binary"


@guard_work_dir("customer_log")
def customer_log_compaction(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write a compacted copy of the customer log with only each key's latest change, unmodified.

    Final tombstones are retained for consumers with older state. The copy has the source's name
    and schema, so `work_dir` can be used as the `data_dir` of any job on the customer log.
    """
    compacted_log = FolderLog(
        get_work_folder(spark, work_dir) / "customer_log.parquet", STORED_LOG_SCHEMA
    )
    changes = decode(read_log(spark, data_dir, CUSTOMERS), CUSTOMERS).filter(
        is_change()
    )
    latest_changes = latest_by_key(
        changes.select(compacted_log.schema.names), ["record_key"]
    )
    compacted_log.append(latest_changes, FULL_LOAD)
    return compacted_log.read()


@guard_work_dir("customer_snapshot")
def publish_customer_snapshot(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Write the customer snapshot as a sharded log of JSON records to seed a new customer topic.

    The same records are written to the `outbox` log in binary form, ready to send to a broker.
    """
    work_folder = get_work_folder(spark, work_dir)
    log = FolderLog(work_folder / CUSTOMERS.name, SEED_SCHEMA, divide_by=["shard"])
    records = encode(
        read_customer_snapshot(spark, data_dir), CUSTOMERS, key="customer_id"
    )
    log.append(
        shard_by_key(records.select("record_key", "payload"), shards, "shard"),
        FULL_LOAD,
    )

    outbox = FolderLog(work_folder / "outbox", OUTBOX_SCHEMA)
    outbox.append(
        to_binary_records(log.read().withColumn("topic", F.lit(CUSTOMERS.name))),
        FULL_LOAD,
    )
    return log.read()
