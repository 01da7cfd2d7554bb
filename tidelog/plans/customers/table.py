"""Build the current customer table from the log by batch query, merge or streaming upsert."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.codec import decode
from tidelog.operators.tables import latest_by_key
from tidelog.plans.customers.changes import (
    extract_customer_changes,
    read_customer_changes,
)
from tidelog.scratch import guard_work_dir, get_work_folder
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import derive_load_name
from tidelog.sources.inputs import SNAPSHOT_SCHEMA, read_customer_snapshot, read_log
from tidelog.sources.keyed_table import KeyedTable
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import (
    MicroBatch,
    StreamSettings,
    drain_and_stop,
    start_stream,
)
from tidelog.topics import CUSTOMERS


def get_customer_table(folder: Folder) -> KeyedTable:
    """Return the table of live customers, each with the log position of its latest change."""
    schema = f"{SNAPSHOT_SCHEMA}, shard int, seq bigint, ts timestamp"
    return KeyedTable(folder, schema, ["customer_id"])


def apply_changes(table: KeyedTable, changes: DataFrame, load_name: str) -> None:
    """Upsert or delete each customer in `table` according to their latest change."""
    table.upsert(
        latest_by_key(changes, ["customer_id"]), load_name, delete_where=~F.col("live")
    )


def start_customer_table(
    customer_stream: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Apply each micro-batch of the customer log to `table`. The table is the only state."""

    def apply_batch(batch: MicroBatch) -> None:
        apply_changes(table, batch.records, batch.load)

    return start_stream(
        extract_customer_changes(decode(customer_stream, CUSTOMERS)),
        apply_batch,
        settings,
    )


def customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record in log order for each customer, excluding deleted customers."""
    return (
        latest_by_key(read_customer_changes(spark, data_dir), ["customer_id"])
        .filter("live")
        .drop("live")
    )


@guard_work_dir("customer_log")
def customer_table_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the customer log into a stored table and return the table's contents."""
    work_folder = get_work_folder(spark, work_dir)
    table = get_customer_table(work_folder / "customers")
    replay = Replay(work_folder)
    replay.queue(customers=read_log(spark, data_dir, CUSTOMERS))
    drain_and_stop(
        start_customer_table(replay.stream("customers"), table, replay.settings)
    )
    return table.read()


def customer_table_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store the customer snapshot as a table and merge the customer log into it.

    `outcome` indicates whether each remaining customer was 'kept', 'updated' or 'inserted'
    relative to the snapshot, regardless of how many times the log has been merged.
    """
    schema = f"{SNAPSHOT_SCHEMA}, outcome string"
    table = KeyedTable(
        get_work_folder(spark, work_dir) / "customers", schema, ["customer_id"]
    )
    snapshot = read_customer_snapshot(spark, data_dir)
    table.upsert(snapshot.withColumn("outcome", F.lit("kept")), "snapshot")

    existing_customers = snapshot.select(
        "customer_id", F.lit("updated").alias("outcome")
    )
    latest_changes = (
        latest_by_key(read_customer_changes(spark, data_dir), ["customer_id"])
        .join(existing_customers, "customer_id", "left")
        .fillna({"outcome": "inserted"})
    )
    load_name = derive_load_name(read_log(spark, data_dir, CUSTOMERS))
    table.upsert(latest_changes, load_name, delete_where=~F.col("live"))
    return table.read()
