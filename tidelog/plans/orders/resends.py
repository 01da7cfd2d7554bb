"""Deduplicate producer retries in the order stream, which would otherwise republish orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.scratch import guard_work_dir, get_work_folder
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.inputs import read_log
from tidelog.streaming.repeats import start_deduplicated_stream
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import MicroBatch, StreamSettings, drain_and_stop
from tidelog.topics import ORDERS


def start_resend_deduplication(
    stream: DataFrame, output: FolderLog, settings: StreamSettings
) -> StreamingQuery:
    """Deduplicate on key, raw payload and `ts`, appending each first occurrence to `output`.

    The state stores a SHA-256 digest per record, so its size is independent of payload size.
    """
    # Length prefixes make the key/payload boundary unambiguous and distinguish null from empty.
    hash_input = F.concat_ws(
        ":",
        F.unix_micros("ts"),
        F.coalesce(F.octet_length("record_key"), F.lit(-1)),
        F.coalesce(F.octet_length("payload"), F.lit(-1)),
        "record_key",
        "payload",
    )

    def append_new_records(batch: MicroBatch, merged: DataFrame) -> None:
        batch.append(output, merged.filter("is_new"))

    hashed = stream.withColumn("digest", F.unhex(F.sha2(hash_input, 256)))
    return start_deduplicated_stream(hashed, ["digest"], append_new_records, settings)


@guard_work_dir("order_log")
def drop_resent_orders_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the order log into a deduplicated log and return its records."""
    work_folder = get_work_folder(spark, work_dir)
    output = FolderLog(work_folder / "clean-orders")
    replay = Replay(work_folder)
    replay.queue(orders=read_log(spark, data_dir, ORDERS))
    drain_and_stop(
        start_resend_deduplication(replay.stream("orders"), output, replay.settings)
    )
    return output.read().drop("topic")
