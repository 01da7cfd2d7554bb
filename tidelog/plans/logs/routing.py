"""Route a multi-topic broker stream to one typed table per topic and a quarantine log."""

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.codec import CORRUPT, decode, has_status
from tidelog.operators.tables import count_by_key
from tidelog.plans.logs.ingest import RAW_SCHEMA
from tidelog.scratch import guard_work_dir, get_work_folder
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.inputs import FETCH_SCHEMA, read_fetch
from tidelog.sources.kafka import with_text_columns
from tidelog.streaming.repeats import start_deduplicated_stream
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import MicroBatch, StreamSettings, drain_and_stop
from tidelog.topics import INPUT_TOPICS, POSITION, Topic

UNKNOWN_TOPIC = "unknown_topic"


@dataclass(frozen=True)
class RouteDestinations:
    """The sinks for routed records, stored as subfolders of `folder`."""

    folder: Folder

    def table(self, topic: Topic) -> FolderLog:
        """Return the sink for the ok and null records of `topic`, with one column per field."""
        envelope_ddl = (
            "topic string, shard int, seq bigint, ts timestamp, record_key string"
        )
        fields_ddl = ", ".join(
            f"{field.column} {field.data_type}" for field in topic.fields
        )
        return FolderLog(
            self.folder / topic.name, f"{envelope_ddl}, status string, {fields_ddl}"
        )

    @property
    def quarantine(self) -> FolderLog:
        """The sink for corrupt and unknown-topic records, including their raw bytes."""
        return FolderLog(
            self.folder / "quarantine", f"{RAW_SCHEMA}, status string, reason string"
        )

    def stored_outcomes(self) -> DataFrame:
        """Count the stored records by topic and `outcome`."""
        logs = [self.quarantine, *map(self.table, INPUT_TOPICS)]
        outcomes = (
            log.read().select("topic", F.col("status").alias("outcome")) for log in logs
        )
        all_outcomes = functools.reduce(DataFrame.unionByName, outcomes)
        return count_by_key(all_outcomes, ["topic", "outcome"], "records")


def start_routing(
    fetch_stream: DataFrame, sinks: RouteDestinations, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that deduplicates redelivered broker records and writes each to its sink."""

    def route_batch(batch: MicroBatch, merged: DataFrame) -> None:
        records = with_text_columns(batch.cache(merged.filter("is_new")))
        is_known_topic = F.col("topic").isin([topic.name for topic in INPUT_TOPICS])
        quarantined = records.filter(~is_known_topic).withColumn(
            "status", F.lit(UNKNOWN_TOPIC)
        )
        for topic in INPUT_TOPICS:
            decoded = decode(records.filter(F.col("topic") == topic.name), topic)
            batch.append(sinks.table(topic), decoded.filter(~has_status(CORRUPT)))
            corrupt_records = decoded.filter(has_status(CORRUPT)).drop(*topic.columns)
            quarantined = quarantined.unionByName(
                corrupt_records, allowMissingColumns=True
            )
        batch.append(sinks.quarantine, quarantined)

    return start_deduplicated_stream(
        fetch_stream.drop("headers"), POSITION, route_batch, settings
    )


@guard_work_dir("broker_fetch")
def broker_route_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the broker fetch into typed tables and a quarantine log, and return record counts."""
    work_folder = get_work_folder(spark, work_dir)
    sinks = RouteDestinations(work_folder / "routed")
    replay = Replay(work_folder, FETCH_SCHEMA)
    replay.queue(by=F.unix_micros("ts"), fetches=read_fetch(spark, data_dir))
    drain_and_stop(start_routing(replay.stream("fetches"), sinks, replay.settings))
    return sinks.stored_outcomes()
