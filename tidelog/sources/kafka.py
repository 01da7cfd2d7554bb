"""Kafka-backed logs. Reading and writing require Spark's Kafka connector on the classpath."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.sharding import shard_of_key
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.topics import LOG_ORDER, ORIGIN_COLUMNS

CONNECTOR = "kafka"

_RECORDED_SCHEMA = (
    "topic string, partition int, offset bigint, key binary, value binary, "
    "headers array<struct<key: string, value: binary>>"
)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka topic with the `read`, `stream` and `append` interface of `FolderLog`.

    `options`, such as `maxOffsetsPerTrigger` or `kafka.*`, are passed through to the connector.
    Records are routed by key to one of `shards` partitions, or by the producer if that is unset.
    """

    spark: SparkSession
    bootstrap_servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)
    shards: int | None = None

    def read(self) -> DataFrame:
        """Read all records currently in the topic."""
        df = self.spark.read.format(CONNECTOR).options(**self.source_options()).load()
        return to_text_records(from_connector(df))

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offsets, unless resuming from a checkpoint."""
        df = (
            self.spark.readStream.format(CONNECTOR)
            .options(**self.source_options())
            .load()
        )
        return to_text_records(from_connector(df))

    def append(
        self, df: DataFrame, load: str, on_written: Callable[[], None] | None = None
    ) -> None:
        """Send each key's records in log order, at least once: a retried load is sent again."""
        writer = to_connector(df, load, self.shards).write.format(CONNECTOR)
        writer.options(**self.sink_options()).mode("append").save()
        if on_written:
            on_written()

    def has(self, load: str) -> bool:
        """Always return False, because Kafka does not track which loads were sent."""
        return False

    def sink_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def source_options(self) -> dict[str, str]:
        return {
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.sink_options(),
        }


class RecordingLog:
    """A dry-run Kafka sink that records the messages that would be sent and their order."""

    def __init__(self, folder: Folder, shards: int) -> None:
        self._sent = FolderLog(folder, _RECORDED_SCHEMA)
        self._shards = shards

    def append(
        self, df: DataFrame, load: str, on_written: Callable[[], None] | None = None
    ) -> None:
        max_offset = self._sent.read().select(F.max("offset")).first()[0]
        offset = F.monotonically_increasing_id() + (
            0 if max_offset is None else max_offset + 1
        )
        messages_df = to_connector(df, load, self._shards).withColumn("offset", offset)
        self._sent.append(messages_df, load, on_written)

    def has(self, load: str) -> bool:
        return self._sent.has(load)

    def read(self) -> DataFrame:
        """Read the sent records with their partition (`out_shard`) and offset (`out_seq`)."""
        headers = F.map_from_entries("headers").cast("map<string, string>")
        return self._sent.read().select(
            "topic",
            headers["origin-shard"].cast("int").alias("shard"),
            headers["origin-seq"].cast("bigint").alias("seq"),
            F.timestamp_micros(headers["origin-micros"].cast("bigint")).alias("ts"),
            F.col("key").cast("string").alias("record_key"),
            F.col("value").cast("string").alias("payload"),
            F.col("partition").alias("out_shard"),
            F.col("offset").alias("out_seq"),
        )


def from_connector(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the broker fetch schema."""
    return df.select(
        "topic",
        F.col("partition").alias("shard"),
        F.col("offset").alias("seq"),
        F.col("timestamp").alias("ts"),
        F.col("key").alias("key_bytes"),
        F.col("value").alias("payload_bytes"),
        F.col("headers").cast(
            "array<struct<header_key: string, header_bytes: binary>>"
        ),
    )


def to_connector(records: DataFrame, load: str, shards: int | None = None) -> DataFrame:
    """Convert log records to Kafka sink rows, partitioned by key and sorted in log order.

    The broker appends a key's records sequentially, so splitting a hot key would gain nothing.
    The headers identify each message's source record, so that consumers can deduplicate.
    """

    def build_header(name: str, value: Column) -> Column:
        encoded = value.cast("string").cast("binary")
        return F.struct(F.lit(name).alias("key"), encoded.alias("value"))

    sorted_df = records.repartition("record_key").sortWithinPartitions(
        "record_key", *LOG_ORDER
    )
    return sorted_df.select(
        "topic",
        *([] if shards is None else [shard_of_key(shards).alias("partition")]),
        F.col("record_key").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
        F.array(
            build_header("origin-shard", F.col("shard")),
            build_header("origin-seq", F.col("seq")),
            build_header("origin-micros", F.unix_micros("ts")),
            build_header("load", F.lit(load)),
        ).alias("headers"),
    )


def has_valid_encoding() -> Column:
    """Check whether a fetched record's payload is null or valid UTF-8."""
    return F.coalesce(
        F.is_valid_utf8(F.col("payload_bytes").cast("string")), F.lit(True)
    )


def with_text_columns(fetch_df: DataFrame) -> DataFrame:
    """Add `record_key` and `payload` to fetched records.

    Invalid UTF-8 sequences in keys are replaced with U+FFFD. Payloads are never repaired, so that
    downstream decoding flags invalid ones as corrupt.
    """
    return fetch_df.withColumns(
        {
            "record_key": F.make_valid_utf8(F.col("key_bytes").cast("string")),
            "payload": F.col("payload_bytes").cast("string"),
        }
    )


def to_text_records(fetch_df: DataFrame) -> DataFrame:
    """Convert fetched binary records to log records."""
    return with_text_columns(fetch_df).select(
        "topic", *ORIGIN_COLUMNS, "record_key", "payload"
    )


def to_binary_records(records: DataFrame) -> DataFrame:
    """Replace `record_key` and `payload` with UTF-8 encoded `key_bytes` and `payload_bytes`."""
    encoded = {
        "key_bytes": F.col("record_key").cast("binary"),
        "payload_bytes": F.col("payload").cast("binary"),
    }
    return records.withColumns(encoded).drop("record_key", "payload")
