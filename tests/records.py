"""Helpers for building small test logs and feeding them to streaming queries."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.topics import LOG_SCHEMA, Topic

START = datetime(2025, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def compact(**fields: object) -> str:
    return json.dumps(fields, separators=(",", ":"), ensure_ascii=False)


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_log_df(
    spark: SparkSession, topic: Topic, records: Iterable[tuple]
) -> DataFrame:
    """Create a single-shard log from (seq, key, payload), timestamped `seq` seconds after START."""
    rows = [
        (topic.name, 0, seq, at(seq), key, payload) for seq, key, payload in records
    ]
    return create_df(spark, rows, LOG_SCHEMA)


class LogProducer:
    """Appends test records to a topic's folder log."""

    def __init__(self, folder: Folder, topic: Topic) -> None:
        self.log = FolderLog(folder / topic.name)
        self.topic = topic

    def send(self, *records: tuple) -> None:
        df = create_log_df(self.log.folder.spark, self.topic, records).coalesce(1)
        self.log.append(df, f"sent-{len(self.log.loads())}")


class FailOnceLog(FolderLog):
    """A log that simulates a single crash just `before` or `after` a write, as set by `fail`."""

    fail: str | None = None

    def append(self, df: DataFrame, load_id: str, on_written=None) -> None:
        failure_point, self.fail = self.fail, None
        if failure_point != "before":
            super().append(df, load_id, on_written)
        if failure_point:
            raise OSError("simulated crash")
