"""A fake Spark Kafka connector that stores each topic as a directory of JSON files.

It uses the real connector's options and schema, with `kafka.bootstrap.servers` pointing to a local
directory. Records are kept in the order they were produced.
"""

import json
import sys
import time
import uuid
from datetime import UTC, datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceStreamReader,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CONNECTOR_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
    "timestampType int, headers array<struct<key: string, value: binary>>"
)


def produce(
    broker: Path, topic: str, records: list[tuple], file_stem: str = "sent"
) -> None:
    """Write (epoch seconds, key, payload) records to a topic."""
    (broker / topic).mkdir(exist_ok=True)
    (broker / topic / f"{file_stem}.json").write_text(json.dumps(records))


def consume(broker: Path, topic: str) -> list[tuple]:
    files = sorted((broker / topic).glob("*.json"))
    return [tuple(record) for file in files for record in json.loads(file.read_text())]


class FakeKafka(DataSource):
    def schema(self):
        return CONNECTOR_SCHEMA

    def streamReader(self, schema):
        return _Consumer(
            Path(self.options["kafka.bootstrap.servers"]), self.options["subscribe"]
        )

    def writer(self, schema, overwrite):
        return _Producer(Path(self.options["kafka.bootstrap.servers"]))


class _Consumer(DataSourceStreamReader):
    def __init__(self, broker: Path, topic: str):
        self.broker, self.topic = broker, topic

    def initialOffset(self):
        return {"offset": 0}

    def latestOffset(self):
        return {"offset": len(consume(self.broker, self.topic))}

    def partitions(self, start, end):
        return [InputPartition(range(start["offset"], end["offset"]))]

    def read(self, partition):
        records = consume(self.broker, self.topic)
        for offset in partition.value:
            seconds, *key_and_value = records[offset]
            key, value = (
                None if text is None else text.encode() for text in key_and_value
            )
            yield key, value, self.topic, 0, offset, datetime.fromtimestamp(
                seconds, UTC
            ), 0, None


class _Producer(DataSourceWriter):
    def __init__(self, broker: Path):
        self.broker = broker

    def write(self, iterator):
        for row in iterator:
            origin_seq = int(dict(row.headers)["origin-seq"])
            record = (origin_seq, row.key.decode(), row.value.decode())
            produce(
                self.broker, row.topic, [record], f"{time.time_ns()}-{uuid.uuid4().hex}"
            )
        return WriterCommitMessage()
