"""Ingest raw broker fetches into one text log per topic."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.scratch import materialize, get_work_folder
from tidelog.session import SideJobs
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog, derive_load_name
from tidelog.sources.inputs import read_fetch
from tidelog.sources.kafka import to_text_records, has_valid_encoding
from tidelog.topics import INPUT_TOPICS, POSITION, Topic

RAW_SCHEMA = "topic string, shard int, seq bigint, ts timestamp, key_bytes binary, payload_bytes binary"


@dataclass(frozen=True)
class LandingZone:
    """A folder with a log for each of `topics`, and one for records whose payload is not UTF-8."""

    folder: Folder
    topics: Sequence[Topic] = INPUT_TOPICS

    def log(self, topic: Topic) -> FolderLog:
        return FolderLog(self.folder / topic.name)

    @property
    def unreadable(self) -> FolderLog:
        return FolderLog(self.folder / "unreadable", RAW_SCHEMA)

    def land(self, raw_records: DataFrame) -> str:
        """Append the records that have not been ingested yet, and return the load name.

        Redelivered records are deduplicated both within and across fetches.
        Records whose topic is not in `topics` are ignored.
        """
        records = materialize(
            raw_records.filter(
                F.col("topic").isin([topic.name for topic in self.topics])
            )
            .drop("headers")
            .dropDuplicates(list(POSITION))
        )
        load_name = derive_load_name(records)
        text_records = to_text_records(records.filter(has_valid_encoding()))
        with SideJobs(raw_records.sparkSession) as jobs:
            jobs.start(
                self.unreadable.append_unseen,
                records.filter(~has_valid_encoding()),
                load_name,
            )
            for topic in self.topics:
                topic_records = text_records.filter(F.col("topic") == topic.name)
                jobs.start(self.log(topic).append_unseen, topic_records, load_name)
        return load_name


def broker_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest the broker fetch into deduplicated text logs, and return their union."""
    landing_zone = LandingZone(get_work_folder(spark, work_dir))
    landing_zone.land(read_fetch(spark, data_dir))
    logs = (landing_zone.log(topic).read() for topic in landing_zone.topics)
    return functools.reduce(DataFrame.unionByName, logs)
