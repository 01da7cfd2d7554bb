"""Output and quarantine logs for publishing jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.codec import REJECT_SCHEMA
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.kafka import KafkaLog, RecordingLog
from tidelog.topics import LOG_SCHEMA, Topic


@dataclass(frozen=True)
class JobLogs:
    """A job's `output` log and its `quarantine` log for corrupt input records."""

    output: FolderLog | KafkaLog | RecordingLog
    quarantine: FolderLog

    @classmethod
    def under(cls, folder: Folder, topic: Topic) -> "JobLogs":
        """Return both logs as subfolders of `folder`, with the output named after its topic."""
        return cls(FolderLog(folder / topic.name), get_quarantine_log(folder))


def get_quarantine_log(folder: Folder) -> FolderLog:
    """Return the log that stores corrupt records with their offset, raw payload and reason."""
    return FolderLog(folder / "quarantine", REJECT_SCHEMA)


class RunLog(FolderLog):
    """An output log that tags each record with the number of the run that wrote it."""

    def __init__(self, folder: Folder, run_no: int) -> None:
        super().__init__(folder, f"{LOG_SCHEMA}, run_no int")
        self.run_no = run_no

    def append(
        self, df: DataFrame, load: str, on_written: Callable[[], None] | None = None
    ) -> None:
        super().append(df.withColumn("run_no", F.lit(self.run_no)), load, on_written)
