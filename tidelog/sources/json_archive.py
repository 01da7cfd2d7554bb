"""A JSON Lines archive of log records, partitioned by topic and day."""

import secrets

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tidelog.functions import utc
from tidelog.sources.folder import NO_FILE_AGE_LIMIT_OPTIONS, Folder
from tidelog.topics import LOG_COLUMNS, LOG_SCHEMA, POSITION

# Spark's defaults would truncate timestamps to milliseconds, and parse a very long or malformed
# line as a row of nulls.
_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
    "maxStringLen": str(2**31 - 1),
    "mode": "FAILFAST",
}
_COLUMNS = ("topic", "log_day", "shard", "seq", "ts", "record_key", "payload")


class JsonArchive:
    """A lossless record archive laid out as `topic=<topic>/log_day=<UTC day of ts>`.

    `compression` is any codec of Spark's JSON writer, such as "gzip", and applies to new files.
    """

    def __init__(self, folder: Folder, compression: str = "none") -> None:
        self.folder = folder
        self.compression = compression

    def add(self, records: DataFrame) -> None:
        """Append records not yet archived, scanning only their date range for duplicates."""
        new_df = records.select(*LOG_COLUMNS, utc.to_utc_date("ts").alias("log_day"))
        if self.folder.names():
            min_day, max_day = new_df.select(F.min("log_day"), F.max("log_day")).first()
            archived_df = self.read().filter(F.col("log_day").between(min_day, max_day))
            new_df = new_df.join(archived_df, list(POSITION), "left_anti")
        writer = new_df.hint("rebalance", "topic", "log_day").write.partitionBy(
            "topic", "log_day"
        )
        # With the default attempt ID, Hadoop would also commit task output left by a crashed run.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
        )
        writer.options(**_OPTIONS).json(self.folder.path, "append", self.compression)

    def read(self) -> DataFrame:
        """Read all archived records. Filters on `topic` and `log_day` enable partition pruning."""
        return self._load(self.folder.spark.read)

    def stream(self) -> DataFrame:
        """Stream the existing records, followed by new ones as they are archived."""
        return self._load(
            self.folder.spark.readStream.options(**NO_FILE_AGE_LIMIT_OPTIONS)
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        configured_reader = reader.schema(f"{LOG_SCHEMA}, log_day date").options(
            **_OPTIONS
        )
        return configured_reader.json(self.folder.path).select(*_COLUMNS)
