"""An append-only log stored as Parquet, one subfolder per load."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.sources.folder import NO_FILE_AGE_LIMIT_OPTIONS, Folder
from tidelog.topics import LOG_SCHEMA, POSITION

# Load name for jobs that process their entire input in a single batch.
FULL_LOAD = "full"


class FolderLog:
    """A single-writer log with a fixed schema, appended to in named loads.

    Appends are atomic and idempotent: appending under an existing load name is a no-op. A job or
    micro-batch that is retried after a failure therefore writes its rows exactly once.
    """

    def __init__(
        self, folder: Folder, schema: str = LOG_SCHEMA, divide_by: Sequence[str] = ()
    ) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.divide_by = list(divide_by)

    def append(
        self, df: DataFrame, load: str, on_written: Callable[[], None] | None = None
    ) -> None:
        """Write `df` as `load` using the log's schema, unless that load already exists.

        `on_written` runs before the load is published, so a crash cannot leave a published load
        whose callback has not run.
        """
        if not self.has(load):
            writer = df.select(self.schema.names).to(self.schema).write
            staged = self.folder.stage(writer.partitionBy(self.divide_by))
            if on_written:
                on_written()
            staged.publish_as(self.load_folder(load))

    def append_unseen(self, records: DataFrame, load: str) -> None:
        """Append `records`, deduplicated against earlier loads by topic, shard and seq."""
        if self.loads() and not self.has(load):
            min_seq, max_seq = records.select(F.min("seq"), F.max("seq")).first()
            existing_df = self.read().filter(F.col("seq").between(min_seq, max_seq))
            records = records.join(existing_df, list(POSITION), "left_anti")
        self.append(records, load)

    def read(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the given loads, or all loads by default."""
        spark = self.folder.spark
        paths = [
            self.load_folder(load).path
            for load in (self.loads() if loads is None else loads)
        ]
        if not paths:
            return spark.createDataFrame([], self.schema).limit(0)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*paths).select(self.schema.names)

    def stream(self, loads: Sequence[str] | None = None) -> DataFrame:
        """Stream the whole log or the given loads. A load is never split across micro-batches."""
        if self.divide_by:
            raise ValueError(
                "a log that is divided into subfolders cannot be read as a stream"
            )
        source = self.folder.create()
        if loads is not None:
            source /= f"load={{{','.join(map(checked_load_name, loads))}}}"
        reader = self.folder.spark.readStream.schema(self.schema)
        return reader.options(
            recursiveFileLookup=True, **NO_FILE_AGE_LIMIT_OPTIONS
        ).parquet(source.path)

    def loads(self) -> list[str]:
        return [name.removeprefix("load=") for name in self.folder.names()]

    def has(self, load: str) -> bool:
        return self.load_folder(load).exists()

    def load_folder(self, load: str) -> Folder:
        return self.folder / f"load={checked_load_name(load)}"


def checked_load_name(load: str) -> str:
    """Validate that `load` is safe to use in a folder name, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9_-]+", load):
        raise ValueError(
            f"a load is named with letters, digits, '-' and '_', not {load!r}"
        )
    return load


def derive_load_name(records: DataFrame) -> str:
    """Derive a load name from record positions alone, regardless of order or partitioning."""
    fingerprint = F.sum(F.xxhash64(*POSITION).cast("decimal(38,0)"))
    count, hash_sum = records.select(F.count("*"), fingerprint).first()
    return f"records-{count}-{int(hash_sum or 0) % 2**64:016x}"
