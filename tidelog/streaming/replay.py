"""Replay stored records through a streaming job as if they were arriving live.

This lets backfills use the same code as the live job. Records are split into slices, which are
delivered unchanged to the job's inboxes (input folders), one per micro-batch. An interrupted
replay resumes where it stopped when it is set up again on the same folder.
"""

import functools
import math
from collections import deque
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.operators.segments import with_slices
from tidelog.sources.folder import NO_DICTIONARY_ENCODING_OPTIONS, Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.streaming.runner import StreamSettings
from tidelog.topics import LOG_SCHEMA

MIN_SLICES = 3
SLICE_ROWS_PER_CORE = 2_000_000

# Small row groups let tasks split a file, so a micro-batch with few files still uses many cores.
_ROWS_PER_ROW_GROUP = 32_768
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": str(_ROWS_PER_ROW_GROUP)}


class Replay:
    """Feeds the named inboxes of one streaming job, which must use this replay's `settings`."""

    def __init__(
        self, folder: Folder, schema: str = LOG_SCHEMA, commit_interval_ms: int = 0
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.settings = StreamSettings(
            folder / "state", commit_interval_ms, on_batch=self.deliver_after
        )
        self._waiting: deque[tuple[str, Folder]] = deque()
        self._numbered: list[tuple[str, Folder]] = []

    def inbox(self, name: str) -> FolderLog:
        return FolderLog(self.folder / "inbox" / name, self.schema)

    def stream(self, name: str) -> DataFrame:
        return self.inbox(name).stream()

    def queue(
        self,
        part: str = "all",
        *,
        by: Column | None = None,
        min_slices: int = MIN_SLICES,
        slice_rows: int | None = None,
        **logs: DataFrame,
    ) -> None:
        """Slice `logs` at shared boundaries of the integer `by` (default: seq) and queue them.

        Call this before the job starts. Each log goes to the inbox of the same name. Slices are
        roughly equal and sized to stay within `slice_rows`, which by default scales with the
        cluster. Queue input for a later run of the job under a different `part`.
        """

        def assign_slices(records: DataFrame) -> DataFrame:
            rows_per_slice = slice_rows or SLICE_ROWS_PER_CORE * cores
            num_partitions, total_rows, max_partition_rows = _get_partition_stats(
                records
            )
            num_slices = max(min_slices, math.ceil(total_rows / rows_per_slice))
            sliced_df = with_slices(records, F.col("_by"), num_slices)
            # Skip the shuffle if partitions are balanced and can fill a row group per slice.
            is_balanced = max_partition_rows * cores <= 2 * total_rows
            fills_row_groups = (
                total_rows >= num_partitions * num_slices * _ROWS_PER_ROW_GROUP
            )
            return (
                sliced_df
                if is_balanced and fills_row_groups
                else _repartition_by_slice(sliced_df)
            )

        cores = self.folder.spark.sparkContext.defaultParallelism
        self._waiting += self._cut(
            part, logs, F.col("seq") if by is None else by, assign_slices
        )
        self._deliver_next()

    def queue_numbered(self, slice_id: Column, **logs: DataFrame) -> None:
        """Like `queue`, with one slice for each value of the integer `slice_id`.

        Use this when a job's result depends on the slice boundaries, which must then be independent
        of input and cluster size. Each slice is one micro-batch, even after a restart.
        """

        def assign_slices(records: DataFrame) -> DataFrame:
            return _repartition_by_slice(records.withColumn("slice", F.col("_by")))

        self._numbered = self._cut("all", logs, slice_id, assign_slices)
        if self._numbered:
            self._deliver(*self._numbered[0])

    def deliver_after(self, batch_id: int) -> None:
        """Move the slice that follows micro-batch `batch_id` into the inboxes.

        The job calls this at the start of a micro-batch. It does not poll for input meanwhile, so
        its next batch reads that slice from all inboxes together.
        """
        if batch_id + 1 < len(self._numbered):
            self._deliver(*self._numbered[batch_id + 1])
        else:
            self._deliver_next()

    def _deliver_next(self) -> None:
        delivered = False
        while self._waiting and not delivered:
            delivered = self._deliver(*self._waiting.popleft())

    def _deliver(self, load: str, folder: Folder) -> bool:
        """Move a slice's remaining partitions into the inboxes. Return whether there were any."""
        partitions = folder.names()
        for partition in partitions:
            inbox = self.inbox(partition.removeprefix("inbox="))
            inbox.folder.create()
            (folder / partition).touch()
            (folder / partition).publish_as(inbox.load_folder(load))
        return bool(partitions)

    def _cut(
        self,
        part: str,
        logs: dict[str, DataFrame],
        by: Column,
        assign_slices: Callable[[DataFrame], DataFrame],
    ) -> list[tuple[str, Folder]]:
        part_dir = self.folder / "slices" / part
        columns = StructType.fromDDL(self.schema).names
        if not part_dir.exists():
            tagged_dfs = (
                log.select(*columns, by.alias("_by"), F.lit(name).alias("inbox"))
                for name, log in logs.items()
            )
            records = assign_slices(
                functools.reduce(DataFrame.unionByName, tagged_dfs)
            ).drop("_by")
            writer = records.write.options(
                **_SMALL_ROW_GROUP_OPTIONS, **NO_DICTIONARY_ENCODING_OPTIONS
            )
            staged = (self.folder / "slices").stage(
                writer.partitionBy("slice", "inbox")
            )
            staged.publish_as(part_dir)
        slice_ids = sorted(
            int(name.removeprefix("slice=")) for name in part_dir.names()
        )
        return [
            (f"{part}-{slice_id}", part_dir / f"slice={slice_id}")
            for slice_id in slice_ids
        ]


def _get_partition_stats(records: DataFrame) -> tuple[int, ...]:
    """Return the number of non-empty partitions, total rows and rows in the largest partition."""
    partition_counts = records.groupBy(F.spark_partition_id()).count()
    (stats,) = partition_counts.select(
        F.count("*"), F.sum("count"), F.max("count")
    ).collect()
    return tuple(value or 0 for value in stats)


def _repartition_by_slice(records: DataFrame) -> DataFrame:
    """Rebalance by slice, so the file count scales with data size, not tasks times slices."""
    return records.hint("rebalance", "slice", "inbox")
