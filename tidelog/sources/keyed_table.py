"""A merge-on-read table that supports upserts and deletes on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.operators.tables import latest_by_key
from tidelog.scratch import materialize
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import checked_load_name

_COMPACTED_NAME = "whole.table"
_COMPACTION_CHECK_INTERVAL = 16
_MAX_PARTS = 128

# Up to this many keys are inlined in an IN filter, so predicate pushdown can skip Parquet pages.
_MAX_KEYS_IN_FILTER = 128
# Up to this many keys are broadcast, as 8-byte hashes.
_MAX_BROADCAST_KEYS = 2_000_000


class KeyedTable:
    """A single-writer table with one row per key, updated in named loads.

    Each load writes only its changed rows to a versioned subfolder, and reads take the latest row
    per key. Upsert cost therefore scales with the size of the load, not of the table. Loads are
    atomic and idempotent: reapplying an existing load is a no-op.
    """

    def __init__(self, folder: Folder, schema: str, key: Sequence[str]) -> None:
        self.folder = folder
        self.key = list(key)
        self.columns = StructType.fromDDL(schema).names
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _version bigint, _deleted boolean"
        )

    def upsert(
        self, rows: DataFrame, load: str, delete_where: Column | None = None
    ) -> None:
        """Upsert `rows`, which must be unique by key. Rows matching `delete_where` are deleted."""
        if load not in self.loads():
            is_deleted = (
                F.lit(False) if delete_where is None else delete_where.eqNullSafe(True)
            )
            self._write(
                rows.withColumn("_deleted", is_deleted), checked_load_name(load)
            )
            self._compact_if_worthwhile()

    def accumulate(self, rows: DataFrame, load: str, counters: Sequence[str]) -> None:
        """Upsert `rows`, adding their `counters` columns to the stored values."""
        if load not in self.loads():
            rows = materialize(rows)
            stored_df = self.read(rows).select(
                *self.key, F.struct(*counters).alias("_stored")
            )
            sums = {
                name: F.col(name) + F.zeroifnull(F.col("_stored")[name])
                for name in counters
            }
            self.upsert(rows.join(stored_df, self.key, "left").withColumns(sums), load)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later loads.

        `keys_df` has some or all of the key columns, and is evaluated more than once. Non-matching
        rows are filtered at the scan and never shuffled, though hash collisions may let some pass.
        """
        spark = self.folder.spark
        parts = self._current_parts()
        if not parts:
            return (
                spark.createDataFrame([], self._stored_schema)
                .limit(0)
                .select(self.columns)
            )
        stored_df = spark.read.schema(self._stored_schema).parquet(
            *(part.path for part in parts)
        )
        if keys_df is not None:
            stored_df = self._narrowed(stored_df, keys_df)
        if len(parts) > 1:
            stored_df = latest_by_key(stored_df, self.key, ["_version"])
        return stored_df.filter(~F.col("_deleted")).select(self.columns)

    def loads(self) -> list[str]:
        """Return the names of the loads applied so far, oldest first."""
        labels = (name.partition("-")[2] for name in self.folder.names())
        return [label for label in labels if label != _COMPACTED_NAME]

    def compact(self) -> None:
        """Write a full snapshot. Files from earlier loads stay on disk but are no longer read."""
        self._write(self.read().withColumn("_deleted", F.lit(False)), _COMPACTED_NAME)

    def _narrowed(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        key_cols = [column for column in self.key if column in keys_df.columns]
        keys_df = keys_df.select(key_cols).to(stored_df.select(key_cols).schema)
        key_count = keys_df.count()
        leading_key = F.col(key_cols[0])
        if key_count <= _MAX_KEYS_IN_FILTER and keys_df.dtypes[0][1] in (
            "string",
            "int",
            "bigint",
        ):
            key_values = [
                value for (value,) in keys_df.select(leading_key).dropna().collect()
            ]
            stored_df = stored_df.filter(
                leading_key.isin(key_values) | leading_key.isNull()
            )
        hashes = keys_df.select(F.xxhash64(*key_cols).alias("_wanted"))
        hashes = (
            F.broadcast(hashes)
            if key_count <= _MAX_BROADCAST_KEYS
            else hashes.distinct()
        )
        return stored_df.join(
            hashes, F.xxhash64(*key_cols) == F.col("_wanted"), "left_semi"
        )

    def _write(self, rows: DataFrame, label: str) -> None:
        names = self.folder.names()
        version = int(names[-1].partition("-")[0]) + 1 if names else 0
        versioned_df = rows.withColumn("_version", F.lit(version)).select(
            self._stored_schema.names
        )
        sorted_df = versioned_df.to(self._stored_schema).sortWithinPartitions(self.key)
        staged = self.folder.stage(sorted_df.write)
        staged.publish_as(self.folder / f"{version:012d}-{label}")

    def _current_parts(self) -> list[Folder]:
        """Return the folders of the latest compaction and all subsequent loads."""
        names = self.folder.names()
        start = max(
            (i for i, name in enumerate(names) if name.endswith(_COMPACTED_NAME)),
            default=0,
        )
        return [self.folder / name for name in names[start:]]

    def _compact_if_worthwhile(self) -> None:
        """Compact once the deltas reach the base's size, or are too many to list on every read."""
        base, *deltas = self._current_parts()
        check_due = deltas and len(deltas) % _COMPACTION_CHECK_INTERVAL == 0
        if (
            len(deltas) >= _MAX_PARTS
            or check_due
            and sum(map(Folder.size, deltas)) >= base.size()
        ):
            self.compact()
