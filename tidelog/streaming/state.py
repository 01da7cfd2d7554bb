"""Per-key state management for streaming queries.

Stateful APIs such as `applyInPandasWithState` process all records for a key in one task, so a hot
key bottlenecks the entire stream. Here, records bypass the stateful operator and are combined with
the state by batch operators, which handle skew by splitting hot keys.

State that never needs keys deleted is a streaming aggregation in Spark's state store. Aggregations
cannot delete rows, so state that needs deletes is kept in a Parquet table alongside the checkpoint.
"""

from collections import deque
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import takewhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidelog.operators.broadcast import MAX_BROADCAST_BYTES
from tidelog.session import session_settings
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import checked_load_name
from tidelog.streaming.runner import MicroBatch, StreamSettings, start_stream

# Let AQE coalesce the partitions of cached DataFrames. Otherwise every shuffle partition, however
# small, costs one task per read and one file per write.
_ADAPTIVE_CACHE_SETTINGS = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


class StateTable:
    """The current `value` per key, stored as a full Parquet snapshot for each batch with changes."""

    def __init__(self, folder: Folder, schema: str, key: Sequence[str]) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self._written: deque[Folder] = deque()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding the batch whose load name is `before`."""
        spark = self.folder.spark
        snapshot_names = list(
            takewhile(
                lambda name: name.partition("-")[2] != before, self.folder.names()
            )
        )
        if not snapshot_names:
            return spark.createDataFrame([], self.schema).limit(0)
        return spark.read.schema(self.schema).parquet(
            (self.folder / snapshot_names[-1]).path
        )

    def update(self, changes_df: DataFrame, load_name: str) -> None:
        """Upsert `changes_df` into a new snapshot, unless one already exists for `load_name`.

        `changes_df` must have one row per key and is read multiple times. A null `value` deletes
        the key.
        """
        snapshot_names = self.folder.names()
        if (
            load_name in (name.partition("-")[2] for name in snapshot_names)
            or not changes_df.count()
        ):
            return
        changes_df = changes_df.select(self.schema.names).to(self.schema)
        unchanged_df = filter_by_keys(
            self.read(), changes_df.select(self.key), "left_anti"
        )
        staged = self.folder.stage(
            unchanged_df.unionByName(changes_df.where(F.isnotnull("value"))).write
        )
        version = int(snapshot_names[-1].partition("-")[0]) + 1 if snapshot_names else 0
        snapshot_dir = self.folder / f"{version:012d}-{checked_load_name(load_name)}"
        staged.publish_as(snapshot_dir)

        # Retain the previous snapshot for batch retries. Delete older ones written by this instance.
        self._written.append(snapshot_dir)
        if len(self._written) > 2:
            self._written.popleft().remove()


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Filter `df` with a null-safe semi-join or anti-join on the columns of `keys_df`.

    `keys_df` is read twice. If it is small enough to broadcast, `df` is not shuffled.
    """
    estimated_bytes = keys_df.select(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).collect()[0][0]
    join_keys_df = keys_df.toDF(*(f"_{name}" for name in keys_df.columns))
    join_keys_df = (
        F.broadcast(join_keys_df)
        if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES
        else join_keys_df.distinct()
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_{name}")) for name in keys_df.columns
    ]
    return df.join(join_keys_df, join_conditions, how)


def start_with_state(
    stream_df: DataFrame,
    stateful_df: DataFrame,
    batch_handler: Callable[[MicroBatch, DataFrame], None],
    settings: StreamSettings,
    stage_conditions: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Call `batch_handler(batch, updated_df)` for each micro-batch of `stream_df` and `stateful_df`.

    Both streams must derive from the same source DataFrame so that they stay in sync. If
    `stateful_df` is an aggregation, `updated_df` holds the post-batch values of the rows the batch
    updated. Spark partially aggregates before the shuffle, so a hot key costs one row per task.
    """
    combined_df = stream_df.unionByName(
        stateful_df.select(F.struct("*").alias("_updated")), allowMissingColumns=True
    )
    is_record = F.isnull("_updated")

    def split_and_process_batch(batch: MicroBatch) -> None:
        records_df = batch.records.where(is_record).drop("_updated")
        batch_handler(
            replace(batch, records=records_df),
            batch.records.where(~is_record).select("_updated.*"),
        )

    record_conditions = {
        stage: is_record & condition
        for stage, condition in (stage_conditions or {}).items()
    }
    return start_stream(
        combined_df, split_and_process_batch, settings, record_conditions
    )


def start_with_state_table(
    stream_df: DataFrame,
    select_keys: Callable[[DataFrame], DataFrame],
    value_type: str,
    batch_handler: Callable[[MicroBatch, DataFrame], DataFrame],
    settings: StreamSettings,
    stage_conditions: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Call `batch_handler(batch, initial_state_df)` per micro-batch and save the returned state.

    `select_keys` returns the key columns to look up for a DataFrame of records. `initial_state_df`
    has those columns and the pre-batch `value` for those keys, and may include other keys.
    `batch_handler` returns the same columns, with one row per changed key. A null `value` deletes
    the key. Lookups do not create state, and state never expires.

    A retried batch reads the snapshot preceding its own load, so it receives the same
    `initial_state_df`.
    """
    state_table = get_state_table(
        settings.state, dict(select_keys(stream_df).dtypes), value_type
    )

    def process_batch(batch: MicroBatch) -> None:
        snapshot_df = state_table.read(before=batch.load)
        initial_state_df = filter_by_keys(
            snapshot_df, select_keys(batch.records), "left_semi"
        )
        with session_settings(batch.records.sparkSession, _ADAPTIVE_CACHE_SETTINGS):
            changes_df = batch.cache(batch_handler(batch, initial_state_df))
        batch.start(state_table.update, changes_df, batch.load)

    return start_stream(stream_df, process_batch, settings, stage_conditions)


def get_state_table(
    state_dir: Folder, key_types: Mapping[str, str], value_type: str
) -> StateTable:
    """Return the state table of the stream checkpointed in `state_dir`."""
    if (state_dir / "remembered").names():
        raise ValueError(
            f"{state_dir.path} holds state in an earlier format; take a new state folder"
        )
    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in key_types.items()
    )
    return StateTable(
        state_dir / "memory", f"{key_schema}, value {value_type}", list(key_types)
    )
