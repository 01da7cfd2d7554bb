"""Apply a user-defined stateful function to each key's records in order."""

import itertools
import math
import sys
from collections import namedtuple
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from tidelog.operators.running import Aggregate
from tidelog.operators.segments import SEGMENT, is_split, get_row_bound, split_hot_keys
from tidelog.topics import LOG_ORDER

# Pickle steps by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])

# Enough rows to amortize the overhead of sending a task to a Python worker.
_ROWS_PER_TASK = 262_144


@dataclass(frozen=True)
class KeyedStep:
    """A stateful function `apply(state, record) -> (state, output)` and its Spark types.

    `state` is a value of the Spark type `state_type`, with structs represented as dicts. It is
    None for a key without state, and returning None clears the key's state. `record` is a named
    tuple of the columns in `reads`. `output` is a tuple matching `output_schema`, a list of such
    tuples, or None to emit nothing. The function may be retried after a failure, so it must depend
    only on its arguments.

    If the state is a `total`, `running_max` or `running_min` over the records, have `advance`
    return that aggregate. Hot keys are then split, since each segment's initial state can be
    computed without running the step. This does not restrict what the step emits.
    """

    apply: Callable[..., tuple[Any, Any]]
    state_type: str
    output_schema: str
    reads: Sequence[str] = ()
    advance: Callable[[], Aggregate] | None = None

    def over_runs(
        self,
        states: pa.Array,
        lengths: np.ndarray,
        records: pa.RecordBatch,
        output_type: pa.ListType,
    ) -> tuple[pa.Array, pa.ListArray]:
        """Return the final state of each run of same-key records, and each record's outputs."""
        columns = [column.to_pylist() for column in records.columns]
        values = zip(*columns, strict=True) if columns else itertools.repeat(())
        record_iter = map(namedtuple("Record", self.reads)._make, values)
        final_states, outputs = [], []
        for state, length in zip(states.to_pylist(), lengths.tolist(), strict=True):
            for record in itertools.islice(record_iter, length):
                state, emitted = self.apply(state, record)
                outputs.append(
                    [emitted] if isinstance(emitted, tuple) else emitted or None
                )
            final_states.append(state)
        return pa.array(final_states, states.type), pa.array(outputs, output_type)


@dataclass(frozen=True)
class ArrowStep(KeyedStep):
    """A vectorized step: `apply(states, lengths, records) -> (states, columns)`.

    The Arrow batch `records` consists of ordered runs of same-key records. `lengths` holds the
    length of each run, and the Arrow array `states` its initial state. The function returns the
    final state of each run, and the columns of `output_schema` with one value per record.
    """

    def over_runs(
        self,
        states: pa.Array,
        lengths: np.ndarray,
        records: pa.RecordBatch,
        output_type: pa.ListType,
    ) -> tuple[pa.Array, pa.ListArray]:
        final_states, columns = self.apply(states, lengths, records)
        fields = list(output_type.value_type)
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ]
        emitted = pa.StructArray.from_arrays(arrays, fields=fields)
        outputs = pa.ListArray.from_arrays(
            np.arange(len(emitted) + 1), emitted, output_type
        )
        return pa.array(final_states, states.type), outputs


@dataclass(frozen=True)
class Stepped:
    """The outputs and final states from one pass of a step. Call `kept_by` before reading both.

    `rows` has an `_output` array, and a `_closing` struct on the last row of each key or segment.
    """

    rows: DataFrame
    key: Sequence[str]
    is_segmented: bool = False

    @property
    def emitted(self) -> DataFrame:
        """One row per output: the input record with the output's columns appended."""
        output_df = self.rows.select("*", F.inline("_output")).drop(
            "_output", "_closing"
        )
        return output_df.drop(SEGMENT) if self.is_segmented else output_df

    @property
    def closing(self) -> DataFrame:
        """One row per key that had records, with its final state as `value`."""
        last_rows = self.rows.where(F.isnotnull("_closing"))
        value = F.col("_closing.value")
        if not self.is_segmented:
            return last_rows.select(*self.key, value)
        hot_key_states = (
            last_rows.where(is_split()).groupBy(*self.key).agg(F.max_by(value, SEGMENT))
        )
        return (
            last_rows.where(~is_split()).select(*self.key, value).union(hot_key_states)
        )

    def kept_by(self, persist: Callable[[DataFrame], DataFrame]) -> "Stepped":
        """Return a copy with `rows` cached or materialized by `persist`, so the step runs once."""
        return replace(self, rows=persist(self.rows))


def apply_step_by_key(
    df: DataFrame,
    key: Sequence[str],
    step: KeyedStep,
    order: Sequence[str] = LOG_ORDER,
    opening: DataFrame | None = None,
) -> Stepped:
    """Apply `step` to each key's rows in `order`, starting from its `value` in `opening`, if any.

    Spark sorts each partition and streams it through the step, so memory use does not depend on
    the number of rows per key. If the step has `advance`, hot keys are split across tasks and `df`
    is read up to three times. Otherwise, each key is processed sequentially by a single task.
    """
    segments = split_hot_keys(df, key, order) if step.advance else None
    if segments is None or segments.hot_rows is None:
        return Stepped(_apply_step_to_partitions(df, key, step, order, opening), key)
    initial_states = _compute_segment_initial_states(
        segments.hot_rows, key, step, opening
    )
    return Stepped(
        _apply_step_to_partitions(
            segments.rows, [*key, SEGMENT], step, order, initial_states
        ),
        key,
        True,
    )


def _compute_segment_initial_states(
    hot_rows: DataFrame, key: Sequence[str], step: KeyedStep, opening: DataFrame | None
) -> DataFrame:
    """Compute each segment's initial `value` from the key's initial state and earlier segments."""
    aggregate = step.advance()
    partials = hot_rows.groupBy(*key, SEGMENT).agg(
        aggregate.reduce(aggregate.value).alias("value")
    )
    if opening is not None:
        partials = partials.unionByName(opening.withColumn(SEGMENT, F.lit(0)))
    window = (
        Window.partitionBy(*key)
        .orderBy(SEGMENT)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value = F.col("value")
    initial_state = F.when(is_split(), aggregate.reduce(value).over(window)).otherwise(
        value
    )
    return partials.withColumn("value", initial_state.cast(step.state_type))


def _apply_step_to_partitions(
    df: DataFrame,
    key: Sequence[str],
    step: KeyedStep,
    order: Sequence[str],
    opening: DataFrame | None,
) -> DataFrame:
    output_type = ArrayType(StructType.fromDDL(step.output_schema))
    final_state_type = StructType.fromDDL(f"value {step.state_type}")
    arrow_types = to_arrow_type(output_type), to_arrow_type(final_state_type)
    schema = StructType([*df.schema.toNullable()]).add("_output", output_type)
    executor_step = replace(step, advance=None)

    input_df = df.withColumn("_opening", F.lit(None).cast(step.state_type))
    if opening is not None:
        states = opening.select(*key, F.col("value").alias("_opening"))
        input_df = input_df.unionByName(states.where(F.isnotnull("_opening")), True)
    return (
        input_df.repartition(_get_task_count(df.sparkSession), *key)
        .sortWithinPartitions(*key, F.isnull("_opening"), *order)
        .mapInArrow(
            lambda batches: _process_partition(
                batches, list(key), executor_step, *arrow_types
            ),
            schema.add("_closing", final_state_type),
        )
    )


def _get_task_count(spark: SparkSession) -> int:
    """Return an explicit partition count, since Spark coalesces by size and not by compute cost.

    This is the shuffle partition count, or as few as one per core for an input known to be small.
    """
    target_tasks = max(
        spark.sparkContext.defaultParallelism, get_row_bound(spark) / _ROWS_PER_TASK
    )
    return math.ceil(
        min(target_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def _process_partition(
    batches: Iterator[pa.RecordBatch],
    key: list[str],
    step: KeyedStep,
    output_type: pa.ListType,
    final_state_type: pa.StructType,
) -> Iterator[pa.RecordBatch]:
    """Apply `step` to a sorted partition, keeping rows with output and each key's last row."""
    carried_state = None
    for batch, next_batch in itertools.pairwise(itertools.chain(batches, [None])):
        is_key_end = _last_row_of_key_mask(batch, next_batch, key)
        run_starts = np.flatnonzero(np.append(True, is_key_end[:-1]))
        states = batch["_opening"].take(run_starts).cast(final_state_type["value"].type)
        if carried_state is not None:
            states = pa.concat_arrays([carried_state, states[1:]])
        is_record = batch["_opening"].is_null().to_numpy(zero_copy_only=False)
        records = batch.filter(is_record).drop_columns("_opening")
        lengths = np.add.reduceat(is_record, run_starts, dtype=np.int64)
        has_records = lengths > 0

        new_states, outputs = step.over_runs(
            states.filter(has_records),
            lengths[has_records],
            records.select(list(step.reads)),
            output_type,
        )
        carried_state = (
            None if is_key_end[-1] else (new_states if has_records[-1] else states)[-1:]
        )
        key_continues = ~is_key_end[is_record]
        run_indices = pa.array(
            np.repeat(np.arange(len(new_states)), lengths[has_records]),
            mask=key_continues,
        )
        final_states = pa.StructArray.from_arrays(
            [new_states.take(run_indices)],
            fields=list(final_state_type),
            mask=pa.array(key_continues),
        )
        result = records.append_column("_output", outputs).append_column(
            "_closing", final_states
        )
        yield result.filter(pc.or_(outputs.is_valid(), final_states.is_valid()))


def _last_row_of_key_mask(
    batch: pa.RecordBatch, next_batch: pa.RecordBatch | None, key: list[str]
) -> np.ndarray:
    """Return a mask of the rows that are followed by a different key or end the partition."""
    lookahead = batch[-1:] if next_batch is None else next_batch[:1]
    is_key_end = np.zeros(len(batch), bool)
    for column in (
        pa.Table.from_batches([batch, lookahead]).select(key).flatten().columns
    ):
        values, next_values = column[:-1], column[1:]
        null_mismatch = pc.xor(values.is_null(), next_values.is_null())
        is_key_end |= pc.coalesce(
            pc.not_equal(values, next_values), null_mismatch
        ).to_numpy()
    is_key_end[-1] |= next_batch is None
    return is_key_end
