"""Streaming execution of user-defined stateful steps and keyed folds."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.column_fold import ColumnFold
from tidelog.operators.fold import Fold, fold_steps
from tidelog.operators.stepping import KeyedStep, apply_step_by_key
from tidelog.streaming.runner import MicroBatch, StreamSettings
from tidelog.streaming.state import start_with_state_table


def start_keyed_step(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    step: KeyedStep,
    batch_handler: Callable[[MicroBatch, DataFrame], None],
    settings: StreamSettings,
    events_of: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Call `batch_handler(batch, output_df)` with the output of `step` for each micro-batch.

    `events_of` selects the step's input rows. They are processed in log order, starting from the
    state saved by previous batches, which is equivalent to `apply_step_by_key` over the full log.
    """

    def process_batch(batch: MicroBatch, initial_state_df: DataFrame) -> DataFrame:
        events_df = events_of(batch.records)
        result = apply_step_by_key(
            events_df, key_cols, step, opening=initial_state_df
        ).kept_by(batch.cache)
        batch_handler(batch, result.emitted)
        return result.closing

    return start_with_state_table(
        stream_df,
        lambda df: events_of(df).select(*key_cols),
        step.state_type,
        process_batch,
        settings,
    )


def start_fold(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    fold: Fold | ColumnFold,
    batch_handler: Callable[[MicroBatch, DataFrame], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Call `batch_handler(batch, output_df)` with the output of `fold` for each micro-batch.

    `output_df` contains each record with its key's value `before` and `after` that record is
    applied. Each batch is folded in log order, starting from the state saved by previous batches.
    """

    def process_batch(batch: MicroBatch, initial_state_df: DataFrame) -> DataFrame:
        result = fold_steps(
            batch.records, key_cols, fold, opening=initial_state_df
        ).kept_by(batch.cache)
        batch_handler(batch, result.emitted)
        return result.closing

    return start_with_state_table(
        stream_df,
        lambda df: df.select(*key_cols),
        fold.value_type,
        process_batch,
        settings,
    )
