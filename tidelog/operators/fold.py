"""Fold each key's records in order, from an initial value, with a non-associative step function.

A `ColumnFold` runs entirely in the JVM. A `Fold` accepts any Python function.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.column_fold import (
    ColumnFold,
    CounterPredicate,
    fold_running_values,
    fold_final_values,
)
from tidelog.operators.segments import SEGMENT, split_hot_keys
from tidelog.operators.stepping import KeyedStep, Stepped, apply_step_by_key
from tidelog.topics import LOG_ORDER


@dataclass(frozen=True)
class Fold:
    """A fold defined by an `initial` value and a Python function `step(value, record) -> value`.

    Values have the Spark type `value_type` and must not be None or mutated in place. `record` is
    a named tuple of the columns in `reads`.

    If the fold has only a few possible values, as in a state machine, list them in `domain`. Hot
    keys are then split: each segment is folded from every possible start value in one pass, and
    the outcome for the actual start value is selected afterwards (Mytkowicz et al., Data-Parallel
    Finite-State Machines, 2014).
    """

    initial: Any
    step: Callable[[Any, Any], Any]
    value_type: str
    reads: Sequence[str] = ()
    domain: Sequence[Any] = ()


def fold_by_key(
    df: DataFrame,
    key: Sequence[str],
    fold: Fold | ColumnFold,
    order: Sequence[str] = LOG_ORDER,
    **counters: CounterPredicate,
) -> DataFrame:
    """Return one row per key, with the `value` after its last record.

    A `ColumnFold` also supports `counters`: each counts the records whose before and after values
    satisfy a predicate. Tracking counts outside the value keeps the domain small.
    """
    projected_df = _select_required_columns(df, key, fold, order)
    if isinstance(fold, ColumnFold):
        return fold_final_values(projected_df, key, fold, order, counters)
    if counters:
        raise TypeError("only a ColumnFold can have tallies")
    return _fold_in_python(projected_df, key, fold, order, None, emits=False).closing


def fold_steps(
    df: DataFrame,
    key: Sequence[str],
    fold: Fold | ColumnFold,
    order: Sequence[str] = LOG_ORDER,
    opening: DataFrame | None = None,
) -> Stepped:
    """Emit each row with its key's value `before` and `after` that row is applied.

    To resume an earlier fold, pass its state as `opening`: each key's `value` there overrides the
    initial value. With a `domain`, `df` is read up to three times, so materialize it first if it
    is expensive to compute.
    """
    if isinstance(fold, ColumnFold):
        return fold_running_values(df, key, fold, order, opening)
    return _fold_in_python(df, key, fold, order, opening, emits=True)


def _fold_in_python(
    df: DataFrame,
    key: Sequence[str],
    fold: Fold,
    order: Sequence[str],
    opening: DataFrame | None,
    emits: bool,
) -> Stepped:
    def update_state(state: Any, record: Any) -> tuple[Any, tuple | None]:
        before = fold.initial if state is None else state
        after = fold.step(before, record)
        return after, (before, after) if emits else None

    output_schema = f"before {fold.value_type}, after {fold.value_type}"
    step = KeyedStep(update_state, fold.value_type, output_schema, fold.reads)
    segments = split_hot_keys(df, key, order) if fold.domain else None
    if segments is None or segments.hot_rows is None:
        return apply_step_by_key(df, key, step, order, opening)

    start_values_df = _segment_start_values(
        segments.hot_rows, key, fold, order, opening
    )
    if opening is not None:
        start_values_df = start_values_df.unionByName(
            opening.withColumn(SEGMENT, F.lit(0))
        )
    return Stepped(
        apply_step_by_key(
            segments.rows, [*key, SEGMENT], step, order, start_values_df
        ).rows,
        key,
        True,
    )


def _segment_start_values(
    hot_df: DataFrame,
    key: Sequence[str],
    fold: Fold,
    order: Sequence[str],
    opening: DataFrame | None,
) -> DataFrame:
    """Compute the start `value` for each segment of a hot key."""
    domain = list(fold.domain)
    segment_key = [*key, SEGMENT]

    def update_all_states(values: list | None, record: Any) -> tuple[list, None]:
        return [fold.step(value, record) for value in values or domain], None

    transition_step = KeyedStep(
        update_all_states, f"array<{fold.value_type}>", "unused int", fold.reads
    )
    transitions_df = apply_step_by_key(
        _select_required_columns(hot_df, segment_key, fold, order),
        segment_key,
        transition_step,
        order,
    ).closing
    segment_fold = Fold(
        initial=fold.initial,
        step=lambda value, segment: segment.value[domain.index(value)],
        value_type=fold.value_type,
        reads=["value"],
    )
    segment_states_df = fold_steps(
        transitions_df, key, segment_fold, [SEGMENT], opening
    ).emitted
    return segment_states_df.select(*segment_key, F.col("before").alias("value"))


def _select_required_columns(
    df: DataFrame, key: Sequence[str], fold: Fold | ColumnFold, order: Sequence[str]
) -> DataFrame:
    return df.select(*dict.fromkeys([*key, *order, *fold.reads]))
