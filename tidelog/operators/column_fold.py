"""Folds whose step is a column expression, run in the JVM over each segment's sorted records."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.segments import SEGMENT, is_split, split_hot_keys
from tidelog.operators.stepping import Stepped

# A predicate on the fold's values before and after a record.
CounterPredicate = Callable[[Column, Column], Column]

# Appending to an array copies it, so a segment's running values are computed in blocks.
_BLOCK_RECORDS = 64


@dataclass(frozen=True)
class ColumnFold:
    """A fold defined by an `initial` value and a column function `step(value, record) -> value`.

    `record` is a struct with the columns in `reads`. `domain` lists every value that the fold can
    take. This allows hot keys to be split, which bounds the size of the collected record arrays.
    """

    initial: Any
    step: Callable[[Column, Column], Column]
    value_type: str
    reads: Sequence[str]
    domain: Sequence[Any]

    def __post_init__(self) -> None:
        if self.initial not in self.domain:
            raise ValueError(
                "the domain must list every value, the initial one included"
            )

    def literal(self, value: Any) -> Column:
        return F.lit(value).cast(self.value_type)

    def after(self, value: Column, record: Column) -> Column:
        return self.step(value, record).cast(self.value_type)

    def pick(self, outcomes: Column, value: Column) -> Column:
        """Look up the outcome for `value` in `outcomes`, which has one entry per domain value."""
        position = F.array_position(F.array(*map(self.literal, self.domain)), value)
        return F.element_at(outcomes, position.cast("int"))


def fold_final_values(
    df: DataFrame,
    key: Sequence[str],
    fold: ColumnFold,
    order: Sequence[str],
    counters: Mapping[str, CounterPredicate],
) -> DataFrame:
    """Return the final `value` and counters for each key. Every row is shuffled once."""
    segments = split_hot_keys(df, key, order)
    initial = fold.literal(fold.initial)
    records = _collect_sorted_records(order, fold.reads)
    outcome = _fold_records(records, initial, fold, counters).alias("outcome")
    folded_df = segments.rows.filter(~is_split()).groupBy(*key).agg(outcome)
    if segments.hot_rows is not None:

        def merge_segment(acc: Column, segment: Column) -> Column:
            segment_outcome = fold.pick(segment["outcomes"], acc["value"])
            sums = (
                (acc[name] + segment_outcome[name]).alias(name) for name in counters
            )
            return F.struct(segment_outcome["value"].alias("value"), *sums)

        sorted_segments = _collect_sorted_records([SEGMENT], ["outcomes"])
        merged_outcome = F.aggregate(
            sorted_segments, _initial_accumulator(initial, counters), merge_segment
        )
        transitions_df = _segment_transitions(
            segments.hot_rows, key, fold, order, counters
        )
        folded_df = folded_df.union(transitions_df.groupBy(*key).agg(merged_outcome))
    return folded_df.select(*key, "outcome.*")


def fold_running_values(
    df: DataFrame,
    key: Sequence[str],
    fold: ColumnFold,
    order: Sequence[str],
    initial_state_df: DataFrame | None,
) -> Stepped:
    """Emit each row with its key's value `before` and `after` that row is applied."""
    segments = split_hot_keys(df, key, order)
    if segments.hot_rows is None:
        return Stepped(_scan_groups(df, key, fold, order, initial_state_df), key)

    transitions_df = _segment_transitions(segments.hot_rows, key, fold, order, {})
    segment_fold = replace(
        fold, step=lambda value, segment: fold.pick(segment["outcomes"], value)["value"]
    )
    segment_states_df = Stepped(
        _scan_groups(transitions_df, key, segment_fold, [SEGMENT], initial_state_df),
        key,
    ).emitted
    start_values_df = segment_states_df.select(
        *key, SEGMENT, F.col("before").alias("value")
    )
    if initial_state_df is not None:
        start_values_df = start_values_df.unionByName(
            initial_state_df.withColumn(SEGMENT, F.lit(0))
        )
    return Stepped(
        _scan_groups(segments.rows, [*key, SEGMENT], fold, order, start_values_df),
        key,
        True,
    )


def _segment_transitions(
    hot_df: DataFrame,
    key: Sequence[str],
    fold: ColumnFold,
    order: Sequence[str],
    counters: Mapping[str, CounterPredicate],
) -> DataFrame:
    """Compute each segment's `outcomes`, one for every possible start value."""
    grouped_df = hot_df.groupBy(*key, SEGMENT).agg(
        _collect_sorted_records(order, fold.reads).alias("_all")
    )
    outcomes = (
        _fold_records(F.col("_all"), fold.literal(v), fold, counters)
        for v in fold.domain
    )
    return grouped_df.select(*key, SEGMENT, F.array(*outcomes).alias("outcomes"))


def _fold_records(
    records: Column,
    start_value: Column,
    fold: ColumnFold,
    counters: Mapping[str, CounterPredicate],
) -> Column:
    def accumulate(acc: Column, record: Column) -> Column:
        before = acc["value"]
        after = fold.after(acc["value"], record)
        counts = (
            (acc[name] + F.when(predicate(before, after), 1).otherwise(0)).alias(name)
            for name, predicate in counters.items()
        )
        return F.struct(after.alias("value"), *counts)

    return F.aggregate(records, _initial_accumulator(start_value, counters), accumulate)


def _initial_accumulator(
    value: Column, counters: Mapping[str, CounterPredicate]
) -> Column:
    return F.struct(
        value.alias("value"), *(F.lit(0).cast("bigint").alias(n) for n in counters)
    )


def _collect_sorted_records(order: Sequence[str], columns: Sequence[str]) -> Column:
    return F.sort_array(F.collect_list(F.struct(*dict.fromkeys([*order, *columns]))))


def _scan_groups(
    df: DataFrame,
    group_columns: Sequence[str],
    fold: ColumnFold,
    order: Sequence[str],
    initial_state_df: DataFrame | None,
) -> DataFrame:
    """Compute a running fold per group, adding the `Stepped` columns. Group size must be bounded."""
    record_columns = [column for column in df.columns if column not in group_columns]
    records_df = df.select(
        *group_columns,
        F.struct(*dict.fromkeys([*order, *record_columns])).alias("_record"),
    )
    start_value = fold.literal(fold.initial)
    if initial_state_df is not None:
        records_df = records_df.unionByName(
            initial_state_df.select(*group_columns, "value"), allowMissingColumns=True
        )
        start_value = F.coalesce(F.first("value", ignorenulls=True), start_value)

    def scan_array(
        array_column: str, start_column: str, step: Callable[[Column, Column], Column]
    ) -> Column:
        initial_acc = F.array(start_column).cast(f"array<{fold.value_type}>")

        def append_next_value(acc: Column, element: Column) -> Column:
            return F.array_append(acc, step(F.element_at(acc, -1), element))

        return F.aggregate(array_column, initial_acc, append_next_value)

    def fold_block(value: Column, block: Column) -> Column:
        return F.aggregate(block, value, lambda acc, record: fold.after(acc, record))

    block_positions = F.sequence(F.lit(1), F.size("_all"), F.lit(_BLOCK_RECORDS))
    before = F.get("_values", F.col("_at"))
    after = F.get("_values", F.col("_at") + 1)
    is_last = F.col("_block_no") * _BLOCK_RECORDS + F.col("_at") + 1 == F.col("_count")
    return (
        records_df.groupBy(*group_columns)
        .agg(
            F.sort_array(F.collect_list("_record")).alias("_all"),
            start_value.alias("_start"),
        )
        .withColumn("_count", F.size("_all"))
        .filter("_count > 0")
        .withColumn(
            "_blocks",
            F.transform(
                block_positions, lambda pos: F.slice("_all", pos, _BLOCK_RECORDS)
            ),
        )
        .withColumn(
            "_starts",
            F.slice(scan_array("_blocks", "_start", fold_block), 1, F.size("_blocks")),
        )
        .select(
            "*",
            F.posexplode(F.arrays_zip("_blocks", "_starts")).alias(
                "_block_no", "_block"
            ),
        )
        .withColumn(
            "_values", scan_array("_block._blocks", "_block._starts", fold.after)
        )
        .select("*", F.posexplode("_block._blocks").alias("_at", "_record"))
        .select(
            *(
                c if c in group_columns else F.col("_record")[c].alias(c)
                for c in df.columns
            ),
            F.array(F.struct(before.alias("before"), after.alias("after"))).alias(
                "_output"
            ),
            F.when(is_last, F.struct(after.alias("value"))).alias("_closing"),
        )
    )
