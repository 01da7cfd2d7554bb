"""Running aggregates per key, with hot keys split across tasks to avoid skew."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidelog.operators.segments import SEGMENT, split_hot_keys


@dataclass(frozen=True)
class Aggregate:
    """An associative aggregate that ignores nulls and is null until the first non-null value."""

    value: Column
    reduce: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_current_row: bool = True

    def before_this_row(self) -> "Aggregate":
        """Return a copy of this aggregate whose window excludes the current row."""
        return replace(self, includes_current_row=False)


def total(value: Column | str) -> Aggregate:
    """Return a running sum aggregate."""
    return Aggregate(_to_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b))


def running_max(value: Column | str) -> Aggregate:
    """Return a running maximum aggregate."""
    return Aggregate(_to_column(value), F.max, F.greatest)


def running_min(value: Column | str) -> Aggregate:
    """Return a running minimum aggregate."""
    return Aggregate(_to_column(value), F.min, F.least)


def running_last(value: Column | str) -> Aggregate:
    """Return an aggregate of the last non-null value. Wrap it in a struct to preserve nulls."""
    return Aggregate(_to_column(value), _last_non_null, lambda a, b: F.coalesce(b, a))


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    backwards: bool = False,
    **aggregates: Aggregate,
) -> DataFrame:
    """Add one column per aggregate, computed per key in `order` (descending if `backwards`).

    The result matches a window from the key's first row to the current row, and without hot keys
    so does the query plan. Hot keys are windowed per segment, and each segment is then combined
    with the aggregate of the preceding segments. In both cases `rows` is shuffled once.

    `order` must uniquely identify rows within a key. Rows with a null key are kept, but are not
    treated as a single group. `rows` is read up to three times, so materialize it first if it is
    expensive to compute.
    """
    input_columns = {
        f"_input_{name}": aggregate.value for name, aggregate in aggregates.items()
    }
    segments = split_hot_keys(rows.withColumns(input_columns), key, order)
    partition_columns = [*key] if segments.hot_rows is None else [*key, SEGMENT]

    window_columns = {
        name: aggregate.reduce(F.col(f"_input_{name}")).over(
            _cumulative_window(
                partition_columns, order, backwards, aggregate.includes_current_row
            )
        )
        for name, aggregate in aggregates.items()
    }
    windowed_df = segments.rows.withColumns(window_columns).drop(*input_columns)
    if segments.hot_rows is None:
        return windowed_df.drop(SEGMENT)

    preceding_df = _aggregate_preceding_segments(
        segments.hot_rows, key, order, backwards, aggregates
    )
    combined_columns = {
        name: aggregate.combine(F.col(f"_carried_{name}"), F.col(name))
        for name, aggregate in aggregates.items()
    }
    return (
        windowed_df.join(preceding_df, partition_columns, "left")
        .withColumns(combined_columns)
        .select(*(column for column in windowed_df.columns if column != SEGMENT))
    )


def _aggregate_preceding_segments(
    hot_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    backwards: bool,
    aggregates: dict[str, Aggregate],
) -> DataFrame:
    """Return one row per segment of a hot key, with each aggregate over the preceding segments."""

    def aggregate_segment(aggregate: Aggregate, value: Column) -> Column:
        if aggregate.reduce is not _last_non_null:
            return aggregate.reduce(value)
        position = F.when(value.isNotNull(), F.struct(*order))
        return F.min_by(value, position) if backwards else F.max_by(value, position)

    segment_aggregates_df = hot_df.groupBy(*key, SEGMENT).agg(
        *(
            aggregate_segment(aggregate, F.col(f"_input_{name}")).alias(name)
            for name, aggregate in aggregates.items()
        )
    )
    preceding_window = _cumulative_window(
        key, [SEGMENT], backwards, includes_current_row=False
    )
    return segment_aggregates_df.select(
        *key,
        SEGMENT,
        *(
            aggregate.reduce(F.col(name))
            .over(preceding_window)
            .alias(f"_carried_{name}")
            for name, aggregate in aggregates.items()
        ),
    )


def _cumulative_window(
    partition_columns: Sequence[str],
    order: Sequence[str],
    backwards: bool,
    includes_current_row: bool,
) -> WindowSpec:
    direction = F.desc if backwards else F.asc
    return (
        Window.partitionBy(*partition_columns)
        .orderBy(*map(direction, order))
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if includes_current_row else -1
        )
    )


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
