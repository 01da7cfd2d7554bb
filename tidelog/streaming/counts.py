"""Streaming running counts that emit one update per record, even if a key repeats in a batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.running import with_running_aggregates, total
from tidelog.topics import LOG_ORDER


def aggregate_running_totals(
    events: DataFrame,
    key: Sequence[str],
    count_col: str,
    initial_counts: DataFrame | None = None,
) -> DataFrame:
    """Count events per key as a streaming aggregation, in column `count_col`.

    `initial_counts` is a stream with the output's columns, whose counts seed the totals.
    """
    increments = events.select(*key, F.lit(1).cast("bigint").alias(count_col))
    if initial_counts is not None:
        increments = increments.unionByName(initial_counts)
    return increments.groupBy(*key).agg(F.sum(count_col).alias(count_col))


def with_batch_running_counts(
    events: DataFrame,
    totals: DataFrame,
    key: Sequence[str],
    count_col: str,
    order_by: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Add a per-key running count to each event in a batch, given the end-of-batch `totals`.

    Counts are derived backwards: a key's last event gets the total, and each earlier one gets one
    less than the next.
    """
    deltas = events.withColumns(
        {count_col: F.lit(-1), "_is_total": F.lit(False)}
    ).unionByName(totals.withColumn("_is_total", F.lit(True)), allowMissingColumns=True)
    counts_df = with_running_aggregates(
        deltas,
        key,
        ["_is_total", *order_by],
        backwards=True,
        **{count_col: total(count_col).before_this_row()}
    )
    return counts_df.filter(~F.col("_is_total")).drop("_is_total")
