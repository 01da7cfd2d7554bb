"""Convert logs to tables, and tables back to changelogs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.functions import utc
from tidelog.operators.running import running_max, with_running_aggregates, total
from tidelog.topics import LOG_ORDER


def latest_by_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the latest row per key by `order`. Each task shuffles at most one row per key.

    Filter out deletes after this call. Filtering them first would restore deleted keys.
    """
    value_cols = [column for column in df.columns if column not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order))
    return (
        df.groupBy(*key)
        .agg(latest.alias("_last"))
        .select(*key, "_last.*")
        .select(df.columns)
    )


def count_by_key(df: DataFrame, key: Sequence[str], count_col: str) -> DataFrame:
    """Count rows per key. On a stream, this emits one update per changed key per batch."""
    return df.groupBy(*key).agg(F.count("*").alias(count_col))


def running_count(
    df: DataFrame, key: Sequence[str], count_col: str, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Add an inclusive running count per key, producing every update of `count_by_key`."""
    return with_running_aggregates(df, key, order, **{count_col: total(F.lit(1))})


def coalesced_counts(
    df: DataFrame, key: Sequence[str], count_col: str, flush_interval: timedelta
) -> DataFrame:
    """Return the last `running_count` update per key and flush interval.

    A key's clock is its running maximum `ts`, so a late row falls into the current interval. The
    result has the interval's `flush_start`, the last row's position and count, and the number of
    updates `merged` into it.
    """
    counts_df = with_running_aggregates(
        df, key, LOG_ORDER, clock=running_max("ts"), **{count_col: total(F.lit(1))}
    )
    flush_start = utc.interval_start("clock", flush_interval).alias("flush_start")
    return counts_df.groupBy(*key, flush_start).agg(
        F.max_by("shard", count_col).alias("shard"),
        F.max("seq").alias("seq"),
        F.max(count_col).alias(count_col),
        F.count("*").alias("merged"),
    )
