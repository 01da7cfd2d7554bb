"""Point-in-time (as-of) join: match each event to the table row in effect at its event time.

A join on `key and since <= time` would pair every event with every older version. Instead,
versions and events are unioned into one timeline per key, and the latest version is forward-filled
onto each event. This takes one shuffle for any number of tables and splits hot keys on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.operators.running import running_last, with_running_aggregates
from tidelog.topics import LOG_ORDER


def build_version_table(
    df: DataFrame,
    key: str,
    value_columns: Sequence[Column | str],
    since: Column | None = None,
    order: Sequence[str] = LOG_ORDER,
) -> DataFrame:
    """Build a versioned table for `as_of_join`, with each row effective from `since`.

    Ties on `since` resolve to the last version in `order`. Without `since`, rows must be unique by
    key and are effective from the beginning of time. Tables with the same value columns, such as a
    snapshot and its later changes, can be combined with `unionByName(allowMissingColumns=True)`.
    """
    version_columns = [] if since is None else [since.alias("_time"), *order]
    return df.filter(F.col(key).isNotNull()).select(
        key, *version_columns, F.struct(*value_columns).alias("_row")
    )


def as_of_join(
    events_df: DataFrame,
    key: str,
    event_time: Column | None = None,
    *,
    order: Sequence[str] = LOG_ORDER,
    upcoming: bool = False,
    **tables: DataFrame,
) -> DataFrame:
    """Add a struct column per table with the version in effect at `event_time`, or null if none.

    A version that takes effect exactly at `event_time` matches. With `upcoming`, each event matches
    the first version that takes effect strictly after `event_time` instead. Omit `event_time` to
    join tables without history. All events are kept, and null keys never match.

    `order` must uniquely identify events within a key. The inputs are read up to three times, so
    materialize them first if they are expensive to compute.
    """
    timeline_df = events_df.withColumns(
        {"_time": F.lit(0) if event_time is None else event_time, "_event": F.lit(True)}
    )
    for name, table_df in tables.items():
        versions_df = table_df.withColumnRenamed("_row", name).withColumn(
            "_event", F.lit(False)
        )
        timeline_df = timeline_df.unionByName(versions_df, allowMissingColumns=True)
    filled_df = with_running_aggregates(
        timeline_df,
        [key],
        ["_time", "_event", *order],
        backwards=upcoming,
        **{name: running_last(name) for name in tables},
    )
    return filled_df.filter("_event").select(*events_df.columns, *tables)
