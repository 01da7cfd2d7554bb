"""User activity metrics: hourly logins, sessions, and distinct users per date range."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions import utc
from tidelog.plans.logins.counts import decode_login_records, logins, read_logins
from tidelog.scratch import guard_work_dir, get_work_folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog
from tidelog.sources.inputs import read_log
from tidelog.sources.keyed_table import KeyedTable
from tidelog.streaming.repeats import start_deduplicated_stream
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import MicroBatch, StreamSettings, drain_and_stop
from tidelog.topics import LOG_ORDER, LOGINS

HOURLY_SCHEMA = "hour_start timestamp, logins bigint, users bigint"
DAILY_SKETCH_SCHEMA = "login_day date, logins bigint, users binary"
SESSION_GAP = timedelta(minutes=30)

# A sketch keeps the 2^14 smallest hashes: at most 128 KiB, for a standard error below 1%. Spark's
# HyperLogLog would be smaller, but its estimates depend on row order.
_SKETCH_BITS = 14


def start_hourly_logins(
    login_stream: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Maintain logins and exact distinct users per UTC hour in `table`, including all late data."""
    hour_start = utc.interval_start("ts", utc.HOUR).alias("hour_start")
    events = logins(decode_login_records(login_stream)).select(
        hour_start, "user_id", *LOG_ORDER
    )

    def update_hourly_counts(batch: MicroBatch, deduplicated: DataFrame) -> None:
        increments = deduplicated.groupBy("hour_start").agg(
            F.sum("copies").alias("logins"), F.count_if("is_new").alias("users")
        )
        table.accumulate(increments, batch.load, counters=["logins", "users"])

    return start_deduplicated_stream(
        events, ["hour_start", "user_id"], update_hourly_counts, settings
    )


@guard_work_dir("login_log")
def hourly_logins_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the login log into a table of logins and active users per hour."""
    work_folder = get_work_folder(spark, work_dir)
    table = KeyedTable(work_folder / "hourly-logins", HOURLY_SCHEMA, ["hour_start"])
    replay = Replay(work_folder)
    replay.queue(logins=read_log(spark, data_dir, LOGINS))
    drain_and_stop(start_hourly_logins(replay.stream("logins"), table, replay.settings))
    return table.read()


def login_sessions(
    spark: SparkSession, data_dir: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize each user's logins, allowing at most `gap` between consecutive logins.

    Logins in the same interval of length `gap` always share a session, so they are pre-aggregated.
    Each user's window partition is then bounded by the time range, regardless of login volume.
    """
    interval_stats = (
        read_logins(spark, data_dir)
        .groupBy("user_id", utc.interval_index("ts", gap).alias("interval"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("logins"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first_ts")
    idle_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(user_window)
    )
    return (
        interval_stats.withColumn("opens_visit", idle_micros > utc.to_micros(gap))
        .withColumn("visit", F.count_if("opens_visit").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("logins").alias("logins"),
        )
        .drop("visit")
    )


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the login count and a theta sketch of user IDs for each UTC day."""
    # Hash user IDs first, because theta sketches ignore empty strings.
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS)
    by_day = events.groupBy(utc.to_utc_date("ts").alias("login_day"))
    return by_day.agg(F.count("*").alias("logins"), sketch.alias("users"))


def estimate_active_users(sketches: DataFrame, start_date: date, end_date: date) -> int:
    """Estimate the distinct users in an inclusive date range from daily sketches."""
    in_range = sketches.filter(F.col("login_day").between(start_date, end_date))
    return in_range.select(F.theta_sketch_estimate(F.theta_union_agg("users"))).first()[
        0
    ]


@guard_work_dir("login_log")
def approx_active_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users for each day.

    The daily sketches are persisted, so other ranges can be queried without rescanning the log.
    """
    sketch_log = FolderLog(
        get_work_folder(spark, work_dir) / "daily-user-sketches", DAILY_SKETCH_SCHEMA
    )
    sketch_log.append(
        build_daily_user_sketches(read_logins(spark, data_dir)), FULL_LOAD
    )

    # These unpartitioned windows cover one fixed-size row per day, regardless of log size.
    day_window = Window.orderBy(F.unix_date("login_day"))

    def estimate_rolling_users(start_offset: int) -> Column:
        rolling_window = day_window.rangeBetween(start_offset, Window.currentRow)
        return F.theta_sketch_estimate(F.theta_union_agg("users").over(rolling_window))

    return sketch_log.read().select(
        "login_day",
        "logins",
        F.theta_sketch_estimate("users").alias("day_users"),
        estimate_rolling_users(-6).alias("week_users"),
        estimate_rolling_users(Window.unboundedPreceding).alias("total_users"),
    )
