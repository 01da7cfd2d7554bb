"""Login streams with custom per-user state, and migration between state schemas."""

from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.codec import OnMalformed, decode, encode, get_rejected_records
from tidelog.operators.running import running_max, with_running_aggregates, total
from tidelog.operators.stepping import ArrowStep, KeyedStep
from tidelog.plans.job_logs import JobLogs
from tidelog.plans.logins.counts import (
    COUNT_COLUMNS,
    USER_KEY,
    decode_login_records,
    logins,
)
from tidelog.plans.logins.streams import start_login_counts
from tidelog.plans.logins.totals import TOTALS_SCHEMA
from tidelog.scratch import guard_work_dir, get_work_folder
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog
from tidelog.sources.inputs import read_log
from tidelog.sources.keyed_table import KeyedTable
from tidelog.streaming.counts import with_batch_running_counts
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import MicroBatch, StreamSettings, drain_and_stop
from tidelog.streaming.state import start_with_state_table, start_with_state
from tidelog.streaming.steps import start_keyed_step
from tidelog.topics import LOG_ORDER, LOGIN_COUNTS, LOGINS

UPGRADE_AT = datetime(2025, 2, 15, tzinfo=UTC)

GAPS_SCHEMA = "shard int, seq bigint, ts timestamp, user_id string, last_seen timestamp, gap_us bigint"
USER_STATE_SCHEMA = (
    "user_id string, carried_count bigint, login_count bigint, last_ts timestamp"
)


def count_logins(
    stored: pa.Array, lengths: np.ndarray, _logins: pa.RecordBatch
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Increment the user's stored count (default 0) for each login and emit the running count."""
    initial_counts = stored.fill_null(0).to_numpy()
    end_offsets = lengths.cumsum()
    counts = np.repeat(initial_counts - (end_offsets - lengths), lengths) + np.arange(
        1, lengths.sum() + 1
    )
    return counts[end_offsets - 1], [counts]


COUNT_STEP = ArrowStep(
    count_logins,
    state_type="bigint",
    output_schema="login_count bigint",
    advance=lambda: total(F.lit(1)),
)


def start_custom_step_login_counts(
    login_stream: DataFrame,
    logs: JobLogs,
    settings: StreamSettings,
    step: KeyedStep = COUNT_STEP,
    on_malformed: str = OnMalformed.SKIP,
) -> StreamingQuery:
    """Run the login job with a custom `step` that emits a `login_count` for each login."""

    def publish_batch(batch: MicroBatch, running_counts: DataFrame) -> None:
        batch.append(logs.quarantine, get_rejected_records(batch.records))
        batch.append(logs.output, encode(running_counts, LOGIN_COUNTS, "user_id"))

    records = decode_login_records(login_stream, on_malformed)
    return start_keyed_step(
        records, USER_KEY, step, publish_batch, settings, events_of=logins
    )


@guard_work_dir("login_log")
def login_counts_custom_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the login stream on the generic stateful operator, with counting as a custom step."""
    work_folder = get_work_folder(spark, work_dir)
    logs = JobLogs.under(work_folder, LOGIN_COUNTS)
    replay = Replay(work_folder)
    replay.queue(logins=read_log(spark, data_dir, LOGINS))
    drain_and_stop(
        start_custom_step_login_counts(replay.stream("logins"), logs, replay.settings)
    )
    return decode(logs.output.read(), LOGIN_COUNTS).select(*COUNT_COLUMNS, "payload")


def start_login_gaps(
    login_stream: DataFrame, output: FolderLog, settings: StreamSettings
) -> StreamingQuery:
    """Append each login to `output` with the maximum `ts` of the user's preceding logins."""
    events = logins(decode_login_records(login_stream))

    def publish_batch(batch: MicroBatch, previous_state: DataFrame) -> DataFrame:
        # Union the stored state in as a synthetic login with a null offset, so it sorts first.
        state_rows = previous_state.withColumnRenamed("value", "ts")
        timeline = batch.records.unionByName(state_rows, allowMissingColumns=True)
        is_login = F.isnotnull("seq")
        with_last_seen = with_running_aggregates(
            timeline, USER_KEY, LOG_ORDER, last_seen=running_max("ts").before_this_row()
        )
        gap_micros = F.unix_micros("ts") - F.unix_micros("last_seen")
        batch.append(
            output, with_last_seen.filter(is_login).withColumn("gap_us", gap_micros)
        )
        return (
            timeline.groupBy(*USER_KEY)
            .agg(F.max("ts").alias("value"), F.bool_or(is_login).alias("logged_in"))
            .filter("logged_in")
        )

    return start_with_state_table(
        events, lambda df: df.select(*USER_KEY), "timestamp", publish_batch, settings
    )


@guard_work_dir("login_log")
def login_gaps_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the login log, tagging each login with the time since its user was last seen.

    `gap_us` is in microseconds. It is negative for a late login and null for a user's first login.
    """
    work_folder = get_work_folder(spark, work_dir)
    output = FolderLog(work_folder / "login-gaps", GAPS_SCHEMA)
    replay = Replay(work_folder)
    replay.queue(logins=read_log(spark, data_dir, LOGINS))
    drain_and_stop(start_login_gaps(replay.stream("logins"), output, replay.settings))
    return output.read()


def export_counts(checkpoint: Folder, table: FolderLog) -> None:
    """Export a stopped login stream's counts to `table` without modifying its checkpoint."""
    if (checkpoint / "commits").names():
        state_rows = checkpoint.spark.read.format("statestore").load(checkpoint.path)
        counts = state_rows.select(
            "key.user_id", F.col("value.sum").alias("login_count")
        )
        table.append(counts, FULL_LOAD)


def start_login_profiles(
    login_stream: DataFrame,
    migrated_counts: FolderLog,
    logs: JobLogs,
    user_table: KeyedTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start version 2 of the login stream, which also tracks each user's latest login time.

    It resumes from `migrated_counts`, publishes the same output as version 1, and upserts its
    state into `user_table`.
    """
    records = decode_login_records(login_stream)
    migrated_count = F.zeroifnull(F.sum("login_count"))
    profiles = (
        logins(records)
        .unionByName(migrated_counts.stream(), allowMissingColumns=True)
        .groupBy(*USER_KEY)
        .agg(
            migrated_count.alias("carried_count"),
            (migrated_count + F.count("seq")).alias("login_count"),
            F.max("ts").alias("last_ts"),
        )
    )

    def publish_batch(batch: MicroBatch, updated_profiles: DataFrame) -> None:
        batch.append(logs.quarantine, get_rejected_records(batch.records))
        totals = updated_profiles.select("user_id", "login_count")
        running_counts = with_batch_running_counts(
            logins(batch.records), totals, USER_KEY, "login_count"
        )
        batch.append(logs.output, encode(running_counts, LOGIN_COUNTS, "user_id"))
        user_table.upsert(updated_profiles, batch.load)

    return start_with_state(records, profiles, publish_batch, settings)


@guard_work_dir("login_log")
def login_state_upgrade(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    upgrade_at: datetime = UPGRADE_AT,
) -> DataFrame:
    """Migrate the login stream to a version with a new state schema, and return that state.

    Spark cannot restart from a checkpoint with a different aggregation, so the counts are migrated
    through a table into a new checkpoint. The old checkpoint is left intact for rollback.
    """
    work_folder = get_work_folder(spark, work_dir)
    logs = JobLogs.under(work_folder, LOGIN_COUNTS)
    login_log = read_log(spark, data_dir, LOGINS)
    is_before_upgrade = F.col("ts") < F.lit(upgrade_at)

    v1_replay = Replay(work_folder / "v1")
    v1_replay.queue(min_slices=1, logins=login_log.filter(is_before_upgrade))
    drain_and_stop(
        start_login_counts(v1_replay.stream("logins"), logs, v1_replay.settings)
    )
    migrated_counts = FolderLog(work_folder / "v1/counts", TOTALS_SCHEMA)
    export_counts(v1_replay.settings.state, migrated_counts)

    v2_replay = Replay(work_folder / "v2")
    user_table = KeyedTable(work_folder / "v2/users", USER_STATE_SCHEMA, USER_KEY)
    v2_replay.queue(min_slices=1, logins=login_log.filter(~is_before_upgrade))
    drain_and_stop(
        start_login_profiles(
            v2_replay.stream("logins"),
            migrated_counts,
            logs,
            user_table,
            v2_replay.settings,
        )
    )
    return user_table.read()
