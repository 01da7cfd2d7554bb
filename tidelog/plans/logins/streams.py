"""Streaming version of the login job, with each user's count kept as state."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions import utc
from tidelog.operators.codec import (
    OK,
    OnMalformed,
    decode,
    encode,
    has_status,
    get_rejected_records,
)
from tidelog.operators.meter import BATCH_METRICS_SCHEMA, create_stage_counts_df
from tidelog.operators.running import running_max, with_running_aggregates
from tidelog.operators.tables import latest_by_key
from tidelog.plans.job_logs import JobLogs, RunLog, get_quarantine_log
from tidelog.plans.logins.counts import (
    COUNT_COLUMNS,
    USER_KEY,
    input_stage_conditions,
    decode_login_records,
    logins,
)
from tidelog.plans.logins.totals import TOTALS_SCHEMA, get_last_published_counts
from tidelog.scratch import guard_work_dir, materialize, get_work_folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog
from tidelog.sources.inputs import read_commits, read_log
from tidelog.sources.positions import get_job_positions, split_at_positions
from tidelog.streaming.counts import with_batch_running_counts, aggregate_running_totals
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import MicroBatch, StreamSettings, drain_and_stop
from tidelog.streaming.state import start_with_state
from tidelog.topics import LOG_COLUMNS, LOG_ORDER, LOGIN_COUNTS, LOGIN_JOB, LOGINS


def start_login_counts(
    login_stream: DataFrame,
    logs: JobLogs,
    settings: StreamSettings,
    on_malformed: str = OnMalformed.SKIP,
    *,
    coalesce: bool = False,
    opening: FolderLog | None = None,
    metrics: FolderLog | None = None,
) -> StreamingQuery:
    """Run the login job on a stream, publishing one count per login.

    With `coalesce`, only each user's latest count per micro-batch is published. Initial counts are
    loaded once from the `opening` log, no later than the first login. A stream started with that
    log must also be restarted with it. Each micro-batch's stage counts are written to `metrics`.
    """
    records = decode_login_records(login_stream, on_malformed)

    def publish_batch(batch: MicroBatch, totals: DataFrame) -> None:
        batch.append(logs.quarantine, get_rejected_records(batch.records))
        if coalesce:
            running_counts = latest_by_key(logins(batch.records), USER_KEY).join(
                totals, "user_id"
            )
        else:
            running_counts = with_batch_running_counts(
                logins(batch.records), totals, USER_KEY, "login_count"
            )
        batch.publish(
            logs.output,
            encode(running_counts, LOGIN_COUNTS, "user_id"),
            "published",
            metrics,
        )

    initial_counts = None if opening is None else opening.stream()
    totals = aggregate_running_totals(
        logins(records), USER_KEY, "login_count", initial_counts
    )
    return start_with_state(
        records, totals, publish_batch, settings, input_stage_conditions()
    )


@guard_work_dir("login_log")
def login_counts_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay the login log through the login stream and return the output log."""
    replay = Replay(get_work_folder(spark, work_dir))
    replay.queue(logins=read_log(spark, data_dir, LOGINS))
    return _replay_login_counts(replay, coalesce=False)


@guard_work_dir("login_log")
def login_counts_coalesced_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    commit_interval: timedelta = timedelta(days=30),
) -> DataFrame:
    """Stream logins and publish each user's latest count per commit, emulating a write cache.

    The replay commits at every multiple of `commit_interval`, measured by each user's running
    maximum `ts`. The output is therefore independent of both log size and the Spark cluster.
    """
    login_ts = F.when(has_status(OK), F.col("ts")).alias("login_ts")
    records = decode(read_log(spark, data_dir, LOGINS), LOGINS).select(
        *LOG_COLUMNS, login_ts
    )
    with_max_ts = with_running_aggregates(
        materialize(records), ["record_key"], LOG_ORDER, clock=running_max("login_ts")
    )
    replay = Replay(get_work_folder(spark, work_dir))
    commit_index = utc.interval_index(F.coalesce("clock", "ts"), commit_interval)
    replay.queue_numbered(commit_index, logins=with_max_ts)
    return _replay_login_counts(replay, coalesce=True)


def _replay_login_counts(replay: Replay, coalesce: bool) -> DataFrame:
    logs = JobLogs.under(replay.folder, LOGIN_COUNTS)
    drain_and_stop(
        start_login_counts(
            replay.stream("logins"), logs, replay.settings, coalesce=coalesce
        )
    )
    return decode(logs.output.read(), LOGIN_COUNTS).select(*COUNT_COLUMNS, "payload")


@guard_work_dir("login_log", "read_positions")
def login_counts_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stop the login stream at its committed offsets, then restart it on the remaining records.

    `run_no` identifies the run that published each count.
    """
    work_folder = get_work_folder(spark, work_dir)
    positions = get_job_positions(read_commits(spark, data_dir), LOGIN_JOB, LOGINS)
    consumed, pending = split_at_positions(read_log(spark, data_dir, LOGINS), positions)
    replay = Replay(work_folder)
    for run_no, run_input in ((1, consumed), (2, pending)):
        replay.queue(f"run-{run_no}", min_slices=1, logins=run_input)
        logs = JobLogs(
            RunLog(work_folder / LOGIN_COUNTS.name, run_no),
            get_quarantine_log(work_folder),
        )
        drain_and_stop(
            start_login_counts(replay.stream("logins"), logs, replay.settings)
        )
    return decode(logs.output.read(), LOGIN_COUNTS).select(*COUNT_COLUMNS, "run_no")


@guard_work_dir("login_count_archive", "login_log")
def login_counts_carried_over(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the login stream, initialized with a previous deployment's last published counts."""
    work_folder = get_work_folder(spark, work_dir)
    initial_counts = FolderLog(work_folder / "opening-counts", TOTALS_SCHEMA)
    initial_counts.append(
        get_last_published_counts(read_log(spark, data_dir, LOGIN_COUNTS)), FULL_LOAD
    )

    logs = JobLogs.under(work_folder, LOGIN_COUNTS)
    replay = Replay(work_folder)
    replay.queue(logins=read_log(spark, data_dir, LOGINS))
    drain_and_stop(
        start_login_counts(
            replay.stream("logins"), logs, replay.settings, opening=initial_counts
        )
    )
    return decode(logs.output.read(), LOGIN_COUNTS).select(*COUNT_COLUMNS)


@guard_work_dir("login_log")
def login_flow_metrics_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the login stream and sum the records read, skipped and published across its batches."""
    work_folder = get_work_folder(spark, work_dir)
    metrics = FolderLog(work_folder / "metrics", BATCH_METRICS_SCHEMA)
    logs = JobLogs.under(work_folder, LOGIN_COUNTS)
    replay = Replay(work_folder)
    replay.queue(logins=read_log(spark, data_dir, LOGINS))
    drain_and_stop(
        start_login_counts(
            replay.stream("logins"), logs, replay.settings, metrics=metrics
        )
    )

    zero_counts = create_stage_counts_df(
        spark, dict.fromkeys([*input_stage_conditions(), "published"], 0)
    )
    stage_counts = metrics.read().drop("batch").unionByName(zero_counts)
    return stage_counts.groupBy("stage").agg(F.sum("records").alias("records"))
