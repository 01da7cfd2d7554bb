"""Total login count per user, computed in batch, by incremental merge, or by streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.codec import decode, is_change
from tidelog.operators.tables import count_by_key, latest_by_key
from tidelog.plans.logins.counts import (
    USER_KEY,
    decode_login_records,
    logins,
    read_logins,
)
from tidelog.scratch import guard_work_dir, get_work_folder
from tidelog.sources.folder_log import FolderLog, derive_load_name
from tidelog.sources.inputs import COMMIT_SCHEMA, read_log
from tidelog.sources.keyed_table import KeyedTable
from tidelog.sources.positions import build_commits_after, get_pending_records
from tidelog.streaming.replay import Replay
from tidelog.streaming.runner import (
    MicroBatch,
    StreamSettings,
    drain_and_stop,
    start_stream,
)
from tidelog.topics import LOG_ORDER, LOGIN_COUNTS, LOGINS

MERGE_JOB = "login-totals-merge"
TOTALS_SCHEMA = "user_id string, login_count bigint"
MERGED_SCHEMA = (
    "user_id string, opening_count bigint, new_logins bigint, login_count bigint"
)


def login_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logins per user over the entire log."""
    return count_by_key(read_logins(spark, data_dir), USER_KEY, "login_count")


def get_last_published_counts(count_log: DataFrame) -> DataFrame:
    """Return each user's latest total from a count log, excluding totals of 0.

    Uses the latest valid record rather than the maximum. A null payload or count is treated as 0.
    """
    published_counts = (
        decode(count_log, LOGIN_COUNTS)
        .filter(is_change())
        .select(F.col("record_key").alias("user_id"), "login_count", *LOG_ORDER)
    )
    return (
        latest_by_key(published_counts, USER_KEY)
        .filter(F.col("login_count") != 0)
        .drop(*LOG_ORDER)
    )


def start_login_totals(
    login_stream: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that upserts the updated user totals into `table` after each micro-batch."""

    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(batch.records, batch.load)

    totals = count_by_key(
        logins(decode_login_records(login_stream)), USER_KEY, "login_count"
    )
    return start_stream(totals, upsert_batch, settings)


@guard_work_dir("login_log")
def login_totals_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    commit_interval_ms: int = 0,
) -> DataFrame:
    """Stream the login log into a totals table, with one update per user per commit."""
    work_folder = get_work_folder(spark, work_dir)
    table = KeyedTable(work_folder / "login-totals", TOTALS_SCHEMA, USER_KEY)
    replay = Replay(work_folder, commit_interval_ms=commit_interval_ms)
    replay.queue(logins=read_log(spark, data_dir, LOGINS))
    drain_and_stop(start_login_totals(replay.stream("logins"), table, replay.settings))
    return table.read()


def merge_logins(
    table: KeyedTable, commit_log: FolderLog, login_log: DataFrame
) -> None:
    """Incrementally merge unprocessed logins into a table with `MERGED_SCHEMA`.

    The end offsets are written to `commit_log` first, but only count as committed once the table
    contains the load of the same name. A crash in between neither loses nor double-counts logins.
    """
    commits = commit_log.read(sorted(set(commit_log.loads()) & set(table.loads())))
    pending = get_pending_records(login_log, commits, MERGE_JOB, LOGINS)
    load_name = derive_load_name(pending)
    commit_log.append(
        build_commits_after(pending, commits, MERGE_JOB, LOGINS), load_name
    )
    increments = count_by_key(
        logins(decode_login_records(pending)), USER_KEY, "new_logins"
    ).withColumns({"opening_count": F.lit(0), "login_count": F.col("new_logins")})
    table.accumulate(
        increments, load_name, ["opening_count", "new_logins", "login_count"]
    )


def login_totals_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore the totals table from a previous deployment's count log, then merge new logins."""
    work_folder = get_work_folder(spark, work_dir)
    table = KeyedTable(work_folder / "login-totals", MERGED_SCHEMA, USER_KEY)
    initial_counts = get_last_published_counts(
        read_log(spark, data_dir, LOGIN_COUNTS)
    ).withColumns({"opening_count": F.col("login_count"), "new_logins": F.lit(0)})
    table.upsert(initial_counts, "opening")
    commit_log = FolderLog(work_folder / "read-positions", COMMIT_SCHEMA)
    merge_logins(table, commit_log, read_log(spark, data_dir, LOGINS))
    return table.read()
