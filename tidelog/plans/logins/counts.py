"""The login job: publish a user's running count after every login.

A login is a record with a non-null key and a valid payload. The user ID comes from the key, not
the payload. Null and corrupt payloads neither increment nor reset a count, and counts never expire.
"""

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import utc
from tidelog.operators.codec import (
    CORRUPT,
    NULL,
    OK,
    OnMalformed,
    decode,
    encode,
    has_status,
    drop_valid_payloads,
)
from tidelog.operators.meter import StageMetricsCollector
from tidelog.operators.running import running_last, with_running_aggregates
from tidelog.operators.tables import coalesced_counts, running_count
from tidelog.plans.job_logs import JobLogs
from tidelog.scratch import guard_work_dir, materialize, get_work_folder
from tidelog.sources.folder_log import FULL_LOAD
from tidelog.sources.inputs import read_log
from tidelog.topics import LOG_ORDER, LOGIN_COUNTS, LOGIN_JOB, LOGINS, ORIGIN_COLUMNS

logger = logging.getLogger(__name__)

USER_KEY = ("user_id",)
COUNT_COLUMNS = (*ORIGIN_COLUMNS, "user_id", "login_count")


def decode_login_records(
    login_log: DataFrame, on_malformed: str = OnMalformed.SKIP
) -> DataFrame:
    """Add a decode status to each record, keeping the raw payload only for corrupt records."""
    return drop_valid_payloads(decode(login_log, LOGINS, on_malformed)).drop(
        *LOGINS.columns
    )


def logins(records: DataFrame) -> DataFrame:
    """Filter the output of `decode_login_records` to valid login events."""
    return records.filter(_is_login()).select(
        *ORIGIN_COLUMNS, F.col("record_key").alias("user_id")
    )


def _is_login() -> Column:
    return F.isnotnull("record_key") & has_status(OK)


def read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid login events from the stored login log."""
    return logins(decode_login_records(read_log(spark, data_dir, LOGINS)))


def input_stage_conditions() -> dict[str, Column]:
    """Return predicates on `decode_login_records` output: all records, and each skip reason."""
    return {
        "read": F.lit(True),
        "corrupt": has_status(CORRUPT),
        "null_payload": has_status(NULL),
        "null_key": has_status(OK) & F.isnull("record_key"),
    }


def publish_login_counts(
    login_log: DataFrame,
    logs: JobLogs,
    load: str = FULL_LOAD,
    on_malformed: str = OnMalformed.SKIP,
) -> dict[str, int]:
    """Run the login job over a stored log and return the record count for each stage.

    If the output already contains `load`, this is a no-op and returns an empty dict.
    """
    if logs.output.has(load):
        logger.info("%s: load %s is published already", LOGIN_JOB, load)
        return {}

    collector = StageMetricsCollector()
    records = collector.tap(
        decode_login_records(login_log, on_malformed), **input_stage_conditions()
    )
    reject = F.when(has_status(CORRUPT), F.struct("topic", "payload", "reason")).alias(
        "reject"
    )
    logins_and_rejects = materialize(
        records.filter(_is_login() | has_status(CORRUPT)).select(
            *ORIGIN_COLUMNS, "record_key", reject
        )
    )
    logs.quarantine.append(
        logins_and_rejects.filter(F.isnotnull("reject")).select("*", "reject.*"), load
    )
    events = logins_and_rejects.filter(F.isnull("reject")).select(
        *ORIGIN_COLUMNS, F.col("record_key").alias("user_id")
    )
    running_counts = collector.tap(
        running_count(events, USER_KEY, "login_count"), published=F.lit(True)
    )
    logs.output.append(encode(running_counts, LOGIN_COUNTS, "user_id"), load)

    stage_counts = collector.counts()
    logger.info("%s: load %s: %s", LOGIN_JOB, load, stage_counts)
    return stage_counts


@guard_work_dir("login_log")
def login_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    on_malformed: str = OnMalformed.SKIP,
) -> DataFrame:
    """Publish each user's running count after every login and return the output log."""
    logs = JobLogs.under(get_work_folder(spark, work_dir), LOGIN_COUNTS)
    publish_login_counts(
        read_log(spark, data_dir, LOGINS), logs, on_malformed=on_malformed
    )
    return decode(logs.output.read(), LOGIN_COUNTS).select(*COUNT_COLUMNS, "payload")


def login_counts_coalesced(
    spark: SparkSession, data_dir: str, flush_interval: timedelta = utc.HOUR
) -> DataFrame:
    """Return each user's latest count per flush interval, emulating a write cache."""
    events = materialize(read_logins(spark, data_dir))
    flushed_counts = coalesced_counts(events, USER_KEY, "login_count", flush_interval)
    return flushed_counts.withColumnRenamed("flush_start", "flush_hour")


def count_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published records whose count is not the user's previous count plus 1.

    A 'repeat' or 'rewind' indicates a replay, a 'skip' lost updates, and a 'reset' lost state.
    """
    counts = materialize(
        decode(read_log(spark, data_dir, LOGIN_COUNTS), LOGIN_COUNTS)
        .select("shard", "seq", F.col("record_key").alias("user_id"), "login_count")
        .dropna()
    )
    count = F.col("login_count")
    previous = F.col("previous_count")
    finding = (
        F.when(count == previous, "repeat")
        .when(count > previous, "skip")
        .when(count == 1, "reset")
        .otherwise("rewind")
    )
    return (
        with_running_aggregates(
            counts,
            USER_KEY,
            LOG_ORDER,
            previous_count=running_last(count).before_this_row(),
        )
        .filter(previous.isNotNull() & ~count.eqNullSafe(F.try_add(previous, F.lit(1))))
        .select("shard", "seq", "user_id", previous, count, finding.alias("finding"))
    )
