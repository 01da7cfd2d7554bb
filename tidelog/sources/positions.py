"""Committed read positions: a consumer job's offset in each shard of a topic."""

from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions import utc
from tidelog.operators.broadcast import broadcast_if_small
from tidelog.operators.tables import latest_by_key
from tidelog.topics import Topic

# Up to this many positions are inlined in a filter, so predicate pushdown can skip consumed data.
MAX_POSITIONS_IN_FILTER = 128


class Split(NamedTuple):
    """A log split into records before their shard's position and records at or after it."""

    consumed: DataFrame
    pending: DataFrame


def get_current_positions(commits: DataFrame) -> DataFrame:
    """Return the latest commit per job, topic and shard, even if it is a rewind.

    Timestamp ties are broken by the highest `next_seq`, with expired (null) positions ranked last.
    """
    return latest_by_key(
        commits, ["job_name", "topic", "shard"], ["committed_at", "next_seq"]
    )


def get_job_positions(commits: DataFrame, job: str, topic: Topic) -> DataFrame:
    """Return the job's current position in each shard of `topic` for which it has a commit."""
    job_commits = commits.filter(
        (F.col("job_name") == job) & (F.col("topic") == topic.name)
    )
    return get_current_positions(job_commits)


def is_pending() -> Column:
    """Check whether a record, already joined to its shard's position, is still unconsumed."""
    return F.isnull("next_seq") | (F.col("seq") >= F.col("next_seq"))


def split_at_positions(log: DataFrame, positions: DataFrame) -> Split:
    """Split one topic's log at each shard's `next_seq`. Shards without one are fully pending."""
    positions = positions.select("shard", "next_seq").dropna()
    offsets = dict(positions.take(MAX_POSITIONS_IN_FILTER + 1))
    if len(offsets) > MAX_POSITIONS_IN_FILTER:
        records, pending = (
            log.join(broadcast_if_small(positions), "shard", "left"),
            is_pending(),
        )
    else:
        consumed = " OR ".join(
            f"shard = {shard} AND seq < {seq}" for shard, seq in offsets.items()
        )
        records, pending = log, ~F.expr(consumed or "false")
    return Split(
        *(records.filter(cond).select(log.columns) for cond in (~pending, pending))
    )


def get_pending_records(
    log: DataFrame, commits: DataFrame, job: str, topic: Topic
) -> DataFrame:
    """Return the records of `topic` that the job has not yet consumed."""
    return split_at_positions(log, get_job_positions(commits, job, topic)).pending


def build_commits_after(
    records: DataFrame, commits: DataFrame, job: str, topic: Topic
) -> DataFrame:
    """Build commits that move the job's position past the last of `records` in each shard.

    Commits use the current time, or just after the shard's latest commit if clock skew put that
    commit in the future.
    """
    new_positions = records.groupBy("shard").agg((F.max("seq") + 1).alias("next_seq"))
    previous_commits = get_job_positions(commits, job, topic).select(
        "shard", "committed_at"
    )
    min_commit_ts = utc.add_duration("committed_at", timedelta(microseconds=1))
    return new_positions.join(previous_commits, "shard", "left").select(
        F.lit(job).alias("job_name"),
        F.lit(topic.name).alias("topic"),
        "shard",
        "next_seq",
        F.greatest(F.current_timestamp(), min_commit_ts).alias("committed_at"),
    )
