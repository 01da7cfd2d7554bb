"""Bootstrap jobs from the state and read positions of a stopped deployment.

Each step runs once, on a job's first start, and its result is persisted in the job's folder.
Restarts reuse that result, even if the configuration has since changed.
"""

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.tables import count_by_key
from tidelog.plans.logins.counts import USER_KEY, decode_login_records, logins
from tidelog.plans.logins.totals import TOTALS_SCHEMA, get_last_published_counts
from tidelog.plans.orders.streams import get_customer_state
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog
from tidelog.sources.inputs import COMMIT_SCHEMA, SNAPSHOT_SCHEMA
from tidelog.sources.positions import get_job_positions, split_at_positions
from tidelog.topics import Topic


class JobFolder:
    """Storage for a running job's checkpoint and the state inherited from a prior deployment."""

    def __init__(self, folder: Folder) -> None:
        self.folder = folder
        self.checkpoint = folder / "checkpoint"
        self._positions = FolderLog(folder / "opening-positions", COMMIT_SCHEMA)
        self._counts = FolderLog(folder / "opening-counts", TOTALS_SCHEMA)

    def has_run(self) -> bool:
        return bool((self.checkpoint / "offsets").names())

    def inherit_positions(self, path: str, job: str, topic: Topic) -> None:
        """Save the read positions of `job` on `topic` from the commit table at `path`."""
        commits = self.folder.spark.read.schema(COMMIT_SCHEMA).parquet(path)
        self._positions.append(get_job_positions(commits, job, topic), FULL_LOAD)

    def inherit_customers(self, path: str) -> None:
        """Initialize the order job's state from the customer snapshot at `path`."""
        snapshot = self.folder.spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
        customers = snapshot.select(
            "customer_id", F.struct("customer_name").alias("value")
        )
        get_customer_state(self.checkpoint).update(customers, "inherited")

    def inherit_counts(
        self, count_log: DataFrame | None, login_log: DataFrame | None
    ) -> None:
        """Initialize each user's count to their last published count plus their consumed logins."""
        partial_counts = (
            [] if count_log is None else [get_last_published_counts(count_log)]
        )
        if login_log is not None:
            consumed = split_at_positions(login_log, self._positions.read()).consumed
            partial_counts.append(
                count_by_key(
                    logins(decode_login_records(consumed)), USER_KEY, "login_count"
                )
            )
        if partial_counts:
            counts = functools.reduce(DataFrame.unionByName, partial_counts).groupBy(
                *USER_KEY
            )
            self._counts.append(
                counts.agg(F.sum("login_count").alias("login_count")), FULL_LOAD
            )

    def opening_counts(self) -> FolderLog | None:
        return self._counts if self._counts.has(FULL_LOAD) else None

    def pending(self, records: DataFrame) -> DataFrame:
        """Filter out records before the inherited read positions, if any were saved."""
        if not self._positions.has(FULL_LOAD):
            return records
        return split_at_positions(records, self._positions.read()).pending
