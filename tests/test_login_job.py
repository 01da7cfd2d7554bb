"""Record-level tests for the login job. The malformed payload is synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, collect_rows
from tests.records import FailOnceLog, LogProducer, compact, create_df, create_log_df
from tidelog.plans.job_logs import JobLogs, get_quarantine_log
from tidelog.plans.logins.counts import USER_KEY, publish_login_counts
from tidelog.plans.logins.stateful import export_counts
from tidelog.plans.logins.streams import BATCH_METRICS_SCHEMA, start_login_counts
from tidelog.plans.logins.totals import (
    MERGED_SCHEMA,
    TOTALS_SCHEMA,
    merge_logins,
    start_login_totals,
)
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.inputs import COMMIT_SCHEMA
from tidelog.sources.keyed_table import KeyedTable
from tidelog.streaming.runner import StreamSettings, drain_and_stop
from tidelog.topics import LOGINS

RECORDS = [
    (1, "u1", compact(userId="u1")),
    (2, "u2", compact(userId="u2")),
    (3, "u1", compact(userId="u2")),  # Counted by record key, not payload ID
    (4, None, compact(userId="u1")),
    (5, "u1", None),  # A tombstone does not reset the count
    (6, "u1", "oops"),
    (7, "u1", "{}"),
    (8, "u1", "null"),
]


def counts(*updates: tuple[int, str, int]) -> list[tuple]:
    return [
        (seq, user, compact(userId=user, count=count)) for seq, user, count in updates
    ]


class LoginStreamHarness:
    """Test harness that produces login records and runs the login stream on them."""

    def __init__(self, folder):
        self.logins = LogProducer(folder, LOGINS)
        self.logs = JobLogs(FailOnceLog(folder / "output"), get_quarantine_log(folder))
        self.settings = StreamSettings(folder / "state")

    def run(self, *records: tuple, **options) -> None:
        if records:
            self.logins.send(*records)
        drain_and_stop(
            start_login_counts(
                self.logins.log.stream(), self.logs, self.settings, **options
            )
        )

    def published(self):
        return self.logs.output.read().select("seq", "record_key", "payload")


@pytest.fixture
def site(folder) -> LoginStreamHarness:
    return LoginStreamHarness(folder)


def test_batch_job(spark, site):
    stage_counts = publish_login_counts(
        create_log_df(spark, LOGINS, RECORDS), site.logs
    )
    expected = counts((1, "u1", 1), (2, "u2", 1), (3, "u1", 2), (7, "u1", 3))
    assert_same_rows(site.published(), expected)
    assert stage_counts == {
        "read": 8,
        "corrupt": 1,
        "null_payload": 2,
        "null_key": 1,
        "published": 4,
    }
    assert collect_rows(site.logs.quarantine.read().select("seq", "payload")) == [
        (6, "oops")
    ]


def test_coalescing_publishes_the_last_count_of_each_batch(site):
    site.run(*RECORDS[:3], coalesce=True)
    site.run(*RECORDS[3:], coalesce=True)
    assert_same_rows(site.published(), counts((2, "u2", 1), (3, "u1", 2), (7, "u1", 3)))


def test_initial_counts_are_added_once(spark, folder, site):
    initial_counts = FolderLog(folder / "opening", TOTALS_SCHEMA)
    initial_counts.append(
        create_df(spark, [("u1", 2**40), ("gone", 5)], TOTALS_SCHEMA), "all"
    )
    site.run(*RECORDS[:2], opening=initial_counts)
    site.run(RECORDS[2], opening=initial_counts)
    expected = counts((1, "u1", 2**40 + 1), (2, "u2", 1), (3, "u1", 2**40 + 2))
    assert_same_rows(site.published(), expected)


@pytest.mark.parametrize("moment", ["before", "after"])
def test_retried_batch_does_not_double_count(folder, site, moment):
    metrics = FolderLog(folder / "metrics", BATCH_METRICS_SCHEMA)
    site.logs.output.fail = moment
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        site.run(*RECORDS[:3], metrics=metrics)
    site.run(*RECORDS[3:], metrics=metrics)

    expected = counts((1, "u1", 1), (2, "u2", 1), (3, "u1", 2), (7, "u1", 3))
    assert_same_rows(site.published(), expected)
    assert_same_rows(
        metrics.read().filter("stage = 'read'"), [(0, "read", 3), (1, "read", 5)]
    )


def test_state_stays_usable_after_its_counts_are_exported(folder, site):
    export_log = FolderLog(folder / "exported", TOTALS_SCHEMA)
    site.run(*RECORDS[:3])
    export_counts(site.settings.state, export_log)
    site.run(*RECORDS[3:])

    assert_same_rows(export_log.read(), [("u1", 2), ("u2", 1)])
    assert collect_rows(site.published().filter("seq > 3")) == counts((7, "u1", 3))


def test_totals_stream_upserts_changed_users_only(folder, site):
    upserts = []

    class SpyTable(KeyedTable):
        def upsert(self, rows, load):
            upserts.append(sorted(collect_rows(rows)))
            super().upsert(rows, load)

    table = SpyTable(folder / "totals", TOTALS_SCHEMA, USER_KEY)
    for records in (RECORDS[:3], RECORDS[3:]):
        site.logins.send(*records)
        settings = StreamSettings(folder / "state", commit_interval_ms=200)
        drain_and_stop(start_login_totals(site.logins.log.stream(), table, settings))

    assert upserts == [[("u1", 2), ("u2", 1)], [("u1", 3)]]
    assert_same_rows(table.read(), [("u1", 3), ("u2", 1)])


def test_incremental_merge_counts_each_login_once_after_crash(spark, folder):
    table = KeyedTable(folder / "totals", MERGED_SCHEMA, USER_KEY)
    progress_log = FailOnceLog(folder / "progress", COMMIT_SCHEMA)
    merge_logins(table, progress_log, create_log_df(spark, LOGINS, RECORDS[:1]))
    progress_log.fail = "after"
    with pytest.raises(OSError, match="simulated crash"):
        merge_logins(table, progress_log, create_log_df(spark, LOGINS, RECORDS[:3]))
    merge_logins(table, progress_log, create_log_df(spark, LOGINS, RECORDS))
    assert_same_rows(table.read(), [("u1", 0, 3, 3), ("u2", 0, 1, 1)])
