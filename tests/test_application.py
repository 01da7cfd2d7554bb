"""Test configuration validation, the application lifecycle and the CLI."""

import logging
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_same_rows, collect_rows, sql_rows
from tests.records import LogProducer
from tidelog import cli
from tidelog.config import AppConfig, ConfigError
from tidelog.plans.application import Application
from tidelog.plans.catalog import JOBS
from tidelog.session import SideJobs, session_settings
from tidelog.sources.folder_log import FolderLog
from tidelog.topics import (
    DISPLAY_ORDERS,
    INPUT_TOPICS,
    LOGIN_COUNTS,
    LOGIN_JOB,
    LOGINS,
    ORDER_JOB,
    ORDERS,
)

ROOT = Path(__file__).parents[1]


@pytest.fixture
def settings(tmp_path) -> dict:
    return {
        "application_id": "shop",
        "inputs": {topic.name: str(tmp_path / topic.name) for topic in INPUT_TOPICS},
        "outputs": {
            t.name: str(tmp_path / t.name) for t in (DISPLAY_ORDERS, LOGIN_COUNTS)
        },
        "state_dir": str(tmp_path / "state"),
        "commit_interval_ms": 0,
        "on_malformed": "fail",
    }


@pytest.mark.parametrize(
    "name",
    [
        "application_id",
        "inputs",
        "outputs",
        "state_dir",
        "commit_interval_ms",
        "on_malformed",
    ],
)
def test_missing_setting_is_rejected(settings, name):
    del settings[name]
    with pytest.raises(ConfigError, match=f"missing settings: {name}"):
        AppConfig.from_mapping(settings)


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"outputs": {}}, "outputs.display-order-events-v1"),
        ({"application_id": ""}, "application_id"),
        ({"commit_interval_ms": -1}, "commit_interval_ms"),
        ({"on_malformed": "ignore"}, "skip or fail"),
        ({"comit_interval": 5}, "unknown settings: comit_interval"),
    ],
)
def test_invalid_setting_is_rejected(settings, change, complaint):
    with pytest.raises(ConfigError, match=complaint):
        AppConfig.from_mapping(settings | change)


def test_example_configuration_is_complete():
    assert AppConfig.from_toml(str(ROOT / "application.example.toml")).application_id


def test_jobs_are_named_logged_and_independent(spark, folder, settings, caplog):
    order_producer = LogProducer(folder, ORDERS)
    login_producer = LogProducer(folder, LOGINS)
    caplog.set_level(logging.INFO, "tidelog")
    with Application(spark, AppConfig.from_mapping(settings)) as application:
        query_names = sorted(query.name for query in spark.streams.active)
        # A deliberately malformed payload should fail only the order job.
        order_producer.send((1, "o1", "{"))
        with pytest.raises(StreamingQueryException):
            application.queries[ORDER_JOB].processAllAvailable()
        login_producer.send((1, "u1", "{}"))
        application.queries[LOGIN_JOB].processAllAvailable()
        assert application.is_running()

    assert query_names == ["shop_display-order-events", "shop_user-login-events"]
    assert (folder / "state").names() == query_names
    assert list(application.failures()) == query_names[:1]
    assert not spark.streams.active
    published_df = FolderLog(folder / LOGIN_COUNTS.name).read().select("payload")
    assert collect_rows(published_df) == [('{"userId":"u1","count":1}',)]
    assert {
        "shop_user-login-events: starting",
        "shop_user-login-events: created -> started",
        "shop_display-order-events: started -> failed",
        "shop_user-login-events: stopped",
    } <= set(caplog.messages)


def test_cli_runs_job_with_options(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    output_path = str(tmp_path / "result")
    gap_seconds = str(366 * 86400)
    args = ["--data", sample_dir, "--output", output_path, "--gap", gap_seconds]

    assert cli.main(["run", "login_sessions", *args]) == 0
    one_session_per_user_sql = (
        "SELECT user_id, min(ts), max(ts), count(*) FROM logins GROUP BY ALL"
    )
    assert_same_rows(
        spark.read.parquet(output_path), sql_rows(sample_dir, one_session_per_user_sql)
    )


def test_cli_rejects_incomplete_configuration(tmp_path, capsys):
    (tmp_path / "app.toml").write_text('application_id = "shop"')
    with pytest.raises(SystemExit):
        cli.main(["stream", str(tmp_path / "app.toml")])
    assert "missing settings: inputs, outputs, state_dir" in capsys.readouterr().err


def test_every_job_is_listed_in_help_and_readme(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_text = capsys.readouterr().out
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [
        job for job in JOBS if job not in help_text or f"`{job}`" not in readme
    ] == []


def test_concurrent_jobs_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("tidelog.test", "inherited")
    with pytest.raises(ZeroDivisionError), SideJobs(spark) as jobs:
        property_future = jobs.start(sc.getLocalProperty, "tidelog.test")
        jobs.start(divmod, 1, 0)
    assert property_future.result() == "inherited"


def test_session_settings_are_restored_on_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.tidelog.x": "1"}
    ):
        assert spark.conf.get("spark.tidelog.x") == "1"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("spark.tidelog.x", None) is None
