"""Tests for application backlog processing, record metrics and deployment takeover."""

import os
import time
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.records import LogProducer, compact
from tidelog.config import AppConfig
from tidelog.operators.meter import BATCH_METRICS_SCHEMA
from tidelog.plans.application import Application
from tidelog.plans.catalog import JOBS
from tidelog.plans.deployments import display_orders_live
from tidelog.plans.expected import load_expected_sql
from tidelog.plans.job_logs import JobLogs
from tidelog.plans.logins.counts import publish_login_counts
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.inputs import read_log
from tidelog.streaming.backlog import RateLimitedInput, plan_backlog_batches
from tidelog.streaming.runner import StreamSettings, drain_and_stop, start_stream
from tidelog.topics import (
    CUSTOMERS,
    DISPLAY_ORDERS,
    INPUT_TOPICS,
    LOGIN_COUNTS,
    LOGIN_JOB,
    LOGINS,
    ORDER_JOB,
    ORDERS,
)


@pytest.fixture
def config(tmp_path) -> AppConfig:
    return AppConfig(
        application_id="shop",
        inputs={topic.name: str(tmp_path / topic.name) for topic in INPUT_TOPICS},
        outputs={
            t.name: str(tmp_path / t.name) for t in (DISPLAY_ORDERS, LOGIN_COUNTS)
        },
        state_dir=str(tmp_path / "state"),
        commit_interval_ms=0,
        on_malformed="skip",
    )


def run(spark, config: AppConfig, job: str) -> Application:
    with Application(spark, config, jobs=[job]) as application:
        application.process_all_available()
    return application


def recorded_counts(folder, job: str) -> dict[str, int]:
    metrics = FolderLog(
        folder / f"state/tidelog-replay_{job}/metrics", BATCH_METRICS_SCHEMA
    )
    return dict(collect_rows(metrics.read().groupBy("stage").sum("records")))


def test_lookup_uses_processing_order_with_per_topic_rate_limits(spark, folder, config):
    def raised_order_payload(order_id: str, customer_id: str) -> str:
        return compact(orderId=order_id, eventType="RAISED", customerId=customer_id)

    customers = LogProducer(folder, CUSTOMERS)
    orders = LogProducer(folder, ORDERS)
    customers.send((1, "c1", compact(customerName="Alder")))
    customers.send((50, "c1", compact(customerName="Apex")))
    orders.send(
        (10, None, raised_order_payload("overtaken", "c1")),
        (70, None, raised_order_payload("too soon", "c2")),
    )
    customers.send((60, "c2", compact(customerName="Birch")))
    customers.send((90, "c1", None))
    orders.send(
        (71, None, raised_order_payload("deleted first", "c1")),
        (72, None, raised_order_payload("in time", "c2")),
    )
    orders.send((73, None, raised_order_payload("remembered", "c2")))

    rates = {CUSTOMERS.name: 2, ORDERS.name: 1}
    run(spark, replace(config, rates=rates, in_processing_order=True), ORDER_JOB)
    expected = {"overtaken": "Apex", "in time": "Birch", "remembered": "Birch"}
    assert_same_rows(
        FolderLog(folder / DISPLAY_ORDERS.name).read().select("payload"),
        [
            (compact(orderId=order_id, customerName=name),)
            for order_id, name in expected.items()
        ],
    )


def test_live_orders_match_expected_with_minimum_batch_size(spark, awkward_dir):
    published_df = display_orders_live(spark, awkward_dir, batch_bytes=1)
    assert_matches_sql(
        published_df, awkward_dir, load_expected_sql()["display_orders_live"]
    )


@pytest.mark.parametrize(
    ("in_processing_order", "name"), [(True, "Apex"), (False, "Alder")]
)
def test_customer_lookup_is_independent_of_batch_bytes(
    spark, folder, config, in_processing_order, name
):
    customers = LogProducer(folder, CUSTOMERS)
    orders = LogProducer(folder, ORDERS)
    customers.send((1, "c1", compact(customerName="Alder")))
    customers.send((50, "c1", compact(customerName="Apex")))
    customers.send((90, "c1", None))
    for seq in (10, 11):
        orders.send(
            (seq, None, compact(orderId=f"o{seq}", eventType="RAISED", customerId="c1"))
        )

    config = replace(config, rates={CUSTOMERS.name: 2, ORDERS.name: 2}, batch_bytes=1)
    run(spark, replace(config, in_processing_order=in_processing_order), ORDER_JOB)
    assert_same_rows(
        FolderLog(folder / DISPLAY_ORDERS.name).read().select("payload"),
        [
            (compact(orderId=order_id, customerName=name),)
            for order_id in ("o10", "o11")
        ],
    )


def test_split_backlog_step_resumes_first_after_restart(folder):
    customers = LogProducer(folder, CUSTOMERS)
    orders = LogProducer(folder, ORDERS)
    for seq, producer in enumerate([customers] * 2 + [orders] * 3):
        producer.send((seq, "key", "{}"))
    inputs = {
        "customers": RateLimitedInput(customers.log, None, 1),
        "orders": RateLimitedInput(orders.log, 1, 2),
    }
    first_batch, second_batch = plan_backlog_batches(inputs, folder / "checkpoint")
    assert second_batch == {"customers": [], "orders": ["sent-1"]}

    stream_df = customers.log.stream(first_batch["customers"]).union(
        orders.log.stream(first_batch["orders"])
    )
    drain_and_stop(
        start_stream(
            stream_df, lambda batch: None, StreamSettings(folder / "checkpoint")
        )
    )
    assert plan_backlog_batches(inputs, folder / "checkpoint") == [second_batch]


def test_backlog_is_split_into_batches_at_load_boundaries(spark, folder, config):
    logins = LogProducer(folder, LOGINS)
    for seq in range(1, 11, 2):
        logins.send((seq + 1, "u1", "{}"), (seq, "u1", "{}"))
    config = replace(config, batch_bytes=logins.log.folder.size() // 2)
    application = run(spark, config, LOGIN_JOB)

    read_metrics_df = (
        application.metrics(LOGIN_JOB).read().filter("stage = 'read'").drop("stage")
    )
    assert_same_rows(read_metrics_df, [(0, 4), (1, 4), (2, 2)])
    assert_same_rows(
        FolderLog(folder / LOGIN_COUNTS.name).read().select("seq", "payload"),
        [(seq, compact(userId="u1", count=seq)) for seq in range(1, 11)],
    )

    for seq in (11, 12):
        logins.send((seq, "u1", "{}"))
    checkpoint = folder / "state/shop_user-login-events/checkpoint"
    assert plan_backlog_batches(
        {"logins": RateLimitedInput(logins.log, 1)}, checkpoint
    ) == [{"logins": ["sent-5"]}]


def test_load_with_old_modification_times_is_processed(spark, folder, config):
    logins = LogProducer(folder, LOGINS)
    logins.send((1, "u1", "{}"))
    run(spark, config, LOGIN_JOB)
    logins.send((2, "u1", "{}"))
    month_ago = time.time() - 30 * 86_400
    for file in Path(logins.log.load_folder("sent-1").path).iterdir():
        os.utime(file, (month_ago, month_ago))
    run(spark, config, LOGIN_JOB)
    assert_same_rows(
        FolderLog(folder / LOGIN_COUNTS.name).read().select("seq"), [(1,), (2,)]
    )


def test_streaming_metric_totals_match_batch_metrics(spark, awkward_dir, folder):
    JOBS["start_all_jobs"](spark, awkward_dir, folder.path)

    order_metrics = dict(collect_rows(JOBS["order_flow_metrics"](spark, awkward_dir)))
    assert {"orders_raised", "orders_published"} <= recorded_counts(
        folder, ORDER_JOB
    ).keys()
    assert recorded_counts(folder, ORDER_JOB).items() <= order_metrics.items()
    logs = JobLogs.under(folder / "batch", LOGIN_COUNTS)
    login_metrics = publish_login_counts(read_log(spark, awkward_dir, LOGINS), logs)
    assert recorded_counts(folder, LOGIN_JOB) == login_metrics


def test_restart_after_takeover_is_idempotent(spark, awkward_dir, folder):
    job = "take_over_deployment"
    JOBS[job](spark, awkward_dir, folder.path)
    published_df = JOBS[job](spark, awkward_dir, folder.path)

    assert_matches_sql(published_df, awkward_dir, load_expected_sql()[job])
    assert Counter(topic for topic, *_ in collect_rows(published_df)) == {
        DISPLAY_ORDERS.name: recorded_counts(folder, ORDER_JOB)["orders_published"],
        LOGIN_COUNTS.name: recorded_counts(folder, LOGIN_JOB)["published"],
    }
