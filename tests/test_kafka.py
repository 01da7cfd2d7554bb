"""Tests for Kafka-backed logs, using the connector schema without a real broker."""

from collections import defaultdict

import pytest

from tests.awkward import INVALID_UTF8_BYTES
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.fake_kafka import CONNECTOR_SCHEMA, FakeKafka, consume, produce
from tests.records import at, compact, create_df, create_log_df
from tidelog.config import AppConfig
from tidelog.plans.application import Application
from tidelog.plans.customers.publish import publish_customer_snapshot
from tidelog.plans.deployments import broker_publish
from tidelog.plans.expected import load_expected_sql
from tidelog.plans.logins.totals import get_last_published_counts, login_totals
from tidelog.sources.kafka import (
    KafkaLog,
    to_text_records,
    from_connector,
    to_connector,
)
from tidelog.topics import (
    CUSTOMERS,
    DISPLAY_ORDERS,
    INPUT_TOPICS,
    LOGIN_COUNTS,
    LOGINS,
    ORDERS,
)


def test_converts_connector_rows_to_log_records(spark):
    keys = [None, b"", "é".encode(), *INVALID_UTF8_BYTES]
    rows = [
        (key, b"{}", "t", 3, seq, at(seq), 0, [("h", None)])
        for seq, key in enumerate(keys)
    ]
    records_df = from_connector(create_df(spark, rows, CONNECTOR_SCHEMA))

    assert collect_rows(to_text_records(records_df)) == [
        (
            "t",
            3,
            seq,
            at(seq),
            None if key is None else key.decode(errors="replace"),
            "{}",
        )
        for seq, key in enumerate(keys)
    ]
    assert records_df.first().headers[0].asDict() == {
        "header_key": "h",
        "header_bytes": None,
    }


def test_converts_log_records_to_connector_rows(spark):
    row = to_connector(
        create_log_df(spark, LOGINS, [(7, "é", None)]), "batch-1"
    ).first()
    assert (row.topic, row.key, row.value) == (LOGINS.name, "é".encode(), None)
    assert dict(row.headers) == {
        "origin-shard": b"0",
        "origin-seq": b"7",
        "origin-micros": b"1735689607000000",
        "load": b"batch-1",
    }


def test_starting_offsets_default_to_earliest_unless_overridden(spark):
    default_options = KafkaLog(spark, "broker:9092", "t").source_options()
    custom_options = KafkaLog(
        spark, "broker:9092", "t", {"startingOffsets": "latest"}
    ).source_options()
    assert (
        default_options["kafka.bootstrap.servers"],
        default_options["subscribe"],
    ) == ("broker:9092", "t")
    assert (default_options["startingOffsets"], custom_options["startingOffsets"]) == (
        "earliest",
        "latest",
    )


def test_published_snapshot_is_written_to_outbox_as_bytes(spark, awkward_dir, tmp_path):
    published = collect_rows(
        publish_customer_snapshot(spark, awkward_dir, str(tmp_path), shards=3)
    )
    outbox_df = spark.read.parquet(str(tmp_path / "outbox")).drop("load")
    expected = [
        (CUSTOMERS.name, n, key.encode(), payload.encode())
        for key, payload, n in published
    ]
    assert_same_rows(outbox_df, expected)
    assert {shard for *_, shard in published} == {0, 1, 2}


@pytest.mark.usefixtures("either_plan")
def test_application_reads_and_writes_kafka_topics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tidelog.sources.kafka.CONNECTOR", FakeKafka.name())
    spark.dataSource.register(FakeKafka)
    order = compact(orderId="o1", eventType="RAISED", customerId="c1")
    produce(
        tmp_path,
        CUSTOMERS.name,
        [(1, "c1", compact(customerName="Äpfel")), (3, "c1", None)],
    )
    produce(tmp_path, ORDERS.name, [(2, None, order), (4, None, order)])
    produce(tmp_path, LOGINS.name, [(seconds, "u1", "{}") for seconds in range(60)])
    config = AppConfig(
        application_id="shop",
        inputs={topic.name: f"kafka://{tmp_path}" for topic in INPUT_TOPICS},
        outputs={
            topic.name: f"kafka://{tmp_path}"
            for topic in (DISPLAY_ORDERS, LOGIN_COUNTS)
        },
        state_dir=str(tmp_path / "state"),
        commit_interval_ms=0,
        on_malformed="skip",
    )
    with Application(spark, config) as application:
        for query in application.queries.values():
            query.processAllAvailable()

    expected_order = compact(orderId="o1", customerName="Äpfel")
    assert consume(tmp_path, DISPLAY_ORDERS.name) == [(0, "o1", expected_order)]
    expected_counts = [
        (offset, "u1", compact(userId="u1", count=offset + 1)) for offset in range(60)
    ]
    assert consume(tmp_path, LOGIN_COUNTS.name) == expected_counts


def test_each_key_is_sent_to_one_shard_in_log_order(spark, data_dir):
    published_df = broker_publish(spark, data_dir)
    expected_sql = load_expected_sql()["start_all_jobs"]
    assert_matches_sql(
        published_df.drop("out_shard", "out_seq"), data_dir, expected_sql
    )

    records_by_key = defaultdict(list)
    for record in published_df.orderBy("out_seq").collect():
        records_by_key[record.topic, record.record_key].append(record)
    for records in records_by_key.values():
        assert len({record.out_shard for record in records} & set(range(16))) == 1
        assert records == sorted(records, key=lambda record: (record.seq, record.shard))
    assert (
        published_df.select("topic", "out_shard", "out_seq").distinct().count()
        == published_df.count()
    )

    consumed_df = published_df.filter(
        published_df.topic == LOGIN_COUNTS.name
    ).selectExpr(
        "topic", "out_shard AS shard", "out_seq AS seq", "ts", "record_key", "payload"
    )
    assert_same_rows(
        get_last_published_counts(consumed_df), login_totals(spark, data_dir)
    )


def test_empty_input_publishes_no_records(spark, empty_dir):
    assert broker_publish(spark, empty_dir).isEmpty()
