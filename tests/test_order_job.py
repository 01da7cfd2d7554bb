"""Record-level tests for the order job. The malformed payloads are synthetic."""

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tests.compare import assert_same_rows, collect_rows
from tests.records import FailOnceLog, LogProducer, compact, create_log_df
from tidelog.plans.job_logs import JobLogs, get_quarantine_log
from tidelog.plans.orders.display import publish_display_orders
from tidelog.plans.orders.streams import get_customer_state, start_display_orders
from tidelog.streaming.runner import StreamSettings, drain_and_stop, finishing
from tidelog.topics import CUSTOMERS, DISPLAY_ORDERS, ORDERS


def customer_payload(name: str) -> str:
    return compact(customerId="c1", customerName=name)


def raised_order_payload(order_id: str, customer_id: str = "c1") -> str:
    return compact(orderId=order_id, eventType="RAISED", customerId=customer_id)


def published_record(seq: int, order_id: str, customer_name: str | None) -> tuple:
    return seq, order_id, compact(orderId=order_id, customerName=customer_name)


CUSTOMER_RECORDS = [
    (2, "c1", customer_payload("Alder")),
    (
        5,
        "c1",
        compact(customerId="c9", customerName="Apex"),
    ),  # Joined on record key, not payload ID
    (7, "c1", '{"customerId":'),  # A corrupt payload is not treated as a tombstone
    (11, "c1", None),
    (13, "c1", compact(customerId="c1")),  # Recreated without a name
]
ORDER_RECORDS = [
    (
        1,
        "o1",
        raised_order_payload("o1"),
    ),  # Arrives before the customer and is never retried
    (3, "o2", compact(orderId="o2", eventType="UPDATED", customerId="c1")),
    (4, "o2", raised_order_payload("o2")),
    (
        6,
        "o2",
        raised_order_payload("o2"),
    ),  # Repeated RAISED events are not deduplicated
    (8, None, raised_order_payload("o3")),  # The order's record key is ignored
    (9, "o4", compact(orderId="o4", eventType="RAISED")),
    (10, "o5", compact(eventType="RAISED", customerId="c1")),
    (12, "o6", raised_order_payload("o6")),  # The customer has been deleted
    (14, "o7", raised_order_payload("o7")),
    (15, "o8", compact(orderId="o8", eventType="raised", customerId="c1")),
    (16, "o9", None),
    (17, "o10", raised_order_payload("o10", "c9")),
]
PUBLISHED = [
    published_record(4, "o2", "Alder"),
    published_record(6, "o2", "Apex"),
    published_record(8, "o3", "Apex"),
    published_record(14, "o7", None),
]


class OrderStreamHarness:
    """Test harness that produces customer and order records and runs the order stream on them."""

    def __init__(self, folder):
        self.folder = folder
        self.customers = LogProducer(folder, CUSTOMERS)
        self.orders = LogProducer(folder, ORDERS)
        self.logs = JobLogs(FailOnceLog(folder / "output"), get_quarantine_log(folder))

    def start(self, state_dir: str = "state", **options):
        streams = self.customers.log.stream(), self.orders.log.stream()
        settings = StreamSettings(self.folder / state_dir)
        return start_display_orders(*streams, self.logs, settings, **options)

    def published(self):
        return self.logs.output.read().select("seq", "record_key", "payload")


@pytest.fixture
def shop(folder) -> OrderStreamHarness:
    return OrderStreamHarness(folder)


def test_batch_job(spark, shop):
    inputs = create_log_df(spark, CUSTOMERS, CUSTOMER_RECORDS), create_log_df(
        spark, ORDERS, ORDER_RECORDS
    )
    stage_counts = publish_display_orders(*inputs, shop.logs)

    assert_same_rows(shop.published(), PUBLISHED)
    quarantined_df = shop.logs.quarantine.read().select(
        "topic", "seq", "record_key", "payload"
    )
    assert_same_rows(
        quarantined_df,
        [(CUSTOMERS.name, *CUSTOMER_RECORDS[2]), (ORDERS.name, *ORDER_RECORDS[9])],
    )
    stages = ("read", "raised", "keyed", "matched", "published")
    assert [stage_counts[f"orders_{stage}"] for stage in stages] == [12, 9, 8, 5, 4]


def test_batch_job_publishes_nothing_under_the_fail_policy(spark, folder):
    inputs = create_log_df(spark, CUSTOMERS, CUSTOMER_RECORDS[:2]), create_log_df(
        spark, ORDERS, ORDER_RECORDS
    )
    logs = JobLogs.under(folder, DISPLAY_ORDERS)
    with pytest.raises(PySparkException, match="shard 0, seq 15"):
        publish_display_orders(*inputs, logs, on_malformed="fail")
    assert logs.output.loads() == []


def test_stream_matches_batch_job_across_restarts(shop):
    for seqs in (range(3), range(3, 12), range(12, 14), range(14, 18)):
        shop.customers.send(
            *(record for record in CUSTOMER_RECORDS if record[0] in seqs)
        )
        shop.orders.send(*(record for record in ORDER_RECORDS if record[0] in seqs))
        drain_and_stop(shop.start())
    assert_same_rows(shop.published(), PUBLISHED)
    assert sorted(collect_rows(shop.logs.quarantine.read().select("seq"))) == [
        (7,),
        (15,),
    ]

    loads = shop.logs.output.loads()
    drain_and_stop(shop.start())
    assert shop.logs.output.loads() == loads


def test_late_order_joins_latest_processed_customer_and_tombstone_clears_state(
    spark, shop
):
    query = shop.start()
    with finishing(query):
        shop.customers.send(
            (10, "c1", customer_payload("Alder")), (50, "c1", customer_payload("Apex"))
        )
        query.processAllAvailable()
        shop.orders.send(
            (1, "o1", raised_order_payload("o1")),
            (2, "o2", raised_order_payload("o2", "unknown")),
        )
        query.processAllAvailable()
        shop.customers.send((60, "c1", None))

    assert collect_rows(shop.published()) == [published_record(1, "o1", "Apex")]
    state = get_customer_state(shop.folder / "state")
    assert state.read().isEmpty()
    assert spark.read.parquet((state.folder / state.folder.names()[-1]).path).isEmpty()


@pytest.mark.parametrize("moment", ["before", "after"])
def test_retried_batch_uses_same_customer_state_and_publishes_once(shop, moment):
    shop.customers.send((1, "c1", customer_payload("Alder")))
    drain_and_stop(shop.start())
    shop.orders.send((2, "o1", raised_order_payload("o1")))
    shop.customers.send((3, "c1", customer_payload("Apex")))
    shop.logs.output.fail = moment
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        drain_and_stop(shop.start())

    shop.orders.send((4, "o2", raised_order_payload("o2")))
    drain_and_stop(shop.start())
    assert_same_rows(
        shop.published(),
        [published_record(2, "o1", "Alder"), published_record(4, "o2", "Apex")],
    )


def test_stream_with_new_state_republishes_instead_of_skipping_batches(shop):
    shop.customers.send((1, "c1", customer_payload("Alder")))
    shop.orders.send((2, "o1", raised_order_payload("o1")))
    drain_and_stop(shop.start())
    drain_and_stop(shop.start("new-state"))
    assert collect_rows(shop.published()) == [published_record(2, "o1", "Alder")] * 2


def test_stream_halts_under_the_fail_policy_and_resumes_under_skip(shop):
    shop.customers.send((1, "c1", customer_payload("Alder")))
    shop.orders.send((2, "o1", "{"), (3, "o2", raised_order_payload("o2")))
    with pytest.raises(StreamingQueryException, match="shard 0, seq 2"):
        drain_and_stop(shop.start(on_malformed="fail"))
    drain_and_stop(shop.start(on_malformed="skip"))
    assert collect_rows(shop.published()) == [published_record(3, "o2", "Alder")]
