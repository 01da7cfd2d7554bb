"""Test payload decoding and encoding. All malformed payloads are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.compare import collect_rows
from tests.records import compact, create_df, create_log_df
from tidelog.operators.codec import decode, encode, get_rejected_records
from tidelog.session import session_settings
from tidelog.topics import CUSTOMERS, LOGIN_COUNTS, ORDERS, Field, Topic

NULL = ("null", None, None)
CORRUPT = ("corrupt", None, None)

CUSTOMER_PAYLOADS = {
    None: NULL,
    "null": NULL,
    " \tnull\r\n": NULL,
    "{}": ("ok", None, None),
    '{"customerId":"c","customerName":"Alder"}': ("ok", "c", "Alder"),
    '{"customerId":"customerName","customerName":""}': ("ok", "customerName", ""),
    ' {"customerName" : " A ", "customerId":null}\n': ("ok", None, " A "),
    '{"CUSTOMERID":"c","other":{"customerId":"d"}}': ("ok", None, None),
    '{"customerId":1,"customerName":false}': ("ok", "1", "false"),
    '{"customerId":' + "9" * 45 + "}": ("ok", "9" * 45, None),
    '{"customerId":"a","customerId":"b"}': ("ok", "b", None),
    '{"customerId":[1],"customerId":"[1]"}': ("ok", "[1]", None),
    '{"customerId":"[1]","customerName":"{}"}': ("ok", "[1]", "{}"),
    r'{"customerId":"{\"a\": 1}"}': ("ok", '{"a": 1}', None),
    r'{"\u0063ustomerId":"\u005b"}': ("ok", "[", None),
    r'{"customerName":"\ud83c\udf3f\n"}': ("ok", None, "🌿\n"),
    '{"deep":' + "[" * 2000 + "1" * 2000 + "]" * 2000 + "}": ("ok", None, None),
    '{"_broken":"no"}': ("ok", None, None),
    "": CORRUPT,
    "  ": CORRUPT,
    "NULL": CORRUPT,
    '"null"': CORRUPT,
    "12": CORRUPT,
    '[{"customerId":"c"}]': CORRUPT,
    '{"customerId":': CORRUPT,
    '{"customerId":"c","customerName":"Alder"': CORRUPT,
    '{"customerId":"c","customerName":"raw\ttab"}': CORRUPT,
    '{"customerId":"c",}': CORRUPT,
    "{'customerId':'c'}": CORRUPT,
    '{"other":NaN}': CORRUPT,
    '{"other":[1,]}': CORRUPT,
    '{"customerId":"[1]","customerId":[1]}': CORRUPT,
    '{"customerName":{}}': CORRUPT,
}
COUNT_PAYLOADS = {
    '{"userId":"u","count":0}': ("ok", "u", 0),
    '{"userId":"u","count":9223372036854775807}': ("ok", "u", 2**63 - 1),
    '{"count":"many","count":-4}': ("ok", None, -4),
    '{"userId":"u","count":null}': ("ok", "u", None),
    '{"userId":"u","count":9223372036854775808}': CORRUPT,
    '{"userId":"u","count":01}': CORRUPT,
    '{"userId":"u","count":"1"}': CORRUPT,
    '{"userId":"u","count":1.5}': CORRUPT,
    '{"userId":"u","count":true}': CORRUPT,
}


def decoded(spark, topic: Topic, payloads) -> list[tuple]:
    log_df = create_log_df(
        spark, topic, [(seq, "key", payload) for seq, payload in enumerate(payloads)]
    )
    return collect_rows(
        decode(log_df, topic).orderBy("seq").select("status", *topic.columns)
    )


def by_standard_library(payload: str) -> tuple:
    """Decode a customer payload with Python's `json` module to get the expected result."""
    try:
        document = json.loads(payload)
    except ValueError:
        return CORRUPT
    if not isinstance(document, dict):
        return NULL if document is None else CORRUPT
    values = [document.get(field.json_name) for field in CUSTOMERS.fields]
    if any(isinstance(value, dict | list) for value in values):
        return CORRUPT
    return (
        "ok",
        *(v if v is None or isinstance(v, str) else json.dumps(v) for v in values),
    )


@st.composite
def customer_payloads(draw) -> str:
    texts = st.text(alphabet='ab {}[]":,\\\né🌿', max_size=6)
    scalars = st.none() | st.booleans() | st.integers() | texts
    values = (
        texts
        | scalars
        | st.lists(scalars, max_size=2)
        | st.dictionaries(texts, scalars)
    )
    fields = dict.fromkeys(["customerId", "customerName", "other"], values)
    payload = json.dumps(
        draw(st.fixed_dictionaries({}, optional=fields)),
        ensure_ascii=draw(st.booleans()),
        separators=draw(st.sampled_from([(",", ":"), (" , ", " : ")])),
    )
    return payload[: draw(st.none() | st.none() | st.integers(0, len(payload)))]


@pytest.mark.parametrize(
    ("topic", "cases"), [(CUSTOMERS, CUSTOMER_PAYLOADS), (LOGIN_COUNTS, COUNT_PAYLOADS)]
)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decodes_example_payloads(spark, topic, cases, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, decoded(spark, topic, cases), strict=True)) == cases


def test_event_type_requires_exact_match(spark):
    event_types = ["RAISED", "UPDATED", None, "raised", "RAISED ", "", 1, ["RAISED"]]
    payloads = [
        compact(orderId="o", eventType=value, customerId="c") for value in event_types
    ]
    assert [row[0] for row in decoded(spark, ORDERS, payloads)] == ["ok"] * 3 + [
        "corrupt"
    ] * 5


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(payloads=st.lists(customer_payloads(), min_size=30, max_size=30))
def test_decoding_matches_standard_library(spark, payloads):
    assert decoded(spark, CUSTOMERS, payloads) == list(
        map(by_standard_library, payloads)
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    customers=st.lists(
        st.tuples(st.text(), st.none() | st.text()), min_size=20, max_size=20
    )
)
def test_encode_decode_round_trip(spark, customers):
    customers_df = create_df(
        spark, customers, "customer_id string, customer_name string"
    )
    log_df = encode(customers_df, CUSTOMERS, key="customer_id").select(
        "record_key", "payload"
    )
    assert (
        collect_rows(decode(log_df, CUSTOMERS).select(CUSTOMERS.columns)) == customers
    )


def test_encoding_is_compact_and_writes_nulls(spark):
    customers_df = create_df(
        spark, [("1", None), ("é", '"\n')], "customer_id string, customer_name string"
    )
    assert collect_rows(
        encode(customers_df, CUSTOMERS, "customer_id").select("record_key", "payload")
    ) == [
        ("1", '{"customerId":"1","customerName":null}'),
        ("é", r'{"customerId":"é","customerName":"\"\n"}'),
    ]


def test_invalid_utf8_payload_is_corrupt(spark):
    payload = F.lit(b'{"customerId":"c","customerName":"\xe9"}').cast("string")
    log_df = create_log_df(spark, CUSTOMERS, [(1, "c", None)]).withColumn(
        "payload", payload
    )
    assert collect_rows(
        get_rejected_records(decode(log_df, CUSTOMERS)).select("reason")
    ) == [("payload is not UTF-8",)]


def test_fail_policy_error_identifies_corrupt_record(spark):
    log_df = create_log_df(
        spark, ORDERS, [(40, None, None), (41, "o", "{}"), (42, "o", "{")]
    )
    assert decode(log_df.filter("seq < 42"), ORDERS, "fail").count() == 2
    with pytest.raises(PySparkException, match="order-events-v1 at shard 0, seq 42"):
        decode(log_df, ORDERS, "fail").count()


def test_unknown_policy_and_field_type_are_rejected(spark):
    with pytest.raises(ValueError, match="ignore"):
        decode(create_log_df(spark, ORDERS, []), ORDERS, "ignore")
    with pytest.raises(ValueError, match="price"):
        Field("price", "price", "double")
