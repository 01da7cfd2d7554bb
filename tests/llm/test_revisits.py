"""Test WARC revisit resolution on synthetic data, using explicit cases and a brute-force search."""

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import get_executed_plan
from tests.records import at, create_df
from tidelog.llm.revisits import RECORD_SCHEMA, canonical_url, resolve_revisits
from tidelog.session import session_settings

PROFILE_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
URL = "http://a.example/"


def make_warc_record(
    record_id, record_type, seconds, headers=(), *, url=URL, **overrides
) -> tuple:
    is_response = record_type == "response"
    defaults = {
        "profile": None if is_response else f"{PROFILE_PREFIX}server-not-modified",
        "truncated": None,
        "http_status": 200 if is_response else 304,
        "headers": headers
        and [{"name": name, "value": value} for name, value in headers],
        "payload_digest": None,
        "payload": f"body of {record_id}".encode() if is_response else None,
    }
    return (
        record_id,
        record_type,
        url,
        None if seconds is None else at(seconds),
        *(defaults | overrides).values(),
    )


def test_canonical_urls(spark):
    cases = [
        ("<HTTP://user:pw@A.Example.:80>", "http://a.example/"),
        (" https://a.example:443/Path%2f%zz#top\n", "https://a.example/Path%2F%zz"),
        ("http://a.example?b=%aa&&a=1", "http://a.example/?a=1&b=%AA"),
        ("https://a.example:80/?", "https://a.example:80/"),
        ("http://[::1]:/@x", "http://[::1]/@x"),
        ("a.example/path", None),
        ("", None),
        (None, None),
    ]
    urls_df = create_df(spark, cases, "uri string, expected string")
    assert collect_rows(urls_df.select("uri", canonical_url(F.col("uri")))) == cases


def test_cache_validators_determine_outcome(spark):
    strong_etag = ("ETag", '"1"')
    weak_etag = ("etag", ' W/"1"')
    other_etag = ("ETag", '"2"')
    modified_mon = ("Last-Modified", "Mon")
    modified_tue = ("last-modified", "Tue")
    cases = [
        ([strong_etag], [strong_etag], "x", "x", "resolved"),
        ([strong_etag, modified_mon], [weak_etag, modified_tue], None, "x", "resolved"),
        ([weak_etag], [weak_etag], None, None, "resolved"),
        ([strong_etag, modified_mon], [modified_mon], None, None, "resolved"),
        ([strong_etag], None, "x", "x", "resolved"),
        (None, None, None, None, "resolved"),
        ([weak_etag], [strong_etag], None, None, "mismatch"),
        (
            [strong_etag, modified_mon],
            [other_etag, modified_mon],
            None,
            None,
            "mismatch",
        ),
        ([modified_mon], [modified_tue], None, None, "mismatch"),
        ([strong_etag], [strong_etag], "x", "y", "mismatch"),
        ([strong_etag], [modified_mon], None, None, "unverified"),
        ([strong_etag], [], None, None, "unverified"),
    ]
    records = []
    for i, (
        original_headers,
        revisit_headers,
        original_digest,
        revisit_digest,
        _,
    ) in enumerate(cases):
        records += [
            make_warc_record(
                "r",
                "response",
                1,
                original_headers,
                url=f"{URL}{i}",
                payload_digest=original_digest,
            ),
            make_warc_record(
                str(i),
                "revisit",
                2,
                revisit_headers,
                url=f"{URL}{i}",
                payload_digest=revisit_digest,
            ),
        ]
    resolved_df = resolve_revisits(create_df(spark, records, RECORD_SCHEMA))
    assert_same_rows(
        resolved_df.select("record_id", "outcome", F.isnotnull("payload")),
        [(str(i), case[-1], case[-1] == "resolved") for i, case in enumerate(cases)],
    )


def test_only_permitted_headers_are_merged(spark):
    original_headers = [
        ("Content-Length", "9"),
        ("Set-Cookie", "a"),
        ("Set-Cookie", "b"),
        ("X-Hop", "old"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("set-cookie", "c"),
        ("Connection", "close, X-Hop"),
    ]
    revisit_headers += [("X-Hop", "new"), (None, "nameless"), ("Age", None)]
    records = [
        make_warc_record("r", "response", 1, original_headers),
        make_warc_record("v", "revisit", 2, revisit_headers),
    ]
    (row,) = resolve_revisits(create_df(spark, records, RECORD_SCHEMA)).collect()
    assert list(map(tuple, row.headers)) == [
        original_headers[0],
        original_headers[3],
        revisit_headers[1],
        revisit_headers[5],
    ]
    assert (row.http_status, row.original_id, row.payload) == (200, "r", b"body of r")


def test_payloads_are_shuffled_once(spark):
    records_df = create_df(
        spark,
        [make_warc_record("r", "response", 1), make_warc_record("v", "revisit", 2)],
        RECORD_SCHEMA,
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(resolve_revisits(records_df))
    # Expect one shuffle for the payloads and one to co-partition the revisits with them.
    assert plan.count("Exchange hashpartitioning") == 2


def test_handles_edge_case_and_duplicate_rows(spark):
    records = [
        make_warc_record("tied, lesser", "response", 1),
        *[make_warc_record("tied, taken", "response", 1, payload=b"")] * 2,
        make_warc_record("partial", "response", 2, http_status=206),
        make_warc_record("cut off", "response", 2, truncated="length"),
        make_warc_record("no payload", "response", 2, payload=None),
        make_warc_record("no date", "response", None),
        make_warc_record(None, "response", 5, payload=b"x" * 1_000_000),
        make_warc_record("no url", "response", 1, url=None),
        make_warc_record("same instant", "revisit", 1),
        *[make_warc_record("repeated", "revisit", 5, url="HTTP://A.example#x")] * 2,
        make_warc_record(None, "revisit", 6, profile=None),
        make_warc_record("undated", "revisit", None),
        make_warc_record("lost", "revisit", 9, url=None),
        make_warc_record(
            "other profile",
            "revisit",
            9,
            profile=f"{PROFILE_PREFIX}identical-payload-digest",
        ),
        make_warc_record("untyped", None, 9),
    ]
    records_df = create_df(spark, records, RECORD_SCHEMA).selectExpr(
        "*", "1 AS original", "2 AS version"
    )
    assert_same_rows(
        resolve_revisits(records_df).select(
            "record_id", "outcome", "original_id", F.length("payload")
        ),
        [
            (record_id, "no_original", None, None)
            for record_id in ("same instant", "undated", "lost")
        ]
        + [("repeated", "resolved", "tied, taken", 0)] * 2
        + [(None, "resolved", None, 1_000_000)],
    )
    assert resolve_revisits(records_df.limit(0)).collect() == []


@pytest.mark.usefixtures("either_plan")
def test_resolution_with_skewed_urls_matches_brute_force(spark):
    rng = random.Random(0)
    records = [
        make_warc_record(
            f"{i:03}", record_type, rng.randrange(200), url=URL + rng.choice("aaaabcd")
        )
        for i, record_type in enumerate(
            rng.choices(["response", "revisit"], [1, 9], k=600)
        )
    ]
    expected = []
    for record_id, _, url, date, *_ in (row for row in records if row[1] == "revisit"):
        responses = (row for row in records if row[1:3] == ("response", url))
        earlier_responses = [
            (row[3], row[0], row[-1]) for row in responses if row[3] < date
        ]
        expected.append((record_id, *max(earlier_responses, default=[None] * 3)))
    resolved_df = resolve_revisits(
        create_df(spark, records, RECORD_SCHEMA), revisits_per_task=4
    )
    assert_same_rows(
        resolved_df["record_id", "original_date", "original_id", "payload"], expected
    )
