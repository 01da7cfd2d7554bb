"""Tests that compare ordered per-key operators with plain Python reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, collect_rows
from tests.records import at, create_df
from tidelog.operators import segments
from tidelog.operators.components import connected_components
from tidelog.operators.lookup import as_of_join, build_version_table
from tidelog.operators.running import (
    running_max,
    running_last,
    running_min,
    with_running_aggregates,
    total,
)
from tidelog.operators.segments import SEGMENT, split_hot_keys, with_slices
from tidelog.operators.tables import coalesced_counts, latest_by_key

SCHEMA = "key string, seq bigint, shard int, value bigint"


def skewed_rows(seed: int, num_rows: int = 240) -> list[tuple]:
    """Return shuffled `SCHEMA` rows, about half on one hot key, with long runs of null values."""
    rng = random.Random(seed)
    rows = [
        (
            rng.choice(["hot", rng.choice(["", "a", "A", "b", "c", "d"])]),
            i // 3 - 20,
            i % 3,
            rng.randint(-9, 9) if i // 50 % 2 and rng.random() < 0.7 else None,
        )
        for i in range(num_rows)
    ]
    return rng.sample(rows, num_rows)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates(spark, backwards):
    rows = skewed_rows(1)
    values_by_key = {}
    expected = []
    for row in sorted(rows, key=lambda row: row[1:3], reverse=backwards):
        preceding_values = values_by_key.get(row[0], [])
        values = values_by_key[row[0]] = preceding_values + [row[3]] * (
            row[3] is not None
        )
        aggregates = (sum(values), min(values), values[-1]) if values else (None,) * 3
        preceding_aggregates = (
            (max(preceding_values), preceding_values[-1])
            if preceding_values
            else (None,) * 2
        )
        expected.append((*row, *aggregates, *preceding_aggregates))

    result_df = with_running_aggregates(
        create_df(spark, rows, SCHEMA),
        ["key"],
        ["seq", "shard"],
        backwards=backwards,
        sum=total("value"),
        low=running_min("value"),
        last=running_last("value"),
        high_before=running_max("value").before_this_row(),
        previous=running_last("value").before_this_row(),
    )
    assert_same_rows(result_df, expected)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("upcoming", [False, True])
def test_as_of_join_matches_current_or_next_version(spark, upcoming):
    rng = random.Random(2)
    schema = f"{SCHEMA}, time int"
    versions = [(*row, rng.randint(2, 9)) for row in skewed_rows(3, 120)] + [
        (None, 500, 0, 1, 5)
    ]
    events = [(*row, rng.randint(0, 11)) for row in skewed_rows(4)]
    events += [(None, 500, 0, 1, 5), ("unknown", 501, 0, 1, 5)]

    def find_expected_version(key: str | None, time: int) -> dict | None:
        key_versions = sorted(
            (v[4], v[1], v[2], v[3])
            for v in versions
            if key is not None and v[0] == key
        )
        next_index = sum(valid_from <= time for valid_from, *_ in key_versions)
        candidates = (
            key_versions[next_index : next_index + 1]
            if upcoming
            else key_versions[:next_index]
        )
        return {"value": candidates[-1][3]} if candidates else None

    prices = build_version_table(
        create_df(spark, versions, schema), "key", ["value"], since=F.col("time")
    )
    result_df = as_of_join(
        create_df(spark, events, schema),
        "key",
        F.col("time"),
        upcoming=upcoming,
        price=prices,
    )
    rows_by_position = {row[1:3]: row for row in collect_rows(result_df)}
    assert rows_by_position == {
        event[1:3]: (*event, find_expected_version(event[0], event[4]))
        for event in events
    }


def test_hot_key_with_tied_timestamps_is_split_into_balanced_segments(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(1_500_000).select(key.alias("key"), F.lit(0).alias("time"), "id")
    split = split_hot_keys(df, ["key"], ["time", "id"])

    segment_stats = split.hot_rows.groupBy("key", SEGMENT).agg(
        F.min("id"), F.max("id"), F.count("*")
    )
    segment_stats = sorted(collect_rows(segment_stats))
    assert {key for key, *_ in segment_stats} == {-1}
    assert sum(size for *_, size in segment_stats) == 500_000
    assert max(size for *_, size in segment_stats) < 2 * segments.DEFAULT_SEGMENT_ROWS
    assert all(earlier[3] < later[2] for earlier, later in pairwise(segment_stats))


@pytest.mark.usefixtures("tiny_segments")
def test_segment_size_grows_to_limit_split_points(spark, monkeypatch):
    monkeypatch.setattr(segments, "MAX_CUTS", 20)
    df = spark.range(100_000).withColumn("key", F.lit("hot"))
    assert (
        split_hot_keys(df, ["key"], ["id"]).rows.select(SEGMENT).distinct().count() < 30
    )


@pytest.mark.usefixtures("tiny_segments")
def test_running_aggregates_handle_key_with_max_split_points(spark):
    df = spark.range(12 * segments.MAX_CUTS).withColumn("key", F.sign("id"))
    running_sum_df = with_running_aggregates(df, ["key"], ["id"], sum=total("id"))
    assert running_sum_df.filter("sum * 2 = id * (id + 1)").count() == df.count()


def test_slices_are_balanced_and_keep_ties_together(spark):
    df = spark.range(3000).select((F.col("id") / 3).cast("bigint").alias("seq"))
    sliced_rows = sorted(collect_rows(with_slices(df, F.col("seq"), 5)))
    assert [slice_id for _, slice_id in sliced_rows] == sorted(
        slice_id for _, slice_id in sliced_rows
    )
    assert len(set(sliced_rows)) == 1000
    assert all(
        500 < size < 700
        for size in Counter(slice_id for _, slice_id in sliced_rows).values()
    )


def test_latest_by_key_keeps_latest_row_with_null_values(spark):
    rows = [("a", 1, 5, 7), ("a", 2, 0, 8), ("a", 2, 1, None), ("b", 0, 0, 9)]
    assert_same_rows(latest_by_key(create_df(spark, rows, SCHEMA), ["key"]), rows[2:])


def test_late_row_is_assigned_to_current_flush_interval(spark):
    rows = [("u", seq, 0, at(time)) for seq, time in enumerate([0, 59, 60, 3, 200])]
    events_df = create_df(
        spark, rows, "key string, seq bigint, shard int, ts timestamp"
    )
    flushed_df = coalesced_counts(events_df, ["key"], "count", timedelta(minutes=1))
    expected = [(at(0), 1, 2, 2), (at(60), 3, 4, 2), (at(180), 4, 5, 1)]
    assert_same_rows(
        flushed_df.select("flush_start", "seq", "count", "merged"), expected
    )


@pytest.mark.usefixtures("either_plan")
def test_connected_components_of_path_cycle_and_star_graphs(spark):
    nodes = random.Random(5).sample(range(1000), 140)
    path = nodes[:70]
    cycle = nodes[70:80]
    star = nodes[80:]
    edges = [
        *pairwise(path),
        *pairwise([*cycle, cycle[0]]),
        *((n, star[0]) for n in star[1:]),
    ]
    edges += [(path[1], path[0]), (2000, 2000), (2001, None)]

    components_df = connected_components(
        create_df(spark, edges, "a int, b int"), "a", "b"
    )
    expected = [
        (node, min(component), len(component))
        for component in (path, cycle, star)
        for node in component
    ]
    assert_same_rows(components_df, expected)
