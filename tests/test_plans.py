"""Tests for the physical plan properties that determine job cost at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tidelog.operators.broadcast import broadcast_if_small
from tidelog.operators.stepping import apply_step_by_key
from tidelog.operators.tables import running_count
from tidelog.plans.catalog import JOBS
from tidelog.plans.logins.counts import USER_KEY, read_logins
from tidelog.plans.logins.stateful import COUNT_STEP
from tidelog.plans.orders.display import (
    match_customers,
    read_lookup_inputs,
    read_raised_orders,
)
from tidelog.scratch import materialize
from tidelog.session import session_settings
from tidelog.sources.keyed_table import KeyedTable


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan.

    Auto-broadcast is disabled to mimic large inputs, and AQE so that codegen stages are marked.
    """

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with session_settings(spark, settings):
        yield explain


def test_filters_on_decoded_columns_do_not_reparse_json(spark, sample_dir, plan_of):
    plan = plan_of(read_raised_orders(spark, sample_dir).where("seq > 5"))
    assert plan.count("from_json(") == 2
    assert "GreaterThan(seq,5)" in plan
    assert (
        "ReadSchema: struct<payload:string,shard:int,seq:bigint,ts:timestamp>" in plan
    )


def test_login_totals_partially_aggregate_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(JOBS["login_totals"](spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_count")
    assert "ReadSchema: struct<record_key:string,payload:string>" in plan


def test_customer_lookup_uses_one_shuffle_and_no_join(spark, sample_dir, plan_of):
    plan = plan_of(match_customers(*read_lookup_inputs(spark, sample_dir)))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@pytest.mark.usefixtures("tiny_segments")
def test_hot_keys_are_shuffled_once_by_segment(spark, awkward_dir, plan_of):
    plan = plan_of(
        running_count(materialize(read_logins(spark, awkward_dir)), USER_KEY, "count")
    )
    rows_branch = "\n".join(
        line for line in plan.splitlines() if re.match(r" *:[- ]", line)
    )

    assert re.findall(r"Exchange hashpartitioning\((\w+)#\d+, (\w+)", rows_branch) == [
        ("user_id", "_segment")
    ]
    cut_nodes = [
        line
        for line in rows_branch.splitlines()
        if "Project" in line and "_cuts" in line
    ]
    assert cut_nodes
    assert all("*(" in line for line in cut_nodes)


@pytest.mark.usefixtures("tiny_segments")
def test_count_step_is_shuffled_by_key_and_segment(spark, awkward_dir, plan_of):
    result = apply_step_by_key(
        materialize(read_logins(spark, awkward_dir)), USER_KEY, COUNT_STEP
    )
    input_exchange = (
        plan_of(result.emitted).partition("MapInArrow")[2].partition("Exchange ")[2]
    )
    assert re.match(r"hashpartitioning\(user_id#\d+, _segment", input_exchange)


def test_lifecycle_fold_uses_one_shuffle(spark, sample_dir, plan_of):
    assert (
        plan_of(JOBS["order_lifecycle_fold"](spark, sample_dir)).count("Exchange") == 1
    )


@pytest.mark.parametrize("wanted", [3, 300])
def test_table_lookup_filters_keys_before_shuffle(spark, folder, plan_of, wanted):
    table = KeyedTable(folder, "id bigint, n bigint", ["id"])
    for n in range(2):
        table.upsert(spark.range(1000).withColumn("n", F.lit(n)), f"load-{n}")
    matched_df = table.read(spark.range(wanted))

    before_shuffle = plan_of(matched_df).partition("Exchange hashpartitioning")[2]
    assert "BroadcastHashJoin" in before_shuffle
    assert ("In(id" in before_shuffle) == (wanted == 3)
    assert sorted(matched_df.collect()) == [(key, 1) for key in range(wanted)]


def test_committed_positions_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["log_scan_from_positions"](spark, sample_dir))
    assert "Exchange" not in plan
    assert len(re.findall(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(seq", plan)) == 3


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10_000, "BroadcastHashJoin"), (10, "SortMerge")]
)
def test_broadcast_depends_on_measured_size(spark, plan_of, max_bytes, join):
    lookup_df = spark.range(100).withColumn("name", F.lit("x"))
    assert join in plan_of(
        spark.range(1000).join(broadcast_if_small(lookup_df, max_bytes), "id")
    )


@pytest.mark.usefixtures("tiny_segments")
@pytest.mark.parametrize(
    "job",
    [
        "current_orders",
        "customer_change_feed",
        "login_anomalies",
        "login_counts_coalesced",
        "login_sessions",
        "order_lifecycle_fold",
        "race_prone_orders",
        "shard_profile",
        "stale_display_orders",
    ],
)
def test_job_stays_distributed_and_in_the_jvm(spark, awkward_dir, plan_of, job):
    plan = plan_of(JOBS[job](spark, awkward_dir))
    assert not re.search(
        "SinglePartition|NestedLoop|Cartesian|Python|InPandas|InArrow", plan
    )
