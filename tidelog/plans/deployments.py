"""Run the streaming application on a data directory's stored logs until all input is consumed."""

import functools
from collections.abc import Mapping
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.config import AppConfig
from tidelog.functions import utc
from tidelog.operators.codec import OnMalformed, decode
from tidelog.operators.running import running_max, with_running_aggregates
from tidelog.operators.sharding import DEFAULT_SHARDS
from tidelog.plans.application import Application
from tidelog.plans.job_logs import JobLogs, get_quarantine_log
from tidelog.plans.logins.counts import publish_login_counts
from tidelog.plans.orders.display import (
    DISPLAY_COLUMNS,
    publish_display_orders,
    read_order_job_inputs,
)
from tidelog.plans.orders.streams import read_time_aligned_logs
from tidelog.scratch import (
    guard_work_dir,
    materialize,
    materialize_all,
    get_work_folder,
)
from tidelog.session import SideJobs
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.inputs import read_commits, read_log
from tidelog.sources.kafka import RecordingLog
from tidelog.sources.positions import get_job_positions, split_at_positions
from tidelog.streaming.replay import Replay
from tidelog.topics import (
    CUSTOMERS,
    DISPLAY_ORDERS,
    LOGIN_COUNTS,
    LOGIN_JOB,
    LOGINS,
    ORDER_JOB,
    ORDERS,
)

_OUTPUT_TOPICS = (DISPLAY_ORDERS, LOGIN_COUNTS)
_INPUT_LOGS = ("customer_log", "order_log", "login_log")


@guard_work_dir(*_INPUT_LOGS)
def start_all_jobs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Start the full application, replay the input logs through it, and return both outputs."""
    deployment = _LocalDeployment(get_work_folder(spark, work_dir))
    return deployment.replay(
        read_time_aligned_logs(spark, data_dir), read_log(spark, data_dir, LOGINS)
    )


@guard_work_dir(
    *_INPUT_LOGS, "customer_snapshot", "login_count_archive", "read_positions"
)
def take_over_deployment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Restore a stopped deployment's customers and counts, then process the remaining records.

    The topics contain their full history. The application skips orders and logins before the
    committed offsets, after adding those logins to its initial counts.
    """
    deployment = _LocalDeployment(get_work_folder(spark, work_dir))
    positions = get_job_positions(read_commits(spark, data_dir), LOGIN_JOB, LOGINS)
    consumed, pending = split_at_positions(read_log(spark, data_dir, LOGINS), positions)
    deployment.logins.inbox("logins").append(consumed, "consumed")
    return deployment.replay(
        read_time_aligned_logs(spark, data_dir),
        pending,
        customer_snapshot=f"{data_dir}/customer_snapshot.parquet",
        earlier_count_log=f"{data_dir}/login_count_archive.parquet",
        read_positions=f"{data_dir}/read_positions.parquet",
    )


@guard_work_dir("customer_log", "order_log")
def display_orders_live(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    load_span: timedelta = timedelta(days=14),
    customer_rate: int = 3,
    order_rate: int = 2,
    batch_bytes: int = AppConfig.batch_bytes,
) -> DataFrame:
    """Run the application's order job in processing order, with a rate limit per topic.

    The stored logs are replayed as folder-backed topics, with one load per `load_span` in which
    records arrived. A record's arrival time is the running maximum `ts` in its shard. Rates are in
    loads per step. The topics are not time-aligned, so each order joins against the customer state
    processed so far. `batch_bytes` splits a step's order loads across micro-batches and does not
    affect the result.
    """
    deployment = _LocalDeployment(get_work_folder(spark, work_dir))
    rates = {CUSTOMERS.name: customer_rate, ORDERS.name: order_rate}
    config = deployment.config(
        rates=rates, in_processing_order=True, batch_bytes=batch_bytes
    )
    logs_with_load = (
        _with_load(log, load_span) for log in read_order_job_inputs(spark, data_dir)
    )
    customers, orders = _with_batch(*materialize_all(*logs_with_load), config)
    deployment.orders.queue_numbered(F.col("batch"), customers=customers, orders=orders)

    pacing = {ORDER_JOB: deployment.orders.deliver_after}
    with Application(spark, config, pacing, [ORDER_JOB]) as application:
        application.process_all_available()
    published = decode(deployment.outputs[DISPLAY_ORDERS.name].read(), DISPLAY_ORDERS)
    return published.select(*DISPLAY_COLUMNS, "payload")


@guard_work_dir(*_INPUT_LOGS)
def broker_publish(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Publish both jobs' results through the broker sink and return what a broker would receive.

    `out_shard` is a record's target shard, and `out_seq` is its position in send order.
    """
    work_folder = get_work_folder(spark, work_dir)
    order_job_logs, login_job_logs = (
        JobLogs(
            RecordingLog(work_folder / topic.name, shards),
            get_quarantine_log(work_folder / job),
        )
        for topic, job in zip(_OUTPUT_TOPICS, (ORDER_JOB, LOGIN_JOB), strict=True)
    )
    with SideJobs(spark) as jobs:
        jobs.start(
            publish_login_counts, read_log(spark, data_dir, LOGINS), login_job_logs
        )
        publish_display_orders(*read_order_job_inputs(spark, data_dir), order_job_logs)
    return order_job_logs.output.read().unionByName(login_job_logs.output.read())


def _with_load(log: DataFrame, load_span: timedelta) -> DataFrame:
    with_arrival_time = with_running_aggregates(
        log, ["shard"], ["seq"], arrived_at=running_max("ts")
    )
    return with_arrival_time.withColumn(
        "load", utc.interval_index("arrived_at", load_span)
    )


def _with_batch(
    customers: DataFrame, orders: DataFrame, config: AppConfig
) -> list[DataFrame]:
    """Add a `batch` column to both logs that assigns each record's `load` to a micro-batch.

    All customer loads in a step go into its first batch. The windows run over one row per load.
    """
    logs = {CUSTOMERS.name: customers, ORDERS.name: orders}
    record_bytes = F.zeroifnull(F.octet_length("record_key")) + F.zeroifnull(
        F.octet_length("payload")
    )
    load_sizes = (
        log.groupBy(F.col("load").alias("_load"))
        .agg(F.sum(record_bytes).alias("bytes"))
        .withColumns({"input": F.lit(name), "rate": F.lit(config.rates[name])})
        for name, log in logs.items()
    )
    load_rank = F.row_number().over(
        Window.partitionBy("input").orderBy(F.asc_nulls_last("_load"))
    )
    step_window = Window.partitionBy("input", "step").orderBy(F.asc_nulls_last("_load"))
    end_byte = F.sum("bytes").over(step_window)
    max_bytes = config.batch_bytes
    # Loads share a part only if they all start and end between the same two multiples of max_bytes.
    part_index = F.floor((end_byte - F.col("bytes")) / max_bytes) + F.floor(
        end_byte / max_bytes
    )
    schedule = materialize(
        functools.reduce(DataFrame.unionByName, load_sizes)
        .withColumn("step", F.floor((load_rank - 1) / F.col("rate")))
        .withColumn(
            "part", F.when(F.col("input") == ORDERS.name, part_index).otherwise(0)
        )
        .withColumn("batch", F.dense_rank().over(Window.orderBy("step", "part")) - 1)
    )

    def join_schedule(name: str) -> DataFrame:
        batches = schedule.filter(F.col("input") == name).select("_load", "batch")
        return logs[name].join(
            F.broadcast(batches), F.col("load").eqNullSafe(F.col("_load"))
        )

    return [join_schedule(name) for name in logs]


class _LocalDeployment:
    """Folder-backed topics and a state folder for one application, under a single work folder."""

    def __init__(self, work_folder: Folder) -> None:
        self.work = work_folder
        self.orders = Replay(work_folder / "order-input")
        self.logins = Replay(work_folder / "login-input")
        self.outputs = {
            topic.name: FolderLog(work_folder / topic.name) for topic in _OUTPUT_TOPICS
        }

    def config(self, **settings: Any) -> AppConfig:
        return AppConfig(
            application_id="tidelog-replay",
            inputs={
                CUSTOMERS.name: self.orders.inbox("customers").folder.path,
                ORDERS.name: self.orders.inbox("orders").folder.path,
                LOGINS.name: self.logins.inbox("logins").folder.path,
            },
            outputs={name: log.folder.path for name, log in self.outputs.items()},
            state_dir=(self.work / "state").path,
            commit_interval_ms=0,
            on_malformed=OnMalformed.SKIP,
            **settings,
        )

    def replay(
        self,
        order_inputs: Mapping[str, DataFrame],
        login_log: DataFrame,
        **settings: Any,
    ) -> DataFrame:
        """Replay the inputs through both jobs in slices, then return the union of their outputs."""
        with SideJobs(self.work.spark) as jobs:
            jobs.start(lambda: self.logins.queue(logins=login_log))
            self.orders.queue(by=F.unix_micros("due"), **order_inputs)
        pacing = {
            ORDER_JOB: self.orders.deliver_after,
            LOGIN_JOB: self.logins.deliver_after,
        }
        with Application(
            self.work.spark, self.config(**settings), pacing
        ) as application:
            application.process_all_available()
        published = (log.read() for log in self.outputs.values())
        return functools.reduce(DataFrame.unionByName, published)
