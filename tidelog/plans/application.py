"""The streaming application, which runs the order and login streams concurrently."""

import logging
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.config import AppConfig
from tidelog.operators.meter import BATCH_METRICS_SCHEMA
from tidelog.plans.job_logs import JobLogs, get_quarantine_log
from tidelog.plans.logins.streams import start_login_counts
from tidelog.plans.orders.streams import start_display_orders
from tidelog.plans.takeover import JobFolder
from tidelog.session import SideJobs, session_settings
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.sources.inputs import STORED_LOG_SCHEMA
from tidelog.sources.kafka import KafkaLog
from tidelog.streaming.backlog import RateLimitedInput, plan_backlog_batches
from tidelog.streaming.monitor import QueryStatusLogger
from tidelog.streaming.runner import StreamSettings, drain_and_stop
from tidelog.topics import (
    CUSTOMERS,
    DISPLAY_ORDERS,
    LOGIN_COUNTS,
    LOGIN_JOB,
    LOGINS,
    ORDER_JOB,
    ORDERS,
    Topic,
)

logger = logging.getLogger(__name__)

STOP_TIMEOUT_SECONDS = 60
_KAFKA_SCHEME = "kafka://"
_INPUTS = {ORDER_JOB: (CUSTOMERS, ORDERS), LOGIN_JOB: (LOGINS,)}

# The loads a job is currently allowed to read, by topic. Unlisted topics are read in full.
AllowedLoads = Mapping[str, Sequence[str]]


class Application:
    """Context manager that runs both streaming jobs, or only those listed in `jobs`.

    The jobs are independent. Each has its own folder under the state directory for its checkpoint,
    quarantine and `metrics`. Entering the context blocks until any backlog of folder loads is
    processed or `stop_requested` is set. `on_batch` optionally maps a job to a callback that
    receives the batch ID at the start of each micro-batch. The callback then controls the job's
    rate: the job is started once and reads whatever has been delivered to its folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: AppConfig,
        on_batch: Mapping[str, Callable[[int], None]] | None = None,
        jobs: Sequence[str] = (ORDER_JOB, LOGIN_JOB),
    ) -> None:
        self.spark = spark
        self.config = config
        self.on_batch = on_batch or {}
        self.jobs = jobs
        self.queries: dict[str, StreamingQuery] = {}
        self.stop_requested = threading.Event()
        self._running = ExitStack()

    def __enter__(self) -> Self:
        listener = QueryStatusLogger(set(map(self.job_name, self.jobs)))
        with ExitStack() as stack:
            self.spark.streams.addListener(listener)
            stack.callback(self.spark.streams.removeListener, listener)

            def launch_job(job: str) -> None:
                self.queries[job] = self._launch(job)
                stack.callback(self._stop, self.queries[job])

            with SideJobs(self.spark) as launcher:
                for job in self.jobs:
                    launcher.start(launch_job, job)
            self._running = stack.pop_all()
        return self

    def __exit__(self, *_: object) -> None:
        self._running.close()

    def job_name(self, job: str) -> str:
        return f"{self.config.application_id}_{job}"

    def is_running(self) -> bool:
        """Return whether any job is still running. A failed job does not stop the other."""
        return any(query.isActive for query in self.queries.values())

    def failures(self) -> dict[str, Exception]:
        """Return the exception of each failed job, keyed by query name."""
        errors = {query.name: query.exception() for query in self.queries.values()}
        return {name: error for name, error in errors.items() if error}

    def process_all_available(self) -> None:
        """Block until every job has processed all available input."""
        for query in self.queries.values():
            query.processAllAvailable()

    def metrics(self, job: str) -> FolderLog:
        """Return the log of a job's record counts per stage and batch."""
        return FolderLog(self._home(job).folder / "metrics", BATCH_METRICS_SCHEMA)

    def _launch(self, job: str) -> StreamingQuery:
        """Start a job and return its running query, or its last if catch-up failed or stopped."""
        logger.info("%s: starting", self.job_name(job))
        job_folder, config = self._home(job), self.config
        if not job_folder.has_run():
            self._inherit(job, job_folder)
        start_query = self._start_orders if job == ORDER_JOB else self._start_logins
        if job in self.on_batch:
            return start_query({})
        folder_inputs = {
            topic.name: RateLimitedInput(
                log, self._max_bytes(topic), config.rates.get(topic.name)
            )
            for topic in _INPUTS[job]
            if isinstance(
                log := self._open(config.inputs[topic.name], topic), FolderLog
            )
        }
        for allowed_loads in plan_backlog_batches(folder_inputs, job_folder.checkpoint):
            query = start_query(allowed_loads)
            try:
                drain_and_stop(query)
            except StreamingQueryException:
                return query
            if self.stop_requested.is_set():
                return query
        return start_query({})

    def _max_bytes(self, topic: Topic) -> int | None:
        """Return a topic's batch byte limit, or None if splitting would alter the customer join.

        Customer changes in a batch are ordered among themselves, and by time also against orders.
        """
        if topic == LOGINS or (topic == ORDERS and self.config.in_processing_order):
            return self.config.batch_bytes
        return None

    def _inherit(self, job: str, job_folder: JobFolder) -> None:
        config = self.config
        if config.read_positions:
            job_folder.inherit_positions(config.read_positions, job, _INPUTS[job][-1])
        if job == LOGIN_JOB:
            logins = self._open(config.inputs[LOGINS.name], LOGINS)
            job_folder.inherit_counts(
                (
                    self._read_counts(config.earlier_count_log)
                    if config.earlier_count_log
                    else None
                ),
                logins.read() if config.read_positions else None,
            )
        elif config.customer_snapshot:
            job_folder.inherit_customers(config.customer_snapshot)

    def _start_orders(self, allowed_loads: AllowedLoads) -> StreamingQuery:
        return start_display_orders(
            self._input(CUSTOMERS, allowed_loads),
            self._home(ORDER_JOB).pending(self._input(ORDERS, allowed_loads)),
            self._logs(ORDER_JOB, DISPLAY_ORDERS),
            self._settings(ORDER_JOB),
            self.config.on_malformed,
            in_processing_order=self.config.in_processing_order,
            metrics=self.metrics(ORDER_JOB),
        )

    def _start_logins(self, allowed_loads: AllowedLoads) -> StreamingQuery:
        job_folder = self._home(LOGIN_JOB)
        return start_login_counts(
            job_folder.pending(self._input(LOGINS, allowed_loads)),
            self._logs(LOGIN_JOB, LOGIN_COUNTS),
            self._settings(LOGIN_JOB),
            self.config.on_malformed,
            coalesce=self.config.coalesce_counts,
            opening=job_folder.opening_counts(),
            metrics=self.metrics(LOGIN_JOB),
        )

    def _stop(self, query: StreamingQuery) -> None:
        """Wait for the in-flight micro-batch and stop the query, within one overall timeout.

        An interrupted batch is reprocessed on the next start.
        """
        logger.info("%s: stopping", query.name)
        deadline = time.monotonic() + STOP_TIMEOUT_SECONDS
        last_batch_id = _get_last_batch_id(query)
        while (
            query.status["isDataAvailable"]
            and query.status["isTriggerActive"]
            and _get_last_batch_id(query) == last_batch_id
            and deadline - time.monotonic() > STOP_TIMEOUT_SECONDS / 2
        ):
            time.sleep(0.1)
        timeout_conf = {
            "spark.sql.streaming.stopTimeout": f"{deadline - time.monotonic():.0f}s"
        }
        with session_settings(self.spark, timeout_conf):
            query.stop()
        logger.info("%s: stopped", query.name)

    def _input(self, topic: Topic, allowed_loads: AllowedLoads) -> DataFrame:
        log = self._open(self.config.inputs[topic.name], topic)
        if isinstance(log, FolderLog):
            records = log.stream(allowed_loads.get(topic.name))
        elif rate := self.config.rates.get(topic.name):
            records = replace(
                log, options={**log.options, "maxOffsetsPerTrigger": rate}
            ).stream()
        else:
            records = log.stream()
        return records.withColumn("topic", F.lit(topic.name))

    def _read_counts(self, location: str) -> DataFrame:
        if location.startswith(_KAFKA_SCHEME):
            return self._open(location, LOGIN_COUNTS).read()
        return self.spark.read.schema(STORED_LOG_SCHEMA).parquet(location)

    def _logs(self, job: str, topic: Topic) -> JobLogs:
        output = self._open(self.config.outputs[topic.name], topic)
        return JobLogs(output, get_quarantine_log(self._home(job).folder))

    def _settings(self, job: str) -> StreamSettings:
        return StreamSettings(
            self._home(job).checkpoint,
            self.config.commit_interval_ms,
            self.job_name(job),
            self.on_batch.get(job),
        )

    def _home(self, job: str) -> JobFolder:
        return JobFolder(Folder(self.spark, self.config.state_dir) / self.job_name(job))

    def _open(self, location: str, topic: Topic) -> FolderLog | KafkaLog:
        if location.startswith(_KAFKA_SCHEME):
            servers = location.removeprefix(_KAFKA_SCHEME)
            options = self.config.kafka_options
            return KafkaLog(
                self.spark, servers, topic.name, options, self.config.output_shards
            )
        return FolderLog(Folder(self.spark, location))


def _get_last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress["batchId"] if progress else None
