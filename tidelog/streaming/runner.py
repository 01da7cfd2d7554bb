"""Utilities for starting and stopping `foreachBatch` streaming queries."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.meter import StageMetricsCollector, create_stage_counts_df
from tidelog.operators.segments import row_bound_hint
from tidelog.session import SideJobs, is_single_machine, session_settings
from tidelog.sources.folder import NO_DICTIONARY_ENCODING_OPTIONS, Folder

logger = logging.getLogger(__name__)

# A query captures the session configuration at startup, so queries must start one at a time.
_START_LOCK = threading.Lock()
_AQE_SETTING = "spark.sql.adaptive.enabled"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class Sink(Protocol):
    """An output destination that supports appending a DataFrame under a load name."""

    def append(
        self,
        df: DataFrame,
        load_name: str,
        on_written: Callable[[], None] | None = None,
    ) -> None: ...


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming query.

    A query restarted with the same `state` folder resumes from its checkpoint. With a commit
    interval of 0, each micro-batch starts as soon as the previous one completes. `on_batch` is
    called with the batch ID each time a micro-batch starts, after its input is determined.
    """

    state: Folder
    commit_interval_ms: int = 0
    name: str | None = None
    on_batch: Callable[[int], None] | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch and its cached `records`.

    `load` is a load name that is stable across retries and unique across batches and streams, so
    writes that use it are idempotent. `counts` holds the number of records that matched each
    stage's condition.
    """

    number: int
    load: str
    records: DataFrame
    counts: Mapping[str, int]
    _scope: ExitStack
    _writes: SideJobs
    _scratch: Folder

    def cache(self, df: DataFrame) -> DataFrame:
        """Persist `df` until the batch completes. Lost blocks are recomputed."""
        self._scope.callback(df.unpersist)
        return df.persist()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to temporary Parquet files that are deleted when the batch completes.

        A cached DataFrame carries its full plan into every job and task that reads it. An operator
        that splits hot keys references its input twice, so the plan grows exponentially when such
        operators are chained. Materializing truncates the lineage to a single file scan.
        """
        temp_dir = self._scratch / uuid.uuid4().hex
        self._scope.callback(temp_dir.remove)
        df.write.options(**NO_DICTIONARY_ENCODING_OPTIONS).parquet(temp_dir.path)
        return df.sparkSession.read.schema(df.schema).parquet(temp_dir.path)

    def start(self, write_fn: Callable[..., None], *args: Any) -> None:
        """Start a concurrent write. The batch commits once all writes have succeeded."""
        self._writes.start(write_fn, *args)

    def append(self, sink: Sink, df: DataFrame) -> None:
        """Asynchronously append `df` to `sink` under this batch's load name."""
        self.start(sink.append, df, self.load)

    def publish(
        self, sink: Sink, df: DataFrame, stage: str, metrics_sink: Sink | None
    ) -> None:
        """Like `append`, but also write stage counts to `metrics_sink`, if provided.

        The metrics are the batch's `counts` plus the output row count, recorded under `stage`.
        Rows are counted during the write and become visible only after the metrics are stored.
        """
        if metrics_sink is None:
            return self.append(sink, df)
        collector = StageMetricsCollector()

        def write_metrics() -> None:
            counts = {**self.counts, **collector.counts()}
            logger.info("batch %s: %s", self.load, counts)
            counts_df = create_stage_counts_df(df.sparkSession, counts)
            metrics_sink.append(
                counts_df.withColumn("batch", F.lit(self.number)), self.load
            )

        self.start(
            sink.append,
            collector.tap(df, **{stage: F.lit(True)}),
            self.load,
            write_metrics,
        )


def start_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    settings: StreamSettings,
    stage_conditions: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `batch_handler` for each micro-batch.

    The query runs in update mode, so a streaming aggregation emits only changed rows. Records
    matching each condition in `stage_conditions` are counted as the batch is read.
    """
    stage_conditions = stage_conditions or {}
    query_id: Future[str] = Future()
    # Spark disables adaptive query execution (AQE) for stateful streams. The jobs in
    # `batch_handler` are stateless and need AQE to size their tasks and output files to the batch.
    aqe_conf = {_AQE_SETTING: stream_df.sparkSession.conf.get(_AQE_SETTING)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if settings.on_batch:
            settings.on_batch(batch_id)
        spark = batch_df.sparkSession
        with ExitStack() as stack, SideJobs(spark) as write_jobs:
            stack.callback(batch_df.unpersist)
            # Evaluating the batch updates the streaming state. This must happen exactly once,
            # whether `batch_handler` reads the batch repeatedly or skips it as already written.
            count_exprs = map(F.count_if, stage_conditions.values())
            ((row_count, *counts),) = (
                batch_df.persist().select(F.count("*"), *count_exprs).collect()
            )
            stack.enter_context(row_bound_hint(spark, row_count))
            stack.enter_context(session_settings(spark, aqe_conf))
            load_name = f"{query_id.result()}-{batch_id:012d}"
            stage_counts = dict(zip(stage_conditions, counts, strict=True))
            batch_handler(
                MicroBatch(
                    batch_id,
                    load_name,
                    batch_df,
                    stage_counts,
                    stack,
                    write_jobs,
                    settings.state / "scratch",
                )
            )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", settings.state.path)
        .trigger(processingTime=f"{settings.commit_interval_ms} milliseconds")
    )
    with _START_LOCK, session_settings(
        stream_df.sparkSession, _get_stream_defaults(stream_df.sparkSession)
    ):
        query = writer.start(queryName=settings.name)
    query_id.set_result(query.id)
    return query


@contextmanager
def finishing(query: StreamingQuery) -> Iterator[None]:
    """Process all available input if the `with` block succeeds, and always stop `query`."""
    try:
        yield
        query.processAllAvailable()
    finally:
        query.stop()


def drain_and_stop(query: StreamingQuery) -> None:
    """Process all available input, then stop `query`."""
    with finishing(query):
        pass


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming settings that are not already set on the session."""
    defaults = {
        # State has no TTL, so use RocksDB to keep it on disk.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Cached batches are too short-lived to benefit from compression.
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
    }
    if is_single_machine(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
