"""Helpers for running Python code in Spark tasks with bounded memory."""

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tidelog.llm.columns import named

Built = TypeVar("Built")

# Process Arrow batches in slices, since rows use far more memory as Python objects.
SLICE_ROWS = 256

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def use_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each batch is copied several times, in the Python worker and in JVM off-heap memory. At Spark's
    default size that costs hundreds of megabytes per task. The setting is not restored, because
    Spark reads it at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def flat_map_rows(
    df: DataFrame,
    inputs: Sequence[Column],
    map_fn: Callable[..., Iterable[tuple]],
    output_ddl: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Emit one row per tuple from `map_fn(*inputs)`, with the columns declared in `output_ddl`.

    Columns of `df` are passed through unless listed in `drop` or replaced by an output column.
    """
    use_small_batches(df.sparkSession)
    output_schema = StructType.fromDDL(output_ddl)
    passthrough_schema = df.drop(*drop, *output_schema.names).schema
    names = passthrough_schema.names + output_schema.names
    n_passthrough = len(passthrough_schema)
    types = [to_arrow_type(field.dataType) for field in output_schema]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SLICE_ROWS):
                columns = batch.slice(start, SLICE_ROWS).columns
                input_rows = zip(
                    *(column.to_pylist() for column in columns[n_passthrough:])
                )
                output_rows = [
                    (i, *row)
                    for i, args in enumerate(input_rows)
                    for row in map_fn(*args)
                ]
                if output_rows:
                    row_indices, *values = zip(*output_rows)
                    passthrough = [
                        column.take(pa.array(row_indices))
                        for column in columns[:n_passthrough]
                    ]
                    yield pa.record_batch(
                        [*passthrough, *map(pa.array, values, types)], names
                    )

    input_df = df.select(*map(named, passthrough_schema.names), *inputs)
    positional_df = input_df.toDF(
        *(f"c{i}" for i in range(n_passthrough + len(inputs)))
    )
    return positional_df.mapInArrow(
        map_batches, StructType(passthrough_schema.fields + output_schema.fields)
    )


def cache_per_worker(
    spark: SparkSession, build: Callable[[bytes], Built], data: bytes
) -> Callable[[], Built]:
    """Return a getter for use in tasks that evaluates `build(data)` once per Python worker.

    `data` is broadcast, so it must have a fixed size, like a vocabulary file.
    """
    broadcast_var = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = broadcast_var.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
            pa.system_memory_pool().release_unused()
        return cache["built"]

    return get_or_build


class BoundedCache(dict):
    """Memoization cache for short string keys that evicts the newer half of its entries when full.

    Frequent words tend to appear early, so the older entries are the most useful.
    """

    def __init__(
        self,
        compute: Callable[[Any], Any],
        entries: int = 340_000,
        longest_key: int = 64,
    ) -> None:
        super().__init__()
        self._compute = compute
        self._entries = entries
        self._longest_key = longest_key

    def __missing__(self, key: Hashable) -> Any:
        value = self._compute(key)
        if len(key) <= self._longest_key:
            if len(self) >= self._entries:
                while len(self) > self._entries // 2:
                    self.popitem()
            self[key] = value
        return value
