"""Split hot keys into segments of consecutive rows that can be processed in parallel.

Order-dependent operations cannot use random salting, but a key's rows can be range-partitioned by
their sort order: each task handles one segment, and a small second step propagates the results of
earlier segments to later ones. Sampling is only used to choose split points. No rows are dropped,
and results never depend on the split points chosen.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.session import session_settings

SEGMENT = "_segment"

# A hot key is split into segments of about this many rows.
SEGMENT_ROWS_SETTING = "spark.tidelog.segmentRows"
DEFAULT_SEGMENT_ROWS = 65_536

# Segment size increases once the segment count would exceed this limit. This bounds the sorted
# sample, the broadcast split points and the cost of combining segments, regardless of input size.
MAX_CUTS = 65_536
_SAMPLES_PER_SEGMENT = 16

_ROW_BOUND_SETTING = "spark.tidelog.rowBound"


@dataclass(frozen=True)
class Segments:
    """Rows with a `SEGMENT` column that is non-decreasing in each key's sort order.

    The segment is 0 for unsplit keys and starts at 1 for split keys. `hot_rows` holds the rows of
    the split keys, or None if no key was split.
    """

    rows: DataFrame
    hot_rows: DataFrame | None


def is_split() -> Column:
    """Check whether a row of `Segments` belongs to a key that was split."""
    return F.col(SEGMENT) > 0


def split_hot_keys(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> Segments:
    """Assign a segment number to each row. `order` must uniquely identify rows within a key.

    This samples `rows` eagerly, so materialize it first if it is expensive to compute.
    """
    split_points = _sample_split_points(rows, key, order)
    if split_points is None:
        return Segments(rows.withColumn(SEGMENT, F.lit(0)), None)

    max_split_points = pc.max(pc.list_value_length(split_points["_cuts"])).as_py()
    split_points_df = F.broadcast(rows.sparkSession.createDataFrame(split_points))

    def assign_segments(join_type: str) -> DataFrame:
        joined_df = rows.join(
            split_points_df, F.xxhash64(*key) == F.col("_key_hash"), join_type
        )
        positioned_df = joined_df.withColumn("_position", F.struct(*order)).drop(
            "_key_hash"
        )
        return _assign_range_buckets(
            positioned_df, max_split_points, SEGMENT, F.isnotnull("_cuts").cast("int")
        )

    return Segments(assign_segments("left"), assign_segments("inner"))


def row_bound_hint(spark: SparkSession, rows: int) -> AbstractContextManager[None]:
    """Hint that inputs in this context have at most `rows` rows. A small bound skips sampling."""
    return session_settings(spark, {_ROW_BOUND_SETTING: str(rows)})


def get_row_bound(spark: SparkSession) -> float:
    """Return the bound set by the enclosing `row_bound_hint`, or infinity if there is none."""
    return float(spark.conf.get(_ROW_BOUND_SETTING, "inf"))


def with_slices(rows: DataFrame, by: Column, num_slices: int) -> DataFrame:
    """Add `slice`, the approximate quantile bucket (0 to `num_slices` - 1) of the integer `by`."""
    split_points = None
    if num_slices > 1:
        probabilities = F.lit(np.arange(1, num_slices) / num_slices)
        split_points = rows.select(
            F.percentile_approx(by, probabilities, 20 * num_slices)
        ).first()[0]
    bounds = np.array(split_points or [], dtype=np.int64)
    positioned_df = rows.withColumns({"_position": by, "_cuts": F.lit(bounds)})
    return _assign_range_buckets(positioned_df, len(bounds), "slice", F.lit(0))


def _assign_range_buckets(
    rows: DataFrame, max_split_points: int, name: str, first: Column
) -> DataFrame:
    """Replace `_position` and the sorted array `_cuts` with the bucket column `name`.

    The bucket is `first` plus the number of split points at or before `_position`.

    The binary search is unrolled into one projection per iteration. Unlike a higher-order function,
    projections stay in generated code, which reads the array in place instead of copying it per row.
    """
    rows = rows.withColumn(name, F.lit(0))
    for bit in reversed(range(max_split_points.bit_length())):
        candidate = f"{name} + {1 << bit}"
        search_step = (
            f"if(get(_cuts, {candidate} - 1) <= _position, {candidate}, {name})"
        )
        rows = rows.withColumn(name, F.expr(search_step))
    # To trace a downstream filter or join key, Catalyst would inline these steps into one
    # expression that triples in size with each step. The generator acts as an optimizer barrier.
    bucketed_df = rows.withColumn(name, first + F.col(name)).drop("_cuts", "_position")
    return bucketed_df.withColumn(name, F.explode(F.array(name)))


def _sample_split_points(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> pa.Table | None:
    """Return sorted split points per hot key, or None if there are no hot keys.

    The total is capped at roughly `MAX_CUTS`. Keys are identified by hash. A collision with a hot
    key is harmless, as the colliding key is simply split too.
    """
    conf = rows.sparkSession.conf
    segment_rows = int(conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))
    if get_row_bound(rows.sparkSession) <= 2 * segment_rows:
        return None

    stride = max(1, segment_rows // _SAMPLES_PER_SEGMENT)
    samples_per_segment = segment_rows // stride
    row_hash = F.xxhash64(*order, *key)
    sample_df = rows.filter(row_hash % stride == 0).select(
        F.xxhash64(*key).alias("_key_hash"),
        F.struct(*order).alias("place"),
        row_hash.alias("ticket"),
    )
    try:
        sample_count = sample_df.persist().count()
        if sample_count <= 2 * samples_per_segment:
            return None
        downsample_factor = math.ceil(sample_count / (MAX_CUTS * samples_per_segment))
        rank = F.row_number().over(Window.partitionBy("_key_hash").orderBy("place"))
        split_points = (
            sample_df.filter(F.col("ticket") % (stride * downsample_factor) == 0)
            .withColumn("rank", rank)
            .filter(F.col("rank") % samples_per_segment == 0)
            .groupBy("_key_hash")
            .agg(F.sort_array(F.collect_list("place")).alias("_cuts"))
            .toArrow()
        )
    finally:
        sample_df.unpersist()
    return split_points if split_points.num_rows else None
