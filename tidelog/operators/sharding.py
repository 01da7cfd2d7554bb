"""Assign records to the shards of an output log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_SHARDS = 16


def shard_of_key(num_shards: int) -> Column:
    """Hash `record_key` to a shard number from 0 to `num_shards` - 1."""
    if num_shards < 1:
        raise ValueError(f"a log needs at least one shard, not {num_shards}")
    return F.pmod(F.xxhash64("record_key"), F.lit(num_shards)).cast("int")


def shard_by_key(df: DataFrame, num_shards: int, shard_column: str) -> DataFrame:
    """Add `shard_column` by hashing `record_key`, and rebalance partitions on it.

    Records with a null key have no shard and are dropped. A shard maps to an output directory,
    not a task: Spark splits large shards across several writers and coalesces small ones.
    """
    return (
        df.filter(F.col("record_key").isNotNull())
        .withColumn(shard_column, shard_of_key(num_shards))
        .hint("rebalance", shard_column)
    )
