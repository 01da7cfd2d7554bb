"""Broadcast join hints based on measured DataFrame size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.scratch import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its size as JSON is at most `max_bytes`.

    Use this for the small result of a large aggregation, whose size Spark would only know after
    shuffling the other side of the join. Larger results fall back to an adaptive shuffle join.
    """
    df = materialize(df)
    size_bytes = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size_bytes or 0) <= max_bytes else df
