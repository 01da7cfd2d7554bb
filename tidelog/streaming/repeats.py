"""Streaming deduplication over the full history of a stream, with no watermark.

`dropDuplicates` keeps an arbitrary duplicate and shuffles them all to one task. Counting them
instead allows partial aggregation before the shuffle, and lets log order decide which is first.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.operators.tables import count_by_key
from tidelog.streaming.runner import MicroBatch, StreamSettings
from tidelog.streaming.state import start_with_state
from tidelog.topics import LOG_ORDER


def start_deduplicated_stream(
    records: DataFrame,
    dedup_key: Sequence[str],
    handler: Callable[[MicroBatch, DataFrame], None],
    settings: StreamSettings,
) -> StreamingQuery:
    """Call `handler(batch, deduplicated_df)` with one row per `dedup_key` in each micro-batch.

    That row is the key's first record of the batch in log order, plus `copies`, its count within
    the batch, and `is_new`, which is true unless the key appeared in an earlier batch.
    """
    value_cols = [column for column in records.columns if column not in dedup_key]

    def deduplicate_batch(batch: MicroBatch, seen_counts: DataFrame) -> None:
        is_record = F.isnull("_seen")
        copies = F.count_if(is_record)
        first_record = F.min_by(
            F.struct(*value_cols), F.when(is_record, F.struct(*LOG_ORDER))
        )
        deduplicated_df = (
            batch.records.unionByName(seen_counts, allowMissingColumns=True)
            .groupBy(*dedup_key)
            .agg(
                first_record.alias("_first"),
                copies.alias("copies"),
                (copies == F.max("_seen")).alias("is_new"),
            )
        )
        handler(
            batch, deduplicated_df.select(*dedup_key, "_first.*", "copies", "is_new")
        )

    seen_counts = count_by_key(records, dedup_key, "_seen")
    return start_with_state(records, seen_counts, deduplicate_batch, settings)
