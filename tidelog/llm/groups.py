"""Group duplicates by connected component and select the rows to keep.

Aggregates are materialized before being joined back to their input rows, because Spark's skew join
optimization applies only when both sides come directly from a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.columns import named
from tidelog.operators.broadcast import broadcast_if_small
from tidelog.operators.components import connected_components
from tidelog.operators.segments import row_bound_hint
from tidelog.scratch import materialize

LINKS_PER_TASK = 1_000_000


def with_group_id(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add `group`: the component of each row's `node`, or the node itself if it is isolated."""
    joined_df = df.join(components.select("node", "component"), "node", "left")
    return joined_df.withColumn("group", F.coalesce("component", "node")).drop(
        "component"
    )


def assign_component_ids(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `id` in each row's connected component, and a `kept` flag.

    `edges` holds materialized `node` pairs. `kept` flags one row with the minimum id: the unique
    `row` column breaks ties, and null ids sort last.
    """
    num_edges = edges.count()
    star_edges = edges.coalesce(1 + num_edges // LINKS_PER_TASK).mapInArrow(
        _contract_local_components, "node long, root long"
    )
    with row_bound_hint(edges.sparkSession, 2 * num_edges):
        grouped_df = materialize(
            with_group_id(members, connected_components(star_edges, "node", "root"))
        )
    first_row = F.min(F.struct(F.isnull("id"), "id", "row")).alias("first")
    first_per_group = materialize(grouped_df.groupBy("group").agg(first_row))
    return grouped_df.join(first_per_group, "group").select(
        *members.columns,
        F.col("first.id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"),
    )


def row_hash(key: str, text: str) -> Column:
    """Hash `key` and `text` to distinguish rows with the same key but different text."""
    return F.xxhash64(named(key), named(text))


def filter_kept_rows(
    docs: DataFrame, dedup_results: DataFrame, key: str, text: str
) -> DataFrame:
    """Filter `docs` to the rows flagged `kept` in `dedup_results`, joined on `key` and `row_hash`.

    Texts are shuffled only if the set of rows to drop is too large to broadcast.
    """
    duplicate_keys = broadcast_if_small(
        dedup_results.groupBy(named(key).alias("key"), "row_hash")
        .agg(F.bool_and("kept").alias("all_stay"), F.bool_or("kept").alias("one_stays"))
        .filter(~F.col("all_stay"))
        .select("key", "row_hash", "one_stays")
    )
    keyed_docs = docs.select(
        F.struct(*map(named, docs.columns)).alias("doc"),
        named(key).alias("own_key"),
        row_hash(key, text).alias("own_hash"),
    )
    join_condition = F.col("own_key").eqNullSafe(F.col("key")) & (
        F.col("own_hash") == F.col("row_hash")
    )
    result_df = keyed_docs.join(duplicate_keys, join_condition, "left_anti")
    keep_one_keys = duplicate_keys.filter("one_stays")
    if not keep_one_keys.isEmpty():
        deduplicated_docs = keyed_docs.join(
            keep_one_keys, join_condition, "left_semi"
        ).dropDuplicates(["own_key", "own_hash"])
        result_df = result_df.unionByName(deduplicated_docs)
    return result_df.select("doc.*")


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the minimum node of its partition-local component to reduce shuffles."""
    edge_chunks = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_chunks:
        return
    nodes, edges = np.unique(np.hstack(edge_chunks).ravel(), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    yield pa.record_batch([nodes, nodes[parent]], ["node", "root"])
