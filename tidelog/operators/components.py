"""Connected components using alternating large-star and small-star contractions.

See Kiveris et al., Connected Components in MapReduce and Beyond (2014). A path of n edges needs
about log n iterations, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.operators.lookup import as_of_join, build_version_table
from tidelog.operators.running import running_min, with_running_aggregates
from tidelog.operators.tables import count_by_key
from tidelog.scratch import materialize


def connected_components(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Return each `node` connected to another, with its `component` and that component's `size`.

    Edges are undirected, and each component is identified by its minimum node.
    """
    edges_df = materialize(
        df.filter(F.col(src) != F.col(dst))
        .select(
            F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(materialize(_large_star(edges_df))))

    sizes_df = count_by_key(edges_df, ["neighbour"], "leaves").select(
        F.col("neighbour").alias("component"), (F.col("leaves") + 1).alias("size")
    )
    leaves_df = as_of_join(
        edges_df.withColumnRenamed("neighbour", "component"),
        "component",
        order=["node"],
        star=build_version_table(sizes_df, "component", ["size"]),
    )
    roots_df = sizes_df.withColumn("node", F.col("component"))
    return leaves_df.select("node", "component", "star.size").unionByName(roots_df)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    bidirectional_df = edges_df.union(edges_df.select("neighbour", "node"))
    return (
        _with_min_neighbour(bidirectional_df)
        .filter(F.col("neighbour") > F.col("node"))
        .select(
            F.col("neighbour").alias("node"),
            F.least("node", "least").alias("neighbour"),
        )
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbour = F.col("neighbour")
    source_node = F.when(neighbour == F.col("least"), F.col("node")).otherwise(
        neighbour
    )
    return (
        _with_min_neighbour(edges_df)
        .select(source_node.alias("node"), F.col("least").alias("neighbour"))
        .distinct()
    )


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as `least`.

    In ascending order the running minimum equals the overall minimum, and using a running
    aggregate splits high-degree nodes across tasks.
    """
    return with_running_aggregates(
        edges_df, ["node"], ["neighbour"], least=running_min("neighbour")
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("is_greater_end")).union(
        edges_df.select("neighbour", F.lit(False))
    )
    needs_contraction = F.bool_or("is_greater_end") & (F.count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(needs_contraction.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
