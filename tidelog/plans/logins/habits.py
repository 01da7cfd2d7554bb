"""Cluster users by their hourly login distribution.

Uses k-means, initialized by assigning each user to their busiest six-hour block. Spark ML's k-means
does not support custom initialization. This initialization needs no random seed, and the result is
never worse than grouping by those blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions import utc
from tidelog.plans.logins.counts import read_logins
from tidelog.scratch import guard_work_dir, materialize, get_work_folder
from tidelog.sources.folder_log import FULL_LOAD, FolderLog

HOURS_PER_DAY = 24
NUM_CLUSTERS = 4
MIN_LOGINS = 10
CENTROID_SCHEMA = "cluster_no int, profile array<double>"

_CONVERGENCE_THRESHOLD = 0.005


@dataclass(frozen=True)
class Clustering:
    """An expression that assigns each `profile` to a cluster, and the centroid of each cluster."""

    cluster_no: Column
    means: dict[int, list[float]]


def build_hourly_profiles(events: DataFrame, min_logins: int = MIN_LOGINS) -> DataFrame:
    """Build an hourly login profile for each user with at least `min_logins` logins.

    `logins` is the user's login count, and `profile` is the fraction of logins in each UTC hour.
    """
    fractions_sql = ", ".join(
        f"count_if(hour = {hour}) / count(*)" for hour in range(HOURS_PER_DAY)
    )
    return (
        events.select("user_id", utc.hour_of_day("ts").alias("hour"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("logins"),
            F.expr(f"array({fractions_sql})").alias("profile"),
        )
        .filter(F.col("logins") >= min_logins)
    )


def cluster_profiles(profiles: DataFrame) -> Clustering:
    """Run k-means until the fraction of reassigned users is within the convergence threshold.

    Each iteration is one aggregation. Every iteration that reassigns users lowers the total
    squared distance to their centroids, so the loop is guaranteed to terminate.
    """
    initial_rule = _busiest_block()
    current, _ = _regroup(profiles, initial_rule, initial_rule)
    while current.means:
        centroids = _with_empty_clusters_seeded(profiles, current.means)
        candidate, reassignment_rate = _regroup(
            profiles, _nearest(centroids)["cluster_no"], current.cluster_no
        )
        if reassignment_rate <= _CONVERGENCE_THRESHOLD and len(candidate.means) <= len(
            current.means
        ):
            break
        current = candidate
    return current


@guard_work_dir("login_log")
def login_habit_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Assign users to one of four clusters by hourly login profile, and save the centroids.

    Users with fewer than `MIN_LOGINS` logins are excluded. `distance` is the Euclidean distance
    from the user's profile to their cluster's centroid.
    """
    profiles = materialize(build_hourly_profiles(read_logins(spark, data_dir)))
    clustering = cluster_profiles(profiles)

    centroid_table = pa.table(
        {
            "cluster_no": list(clustering.means),
            "profile": list(clustering.means.values()),
        }
    )
    centroid_log = FolderLog(
        get_work_folder(spark, work_dir) / "mean-profiles", CENTROID_SCHEMA
    )
    centroid_log.append(
        spark.createDataFrame(centroid_table, CENTROID_SCHEMA).coalesce(1), FULL_LOAD
    )

    distance = F.lit(None).cast("double")
    for cluster_no, centroid in clustering.means.items():
        distance = F.when(
            F.col("cluster_no") == cluster_no, _distance_to(centroid)
        ).otherwise(distance)
    assignments = profiles.withColumn("cluster_no", clustering.cluster_no)
    return assignments.select(
        "user_id", "logins", "cluster_no", distance.alias("distance")
    )


def _regroup(
    profiles: DataFrame, rule: Column, previous_rule: Column
) -> tuple[Clustering, float]:
    """Return the clustering produced by `rule` and the fraction of users it reassigns."""
    means_sql = ", ".join(f"avg(profile[{hour}])" for hour in range(HOURS_PER_DAY))
    cluster_stats = (
        profiles.select(
            "profile", rule.alias("cluster_no"), previous_rule.alias("earlier")
        )
        .groupBy("cluster_no")
        .agg(
            F.expr(f"array({means_sql})").alias("mean"),
            F.count("*").alias("users"),
            F.count_if(F.col("cluster_no") != F.col("earlier")).alias("moved"),
        )
        .collect()
    )
    reassignment_rate = sum(row.moved for row in cluster_stats) / max(
        1, sum(row.users for row in cluster_stats)
    )
    return (
        Clustering(
            rule, dict(sorted((row.cluster_no, row.mean) for row in cluster_stats))
        ),
        reassignment_rate,
    )


def _with_empty_clusters_seeded(
    profiles: DataFrame, means: dict[int, list[float]]
) -> dict[int, list[float]]:
    """Seed each empty cluster with the profile that is farthest from its nearest centroid."""
    centroids = dict(means)
    for cluster_no in sorted(set(range(NUM_CLUSTERS)) - means.keys()):
        sort_key = F.struct(_nearest(centroids)["distance"], "user_id")
        centroids[cluster_no] = profiles.select(F.max_by("profile", sort_key)).first()[
            0
        ]
    return centroids


def _busiest_block() -> Column:
    block_hours = HOURS_PER_DAY // NUM_CLUSTERS
    block_totals = F.array(
        *(
            _array_sum(F.slice("profile", n * block_hours + 1, block_hours))
            for n in range(NUM_CLUSTERS)
        )
    )
    return (F.array_position(block_totals, F.array_max(block_totals)) - 1).cast("int")


def _nearest(centroids: dict[int, list[float]]) -> Column:
    candidates = (
        F.struct(
            _distance_to(centroid).alias("distance"),
            F.lit(cluster_no).alias("cluster_no"),
        )
        for cluster_no, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))


def _distance_to(centroid: list[float]) -> Column:
    squared_diffs = F.zip_with(
        "profile", F.lit(np.array(centroid)), lambda a, b: (a - b) * (a - b)
    )
    return F.sqrt(_array_sum(squared_diffs))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
