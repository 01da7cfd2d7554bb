"""Per-stage record counts, collected as observed metrics while a job runs."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

STAGE_COUNT_SCHEMA = "stage string, records bigint"
BATCH_METRICS_SCHEMA = f"batch bigint, {STAGE_COUNT_SCHEMA}"


class StageMetricsCollector:
    """Collects per-stage record counts from one batch run, without any extra pass over the data."""

    def __init__(self) -> None:
        self._taps: list[tuple[Observation, list[str]]] = []

    def tap(self, rows: DataFrame, **stages: Column) -> DataFrame:
        """Return `rows` unchanged, observing how many rows match each stage's condition."""
        observation = Observation()
        self._taps.append((observation, list(stages)))
        counts = (
            F.count_if(condition).alias(stage) for stage, condition in stages.items()
        )
        return rows.observe(observation, *counts)

    def counts(self) -> dict[str, int]:
        """Return counts by stage. Call only after every observed DataFrame has been computed."""
        counts = {}
        for observation, stages in self._taps:
            # Spark prunes the plan below an empty shuffle and reports no metrics for it.
            is_pruned = observation._jo.getRow().length() == 0
            counts |= dict.fromkeys(stages, 0) if is_pruned else observation.get
        return counts


def create_stage_counts_df(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Create a DataFrame of per-stage counts with `STAGE_COUNT_SCHEMA`."""
    table = pa.table({"stage": list(counts), "records": list(counts.values())})
    return spark.createDataFrame(table, STAGE_COUNT_SCHEMA).coalesce(1)
