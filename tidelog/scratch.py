"""Intermediate data, kept in the cluster's shared folder so that it outlives any executor."""

import functools
import hashlib
import inspect
import tempfile
import threading
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidelog.session import SideJobs, is_single_machine
from tidelog.sources.folder import Folder

Job = Callable[..., DataFrame]

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts
    as long as the process.
    """
    configured = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if not is_single_machine(spark):
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that every executor can reach"
        )
    return f"file://{_get_process_temp_dir().name}"


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tidelog-", ignore_cleanup_errors=True)


def get_work_folder(spark: SparkSession, work_dir: str | None) -> Folder:
    """Where a job keeps its logs, tables and state: `work_dir`, or else a new shared folder."""
    if work_dir:
        return Folder(spark, work_dir)
    return Folder(spark, get_shared_dir(spark)) / f"work-{uuid.uuid4().hex}"


def guard_work_dir(*tables: str) -> Callable[[Job], Job]:
    """Make a job refuse a `work_dir` that was used with other `tables`, settings or another job.

    Such a job only finishes what is missing in its folder, so it would pass old results off as new.
    """

    def guarded(job: Job) -> Job:
        @functools.wraps(job)
        def run(*arguments: Any, **options: Any) -> DataFrame:
            call = inspect.signature(job).bind(*arguments, **options)
            call.apply_defaults()
            settings = dict(call.arguments)
            spark, data_dir, work_dir = map(
                settings.pop, ("spark", "data_dir", "work_dir")
            )
            if work_dir:
                stored = [
                    Folder(spark, data_dir) / f"{table}.parquet" for table in tables
                ]
                inputs = [(table.size(), table.modified_at()) for table in stored]
                description = [job.__name__, inputs, *map(str, settings.values())]
                _claim_work_dir(Folder(spark, work_dir), description)
            return job(*arguments, **options)

        return run

    return guarded


def _claim_work_dir(work: Folder, description: list) -> None:
    claims = work / "_used-for"
    own = hashlib.sha256(repr(description).encode()).hexdigest()
    if set(claims.names()) - {own}:
        raise ValueError(
            f"{work.path} was used with other input or settings; take a new work_dir"
        )
    (claims / own).create()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once, into a reliable checkpoint, for steps that read them repeatedly."""
    context = rows.sparkSession.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames side by side."""
    with SideJobs(frames[0].sparkSession) as jobs:
        started = [jobs.start(materialize, rows) for rows in frames]
    return [job.result() for job in started]
