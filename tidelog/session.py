"""Helpers for configuring a Spark session and running independent steps concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Allow the row groups of a small file to be split across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tidelog",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session tuned for these jobs. Their results are the same on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class SideJobs:
    """Context manager that runs steps concurrently, awaits them on exit and propagates errors."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._threads = ThreadPoolExecutor()
        self._started: list[Future] = []

    def start(self, step: Callable[..., Any], *args: Any) -> Future:
        """Submit `step(*args)` in the caller's job group, so cancelling the group cancels it."""

        @inheritable_thread_target(self._spark)
        def run() -> Any:
            # Spark reads some settings from the active session, which is unset in a new thread.
            self._spark._jvm.SparkSession.setActiveSession(self._spark._jsparkSession)
            return step(*args)

        self._started.append(self._threads.submit(run))
        return self._started[-1]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        self._threads.shutdown()
        if exc_type is None:
            for future in self._started:
                future.result()
