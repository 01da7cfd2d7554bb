"""Write intermediate tables to the cluster's shared storage so they survive executor loss."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidelog.scratch import get_work_folder
from tidelog.session import session_settings

Materializer = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to Parquet and reads it back.

    Unlike checkpoints, these tables support column pruning. They are stored in a temporary
    directory that is deleted on exit, so materialize the final result inside the `with` block.
    """
    scratch_dir = get_work_folder(spark, None)
    table_ids = itertools.count()

    def materialize_table(df: DataFrame) -> DataFrame:
        path = (scratch_dir / f"table-{next(table_ids)}").path
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize_table
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir.path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
