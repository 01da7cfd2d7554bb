"""Archive the input logs for later replay."""

from pyspark.sql import DataFrame, SparkSession

from tidelog.scratch import get_work_folder
from tidelog.sources.inputs import read_input_logs
from tidelog.sources.json_archive import JsonArchive


def log_archive_json(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    compression: str = "none",
) -> DataFrame:
    """Add the input logs to a JSON Lines archive partitioned by topic and day, and read it back."""
    archive = JsonArchive(get_work_folder(spark, work_dir) / "archive", compression)
    archive.add(read_input_logs(spark, data_dir))
    return archive.read()
