"""A date-partitioned table that supports atomically overwriting a date range."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.sources.folder import Folder


class DailyTable:
    """A Parquet table laid out as `load=<number>_<first day>_<last day>/<day column>=<day>`.

    Each day is read from the latest load whose range covers it, even if that load has no rows for
    the day. An overwrite therefore rewrites no other partitions, and superseded rows stay on disk.
    """

    def __init__(self, folder: Folder, schema: str, day_column: str) -> None:
        self.folder = folder
        self.schema = StructType.fromDDL(schema)
        self.day_column = day_column

    def replace_days(
        self, df: DataFrame, start: date = date.min, end: date = date.max
    ) -> None:
        """Overwrite the days from `start` to `end`, inclusive, with the matching rows of `df`."""
        if start > end:
            raise ValueError(f"the range of days from {start} to {end} is empty")
        in_range_df = (
            df.filter(
                F.col(self.day_column).between(start.isoformat(), end.isoformat())
            )
            .select(self.schema.names)
            .to(self.schema)
            .hint("rebalance", self.day_column)
        )
        loads = self.folder.names()
        load_number = _parse_load_name(loads[-1])[0] + 1 if loads else 0
        staged = self.folder.stage(in_range_df.write.partitionBy(self.day_column))
        staged.publish_as(self.folder / f"load={load_number:09d}_{start}_{end}")

    def read(self) -> DataFrame:
        """Read the current version of every daily partition."""
        spark = self.folder.spark
        days = self.day_folders()
        if not days:
            return spark.createDataFrame([], self.schema).limit(0)
        reader = spark.read.schema(self.schema).option("basePath", self.folder.path)
        return reader.parquet(*(day.path for day in days.values())).select(
            self.schema.names
        )

    def day_folders(self) -> dict[date, Folder]:
        """Map each day to its current partition folder."""
        current: dict[date, Folder] = {}
        for load in self.folder.names():
            _, start, end = _parse_load_name(load)
            current = {
                day: folder
                for day, folder in current.items()
                if not start <= day <= end
            }
            for name in (self.folder / load).names():
                current[date.fromisoformat(name.partition("=")[2])] = (
                    self.folder / load / name
                )
        return current


def _parse_load_name(name: str) -> tuple[int, date, date]:
    load_number, start, end = name.removeprefix("load=").split("_")
    return int(load_number), date.fromisoformat(start), date.fromisoformat(end)
