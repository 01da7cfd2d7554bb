"""A folder on any Hadoop-compatible file system."""

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrameWriter, SparkSession

# By default, a file stream silently skips files over a week older than the newest it has seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}

# Dictionary encoding is wasted work for short-lived Parquet files of high-cardinality data.
NO_DICTIONARY_ENCODING_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class Folder:
    """A path with the few file system operations that jobs need."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def create(self) -> "Folder":
        self._file_system.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """List this folder's entry names in sorted order, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        # Join the paths in the JVM: streaming folders grow large and each Py4J call adds overhead.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> int:
        """Return this folder's modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def touch(self) -> None:
        self._file_system.setTimes(self._hadoop_path, time.time_ns() // 1_000_000, -1)

    def uri_path(self) -> str:
        """Return the URI-encoded absolute path."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().getRawPath()

    def stage(self, writer: DataFrameWriter) -> "Folder":
        """Write Parquet to a new staging subfolder that is hidden from readers."""
        staged = self / f"_staged-{uuid.uuid4().hex}"
        writer.parquet(staged.path)
        return staged

    def publish_as(self, target: "Folder") -> None:
        """Publish this staged folder atomically by renaming it to `target`."""
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(
                f"could not publish {target.path}; does it have another writer?"
            )

    def remove(self) -> None:
        """Delete this folder recursively. Use only on folders the caller wrote in this run."""
        self._file_system.delete(self._hadoop_path, True)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
