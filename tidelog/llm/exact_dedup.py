"""Streaming exact deduplication over an append-only folder of Parquet files.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. The stream keeps one row per digest in Spark's RocksDB state store, with no expiry: the id of
the first document with that digest and its locator (file path and row index). The state is a
streaming aggregate, so a text with millions of duplicates costs only one row per task.

A digest match alone never marks a duplicate. Both texts are re-read by locator and compared byte
for byte. On a hash collision, the colliding text is identified by its full content from then on.
"""

import posixpath
import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.llm.columns import named, null_to_empty
from tidelog.llm.groups import filter_kept_rows, row_hash
from tidelog.llm.workspace import scratch_tables
from tidelog.operators.broadcast import broadcast_if_small
from tidelog.scratch import materialize, get_work_folder
from tidelog.session import session_settings
from tidelog.sources.folder import Folder
from tidelog.sources.folder_log import FolderLog
from tidelog.streaming.runner import MicroBatch, StreamSettings, drain_and_stop
from tidelog.streaming.state import start_with_state

_WHITESPACE = " \t\n\x0b\x0c\r"
_LOCATOR_COLUMNS = ["file", "row"]
_STATE_STORE_CONF = {
    # Without these, every state partition reserves megabytes of disk and memory of its own.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# A single-pass stream does not need to keep state stores loaded on the executors.
_UNLOAD_STATE_STORE_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


def sha256(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


class ExactDeduplicator:
    """Deduplicates the Parquet file or folder `source`, keeping its state and output in `folder`.

    When restarted with the same `folder`, it reads only new files. Source files must not be moved
    or modified, because the state references their rows. Each micro-batch reads about
    `batch_bytes` of input; the result of `verdicts` does not depend on the batch size.
    """

    def __init__(
        self,
        source: str,
        folder: Folder,
        *,
        key: str = "doc_id",
        text: str = "text",
        batch_bytes: int = 2**40,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._source = source
        self._folder = folder
        self._batch_bytes = batch_bytes
        self._key = key
        self._text = text
        self._digest = digest
        source_df = folder.spark.read.parquet(_escape_glob(source))
        self._schema = source_df.select(named(key), named(text)).schema
        id_type = self._schema[0].dataType.simpleString()
        self._log = FolderLog(
            folder / "sightings",
            f"id {id_type}, first_id {id_type}, is_first boolean, digest binary, variant binary, "
            "code_points int, row_hash bigint, file string, row bigint",
        )

    def start(self, commit_interval_ms: int = 0) -> StreamingQuery:
        """Start the streaming query, which logs each input row exactly once."""
        spark = self._folder.spark
        # The streaming file source accepts a single file only as a glob pattern.
        parent, name = posixpath.split(_escape_glob(self._source.rstrip("/")))
        docs = (
            spark.readStream.schema(self._schema)
            .options(maxBytesPerTrigger=self._batch_bytes, maxFileAge="36500d")
            .parquet(posixpath.join(parent, f"{{{name}}}"))
        )
        records = docs.select(
            named(self._key).alias("id"),
            self._digest(self._content()).alias("digest"),
            F.length(null_to_empty(self._text)).alias("code_points"),
            row_hash(self._key, self._text).alias("row_hash"),
            *_locator_columns(),
        )
        state = (
            records.withColumn("arrival", F.current_timestamp())
            .groupBy("digest")
            .agg(
                _first_row_by_rank("arrival").alias("first"), F.count("*").alias("seen")
            )
        )
        settings = StreamSettings(self._folder / "state", commit_interval_ms)
        with session_settings(spark, _STATE_STORE_CONF):
            return start_with_state(records, state, self._record, settings)

    def catch_up(self) -> "ExactDeduplicator":
        """Run the stream until all available files have been processed."""
        drain_and_stop(self.start())
        return self

    def sightings(self) -> DataFrame:
        """Return each row's `key`, stable `first_id` and `is_first`, as logged at ingestion."""
        return self._log.read().select(
            F.col("id").alias(self._key), "first_id", "is_first"
        )

    def verdicts(self) -> DataFrame:
        """Return `key`, `keep_id`, `group_size`, `kept`, `digest` and `row_hash` per ingested row.

        Each duplicate group keeps the row with the most code points, then the smallest key, with
        nulls last. Remaining ties are broken by file path and row index.
        """
        records = self._log.read().withColumn("class", F.struct("digest", "variant"))
        best_row = _first_row_by_rank(-F.col("code_points")).alias("best")
        groups = materialize(
            records.groupBy("class").agg(best_row, F.count("*").alias("group_size"))
        )
        return records.join(groups, "class").select(
            F.col("id").alias(self._key),
            F.col("best.id").alias("keep_id"),
            "group_size",
            _matches_locator("best").alias("kept"),
            "digest",
            "row_hash",
        )

    def _record(self, batch: MicroBatch, state: DataFrame) -> None:
        if self._log.has(batch.load):
            return
        records = batch.cache(batch.records.join(state, "digest"))
        candidates = records.filter(~_matches_locator("first")).select(
            "digest", *_LOCATOR_COLUMNS
        )
        first_seen = state.filter("seen > 1").select(
            "digest", "first.file", "first.row"
        )
        contents = self._fetch(candidates.union(first_seen))
        collisions = materialize(
            contents.select("digest", "content")
            .distinct()
            .groupBy("digest")
            .count()
            .filter("count > 1")
        )
        if collisions.isEmpty():
            records = records.withColumn("variant", F.lit(None))
        else:
            records = self._tell_apart(
                records, contents.join(collisions, "digest", "left_semi")
            )
        log_entries = records.withColumns(
            {"first_id": F.col("first.id"), "is_first": _matches_locator("first")}
        )
        batch.append(self._log, log_entries)

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Add the `content` at each locator, reading only the referenced files."""
        locators = broadcast_if_small(locators)
        file_rows = locators.select("file").distinct().collect()
        files = [_escape_glob(unquote(file)) for (file,) in file_rows]
        docs = locators.sparkSession.read.schema(self._schema).parquet(*files)
        matched_docs = docs.select(
            named(self._text).alias("text"), *_locator_columns()
        ).join(locators, _LOCATOR_COLUMNS)
        return matched_docs.select(
            *locators.columns, self._content("text").alias("content")
        )

    def _tell_apart(self, records: DataFrame, contents: DataFrame) -> DataFrame:
        """Resolve hash collisions by comparing content.

        Rows that differ from the first row with their digest get a `variant` and their own `first`.
        """
        contents = materialize(contents.drop("digest"))
        first_contents = contents.toDF("held_file", "held_row", "held_content")
        join_condition = F.expr("first.file = held_file AND first.row = held_row")
        new_variants = (
            records.join(contents, _LOCATOR_COLUMNS)
            .join(first_contents, join_condition)
            .filter("content != held_content")
            .select("id", *_LOCATOR_COLUMNS, F.col("content").alias("variant"))
        )
        logged_variants = (
            self._log.read()
            .filter(F.col("variant").isNotNull())
            .select(new_variants.columns)
        )
        first_per_variant = (
            new_variants.withColumn("is_new", F.lit(True))
            .union(logged_variants.withColumn("is_new", F.lit(False)))
            .groupBy("variant")
            .agg(_first_row_by_rank("is_new").alias("own"))
        )
        resolved_variants = new_variants.join(
            materialize(first_per_variant), "variant"
        ).drop("id")
        variant_first, digest_first = (
            F.col(name).dropFields("rank") for name in ("own", "first")
        )
        return records.join(resolved_variants, _LOCATOR_COLUMNS, "left").withColumn(
            "first", F.coalesce(variant_first, digest_first)
        )

    def _content(self, column: str | None = None) -> Column:
        content = null_to_empty(column or self._text)
        for char in _WHITESPACE:
            content = F.replace(content, F.lit(char))
        return content.cast("binary")


def find_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Run a new `ExactDeduplicator` over `docs` and return its `verdicts`.

    Only the `key` and `text` columns are used. Input that is not a plain Parquet scan is first
    staged as a Parquet table.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as write_table, session_settings(
        spark, _UNLOAD_STATE_STORE_CONF
    ):
        source = _find_parquet_source(docs, [key, text])
        source = source or _find_parquet_source(
            write_table(docs.select(named(key), named(text))), [key, text]
        )
        deduplicator = ExactDeduplicator(
            source, get_work_folder(spark, None), key=key, text=text
        )
        return deduplicator.catch_up().verdicts()


def drop_exact_duplicates(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Deduplicate `docs`, keeping the row that `find_exact_duplicates` selects for each text."""
    return filter_kept_rows(
        docs, find_exact_duplicates(docs, key=key, text=text), key, text
    )


def _find_parquet_source(docs: DataFrame, columns: list[str]) -> str | None:
    """Return the Parquet file or flat folder with `columns` that `docs` scans in full, or None."""
    files = docs.inputFiles()
    folders = {posixpath.dirname(file) for file in files}
    is_scan = docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    if (
        not is_scan
        or len(folders) != 1
        or not all(file.endswith(".parquet") for file in files)
    ):
        return None
    path = unquote(files[0] if len(files) == 1 else folders.pop())
    source_df = docs.sparkSession.read.parquet(_escape_glob(path))
    matches_input = set(source_df.inputFiles()) == set(files) and set(columns) <= set(
        source_df.columns
    )
    return path if matches_input else None


def _escape_glob(path: str) -> str:
    """Escape the characters in `path` that Spark would interpret as glob syntax."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def _locator_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]


def _first_row_by_rank(rank: Column | str) -> Column:
    """Select the id and locator of a group's first row by `rank`, id (nulls last) and locator."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    return F.min(
        F.struct(
            rank.alias("rank"), F.isnull("id").alias("no_id"), "id", *_LOCATOR_COLUMNS
        )
    )


def _matches_locator(struct_col: str) -> Column:
    return (F.col("row") == F.col(struct_col)["row"]) & (
        F.col("file") == F.col(struct_col)["file"]
    )
