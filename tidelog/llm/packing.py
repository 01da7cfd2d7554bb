"""Pack tokenized documents into training sequences with little padding.

`tokenize_and_chunk` tokenizes documents, `pack_chunks` assigns each chunk a sequence and offset,
and `assemble_sequences` builds the sequences. Only documents longer than the context window are
split. Token IDs are stored as little-endian unsigned 32-bit integers in a binary column.
"""

import math
import re
import struct
import weakref
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidelog.llm.columns import named, to_utf8_bytes
from tidelog.llm.packing_plan import PackingStrategy, plan_packing
from tidelog.llm.tasks import BoundedCache, flat_map_rows, cache_per_worker
from tidelog.operators.running import with_running_aggregates, total
from tidelog.scratch import materialize

_ID_BYTES = 4
_LATIN_LETTERS = "".join(
    filter(re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]").match, map(chr, range(256)))
)
_WORD_SUFFIX_PATTERN = re.compile(f"([{_LATIN_LETTERS}]+)([!-@].*|)")
# Chunks of each size are salted into this many buckets so they can be ranked in parallel.
_LANES = 128
_SLOT_COLUMNS = ("slot_size", "first_rank", "windows", "first_sequence", "slot")


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    window: int = 2048,
    text: str = "text",
) -> DataFrame:
    """Replace `text` with chunk rows of `start`, `length`, `doc_tokens` and `ids` (no shuffle).

    `end_id` is appended to each document's tokens, so a null or empty text yields only that ID.
    The tokens are split into full windows and a remainder. Other columns are preserved unless
    they share a name with an output column.
    """
    get_tokenizer = cache_per_worker(
        docs.sparkSession, _load_tokenizer, Path(tokenizer_file).read_bytes()
    )

    def chunk_document(content: bytes) -> Iterator[tuple]:
        ids = get_tokenizer()(content) + struct.pack("<I", end_id)
        n_tokens = len(ids) // _ID_BYTES
        for start in range(0, n_tokens, window):
            chunk = ids[start * _ID_BYTES : (start + window) * _ID_BYTES]
            yield start, len(chunk) // _ID_BYTES, n_tokens, chunk

    output_schema = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return flat_map_rows(
        docs, [to_utf8_bytes(text)], chunk_document, output_schema, drop=[text]
    )


def pack_chunks(
    chunks: DataFrame, *, window: int = 2048, depth: int = 3, size_classes: int = 256
) -> DataFrame:
    """Assign each chunk a zero-based `sequence_id` and a contiguous `offset` in that sequence.

    Lengths are rounded up to one of `size_classes` sizes. Only the size histogram is collected and
    only its packing plan is broadcast; both are bounded by `size_classes`. The n-th chunk of a size
    fills the n-th slot of that size, and frequent sizes are ranked across many tasks.

    Every row is assigned exactly once, including each duplicate. Chunks of the same size are
    ordered by content hash, so the layout does not depend on input partitioning. A `length` that
    is null or outside 1 to `window` raises `ValueError`. Existing columns that share a name with
    an output column are replaced.
    """
    chunks = chunks.drop("sequence_id", "offset")
    class_width = math.ceil(window / size_classes)
    capacity = window // class_width
    length = F.col("length")
    materialized = materialize(
        chunks.select(
            F.struct(*map(named, chunks.columns)).alias("piece"),
            F.monotonically_increasing_id().alias("row"),
            F.when(
                length.between(1, window),
                F.least(F.ceil(length / class_width), F.lit(capacity)),
            )
            .otherwise(0)
            .alias("size"),
        )
    )
    hashable_cols = [name for name, dtype in chunks.dtypes if "map<" not in dtype]
    content_hash = F.xxhash64(*(F.col("piece")[name] for name in hashable_cols))
    sizes = materialize(
        materialized.select("row", "size", "piece.length", content_hash.alias("ticket"))
    ).withColumn("lane", F.col("size") * _LANES + F.pmod("ticket", F.lit(_LANES)))

    bucket_counts = sizes.groupBy("lane").count().toArrow().sort_by("lane")
    buckets = bucket_counts["lane"].to_numpy()
    counts = bucket_counts["count"].to_numpy()
    histogram = np.zeros(capacity + 1, np.int64)
    np.add.at(histogram, buckets // _LANES, counts)
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces do not have a length from 1 to {window}"
        )
    slots = _build_slot_table(chunks.sparkSession, plan_packing(histogram, depth))
    size_offsets = (histogram.cumsum() - histogram)[buckets // _LANES]
    bucket_offsets = pa.table(
        {"lane": buckets, "ahead": counts.cumsum() - counts - size_offsets}
    )

    ranked = with_running_aggregates(
        sizes, ["lane"], ["ticket", "row"], rank=total(F.lit(1))
    ).join(F.broadcast(chunks.sparkSession.createDataFrame(bucket_offsets)), "lane")
    seq_index = F.col("ahead") + F.col("rank") - F.col("first_rank")
    matches_slot = (
        (F.col("size") == F.col("slot_size"))
        & (seq_index >= 0)
        & (seq_index < F.col("windows"))
    )
    end_offset = F.sum("length").over(Window.partitionBy("sequence_id").orderBy("slot"))
    assignments = (
        ranked.join(F.broadcast(slots), matches_slot)
        .withColumn("sequence_id", F.col("first_sequence") + seq_index)
        .select("row", "sequence_id", (end_offset - length).alias("offset"))
    )
    return materialized.join(assignments.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(
    packed: DataFrame, *, pad_id: int, window: int = 2048
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids`, `n_tokens` and chunk `offsets`.

    Each sequence is padded to `window` unless its length is a power of two. `n_tokens` excludes
    padding.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        window - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(struct.pack("<I", pad_id).hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _build_slot_table(
    spark: SparkSession, strategies: list[PackingStrategy]
) -> DataFrame:
    """Build a lookup table of the chunk rank range and sequence ID range for each strategy slot."""
    rows = []
    assigned_counts = Counter()
    next_sequence_id = 0
    for sizes, n_windows in strategies:
        for slot, size in enumerate(sizes):
            rows.append(
                (size, assigned_counts[size] + 1, n_windows, next_sequence_id, slot)
            )
            assigned_counts[size] += n_windows
        next_sequence_id += n_windows
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS))


def _load_tokenizer(definition: bytes) -> Callable[[bytes], bytes]:
    """Return a function that encodes text as serialized token IDs.

    Many tokenizers drop whitespace, ignore case and encode each run of letters independently. If a
    probe string confirms this, IDs are cached per word, which is about ten times as fast.
    """
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer

    def serialize(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode_text(text: bytes) -> bytes:
        return serialize(
            tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    if pre_tokenizer is None:
        return encode_text
    char_map = {
        ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
        for letter in _LATIN_LETTERS
    }

    def encode_word(word: bytes) -> bytes:
        parts = _WORD_SUFFIX_PATTERN.fullmatch(word.decode(errors="replace"))
        if parts is None:
            return encode_text(word)
        letters = parts[1].lower().encode()
        if letters != word:
            return cache_proxy[letters] + cache_proxy[parts[2].encode()]
        return serialize(
            [token.id for token in model.tokenize(parts[1].translate(char_map))]
        )

    def encode_cached(text: bytes) -> bytes:
        return b"".join(map(word_cache.__getitem__, text.split()))

    word_cache = BoundedCache(encode_word)
    # Avoid a reference cycle so the cache is freed as soon as the worker switches to another job.
    cache_proxy = weakref.proxy(word_cache)
    probe = f" One's  of,\tthe2 34\n\nWORDS!? .\r{_LATIN_LETTERS}\x0be-mail\x0cend. ".encode()
    return encode_cached if encode_cached(probe) == encode_text(probe) else encode_text
