"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns. Null text is treated as an empty string throughout.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import queries
from tidelog.llm.exact_dedup import drop_exact_duplicates
from tidelog.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from tidelog.llm.packing import tokenize_and_chunk, pack_chunks
from tidelog.llm.pii.model import default_span_model
from tidelog.llm.pii.redaction import redact
from tidelog.llm.quality import quality_score
from tidelog.scratch import get_work_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter on per-row quality scores from a model trained on the labelled data in `sf_dir`."""
    model = queries.train_quality_model(spark, sf_dir)
    return docs.filter(quality_score(model) >= queries.MIN_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest, breaking ties by lowest ID."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group. Blank texts are never dropped."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars` if present. No rows are dropped."""
    redacted_df = redact(docs, default_span_model(spark))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's chunks with their token IDs and positions in 2,048-token sequences."""
    tokenizer_path = queries.vocabulary_file(queries.WORD_TOKENIZER)
    chunks_df = tokenize_and_chunk(
        docs.select("doc_id", "text"), tokenizer_path, end_id=queries.EOS_TOKEN_ID
    )
    return pack_chunks(chunks_df).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory."""
    work_folder = get_work_folder(spark, None)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        output_df = stage(spark, docs, sf_dir)
        path = (work_folder / name).path
        output_df.write.parquet(path)
        docs = spark.read.schema(output_df.schema).parquet(path)
    return docs
