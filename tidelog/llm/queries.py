"""Queries that run the operators on the tables in a data directory, using production settings.

Each query takes a Spark session and the directory, and reads full tables. Large outputs such as
texts and token ids are returned as digests.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import byte_bpe
from tidelog.llm.additive_model import AdditiveModel
from tidelog.llm.embedding_dedup import find_embedding_duplicates
from tidelog.llm.exact_dedup import find_exact_duplicates
from tidelog.llm.jaccard_join import SimilarityConfig, find_near_duplicates
from tidelog.llm.packing import tokenize_and_chunk, pack_chunks
from tidelog.llm.pii.candidates import GENERATORS
from tidelog.llm.pii.model import default_span_model
from tidelog.llm.pii.redaction import detect_pii
from tidelog.llm.quality import fit_quality_model, quality_score
from tidelog.llm.url_filter import Rule, classify_urls

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
MIN_QUALITY = 0.3
MIN_COSINE = 0.93
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's similarity links within its label, and its near-duplicate group."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def url_filter_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on the rule verdicts."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, URL_RULES).drop("url")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs_df = read_table(spark, data_dir, "documents")
    groups_df = find_near_duplicates(docs_df, SimilarityConfig(words=4, threshold=0.85))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def pii_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with per-kind counts and a digest of the `certain` ones."""

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_certain_spans(kind: str) -> Column:
        count = F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
        return count.cast("bigint").alias(f"n_{kind}")

    certain_spans = F.filter("spans", lambda span: span["certain"])
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return detect_pii(docs_df, default_span_model(spark)).select(
        "doc_id",
        *(
            count_certain_spans(generator.kind)
            for generator in GENERATORS
            if generator.decisive
        ),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep."""
    groups_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return groups_df.select("doc_id", "keep_id", "group_size", "kept", digest)


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer_path = vocabulary_file(WORD_TOKENIZER, tokenizer_dir)
    chunks_df = tokenize_and_chunk(docs_df, tokenizer_path, end_id=EOS_TOKEN_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_chunks(
        chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded_df = byte_bpe.encode(
        docs_df, vocabulary_file(BYTE_RANKS, tokenizer_dir), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag.

    Rows with a null id are still scored. They cannot have a label, so `held_out` is null.
    """
    score = quality_score(train_quality_model(spark, data_dir))
    return (
        read_table(spark, data_dir, "documents")
        .select("doc_id", _is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality model on the labels in `data_dir`, holding out 20% for evaluation."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
