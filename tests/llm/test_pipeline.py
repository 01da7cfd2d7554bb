"""Test the corpus pipeline end to end. The injected email address is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_rows
from tidelog.llm.queries import WORD_TOKENIZER, vocabulary_file


def test_pipeline_deduplicates_filters_and_redacts(spark, larger_sample_dir, tmp_path):
    table = pq.read_table(f"{larger_sample_dir}/documents.parquet")
    texts = dict(read_rows(larger_sample_dir, "documents", "doc_id", "text"))
    labels = read_rows(larger_sample_dir, "labels", "doc_id", "quality")
    high_quality_texts = [
        texts[doc_id]
        for doc_id, label in labels
        if label == 1 and len(texts[doc_id]) > 2000
    ]
    clean_text, pii_base_text = (
        high_quality_texts[i][:1000] + high_quality_texts[i + 1][-1000:] for i in (0, 2)
    )
    injected_docs = {
        -1: f"{clean_text} ",
        -2: clean_text,
        9001: f"{clean_text} Added.",
        -3: f"{pii_base_text} Mail ann@mail.example.com now.",
        -4: next(texts[doc_id] for doc_id, label in labels if label == 0) + "!",
    }
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in injected_docs.items()]
    injected_table = pa.Table.from_pylist(rows, table.schema)
    pq.write_table(
        pa.concat_tables([table, injected_table]), tmp_path / "documents.parquet"
    )
    (tmp_path / "labels.parquet").symlink_to(f"{larger_sample_dir}/labels.parquet")

    chunks = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert {chunk.doc_id for chunk in chunks} & injected_docs.keys() == {-1, -3}
    assert len({chunk.doc_id for chunk in chunks}) > 0.7 * len(texts)
    tokenizer = Tokenizer.from_file(vocabulary_file(WORD_TOKENIZER))
    expected_suffix = np.array(
        [*tokenizer.encode("Mail [EMAIL] now.").ids, 1], "<u4"
    ).tobytes()
    assert b"".join(chunk.ids for chunk in chunks if chunk.doc_id == -3).endswith(
        expected_suffix
    )


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, sample_dir):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "a"), (None, "no id")]
    docs_df = create_documents_df(spark, rows, "score kept spans start")
    *filter_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    for _, stage in filter_stages:
        filtered_df = stage(spark, docs_df, sample_dir)
        assert filtered_df.dtypes == docs_df.dtypes
        assert {row[:2] for row in filtered_df.collect()} <= set(rows)
    assert packing_stage(spark, docs_df, sample_dir).filter("start = 0").count() == len(
        rows
    )


def test_empty_tables_produce_no_chunks(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
