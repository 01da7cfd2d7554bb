"""Test PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    get_executed_plan,
    read_rows,
)
from tests.records import create_df
from tidelog.llm.pii.examples import generate_annotated_sentences
from tidelog.llm.pii.model import ANNOTATED_SCHEMA, default_span_model, fit_span_model
from tidelog.llm.pii.redaction import detect_pii, redact
from tidelog.llm.queries import pii_findings


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_terms = (
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
    )
    return (
        14 <= len(extract_digits(match)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def expected_certain_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return default_span_model(spark)


def test_certain_spans_match_reference_rules(spark, model):
    parts = [
        "a@b.cc",
        "x",
        "@",
        ".",
        "+",
        "-",
        "_",
        " ",
        "\n",
        "🙂",
        "1.2.3.4",
        "0255",
        "256",
        "7",
    ]
    parts += [
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "+4222222222222220",
        "(",
        ".x",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)]
    texts.append("".join(rng.choices(parts, k=6000)))
    for row in detect_pii(
        create_documents_df(spark, list(enumerate(texts))), model
    ).collect():
        actual = [
            (span.kind, span.start, span.end) for span in row.spans if span.certain
        ]
        assert actual == expected_certain_spans(row.text), row.text


def test_model_is_accurate_on_held_out_sentences(spark, model):
    held_out_rows = [
        tuple(row.values()) for row in generate_annotated_sentences(1500, seed=99)
    ]
    annotated_df = create_df(spark, held_out_rows, ANNOTATED_SCHEMA).withColumnRenamed(
        "spans", "marked"
    )
    rows = detect_pii(annotated_df, model).collect()
    is_correct = [
        [span[:3] for span in row.spans] == list(map(tuple, row.marked)) for row in rows
    ]
    assert sum(is_correct) > 0.97 * len(rows)


def test_redaction_uses_context_and_preserves_non_pii_text(spark, model):
    hex_string = "3f2a9c1b" * 5
    expected_redactions = {
        "é mail ann@mail.example.com or 🙂 +1 (555) 010-9999.": "é mail [EMAIL] or 🙂 [PHONE].",
        f'token = "{hex_string}" from commit {hex_string}': f'token = "[SECRET]" from commit {hex_string}',
        "born 1984-03-12, published 1984-03-12": "born [BIRTH_DATE], published 1984-03-12",
        "write to ann [at] example [dot] org": "write to [EMAIL]",
        "root@10.0.0.1 10.0.0.2": "[EMAIL] [IP]",
        "ü" * 3000 + " a@b.cc" * 2000 + " end": "ü" * 3000 + " [EMAIL]" * 2000 + " end",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "order 4111111111111112 of version 4.0.",
        "7" * 100_000,
        "1 " * 50_000,
    ]
    texts = [*expected_redactions, *non_pii_texts, *expected_redactions]
    docs_df = create_documents_df(
        spark, [(None, text) for text in texts], "spans doc candidates candidate"
    )
    redacted_df = redact(docs_df, model)

    assert redacted_df.columns == docs_df.columns
    assert not re.search("Python|Pandas|Arrow|Exchange", get_executed_plan(redacted_df))
    assert [row.text for row in redacted_df.collect()] == [
        expected_redactions.get(text, text) for text in texts
    ]


def test_untrained_model_detects_only_certain_spans(spark):
    untrained_model = fit_span_model(create_df(spark, [(None, None)], ANNOTATED_SCHEMA))
    docs_df = create_documents_df(spark, [(1, "a@b.cc born 1984-03-12")])
    assert redact(docs_df, untrained_model).first().text == "[EMAIL] born 1984-03-12"
    assert redact(create_documents_df(spark, []), untrained_model).collect() == []


def test_sample_document_findings_match_reference_rules(spark, larger_sample_dir):
    texts = dict(read_rows(larger_sample_dir, "documents", "doc_id", "text"))
    rows = pii_findings(spark, larger_sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = expected_certain_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
