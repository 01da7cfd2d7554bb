"""Detect and redact PII spans in text."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.columns import let, named, prefix_scan
from tidelog.llm.pii.boosting import margin_sql
from tidelog.llm.pii.candidates import PII_KINDS, candidate_spans
from tidelog.llm.pii.model import SpanModel

_CHUNK_CHARS = 1024


def detect_pii(
    docs_df: DataFrame, model: SpanModel, *, text: str = "text"
) -> DataFrame:
    """Add `spans`: the `start`, `end`, `kind`, `certain` and `probability` of each PII span.

    Offsets are in code points, end exclusive. Spans are sorted by start, then in `PII_KINDS` order.
    All `certain` spans are included, even if they overlap. Other spans are included if their
    probability exceeds their kind's threshold and no other selected span contains them. Null or
    empty text has no spans. Rows are scored independently, and an existing `spans` column is
    replaced.
    """
    passthrough_columns = docs_df.drop("spans").columns
    detected_df = _with_spans(docs_df, passthrough_columns, text, model)
    return detected_df.select("doc.*", "spans")


def redact(docs_df: DataFrame, model: SpanModel, *, text: str = "text") -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share one placeholder. Null texts and texts without PII are unchanged.
    """
    content = F.col("doc")[text]
    redacted = let(
        F.col("spans"),
        lambda spans: F.when(
            F.size(spans) > 0, _replace_spans(content, spans)
        ).otherwise(content),
    )
    return _with_spans(docs_df, docs_df.columns, text, model).select(
        *(
            (redacted if name == text else F.col("doc")[name]).alias(name)
            for name in docs_df.columns
        )
    )


def _with_spans(
    docs_df: DataFrame, columns: list[str], text: str, model: SpanModel
) -> DataFrame:
    """Return each row's `columns` as a `doc` struct, along with its detected `spans`."""
    thresholds = F.create_map(
        *(F.lit(part) for item in model.thresholds.items() for part in item)
    )

    def with_probability(span: Column) -> Column:
        probability = model.calibration.probability(span["margin"])
        return (
            span["candidate"]
            .dropFields("features")
            .withField("probability", probability)
        )

    def is_selected(span: Column) -> Column:
        return span["certain"] | (span["probability"] > thresholds[span["kind"]])

    margin = margin_sql(model.trees, "candidate.features")
    scored = F.expr(
        f"transform(candidates, candidate -> struct(candidate, {margin} AS margin))"
    )
    selected = F.filter(F.transform(scored, with_probability), is_selected)
    sorted_spans = _sort_spans_by(
        _drop_contained_spans(selected),
        lambda span: [
            span["start"],
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
        ],
    )
    return docs_df.select(
        F.struct(*map(named, columns)).alias("doc"),
        candidate_spans(text).alias("candidates"),
    ).select("doc", sorted_spans.alias("spans"))


def _drop_contained_spans(spans: Column) -> Column:
    def drop_contained(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        )

    return let(
        _sort_spans_by(
            spans, lambda span: [span["start"], ~span["certain"], -span["end"]]
        ),
        lambda ordered: let(
            _running_max_end(ordered),
            lambda max_ends: drop_contained(ordered, max_ends),
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace `spans` in `text` with placeholders.

    Seeking to a code point is a linear scan, so substrings are read from fixed-size chunks.
    """

    def build_redacted(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                F.floor(offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            joined_chunks = F.array_join(
                F.slice(chunks, first + 1, last - first + 1), ""
            )
            return F.substr(joined_chunks, start % _CHUNK_CHARS + 1, end - start)

        def build_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            no_overlap = span["start"] >= max_ends[i]
            return F.when(
                no_overlap,
                F.concat(slice_text(max_ends[i], span["start"]), placeholder),
            )

        suffix = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    return let(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0),
        lambda chunks: let(
            _running_max_end(spans), lambda max_ends: build_redacted(chunks, max_ends)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last one."""
    return prefix_scan(spans["end"], F.greatest)


def _sort_spans_by(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    def with_sort_keys(span: Column) -> Column:
        sort_keys = (key.alias(f"key{i}") for i, key in enumerate(key_fn(span)))
        return F.struct(*sort_keys, span.alias("span"))

    return F.sort_array(F.transform(spans, with_sort_keys))["span"]
