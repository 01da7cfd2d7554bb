"""Decode raw log records into typed rows, and encode typed rows as log records.

Decoding assigns each record one of three statuses. The distinction matters: a null payload is a
tombstone that deletes its key from a table, while a corrupt one must leave the table unchanged.
"""

import functools
import operator
import re
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions import json_text
from tidelog.topics import LOG_COLUMNS, LOG_SCHEMA, Field, Topic

OK = "ok"
NULL = "null"
CORRUPT = "corrupt"

REJECT_SCHEMA = f"{LOG_SCHEMA}, reason string"

# Listed individually because the JVM matches a list of characters faster than a range.
_CONTROL_CHARACTERS = "".join(rf"\x{code:02x}" for code in range(0x20))


class OnMalformed(StrEnum):
    """How a job handles a corrupt payload."""

    SKIP = "skip"
    FAIL = "fail"


def decode(
    log_df: DataFrame, topic: Topic, on_malformed: str = OnMalformed.SKIP
) -> DataFrame:
    """Add `status`, `reason` and one column per declared field to a batch or streaming log.

    A payload is `null` if it is missing or the JSON literal null, `ok` if it is a well-formed
    object whose declared fields match the schema, and `corrupt` otherwise, with the error in
    `reason`. Undeclared fields are ignored, and duplicate fields use the last value. Fields are
    null unless the status is `ok`.

    With `OnMalformed.FAIL`, a corrupt record fails the job with an error giving its log position.
    """
    intermediate_columns, output_columns = _build_decoder_columns(
        topic, OnMalformed(on_malformed)
    )
    parsed_df = log_df
    for name, column in intermediate_columns.items():
        parsed_df = parsed_df.withColumn(name, column)
    return parsed_df.select(*log_df.columns, *output_columns)


def encode(df: DataFrame, topic: Topic, key: str) -> DataFrame:
    """Set `topic`, `record_key` and a JSON `payload` from the topic's columns in `df`."""
    payload = json_text.to_compact_json(
        {f.json_name: F.col(f.column) for f in topic.fields}
    )
    return df.withColumns(
        {"topic": F.lit(topic.name), "record_key": F.col(key), "payload": payload}
    )


def has_status(*statuses: str) -> Column:
    """Check whether a decoded record has one of `statuses`."""
    return F.col("status").isin(*statuses)


def is_change() -> Column:
    """Check whether a decoded changelog record is an upsert or a delete."""
    return F.col("record_key").isNotNull() & has_status(OK, NULL)


def get_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return corrupt records with the position, raw payload and reason needed to repair them."""
    return decoded_df.filter(has_status(CORRUPT)).select(*LOG_COLUMNS, "reason")


def drop_valid_payloads(decoded_df: DataFrame) -> DataFrame:
    """Keep raw payloads only for corrupt records, making the result much cheaper to persist."""
    return decoded_df.withColumn(
        "payload", F.when(has_status(CORRUPT), F.col("payload"))
    )


def is_canonical_json(payload: Column, topic: Topic) -> Column:
    """Check for compact JSON with the declared fields in order and no nulls or escapes.

    Nearly all payloads have this form. A single regex validates them, so they skip the JSON parser.
    """
    return (
        payload.rlike(_canonical_json_pattern(topic)) & F.is_valid_utf8(payload)
    ).eqNullSafe(True)


@functools.cache
def _build_decoder_columns(
    topic: Topic, on_malformed: OnMalformed
) -> tuple[dict[str, Column], list[Column]]:
    """Build the intermediate columns, in dependency order, and the decoded output columns."""
    payload = F.col("payload")
    needs_parser = ~F.col("_plain")
    json_names = [field.json_name for field in topic.fields]
    raw_fields = json_text.parse_fields(payload, json_names)
    has_ambiguous_type = functools.reduce(
        operator.or_, map(_is_type_ambiguous, topic.fields)
    )
    marked_fields = json_text.parse_fields(
        json_text.mark_strings(payload),
        [json_text.marked_name(name) for name in json_names],
    )
    intermediate_columns = {
        "_plain": is_canonical_json(payload, topic),
        "_text": F.when(
            needs_parser & json_text.starts_with_object(payload), raw_fields
        ),
        "_marked": F.when(has_ambiguous_type, marked_fields),
        "_reason": F.when(needs_parser, _corruption_reason(topic)),
        # Catalyst would inline the whole parse into each downstream filter on a decoded column. A
        # generator blocks that pushdown, while filters on envelope columns still reach the scan.
        "_parsed": F.explode_outer(
            F.when(needs_parser, F.array(_decode_parsed_payload(topic, on_malformed)))
        ),
    }
    parsed = F.col("_parsed")
    field_columns = (
        F.when(parsed.isNull(), _extract_canonical_field(payload, field))
        .otherwise(parsed[field.column])
        .alias(field.column)
        for field in topic.fields
    )
    status = F.coalesce(parsed["status"], F.lit(OK)).alias("status")
    return intermediate_columns, [
        status,
        parsed["reason"].alias("reason"),
        *field_columns,
    ]


def _decode_parsed_payload(topic: Topic, on_malformed: OnMalformed) -> Column:
    """Return a struct of the decoded columns for a payload handled by the JSON parser."""
    reason = F.col("_reason")
    on_corrupt = F.lit(CORRUPT)
    if on_malformed is OnMalformed.FAIL:
        message = "malformed record in %s at shard %d, seq %d: %s"
        on_corrupt = F.raise_error(
            F.format_string(message, F.lit(topic.name), "shard", "seq", reason)
        )
    status = (
        F.when(reason.isNotNull(), on_corrupt)
        .when(F.isnull("_text"), NULL)
        .otherwise(OK)
    )
    field_columns = (
        F.when(reason.isNull(), _text(field).try_cast(field.data_type)).alias(
            field.column
        )
        for field in topic.fields
    )
    return F.struct(status.alias("status"), reason.alias("reason"), *field_columns)


def _canonical_json_pattern(topic: Topic) -> str:
    def value_pattern(field: Field) -> str:
        if field.is_integer:
            return r"(?:0|[1-9][0-9]{0,17})"
        if field.allowed:
            return '"(?:{})"'.format("|".join(map(re.escape, field.allowed)))
        return rf'"[^"\\{_CONTROL_CHARACTERS}]*+"'

    members = ",".join(
        f'"{re.escape(field.json_name)}":{value_pattern(field)}'
        for field in topic.fields
    )
    return rf"\A\{{{members}\}}\z"


def _extract_canonical_field(payload: Column, field: Field) -> Column:
    if field.is_integer:
        digits = F.regexp_extract(
            payload, rf'"{re.escape(field.json_name)}":([0-9]+)', 1
        )
        return digits.cast(field.data_type)
    suffix = F.substring_index(payload, f'"{field.json_name}":"', -1)
    return F.substring_index(suffix, '"', 1)


def _text(field: Field) -> Column:
    return F.col("_text")[field.json_name]


def _is_type_ambiguous(field: Field) -> Column:
    """Check whether the field's text alone is insufficient to validate its JSON type."""
    text = _text(field)
    return (
        text.isNotNull()
        if field.is_integer
        else text.startswith("{") | text.startswith("[")
    )


def _corruption_reason(topic: Topic) -> Column:
    """Return the reason a parsed payload is corrupt, or null if it is valid."""
    payload = F.col("payload")
    return (
        F.when(payload.isNull() | json_text.is_null_literal(payload), None)
        .when(~F.is_valid_utf8(payload), "payload is not UTF-8")
        .when(json_text.is_blank(payload), "payload is empty")
        .when(F.isnull("_text"), "payload is not a JSON object")
        .when(
            F.col("_text")[json_text.CORRUPT_RECORD_FIELD].isNotNull(),
            "payload is not well-formed JSON",
        )
        .otherwise(F.coalesce(*map(_field_validation_error, topic.fields)))
    )


def _field_validation_error(field: Field) -> Column:
    """Return an error message if the field's value violates its declaration, otherwise null."""
    text = _text(field)
    is_string = F.col("_marked")[json_text.marked_name(field.json_name)].startswith(" ")
    if field.allowed:
        is_invalid = ~text.isin(*field.allowed)
        expected = " or ".join(field.allowed)
    elif field.is_integer:
        cast_failed = text.isNotNull() & text.try_cast("bigint").isNull()
        is_invalid = is_string | cast_failed
        expected = "a 64-bit integer"
    else:
        is_invalid = _is_type_ambiguous(field) & ~is_string
        expected = "a single value"
    return F.when(is_invalid, f"{field.json_name} is not {expected}")
