"""Strict parsing and compact serialization of flat JSON objects using only built-in expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Extra field in the parsed struct, populated when the JSON is malformed.
CORRUPT_RECORD_FIELD = "_broken"

# By default, Spark's parser accepts some malformed JSON and rejects some large values.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"


def is_null_literal(text: Column) -> Column:
    """Return whether `text` is the JSON literal null."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}null{_WHITESPACE_PATTERN}\z")


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or contains only whitespace."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\z")


def starts_with_object(text: Column) -> Column:
    """Return whether `text` starts with an opening brace, ignoring leading whitespace."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\{{")


def parse_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse the named fields into a struct of strings, plus `CORRUPT_RECORD_FIELD`.

    For duplicate keys, the last value is kept.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*names, CORRUPT_RECORD_FIELD)]
    )
    return F.from_json(
        text,
        schema,
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD},
    )


def parse_entries(text: Column) -> Column:
    """Parse top-level fields into (key, value) string pairs, preserving order and duplicates."""
    return F.map_entries(F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS))


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string, including field names, with a space.

    Spark parses the string "[1]" and the array [1] to the same text. After marking, only the
    string starts with a space. The space inserted after a closing quote is insignificant
    whitespace, so marking does not affect whether a document is valid.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def marked_name(name: str) -> str:
    """Return a field name as it appears in the output of `mark_strings`."""
    return f" {name}"


def json_type(marked_value: Column) -> Column:
    """Return the JSON type of a value parsed as a string from the output of `mark_strings`."""
    first_char = F.substring(marked_value, 1, 1)
    return (
        F.when(marked_value.isNull(), "null")
        .when(first_char == " ", "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def to_compact_json(fields: dict[str, Column]) -> Column:
    """Serialize `fields` as a compact JSON object, preserving field order and nulls."""
    struct_col = F.struct(*(value.alias(name) for name, value in fields.items()))
    return F.to_json(struct_col, {"ignoreNullFields": "false"})
