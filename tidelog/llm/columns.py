"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def null_to_empty(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, replacing null with empty bytes."""
    return null_to_empty(name).cast("binary")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it.

    Otherwise, an expression used inside a higher-order function is re-evaluated for each element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 running results of an associative `combine` over n integers, starting at 0.

    Appending to an array copies it, so long arrays are scanned in blocks.
    """

    def scan_block(block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(F.lit(0)).cast("array<int>"),
            lambda acc, value: F.array_append(
                acc, combine(F.element_at(acc, -1), value)
            ),
        )

    def split_and_scan(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(array) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: scan_block(F.slice(array, start, _SCAN_BLOCK_SIZE))
        )

    def flatten_with_offsets(blocks: Column, offsets: Column) -> Column:
        def apply_offset(block: Column, index: Column) -> Column:
            local_scan = F.slice(block, 1, _SCAN_BLOCK_SIZE)
            return F.transform(local_scan, lambda value: combine(offsets[index], value))

        return F.flatten(F.transform(blocks, apply_offset))

    def merge_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.element_at(block, -1))
        return let(
            scan_block(totals), lambda offsets: flatten_with_offsets(blocks, offsets)
        )

    return let(let(values, split_and_scan), merge_blocks)
