"""Synthetic documents and helpers for the corpus tests."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.records import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "It's  a\u00a0Test,\n\n  isn't it?  \x1c\x85 1234 ΟΔΟΣ İi e\u0301 \u0301x ÀÉÎ'S",
    "日本語のテキスト 🙂🙂 \x00 <|endoftext|> x<|endoftext|>y",
    "x" * 30_000,
    "lorem ipsum " * 10_000,
]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], extra_names: str = ""
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows.

    Adds a column for each space-separated name in `extra_names` to test for name collisions, plus
    one whose name needs escaping.
    """
    extra_columns = (
        F.lit("extra").alias(name) for name in [*extra_names.split(), "odd.`name"]
    )
    return create_df(spark, rows, "doc_id bigint, text string").select(
        "*", *extra_columns
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def expected_components(ids: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    """Map each ID to the lowest ID in its connected component, using union-find."""
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in ids}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
