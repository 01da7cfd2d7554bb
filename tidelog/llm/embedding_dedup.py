"""Near-duplicate detection for embeddings, using one HNSW index per shard.

Identical vectors are deduplicated, and each label's vectors are hash-partitioned into shards of
bounded size. One task per shard builds its index. Each index is then queried with its own vectors
and those of every later shard with the same label, one task per shard pair, so each vector pair is
covered exactly once. A task measures its recall against brute force and doubles the beam width
until it meets the target. It verifies each match in double precision and emits one row per vector
rather than one per matching pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.columns import named
from tidelog.llm.groups import assign_component_ids
from tidelog.llm.hnsw import BLOCK_SIZE, Graph, paired_dot_products
from tidelog.operators.broadcast import broadcast_if_small
from tidelog.scratch import materialize

# Graph search runs in single precision, so its threshold is lowered by this margin.
_ROUNDING_TOLERANCE = 1e-4
_SHARD_SCHEMA = (
    "block bigint, shard bigint, nodes array<bigint>, copies array<bigint>, vectors binary, "
    "layers array<binary>"
)


@dataclass(frozen=True)
class SearchConfig:
    """HNSW index construction and search parameters.

    A task holds two shards of about `shard_rows` vectors each, plus one byte per vector pair. It
    measures recall on `audit_queries` sample queries and widens `beam` to reach `min_recall`.
    """

    shard_rows: int = 8192
    degree: int = 16
    beam: int = 32
    audit_queries: int = 256
    min_recall: float = 0.95

    def __post_init__(self) -> None:
        if not 2 <= self.degree <= self.beam:
            raise ValueError(
                "the degree must be at least 2, and the beam at least the degree"
            )


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float,
    config: SearchConfig = SearchConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Return `key`, `n_links`, `component_id` and `kept` for each input row.

    Two rows match if they have the same label and vector dimension and their cosine similarity is
    at least `threshold`. With `label=None`, all rows are compared. A row never matches if its label
    is null, or if its vector is null, empty, all zeros or contains a null or non-finite element.

    `n_links` counts the other rows that match directly, `component_id` is the minimum key in the
    connected component, and `kept` flags one row with that key. Fully identical rows are treated
    like any other duplicates, null keys sort last, and other columns are ignored.
    """
    vector_col = F.col("vector")
    is_finite = F.forall(
        vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists(vector_col, lambda x: x != 0)
    )
    digest = F.struct(
        *(F.xxhash64(F.lit(salt), "label", vector_col).alias(salt) for salt in "ab")
    )
    input_df = materialize(
        df.select(named(key), named(label) if label else F.lit(0), named(vector))
        .toDF("id", "label", "vector")
        .withColumns(
            {"digest": F.when(is_valid, digest), "row": F.monotonically_increasing_id()}
        )
    )
    distinct_df = materialize(
        input_df.filter(F.col("digest").isNotNull())
        .groupBy("digest", "label", "vector")
        .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
    )
    matches = materialize(
        _query_shards(_build_shards(distinct_df, config), threshold, config)
    )

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    nodes = distinct_df.join(degrees, "node", "left").select(
        "digest", "node", n_links.alias("links")
    )
    members = input_df.join(nodes, "digest", "left").select(
        "id",
        "row",
        F.coalesce("node", "row").alias("node"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )
    groups = assign_component_ids(members, matches.select("node", "root"))
    return groups.select(F.col("id").alias(key), "n_links", "component_id", "kept")


def _build_shards(distinct_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Build the indexes, one row per shard. `block` identifies a label and vector dimension."""

    def build_index(table: pa.Table) -> pa.Table:
        table = table.sort_by("ticket")
        flat_values = table["vector"].combine_chunks().flatten().to_numpy()
        vectors = flat_values.astype(np.float64).reshape(len(table), -1)
        # Scaling by a power of two prevents overflow when squaring and preserves cosine similarity.
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        graph = Graph.build(_normalize(vectors), config.degree, config.beam)
        shard = {name: table[name][:1] for name in ("block", "shard")} | {
            "nodes": [table["node"].to_numpy()],
            "copies": [table["copies"].to_numpy()],
            "vectors": [vectors.tobytes()],
            "layers": [[layer.tobytes() for layer in graph.layers]],
        }
        return pa.table(shard)

    with_dimensions = distinct_df.withColumn("dimensions", F.size("vector"))
    blocks = (
        with_dimensions.groupBy("label", "dimensions")
        .count()
        .filter("count > 1")
        .withColumn("block", F.monotonically_increasing_id())
    )
    shard_id = F.pmod("digest.a", F.ceil(F.col("count") / config.shard_rows))
    return materialize(
        with_dimensions.join(broadcast_if_small(blocks), ["label", "dimensions"])
        .withColumns({"shard": shard_id, "ticket": F.col("digest.b")})
        .select("block", "shard", "ticket", "node", "copies", "vector")
        .repartition(_num_partitions(distinct_df), "block", "shard")
        .groupBy("block", "shard")
        .applyInArrow(build_index, _SHARD_SCHEMA)
    )


def _query_shards(
    shards: DataFrame, threshold: float, config: SearchConfig
) -> DataFrame:
    """Return each matched `node`, its component `root` and its `links` count, per shard pair."""

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, queries in zip(batch["index"], batch["queries"]):
                pair_search = _ShardPairSearch(
                    _Shard(index), _Shard(queries), threshold, config
                )
                yield pa.record_batch(
                    list(pair_search.summary()), ["node", "root", "links"]
                )

    shard_columns = ["shard", "nodes", "copies", "vectors"]
    index_shards = shards.select(
        "block", "shard", F.struct(*shard_columns, "layers").alias("index")
    )
    query_shards = shards.select(
        "block",
        F.struct(*shard_columns).alias("queries"),
        F.explode(F.sequence(F.lit(0), "shard")),
    ).toDF("block", "queries", "shard")
    return (
        query_shards.join(index_shards.hint("merge"), ["block", "shard"])
        .repartition(_num_partitions(shards), "block", "shard", "queries.shard")
        .select("index", "queries")
        .mapInArrow(search_pairs, "node bigint, root bigint, links bigint")
    )


class _Shard:
    """A shard deserialized into NumPy arrays."""

    def __init__(self, record: pa.StructScalar) -> None:
        self._stored = record
        self.number = record["shard"].as_py()
        self.nodes = record["nodes"].values.to_numpy()
        self.copies = record["copies"].values.to_numpy()
        self.vectors = np.frombuffer(record["vectors"].as_py()).reshape(
            len(self.nodes), -1
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.units = _normalize(self.vectors)

    def graph(self, degree: int) -> Graph:
        layers = (
            np.frombuffer(layer, np.int32) for layer in self._stored["layers"].as_py()
        )
        return Graph(self.units, [layer.reshape(-1, 2 * degree) for layer in layers])


class _ShardPairSearch:
    """Searches one shard's index with query vectors from the same shard or another."""

    def __init__(
        self, index: _Shard, queries: _Shard, threshold: float, config: SearchConfig
    ) -> None:
        self.index = index
        self.queries = queries
        self.threshold = threshold
        self.search = config
        self.graph = index.graph(config.degree)
        self.at_home = index.number == queries.number

    def summary(self) -> np.ndarray:
        """Return a 3-row array of matched nodes, their component roots and matching row counts."""
        beam = self._audited_beam()
        num_queries = len(self.queries.nodes)
        adjacency = np.zeros((num_queries, len(self.index.nodes)), bool)
        for query_ids in np.array_split(
            np.arange(num_queries), 1 + num_queries // BLOCK_SIZE
        ):
            adjacency[query_ids] = self._find(query_ids, beam)[0]
        if self.at_home:
            adjacency |= adjacency.T
            np.fill_diagonal(adjacency, False)
        out_degrees = np.einsum("ij,j->i", adjacency, self.index.copies)
        in_degrees = np.einsum("ij,i->j", adjacency, self.queries.copies) * (
            not self.at_home
        )
        if self.at_home:
            np.fill_diagonal(adjacency, out_degrees > 0)
        nodes = np.concatenate([self.queries.nodes, self.index.nodes])
        roots = self.queries.nodes[np.concatenate(_bipartite_components(adjacency))]
        degrees = np.concatenate([out_degrees, in_degrees])
        return np.stack([nodes, roots, degrees])[:, degrees > 0]

    def _audited_beam(self) -> int:
        """Double the beam width until a sample meets the recall target, and return that width.

        Matches may be too rare to estimate recall from, so queries without a match are scored on
        their nearest neighbour, which is at least as hard to find. The vectors are in random order,
        so a prefix is a random sample.
        """
        sample = np.arange(min(self.search.audit_queries, len(self.queries.nodes)))
        cosines = self.queries.vectors[sample] @ self.index.vectors.T
        cosines /= np.outer(self.queries.norms[sample], self.index.norms)
        if self.at_home:
            cosines[sample, sample] = -np.inf
        true_matches = cosines >= self.threshold
        unmatched = ~true_matches.any(axis=1)
        beam = self.search.beam
        while beam < len(self.index.nodes):
            matches, candidates = self._find(sample, beam)
            match_recall = (matches & true_matches).sum(axis=1)[
                ~unmatched
            ] / true_matches.sum(axis=1)[~unmatched]
            has_nearest = (candidates == cosines.argmax(axis=1)[:, None]).any(axis=1)[
                unmatched
            ]
            recalls = [
                scores.mean() for scores in (match_recall, has_nearest) if len(scores)
            ]
            if min(recalls, default=1) >= self.search.min_recall:
                break
            beam *= 2
        return beam

    def _find(self, query_ids: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the mask of verified matches and the beam candidates for a batch of queries."""
        unit_vectors = self.queries.units[query_ids]
        num_nodes = len(self.index.nodes)
        min_cosine = self.threshold - _ROUNDING_TOLERANCE
        if beam < num_nodes:
            candidates, cosines = self.graph.nearest(unit_vectors, beam)
            seeds = np.zeros((len(query_ids), num_nodes), bool)
            is_similar = cosines >= min_cosine
            seeds[np.nonzero(is_similar)[0], candidates[is_similar]] = True
            if self.at_home:
                seeds[np.arange(len(query_ids)), query_ids] = True
            matches = self.graph.flood(unit_vectors, seeds, min_cosine)
        else:
            # The beam covers the whole shard, so use brute force.
            candidates = np.arange(num_nodes)[None]
            matches = unit_vectors @ self.index.units.T >= min_cosine
        row, node = np.nonzero(matches)
        products = paired_dot_products(
            self.queries.vectors, self.index.vectors, query_ids[row], node
        )
        norms = self.queries.norms[query_ids[row]] * self.index.norms[node]
        matches[row, node] = products / norms >= self.threshold
        return matches, candidates


def _bipartite_components(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column with its connected component's first row, or -1 if isolated."""
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in np.flatnonzero(adjacency.any(axis=1)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _num_partitions(df: DataFrame) -> int:
    """Return an explicit partition count so AQE does not coalesce small, CPU-heavy partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
