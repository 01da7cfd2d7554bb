"""An exact self-join of texts by the Jaccard similarity of their word shingles.

1. Identical sets are collapsed into one node. A set with too many shingles that no other set has
   can link with nothing. Counting a slice of all shingles proves that for most sets.
2. The shingles of the remaining sets are ordered, rarest first. Two similar sets share at least
   two shingles of short prefixes in that order.
3. Where only groups are wanted, each set is first compared with one pivot. That ties a large group
   of near copies together in linear work, and pairs within a group are never looked at again.
4. The rest is a size-aware overlap join (Deng et al., Overlap Set Similarity Joins with Theoretical
   Guarantees, 2018). Sets with short prefixes enumerate their subsets of two shingles and meet on
   those. Sets with long ones scan the inverted lists of their shingles and count. The boundary
   between the two is the one with the least estimated cost.
5. Every candidate pair is verified on its whole sets.

Words are the runs between ASCII white space, with A to Z lower-cased. A text with fewer words than
a shingle has one shingle. A null text, or one without words, has none and is similar to nothing.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tidelog.llm.columns import named, to_utf8_bytes
from tidelog.llm.groups import (
    filter_kept_rows,
    assign_component_ids,
    row_hash,
    with_group_id,
)
from tidelog.llm.tasks import flat_map_rows
from tidelog.llm.words import shingle_set, split_words, word_hashes
from tidelog.llm.workspace import Materializer, scratch_tables
from tidelog.operators.broadcast import broadcast_if_small
from tidelog.scratch import materialize

# The slice of the hash range that is counted first holds this many times as many of a set's
# shingles as the set may have to itself. Any slice gives the same result.
_SLICE_MARGIN = Fraction(8, 5)
# A prefix longer than this is always scanned. That bounds the table of costs.
_MAX_LIGHT_PREFIX_LENGTH = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingles of `words` words, and the least Jaccard similarity of two linked texts."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold lies above 0 and up to 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def shingles(self, text: bytes) -> np.ndarray:
        return shingle_set(word_hashes(split_words(text)), self.words)

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Whether sets of these sizes with this overlap are linked."""
        union = size + other_size - overlap
        return overlap * self.ratio.denominator >= union * self.ratio.numerator


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    boundary: int | None = None,
) -> DataFrame:
    """For each row its `key`, `n_shingles`, `component_id`, `kept` and `row_hash`.

    `component_id` is the least key reachable by links, and `kept` marks one row with that key.
    Repeated rows are copies like any others, a null key counts as the greatest, and other columns
    are ignored. `boundary` overrides the longest prefix that enumerates subsets.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, key, text, similarity, store)
        to_pivots = join.verified(join.pivots())
        grouped = with_group_id(
            join.entries, to_pivots.withColumnRenamed("other", "component")
        )
        links = to_pivots.union(
            join.verified(join.candidates(store(grouped), boundary))
        )
        groups = assign_component_ids(join.members, links.select("node", "other"))
    own = F.col("id").alias(key), F.col("size").alias("n_shingles")
    return groups.select(*own, "component_id", "kept", "row_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """`docs` with only the row that `near_duplicate_groups` keeps of each group."""
    return filter_kept_rows(
        docs, find_near_duplicates(docs, similarity, key=key, text=text), key, text
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    boundary: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Every link between different sets, and the set of every row.

    The links are `set_id`, `other_set_id` and `jaccard`, each once. The rows are `key` and
    `set_id`. A group of n near copies has up to n²/2 links; `near_duplicate_groups` avoids those.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _SimilarityJoin(docs, key, text, similarity, store)
        apart = join.entries.withColumn("group", F.col("node"))
        links = join.verified(join.candidates(apart, boundary))
        return (
            materialize(links.toDF("set_id", "other_set_id", "jaccard")),
            materialize(join.members.select("id", "node").toDF(key, "set_id")),
        )


class _SimilarityJoin:
    """The tables of one join: rows with their nodes, the sets that may link, and their prefixes."""

    def __init__(
        self,
        docs: DataFrame,
        key: str,
        text: str,
        similarity: SimilarityConfig,
        store: Materializer,
    ) -> None:
        self.similarity, self.store = similarity, store
        texts = docs.select(named(key), row_hash(key, text), to_utf8_bytes(text))
        texts = texts.toDF("id", "row_hash", "text")
        sliced = store(self._sliced(texts))

        rows = sliced.drop("slice")
        nodes = store(
            rows.filter("size > 0").groupBy("digest").agg(F.min("row").alias("node"))
        )
        self.members = store(
            rows.join(nodes, "digest", "left").withColumn(
                "node", F.coalesce("node", "row")
            )
        )
        self.sets = store(self._whole_sets(texts, self._able_to_link(sliced)))
        self.entries = store(self._prefix_entries())

    def pivots(self) -> DataFrame:
        """For each node the most typical `other` that leads one of its lists, and is more so."""
        pivot = F.max(F.struct("typicality", "node", "size", "reach")).alias("pivot")
        eligible = self.entries.filter(self._can_be_smaller())
        leaders = self.store(eligible.groupBy("shingle").agg(pivot))
        is_ahead = F.struct("pivot.typicality", "pivot.node") > F.struct(
            "typicality", "node"
        )
        return (
            self.entries.join(leaders, "shingle")
            .filter(is_ahead & self._within_reach("", "pivot."))
            .groupBy("node")
            .agg(F.max("pivot")["node"].alias("other"))
        )

    def candidates(self, entries: DataFrame, boundary: int | None) -> DataFrame:
        """Pairs of nodes whose `group` differs and whose prefixes share enough."""
        item = F.struct("position", "shingle", "reach", "outsider")
        prefixes = self.store(
            self._in_mixed_lists(entries)
            .groupBy("node", "size", "group")
            .agg(F.sort_array(F.collect_list(item)).alias("prefix"))
            .filter((F.size("prefix") >= 2) | self._links_by_one_shingle())
        )
        if boundary is None:
            boundary = choose_prefix_boundary(prefixes)
        is_light = (F.size("prefix") <= boundary) & ~self._links_by_one_shingle()
        of_set = ["node", "size", "group"]

        subsets = (
            prefixes.filter(is_light)
            .select("*", F.posexplode("prefix").alias("at", "second"))
            .select(
                *of_set,
                "second",
                F.explode(F.slice("prefix", 1, F.col("at"))).alias("first"),
            )
            .withColumn("shingle", F.xxhash64("first.shingle", "second.shingle"))
            .select(*of_set, "shingle", "second.reach", "first.outsider")
        )
        by_subsets = self._meetings(subsets.filter("outsider"), subsets)

        listed = prefixes.select(*of_set, is_light.alias("light"), F.inline("prefix"))
        by_scans = self._meetings(
            listed.filter("outsider AND NOT light"), listed
        ).union(
            self._meetings(
                listed.filter("NOT outsider AND NOT light"),
                listed.filter("outsider AND light"),
            )
        )
        enough = F.bool_or("decisive") | (F.min("shingle") != F.max("shingle"))
        return (
            by_scans.union(by_subsets.withColumn("decisive", F.lit(True)))
            .groupBy("node", "other")
            .agg(enough.alias("enough"))
            .filter("enough")
            .drop("enough")
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Those pairs of `node` and `other` that are linked, with their similarity."""
        others = self.sets.toDF("other", "other_shingles")
        size = F.size("shingles").cast("bigint")
        other_size = F.size("other_shingles")
        # Behind a generator the intersection is computed once, not again for the filter.
        shared = F.array(
            F.size(F.array_intersect("shingles", "other_shingles")).cast("bigint")
        )
        overlap = F.col("overlap")
        return self.store(
            self.store(pairs)
            .join(self.sets, "node")
            .join(others, "other")
            .withColumn("overlap", F.explode_outer(shared))
            .filter(self.similarity.suffices(overlap, size, other_size))
            .select(
                "node",
                "other",
                (overlap / (size + other_size - overlap)).alias("jaccard"),
            )
        )

    def _sliced(self, texts: DataFrame) -> DataFrame:
        """Each row's set as its size, its digest and the `slice` of it with the least hashes."""
        similarity = self.similarity
        share = min(_SLICE_MARGIN * (1 - similarity.ratio), 1)
        highest = math.floor(share * (2**64 - 1)) - 2**63

        def compute(content: bytes) -> list[tuple]:
            shingles = similarity.shingles(content)
            digest = xxh3_128_digest(shingles.tobytes())
            return [(len(shingles), digest, shingles[: shingles.searchsorted(highest)])]

        outputs = "size bigint, digest binary, slice array<bigint>"
        sliced = flat_map_rows(texts, [F.col("text")], compute, outputs, drop=["text"])
        return sliced.withColumn("row", F.monotonically_increasing_id())

    def _able_to_link(self, sliced: DataFrame) -> DataFrame:
        """One member of each node, unless its slice already has too many shingles of its own."""
        copies = broadcast_if_small(self.members.filter("row != node").select("row"))
        own = (
            sliced.join(copies, "row", "left_anti")
            .select("row", F.explode("slice").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("sets"), F.min("row").alias("row"))
            .filter("sets = 1")
            .groupBy("row")
            .agg(F.count("*").alias("own"))
        )
        shared = F.col("size") - F.zeroifnull("own")
        return (
            self.members.filter("row = node AND size > 0")
            .join(own, "row", "left")
            .filter(self.similarity.suffices(shared, F.col("size"), shared))
        )

    def _prefix_entries(self) -> DataFrame:
        """One row per set and shingle of its prefix that another set has too.

        `reach` is the most that the set can share with another if this is one of their first two
        common shingles. `typicality` is the higher, the more sets have each of its shingles.
        """
        size = F.size("shingles").cast("bigint").alias("size")
        postings = self.sets.select("node", size, "shingles").select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared = self.store(postings.groupBy("shingle").count().filter("count > 1"))
        commonest_first = Window.partitionBy("node").orderBy(
            F.desc("count"), F.desc("shingle")
        )
        whole = commonest_first.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        from_end = F.row_number().over(commonest_first)
        size = F.col("size")
        reach = F.col("reach")
        return (
            postings.join(shared, "shingle")
            .select(
                *postings.columns,
                (size - from_end).alias("position"),
                (F.sum(1 - 1 / F.col("count")).over(whole) / size).alias("typicality"),
            )
            .withColumn("reach", F.least(size - F.col("position") + 1, size))
            .filter(self.similarity.suffices(reach, size, reach))
        )

    def _whole_sets(self, texts: DataFrame, wanted: DataFrame) -> DataFrame:
        """The `shingles` of some members. Reading these again is cheaper than storing all sets."""
        similarity = self.similarity
        wanted = broadcast_if_small(
            self.store(wanted.select("row_hash", "node", "digest"))
        )
        found = texts.join(wanted, "row_hash")

        def compute(content: bytes, digest: bytes) -> list[tuple]:
            shingles = similarity.shingles(content)
            return (
                [(shingles,)] if xxh3_128_digest(shingles.tobytes()) == digest else []
            )

        given = ["text", "digest"]
        once = found.select("node", *given).distinct()
        return flat_map_rows(
            once, list(map(F.col, given)), compute, "shingles array<bigint>", given
        )

    def _in_mixed_lists(self, entries: DataFrame) -> DataFrame:
        """The entries that may meet one of another `group` in their inverted list.

        An `outsider` is not of its list's largest group, so of two entries of different groups at
        least one is an outsider.
        """
        size, reach = F.col("size"), F.col("reach")
        smallest = F.min(F.when(self._can_be_smaller(), size))
        lists = self.store(
            entries.groupBy("shingle", "group")
            .agg(F.count("*").alias("members"), smallest.alias("smallest"))
            .groupBy("shingle")
            .agg(
                F.count("*").alias("groups"),
                F.min("smallest").alias("smallest"),
                F.max_by("group", "members").alias("largest"),
            )
            .filter("groups > 1 AND smallest IS NOT NULL")
        )
        return (
            entries.join(lists, "shingle")
            .filter(self.similarity.suffices(reach, size, F.least(size, "smallest")))
            .withColumn("outsider", F.col("group") != F.col("largest"))
        )

    def _meetings(self, probes: DataFrame, index: DataFrame) -> DataFrame:
        """A row for each key on which nodes of different groups meet and may still be linked."""
        meet = (F.col("a.shingle") == F.col("b.shingle")) & (
            F.col("a.group") != F.col("b.group")
        )
        met = probes.alias("a").join(
            index.alias("b"), meet & self._within_reach("a.", "b.")
        )
        return met.select(
            F.least("a.node", "b.node").alias("node"),
            F.greatest("a.node", "b.node").alias("other"),
            "a.shingle",
            self.similarity.suffices(F.lit(1), F.col("a.size"), F.col("b.size")).alias(
                "decisive"
            ),
        )

    def _within_reach(self, one: str, other: str) -> Column:
        most = F.least(f"{one}reach", f"{other}reach")
        return self.similarity.suffices(
            most, F.col(f"{one}size"), F.col(f"{other}size")
        )

    def _can_be_smaller(self) -> Column:
        """The smaller set of a linked pair has the reach to link with one of its own size too."""
        return self.similarity.suffices(F.col("reach"), F.col("size"), F.col("size"))

    def _links_by_one_shingle(self) -> Column:
        return self.similarity.suffices(F.lit(1), F.col("size"), F.lit(1))


def choose_prefix_boundary(prefixes: DataFrame) -> int:
    """The prefix length up to which enumerating subsets makes the fewest rows in all.

    A scanning set makes a row per partner in each of its lists. An enumerating set makes a row per
    subset, and one per partner there. Partners are measured on each set's commonest shingle and
    commonest subset, where most of them are.
    """
    length = F.col("length")
    short = prefixes.withColumn("length", F.size("prefix")).filter(
        length <= _MAX_LIGHT_PREFIX_LENGTH
    )
    keys = F.array(
        *(F.slice(F.reverse("prefix.shingle"), 1, width) for width in (1, 2))
    )
    meetings = (
        short.select("group", "length", F.posexplode(keys).alias("is_subset", "key"))
        .groupBy("is_subset", "key", "group")
        .agg(F.count("*").alias("sets"), F.max("length").alias("length"))
        .groupBy("is_subset", "key")
        .agg(
            F.max("length").alias("length"),
            F.sum("sets").alias("sets"),
            (F.pow(F.sum("sets"), 2) - F.sum(F.pow("sets", 2))).alias("pairs"),
        )
    )
    scanning = length * F.col("pairs")
    enumerating = length * (length - 1) / 2 * (F.col("sets") + F.col("pairs"))
    saving = F.sum(F.when(F.col("is_subset") == 0, scanning).otherwise(-enumerating))
    savings = np.zeros(_MAX_LIGHT_PREFIX_LENGTH + 1)
    for prefix_length, saved in meetings.groupBy("length").agg(saving).collect():
        savings[prefix_length] = saved
    return int(savings.cumsum().argmax())
