"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics"
(2017). The global shingle ordering is partitioned into fragments, and each set is split into one
segment per fragment. A pair's overlap is computed per fragment and then summed.

Prefix and positional filters prune candidate pairs without false negatives. Identical sets are
deduplicated into one node. To find connected components, each node is first compared with the
leader node of each of its prefix shingles, after which only cross-component pairs need checking.
A large cluster of near-duplicates therefore needs roughly as many comparisons as it has members.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than ``n``
words forms a single shingle. Shingles are compared by hashes of at least 58 bits.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    transform,
    xxhash64,
)

from starsift.llm.classes import with_component_id
from starsift.llm.columns import unique_column_name
from starsift.llm.shingles import fragment_of, ranked_sets
from starsift.llm.tasks import Store, keep, workspace
from starsift.operators.components import with_component
from starsift.operators.joins import lookup

BLOCK_BYTES = 2**22


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct shingle sets, plus the mapping from documents to sets."""

    members: DataFrame  # doc_id, set_id (the smallest doc_id with the same shingle set)
    pairs: DataFrame  # set_id, other_set_id, similarity


def similarity_classes(
    documents: DataFrame, n: int = 5, percent: int = 75, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ID in the component) for
    every input row, including duplicates. Other input columns are ignored.

    Two rows match if the intersection of their shingle sets is at least ``percent`` percent of the
    union. Text that is null or has no words yields an empty set and matches nothing. A row with a
    null ID can connect other rows, but is ignored when choosing the smallest ID.
    ``block_bytes`` limits memory per task and does not affect the result.
    """
    with workspace() as store:
        join = _JaccardJoin(documents, n, percent, block_bytes, store)
        leader_edges = join.verified(join.leader_pairs()).select("node", "other")
        components = store(
            with_component(join.nodes.select("node"), "node", leader_edges, "class")
        )
        cross_edges = join.verified(join.pairs_across(components)).select(
            "node", "other"
        )

        nodes = join.nodes.select("node", "first_id", "digest")
        node_components = with_component_id(nodes, components.union(cross_edges), store)
        return keep(
            lookup(join.rows, node_components, ["digest"], "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component_id", "doc_id").alias("component_id"),
            )
        )


def similar_pairs(
    documents: DataFrame, n: int = 5, percent: int = 75, block_bytes: int = BLOCK_BYTES
) -> SimilarPairs:
    """Return each matching pair of distinct sets once, as defined by ``similarity_classes``.

    The pair count is quadratic in cluster size, so prefer ``similarity_classes`` when cluster
    membership is enough.
    """
    with workspace() as store:
        join = _JaccardJoin(documents, n, percent, block_bytes, store)
        singletons = join.nodes.select("node", col("node").alias("class"))
        set_ids = join.nodes.select("node", "first_id")
        edges = lookup(join.verified(join.pairs_across(singletons)), set_ids, ["node"])
        pairs = lookup(edges, set_ids.toDF("other", "other_id"), ["other"]).select(
            least("first_id", "other_id").alias("set_id"),
            greatest("first_id", "other_id").alias("other_set_id"),
            (col("overlap") / (col("both_sizes") - col("overlap"))).alias("similarity"),
        )
        members = lookup(
            join.rows, join.nodes.select("digest", "first_id"), ["digest"], "left"
        )
        members = members.select(
            "doc_id", coalesce("first_id", "doc_id").alias("set_id")
        )
        return SimilarPairs(keep(members), keep(pairs))


def drop_near_duplicates(
    documents: DataFrame, n: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate cluster, with all columns.

    Null IDs sort last, and ties are broken by text hash. Rows without words match nothing, so they
    are deduplicated only when both ID and text are equal.
    """
    key_col = unique_column_name(documents, "identity")
    row_key = struct(
        isnull("doc_id").alias("nameless"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )
    components = similarity_classes(
        documents.select(row_key.alias("doc_id"), "text"), n, percent
    )
    min_keys = components.filter("doc_id = component_id").select(
        col("doc_id").alias(key_col)
    )
    representatives = documents.withColumn(key_col, row_key).join(
        min_keys, key_col, "left_semi"
    )
    return representatives.dropDuplicates([key_col]).drop(key_col)


class _JaccardJoin:
    """Candidate generation and verification over a corpus's materialized shingle sets."""

    def __init__(
        self, documents: DataFrame, n: int, percent: int, block_bytes: int, store: Store
    ):
        if n < 1 or not 0 < percent <= 100:
            raise ValueError("Need n >= 1 and 0 < percent <= 100")
        self._percent, self._store = percent, store
        shingle_sets = store(ranked_sets(documents, n, percent, block_bytes))
        self.rows = shingle_sets.drop("shared")
        self.nodes = store(
            shingle_sets.filter(col("shared").isNotNull())
            .groupBy("digest", "size")
            .agg(F.min("doc_id").alias("first_id"), first("shared").alias("shared"))
            .withColumn("node", monotonically_increasing_id())
        )

    def leader_pairs(self) -> DataFrame:
        """Generate candidates by pairing each node with the leader of each of its prefix shingles.

        A shingle's leader is the node with the largest fraction of its set remaining from that
        shingle onward.
        """
        index_postings = self._postings().filter(self._suits_smaller_set())
        sort_key = struct(col("rest") / col("size"), "node", "size", "rest")
        leaders = index_postings.groupBy("rank").agg(F.max(sort_key).alias("leader"))
        return self._pairs(
            lookup(
                index_postings,
                self._as_other(leaders.select("rank", "leader.*")),
                ["rank"],
            )
        )

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs that pass the prefix and positional filters.

        Postings are joined to per-component bounds before individual members. A node's own
        component, or one whose bounds cannot meet the threshold, is thus pruned in one comparison.
        """
        postings = self._store(self._postings(components))
        index = postings.filter(self._suits_smaller_set()).withColumnRenamed(
            "class", "theirs"
        )
        component_bounds = index.groupBy("rank", "theirs").agg(
            F.min("size").alias("least_size"), F.max("rest").alias("most_rest")
        )
        can_match = (
            (col("class") != col("theirs"))
            & (col("least_size") <= col("size"))
            & self._enough(least("rest", "most_rest"), col("size") + col("least_size"))
        )
        candidate_components = lookup(postings, component_bounds, ["rank"]).filter(
            can_match
        )
        candidates = candidate_components.join(
            self._as_other(index), ["rank", "theirs"]
        )
        return self._pairs(candidates.filter("(other_size, other) < (size, node)"))

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with ``overlap`` summed across fragments."""
        fragments = explode(array_distinct(transform("shared", fragment_of)))
        fragment_ranks = F.filter(
            "shared", lambda rank: fragment_of(rank) == col("fragment")
        )
        candidates = self._store(candidates)

        def build_segments(node_col: str, output_col: str) -> DataFrame:
            nodes = self.nodes.select(col("node").alias(node_col), "shared")
            paired_nodes = nodes.join(
                candidates.select(node_col).distinct(), node_col, "left_semi"
            )
            exploded = paired_nodes.withColumn("fragment", fragments)
            return exploded.select(
                node_col, "fragment", fragment_ranks.alias(output_col)
            )

        left_segments = lookup(candidates, build_segments("node", "ours"), ["node"])
        joined = lookup(
            left_segments, build_segments("other", "theirs"), ["other", "fragment"]
        )
        overlap = F.sum(size(array_intersect("ours", "theirs"))).alias("overlap")
        pair_overlaps = joined.groupBy("node", "other", "both_sizes").agg(overlap)
        return pair_overlaps.filter(self._enough(col("overlap"), col("both_sizes")))

    def _postings(self, components: DataFrame | None = None) -> DataFrame:
        """Build inverted index postings for each node's prefix shingles.

        The prefix holds every shingle that could be the first one shared with a matching node.
        ``rest`` counts the shingle and those after it, giving an upper bound on the overlap.
        """
        min_overlap = expr(f"(size * {self._percent} + 99) div 100")
        n_shared = size("shared").cast("long")
        prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
        prefixes = self.nodes.select(
            "node", "size", n_shared.alias("rest"), prefix.alias("prefix")
        )
        if components is not None:
            prefixes = prefixes.join(components, "node")
        postings = prefixes.select("*", posexplode("prefix").alias("place", "rank"))
        return postings.withColumn("rest", col("rest") - col("place")).drop(
            "prefix", "place"
        )

    def _pairs(self, joined_postings: DataFrame) -> DataFrame:
        size_sum = col("size") + col("other_size")
        can_match = self._enough(least("rest", "other_rest"), size_sum)
        pairs = joined_postings.filter(can_match & (col("node") != col("other")))
        return pairs.select("node", "other", size_sum.alias("both_sizes")).distinct()

    def _enough(self, overlap: Column, size_sum: Column) -> Column:
        return 100 * overlap >= self._percent * (size_sum - overlap)

    def _suits_smaller_set(self) -> Column:
        """Check whether enough shingles remain to match a set of equal or greater size."""
        return self._enough(col("rest"), 2 * col("size"))

    @staticmethod
    def _as_other(postings: DataFrame) -> DataFrame:
        column_mapping = {"node": "other", "size": "other_size", "rest": "other_rest"}
        return postings.withColumnsRenamed(column_mapping)
