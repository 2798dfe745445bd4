"""Grouping a merchant's differently worded pain points into themes.

Two pain points are linked if their word sets have a Jaccard similarity of at least a threshold,
and a theme is a connected group. The result is exact, without comparing all pairs:

1. Pain points with the same words are one *wording*.
2. A wording's words are ordered from the merchant's rarest to its most common. Linked wordings
   must share one of their first few words (prefix filtering; Xiao et al., 2008).
3. Their overlap lies wholly in their *tails* from the first shared word on. So only distinct
   tails that start with the same word are compared. A thousand wordings of one complaint that
   each name another product share a single tail.
4. If two tails overlap enough, every owner of one is linked to every owner of the other. These
   links are never listed: owners are attached to their tail, and the tails to each other.
5. The tails with one first word are a *block*, which is cut into slices. A task compares one slice
   with another as a matrix product, and returns a spanning forest instead of the matches.
6. Each slice is first compared with itself. Of a larger block, the tails that this has joined into
   its largest theme are *settled*, and needn't be compared with each other any more. So the more
   wordings crowd a block, the fewer of its pairs are left.
"""

import sys
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    sha1,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starsift.functions.reviews import has_domain, has_pain_point
from starsift.functions.text import distinct_words, has_letter
from starsift.operators.components import local_roots, with_component
from starsift.operators.joins import lookup
from starsift.sources.scratch import materialize

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TAIL = ("block", "tail", "size", "words")
# A tile's matrix takes this many words at a time.
_WORDS_AT_ONCE = 2048


def cluster_pain_points(
    reviews: DataFrame, threshold: Fraction = Fraction(3, 5), tails_per_task: int = 1000
) -> DataFrame:
    """Each distinct pain point of a merchant with its theme, named by its most frequent member."""
    pain_points = materialize(
        reviews.filter(has_domain() & has_pain_point() & has_letter("pain_point"))
        .groupBy("domain", "pain_point")
        .agg(count("*").alias("mentions"))
        .withColumn("words", sort_array(distinct_words("pain_point")))
        .withColumn("wording", _build_node_id(lit("wording")))
    )
    wordings = pain_points.select("domain", "wording", "words").distinct()
    owned_tails = materialize(
        _generate_suffixes(_sort_tokens_by_rarity(wordings), threshold)
    )
    links = _build_similarity_edges(owned_tails, threshold, tails_per_task)
    members = with_component(pain_points, "wording", links, "group")

    themes = members.groupBy("group").agg(
        F.min(struct(-col("mentions"), "pain_point")).pain_point.alias("theme"),
        F.sum("mentions").alias("theme_mentions"),
    )
    named = lookup(members, themes, ["group"])
    return named.select("domain", "pain_point", "mentions", "theme", "theme_mentions")


def _sort_tokens_by_rarity(wordings: DataFrame) -> DataFrame:
    uses = wordings.select("domain", "wording", explode("words").alias("word"))
    counted = lookup(uses, uses.groupBy("domain", "word").count(), ["domain", "word"])
    # Each list holds the words of one pain point.
    ordered = sort_array(collect_list(struct("count", "word"))).word
    return counted.groupBy("domain", "wording").agg(
        ordered.alias("words"), count_if(col("count") == 1).alias("unshared")
    )


def _generate_suffixes(wordings: DataFrame, threshold: Fraction) -> DataFrame:
    """Each wording's tails that start with a shared word and are long enough to match."""
    size = F.size("words")
    shortest = ceil(size * threshold.numerator / threshold.denominator).cast("int")
    first = col("unshared").cast("int") + 1
    last = size - shortest + 1
    starts = wordings.filter(first <= last).withColumn(
        "start", explode(sequence(first, last))
    )
    tails = starts.select(
        "domain",
        "wording",
        size.alias("size"),
        F.slice("words", col("start"), size).alias("words"),
    )
    return tails.select(
        "wording",
        struct("domain", col("words")[0]).alias("block"),
        _build_node_id(col("size")).alias("tail"),
        "size",
        transform("words", lambda word: xxhash64(word)).alias("words"),
    )


def _build_similarity_edges(
    owned_tails: DataFrame, threshold: Fraction, tails_per_task: int
) -> DataFrame:
    """Links among wordings and tails that connect exactly the wordings of each theme."""
    matches_itself = _meets_similarity_threshold(
        F.size("words"), 2 * col("size"), threshold
    )

    def with_owners(forest: DataFrame) -> DataFrame:
        matched = forest.select("tail").union(
            owned_tails.filter(matches_itself).select("tail")
        )
        attached = lookup(owned_tails, matched.distinct(), ["tail"], "left_semi")
        return attached.select("wording", "tail").union(forest)

    tails = owned_tails.select(*_TAIL).distinct().withColumn("settled", lit(False))
    tails = materialize(_split_blocks(tails, tails_per_task))
    forest = _spanning_forest(tails.withColumn("partner", col("slice")), threshold)
    in_large_blocks = tails.filter(col("open_slices") > 1).select("tail")
    if in_large_blocks.isEmpty():
        return with_owners(forest)

    unfinished = lookup(owned_tails, in_large_blocks, ["tail"], "left_semi")
    so_far = with_component(unfinished, "wording", with_owners(forest), "group")
    tails = _split_blocks(materialize(_flag_resolved_suffixes(so_far)), tails_per_task)
    partners = col("open_slices") + when(col("settled"), 0).otherwise(
        col("settled_slices")
    )
    partner = explode(sequence(lit(0), partners - 1))
    tiles = tails.filter(col("open_slices") > 0).withColumn("partner", partner)
    return with_owners(forest.union(_spanning_forest(tiles, threshold)))


def _flag_resolved_suffixes(owned_tails: DataFrame) -> DataFrame:
    """Each tail, and whether all its owners are in the ``group`` that its block has most of."""
    sole_group = when(F.min("group") == F.max("group"), F.min("group"))
    tails = owned_tails.groupBy(*_TAIL).agg(sole_group.alias("group"))
    sizes = tails.dropna(subset=["group"]).groupBy("block", "group").count()
    largest = sizes.groupBy("block").agg(
        F.max(struct("count", "group")).group.alias("largest")
    )
    settled = coalesce(col("group") == col("largest"), lit(False))
    return lookup(tails, largest, ["block"], "left").select(
        *_TAIL, settled.alias("settled")
    )


def _split_blocks(tails: DataFrame, tails_per_task: int) -> DataFrame:
    """The tails of blocks with several, each with its ``slice``. Open slices come first."""
    settled = col("settled")
    open_slices = col("open_slices")
    sizes = tails.groupBy("block").agg(
        count("*").alias("tails"),
        ceil(count_if(~settled) / tails_per_task).alias("open_slices"),
        ceil(count_if(settled) / tails_per_task).alias("settled_slices"),
    )
    lot = xxhash64("tail")
    among_settled = open_slices + pmod(lot, col("settled_slices"))
    own_slice = when(settled, among_settled).otherwise(pmod(lot, open_slices))
    return lookup(tails, sizes.filter("tails > 1"), ["block"]).withColumn(
        "slice", own_slice
    )


def _spanning_forest(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each tail's ``slice`` with its ``partner``. Every tail that matches gets a root."""

    def compare(tile: pa.Table) -> pa.Table:
        slices = tile["slice"].to_numpy()
        sizes = tile["size"].to_numpy()
        ours, theirs = (
            np.flatnonzero(slices == one) for one in (slices.min(), slices.max())
        )
        shared = _count_shared_tokens(tile["words"].combine_chunks(), ours, theirs)
        rows, columns = np.nonzero(
            _meets_similarity_threshold(
                shared, sizes[ours, None] + sizes[theirs], threshold
            )
        )
        ends = ours[rows], theirs[columns]
        matched = np.flatnonzero(np.bincount(np.concatenate(ends)))
        roots = local_roots(len(tile), *ends)[matched]
        return pa.table(
            {"tail": tile["tail"].take(matched), "root": tile["tail"].take(roots)}
        )

    named = tiles.withColumn("tile", sort_array(array("slice", "partner")))
    grouped = named.select(*_TAIL, "slice", "tile").groupBy("block", "tile")
    return materialize(grouped.applyInArrow(compare, "tail binary, root binary"))


def _count_shared_tokens(
    words: pa.Array, ours: np.ndarray, theirs: np.ndarray
) -> np.ndarray:
    """How many words each of some rows has in common with each of some others."""
    _, column = np.unique(words.flatten().to_numpy(), return_inverse=True)
    row = words.value_parent_indices().to_numpy()
    width = column.max() + 1
    shared = np.zeros((len(ours), len(theirs)), np.int64)
    for start in range(0, width, _WORDS_AT_ONCE):
        has = np.zeros((len(words), min(_WORDS_AT_ONCE, width - start)), np.float32)
        now = (column >= start) & (column < start + _WORDS_AT_ONCE)
        has[row[now], column[now] - start] = 1
        shared += (has[ours] @ has[theirs].T).astype(np.int64)
    return shared


def _meets_similarity_threshold(shared, both_sizes, threshold: Fraction):
    """Whether wordings of these sizes link by so many words. Takes columns or arrays."""
    return shared * threshold.denominator >= (both_sizes - shared) * threshold.numerator


def _build_node_id(kind: Column) -> Column:
    """A compact graph node for a merchant's list of words. No word holds a space or an ``@``."""
    return unhex(sha1(concat_ws(" ", kind, "words", lit("@"), "domain")))
