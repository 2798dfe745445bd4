"""Main-text extraction with a site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
layout trees of a host's pages are merged. A node is important if its presentation or content varies
across pages, and subtrees with low importance are pruned from each page.

The merge is an aggregation by node, so a host is never collected into a single task, regardless of
its size. Pages with the same nodes share one node mask, and the texts are shuffled only if the
masks are too large to broadcast.

Variation alone can't distinguish rotating adverts or reader comments from an article, or score a
host with a single page. A node's importance therefore also depends on its link density and on the
role indicated by its markup.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    col,
    collect_list,
    count,
    exp,
    inline,
    log,
    posexplode,
    sort_array,
    struct,
    transform,
    try_divide,
    zeroifnull,
)

from starsift.llm import html_layout
from starsift.llm.arrays import lengths_to_offsets, list_array
from starsift.llm.columns import fingerprint, valid_text
from starsift.llm.html_layout import ARTICLE, FURNITURE
from starsift.llm.tasks import Columns, batch_udf, keep, map_batches
from starsift.llm.url_filter import extract_host
from starsift.llm.words import hash_strings
from starsift.operators.joins import lookup, salted_lookup

# Presentation importance is weighted by 1 - _ATTENUATION ** (the node's number of styles).
_ATTENUATION = 0.9

_NODE = pa.struct({"id": pa.int64(), "parent": pa.int32(), "role": pa.int32()})
_PARSED_SCHEMA = (
    "nodes array<struct<id: long, parent: int, role: int>>, styles array<long>, "
    "texts array<string>, blocks array<struct<node: int, hash: long, chars: int, link_chars: int>>"
)


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` extracted from each row's ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A subtree is pruned if its importance is below ``threshold`` times that of the
    page's main content, so the main content is retained even on a site of duplicate pages.

    A null page, or one without an article, produces an empty text. A page without a host is treated
    as its own site. Duplicate rows are each counted and returned. Other columns are ignored.
    """
    spark = pages.sparkSession
    inputs = pages.select(
        "page_id",
        "url",
        extract_host(valid_text("url")).alias("host"),
        valid_text("html").alias("html"),
    )
    id_type = inputs.schema["page_id"].dataType.simpleString()
    parsed = map_batches(
        inputs, _parse, f"page_id {id_type}, url string, {_PARSED_SCHEMA}"
    )
    parsed = keep(parsed.withColumn("shape", fingerprint("nodes")))

    shapes = parsed.select("shape", "nodes").distinct()
    nodes = shapes.select("shape", posexplode("nodes").alias("place", "node"))
    scored_nodes = lookup(
        nodes.select("shape", "place", "node.*"), style_tree(parsed), ["id"]
    )
    fields = struct(
        "place", "parent", "role", "styles", "presentation", "content", "chars"
    )
    trees = scored_nodes.groupBy("shape").agg(
        sort_array(collect_list(fields)).alias("tree")
    )

    def compute_masks(batch: pa.Array) -> pa.Array:
        masks = [_article_node_mask(tree, threshold) for tree in batch.to_pylist()]
        return pa.array(masks, pa.list_(pa.bool_()))

    node_mask = batch_udf(spark, compute_masks, "array<boolean>")("tree").alias("kept")
    with_masks = salted_lookup(
        parsed.select(
            "page_id", "url", "shape", "texts", col("blocks.node").alias("node_of")
        ),
        keep(trees.select("shape", node_mask)),
        ["shape"],
    )
    texts = F.filter(
        "texts", lambda _, block_index: col("kept")[col("node_of")[block_index]]
    )
    return with_masks.select("page_id", "url", array_join(texts, "\n").alias("text"))


def style_tree(parsed: DataFrame) -> DataFrame:
    """Return one row per node across all sites, with two importance scores between 0 and 1.

    ``presentation`` is the entropy of the node's ``styles``, using its page count as the log base.
    ``content`` decreases with link density and with the mean entropy of the node's distinct blocks
    across pages, down to ``1 / n`` if each block appears on ``n`` pages. That entropy isn't
    normalised by page count, as repetition on a large host would then go unpenalised. ``chars`` is
    the mean length of the node's own text.
    """
    style_counts = (
        parsed.select(inline(arrays_zip(col("nodes.id").alias("id"), "styles")))
        .groupBy("id", "styles")
        .agg(count("*").alias("n"))
    )
    n = col("n")
    pages = col("pages")
    chars = col("chars")
    presentation_stats = style_counts.groupBy("id").agg(
        count("*").alias("styles"),
        F.sum(n).alias("pages"),
        (log(F.sum(n)) - F.sum(n * log(n)) / F.sum(n)).alias("style_entropy"),
    )

    def with_node_id(block: Column) -> Column:
        return block.withField("id", col("nodes")[block["node"]]["id"])

    blocks = parsed.select(inline(transform("blocks", with_node_id))).filter(
        "chars > 0"
    )
    block_stats = blocks.groupBy("id", "hash").agg(
        count("*").alias("n"),
        F.max("chars").alias("chars"),
        F.max("link_chars").alias("links"),
    )
    content_stats = block_stats.groupBy("id").agg(
        (F.sum(chars * log(n)) / F.sum(chars)).alias("block_entropy"),
        (1 - F.sum("links") / F.sum(chars)).alias("unlinked"),
        F.sum(chars * n).alias("all_chars"),
    )
    return presentation_stats.join(content_stats, "id", "left").select(
        "id",
        "styles",
        zeroifnull(try_divide("style_entropy", log(pages))).alias("presentation"),
        zeroifnull(exp(-col("block_entropy")) * col("unlinked")).alias("content"),
        zeroifnull(col("all_chars") / pages).alias("chars"),
    )


def _parse(batch: pa.RecordBatch) -> Columns:
    pages = zip(batch["html"].to_pylist(), batch["host"].to_pylist())
    nodes, blocks = zip(
        *(html_layout.parse(page, host or page) for page, host in pages)
    )
    chars = []
    for page_blocks in blocks:
        # Count each block once per page and node; duplicates get zero weight.
        first_seen = {block[:2]: block for block in reversed(page_blocks)}
        chars += [
            len(block.text) * (first_seen[block[:2]] is block) for block in page_blocks
        ]

    flat_blocks = [block for page_blocks in blocks for block in page_blocks]
    offsets = lengths_to_offsets([*map(len, blocks)])
    texts = pa.array([block.text for block in flat_blocks], pa.string())
    block_fields = {
        "node": pa.array([block.node for block in flat_blocks], pa.int32()),
        "hash": pa.array(hash_strings(texts).view("int64")),
        "chars": pa.array(chars, pa.int32()),
        "link_chars": pa.array([block.link_chars for block in flat_blocks], pa.int32()),
    }
    trees = [
        [(node.id, node.parent, node.role) for node in page_nodes]
        for page_nodes in nodes
    ]
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "nodes": pa.array(trees, pa.list_(_NODE)),
        "styles": [[node.style for node in page_nodes] for page_nodes in nodes],
        "texts": list_array(texts, offsets),
        "blocks": list_array(
            pa.StructArray.from_arrays(block_fields.values(), block_fields), offsets
        ),
    }


def _article_node_mask(tree: list[dict], threshold: float) -> list[bool]:
    """Return a mask of the nodes whose own text belongs to the page's article."""
    is_boilerplate, in_article = [], []
    for node in tree:
        has_parent = node["parent"] >= 0
        is_boilerplate.append(
            node["role"] == FURNITURE or has_parent and is_boilerplate[node["parent"]]
        )
        in_article.append(
            node["role"] == ARTICLE or has_parent and in_article[node["parent"]]
        )
    chars = [
        0 if excluded else node["chars"] for node, excluded in zip(tree, is_boilerplate)
    ]
    node_scores = [_composite_importance(node, node["content"]) for node in tree]

    # Compute subtree importance bottom-up, weighting each part by its text length.
    weights = list(chars)
    weighted_sums = [size * node["content"] for node, size in zip(tree, chars)]
    subtree_scores = [0.0] * len(tree)
    for i, node in reversed(list(enumerate(tree))):
        subtree_scores[i] = (
            _composite_importance(node, weighted_sums[i] / weights[i])
            if weights[i]
            else 0.0
        )
        if node["parent"] >= 0:
            weights[node["parent"]] += weights[i]
            weighted_sums[node["parent"]] += weights[i] * subtree_scores[i]

    main_index = max(range(len(tree)), key=lambda i: node_scores[i] * chars[i])
    min_score, main_path, i = threshold * node_scores[main_index], set(), main_index
    while i >= 0:
        main_path.add(i)
        i = tree[i]["parent"]

    retained, mask = [], []
    for i, node in enumerate(tree):
        has_article_role = node["role"] == ARTICLE
        is_important = i in main_path or (
            subtree_scores[i] >= min_score and retained[node["parent"]]
        )
        retained.append((is_important or has_article_role) and not is_boilerplate[i])
        in_scope = in_article[i] or not in_article[main_index]
        mask.append(
            retained[i]
            and in_scope
            and (has_article_role or node_scores[i] >= min_score)
        )
    return mask


def _composite_importance(node: dict, content_score: float) -> float:
    """Return a node's importance: its content score, boosted by variation in presentation."""
    return (
        content_score
        + (1 - content_score)
        * (1 - _ATTENUATION ** node["styles"])
        * node["presentation"]
    )
