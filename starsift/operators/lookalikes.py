"""Approximate nearest neighbour search for merchants with similar complaints.

Complaint profiles are normalized to unit vectors and sorted along a Z-order curve, which preserves
locality, so most of a merchant's nearest neighbours fall in the same contiguous block (the
``stretch`` column). Each block is searched exhaustively, and several randomly rotated curves
recover neighbours split across blocks. The cost is linear in the number of merchants, even if many
share the same profile.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    pandas_udf,
    sequence,
)

from starsift.functions.numbers import integer_divide
from starsift.functions.reviews import has_domain, is_negative
from starsift.operators.ranking import add_row_index, top_n_per_key
from starsift.schemas import CATEGORIES
from starsift.sources.scratch import materialize

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BITS_PER_AXIS = 6


def build_category_profiles(reviews: DataFrame, min_reviews: int) -> DataFrame:
    """Count reviews by known category for merchants with at least ``min_reviews`` such reviews."""
    counts = array(*[count_if(col("category") == name) for name in CATEGORIES])
    return (
        reviews.filter(has_domain() & col("category").isin(*CATEGORIES))
        .groupBy("domain")
        .agg(count("*").alias("reviews"), counts.alias("counts"))
        .filter(col("reviews") >= min_reviews)
    )


def find_lookalike_merchants(
    reviews: DataFrame,
    top_k: int = 5,
    min_complaints: int = 5,
    num_curves: int = 4,
    stretch_size: int = 512,
) -> DataFrame:
    """Find each merchant's nearest neighbours by cosine similarity of complaint category counts.

    The search is approximate, but the reported similarities are exact.
    """
    if stretch_size < 2 * (top_k + 1):
        raise ValueError(
            "A stretch must have room for a merchant and its neighbours twice over"
        )
    profiles = materialize(
        build_category_profiles(reviews.filter(is_negative()), min_complaints)
    )
    num_merchants = max(1, profiles.count())
    num_blocks = math.ceil(num_merchants / stretch_size)

    replicated = profiles.withColumn(
        "curve", explode(sequence(lit(1), lit(num_curves)))
    )
    z_order_code = pandas_udf(_compute_z_order_codes, "long")("curve", "counts")
    order = ["curve", "along", "domain"]
    indexed = add_row_index(
        replicated.withColumn("along", z_order_code), order, "number"
    )
    # Size the blocks evenly so that none ends up with too few merchants.
    blocks = indexed.withColumn(
        "stretch", integer_divide(col("number") * num_blocks, num_merchants)
    )

    candidates = (
        blocks.select("stretch", "domain", "counts")
        .groupBy("stretch")
        .applyInPandas(
            lambda block: _find_nearest_neighbours(block, top_k),
            "domain string, neighbour string, similarity double",
        )
    )
    deduplicated = candidates.repartition("domain").dropDuplicates(
        ["domain", "neighbour"]
    )
    nearest = top_n_per_key(
        deduplicated, ["domain"], [desc("similarity"), "neighbour"], top_k
    )
    return nearest.select("domain", "position", "neighbour", "similarity")


def _compute_z_order_codes(curve: pd.Series, counts: pd.Series) -> pd.Series:
    """Compute each normalized profile's Z-order code after a rotation seeded by its curve ID."""
    points = np.stack(counts.to_numpy()).astype(float)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    num_axes = points.shape[1]
    for seed in curve.unique():
        rotation, _ = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(num_axes, num_axes))
        )
        curve_mask = (curve == seed).to_numpy()
        points[curve_mask] = points[curve_mask] @ rotation

    cells = np.clip((points + 1) * 2 ** (_BITS_PER_AXIS - 1), 0, 2**_BITS_PER_AXIS - 1)
    cells = cells.astype(np.int64)
    code = np.zeros(len(points), np.int64)
    for bit in reversed(range(_BITS_PER_AXIS)):
        for axis in range(num_axes):
            code = code * 2 + (cells[:, axis] >> bit & 1)
    return pd.Series(code)


def _find_nearest_neighbours(block: pd.DataFrame, top_k: int) -> pd.DataFrame:
    """Find each merchant's exact nearest neighbours within one block."""
    block = block.sort_values("domain")
    counts = np.stack(block["counts"].to_numpy()).astype(float)
    dot_products = counts @ counts.T
    cosines = dot_products / np.sqrt(
        np.outer(dot_products.diagonal(), dot_products.diagonal())
    )
    np.fill_diagonal(cosines, -1)

    num_neighbours = min(top_k, len(block) - 1)
    top_indices = np.argpartition(-cosines, num_neighbours, axis=1)[:, :num_neighbours]
    domains = block["domain"].to_numpy()
    return pd.DataFrame(
        {
            "domain": np.repeat(domains, num_neighbours),
            "neighbour": domains[top_indices.ravel()],
            "similarity": np.take_along_axis(cosines, top_indices, axis=1).ravel(),
        }
    )
