"""Find near-duplicate embeddings by filtering on binary codes and verifying in double precision.

Quantization follows Gao and Long, "RaBitQ" (2024): a code is the sign bits of a randomly rotated
unit vector, and its correction factor is the cosine between the vector and the code. The dot product
of another vector with the code, divided by that factor, is an unbiased cosine estimate with a known
error. Only pairs whose confidence bound reaches the threshold are computed exactly.

To avoid an all-pairs comparison, each label is partitioned into cells around random directions, with
more cells for larger labels. A vector is assigned to its nearest cell (``home``) and also probes
cells that are almost as close. Cells are processed in tiles of bounded size, regardless of skew.

Only codes are shuffled for probing: one bit per component for indexed vectors and four for queries.
Each tile returns the rows that belong to a candidate pair, and full vectors are joined back for those
rows only. Pairs are never shuffled: the exact pass returns counts and a spanning forest.
"""

import functools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    isnotnull,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm import arrays
from starsift.llm.classes import with_component_id
from starsift.llm.columns import fingerprint
from starsift.llm.tasks import (
    Columns,
    Store,
    keep,
    map_groups,
    map_partitions,
    workspace,
)
from starsift.operators.components import local_roots
from starsift.operators.joins import lookup

# Maximum number of elements in a task's working array. Also caps the number of cells per label.
_MAX_NUMBERS = 2**22
# Midpoint of the quantization levels (0 to 15) used for query components.
_MIDDLE_LEVEL = 7.5

_TILE = ["group", "cell", "tile"]
_CODED = (
    "node long, `group` long, dimension int, code binary, factor float, levels binary, step float, "
    "home int, cells array<int>"
)


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the near-duplicate search.

    ``confidence`` is the margin, in standard deviations, for cosine estimates and cell probing;
    higher values improve recall but cost more. ``cell_rows`` is the target number of vectors
    assigned to a cell. ``tile_rows`` bounds task memory and does not affect the result.
    """

    threshold: float = 0.93
    confidence: float = 4.5
    cell_rows: int = 512
    tile_rows: int = 1024
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.confidence, self.cell_rows, self.tile_rows) <= 0
        ):
            raise ValueError("Need 0 < threshold <= 1, and the other values positive")


def find_near_duplicates(
    vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Match rows with the same ``label`` whose ``embedding`` cosine similarity meets the threshold.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of directly matched rows),
    ``component_id`` (minimum id in the connected component) and ``kept`` (whether that is the row's
    own id). Pairs below the threshold never match and exact duplicates always do; a pair just above
    the threshold is missed with a small probability.

    Null labels never match, nor do vectors that are null, empty or zero, or contain a null or
    non-finite component. Vectors of different dimensions don't match. Duplicate rows match each
    other, null ids are excluded from the minimum, and other columns are ignored.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    digest = when(is_valid, fingerprint("label", "embedding")).alias("digest")
    group = xxhash64("label", F.size("embedding")).alias("group")
    rows = vectors.select("vec_id", "embedding", digest, group)

    with workspace() as store:
        nodes = store(
            rows.filter(isnotnull("digest"))
            .groupBy("digest", "group")
            .agg(
                F.min("vec_id").alias("first_id"),
                F.count("*").alias("copies"),
                first("embedding").alias("embedding"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        tiles = _partition_into_tiles(
            store(_encode(nodes, search, store)), search.tile_rows, store
        )
        prefilter = functools.partial(_select_candidate_rows, search=search)
        candidates = store(
            map_groups(tiles, _TILE, prefilter, f"{_CODED}, cell int, tile long")
        )
        candidate_vectors = lookup(
            candidates, nodes.select("node", "copies", "embedding"), ["node"]
        )
        compare = functools.partial(_compare_tile, search=search)
        edges = store(
            map_groups(
                candidate_vectors, _TILE, compare, "node long, root long, n long"
            )
        )

        components = with_component_id(
            nodes.drop("embedding"), edges.select("node", "root"), store
        )
        degrees = edges.groupBy("node").agg(F.sum("n").alias("n"))
        per_digest = components.join(degrees, "node", "left").select(
            "digest",
            "component_id",
            (zeroifnull("n") + col("copies") - 1).alias("n_links"),
        )
        component_id = coalesce("component_id", "vec_id")
        return keep(
            lookup(
                rows.select("vec_id", "digest"), per_digest, ["digest"], "left"
            ).select(
                "vec_id",
                zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def binary_codes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed sign bits and correction factors of rotated unit vectors."""
    factors = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1), factors


def quantize_queries(rotated: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Quantize rotated unit vectors to 4 bits per component. Return packed levels and step sizes."""
    count, dimension = rotated.shape
    steps = np.abs(rotated).max(axis=1) / _MIDDLE_LEVEL
    levels = np.zeros((count, dimension + dimension % 2), np.uint8)
    levels[:, :dimension] = (
        rotated / steps[:, None] + _MIDDLE_LEVEL + _dither(dimension, seed)
    )
    return levels[:, 0::2] << 4 | levels[:, 1::2], steps


def dequantize_queries(
    packed: np.ndarray, steps: np.ndarray, dimension: int, seed: int
) -> np.ndarray:
    """Invert ``quantize_queries``. The per-component error is unbiased and at most half a step."""
    levels = np.stack([packed >> 4, packed & 15], axis=2).reshape(len(packed), -1)[
        :, :dimension
    ]
    return (levels + 0.5 - _MIDDLE_LEVEL - _dither(dimension, seed)) * steps[:, None]


def estimated_cosines(
    codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
) -> np.ndarray:
    """Estimate the cosines between encoded vectors (rows) and rotated unit vectors (columns)."""
    dimension = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dimension).astype(np.float32) * 2 - 1
    signs /= (factors * math.sqrt(dimension))[:, None]
    return signs @ rotated.T.astype(np.float32)


@functools.lru_cache(maxsize=4)
def rotation(dimension: int, seed: int) -> np.ndarray:
    """Return a uniformly random orthogonal matrix, identical across tasks for a given seed."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, 0]).normal(size=(dimension, dimension))
    )
    return q * np.sign(np.diag(r))


@functools.lru_cache(maxsize=4)
def _cell_directions(count: int, dimension: int, seed: int) -> np.ndarray:
    samples = np.random.default_rng([seed, 1]).normal(size=(count, dimension))
    return (samples / np.linalg.norm(samples, axis=1, keepdims=True)).astype(np.float32)


def _dither(dimension: int, seed: int) -> np.ndarray:
    """Return subtractive dither, which makes the quantization error uniform for any input."""
    return np.random.default_rng([seed, 2]).random(dimension)


def _as_matrix(embeddings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors and their norms, scaled by powers of two to prevent overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _encode(nodes: DataFrame, search: SearchConfig, store: Store) -> DataFrame:
    """Compute each vector's binary code, quantized query, assigned cell and probed cells."""
    num_cells = F.pow(2, ceil(log2(ceil(F.count("*") / search.cell_rows)))).cast("long")
    # Materialize the counts so Spark can choose a broadcast join and avoid shuffling the vectors.
    cell_counts = store(nodes.groupBy("group").agg(num_cells.alias("cell_count")))
    nodes_with_counts = lookup(
        nodes.select("node", "group", "embedding"), cell_counts, ["group"]
    )

    def encode_batches(batches):
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            counts = np.minimum(
                batch["cell_count"].to_numpy(), _MAX_NUMBERS // dimensions + 1
            )
            for dimension, count in set(zip(dimensions.tolist(), counts.tolist())):
                group_rows = batch.filter((dimensions == dimension) & (counts == count))
                chunk_size = _MAX_NUMBERS // count + 1
                for start in range(0, len(group_rows), chunk_size):
                    yield _encode_group(
                        group_rows[start : start + chunk_size], count, search
                    )

    return map_partitions(nodes_with_counts, encode_batches, _CODED)


def _encode_group(
    rows: pa.RecordBatch, cell_count: int, search: SearchConfig
) -> Columns:
    matrix, norms = _as_matrix(rows["embedding"])
    dimension = matrix.shape[1]
    rotated = matrix / norms[:, None] @ rotation(dimension, search.seed)
    codes, factors = binary_codes(rotated)
    levels, steps = quantize_queries(rotated, search.seed)

    # For matching vectors in different cells, their score gaps to each other's cell sum to their
    # difference along the line between the cells, so one of the gaps is at most half of that.
    std_dev = math.sqrt(2 - 2 * search.threshold) * math.sqrt(2 / dimension)
    scores = (
        rotated.astype(np.float32)
        @ _cell_directions(cell_count, dimension, search.seed).T
    )
    probed = (
        scores >= scores.max(axis=1, keepdims=True) - search.confidence * std_dev / 2
    )
    return {
        "node": rows["node"],
        "group": rows["group"],
        "dimension": np.full(len(rows), dimension),
        "code": _as_binary(codes),
        "factor": factors.astype(np.float32),
        "levels": _as_binary(levels),
        "step": steps.astype(np.float32),
        "home": scores.argmax(axis=1),
        "cells": arrays.list_array(
            np.nonzero(probed)[1], arrays.lengths_to_offsets(probed.sum(axis=1))
        ),
    }


def _as_binary(matrix: np.ndarray) -> pa.Array:
    return arrays.binary_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _from_binary(values: pa.ChunkedArray) -> np.ndarray:
    return arrays.raw_bytes(values.combine_chunks())[0].reshape(len(values), -1)


def _partition_into_tiles(
    encoded: DataFrame, tile_rows: int, store: Store
) -> DataFrame:
    """Split each cell into a tile grid of assigned vectors (rows) by probing vectors (columns).

    Within a tile, only the former have ``code`` and ``cells``, and only the latter have ``levels``.
    """
    probes = encoded.withColumn("cell", explode("cells"))
    is_assigned = col("home") == col("cell")
    grids = probes.groupBy("group", "cell").agg(
        ceil(count_if(is_assigned) / tile_rows).alias("down"),
        ceil(F.count("*") / tile_rows).alias("across"),
    )
    grid_rows = col("down")
    grid_cols = col("across")
    row = pmod(xxhash64("node"), grid_rows)
    column = pmod(F.hash("node"), grid_cols)
    column_tiles = sequence(column, column + (grid_rows - 1) * grid_cols, grid_cols)
    row_tiles = sequence(row * grid_cols, (row + 1) * grid_cols - 1)
    tiles = when(is_assigned, array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )

    is_indexed = is_assigned & (floor(col("tile") / grid_cols) == row)
    is_query = col("tile") % grid_cols == column
    payload = {
        name: when(is_indexed, col(name)) for name in ("code", "factor", "cells")
    }
    payload |= {name: when(is_query, col(name)) for name in ("levels", "step")}

    pruned = probes.withColumn("cells", when(is_assigned, col("cells")))
    joined = lookup(pruned, store(grids.filter("down > 0")), ["group", "cell"])
    return (
        joined.withColumn("tile", explode(tiles))
        .withColumns(payload)
        .drop("down", "across")
    )


def _select_candidate_rows(tile: pa.Table, search: SearchConfig) -> Columns:
    """Return the tile's rows that belong to a candidate pair needing exact comparison."""
    is_candidate = np.zeros(len(tile), bool)
    for indices in _deduplicate_pairs(tile, *_find_candidate_pairs(tile, search)):
        is_candidate[indices] = True
    return dict(zip(tile.column_names, tile.filter(is_candidate).columns))


def _compare_tile(tile: pa.Table, search: SearchConfig) -> Columns:
    matrix, norms = _as_matrix(tile["embedding"].combine_chunks())
    left, right = _deduplicate_pairs(tile, *_find_candidate_pairs(tile, search))
    is_match = np.empty(len(left), bool)
    chunk_size = _MAX_NUMBERS // 64 // matrix.shape[1] + 1
    for start in range(0, len(left), chunk_size):
        a = left[start : start + chunk_size]
        b = right[start : start + chunk_size]
        cosines = np.einsum("ij,ij->i", matrix[a], matrix[b]) / (norms[a] * norms[b])
        is_match[start : start + chunk_size] = cosines >= search.threshold
    left, right = left[is_match], right[is_match]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    size = len(tile)
    degrees = np.bincount(left, copies[right], size) + np.bincount(
        right, copies[left], size
    )
    roots = nodes[local_roots(size, left, right)]
    return {
        "node": nodes[degrees > 0],
        "root": roots[degrees > 0],
        "n": degrees[degrees > 0],
    }


def _find_candidate_pairs(
    tile: pa.Table, search: SearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (indexed, query) row pairs whose upper confidence bound reaches the threshold."""
    indexed, queries = (
        np.flatnonzero(tile[name].is_valid()) for name in ("code", "levels")
    )
    if not len(indexed) or not len(queries):
        return indexed[:0], queries[:0]
    dimension = tile["dimension"][0].as_py()
    factors = tile["factor"].take(indexed).to_numpy()
    steps = tile["step"].take(queries).to_numpy()
    query_vectors = dequantize_queries(
        _from_binary(tile["levels"].take(queries)), steps, dimension, search.seed
    )
    estimates = estimated_cosines(
        _from_binary(tile["code"].take(indexed)), factors, query_vectors
    )

    # Prune most pairs with the coarsest query's margin, then apply per-pair margins to the rest.
    max_margins = _error_margin(factors, steps.max(), dimension, search)
    rows, columns = np.nonzero(estimates >= (search.threshold - max_margins)[:, None])
    margins = _error_margin(factors[rows], steps[columns], dimension, search)
    is_candidate = estimates[rows, columns] >= search.threshold - margins
    return indexed[rows[is_candidate]], queries[columns[is_candidate]]


def _error_margin(
    factors: np.ndarray, steps: np.ndarray, dimension: int, search: SearchConfig
) -> np.ndarray:
    """Return the margin by which the cosine of a pair at the threshold may be underestimated."""
    # The code error comes from the components of the code and query orthogonal to the vector.
    max_error = np.sqrt(np.maximum(1 - factors**2, 0) * (1 - search.threshold**2))
    code_error = max_error * search.confidence / math.sqrt(max(dimension - 1, 1))
    query_error = steps * search.confidence / math.sqrt(12)
    rounding_error = 1e-3
    return (
        np.minimum(np.hypot(code_error, query_error), max_error + query_error) / factors
        + rounding_error
    )


def _deduplicate_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Deduplicate pairs. Vectors that probe each other's cells are compared in the lower cell."""
    nodes = tile["node"].to_numpy()
    homes = tile["home"].to_numpy()
    cell = tile["cell"][0].as_py()
    distinct_homes, home_idx = np.unique(homes, return_inverse=True)
    cells = tile["cells"].combine_chunks()
    # Cells with no assigned vector in this tile map to the extra last column.
    cell_idx = (
        pc.index_in(cells.flatten(), pa.array(distinct_homes)).fill_null(-1).to_numpy()
    )
    probed = np.zeros((len(tile), len(distinct_homes) + 1), bool)
    probed[cells.value_parent_indices().to_numpy(), cell_idx] = True

    in_lower_cell = (homes[right] < cell) & probed[left, home_idx[right]]
    is_canonical = np.where(
        homes[right] == cell, nodes[right] < nodes[left], ~in_lower_cell
    )
    return left[is_canonical], right[is_canonical]
