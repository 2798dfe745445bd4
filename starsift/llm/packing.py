"""Pack documents into training sequences using best-fit vector bin packing.

A chunk of ``n`` tokens consumes three resources in a sequence: ``n`` tokens, one document slot and
``n * n`` attention cost. Chunks are assigned longest first to the best-fitting open sequence with
enough capacity in all three dimensions. Both heuristics come from Panigrahy et al., "Heuristics for
Vector Bin Packing" (2011).

Chunks are hash-partitioned into shards that are packed independently. Each shard has the same
length distribution as the full dataset, so the overhead is about half a sequence per shard.
"""

from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from starsift.llm import arrays
from starsift.llm.bpe import ID_BYTES, Encoder
from starsift.llm.columns import unique_column_name, valid_text
from starsift.llm.tasks import Columns, keep, map_batches, map_groups


@dataclass(frozen=True)
class SequenceLimits:
    """Per-sequence capacity limits and the heuristic used to choose a sequence for each chunk.

    ``attention`` limits the sum of squared chunk lengths, as a fraction of ``tokens ** 2``. At 1 it
    imposes no constraint and only affects scoring. A chunk that exceeds it gets its own sequence.
    ``weights`` apply to tokens, documents and attention, in that order. The ``norm`` rule minimizes
    the weighted norm of the remaining capacity; ``dot`` maximizes the weighted dot product of the
    remaining capacity and the chunk's demand.
    """

    tokens: int = 4096
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if min(self.tokens, self.documents, self.attention) <= 0:
            raise ValueError("All limits must be positive")
        if self.rule not in ("norm", "dot"):
            raise ValueError("The rule must be 'norm' or 'dot'")


def split_into_chunks(
    documents: DataFrame, tokenizer_file: str, eos_token_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split it if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the
    document), ``length`` and ``ids`` (little-endian uint32 token IDs). Null or empty text yields
    only the EOS token. Rows are chunked independently regardless of ID; other columns are ignored.
    """
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(tokenizer_file))

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = encoder.value.encode(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], eos_token_id)
        sizes = np.diff(offsets) + 1
        n_chunks = -(-sizes // max_tokens)
        row = np.repeat(np.arange(len(sizes)), n_chunks)
        chunk = arrays.concat_ranges(0, n_chunks)
        lengths = np.minimum(sizes[row] - chunk * max_tokens, max_tokens)
        return {
            "doc_id": batch["doc_id"].take(row),
            "piece": chunk,
            "start": chunk * max_tokens,
            "length": lengths,
            "ids": arrays.binary_array(
                token_ids, ID_BYTES * arrays.lengths_to_offsets(lengths)
            ),
        }

    texts = documents.select("doc_id", valid_text().alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return map_batches(texts, chunk_batch, schema)


def pack(
    pieces: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    chunks_per_shard: int = 16384,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Every row, including duplicates, is assigned once and keeps its other columns. Ties in length
    are broken by ``doc_id`` and ``piece``. Raises ``ValueError`` if a ``length`` is null, negative
    or over the token limit. Only IDs and lengths are sent to the packing tasks.
    """
    id_col = unique_column_name(pieces, "row")
    keyed = pieces.drop("sequence_id", "offset").withColumn(
        id_col, monotonically_increasing_id()
    )
    keyed = keep(keyed)
    has_valid_length = col("length").between(0, limits.tokens)
    n_rows, n_valid = keyed.agg(count("*"), count_if(has_valid_length)).first()
    if n_valid < n_rows:
        raise ValueError(f"Every piece needs a length from 0 to {limits.tokens}")

    shards = max(1, -(-n_rows // chunks_per_shard))
    # Salt rows that have a null doc_id with their row ID to avoid skewed shards.
    shard_hash = xxhash64(
        "doc_id", "piece", "length", when(isnull("doc_id"), col(id_col))
    )
    shard = pmod(shard_hash, lit(shards)).alias("shard")
    chunk_lengths = keyed.select(
        shard, col(id_col).alias("row"), "doc_id", "piece", "length"
    )
    assignments = map_groups(
        chunk_lengths,
        ["shard"],
        partial(_pack_shard, limits=limits, shards=shards),
        "`row` long, sequence_id long, `offset` long",
    )
    return keyed.join(assignments.withColumnRenamed("row", id_col), id_col).drop(id_col)


def best_fit(
    lengths: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in the given order and return each chunk's sequence index and offset."""
    capacity = np.array(
        [limits.tokens, limits.documents, limits.attention * limits.tokens**2]
    )
    weights = np.array(limits.weights) / capacity**2
    remaining = np.empty((3, len(lengths)))
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    n_open = 0
    for chunk, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1.0, length * length])
        candidates = np.flatnonzero(remaining[0, :n_open] >= length)
        slack = remaining.take(candidates, axis=1) - demand[:, None]
        feasible = (slack[1] >= 0) & (slack[2] >= 0)
        if feasible.any():
            cost = (
                weights @ slack**2
                if limits.rule == "norm"
                else -(weights * demand) @ slack
            )
            best_idx = candidates[np.where(feasible, cost, np.inf).argmin()]
        else:
            best_idx, n_open = n_open, n_open + 1
            remaining[:, best_idx] = capacity
        sequences[chunk], offsets[chunk] = (
            best_idx,
            limits.tokens - remaining[0, best_idx],
        )
        remaining[:, best_idx] -= demand
    return sequences, offsets


def _pack_shard(pieces: pa.Table, limits: SequenceLimits, shards: int) -> Columns:
    tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "row")]
    pieces = pieces.sort_by([("length", "descending"), *tie_breakers])
    sequences, offsets = best_fit(pieces["length"].to_numpy(), limits)
    sequence_ids = sequences * shards + pieces["shard"][0].as_py()
    return {"row": pieces["row"], "sequence_id": sequence_ids, "offset": offsets}
