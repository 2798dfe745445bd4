"""Per-document sets of word n-grams (shingles), sorted in a global order.

The order puts rare shingles first. Counting frequencies is the only step that shuffles data for
every word in the corpus, so each entry is just four bytes and a count, packed into binary arrays.
Documents are partitioned into blocks of bounded size, each block's partial counts are shuffled by
hash range, and the totals are joined back to the blocks. Even the most frequent shingle is shuffled
only once per block.

Counter collisions only overestimate frequencies. This changes the order consistently for all
documents, and the similarity join is exact under any global order.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, shiftright, xxhash64

from starsift.llm import arrays, words
from starsift.llm.columns import text_bytes
from starsift.llm.tasks import Columns, map_groups, prepare_session, table_maker
from starsift.session import get_shuffle_partitions

# A shingle's rank is its band (the bit length of its frequency, minus 1) followed by hash bits.
_HASH_BITS = 58
_TOP_BAND = 31
# Each frequency band is split into 2**_FRAGMENT_BITS fragments.
_FRAGMENT_BITS = 1


def fragment_of(rank: Column) -> Column:
    """Return the fragment of the global order that contains a shingle's rank."""
    return shiftright(rank, _HASH_BITS - _FRAGMENT_BITS)


def ranked_sets(
    documents: DataFrame, n: int, threshold_percent: int, block_bytes: int
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``size``, ``digest`` and ``shared`` shingles of its set.

    ``shared`` holds the sorted ranks of the shingles that may also occur in another row. It is null
    if they make up less than ``threshold_percent`` of the set, since the row then can't reach the
    similarity threshold. Duplicate texts are distributed across blocks by their ids.
    """
    spark = documents.sparkSession
    prepare_session(spark)
    # Add a per-row overhead, since a row uses memory even if its text is empty.
    total_bytes = documents.agg(F.sum(length(text_bytes()) + 64)).first()[0] or 0
    num_partitions = get_shuffle_partitions(spark)
    num_blocks = max(num_partitions, -(-total_bytes // block_bytes))

    def repartition_by_id(rows: DataFrame, id_col: str) -> DataFrame:
        """Partition directly by id; hashing so few keys would skew some partitions by 3x."""
        return rows.repartitionById(num_partitions, id_col)

    block = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).cast("int").alias("block")
    blocks = repartition_by_id(
        documents.select(block, "doc_id", text_bytes().alias("data")), "block"
    )
    partial_counts = map_groups(
        blocks,
        ["block"],
        partial(_count_block, n=n, range_count=num_blocks),
        "sender int, range int, counters binary, counts binary",
    )
    frequency_bands = map_groups(
        repartition_by_id(partial_counts, "range"),
        ["range"],
        _aggregate_range,
        "sender int, range int, bands binary",
    )

    id_type = blocks.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, size long, digest binary, shared array<long>"
    to_table = table_maker(spark, schema)
    cogrouped = blocks.groupBy("block").cogroup(
        repartition_by_id(frequency_bands, "sender").groupBy("sender")
    )
    return cogrouped.applyInArrow(
        lambda rows, range_bands: to_table(
            _rank_block(rows, range_bands, n, num_blocks, threshold_percent)
        ),
        schema,
    )


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as flat values and offsets."""
    tokens = words.split_words(texts, words.NON_WHITESPACE)
    word_counts = np.diff(tokens.bounds)
    # Zero padding separates texts and completes the single shingle of a text under n words.
    starts = tokens.bounds[:-1] + n * np.arange(len(word_counts))
    padded = np.zeros(tokens.bounds[-1] + n * (len(word_counts) + 1), np.uint64)
    padded[arrays.concat_ranges(starts, word_counts)] = words.hash_strings(
        tokens.values
    )

    hashes = np.zeros(len(padded) - n, np.uint64)
    for offset in range(n):
        hashes = arrays.mix_hashes(hashes + padded[offset : offset + len(hashes)])
    ends = starts + np.maximum(word_counts - n + 1, word_counts > 0)
    sets = [
        arrays.sorted_distinct(hashes[start:end]) for start, end in zip(starts, ends)
    ]
    return np.concatenate([hashes[:0], *sets]), arrays.lengths_to_offsets(
        [len(shingles) for shingles in sets]
    )


def _counter_indices(hashes: np.ndarray, range_count: int) -> np.ndarray:
    """Return each shingle's counter index: range in the high 32 bits, counter in the low 32."""
    shift = np.uint64(32)
    return (hashes >> shift) % np.uint64(range_count) << shift | hashes & np.uint64(
        2**32 - 1
    )


def _count_block(rows: pa.Table, n: int, range_count: int) -> Columns:
    hashes, _ = shingle_sets(rows["data"].combine_chunks(), n)
    counters = np.sort(_counter_indices(hashes, range_count))
    runs = arrays.run_offsets(counters)
    counters = counters[runs[:-1]]
    counts = np.diff(runs)
    range_ids = counters >> np.uint64(32)
    offsets = arrays.run_offsets(range_ids)
    return {
        "sender": np.full(len(offsets) - 1, rows["block"][0].as_py()),
        "range": range_ids[offsets[:-1]],
        "counters": arrays.binary_array(counters.astype("<u4"), 4 * offsets),
        "counts": arrays.binary_array(counts.astype("<u4"), 4 * offsets),
    }


def _aggregate_range(rows: pa.Table) -> Columns:
    counters, offsets = arrays.raw_bytes(rows["counters"].combine_chunks())
    counts, _ = arrays.raw_bytes(rows["counts"].combine_chunks())
    _, inverse = np.unique(counters.view("<u4"), return_inverse=True)
    bands = np.minimum(np.log2(np.bincount(inverse, counts.view("<u4"))), _TOP_BAND)
    packed_bands = arrays.binary_array(bands.astype(np.uint8)[inverse], offsets // 4)
    return {"sender": rows["sender"], "range": rows["range"], "bands": packed_bands}


def _rank_block(
    rows: pa.Table,
    range_bands: pa.Table,
    n: int,
    range_count: int,
    threshold_percent: int,
):
    hashes, offsets = shingle_sets(rows["data"].combine_chunks(), n)
    # Bands are in the same order as the block's sorted counters, so no join key is needed.
    _, inverse = np.unique(_counter_indices(hashes, range_count), return_inverse=True)
    bands = arrays.raw_bytes(range_bands.sort_by("range")["bands"].combine_chunks())[0][
        inverse
    ]
    ranks = bands.astype(np.int64) << _HASH_BITS
    ranks |= (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)

    sizes = np.diff(offsets)
    candidate_mask = (sizes > 0) & (
        100 * arrays.row_sums(bands > 0, offsets) >= threshold_percent * sizes
    )
    doc_slices = [slice(start, end) for start, end in zip(offsets, offsets[1:])]
    shared = [
        np.sort(ranks[s][bands[s] > 0]) if is_candidate else None
        for s, is_candidate in zip(doc_slices, candidate_mask)
    ]
    return {
        "doc_id": rows["doc_id"],
        "size": sizes,
        "digest": [xxhash.xxh3_128_digest(hashes[s]) for s in doc_slices],
        "shared": pa.array(shared, pa.list_(pa.int64())),
    }
