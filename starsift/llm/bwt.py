"""Count repeated byte windows within a shard using its Burrows-Wheeler transform (BWT).

The LCP array is built one level at a time, following Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013).
"""

import numpy as np

from starsift.llm.arrays import concat_ranges, run_offsets

# Two ranks and a position must fit into one 64-bit sort key.
_RANK_BITS = 21
MAX_BYTES = 2**_RANK_BITS - 2


def count_occurrences(data: np.ndarray, weights: np.ndarray, length: int) -> np.ndarray:
    """Return the weighted occurrence count of the ``length``-byte window at each position."""
    symbols = np.append(data.astype(np.uint16) + 1, np.uint16(0))
    suffixes = suffix_array(symbols, length)
    is_interval_start = lcp_array(symbols[suffixes - 1], length) < length
    interval_ids = np.cumsum(is_interval_start)[1:]
    # Skip the first row, which belongs to the sentinel.
    totals = np.empty(len(data))
    totals[suffixes[1:]] = np.bincount(interval_ids, weights[suffixes[1:]])[
        interval_ids
    ]
    return totals


def suffix_array(symbols: np.ndarray, limit: int) -> np.ndarray:
    """Sort suffixes by their first ``limit`` symbols using prefix doubling.

    For patterns up to that length, the result is equivalent to a fully sorted suffix array. The
    input must end with a 0 sentinel that appears nowhere else.
    """
    size = len(symbols)
    if size > MAX_BYTES + 1:
        raise ValueError(f"A shard holds at most {MAX_BYTES} bytes")
    keys, depth = _pack_prefixes(symbols)
    suffixes = np.empty(size, np.int64)
    rank = np.empty(size, np.int64)
    # Re-sort only the suffixes that are still tied, within the rows they already occupy.
    tied = rows = np.arange(size)
    while len(tied):
        packed = np.sort(keys << _RANK_BITS | tied)
        tied = packed & (2**_RANK_BITS - 1)
        suffixes[rows] = tied
        if depth >= limit:
            break
        packed >>= _RANK_BITS
        is_boundary = np.ones(len(tied) + 1, bool)
        np.not_equal(packed[1:], packed[:-1], out=is_boundary[1:-1])
        rank[tied] = group_rank = np.maximum.accumulate(rows * is_boundary[:-1])

        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        tied, rows = tied[still_tied], rows[still_tied]
        keys = group_rank[still_tied] << _RANK_BITS | rank[depth:][tied]
        depth *= 2
    return suffixes


def lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous row, capped at ``limit``.

    Rows that share a prefix of ``n`` symbols form an interval. Extending it backwards by each
    symbol in its BWT range gives the intervals for ``n + 1``. If one of these ends at an unvisited
    boundary, the LCP there is ``n``, and only such intervals are extended further. Values are
    therefore found in ascending order, so the search can stop at the limit.
    """
    size = len(bwt)
    lf, prev_occurrence, next_occurrence = _lf_mapping(bwt)
    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for length in range(limit):
        widths = high - low
        rows = concat_ranges(low, widths)
        # A symbol's first and last rows in an interval LF-map to the endpoints of its extension.
        # Extensions don't overlap, so sorting starts and ends separately pairs them up.
        targets = lf[rows]
        low = np.sort(targets.compress(prev_occurrence[rows] < np.repeat(low, widths)))
        high = (
            np.sort(targets.compress(next_occurrence[rows] >= np.repeat(high, widths)))
            + 1
        )
        unvisited = np.flatnonzero(lcp.take(high) == limit)
        if not len(unvisited):
            break
        low, high = low[unvisited], high[unvisited]
        lcp[high] = length
    return lcp[:size]


def _pack_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, int]:
    """Pack each suffix's prefix into an integer key. Return the keys and the prefix length."""
    codes = np.cumsum(np.bincount(symbols) > 0) - 1
    bits = max(1, int(codes[-1]).bit_length())
    depth = 2 * _RANK_BITS // bits
    padded = np.append(codes[symbols], np.zeros(depth, np.int64))
    keys = np.zeros(len(symbols), np.int64)
    for offset in range(depth):
        keys <<= bits
        keys |= padded[offset : offset + len(symbols)]
    return keys, depth


def _lf_mapping(bwt: np.ndarray) -> np.ndarray:
    """Return each row's LF mapping and the previous and next rows with the same symbol."""
    size = len(bwt)
    by_symbol = np.argsort(bwt, kind="stable")
    symbol_offsets = run_offsets(bwt[by_symbol])
    mappings = lf, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf[by_symbol] = np.arange(size)
    prev_occurrence[by_symbol[1:]] = by_symbol[:-1]
    prev_occurrence[by_symbol[symbol_offsets[:-1]]] = -1
    next_occurrence[by_symbol[:-1]] = by_symbol[1:]
    next_occurrence[by_symbol[symbol_offsets[1:] - 1]] = size
    return mappings
