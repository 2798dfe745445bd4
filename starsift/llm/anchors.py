"""Split text into overlapping segments so that identical windows can be grouped by anchor.

A window's anchor is its minimizer: the substring of a fixed, shorter length with the smallest hash.
It depends only on the window's content, so identical windows have identical anchors. Adjacent
windows usually share an anchor, and a segment is the span of text covered by such a run of windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starsift.llm.arrays import concat_ranges, run_offsets, mix_hashes

# Process long texts in batches of this many windows so the arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**15
_POSITION_MASK = np.uint64(2**20 - 1)


class Segments(NamedTuple):
    """A batch of segments as parallel arrays. Each window is assigned to exactly one segment."""

    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray  # whether the anchor occurs more than once, as in periodic text


def iter_segments(data: bytes, window: int, anchor_length: int) -> Iterator[Segments]:
    """Yield the segments of a text in batches. No segment is longer than two windows."""
    num_candidates = window - anchor_length + 1
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
        hashes = _hash_substrings(
            data[offset : offset + _WINDOWS_PER_BATCH + window - 1], anchor_length
        )
        anchor_positions = _sliding_argmin(hashes, num_candidates)
        anchors = hashes.view(np.int64)[anchor_positions]

        segment_offsets = run_offsets(anchors)
        run_lengths = segment_offsets[1:] - segment_offsets[:-1]
        if run_lengths.max() > num_candidates:
            parts = -(-run_lengths // num_candidates)
            starts = (
                np.repeat(segment_offsets[:-1], parts)
                + concat_ranges(0, parts) * num_candidates
            )
            segment_offsets = np.append(starts, segment_offsets[-1])
        first = segment_offsets[:-1]
        last = segment_offsets[1:] - 1
        recurs = anchor_positions[first] != anchor_positions[last]
        yield Segments(offset + first, last - first + window, anchors[first], recurs)


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of the given length, using prefix doubling from eight bytes."""
    span = min(8, length)
    hashes = np.ndarray(len(data) - span + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = hashes & np.uint64(256**span - 1)
    while step := min(span, length - span):
        hashes = mix_hashes(hashes[:-step]) + hashes[step:]
        span += step
    return mix_hashes(hashes)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, taking the first on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, width - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & _POSITION_MASK).view(np.int64)
