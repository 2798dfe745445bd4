"""Brute-force reference implementations used to verify the exact operators."""

import itertools
import re
from collections import Counter


def repeated_spans(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    """Return each text's maximal spans covered by ``length``-byte windows repeated in the corpus."""
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + length] for i in range(len(data) - length + 1)]
        for data in encoded
    ]
    counts = Counter(itertools.chain(*windows))
    spans_per_text = []
    for text_windows in windows:
        spans = []
        for start in (i for i, window in enumerate(text_windows) if counts[window] > 1):
            span_start = spans.pop()[0] if spans and spans[-1][1] >= start else start
            spans.append((span_start, start + length))
        spans_per_text.append(spans)
    return spans_per_text


def remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Return ``data`` with the given byte spans removed."""
    for start, end in reversed(spans):
        data = data[:start] + data[end:]
    return data


def shingles(text: str | None, n: int = 5) -> frozenset:
    """Return the distinct word n-grams; a non-blank text under ``n`` words yields one shingle."""
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def find_similar_pairs(
    sets: list[frozenset], threshold_pct: int
) -> list[tuple[int, int]]:
    """Return index pairs of sets with a Jaccard similarity of at least ``threshold_pct`` percent."""
    return [
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if a
        and 100 * (overlap := len(a & b)) >= threshold_pct * (len(a) + len(b) - overlap)
    ]


def connected_components(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest index in its connected component."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def split_words(text: str | None) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII bytes, lowercasing only A-Z."""
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_contamination(
    text: str | None, items: list[tuple], ngram_size_fn
) -> tuple[int, int, list[str]]:
    """Return a text's word count, contaminated word count and matching benchmark item IDs.

    ``ngram_size_fn`` maps an item's word count to the n-gram size used to match it.
    """
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = ngram_size_fn(len(item_words))
        ngrams = {
            tuple(item_words[i : i + n])
            for i in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))
