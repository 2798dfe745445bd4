"""Byte-level BPE encoder that produces the same ids as ``tokenizers`` with far fewer merges.

A vocabulary entry does not always encode to a single token, since the merge rules may split it
differently. Each entry is therefore encoded once up front. Pre-tokens verified to be a single token
use a lookup table, and only the rest go through BPE merging.

Texts are first split into chunks at positions that are pre-token boundaries in any context. Each
distinct chunk is encoded once and cached for later batches in the same task.
"""

import os
import re
import string
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE

from starsift.llm.arrays import binary_array, raw_bytes, row_sums, translate

ID_BYTES = 4

_MEMO_BYTES = 48 * 2**20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MAYBE_SPACE = b"\xc2\xe1\xe2\xe3"
# End of the Latin letter range. These letters never compose with each other under normalisation.
_END_OF_LATIN = 0x250
_PROBE = "It's 12345,  a\tTest.\n\n Über-all (ok)!\r\nnaïve x.y:z  \n日本語 é 'LL $5 "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Pass the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def single_token_ids(tokenizer: Tokenizer) -> dict[str, int]:
    """Map each pre-token that encodes to exactly one token to that token's id."""
    model, verified = tokenizer.model, {}
    for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        pre_token = entry.removesuffix(model.end_of_word_suffix or "")
        if [token.id for token in model.tokenize(pre_token)] == [token_id]:
            verified[pre_token] = token_id
    return verified


class Encoder:
    """Encodes full texts without adding BOS or EOS tokens. Special tokens encode to a single id.

    Requires a byte-level BPE that pre-tokenizes text into runs of letters, digits and symbols, with
    or without a leading space. Other tokenizers raise ``ValueError``.
    """

    def __init__(self, path: str):
        self._library = tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        added = tokenizer.get_added_tokens_decoder().values()
        self._specials = [token.content for token in added]
        needs_context = any(
            t.lstrip or t.rstrip or t.single_word or t.normalized for t in added
        )
        needs_context |= bool(re.search(r"\s", "".join(self._specials)))
        if (
            needs_context
            or not isinstance(tokenizer.model, BPE)
            or tokenizer.pre_tokenizer is None
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")

        self._whole = {
            word: struct.pack("<I", n)
            for word, n in single_token_ids(tokenizer).items()
        }
        # Arrow arrays cache three times as many chunks as a dict in the same amount of memory.
        self._known = self._known_ids = pa.array([], pa.large_binary())
        self._learn_spelling()
        probe_ids = np.frombuffer(self.encode(pa.array([_PROBE]))[0], "<u4").tolist()
        if probe_ids != tokenizer.encode(_PROBE, add_special_tokens=False).ids:
            raise ValueError(f"{path} splits text in a way that isn't supported")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        ids, chunk_indices, offsets = self._chunk_ids(texts)
        return (
            row_sums(pc.binary_length(ids).take(chunk_indices).to_numpy(), offsets)
            // ID_BYTES
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids as little-endian uint32, and the per-text offsets."""
        ids, chunk_indices, offsets = self._chunk_ids(texts)
        data, chunk_offsets = raw_bytes(ids.take(chunk_indices))
        return data.view("<u4"), chunk_offsets[offsets] // ID_BYTES

    def _chunk_ids(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return token ids per distinct chunk, each chunk's dictionary index, and text offsets."""
        data, offsets = raw_bytes(texts)
        splits = self._safe_cuts(data, offsets)
        encoded = binary_array(data, splits).dictionary_encode()
        return (
            self._recall(encoded.dictionary),
            encoded.indices,
            np.searchsorted(splits, offsets),
        )

    def _recall(self, chunks: pa.Array) -> pa.Array:
        """Look up the token ids of distinct chunks, encoding and caching any cache misses."""
        if self._known.nbytes + self._known_ids.nbytes > _MEMO_BYTES:
            # Frequent chunks tend to be cached early, so evict the newer half.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        hits = pc.index_in(self._known, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        model = self._library.model
        ids = [
            self._work_out(chunk.decode(), model)
            for chunk in new_chunks.to_numpy(False)
        ]
        self._known = pa.concat_arrays([self._known, new_chunks])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, pa.array(ids, pa.large_binary())]
        )
        return self._known_ids.take(cache_indices)

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        def byte_mask(values) -> np.ndarray:
            return translate(data, bytes(byte in values for byte in range(256)), bool)

        specials = [special.encode() for special in self._specials]
        ambiguous_bytes = {
            *range(ord("!")),
            *_MAYBE_SPACE,
            *(special[0] for special in specials),
        }
        next_is_safe = ~byte_mask(ambiguous_bytes)[1:]
        next_is_punctuation = byte_mask(
            set(string.punctuation.encode()).difference(*specials)
        )[1:]

        is_split = np.zeros(len(data) + 1, bool)
        # Split before the last whitespace preceding a word, unless that word is in the next text.
        is_split[:-2] = byte_mask(b" \t\n\r")[:-1] & next_is_safe
        is_split[offsets - 1] = False
        # Also split after it unless it is a space, and between a letter and punctuation.
        is_split[1:-1] |= byte_mask(b"\t\n\r")[:-1] & next_is_safe
        is_split[1:-1] |= (
            byte_mask(string.ascii_letters.encode())[:-1] & next_is_punctuation
        )
        is_split[offsets] = True
        return np.flatnonzero(is_split)

    def _work_out(self, chunk: str, model: BPE) -> bytes:
        if self._is_plain_word(chunk):
            return self._ids_of(chunk.translate(self._spelling), model)
        if any(special in chunk for special in self._specials):
            return _pack_ids(self._library.encode(chunk, add_special_tokens=False).ids)
        return b"".join(
            self._ids_of(pre_token, model) for pre_token in self._pre_tokens(chunk)
        )

    def _ids_of(self, pre_token: str, model: BPE) -> bytes:
        return self._whole.get(pre_token) or _pack_ids(
            [t.id for t in model.tokenize(pre_token)]
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]

    def _learn_spelling(self) -> None:
        """Build a per-character translation table for Latin words, which are single pre-tokens."""
        char_map = {" ": self._pre_tokens(" a")[0][:-1]}
        for letter in filter(str.isalpha, map(chr, range(_END_OF_LATIN))):
            if len(parts := self._pre_tokens(f"a{letter}a")) == 1:
                char_map[letter] = parts[0][1:-1]
        self._spelling = [char_map.get(chr(code)) for code in range(_END_OF_LATIN)]
        self._is_plain_word = re.compile(f" ?[{''.join(char_map).strip()}]+").fullmatch


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
