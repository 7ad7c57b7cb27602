"""Tokenize a chunk of texts into one flat sequence of bytes, or of words split on ASCII whitespace."""

import numpy as np
import pyarrow as pa

from refrain.llm.arrays import (
    flatten_bytes,
    mix_hash,
    lengths_to_offsets,
    explode_indices,
)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class ByteTokens:
    """Byte-level tokens. Text ``i`` spans the token range ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = flatten_bytes(texts)
        self.byte_offsets = self.offsets

    def codes(self) -> np.ndarray:
        """Return each token's byte value, a code that is consistent across tasks."""
        return self.data

    def byte_ranges(
        self, token_starts: np.ndarray, token_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty token ranges to byte ranges in ``data``."""
        return token_starts, token_ends


class WordTokens:
    """Word-level tokens. Text ``i`` spans the token range ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array, lower_ascii: bool = False):
        self.data, self.byte_offsets = flatten_bytes(texts)
        if lower_ascii:
            self.data = self.data | (
                (self.data >= ord("A")) & (self.data <= ord("Z"))
            ) * np.uint8(0x20)
        self._solid = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._solid[1:] & self._solid[:-1]
        continues_word[self.byte_offsets] = False
        self._starts = np.flatnonzero(self._solid & ~continues_word[:-1])
        self._ends = np.flatnonzero(self._solid & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self._starts, self.byte_offsets)

    def codes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, consistent across tasks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self._ends - self._starts
        codes = mix_hash(
            uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        parent_idx, block_idx = explode_indices((lengths[long_words] - 1) // 8)
        word_idx = long_words[parent_idx]
        block_offsets = 8 * block_idx + 8
        tail_blocks = (
            uint64_view[self._starts[word_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - block_offsets, 8)]
        )
        np.add.at(codes, word_idx, mix_hash(tail_blocks ^ mix_hash(block_offsets)))
        return codes

    def symbols(self) -> np.ndarray:
        """Dictionary-encode the words, giving each distinct word an id that is unique within this chunk."""
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(self._ends - self._starts)),
            pa.py_buffer(self.data[self._solid]),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(self._starts), buffers)
        return words.dictionary_encode().indices.to_numpy()

    def byte_ranges(
        self, token_starts: np.ndarray, token_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert non-empty token ranges to byte ranges in ``data``."""
        return self._starts[token_starts], self._ends[token_ends - 1]


Tokens = ByteTokens | WordTokens


def extract_token_ranges(
    tokens: Tokens, token_starts: np.ndarray, token_ends: np.ndarray
) -> pa.Array:
    """Return the bytes of each token range as a binary array."""
    data = tokens.data.tobytes()
    byte_starts, byte_ends = tokens.byte_ranges(token_starts, token_ends)
    return pa.array(
        [
            data[start:stop]
            for start, stop in zip(byte_starts.tolist(), byte_ends.tolist())
        ],
        pa.binary(),
    )
