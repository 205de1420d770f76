"""Vectorized word splitting and hashing for batches of texts."""

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    sliding_byte_view,
    lengths_to_offsets,
    to_byte_buffer,
    mix64,
    concat_ranges,
    from_byte_buffer,
)

# Word separators used by the operators: ASCII whitespace, and all non-alphanumeric ASCII characters.
WHITESPACE = b"\t\n\x0b\x0c\r "
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The ASCII-lowercased words of a batch of texts. ``bounds`` holds each text's offsets into the word list."""

    def __init__(self, texts: pa.Array, separators: bytes):
        data, text_offsets = to_byte_buffer(texts)
        lowercased = data.tobytes().lower()
        is_word_byte = np.frombuffer(
            lowercased.translate(bytes(code not in separators for code in range(256))),
            bool,
        )
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        self._data = np.frombuffer(lowercased + bytes(8), np.uint8)
        self._starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self._ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self._starts, text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = sliding_byte_view(self._data, "<u8")
        lengths = self._ends - self._starts
        hashes = mix64(
            uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_blocks = (
            uint64_view[self._starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks ^ mix64(offsets)), lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at the given indices, or all words by default."""
        offsets = np.append(
            np.column_stack([self._starts, self._ends]), len(self._data)
        )
        return from_byte_buffer(self._data, offsets).take(
            2 * (np.arange(len(self._starts)) if indices is None else indices)
        )
