"""Deduplicate the text chunks in a partition so that each distinct chunk is tokenized once.

No BPE token spans from a visible character into the ASCII whitespace that follows it, or from a letter into
a period or comma. Text can therefore be split at these boundaries into *chunks*, typically a space and a word,
which are highly repetitive.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    concat_ranges,
    slice_batches,
    from_byte_buffer,
)
from barloom.llm.corpus import TEXT

# A flat array of token ids and the offsets that delimit each text.
Tokens = tuple[np.ndarray, np.ndarray]

# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace.
_WHITESPACE_PENULTIMATE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def find_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split UTF-8 text, skipping any that might follow whitespace."""
    previous, current = data[:-1], data[1:]
    after_visible = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_letter = (
        ((current == ord(".")) | (current == ord(",")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    positions = np.flatnonzero(after_visible | after_letter) + 1
    may_follow_whitespace = data[positions - 1] >= 0x80
    may_follow_whitespace[may_follow_whitespace] = np.isin(
        data[positions[may_follow_whitespace] - 2], _WHITESPACE_PENULTIMATE_BYTES
    )
    return positions[~may_follow_whitespace]


def validate_chunk_boundaries(
    pre_tokenize: Callable[[str], list[str]], special_tokens: Iterable[str]
) -> None:
    """Raise ``ValueError`` if the tokenizer's words or special tokens span chunk boundaries."""

    def split_text(text: str) -> list[str]:
        return _split_into_chunks(pa.array([text]))[0].to_pylist()

    sample_text = "It's one, two.three.\n\n  4 ?\n- é ...\t end,\n"
    chunked_words = [
        word for chunk in split_text(sample_text) for word in pre_tokenize(chunk)
    ]
    if chunked_words != pre_tokenize(sample_text) or any(
        len(split_text(token)) > 1 for token in special_tokens
    ):
        raise ValueError(
            "this tokenizer's words do not end at white space and punctuation"
        )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch],
    encode_chunks: Callable[[pa.Array], Tokens],
    group_bytes: int,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of the batches in order, each with its token ids and per-text offsets.

    Chunks are deduplicated within each group of slices, which holds about ``group_bytes`` of text.
    """
    for group in _group_batches_by_size(batches, group_bytes):
        distinct_chunks, indices_by_batch, offsets_by_batch = _deduplicate_chunks(group)
        # Arrow's pool would otherwise retain the hash table's memory, which NumPy needs next.
        pa.default_memory_pool().release_unused()
        ids, offsets = (
            encode_chunks(distinct_chunks)
            if len(distinct_chunks)
            else (np.zeros(0, np.int32), np.zeros(1, np.int64))
        )
        pa.default_memory_pool().release_unused()
        lengths = np.diff(offsets)
        for batch, text_offsets, chunk_indices in zip(
            group, offsets_by_batch, indices_by_batch, strict=True
        ):
            indices = chunk_indices.to_numpy()
            token_counts = lengths[indices]
            yield batch, ids[
                concat_ranges(offsets[indices], token_counts)
            ], lengths_to_offsets(token_counts)[text_offsets]


def ids_type(packed: bool) -> str:
    """Return the Spark type of the column built by :func:`build_ids_column`."""
    return "binary" if packed else "array<int>"


def build_ids_column(ids: np.ndarray, offsets: np.ndarray, packed: bool) -> pa.Array:
    """Build a column of each text's token ids, as a list or, if ``packed``, as little-endian uint32 bytes."""
    if packed:
        return from_byte_buffer(
            ids.astype("<u4").view(np.uint8), 4 * offsets, pa.binary()
        )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.astype(np.int32))


def _group_batches_by_size(
    batches: Iterable[pa.RecordBatch], group_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    group, n_bytes = [], 0
    for batch in slice_batches(batches, TEXT):
        group.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= group_bytes:
            yield group
            group, n_bytes = [], 0
    if group:
        yield group


def _deduplicate_chunks(
    batches: list[pa.RecordBatch],
) -> tuple[pa.Array, list[pa.ChunkedArray], Sequence[np.ndarray]]:
    """Return the distinct chunks and, for each batch, its dictionary indices and per-text offsets into them."""
    chunks, text_offsets = zip(
        *(_split_into_chunks(batch[TEXT]) for batch in batches), strict=True
    )
    encoded = pa.chunked_array(chunks).dictionary_encode().chunks
    indices = pa.chunked_array([array.indices for array in encoded], pa.int32())
    indices_by_batch = [
        indices[start:end]
        for start, end in pairwise(lengths_to_offsets([len(array) for array in chunks]))
    ]
    return (
        encoded[-1].dictionary if encoded else pa.array([], pa.string()),
        indices_by_batch,
        text_offsets,
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_chunk_starts(data)] = is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, chunk_offsets), np.searchsorted(
        chunk_offsets, text_offsets
    )
