"""Block codec for token ids using static rANS (range asymmetric numeral systems; Duda, 2013), interleaved as in Giesen (2014).

The id at index ``i`` of a block is assigned to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words. Decoding a block requires only the frequency table. Binary layout (little-endian)::

    header       "rANS", crc32 of the frequency table, id count, lane count, steps per segment   5 x 4 bytes
    checkpoints  per segment: word offset, crc32 of its ids, lane states                         4 + 4 + 8 x n_lanes
    words        4 bytes each

Decoding can start at any checkpoint, so segments can be skipped or decoded in parallel.
"""

import struct
import zlib

import numpy as np

SCALE_BITS = 20
MAX_LANES = 4096
SEGMENT_STEPS = 512

_HEADER_FORMAT = "<4sIIII"
_MAGIC = b"rANS"
_SCALE = np.uint64(SCALE_BITS)
_WORD_BITS = np.uint64(32)
_LOWEST_STATE = np.uint64(1 << 32)


class CorruptBlockError(ValueError):
    """A block does not hold what was written, or was written with another frequency table."""


def normalize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts to frequencies that sum to ``2 ** SCALE_BITS``, keeping every nonzero count nonzero."""
    is_present = counts > 0
    remaining_slots = (1 << SCALE_BITS) - is_present.sum()
    if remaining_slots < 0:
        raise ValueError(f"more than {1 << SCALE_BITS:,} distinct ids")
    frequencies = is_present + (counts / max(counts.sum(), 1) * remaining_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << SCALE_BITS) - frequencies.sum()
    return frequencies


class RansCodec:
    """Encodes and decodes blocks using a frequency table from :func:`normalize_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = np.asarray(frequencies, np.uint64)
        self._below = np.cumsum(self._frequency) - self._frequency
        self._id_at = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )
        self._table_checksum = _checksum(self._frequency)

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids as a single block."""
        n_lanes = min(len(ids) // SEGMENT_STEPS + 1, MAX_LANES)
        segment_size = n_lanes * SEGMENT_STEPS
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, _LOWEST_STATE)
        words = []
        n_words = 0
        for start in reversed(range(0, len(ids), n_lanes)):
            step_ids = ids[start : start + n_lanes].astype(np.intp)
            frequency = self._frequency[step_ids]
            state = states[: len(step_ids)]
            if not frequency.all():
                raise ValueError("an id is not in the frequency table")
            overflow_lanes = np.flatnonzero(
                state >> np.uint64(64 - SCALE_BITS) >= frequency
            )
            words.append(state[overflow_lanes].astype("<u4"))
            n_words += len(overflow_lanes)
            state[overflow_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (quotient << _SCALE) + remainder + self._below[step_ids]
            if start % segment_size == 0:
                checkpoints[start // segment_size] = (
                    n_words,
                    _checksum(ids[start : start + segment_size]),
                    states,
                )
        checkpoints["words_before"] = n_words - checkpoints["words_before"]
        header = struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            self._table_checksum,
            len(ids),
            n_lanes,
            SEGMENT_STEPS,
        )
        return b"".join(
            [
                header,
                checkpoints.tobytes(),
                *(chunk.tobytes() for chunk in reversed(words)),
            ]
        )

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, end)``. Only the segments covering that range are decoded and checksummed."""
        try:
            magic, table_checksum, n_ids, n_lanes, segment_steps = struct.unpack_from(
                _HEADER_FORMAT, block
            )
            segment_size = n_lanes * segment_steps
            header_size = struct.calcsize(_HEADER_FORMAT)
            checkpoints = np.frombuffer(
                block,
                _checkpoint_dtype(n_lanes),
                -(-n_ids // segment_size),
                header_size,
            )
            words = np.frombuffer(block, "<u4", offset=header_size + checkpoints.nbytes)
        except (struct.error, ValueError, ZeroDivisionError) as error:
            raise CorruptBlockError("the block's layout is broken") from error
        if (magic, table_checksum) != (_MAGIC, self._table_checksum):
            raise CorruptBlockError(
                "the block was not written with this frequency table"
            )
        end = n_ids if end is None else end
        if end > n_ids:
            raise CorruptBlockError(f"the block holds {n_ids} ids, not {end}")
        aligned_start = start - start % segment_size
        ids = np.empty(
            min(-(-end // segment_size) * segment_size, n_ids) - aligned_start, np.int32
        )
        for offset in range(0, len(ids), segment_size):
            self._decode_segment(
                checkpoints[(aligned_start + offset) // segment_size],
                words,
                ids[offset : offset + segment_size],
            )
        return ids[start - aligned_start : end - aligned_start]

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, ids: np.ndarray
    ) -> None:
        states = checkpoint["states"].copy()
        word_offset = int(checkpoint["words_before"])
        for start in range(0, len(ids), len(states)):
            state = states[: len(ids) - start]
            slots = state & np.uint64((1 << SCALE_BITS) - 1)
            ids[start : start + len(state)] = step_ids = self._id_at[
                slots.view(np.int64)
            ].astype(np.intp)
            state[:] = (
                self._frequency[step_ids] * (state >> _SCALE)
                + slots
                - self._below[step_ids]
            )
            underflow_lanes = np.flatnonzero(state < _LOWEST_STATE)
            if word_offset + len(underflow_lanes) > len(words):
                raise CorruptBlockError("the block ends too early")
            state[underflow_lanes] = (
                state[underflow_lanes] << _WORD_BITS
                | words[word_offset : word_offset + len(underflow_lanes)]
            )
            word_offset += len(underflow_lanes)
        if _checksum(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("a segment fails its checksum")


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("words_before", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(values.astype("<u4"))
