"""Blockwise suffix sorting with a difference cover (Burkhardt and Kärkkäinen, 2003; Kärkkäinen, 2007).

For any two positions, some shift less than ``COVER_PERIOD`` moves both into the *sample*: the positions whose
remainder modulo the period is in ``DIFFERENCE_COVER``. Once the sampled suffixes are ranked, two suffixes with the
same first ``COVER_PERIOD`` bytes can be ordered by comparing two ranks, however long their common prefix is.
The remaining suffixes can then be sorted one bucket at a time, without materializing the full suffix array.
"""

from collections.abc import Iterator

import numpy as np

from barloom.llm.arrays import sliding_byte_view, concat_ranges, run_start_mask

# A perfect difference set: each difference from 1 to 6 (mod 7) occurs exactly once between its members.
COVER_PERIOD = 7
DIFFERENCE_COVER = (0, 1, 3)
BUCKET_SUFFIXES = 1 << 15

# Maps each remainder to its index in the cover, or -1 if it is not in the cover.
_COVER_INDEX = np.array(
    [
        DIFFERENCE_COVER.index(remainder) if remainder in DIFFERENCE_COVER else -1
        for remainder in range(COVER_PERIOD)
    ]
)


class SuffixSorter:
    """Sorts the suffixes of multiple strings. Each suffix ends where its string ends, and the sort is stable.

    ``data`` holds the concatenated strings, each followed by a separator byte. String ``i`` starts at ``starts[i]``.
    """

    def __init__(self, strings: list[bytes]):
        padded_lengths = np.array([len(string) + 1 for string in strings])
        self.data = np.frombuffer(b"\0".join([*strings, bytes(8)]), np.uint8)
        self.starts = np.cumsum(padded_lengths) - padded_lengths
        self._left = (-concat_ranges(1 - padded_lengths, padded_lengths)).astype(
            np.int32
        )
        self._sample_ranks = self._rank_sample()

    def sorted_buckets(self, positions: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``positions`` in suffix order, one bucket at a time. Each suffix must have at least ``COVER_PERIOD`` bytes."""
        prefix_keys = self._heads(positions)
        splitters = np.unique(
            np.sort(prefix_keys[::64])[BUCKET_SUFFIXES // 64 :: BUCKET_SUFFIXES // 64]
        )
        bucket_ids = np.searchsorted(splitters, prefix_keys).astype(np.int32)
        for bucket_id in range(len(splitters) + 1):
            indices = np.flatnonzero(bucket_ids == bucket_id)
            indices = indices[np.argsort(prefix_keys[indices])]
            sorted_positions = positions[indices]
            is_run_start = run_start_mask(prefix_keys[indices])
            tied = _find_tied_indices(is_run_start)
            sorted_positions[tied] = self._resolve(
                sorted_positions[tied], np.cumsum(is_run_start)[tied]
            )
            yield sorted_positions

    def _heads(self, positions: np.ndarray) -> np.ndarray:
        """Pack each suffix's prefix of up to ``COVER_PERIOD`` bytes and the prefix length into an integer sort key."""
        prefix_lengths = np.minimum(self._left[positions], COVER_PERIOD).astype(
            np.uint64
        )
        unused_bits = np.uint64(64) - np.uint64(8) * prefix_lengths
        return (
            sliding_byte_view(self.data, "<u8")[positions].byteswap()
            >> unused_bits
            << unused_bits
            | prefix_lengths
        )

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling. Shifting by a multiple of the period stays within the sample."""
        positions = (
            np.arange(0, len(self._left), COVER_PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        positions = positions[positions < len(self._left)]
        suffix_lengths = self._left[positions]
        ranks = np.zeros(len(positions), np.int64)
        tied = rank_slots = np.arange(len(positions))
        sort_keys, n_periods = self._heads(positions), 1
        while len(tied):
            order = np.argsort(sort_keys)
            tied = tied[order]
            is_run_start = run_start_mask(sort_keys[order])
            ranks[tied] = group_ranks = np.maximum.accumulate(rank_slots * is_run_start)
            still_tied = _find_tied_indices(is_run_start)
            tied = tied[still_tied]
            rank_slots = rank_slots[still_tied]
            next_ranks = ranks.take(
                tied + n_periods * len(DIFFERENCE_COVER), mode="clip"
            )
            sort_keys = group_ranks[still_tied] << 32 | np.where(
                suffix_lengths[tied] >= n_periods * COVER_PERIOD, next_ranks, tied
            )
            n_periods *= 2
        return ranks

    def _resolve(self, positions: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Sort suffixes by group, breaking ties within each group of equal prefixes by sample rank.

        No single shift works for all suffixes, so each suffix's output index is found by counting the smaller ones.
        Across the shifts that move it into the sample, a suffix is compared once with each suffix of a different
        remainder, and on every shift with those of the same remainder.
        """
        periods, remainders = np.divmod(positions, COVER_PERIOD)
        residue_classes = [
            np.flatnonzero(remainders == remainder) for remainder in range(COVER_PERIOD)
        ]
        n_smaller = np.zeros(len(positions), np.int64)

        def count_smaller(indices: np.ndarray, shift: int, weight: int) -> None:
            shifted = np.arange(COVER_PERIOD) + shift
            sample_offsets = (
                shifted // COVER_PERIOD * len(DIFFERENCE_COVER)
                + _COVER_INDEX[shifted % COVER_PERIOD]
            )
            ranks = self._sample_ranks[
                periods[indices] * len(DIFFERENCE_COVER)
                + sample_offsets[remainders[indices]]
            ]
            n_smaller[
                indices[np.argsort(group_ids[indices] << 32 | ranks)]
            ] += weight * np.arange(len(indices))

        for shift in range(COVER_PERIOD):
            comparable_classes = [
                residue_classes[(residue - shift) % COVER_PERIOD]
                for residue in DIFFERENCE_COVER
            ]
            count_smaller(np.concatenate(comparable_classes), shift, 1)
            count_smaller(comparable_classes[0], shift, 1 - len(DIFFERENCE_COVER))
        sorted_positions = np.empty_like(positions)
        sorted_positions[n_smaller] = positions
        return sorted_positions


def _find_tied_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.flatnonzero(~(is_run_start & np.append(is_run_start[1:], True)))
