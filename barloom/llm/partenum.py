"""PartEnum signatures of shingle sets (Arasu, Ganti and Kaushik, 2006).

Two sets with a Jaccard similarity of ``t`` differ in at most ``k = size * (1 - t) / t`` shingles, where ``size``
is the size of either set. The shingle hash range is split into more than ``k / 2`` partitions, so at least one
partition contains at most one difference. Each partition is split into three cells, and each pair of cells yields
a signature. The pair that excludes the difference gives both sets the same signature.

Set sizes are grouped into bands, each with a fixed number of partitions. Two sets are matched in the band of the
smaller one.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from barloom.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
    rolling_hashes,
)
from barloom.llm.words import WHITESPACE, Words

CELLS_PER_PARTITION = 3
# The maximum set size in each band.
BAND_UPPER_BOUNDS = np.unique([3**power // 2**power for power in range(56)])
# Extra partitions let small sets avoid signatures that cover no shingles.
_EXTRA_PARTITIONS = 2


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for shingles of ``words`` words and a Jaccard similarity of at least ``threshold``."""

    words: int
    threshold: Fraction

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text as a flat array, with per-text offsets."""
        words = Words(texts, WHITESPACE)
        lengths = np.diff(words.bounds)
        starts = words.bounds + np.arange(len(texts) + 1) * (self.words - 1)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = words.hashes()
        counts = np.where(lengths > 0, np.maximum(lengths - self.words + 1, 1), 0)
        hashes = rolling_hashes(padded, self.words)[concat_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        _sort_segments(hashes, offsets)
        distinct_indices = np.flatnonzero(
            run_start_mask(hashes) | run_start_mask(parent_indices(offsets))
        )
        return hashes[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many signatures each set may skip. Similar sets always share more than this number."""
        return self._band_spare(self._lowest_band(sizes))

    def signatures(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of the given sets and the set index of each. Empty sets have no signatures."""
        sizes = np.diff(offsets)
        lowest_bands = self._lowest_band(sizes)
        n_bands = np.where(
            sizes > 0, np.searchsorted(BAND_UPPER_BOUNDS, sizes) - lowest_bands + 1, 0
        )
        set_indices = parent_indices(lengths_to_offsets(n_bands))
        bands = concat_ranges(lowest_bands, n_bands)
        sizes = sizes[set_indices]
        upper_bounds = BAND_UPPER_BOUNDS[bands]
        n_skippable = self._band_spare(bands)

        n_cells = CELLS_PER_PARTITION * (
            (self._differences(upper_bounds) + n_skippable) // 2 + 1 + _EXTRA_PARTITIONS
        )
        cell_offsets = lengths_to_offsets(n_cells)
        shingles = hashes[concat_ranges(offsets[set_indices], sizes)]
        cells = (shingles >> np.uint64(33)).astype(np.int64) * np.repeat(
            n_cells, sizes
        ) >> 31
        counts = np.bincount(
            cells + np.repeat(cell_offsets[:-1], sizes), minlength=cell_offsets[-1]
        )
        sums = np.diff(
            np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix64(shingles))])[
                lengths_to_offsets(counts)
            ]
        )

        signatures = mix64(
            _sum_other_cells(sums) + mix64(concat_ranges(bands << 40, n_cells))
        )
        budgets = self._differences(np.minimum(sizes, upper_bounds)) + n_skippable
        in_prefix = _select_prefix_signatures(
            signatures, _sum_other_cells(counts), cell_offsets, budgets
        )
        return (
            signatures[in_prefix].view(np.int64),
            np.repeat(set_indices, n_cells)[in_prefix],
        )

    def _differences(self, sizes: np.ndarray) -> np.ndarray:
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def _lowest_band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            BAND_UPPER_BOUNDS,
            -(-sizes * self.threshold.numerator // self.threshold.denominator),
        )

    def _band_spare(self, bands: np.ndarray) -> np.ndarray:
        return (self._differences(BAND_UPPER_BOUNDS[bands]) + 4) // 8


def _sum_other_cells(values: np.ndarray) -> np.ndarray:
    first, second, third = values.reshape(-1, CELLS_PER_PARTITION).T
    return np.column_stack([second + third, first + third, first + second]).ravel()


def _select_prefix_signatures(
    signatures: np.ndarray,
    n_shingles: np.ndarray,
    offsets: np.ndarray,
    budgets: np.ndarray,
) -> np.ndarray:
    """Return a mask of each set's shortest signature prefix that ``budgets`` differences cannot fully invalidate.

    Signatures covering the most shingles come first. All sets use the same order, so the first signatures that
    two sets share are selected by both. It takes one difference to invalidate the first two signatures of a
    partition, and another to invalidate the third.
    """
    inverted_counts = (255 - np.minimum(n_shingles, 255)).astype(np.uint64)
    sort_keys = inverted_counts << np.uint64(55) | signatures >> np.uint64(9)
    first, second, third = sort_keys.reshape(-1, CELLS_PER_PARTITION).T
    median = np.clip(third, np.minimum(first, second), np.maximum(first, second))
    keys_with_cost = sort_keys << np.uint64(1) | (
        sort_keys != np.repeat(median, CELLS_PER_PARTITION)
    )
    _sort_segments(keys_with_cost, offsets)
    cumulative_cost = lengths_to_offsets((keys_with_cost & np.uint64(1)).view(np.int64))
    last_indices = (
        np.searchsorted(
            cumulative_cost, cumulative_cost[offsets[:-1]] + budgets, side="right"
        )
        - 1
    )
    return sort_keys <= np.repeat(
        keys_with_cost[last_indices] >> np.uint64(1), np.diff(offsets)
    )


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
