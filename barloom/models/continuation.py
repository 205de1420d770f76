"""Incremental gradient boosting, for early stopping on large training sets.

Spark ML cannot warm-start a model, and refitting with more and more rounds is too expensive on large data. Here the
features are binned once and cached with each row's residual. One Spark job then builds the residual histograms of
all training rows for the next tree level, for all trials at once. Splits are chosen from these histograms by
Spark ML's rules, but the threshold, feature and row samples differ from Spark ML's for the same seed.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row

from barloom.models.boosting import (
    FEATURES,
    Trees,
    TreeSettings,
    find_best_round,
    fit_boosted_trees,
    to_labelled_vectors,
)
from barloom.runtime import run_concurrently
from barloom.schema import TARGET

# Up to this many training rows, scheduling overhead dominates the runtime, so refit with Spark ML instead.
REFIT_ROWS = 200_000

# Number of tree levels to grow before computing validation errors and refreshing the cached residuals.
_LEVELS_AT_ONCE = 24
_MAX_LINEAGE = 8
_BLOCK_ROWS = 50_000
_THRESHOLD_SAMPLE_ROWS = 20_000
_REDUCE_FAN_IN = 64


def boost_trials(
    train_df: DataFrame,
    n_rows: int,
    trials: Sequence[TreeSettings],
    validation_df: DataFrame,
) -> list[tuple[Trees, int]]:
    """Fit each trial and return the trees grown until training stopped, and the number of trees to keep.

    Both DataFrames must contain ``features`` and ``target``. ``train_df`` has ``n_rows`` rows and must already be
    repartitioned and sorted.
    """
    spark = train_df.sparkSession
    vectors = to_labelled_vectors(train_df)

    def fit_group(group: list[TreeSettings]) -> list[tuple[Trees, int]]:
        if group[0].patience is None or n_rows <= REFIT_ROWS:
            return run_concurrently(
                spark,
                lambda settings: fit_boosted_trees(vectors, settings, validation_df),
                group,
            )
        edges = _compute_bin_edges(train_df, n_rows, group[0])
        fits = [_FitState(settings, edges) for settings in group]
        _grow_trees(fits, train_df, validation_df)
        return [fit.result() for fit in fits]

    groups, results = {}, {}
    for settings in trials:
        groups.setdefault(
            (settings.patience is None, settings.bins, settings.seed), []
        ).append(settings)
    for group, group_results in zip(
        groups.values(),
        run_concurrently(spark, fit_group, groups.values()),
        strict=True,
    ):
        results.update(zip(group, group_results, strict=True))
    return [results[settings] for settings in trials]


class BinnedTree(NamedTuple):
    """A single tree of :class:`Trees`, with each threshold stored as the index of the last bin that goes left."""

    inputs: list[int]
    cuts: list[int]
    gains: list[float]
    leaves: list[float]

    def places(self, bins: np.ndarray) -> np.ndarray:
        """Return the left-to-right position of the node that each row reaches after the splits made so far."""
        positions = np.zeros(bins.shape[1], np.min_scalar_type(len(self.inputs)))
        for level in range(len(self.inputs).bit_length()):
            goes_right = np.zeros(len(positions), bool)
            for position, node in enumerate(range(2**level - 1, 2 ** (level + 1) - 1)):
                goes_right |= (positions == position) & (
                    bins[self.inputs[node]] > self.cuts[node]
                )
            positions = positions + positions + goes_right
        return positions

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return np.take(self.leaves, self.places(bins))


class _LevelState(NamedTuple):
    """A partially grown tree, the candidate features of each frontier node, and the row subsampling parameters."""

    tree: BinnedTree
    choices: np.ndarray
    n_bins: int
    row_share: float
    seed: list[int]


class _FitState:
    """Training state of one trial: the ``grown`` trees, the validation error after each, and the next ``level``."""

    def __init__(self, settings: TreeSettings, edges: np.ndarray):
        self.settings, self.edges = settings, edges
        self.grown: list[BinnedTree] = []
        self.errors: list[float] = []
        self._begin_tree()

    @property
    def has_stopped(self) -> bool:
        return len(self.errors) >= self._rounds()[1]

    def split(self, histograms: np.ndarray) -> None:
        """Split each frontier node to minimize squared error, given row counts and residual sums per bin."""
        tree, children = self.level.tree, []
        # As in Spark ML, the first tree has no shrinkage, and later gains are based on twice the residual.
        learning_rate, gain_scale = (self.settings.rate, 4) if self.grown else (1.0, 1)
        for (mean, is_splittable), inputs, histogram in zip(
            self._nodes, self.level.choices, histograms, strict=True
        ):
            n_left, left = histogram.cumsum(axis=2)
            n_right = n_left[:, -1:] - n_left
            right = left[:, -1:] - left
            n_rows = max(n_left[0, -1], 1)
            mean = float(left[0, -1] / n_rows) if is_splittable else mean
            left = left / n_left.clip(1)
            right = right / n_right.clip(1)
            gains = n_left * n_right / n_rows * np.square(left - right)
            gains[np.minimum(n_left, n_right) < self.settings.min_leaf_rows] = 0
            best = np.unravel_index(gains.argmax(), gains.shape)
            should_split = is_splittable and gains[best] > 0
            tree.inputs.append(int(inputs[best[0]]) if should_split else 0)
            tree.cuts.append(int(best[1]) if should_split else 0)
            tree.gains.append(gain_scale * float(gains[best]) if should_split else 0.0)
            children += (
                [(float(left[best]), True), (float(right[best]), True)]
                if should_split
                else [(mean, False)] * 2
            )
        if len(children) < 2**self.settings.depth:
            self._begin_level(tree, children)
        else:
            self.grown.append(
                tree._replace(leaves=[learning_rate * mean for mean, _ in children])
            )
            self._begin_tree()

    def result(self) -> tuple[Trees, int]:
        best_round, last_round = self._rounds()
        inputs, cuts, gains, leaves = map(
            np.array, zip(*self.grown[:last_round], strict=True)
        )
        return (
            Trees(
                inputs,
                np.where(gains > 0, self.edges[inputs, cuts], 0.0),
                gains,
                leaves,
            ),
            best_round,
        )

    def _rounds(self) -> tuple[int, int]:
        best_round = find_best_round(
            self.errors[: self.settings.rounds], self.settings.patience
        )
        return best_round, min(
            best_round + self.settings.patience, self.settings.rounds
        )

    def _begin_tree(self) -> None:
        self._begin_level(BinnedTree([], [], [], []), [(0.0, True)])

    def _begin_level(self, tree: BinnedTree, nodes: list[tuple[float, bool]]) -> None:
        """Start a level from (mean residual, is splittable) pairs. Unsplittable nodes pad out a shallower leaf."""
        seed = [self.settings.seed % 2**64, len(self.grown)]
        n_features = len(self.edges)
        permutations = (
            np.random.default_rng([*seed, len(nodes)])
            .random((len(nodes), n_features))
            .argsort()
        )
        feature_subsets = np.sort(
            permutations[:, : math.ceil(self.settings.input_share * n_features)]
        )
        self._nodes, self.level = nodes, _LevelState(
            tree,
            feature_subsets,
            self.settings.bins,
            self.settings.row_share,
            [*seed, 0],
        )


class _BinnedBlock(NamedTuple):
    """A block of rows, with an array of bin indices per feature and an array of residuals per fit index."""

    bins: np.ndarray
    residuals: dict[int, np.ndarray]


class _BinnedRows:
    """Binned rows cached as an RDD of blocks. Each pass applies the trees not yet included in the cached residuals."""

    def __init__(self, rows: DataFrame, fits: Sequence[_FitState], n_partitions: int):
        encode = partial(_bin_batches, fits[0].edges)
        batches = rows.select(FEATURES, TARGET).mapInArrow(
            encode, "n_rows long, bins binary, labels binary"
        )
        blocks = batches.rdd.coalesce(n_partitions).mapPartitions(
            partial(_blocks, _bin_dtype(fits[0].edges), len(fits))
        )
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._depth = 1 if n_partitions <= _REDUCE_FAN_IN else 2
        self._seen = dict.fromkeys(range(len(fits)), 0)
        self._renewals = 0

    def total(
        self, aggregate_partition: Callable, fits: dict[int, _FitState]
    ) -> dict[int, np.ndarray]:
        """Sum ``aggregate_partition(unapplied trees, partition index, blocks)`` over all partitions, per fit."""
        partial_sums = self._cached[-1].mapPartitionsWithIndex(
            partial(aggregate_partition, self._unseen(fits))
        )
        return partial_sums.treeReduce(_merge_sums, self._depth)

    def renew(self, fits: dict[int, _FitState]) -> None:
        """Cache the current residuals, periodically recomputing them from the labels to keep the lineage short."""
        self._renewals += 1
        blocks = self._cached[-1]
        trees = self._unseen(fits)
        if self._renewals % _MAX_LINEAGE == 0:
            blocks = self._cached[0]
            trees = {fit_index: list(fit.grown) for fit_index, fit in fits.items()}
        self._cached.append(
            blocks.map(partial(_update_residuals, trees)).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
        )
        self._seen = {fit_index: len(fit.grown) for fit_index, fit in fits.items()}
        if len(self._cached) > 3:
            self._cached.pop(1).unpersist()

    def close(self) -> None:
        for blocks in self._cached:
            blocks.unpersist()

    def _unseen(self, fits: dict[int, _FitState]) -> dict[int, list[BinnedTree]]:
        return {
            fit_index: fit.grown[self._seen[fit_index] :]
            for fit_index, fit in fits.items()
        }


def _grow_trees(
    fits: Sequence[_FitState], train_df: DataFrame, validation_df: DataFrame
) -> None:
    """Grow all fits one level at a time, until each stops early or reaches its maximum number of rounds."""
    active_fits, n_partitions = dict(enumerate(fits)), train_df.rdd.getNumPartitions()
    with closing(_BinnedRows(train_df, fits, n_partitions)) as train_rows, closing(
        _BinnedRows(validation_df, fits, n_partitions)
    ) as validation_rows:
        while active_fits:
            for _ in range(_LEVELS_AT_ONCE):
                levels = {
                    fit_index: fit.level for fit_index, fit in active_fits.items()
                }
                for fit_index, histograms in train_rows.total(
                    partial(_compute_histograms, levels), active_fits
                ).items():
                    active_fits[fit_index].split(histograms)
            for fit_index, (n_rows, *errors) in validation_rows.total(
                _compute_squared_errors, active_fits
            ).items():
                if not n_rows:
                    raise ValueError("early stopping needs validation bars")
                active_fits[fit_index].errors += (error / n_rows for error in errors)
            active_fits = {
                fit_index: fit
                for fit_index, fit in active_fits.items()
                if not fit.has_stopped
            }
            train_rows.renew(active_fits)
            validation_rows.renew(active_fits)


def _compute_bin_edges(
    train_df: DataFrame, n_rows: int, settings: TreeSettings
) -> np.ndarray:
    """Compute each feature's upper bin edges from sample quantiles, as in Spark ML. Unused edges are infinite."""
    fraction = min(max(_THRESHOLD_SAMPLE_ROWS, settings.bins**2) / n_rows, 1.0)
    sample = as_matrix(
        train_df.select(FEATURES)
        .sample(fraction, settings.seed)
        .toArrow()[FEATURES]
        .combine_chunks()
    )
    edges = np.full((sample.shape[1], settings.bins), np.inf)
    for feature_edges, column in zip(edges, sample.T, strict=True):
        values, counts = np.unique(column, return_counts=True)
        midpoints = values[:-1] / 2 + values[1:] / 2
        if len(values) > settings.bins:
            indices = np.searchsorted(
                counts.cumsum(),
                np.arange(1, settings.bins) * len(column) / settings.bins,
            )
            midpoints = midpoints[np.unique(indices.clip(max=len(midpoints) - 1))]
        feature_edges[: len(midpoints)] = midpoints
    return edges


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _bin_dtype(edges: np.ndarray) -> np.dtype:
    return np.min_scalar_type(edges.shape[1] - 1)


def _bin_batches(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = as_matrix(batch[FEATURES])
        labels = batch[TARGET].to_numpy().astype(float)
        bins = np.array(list(map(np.searchsorted, edges, vectors.T)), _bin_dtype(edges))
        yield pa.record_batch(
            {
                "n_rows": [len(batch)],
                "bins": [bins.tobytes()],
                "labels": [labels.tobytes()],
            }
        )


def _blocks(
    bin_type: np.dtype, n_fits: int, batches: Iterable[Row]
) -> Iterator[_BinnedBlock]:
    batches = iter(batches)
    while True:
        bins, labels, block_size = [], [], 0
        while block_size < _BLOCK_ROWS and (batch := next(batches, None)):
            bins.append(np.frombuffer(batch.bins, bin_type).reshape(-1, batch.n_rows))
            labels.append(np.frombuffer(batch.labels))
            block_size += batch.n_rows
        if not block_size:
            return
        yield _BinnedBlock(
            np.hstack(bins), dict.fromkeys(range(n_fits), np.concatenate(labels))
        )


def _update_residuals(
    unseen: dict[int, list[BinnedTree]], block: _BinnedBlock
) -> _BinnedBlock:
    residuals = {fit_index: block.residuals[fit_index].copy() for fit_index in unseen}
    for fit_index, trees in unseen.items():
        for tree in trees:
            residuals[fit_index] -= tree.predict(block.bins)
    return _BinnedBlock(block.bins, residuals)


def _compute_histograms(
    levels: dict[int, _LevelState],
    unseen: dict[int, list[BinnedTree]],
    partition: int,
    blocks: Iterator[_BinnedBlock],
) -> Iterator[dict[int, np.ndarray]]:
    """Compute row counts and residual sums by candidate feature and bin, for each fit and node."""
    histograms, rngs = {}, {}
    for fit_index, level in levels.items():
        histograms[fit_index] = np.zeros(
            (len(level.choices), 2, level.choices.shape[1], level.n_bins)
        )
        rngs[fit_index] = np.random.default_rng([*level.seed, partition])
    for bins, residuals in map(partial(_update_residuals, unseen), blocks):
        for fit_index, (
            tree,
            feature_subsets,
            n_bins,
            subsample_rate,
            _,
        ) in levels.items():
            positions = tree.places(bins)
            is_sampled = (
                subsample_rate >= 1
                or rngs[fit_index].random(len(positions)) < subsample_rate
            )
            for position, (counts, residual_sums) in enumerate(histograms[fit_index]):
                rows = np.flatnonzero((positions == position) & is_sampled)
                node_histogram = _build_node_histogram(
                    bins, feature_subsets[position], rows, residuals[fit_index], n_bins
                )
                counts += node_histogram.imag
                residual_sums += node_histogram.real
    yield histograms


def _build_node_histogram(
    bins: np.ndarray,
    inputs: np.ndarray,
    rows: np.ndarray,
    residuals: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Sum the residuals (real part) and count the rows (imaginary part) per bin, in one pass per feature."""
    histogram = np.zeros((len(inputs), n_bins), complex)
    weights = residuals.take(rows) + 1j
    for feature_histogram, feature in zip(histogram, inputs, strict=True):
        bin_indices = (
            bins[feature] if len(rows) == len(residuals) else bins[feature].take(rows)
        )
        np.add.at(feature_histogram, bin_indices.astype(np.intp), weights)
    return histogram


def _compute_squared_errors(
    unseen: dict[int, list[BinnedTree]], _partition: int, blocks: Iterator[_BinnedBlock]
) -> Iterator[dict[int, np.ndarray]]:
    """For each fit, compute the row count followed by the sum of squared errors after each new tree."""
    sums = {fit_index: np.zeros(len(trees) + 1) for fit_index, trees in unseen.items()}
    for bins, residuals in blocks:
        for fit_index, trees in unseen.items():
            errors = residuals[fit_index]
            sums[fit_index][0] += len(errors)
            for tree_number, tree in enumerate(trees, 1):
                errors = errors - tree.predict(bins)
                sums[fit_index][tree_number] += np.square(errors).sum()
    yield sums


def _merge_sums(
    first: dict[int, np.ndarray], second: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {fit_index: sums + second[fit_index] for fit_index, sums in first.items()}
