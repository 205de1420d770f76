"""Joint gradient boosting of several large training sets, such as folds or assets, in shared passes over the data.

Features are binned as they are read, so that each value is shuffled and cached as a byte instead of a double.
One Spark job then builds the residual histograms for the next level of every set's tree, with each set spread over
many tasks. Sampling uses :mod:`barloom.models.draws`, so the trees match Spark ML's up to rounding error.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import CPickleSerializer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barloom.models import draws
from barloom.models.boosting import FEATURES, Trees, TreeSettings, repartition_and_sort
from barloom.models.continuation import BinnedTree, as_matrix
from barloom.runtime import run_concurrently
from barloom.schema import KEY, TARGET

_SET_INDEX = "_set"
_BLOCK_ROWS = 100_000
_ROWS_PER_TASK = 4_000_000
_REDUCE_FAN_IN = 64

# Limit depth and bins: each pass scans the rows once per node and builds 2D histograms with a cell per pair of bins.
_MAX_DEPTH = 5
_MAX_BINS = 256

# Refresh the cached residuals after this many passes, periodically from the labels to keep the lineage short.
_PASSES_AT_ONCE = 16
_MAX_LINEAGE = 8


class TrainingSet(NamedTuple):
    """A training set's filter, feature vector column, row count and ``plan_training_partitions`` partition count."""

    condition: Column
    vector: str
    n_rows: int
    tasks: int


def supports_joint_training(n_partitions: int, settings: TreeSettings) -> bool:
    """Return whether :func:`fit_jointly` suits a set: multiple partitions, no early stopping, and small trees."""
    return (
        n_partitions > 1
        and settings.patience is None
        and 0 < settings.depth <= _MAX_DEPTH
        and settings.bins <= _MAX_BINS
    )


def fit_jointly(
    rows: DataFrame, sets: Sequence[TrainingSet], settings: TreeSettings
) -> list[Trees]:
    """Fit boosted trees for each training set. The sets may overlap.

    ``rows`` must have one row per key, with the label, the feature vectors (doubles) and any columns the conditions
    reference. It is read several times and its row order must be stable, so it should come from stored tables.
    """
    spark = rows.sparkSession
    edges = _compute_bin_edges(rows, sets, settings)
    feature_subsets = draws.sample_feature_subsets(spark, edges.shape[1], settings)
    fits = [_FitState(settings, set_edges, feature_subsets) for set_edges in edges]
    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = n_cores * math.ceil(
        sum(train_set.n_rows for train_set in sets) / (n_cores * _ROWS_PER_TASK)
    )
    batches = _build_binned_batches(rows, sets, edges, settings).rdd.coalesce(
        n_partitions
    )
    _grow_trees(fits, batches.mapPartitions(partial(_blocks, _bin_dtype(edges))))
    return [fit.result() for fit in fits]


def _compute_bin_edges(
    rows: DataFrame, sets: Sequence[TrainingSet], settings: TreeSettings
) -> np.ndarray:
    """Compute the upper bin edges for each set and feature. Only keys are shuffled to draw the samples."""
    spark = rows.sparkSession
    set_sizes = [train_set.n_rows for train_set in sets]
    keys_df = _filter_to_training_sets(rows, sets).drop(
        TARGET, *(train_set.vector for train_set in sets)
    )

    def compute_set_edges(sample: pa.Table) -> pa.Table:
        set_index = sample[_SET_INDEX][0].as_py()
        columns = as_matrix(sample[FEATURES].combine_chunks()).T
        edges = [
            draws.thresholds(column, set_sizes[set_index], settings).tolist()
            for column in columns
        ]
        return pa.table({_SET_INDEX: [set_index], "edges": [edges]})

    def sample_keys(set_index: int) -> DataFrame:
        condition, _, n_rows, n_partitions = sets[set_index]
        sample_df = draws.sample_threshold_rows(
            repartition_and_sort(keys_df.filter(condition).select(*KEY), n_partitions),
            n_rows,
            settings,
        )
        return sample_df.select(
            F.struct(*KEY).alias("_key"), F.lit(set_index).alias(_SET_INDEX)
        )

    try:
        keys_df.persist().count()
        sampled_keys_df = reduce(
            DataFrame.union, run_concurrently(spark, sample_keys, range(len(sets)))
        )
        vector = F.coalesce(
            *(
                F.when(F.col(_SET_INDEX) == set_index, F.col(train_set.vector))
                for set_index, train_set in enumerate(sets)
            )
        )
        joined_df = _filter_to_training_sets(rows, sets).join(
            F.broadcast(sampled_keys_df), F.struct(*KEY) == F.col("_key")
        )
        samples_df = joined_df.select(_SET_INDEX, vector.alias(FEATURES))
        edges_by_set = dict(
            samples_df.groupBy(_SET_INDEX)
            .applyInArrow(
                compute_set_edges, f"{_SET_INDEX} long, edges array<array<double>>"
            )
            .collect()
        )
    finally:
        keys_df.unpersist()
    n_bins = max(
        len(feature_edges) for edges in edges_by_set.values() for feature_edges in edges
    )
    return np.array(
        [
            [
                feature_edges + [np.inf] * (n_bins - len(feature_edges))
                for feature_edges in edges_by_set[set_index]
            ]
            for set_index in range(len(sets))
        ]
    )


def _filter_to_training_sets(rows: DataFrame, sets: Sequence[TrainingSet]) -> DataFrame:
    conditions = [train_set.condition for train_set in sets]
    # Spark analyzes expressions recursively, so combine the conditions as a balanced tree rather than a deep chain.
    while len(conditions) > 1:
        conditions = [
            reduce(or_, conditions[start : start + 2])
            for start in range(0, len(conditions), 2)
        ]
    return rows.filter(*conditions)


def _build_binned_batches(
    rows: DataFrame,
    sets: Sequence[TrainingSet],
    edges: np.ndarray,
    settings: TreeSettings,
) -> DataFrame:
    """Bin the rows and pack them by batch and set.

    Rows are repartitioned and sorted only when subsampling is enabled, because it depends on row position.
    """

    def bin_features(vectors_df: DataFrame, set_indices: Iterable[int]) -> DataFrame:
        to_bins = partial(
            _bin_batches,
            {set_index: edges[set_index] for set_index in set_indices},
            _bin_dtype(edges),
        )
        return vectors_df.mapInArrow(
            to_bins, f"{vectors_df.drop(FEATURES).schema.toDDL()}, bins binary"
        )

    def bin_with_subsample_mask(set_index: int) -> DataFrame:
        condition, vector, _, n_partitions = sets[set_index]
        set_df = rows.filter(condition).select(
            *KEY,
            TARGET,
            F.lit(set_index).alias(_SET_INDEX),
            F.col(vector).alias(FEATURES),
        )
        sorted_df = repartition_and_sort(
            bin_features(set_df, [set_index]), n_partitions
        )
        return sorted_df.select(
            TARGET,
            _SET_INDEX,
            "bins",
            draws.subsample_bitmask(settings).alias("rounds"),
        )

    if settings.row_share < 1:
        binned_df = reduce(
            DataFrame.union, map(bin_with_subsample_mask, range(len(sets)))
        )
    else:
        vectors = F.posexplode(
            F.array(
                *(
                    F.when(train_set.condition, F.col(train_set.vector))
                    for train_set in sets
                )
            )
        )
        exploded_df = (
            _filter_to_training_sets(rows, sets)
            .select(TARGET, vectors.alias(_SET_INDEX, FEATURES))
            .filter(F.isnotnull(FEATURES))
        )
        binned_df = bin_features(exploded_df, range(len(sets)))
    return binned_df.mapInArrow(
        _pack_batches,
        "number long, n_rows long, bins binary, labels binary, rounds binary",
    )


def _bin_dtype(edges: np.ndarray) -> np.dtype:
    return np.min_scalar_type(edges.shape[-1] - 1)


def _bin_batches(
    edges: Mapping[int, np.ndarray],
    bin_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        set_indices = batch[_SET_INDEX].to_numpy()
        vectors = as_matrix(batch[FEATURES])
        if not (np.isfinite(vectors).all() and np.isfinite(batch[TARGET]).all()):
            raise ValueError("train bars must have finite inputs and labels")
        bins = np.empty(vectors.shape, bin_type)
        for set_index in np.unique(set_indices):
            in_set = set_indices == set_index
            bins[in_set] = np.array(
                list(map(np.searchsorted, edges[set_index], vectors[in_set].T)),
                bin_type,
            ).T
        packed = pa.Array.from_buffers(
            pa.binary(bins[0].nbytes), len(bins), [None, pa.py_buffer(bins)]
        )
        yield batch.drop_columns(FEATURES).append_column(
            "bins", packed.cast(pa.binary())
        )


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        set_indices = batch[_SET_INDEX].to_numpy()
        for set_index in np.unique(set_indices).tolist():
            set_batch = batch.filter(set_indices == set_index)
            packed = {
                "number": set_index,
                "n_rows": len(set_batch),
                "bins": b"".join(set_batch["bins"].to_numpy(zero_copy_only=False)),
                "labels": set_batch[TARGET].to_numpy().astype(float).tobytes(),
                "rounds": (
                    as_matrix(set_batch["rounds"]).tobytes()
                    if "rounds" in set_batch.column_names
                    else b""
                ),
            }
            yield pa.RecordBatch.from_pylist([packed])


class _BinnedBlock(NamedTuple):
    """A block of one set's rows, with an array of bin indices per feature and one per subsample mask word, if any."""

    number: int
    bins: np.ndarray
    labels: np.ndarray
    rounds: np.ndarray


def _blocks(bin_type: np.dtype, batches: Iterable[Row]) -> Iterator[_BinnedBlock]:
    def build_block(set_batches: list[Row]) -> _BinnedBlock:
        def decode_columns(name: str, dtype: np.dtype) -> np.ndarray:
            values = np.frombuffer(
                b"".join(batch[name] for batch in set_batches), dtype
            )
            return np.ascontiguousarray(
                values.reshape(sum(batch.n_rows for batch in set_batches), -1).T
            )

        return _BinnedBlock(
            set_batches[0].number,
            decode_columns("bins", bin_type),
            *decode_columns("labels", float),
            decode_columns("rounds", np.uint32),
        )

    buffers = {}
    for batch in batches:
        buffers.setdefault(batch.number, []).append(batch)
        if sum(buffered.n_rows for buffered in buffers[batch.number]) >= _BLOCK_ROWS:
            yield build_block(buffers.pop(batch.number))
    yield from map(build_block, buffers.values())


class _LevelState(NamedTuple):
    """A round's partially grown tree, and the candidate features of each splittable node, keyed by node position."""

    round: int
    tree: BinnedTree
    choices: dict[int, np.ndarray]
    n_bins: int


class _FitState:
    """Training state of one set: the ``grown`` trees and the tree in progress."""

    def __init__(
        self, settings: TreeSettings, edges: np.ndarray, feature_subsets: np.ndarray
    ):
        self.settings = settings
        self.edges = edges
        self.choices = feature_subsets
        self.grown: list[BinnedTree] = []
        self._begin_tree()

    @property
    def is_done(self) -> bool:
        return len(self.grown) == self.settings.rounds

    @property
    def level(self) -> _LevelState:
        unused_subsets = self.choices[len(self.grown), self._n_split :]
        return _LevelState(
            len(self.grown),
            self._tree,
            dict(zip(self._open, unused_subsets, strict=False)),
            self.edges.shape[1],
        )

    def split(self, histograms: np.ndarray, squared_sums: np.ndarray) -> None:
        """Split each splittable node to minimize squared error, given the output of :func:`_compute_histograms`."""
        # As in Spark ML, the first tree has no shrinkage, and later errors are based on twice the residual.
        learning_rate, gain_scale = (self.settings.rate, 4) if self.grown else (1.0, 1)
        totals = histograms[:, 0].sum(axis=1)
        counts = totals.imag.clip(1)
        is_impure = (
            gain_scale * np.abs(squared_sums - totals.real**2 / counts) / counts
            >= np.finfo(float).eps
        )
        if not self._tree.inputs:
            self._means = (totals.real / counts).tolist()
        elif not is_impure.all():
            # A pure node is a leaf and consumes no feature subset, so the other nodes' histograms must be recomputed.
            self._open = np.compress(is_impure, self._open).tolist()
            if self._open:
                return
        best_splits = map(self._best_split, self.level.choices.values(), histograms)
        self._descend(
            {
                position: split
                for position, split in zip(self._open, best_splits, strict=True)
                if split
            },
            gain_scale,
        )
        while not self._open and len(self._means) < 2**self.settings.depth:
            self._descend({}, gain_scale)
        if len(self._means) == 2**self.settings.depth:
            self.grown.append(
                self._tree._replace(
                    leaves=[learning_rate * mean for mean in self._means]
                )
            )
            self._begin_tree()

    def result(self) -> Trees:
        inputs, cuts, gains, leaves = map(np.array, zip(*self.grown, strict=True))
        return Trees(
            inputs.astype(np.int32),
            np.where(gains > 0, self.edges[inputs, cuts], 0.0),
            gains,
            leaves,
        )

    def _begin_tree(self) -> None:
        self._tree, self._means, self._open, self._n_split = (
            BinnedTree([], [], [], []),
            [0.0],
            [0],
            0,
        )

    def _best_split(self, inputs: np.ndarray, histogram: np.ndarray) -> tuple | None:
        """Return (feature, last left bin, gain, left mean, right mean), or None if no split has a positive gain."""
        left = histogram.cumsum(axis=1)
        right = left[:, -1:] - left
        means = [side.real / side.imag.clip(1) for side in (left, right)]
        gains = (
            left.imag
            * right.imag
            / max(left.imag[0, -1], 1)
            * np.square(means[0] - means[1])
        )
        gains[np.minimum(left.imag, right.imag) < self.settings.min_leaf_rows] = 0
        # Pick the first split among those tied within rounding error, so that summation order does not matter.
        best = np.unravel_index(
            np.argmax(gains >= gains.max() * (1 - 1e-11)), gains.shape
        )
        if gains[best] > 0:
            return (
                int(inputs[best[0]]),
                int(best[1]),
                float(gains[best]),
                *(float(mean[best]) for mean in means),
            )
        return None

    def _descend(self, splits: dict[int, tuple], gain_scale: int) -> None:
        next_level_means = []
        for position, mean in enumerate(self._means):
            feature, cut, gain, *child_means = splits.get(
                position, (0, 0, 0.0, mean, mean)
            )
            self._tree.inputs.append(feature)
            self._tree.cuts.append(cut)
            self._tree.gains.append(gain_scale * gain)
            next_level_means += child_means
        self._n_split += len(self._open)
        # Nodes are assigned their feature subsets in LIFO order.
        self._means, self._open = (
            next_level_means,
            [2 * position + side for position in splits for side in (0, 1)][::-1],
        )


def _grow_trees(fits: Sequence[_FitState], blocks: RDD) -> None:
    """Grow all fits by one level per Spark job. The bins are cached once, and only the residuals are refreshed."""
    blocks, residual_rdds = _cached(blocks), []
    rows = labelled_rows = blocks.map(lambda block: (block, block.labels))
    applied_counts, n_passes, reduce_depth = (
        [0] * len(fits),
        0,
        1 if blocks.getNumPartitions() <= _REDUCE_FAN_IN else 2,
    )

    def get_unapplied_trees() -> list[list[BinnedTree]]:
        return [
            fit.grown[count:] for fit, count in zip(fits, applied_counts, strict=True)
        ]

    try:
        while levels := {
            set_index: fit.level
            for set_index, fit in enumerate(fits)
            if not fit.is_done
        }:
            n_passes += 1
            if n_passes % (_PASSES_AT_ONCE * _MAX_LINEAGE) == 0:
                rows, applied_counts = labelled_rows, [0] * len(fits)
            if n_passes % _PASSES_AT_ONCE == 0:
                residual_rdds.append(
                    _cached(rows.map(partial(_update_residuals, get_unapplied_trees())))
                )
                rows, applied_counts = blocks.zip(residual_rdds[-1]), [
                    len(fit.grown) for fit in fits
                ]
            for set_index, stats in (
                rows.mapPartitions(
                    partial(_compute_histograms, levels, get_unapplied_trees())
                )
                .treeReduce(_merge_histograms, reduce_depth)
                .items()
            ):
                fits[set_index].split(*stats)
            if len(residual_rdds) > 1:
                residual_rdds.pop(0).unpersist()
    finally:
        for rdd in (blocks, *residual_rdds):
            rdd.unpersist()


def _cached(rdd: RDD) -> RDD:
    # Pickle records individually so the RDDs can be zipped directly; batched RDDs would be reserialized on every pass.
    return rdd._reserialize(CPickleSerializer()).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _update_residuals(
    unseen: Sequence[Sequence[BinnedTree]], rows: tuple[_BinnedBlock, np.ndarray]
) -> np.ndarray:
    block, residuals = rows
    for tree in unseen[block.number]:
        residuals = residuals - tree.predict(block.bins)
    return residuals


def _compute_histograms(
    levels: dict[int, _LevelState],
    unseen: Sequence[Sequence[BinnedTree]],
    rows: Iterable[tuple[_BinnedBlock, np.ndarray]],
) -> Iterator[dict[int, tuple]]:
    """Compute the :func:`_build_node_histogram` and sum of squared residuals for each set and splittable node."""
    stats = {}
    for block, cached_residuals in rows:
        if level := levels.get(block.number):
            residuals = _update_residuals(unseen, (block, cached_residuals))
            positions = level.tree.places(block.bins)
            word, bit = divmod(level.round, draws.ROUNDS_PER_WORD)
            is_sampled = (
                block.rounds[word] & (1 << bit) > 0
                if len(block.rounds)
                else np.ones(len(positions), bool)
            )
            histograms, squared_sums = [], []
            for position, inputs in level.choices.items():
                row_indices = np.flatnonzero((positions == position) & is_sampled)
                node_residuals = residuals.take(row_indices)
                histograms.append(
                    _build_node_histogram(
                        [block.bins[feature] for feature in inputs],
                        row_indices,
                        node_residuals,
                        level.n_bins,
                    )
                )
                squared_sums.append(np.square(node_residuals).sum())
            stats = _merge_histograms(
                stats, {block.number: (np.array(histograms), np.array(squared_sums))}
            )
    yield stats


def _build_node_histogram(
    columns: Sequence[np.ndarray],
    row_indices: np.ndarray,
    residuals: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Sum the residuals (real part) and count the selected rows (imaginary part) by column and bin.

    Each scan handles two columns by building their 2D histogram and taking its marginals.
    """
    histograms = []
    weights = residuals + 1j
    pair_dtype = np.min_scalar_type(n_bins**2)
    for first, second in zip(columns[::2], [*columns[1::2], columns[-1]], strict=False):
        pairs = first.astype(pair_dtype) * n_bins + second
        histogram_2d = np.zeros((n_bins, n_bins), complex)
        np.add.at(
            histogram_2d.ravel(),
            (
                pairs if len(row_indices) == len(pairs) else pairs.take(row_indices)
            ).astype(np.intp),
            weights,
        )
        histograms += histogram_2d.sum(axis=1), histogram_2d.sum(axis=0)
    return np.array(histograms[: len(columns)])


def _merge_histograms(
    first: dict[int, tuple], second: dict[int, tuple]
) -> dict[int, tuple]:
    merged = {
        set_index: tuple(map(np.add, first[set_index], second[set_index]))
        for set_index in first.keys() & second.keys()
    }
    return first | second | merged
