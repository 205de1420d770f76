"""Gradient-boosted trees, trained with Spark ML on a ``features`` array column and a ``target`` column.

Spark grows trees level by level, so a leaf limit is converted to the largest depth that satisfies it.
The first tree is the initial estimate and is not shrunk; all later trees are scaled by the learning rate.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.runtime import get_shared_folder
from barloom.schema import KEY, TARGET
from barloom.sources.files import Folder

FEATURES = "features"

# Every level of every tree runs a Spark job, so small training sets only get as many partitions as they can fill.
_MIN_TASK_ROWS = 25_000
_SMALL_TASKS = 8
_MAX_TASK_ROWS = 1_000_000

# Number of rounds in the first fit when early stopping is enabled. Each refit uses four times as many.
STAGE_ROUNDS = 64


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient boosting with unweighted squared error loss.

    Attributes:
        rounds: The number of trees, or the maximum number if ``patience`` is set.
        rate: The learning rate, i.e. the fraction of the residual that each tree corrects.
        max_leaves: The maximum number of leaves per tree.
        input_share: The fraction of features considered at each split.
        row_share: The fraction of training rows sampled for each tree.
        patience: Stop after this many rounds without improvement in validation error, and keep the best round.
        min_leaf_rows: The minimum number of training rows per leaf.
        bins: The number of candidate thresholds per feature.
        seed: The random seed for all sampling.
    """

    rounds: int = 100
    rate: float = 0.05
    max_leaves: int = 4
    input_share: float = 0.5
    row_share: float = 1.0
    patience: int | None = None
    min_leaf_rows: int = 20
    bins: int = 64
    seed: int = 55

    @property
    def depth(self) -> int:
        """The maximum tree depth allowed by ``max_leaves``."""
        return self.max_leaves.bit_length() - 1


class Trees(NamedTuple):
    """An ensemble stored as complete binary trees, with one row per tree in each array.

    Node 0 is the root. A feature vector moves from node ``i`` to ``2i + 1`` if its value for the split feature is
    at most the threshold, and to ``2i + 2`` otherwise. ``leaves`` holds the leaf values, with the learning rate
    applied. ``gains`` holds each split's reduction in squared error.
    """

    split_inputs: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, booster: GBTRegressionModel, temp_folder: Folder) -> "Trees":
        """Extract the trees from a Spark ML model by saving it and reading back its node table."""
        name = temp_folder.new_name("trees")
        try:
            booster.save(temp_folder / name)
            node_rows = (
                temp_folder.spark.read.parquet(temp_folder / f"{name}/data")
                .select("treeID", "nodeData.*")
                .collect()
            )
        finally:
            temp_folder.discard_own(name)
        nodes = {(node.treeID, node.id): node for node in node_rows}
        weights = booster.treeWeights
        shape = len(weights), 2 ** booster.getMaxDepth() - 1
        trees = cls(
            np.zeros(shape, np.int32),
            np.zeros(shape),
            np.zeros(shape),
            np.zeros((shape[0], shape[1] + 1)),
        )
        for tree_id, weight in enumerate(weights):
            level_order = [nodes[tree_id, 0]]
            for node_index in range(shape[1]):
                node = level_order[node_index]
                if node.leftChild < 0:
                    # Pad the tree to full depth by repeating a shallow leaf as both of its children.
                    level_order += node, node
                    continue
                trees.split_inputs[tree_id, node_index] = node.split.featureIndex
                (trees.thresholds[tree_id, node_index],) = (
                    node.split.leftCategoriesOrThreshold
                )
                trees.gains[tree_id, node_index] = node.gain * node.rawCount
                level_order += (
                    nodes[tree_id, node.leftChild],
                    nodes[tree_id, node.rightChild],
                )
            trees.leaves[tree_id] = [
                weight * node.prediction for node in level_order[shape[1] :]
            ]
        return trees

    def first(self, rounds: int) -> "Trees":
        """Return the ensemble truncated to its first ``rounds`` trees."""
        return Trees(*(values[:rounds] for values in self))

    def contributions(self, features: np.ndarray) -> np.ndarray:
        """Return each tree's contribution to the prediction for each row of a feature matrix."""
        n_trees, n_splits = self.thresholds.shape
        tree_ids = np.arange(n_trees)
        nodes = np.zeros((len(features), n_trees), np.intp)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(
                features, self.split_inputs[tree_ids, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - n_splits]

    def running_totals(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the staged predictions for a feature matrix after each boosting round."""
        columns = np.ascontiguousarray(features.T)
        predictions = np.zeros(len(features))
        row_indices = np.arange(len(features))
        for split_inputs, thresholds, _, leaves in zip(*self, strict=True):
            goes_right = (columns[split_inputs] > thresholds[:, None]).ravel()
            nodes = np.zeros(len(row_indices), np.intp)
            for _ in range(len(split_inputs).bit_length()):
                nodes = (
                    2 * nodes + 1 + goes_right[nodes * len(row_indices) + row_indices]
                )
            predictions = predictions + leaves[nodes - len(split_inputs)]
            yield predictions


def plan_training_partitions(row_counts: Sequence[int]) -> list[int]:
    """Return the partition count for each of several overlapping training sets, given their row counts.

    All but small sets use the largest set's count, so they can be filtered from the same :func:`dealt` DataFrame.
    """
    max_partitions = max(
        _SMALL_TASKS, math.ceil(max(row_counts, default=0) / _MAX_TASK_ROWS)
    )
    partition_counts = (math.ceil(n_rows / _MIN_TASK_ROWS) for n_rows in row_counts)
    return [
        tasks if tasks < _SMALL_TASKS else max_partitions for tasks in partition_counts
    ]


def repartition_and_sort(rows: DataFrame, tasks: int) -> DataFrame:
    """Repartition by key into ``tasks`` partitions and sort within each, the layout that :func:`dealt` caches."""
    return rows.repartition(tasks, *KEY).sortWithinPartitions(*KEY)


@contextmanager
def dealt(rows: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """Cache the rows in ``tasks`` partitions, partitioned and sorted by key, for the duration of the ``with`` block.

    Spark samples within partitions. This partitioning is deterministic, so the model does not depend on input
    order or cluster size. Partitions that don't fit in memory are recomputed from the shuffle files, so the data
    is never stored on disk twice.
    """
    cached_df = repartition_and_sort(rows, tasks).persist(StorageLevel.MEMORY_ONLY)
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def training_set(rows: DataFrame, n_rows: int) -> Iterator[DataFrame]:
    """Prepare and cache ``n_rows`` keyed rows for :func:`fit_boosted_trees` until the ``with`` block exits."""
    with dealt(
        rows.select(*KEY, FEATURES, TARGET), *plan_training_partitions([n_rows])
    ) as cached_df:
        yield to_labelled_vectors(cached_df)


def build_regressor(settings: TreeSettings) -> GBTRegressor:
    """Build a Spark ML estimator from the settings, ignoring ``patience``."""
    return GBTRegressor(
        maxIter=settings.rounds,
        # Spark's gradient of the squared error is twice the residual.
        stepSize=settings.rate / 2,
        maxDepth=settings.depth,
        featureSubsetStrategy=str(float(settings.input_share)),
        subsamplingRate=settings.row_share,
        minInstancesPerNode=settings.min_leaf_rows,
        maxBins=settings.bins,
        seed=settings.seed,
    )


def fit_boosted_trees(
    train_df: DataFrame, settings: TreeSettings, validation_df: DataFrame | None = None
) -> tuple[Trees, int]:
    """Fit on a :func:`training_set`. Return the trees up to the stopping round, and the number of trees to keep.

    Early stopping requires ``validation_df``. Spark's built-in early stopping ends at the first round without
    improvement, and Spark cannot resume training. The model is therefore refitted with more rounds until patience
    runs out within one fit. Each refit reproduces the previous fit's trees, so the result matches a single fit.
    """
    temp_folder = Folder(
        train_df.sparkSession, get_shared_folder(train_df.sparkSession)
    )
    if settings.patience is None:
        return (
            Trees.of(build_regressor(settings).fit(train_df), temp_folder),
            settings.rounds,
        )
    rounds = min(STAGE_ROUNDS, settings.rounds)
    while True:
        booster = build_regressor(settings).setMaxIter(rounds).fit(train_df)
        errors = list(
            booster.evaluateEachIteration(to_labelled_vectors(validation_df), "squared")
        )
        best_round = find_best_round(errors, settings.patience)
        stop_round = min(best_round + settings.patience, settings.rounds)
        if stop_round <= rounds:
            return Trees.of(booster, temp_folder).first(stop_round), best_round
        rounds = min(4 * rounds, settings.rounds)


def find_best_round(errors: Sequence[float], patience: int) -> int:
    """Return the 1-based round with the lowest error, stopping after ``patience`` rounds without improvement."""
    best_index = 0
    for i, error in enumerate(errors):
        if i - best_index > patience:
            break
        if error < errors[best_index]:
            best_index = i
    return best_index + 1


def to_labelled_vectors(rows: DataFrame) -> DataFrame:
    """Convert the rows to the ``features`` vector and ``label`` columns that Spark ML expects."""
    return rows.select(
        array_to_vector(F.col(FEATURES)).alias(FEATURES), F.col(TARGET).alias("label")
    )
