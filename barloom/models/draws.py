"""Seeded sampling of split thresholds, features and rows, matching Spark ML.

The samples come from Spark's own random number generators, seeded as in ``GBTRegressor``. A training set therefore
gets the same trees from :mod:`barloom.models.joint` as from Spark ML, and a model does not change abruptly once its
training set outgrows a single task.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.models.boosting import TreeSettings

ROUNDS_PER_WORD = 32

_THRESHOLD_SAMPLE_ROWS = 10_000


def sample_threshold_rows(
    df: DataFrame, n_rows: int, settings: TreeSettings
) -> DataFrame:
    """Sample the rows used to compute split thresholds, out of ``n_rows`` repartitioned and sorted rows.

    Sampling depends only on row position, so ``df`` may contain just the key columns.
    """
    spark = df.sparkSession
    fraction = _sample_fraction(n_rows, settings)
    if fraction == 1:
        return df
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        settings.seed
    ).nextInt()
    sample = df._jdf.javaRDD().sample(False, fraction, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample, df._jdf.schema()), spark
    )


def thresholds(sample: np.ndarray, n_rows: int, settings: TreeSettings) -> np.ndarray:
    """Compute one feature's upper bin edges from its :func:`sample_threshold_rows` values. The last is infinite."""
    expected_size = _sample_fraction(n_rows, settings) * n_rows
    n_bins = min(settings.bins, n_rows)
    values, counts = np.unique(sample[sample != 0], return_counts=True)
    # Treat any shortfall from the expected sample size as zeros.
    if (n_zeros := expected_size - counts.sum()) > np.finfo(
        float
    ).eps * counts.sum() * 100:
        index = np.searchsorted(values, 0.0)
        values = np.insert(values, index, 0.0)
        counts = np.insert(counts.astype(float), index, n_zeros)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= n_bins:
        cumulative_counts = counts.cumsum().tolist()
        split_indices = []
        target_count = expected_size / n_bins
        for index in range(len(midpoints)):
            if abs(cumulative_counts[index] - target_count) < abs(
                cumulative_counts[index + 1] - target_count
            ):
                split_indices.append(index)
                target_count += expected_size / n_bins
        midpoints = midpoints[split_indices]
    return np.append(midpoints, np.inf)


def sample_feature_subsets(
    spark: SparkSession, n_features: int, settings: TreeSettings
) -> np.ndarray:
    """Sample each node's candidate features, indexed by round and then by the order in which nodes are split."""
    n_nodes = 2**settings.depth - 1
    subset_size = math.ceil(settings.input_share * n_features)
    round_rngs = map(
        spark._jvm.java.util.Random,
        range(settings.seed, settings.seed + settings.rounds),
    )
    rand_exprs = [
        f"rand({rng.nextLong()}L)" for rng in round_rngs for _ in range(n_nodes)
    ]
    reservoirs = np.tile(np.arange(subset_size), (len(rand_exprs), 1))
    candidates_df = spark.range(subset_size, n_features, numPartitions=1).selectExpr(
        "id", *rand_exprs
    )
    for feature, *random_values in candidates_df.collect():
        slots = (np.array(random_values) * (feature + 1)).astype(int)
        reservoirs[slots < subset_size, slots[slots < subset_size]] = feature
    return reservoirs.reshape(settings.rounds, n_nodes, subset_size)


def subsample_bitmask(settings: TreeSettings) -> Column:
    """Build a bitmask with one bit per round, set if the row is in that round's subsample.

    Bits are packed into words of ``ROUNDS_PER_WORD`` bits. The rows must already be repartitioned and sorted.
    """
    bits = [
        f"shiftleft(int(rand({settings.seed + round_index + 1}L) < {settings.row_share!r}D), {round_index % ROUNDS_PER_WORD})"
        for round_index in range(settings.rounds)
    ]
    words = (
        " | ".join(bits[start : start + ROUNDS_PER_WORD])
        for start in range(0, len(bits), ROUNDS_PER_WORD)
    )
    return F.expr(f"array({', '.join(words)})")


def _sample_fraction(n_rows: int, settings: TreeSettings) -> float:
    return min(max(_THRESHOLD_SAMPLE_ROWS, settings.bins**2) / n_rows, 1.0)
