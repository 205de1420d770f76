"""Pairwise centred moments, used to compute correlations and least-squares fits.

A *moment row* summarizes the observations in which both ``x`` and ``y`` are present: their count
``n``, their total weight ``mass``, both means, and the centred sums ``sxx``, ``syy`` and ``sxy``.
Moment rows are mergeable partial aggregates, so one pass over the data is enough and only the
aggregates are shuffled. A constant series has a centred sum of exactly 0 at every step, which
distinguishes an undefined correlation from a small one.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import (
    ColumnOrName,
    as_column,
    safe_divide,
    clamped_mean,
    is_non_constant,
)

MOMENTS = ("n", "mass", "mean_x", "mean_y", "sxx", "syy", "sxy")
MOMENT_SCHEMA = "n bigint, mass double, mean_x double, mean_y double, sxx double, syy double, sxy double"

# Below this ratio of centred sum to raw sum, catastrophic cancellation loses too much precision.
_CANCELLATION_THRESHOLD = 1e-4


def correlation(
    sxy: ColumnOrName = "sxy", sxx: ColumnOrName = "sxx", syy: ColumnOrName = "syy"
) -> Column:
    """Return the Pearson correlation from a moment row, or null if either series is constant or empty."""
    value = safe_divide(sxy, F.sqrt(as_column(sxx) * as_column(syy)))
    return F.when(F.abs(value) > 1, F.signum(value)).otherwise(value)


def pair_moments(
    df: DataFrame, x: ColumnOrName, y: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute one moment row per group. ``n_rows`` also counts rows where ``x`` or ``y`` is null."""
    x, y = as_column(x), as_column(y)
    both_present = x.isNotNull() & y.isNotNull()
    pairs = df.select(
        *by, F.when(both_present, x).alias("_x"), F.when(both_present, y).alias("_y")
    )
    n = F.count("_x")
    return pairs.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        n.alias("n"),
        n.cast("double").alias("mass"),
        clamped_mean("_x").alias("mean_x"),
        clamped_mean("_y").alias("mean_y"),
        F.when(is_non_constant("_x"), n * F.var_pop("_x")).otherwise(0.0).alias("sxx"),
        F.when(is_non_constant("_y"), n * F.var_pop("_y")).otherwise(0.0).alias("syy"),
        F.when(
            is_non_constant("_x") & is_non_constant("_y"), n * F.covar_pop("_x", "_y")
        )
        .otherwise(0.0)
        .alias("sxy"),
    )


def pool_moments(
    partial_moments: DataFrame, by: Sequence[str] = (), sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Merge the moment rows of disjoint subsets into one per group (Chan, Golub and LeVeque 1979).

    Any additional columns named in ``sum_columns`` are summed.
    """
    window = Window.partitionBy(*by)
    weight = F.col("mass")

    def compute_pooled_mean(mean_col: str) -> Column:
        weighted_mean = F.try_divide(
            F.sum(weight * F.col(mean_col)).over(window), F.sum(weight).over(window)
        )
        return F.greatest(
            F.min(mean_col).over(window),
            F.least(F.max(mean_col).over(window), weighted_mean),
        )

    means_df = partial_moments.withColumns(
        {"_x": compute_pooled_mean("mean_x"), "_y": compute_pooled_mean("mean_y")}
    )
    delta_x = F.col("mean_x") - F.col("_x")
    delta_y = F.col("mean_y") - F.col("_y")
    return means_df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in (*sum_columns, "n", "mass")),
        F.max("_x").alias("mean_x"),
        F.max("_y").alias("mean_y"),
        F.sum(F.col("sxx") + weight * delta_x * delta_x).alias("sxx"),
        F.sum(F.col("syy") + weight * delta_y * delta_y).alias("syy"),
        F.sum(F.col("sxy") + weight * delta_x * delta_y).alias("sxy"),
    )


def column_moments(
    df: DataFrame, columns: Sequence[str], group: ColumnOrName | None = None
) -> DataFrame:
    """Compute one moment row per integer ``group`` and pair of indices ``i <= j`` into ``columns``."""

    def split_by_group(batch: pa.RecordBatch) -> Iterable[tuple[int, np.ndarray]]:
        groups, *values = (
            column.to_numpy(zero_copy_only=False)
            for column in batch.sort_by("group").columns
        )
        keys, starts = np.unique(groups, return_index=True)
        return zip(
            keys.tolist(),
            np.split(np.column_stack(values).astype(float), starts[1:]),
            strict=True,
        )

    key = F.lit(0) if group is None else as_column(group)
    return batch_moments(
        df.select(key.cast("bigint").alias("group"), *columns), split_by_group
    )


def batch_moments(
    df: DataFrame,
    to_matrices: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> DataFrame:
    """Like :func:`column_moments`, but ``to_matrices`` converts each Arrow batch into one matrix per group.

    Thousands of separate aggregates would be too large for code generation, so each task uses matrix
    multiplication and emits one set of moments per group, regardless of the row count.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for group, matrix in to_matrices(batch):
                moments = matrix_moments(matrix, matrix)
                totals[group] = (
                    _merge_moments(totals[group], moments)
                    if group in totals
                    else moments
                )
        for group, moments in totals.items():
            i, j = np.triu_indices(moments.shape[1])
            yield pa.record_batch(
                {
                    "group": np.full(len(i), group),
                    "i": i,
                    "j": j,
                    **moment_arrays(moments[:, i, j]),
                }
            )

    partial_moments = df.mapInArrow(
        aggregate_partition, f"group bigint, i bigint, j bigint, {MOMENT_SCHEMA}"
    )
    return pool_moments(partial_moments, ["group", "i", "j"])


def matrix_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise moments between the columns of ``left`` and ``right``, treating NaN as missing.

    The first axis of the result holds n, the two means, sxx, syy and sxy.
    """
    moments, imprecise = _shifted_moments(left, right)
    for i, j in np.argwhere(imprecise):
        both_present = ~np.isnan(left[:, i]) & ~np.isnan(right[:, j])
        moments[:, i, j] = _shifted_moments(
            left[both_present, i, None], right[both_present, j, None]
        )[0][:, 0, 0]
    return moments


def moment_arrays(moments: np.ndarray) -> dict[str, pa.Array]:
    """Convert a list of pairs from :func:`matrix_moments` to Arrow arrays, one per moment column."""
    n, mean_x, mean_y, *sums = moments
    means = [pa.array(mean, mask=n == 0) for mean in (mean_x, mean_y)]
    return dict(
        zip(
            MOMENTS,
            [pa.array(n.astype(np.int64)), pa.array(n), *means, *map(pa.array, sums)],
            strict=True,
        )
    )


def _shifted_moments(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return moments computed from mean-shifted columns, and a mask of pairs that lost too much precision."""
    x, has_x, shift_x = centred = _center_columns(left)
    y, has_y, shift_y = centred if right is left else _center_columns(right)
    n = has_x.T @ has_y
    delta_x = x.T @ has_y / np.maximum(n, 1)
    delta_y = has_x.T @ y / np.maximum(n, 1)
    raw_xx = (x * x).T @ has_y
    raw_yy = has_x.T @ (y * y)
    sxx = raw_xx - n * delta_x**2
    syy = raw_yy - n * delta_y**2
    sxy = x.T @ y - n * delta_x * delta_y
    moments = np.stack(
        [n, shift_x[:, None] + delta_x, shift_y[None, :] + delta_y, sxx, syy, sxy]
    )
    return moments, (sxx < _CANCELLATION_THRESHOLD * raw_xx) | (
        syy < _CANCELLATION_THRESHOLD * raw_yy
    )


def _center_columns(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean-centred columns (0 where missing), a mask (1 where present), and the column means."""
    present = ~np.isnan(values)
    first_valid = np.nan_to_num(
        values[present.argmax(axis=0), np.arange(values.shape[1])]
    )
    means = first_valid + np.sum(
        values - first_valid, axis=0, where=present
    ) / np.maximum(present.sum(axis=0), 1)
    return np.where(present, values - means, 0.0), present.astype(float), means


def _merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two sets of moments within a task; the NumPy counterpart of :func:`pool_moments`."""
    n = first[0] + second[0]
    second_fraction = second[0] / np.maximum(n, 1)
    base_means = np.where(first[0] > 0, first[1:3], second[1:3])
    delta_x, delta_y = delta = second[1:3] - base_means
    correction = (
        first[0]
        * second_fraction
        * np.stack([delta_x * delta_x, delta_y * delta_y, delta_x * delta_y])
    )
    return np.concatenate(
        [[n], base_means + second_fraction * delta, first[3:] + second[3:] + correction]
    )
