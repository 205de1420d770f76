"""Deduplication, non-finite value handling, null imputation and column scaling."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_day
from barloom.functions.numeric import finite, clamped_mean, is_non_constant
from barloom.functions.rolling import last_value
from barloom.operators.blocks import (
    CELL,
    merge_blocks,
    series_window,
    split_into_blocks,
)
from barloom.operators.joins import join_lookup
from barloom.schema import ASSET, KEY, TS


class ColumnStats(NamedTuple):
    """A column's mean and population standard deviation. Both are None if empty; ``deviation`` is None if constant."""

    mean: float | None
    deviation: float | None


def double_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, in schema order."""
    return [name for name, dtype in df.dtypes if dtype in ("double", "float")]


def nullify_nonfinite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return df.withColumns({name: finite(name) for name in double_columns(df)})


def clean_rows(df: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Replace non-finite values with null and deduplicate by key. Rows that share a key must be identical.

    Duplicates are combined map-side before the shuffle, so a heavily duplicated row does not cause skew.
    """
    return nullify_nonfinite(df).dropDuplicates(list(key))


def deduplicate_within_batches(bars: DataFrame) -> DataFrame:
    """Deduplicate by key within each Arrow batch, so a heavily duplicated bar does not skew a later shuffle."""

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {name: batch[name] for name in KEY} | {"place": np.arange(len(batch))}
            )
            first_indices = keys.group_by(list(KEY), use_threads=False).aggregate(
                [("place", "min")]
            )["place_min"]
            yield batch.take(np.sort(first_indices.to_numpy()))

    return bars.mapInArrow(keep_first_per_key, bars.schema)


def clean_by_day(df: DataFrame) -> DataFrame:
    """Clean raw bars before splitting them into blocks, leaving them partitioned by asset and day.

    Deduplication, daily row counts and block assignment then share one scan and one shuffle. Duplicates are
    still combined map-side. Every column is aggregated, so select the required columns first.
    """
    dated_df = (
        nullify_nonfinite(df)
        .withColumn(CELL, epoch_day())
        .filter(F.isnotnull(ASSET) & F.isnotnull(CELL))
    )
    bar_struct = F.struct(*(name for name in df.columns if name != ASSET))
    daily_df = dated_df.groupBy(ASSET, CELL).agg(
        F.collect_set(bar_struct).alias("_bars")
    )
    return daily_df.select(ASSET, F.inline("_bars"), CELL).dropDuplicates(
        [ASSET, TS, CELL]
    )


def melt(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to long format: ``id_columns``, ``place`` (the index into ``columns``) and ``value``.

    Grouping the result by ``place`` profiles any number of columns in one small, code-generated aggregate.
    """
    return df.select(
        *id_columns, F.posexplode(F.array(*columns)).alias("place", "value")
    )


def column_name_at(columns: Sequence[str], index_column: str = "place") -> Column:
    """Map a ``place`` index from :func:`melt` back to its column name."""
    return F.lit(list(columns))[F.col(index_column)]


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute the mean and population standard deviation of each column's non-null values."""
    stats_df = (
        melt(df, columns)
        .groupBy("place")
        .agg(clamped_mean("value"), _stddev_if_varying("value"))
    )
    stats_by_column = {
        columns[index]: ColumnStats(mean, stddev)
        for index, mean, stddev in stats_df.collect()
    }
    return {
        name: stats_by_column.get(name, ColumnStats(None, None)) for name in columns
    }


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with its mean over all rows. An all-null column stays null."""
    stats_by_column = compute_column_stats(df, columns)
    means = {
        name: stats.mean
        for name, stats in stats_by_column.items()
        if stats.mean is not None
    }
    return df.fillna(means) if means else df


def forward_fill(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill each column's nulls with the asset's last non-null value, regardless of age, or 0 if there is none."""
    blocks = split_into_blocks(
        bars, before=1, counting=[F.isnotnull(name) for name in columns]
    )
    return merge_blocks(
        blocks.withColumns(
            {name: last_value(name, series_window()) for name in columns}
        )
    )


def standardize(df: DataFrame, columns: Sequence[str], fit_on: Column) -> DataFrame:
    """Z-score the columns of all rows using statistics from the rows that match ``fit_on``.

    A column that is constant in those rows is only centred; one that is all null in them becomes null.
    """
    stats_by_column = compute_column_stats(df.filter(fit_on), columns)
    return df.withColumns(
        {
            name: (F.col(name) - F.lit(mean)) / (stddev or 1.0)
            for name, (mean, stddev) in stats_by_column.items()
        }
    )


def zscore_by_asset(bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Z-score the columns within each asset. Values that are constant within an asset become 0."""
    agg_exprs, zscore_exprs = [], {}
    for name in columns:
        mean_col = f"_{name}_mean"
        stddev_col = f"_{name}_deviation"
        agg_exprs += [
            clamped_mean(name).alias(mean_col),
            _stddev_if_varying(name).alias(stddev_col),
        ]
        zscore_exprs[name] = F.try_divide(
            F.col(name) - F.col(mean_col), F.coalesce(stddev_col, F.lit(1.0))
        )
    scaled_df = join_lookup(
        bars, bars.groupBy(ASSET).agg(*agg_exprs), [ASSET]
    ).withColumns(zscore_exprs)
    return scaled_df.select(*bars.columns)


def _stddev_if_varying(column: str) -> Column:
    return F.when(is_non_constant(column), F.stddev_pop(column))
