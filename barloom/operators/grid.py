"""Resample irregular series onto a common minute grid: gap filling and cross-asset alignment."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.operators.blocks import series_window, with_series_columns
from barloom.runtime import collect_at_most, create_small_df, hash_repartition
from barloom.schema import ASSET, DAY, MINUTE, TS

# An aligned row holds one number per requested asset; beyond this limit it would exceed 8 MB.
MAX_ALIGNED_ASSETS = 1_000_000


class MinuteLag(NamedTuple):
    """A column lagged by a number of minutes on the gap-filled grid."""

    column: str
    minutes: int


def fill_gaps(
    bars: DataFrame, lags: Mapping[str, MinuteLag] | None = None
) -> DataFrame:
    """Forward-fill entire bars so each asset has a row for every minute from its first bar to its last.

    ``source_ts`` is the timestamp of the source bar and ``is_filled`` flags the filled rows. ``lags``
    adds lagged columns. These are computed from the few preceding bars, which avoids shuffling the
    grid, as it can be far larger than the input.
    """
    lags = lags or {}
    window = series_window()
    max_lag = max((lag.minutes for lag in lags.values()), default=0)
    window_exprs = {"_until": F.coalesce(F.lead(TS).over(window) - MINUTE, F.col(TS))}
    for column in dict.fromkeys([TS, *(lag.column for lag in lags.values())]):
        window_exprs |= {
            f"_{column}_back_{k}": F.lag(column, k).over(window)
            for k in range(1, max_lag + 1)
        }
    intervals_df = with_series_columns(
        bars, window_exprs, before=max_lag, after=1
    ).withColumnRenamed(TS, "source_ts")

    # A gap can span years, so split it into days and repartition before exploding to minutes to avoid skew.
    daily_df = intervals_df.withColumn(
        "_from", F.explode(F.sequence("source_ts", "_until", F.lit(DAY)))
    )
    daily_df = hash_repartition(daily_df, ASSET, "_from")
    last_minute = F.least("_until", F.col("_from") + (DAY - MINUTE))
    grid = daily_df.withColumn(
        TS, F.explode(F.sequence("_from", last_minute, F.lit(MINUTE)))
    )

    lag_exprs = []
    for name, (column, minutes) in lags.items():
        lagged_ts = F.col(TS) - minutes * MINUTE
        value = F.when(F.col("source_ts") <= lagged_ts, F.col(column))
        for k in range(1, minutes + 1):
            value = value.when(
                F.col(f"_{TS}_back_{k}") <= lagged_ts, F.col(f"_{column}_back_{k}")
            )
        lag_exprs.append(value.alias(name))
    is_filled = F.col("source_ts") != F.col(TS)
    return grid.select(
        *bars.columns, "source_ts", is_filled.alias("is_filled"), *lag_exprs
    )


def align_assets(
    bars: DataFrame, assets: DataFrame, column: str, output: str
) -> DataFrame:
    """Pivot ``column`` into one array for each minute in which any of ``assets`` has a bar.

    The array has one element per requested asset, in ascending id order, with null where the
    asset has no bar. ``n_assets`` counts the assets that have one.
    """
    asset_ids = sorted(
        row[0]
        for row in collect_at_most(
            assets.select(ASSET), MAX_ALIGNED_ASSETS, "assets to align"
        )
    )
    asset_index_df = create_small_df(
        bars.sparkSession, enumerate(asset_ids), f"place int, {ASSET} bigint"
    )
    per_minute_df = (
        bars.join(F.broadcast(asset_index_df), ASSET)
        .groupBy(TS)
        .agg(F.sort_array(F.collect_list(F.struct("place", column))).alias("present"))
    )

    # Left-padding each value with nulls takes linear time; a lookup per index would not.
    entries = F.col("present")
    null_value = F.lit(None).cast(bars.schema[column].dataType)
    padded = F.transform(
        entries,
        lambda entry, i: F.concat(
            F.array_repeat(
                null_value,
                entry.place - F.coalesce(F.get(entries, i - 1).place + 1, F.lit(0)),
            ),
            F.array(entry[column]),
        ),
    )
    trailing_nulls = F.array_repeat(
        null_value, len(asset_ids) - 1 - F.element_at(entries, -1).place
    )
    return per_minute_df.select(
        TS,
        F.size(entries).cast("bigint").alias("n_assets"),
        F.concat(F.flatten(padded), trailing_nulls).alias(output),
    )
