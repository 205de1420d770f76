"""Per-asset time series jobs: lags, moving averages, gap filling and slicing."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions import rolling
from barloom.functions.clock import date_to_epoch
from barloom.operators import custom, grid, joins, scan, selection
from barloom.operators.blocks import series_window, with_series_columns
from barloom.operators.splits import filter_training_period
from barloom.schema import HORIZONS, KEY, TS, VALUES
from barloom.sources.market import MarketData

_MAX_LOOKBACK_ROWS = max(HORIZONS) - 1


def lagged_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's close with its 1-bar and 15-bar lags, per asset."""
    lags = {f"close_lag_{n}": F.lag("close", n).over(series_window()) for n in (1, 15)}
    return _compute_series_columns(
        spark, data_dir, {"close": F.col("close"), **lags}, before=15
    )


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log return of the close over 1, 5, 15 and 60 bars."""
    returns = {
        f"log_return_{n}": rolling.log_return("close", n, series_window())
        for n in (1, *HORIZONS)
    }
    return _compute_series_columns(spark, data_dir, returns, before=max(HORIZONS))


def continuous_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose open equals the asset's previous close, regardless of the time gap."""
    window = series_window()
    columns = {
        "open": F.col("open"),
        "previous_ts": F.lag(TS).over(window),
        "continues": F.col("open") == F.lag("close").over(window),
    }
    flagged_df = _compute_series_columns(
        spark, data_dir, columns, before=1, read=["open", "close"]
    )
    return flagged_df.where("continues").drop("continues")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute padded, strict and partial trailing means of the close, which differ in warm-up and null handling."""
    mean_fns = {
        "padded": rolling.padded_mean,
        "strict": rolling.strict_mean,
        "partial": rolling.partial_mean,
    }
    averages = {
        f"{kind}_{n}": fn("close", n, series_window())
        for kind, fn in mean_fns.items()
        for n in HORIZONS
    }
    return _compute_series_columns(spark, data_dir, averages, before=_MAX_LOOKBACK_ROWS)


def moving_average_centered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centered 15-bar moving average of the close. It uses future bars, so is for inspection only."""
    centered = {"centered_15": rolling.centered_mean("close", 15, series_window())}
    return _compute_series_columns(spark, data_dir, centered, before=7, after=7)


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Bollinger Bands two standard deviations above and below the moving average of the close."""
    bands = {n: rolling.bollinger_bands("close", n, series_window()) for n in HORIZONS}
    upper_bands = {f"band_high_{n}": upper for n, (_, upper) in bands.items()}
    lower_bands = {f"band_low_{n}": lower for n, (lower, _) in bands.items()}
    return _compute_series_columns(
        spark, data_dir, upper_bands | lower_bands, before=_MAX_LOOKBACK_ROWS
    )


def series_transform(spark: SparkSession, data_dir: str, bars: int = 60) -> DataFrame:
    """Apply a pandas function to each asset's closes: here a rolling median, which is robust to bad ticks."""

    def rolling_median(closes: pd.Series) -> pd.Series:
        return closes.rolling(bars, min_periods=1).median()

    closes = MarketData(spark, data_dir).series("close")
    return custom.series_transform(
        closes, "close", rolling_median, f"median_close_{bars}", lookback=bars - 1
    )


def series_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stateful function to each asset's full series: here the drawdown from the running peak close."""

    def compute_drawdown(
        closes: pd.Series, state: tuple[float, int] | None
    ) -> tuple[pd.DataFrame, tuple[float, int]]:
        prev_peak, prev_bars_since_peak = state or (0.0, 0)
        peak = np.maximum(closes.cummax(), prev_peak)
        row_idx = np.arange(len(closes))
        bars_since_peak = row_idx - np.maximum.accumulate(
            np.where(closes == peak, row_idx, -1 - prev_bars_since_peak)
        )
        result = pd.DataFrame(
            {
                "peak": peak,
                "drawdown": 1 - closes / peak,
                "bars_since_peak": bars_since_peak,
            }
        )
        return result, (peak.iloc[-1], bars_since_peak[-1])

    closes = MarketData(spark, data_dir).series("close")
    output_schema = "peak double, drawdown double, bars_since_peak bigint"
    return scan.series_scan(
        closes,
        F.when(F.col("close") > 0, F.col("close")),
        compute_drawdown,
        output_schema,
    ).drop("close")


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the supplemental bars to a regular one-minute grid, forward-filling missing minutes."""
    return grid.fill_gaps(MarketData(spark, data_dir).supplemental_bars())


def align_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the closes of all listed assets into one array per minute."""
    data = MarketData(spark, data_dir)
    return grid.align_assets(data.bars(), data.assets(), "close", "closes")


def slice_bars(
    spark: SparkSession,
    data_dir: str,
    first: str = "01/06/2021",
    last: str = "01/07/2021",
) -> DataFrame:
    """Slice the two highest-weighted assets' bars between two UTC midnights (day/month/year), then add log returns."""
    data = MarketData(spark, data_dir)
    top_asset_bars = selection.filter_assets(
        data.bars(), selection.top_assets_by_weight(data.assets(), 2)
    )
    sliced_df = selection.slice_time(
        top_asset_bars, date_to_epoch(first), date_to_epoch(last)
    )
    return with_series_columns(
        sliced_df,
        {"log_return": rolling.log_return("close", 1, series_window())},
        before=1,
    )


def head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five and last five bars of the history."""
    return selection.head_tail(MarketData(spark, data_dir).bars())


def tail_by_asset(spark: SparkSession, data_dir: str, bars: int = 43_200) -> DataFrame:
    """Return each asset's latest bars (30 days' worth by default) as a warm-up buffer for live scoring."""
    return selection.tail_by_asset(MarketData(spark, data_dir).bars(), bars)


def append_feed_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the training-period history with the live feed, keeping duplicates."""
    data = MarketData(spark, data_dir)
    history = filter_training_period(data.finite("minute_bars"))
    return selection.union_with_origin(history=history, feed=data.feed()).select(
        "origin", "row_id", *KEY, *VALUES
    )


def semi_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that appear in the prediction template, keeping duplicates."""
    data = MarketData(spark, data_dir)
    return joins.semi_join(data.feed(), data.template(), "row_id")


def _compute_series_columns(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, Column],
    before: int,
    after: int = 0,
    read: Sequence[str] = ("close",),
) -> DataFrame:
    return with_series_columns(
        MarketData(spark, data_dir).series(*read), columns, before, after
    ).select(*KEY, *columns)
