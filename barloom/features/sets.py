"""Built-in feature sets. Each transforms base bars into the key columns plus its feature columns.

No feature looks ahead or reads the label. Sets that use smoothing also return their smoothing state in
underscore-prefixed columns. :mod:`barloom.features.resume` uses these for incremental computation, and
:func:`drop_internal_columns` removes them.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.features import columns
from barloom.features.resume import tail_of, with_column_unless_precomputed
from barloom.functions import rolling
from barloom.functions.candles import candle_shadows, price_ratios
from barloom.functions.cross_section import market_return
from barloom.functions.numeric import all_present, log_ratio, safe_divide
from barloom.operators import indicators
from barloom.operators.blocks import (
    BLOCK,
    borrow_rows,
    is_single_block,
    is_sliced,
    merge_blocks,
    owned_rows,
    series_window,
    split_into_blocks,
)
from barloom.operators.cross_section import with_ranks
from barloom.operators.grid import MinuteLag, fill_gaps
from barloom.operators.joins import join_weights
from barloom.operators.slices import SliceLayout, route_to_slices
from barloom.schema import HORIZONS, KEY, TARGET, TS, VALUES, WEIGHT

BETA_WINDOW_BARS = 60

# Maximum lookback of any window frame, in bars.
LOOKBACK_BARS = max(*HORIZONS, BETA_WINDOW_BARS)

# Bars retained for incremental runs. The oldest bar in the beta window needs 15 more to compute its return.
TAIL_BARS = LOOKBACK_BARS + 15

# Bar columns required to compute a tail.
TAIL_INPUTS = ("high", "low", "close", "volume")

# Interval, in bars, at which smoothing state is stored. A tail must exceed the lookback by at least this much.
LEVEL_STEP = 12


def base_features(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Add a ``datetime`` column and the asset weight to clean bars, without imputation or scaling."""
    return join_weights(bars, assets).select(
        *KEY, *VALUES, F.timestamp_seconds(TS).alias("datetime"), WEIGHT
    )


def shadow_features(bars: DataFrame) -> DataFrame:
    """Compute the upper and lower candle shadows."""
    return bars.withColumns(candle_shadows()).select(*KEY, *columns.SHADOW_COLUMNS)


def ratio_features(bars: DataFrame) -> DataFrame:
    """Compute price ratios that describe each bar's shape."""
    return bars.withColumns(price_ratios()).select(*KEY, *columns.RATIO_COLUMNS)


def window_features(bars: DataFrame) -> DataFrame:
    """Compute rolling standard deviation, RSI and moving average ratios, with cross-sectional ranks."""
    ranked_df = (
        _select_features(bars, "close", "volume")
        .transform(_slice_with_lookback)
        .withColumns(_rolling_stat_columns())
        .withColumns(_moving_average_ratio_columns())
        .drop(*columns.MOVING_AVERAGE_COLUMNS)
        .transform(_add_rsi, LEVEL_STEP)
        .transform(with_ranks, columns.WINDOW_RANK_SOURCES)
        .transform(merge_blocks)
    )
    return _select_features(ranked_df, *columns.WINDOW_COLUMNS)


def average_features(bars: DataFrame) -> DataFrame:
    """Compute moving averages of close and volume, which only the per-asset models use as inputs."""
    blocks = split_into_blocks(
        _select_features(bars, "close", "volume"), before=LOOKBACK_BARS
    )
    return merge_blocks(blocks.withColumns(_rolling_stat_columns())).select(
        *KEY, *columns.MOVING_AVERAGE_COLUMNS
    )


def trend_features(bars: DataFrame) -> DataFrame:
    """Compute MACD and the average directional index (ADX)."""
    prices_df = _slice_with_lookback(_select_features(bars, "high", "low", "close"))
    trends_df = indicators.add_indicators_to_blocks(
        prices_df, [indicators.macd(), indicators.adx()], LEVEL_STEP
    )
    return _select_features(merge_blocks(trends_df), *columns.TREND_COLUMNS)


def market_features(bars: DataFrame, assets: DataFrame | None = None) -> DataFrame:
    """Compute log returns, the weighted market return, and each asset's rolling beta and return rank.

    Weights come from ``assets`` if provided, otherwise from the ``weight`` column of ``bars``.
    """
    return (
        _slice_with_lookback(bars.drop(*set(VALUES) - {"close"}))
        .withColumns(_log_return_columns(*HORIZONS))
        .transform(owned_rows)
        .transform(_add_market_return, assets)
        .transform(borrow_rows)
        .withColumns(_market_term_columns())
        .transform(owned_rows)
        .transform(with_ranks, columns.MARKET_RANK_SOURCES)
        .transform(merge_blocks)
        .select(*KEY, *columns.MARKET_COLUMNS)
    )


def volatility_features(bars: DataFrame) -> DataFrame:
    """Compute realized volatility and its cross-sectional rank for each horizon."""
    return (
        _slice_with_lookback(_select_features(bars, "close"))
        .withColumns(_log_return_columns(1))
        .withColumns(_volatility_columns())
        .transform(owned_rows)
        .transform(with_ranks, columns.VOLATILITY_RANK_SOURCES)
        .transform(merge_blocks)
        .select(*KEY, *columns.VOLATILITY_COLUMNS)
    )


def build_model_matrix(
    bars: DataFrame, assets: DataFrame, passthrough_columns: Sequence[str] = (TARGET,)
) -> DataFrame:
    """Build all per-asset model inputs, plus ``passthrough_columns``, without joining feature sets.

    Only the bars are shuffled. Derived columns are computed within each slice and need no further shuffle.
    """
    matrix_df = (
        _slice_with_lookback(bars)
        .withColumns(_log_return_columns(1, *HORIZONS))
        .transform(owned_rows)
        .transform(_add_market_return, assets)
        .transform(borrow_rows)
        .withColumns(
            _rolling_stat_columns() | _volatility_columns() | _market_term_columns()
        )
        .transform(_add_rsi)
        .withColumns(_moving_average_ratio_columns())
        .transform(
            with_ranks,
            columns.WINDOW_RANK_SOURCES
            | columns.MARKET_RANK_SOURCES
            | columns.VOLATILITY_RANK_SOURCES,
        )
        .transform(merge_blocks)
        .withColumns(_candle_shape_columns())
    )
    return _select_features(matrix_df, *columns.MODEL_INPUTS, *passthrough_columns)


def build_model_matrix_tail(bars: DataFrame, assets: DataFrame) -> DataFrame:
    """Build the tail needed to run :func:`build_model_matrix` incrementally, without computing the full matrix."""
    return (
        _slice_with_lookback(
            _select_features(bars, *TAIL_INPUTS)
            if is_sliced(bars)
            else bars.select(*KEY, *TAIL_INPUTS)
        )
        .withColumns(_log_return_columns(15))
        .transform(owned_rows)
        .transform(_add_market_return, assets)
        .transform(borrow_rows)
        .transform(_add_rsi)
        .transform(merge_blocks)
        .transform(tail_of, TAIL_BARS)
    )


def build_baseline_features(bars: DataFrame) -> DataFrame:
    """Build the four linear baseline inputs and the label for every minute, filling missing values with 0."""
    lags = {"_vwap_5": MinuteLag("vwap", 5), "_vwap_1": MinuteLag("vwap", 1)}
    grid_df = fill_gaps(bars.withColumns(candle_shadows()), lags)
    return grid_df.select(
        *KEY,
        log_ratio("vwap", "_vwap_5").alias("vwap_return_5"),
        F.abs(log_ratio("vwap", "_vwap_1")).alias("abs_vwap_return_1"),
        *columns.SHADOW_COLUMNS,
        TARGET,
    ).fillna(0.0, [*columns.BASELINE_COLUMNS, TARGET])


def assign_feature_slices(
    bars: DataFrame, layout: SliceLayout | None = None
) -> DataFrame:
    """Assign bars to slices with enough lookback for indicators (which skip null prices) and windows (which don't).

    Each built-in feature set calls this itself unless the input is already sliced.
    """
    price_groups = [
        prices
        for prices in (["close"], ["high", "low", "close"])
        if set(prices) <= set(bars.columns)
    ]
    return route_to_slices(
        bars, LOOKBACK_BARS, [F.lit(True), *map(all_present, price_groups)], layout
    )


def drop_internal_columns(features: DataFrame) -> DataFrame:
    """Drop the internal columns that are only used for incremental computation."""
    return features.drop(*_get_internal_columns(features))


def _get_internal_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name.startswith("_")]


def _select_features(df: DataFrame, *names: str) -> DataFrame:
    return df.selectExpr(
        *(f"`{name}`" for name in (*KEY, *names, *_get_internal_columns(df)))
    )


def _slice_with_lookback(bars: DataFrame) -> DataFrame:
    return borrow_rows(
        bars
        if is_single_block(bars) or is_sliced(bars)
        else assign_feature_slices(bars)
    )


def _add_rsi(blocks: DataFrame, level_step: int = 1) -> DataFrame:
    return indicators.add_indicators_to_blocks(blocks, _rsi_indicators(), level_step)


def _add_market_return(bars: DataFrame, assets: DataFrame | None) -> DataFrame:
    bars = bars if assets is None else join_weights(bars, assets)
    return with_column_unless_precomputed(
        bars, "market_return_causal", _weighted_market_return()
    )


# Cache the expressions: building one takes many JVM calls, and streaming reuses them in every micro-batch.
@cache
def _rsi_indicators() -> list[indicators.Indicator]:
    return [indicators.rsi(n) for n in HORIZONS]


@cache
def _weighted_market_return() -> Column:
    return market_return("log_return_15", within=[BLOCK])


@cache
def _candle_shape_columns() -> dict[str, Column]:
    return candle_shadows() | price_ratios()


@cache
def _log_return_columns(*horizons: int) -> dict[str, Column]:
    window = series_window()
    return {f"log_return_{n}": rolling.log_return("close", n, window) for n in horizons}


@cache
def _rolling_stat_columns() -> dict[str, Column]:
    window, exprs = series_window(), {}
    for n in HORIZONS:
        exprs[f"moving_std_{n}"] = rolling.moving_std("close", n, window)
        exprs[f"moving_average_{n}"] = rolling.padded_mean("close", n, window)
        exprs[f"volume_moving_average_{n}"] = rolling.padded_mean("volume", n, window)
    return exprs


@cache
def _moving_average_ratio_columns() -> dict[str, Column]:
    ma_prefixes = {"close": "moving_average", "volume": "volume_moving_average"}
    return {
        f"{name}_div_ma_{n}": safe_divide(name, f"{prefix}_{n}")
        for name, prefix in ma_prefixes.items()
        for n in HORIZONS
    }


@cache
def _volatility_columns() -> dict[str, Column]:
    window = series_window()
    return {
        f"realized_volatility_{n}": rolling.realized_volatility(
            "log_return_1", n, window
        )
        for n in HORIZONS
    }


@cache
def _market_term_columns() -> dict[str, Column]:
    asset_ret = F.col("log_return_15")
    market_ret = F.col("market_return_causal")
    return {
        "w_log_return_15": asset_ret * F.col(WEIGHT),
        "raw_market_return_causal": asset_ret * market_ret,
        "market_return_causal_square": market_ret * market_ret,
        "beta_causal": rolling.ratio_of_sums(
            asset_ret * market_ret,
            market_ret * market_ret,
            BETA_WINDOW_BARS,
            series_window(),
        ),
    }
