"""Jobs that compute recursive indicators over each asset's full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import cycle, indicators
from barloom.operators.indicators import Indicator
from barloom.schema import HORIZONS
from barloom.sources.market import MarketData


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative strength index (RSI) of the close over 5, 15 and 60 bars."""
    return _compute_indicators(spark, data_dir, [indicators.rsi(n) for n in HORIZONS])


def rsi_backfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar RSI, backfilling the warm-up rows with the seed value."""
    return _compute_indicators(spark, data_dir, [indicators.rsi_backfilled(5)])


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-bar exponential moving average of the close."""
    return _compute_indicators(spark, data_dir, [indicators.ema(30)])


def ewm_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expanding exponentially weighted mean of the close for spans of 5, 15 and 60 bars."""
    return _compute_indicators(
        spark, data_dir, [indicators.ewm_mean(n) for n in HORIZONS]
    )


def dema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the double exponential moving average of the close over 5, 15 and 60 bars."""
    return _compute_indicators(spark, data_dir, [indicators.dema(n) for n in HORIZONS])


def kama(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kaufman's adaptive moving average of the close over 5, 15 and 60 bars."""
    return _compute_indicators(spark, data_dir, [indicators.kama(n) for n in HORIZONS])


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal and histogram of the close, with periods 12, 26 and 9."""
    return _compute_indicators(spark, data_dir, [indicators.macd()])


def adx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar average directional index, which measures trend strength regardless of direction."""
    return _compute_indicators(spark, data_dir, [indicators.adx()])


def hilbert_trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close and its average over the dominant cycle of 6 to 50 bars."""
    return cycle.hilbert_trendline(MarketData(spark, data_dir).series("close"))


def _compute_indicators(
    spark: SparkSession, data_dir: str, wanted: Sequence[Indicator]
) -> DataFrame:
    input_cols = sorted(
        {name for indicator in wanted for name in indicator.track.inputs}
    )
    return indicators.with_indicators(
        MarketData(spark, data_dir).series(*input_cols), wanted
    ).drop(*input_cols)
