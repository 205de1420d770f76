"""Recursive technical indicators computed over each asset's full history.

An indicator is a declarative spec of the smoothed levels it needs and the output columns derived
from them. :func:`with_indicators` computes any number of indicators in shared passes::

    with_indicators(bars, [rsi(14), macd(), adx()])

Bars missing any of an indicator's inputs are skipped and get null outputs. The remaining bars are
numbered from 0 and referred to as *rows* below. Time gaps are ignored.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present, finite
from barloom.operators.blocks import BLOCK, merge_blocks, split_into_blocks
from barloom.operators.smoothing import Smoothing, smooth
from barloom.schema import ASSET, TS


@dataclass(frozen=True)
class InputSeries:
    """The subset of an asset's bars in which all ``inputs`` are present."""

    inputs: tuple[str, ...]

    @property
    def flag_name(self) -> str:
        """Name of the temporary column that flags the bars in this series."""
        return "_has_" + "_".join(self.inputs)

    @property
    def row_name(self) -> str:
        """Name of the temporary column backing :attr:`row`."""
        return "_row_" + "_".join(self.inputs)

    @property
    def keep_name(self) -> str:
        """Name of the temporary column that flags the bars whose levels are retained."""
        return "_keep_" + "_".join(self.inputs)

    @property
    def row(self) -> Column:
        """Zero-based row number, null outside the series. Only a lower bound past the indicator's lookback."""
        return F.expr(f"if(`{self.flag_name}`, `{self.row_name}` - 1, NULL)")

    @property
    def window(self) -> WindowSpec:
        """Time-ordered window over the series within each asset and block."""
        return Window.partitionBy(ASSET, BLOCK, self.flag_name).orderBy(TS)

    def change(self, column: str, offset: int = 1) -> Column:
        """Return the difference between the column and its value ``offset`` rows earlier."""
        return F.col(column) - F.lag(column, offset).over(self.window)

    def average(
        self, value: Column, first_row: int, period: int, alpha: float | Column
    ) -> Smoothing:
        """Define an EMA with factor ``alpha``, seeded with the mean of ``period`` rows from ``first_row``."""
        row_count = self.row - (first_row - 1)
        return Smoothing(
            value, F.when(row_count > period, alpha).when(row_count > 0, 1 / row_count)
        )


@dataclass(frozen=True)
class Indicator:
    """Specification of a technical indicator.

    Attributes:
        track: The input series the indicator is computed on.
        passes: Named smoothed levels in dependency order. Only the first pass can use windows.
        outputs: Output columns, as expressions over the levels.
        lookback: The row from which all windows are full and the smoothing factors no longer
            depend on the row number.
        lookahead: Number of following rows the windows read.
    """

    track: InputSeries
    passes: Sequence[Mapping[str, Smoothing]]
    outputs: Mapping[str, Column]
    lookback: int
    lookahead: int = 0


def with_indicators(
    bars: DataFrame, indicators: Sequence[Indicator], keep_levels: bool = False
) -> DataFrame:
    """Add the indicators' output columns to cleaned bars.

    With ``keep_levels``, the smoothed levels are retained as underscore-prefixed columns. Rows with
    this state can be prepended to newer bars to resume the computation without the full history.
    """
    blocks = split_into_blocks(
        bars,
        before=max(indicator.lookback for indicator in indicators),
        after=max(indicator.lookahead for indicator in indicators),
        counting=[
            all_present(series.inputs) for series in _distinct_input_series(indicators)
        ],
    )
    result = merge_blocks(add_indicators_to_blocks(blocks, indicators))
    if keep_levels:
        return result
    return result.drop(
        *(name for spec in indicators for levels in spec.passes for name in levels)
    )


def add_indicators_to_blocks(
    blocks: DataFrame, indicators: Sequence[Indicator], level_step: int = 1
) -> DataFrame:
    """Add indicator outputs and levels to blocks that already include the lookback and lookahead rows.

    Levels are retained every ``level_step`` rows of a series and are null in between, so resuming from them needs
    ``level_step`` rows in addition to the lookback. Blocks that resume from saved levels retain all their levels.
    """
    name_counts = Counter(
        name
        for spec in indicators
        for columns in (spec.outputs, *spec.passes)
        for name in columns
    )
    if duplicates := [name for name, count in name_counts.items() if count > 1]:
        raise ValueError(
            f"several indicators use the names {', '.join(duplicates)}; compute them one after the other"
        )
    input_series = _distinct_input_series(indicators)
    blocks = blocks.withColumns(
        {series.flag_name: all_present(series.inputs) for series in input_series}
    )
    blocks = blocks.withColumns(
        {series.row_name: F.row_number().over(series.window) for series in input_series}
    )
    sparse_levels = {
        name: spec.track
        for spec in indicators
        for levels in spec.passes
        for name in levels
    }
    if level_step == 1 or not sparse_levels.keys().isdisjoint(blocks.columns):
        sparse_levels = {}
    for series in dict.fromkeys(sparse_levels.values()):
        # Row numbers restart in every block, so also retain the levels on each block's last row.
        is_last = F.isnull(F.lead(TS).over(series.window))
        blocks = blocks.withColumn(
            series.keep_name, is_last | (series.row % level_step == 0)
        )
    for passes in zip_longest(
        *(indicator.passes for indicator in indicators), fillvalue={}
    ):
        blocks = smooth(
            blocks, {name: level for levels in passes for name, level in levels.items()}
        )
    outputs = {
        name: finite(column)
        for spec in indicators
        for name, column in spec.outputs.items()
    }
    temp_columns = [
        name
        for series in input_series
        for name in (series.flag_name, series.row_name, series.keep_name)
    ]
    retained_levels = {
        name: F.when(F.col(series.keep_name), F.col(name))
        for name, series in sparse_levels.items()
    }
    return blocks.withColumns(outputs | retained_levels).drop(*temp_columns)


def _distinct_input_series(indicators: Sequence[Indicator]) -> list[InputSeries]:
    return list(dict.fromkeys(indicator.track for indicator in indicators))


def _span_to_alpha(period: int) -> float:
    return 2 / (period + 1)


def _positive_part(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))


def _relative_strength_index(gain: str, loss: str) -> Column:
    """Return gains as a percentage of gains plus losses, or null if both are zero."""
    return 100 * F.try_divide(gain, F.col(gain) + F.col(loss))


def ema(period: int = 30, column: str = "close") -> Indicator:
    """``ema_<period>``: the exponential moving average, seeded with the mean of the first period."""
    series = InputSeries((column,))
    level = f"_ema_{period}"
    return Indicator(
        series,
        passes=[
            {level: series.average(F.col(column), 0, period, _span_to_alpha(period))}
        ],
        outputs={f"ema_{period}": F.when(series.row >= period - 1, F.col(level))},
        lookback=period,
    )


def ewm_mean(span: int, column: str = "close") -> Indicator:
    """``ewm_mean_<span>``: the exponentially weighted mean over an expanding window, without a seed."""
    series = InputSeries((column,))
    weighted_sum = f"_ewm_total_{span}"
    total_weight = f"_ewm_mass_{span}"
    alpha = F.when(series.row >= 0, _span_to_alpha(span))
    return Indicator(
        series,
        passes=[
            {
                weighted_sum: Smoothing(F.col(column), alpha),
                total_weight: Smoothing(F.lit(1.0), alpha),
            }
        ],
        outputs={
            f"ewm_mean_{span}": F.when(
                series.row >= span - 1, F.try_divide(weighted_sum, total_weight)
            )
        },
        lookback=span,
    )


def dema(period: int, column: str = "close") -> Indicator:
    """``dema_<period>``: the double exponential moving average, ``2 * EMA - EMA(EMA)`` (Mulloy 1994)."""
    series = InputSeries((column,))
    ema1 = f"_dema_once_{period}"
    ema2 = f"_dema_twice_{period}"
    alpha = _span_to_alpha(period)
    return Indicator(
        series,
        passes=[
            {ema1: series.average(F.col(column), 0, period, alpha)},
            {ema2: series.average(F.col(ema1), period - 1, period, alpha)},
        ],
        outputs={
            f"dema_{period}": F.when(
                series.row >= 2 * period - 2, 2 * F.col(ema1) - F.col(ema2)
            )
        },
        lookback=2 * period - 1,
    )


def kama(
    period: int, fast: int = 2, slow: int = 30, column: str = "close"
) -> Indicator:
    """``kama_<period>``: the adaptive moving average, faster in trends and slower in noise (Kaufman 1995)."""
    series = InputSeries((column,))
    level = f"_kama_{period}"
    volatility = F.sum(F.abs(series.change(column))).over(
        series.window.rowsBetween(1 - period, 0)
    )
    efficiency_ratio = F.coalesce(
        F.try_divide(F.abs(series.change(column, period)), volatility), F.lit(1.0)
    )
    alpha = (
        efficiency_ratio * (_span_to_alpha(fast) - _span_to_alpha(slow))
        + _span_to_alpha(slow)
    ) ** 2
    return Indicator(
        series,
        passes=[
            {
                level: Smoothing(
                    F.col(column), F.when(series.row >= period, alpha).otherwise(1.0)
                )
            }
        ],
        outputs={f"kama_{period}": F.when(series.row >= period, F.col(level))},
        lookback=period,
    )


def rsi(period: int = 14, column: str = "close") -> Indicator:
    """``rsi_<period>``: the relative strength index (Wilder 1978); 0 until the input first changes."""
    series = InputSeries((column,))
    gain = f"_gain_{period}"
    loss = f"_loss_{period}"
    change = series.change(column)
    return Indicator(
        series,
        passes=[
            {
                gain: series.average(_positive_part(change), 1, period, 1 / period),
                loss: series.average(_positive_part(-change), 1, period, 1 / period),
            }
        ],
        outputs={
            f"rsi_{period}": F.when(
                series.row >= period,
                F.coalesce(_relative_strength_index(gain, loss), F.lit(0.0)),
            )
        },
        lookback=period,
    )


def rsi_backfilled(period: int = 14, column: str = "close") -> Indicator:
    """``rsi_<period>`` with the warm-up period backfilled; null while there are no gains or losses.

    The first ``period`` rows hold a seed computed from the first ``period + 1`` changes. This
    introduces lookahead bias, so use this variant for exploration only, not as a model feature.
    """
    series = InputSeries((column,))
    gain = f"_seeded_gain_{period}"
    loss = f"_seeded_loss_{period}"

    def build_seeded_average(movement: Column) -> Smoothing:
        seed = F.sum(movement).over(series.window.rowsBetween(1, period + 1)) / period
        is_first = series.row == 0
        return Smoothing(
            F.when(is_first, seed).otherwise(movement),
            F.when(is_first, 1.0).when(series.row >= period, 1 / period),
        )

    change = series.change(column)
    return Indicator(
        series,
        passes=[
            {
                gain: build_seeded_average(_positive_part(change)),
                loss: build_seeded_average(_positive_part(-change)),
            }
        ],
        outputs={
            f"rsi_{period}": F.when(
                series.row >= 0, _relative_strength_index(gain, loss)
            )
        },
        lookback=period,
        lookahead=period + 1,
    )


def macd(
    fast: int = 12, slow: int = 26, signal: int = 9, column: str = "close"
) -> Indicator:
    """``macd``, ``macd_signal`` and ``macd_hist``: the MACD line, signal line and histogram.

    The fast and slow EMAs finish seeding on the same row. All outputs are null until the signal line is seeded.
    """
    if fast > slow:
        raise ValueError(
            f"the fast period ({fast}) must not exceed the slow one ({slow})"
        )
    series = InputSeries((column,))
    price = F.col(column)
    macd_line = F.col("_macd_fast") - F.col("_macd_slow")
    signal_line = F.col("_macd_signal")
    columns = {
        "macd": macd_line,
        "macd_signal": signal_line,
        "macd_hist": macd_line - signal_line,
    }
    return Indicator(
        series,
        passes=[
            {
                "_macd_fast": series.average(
                    price, slow - fast, fast, _span_to_alpha(fast)
                ),
                "_macd_slow": series.average(price, 0, slow, _span_to_alpha(slow)),
            },
            {
                "_macd_signal": series.average(
                    macd_line, slow - 1, signal, _span_to_alpha(signal)
                )
            },
        ],
        outputs={
            name: F.when(series.row >= slow + signal - 2, value)
            for name, value in columns.items()
        },
        lookback=slow + signal - 1,
    )


def adx(period: int = 14) -> Indicator:
    """``adx``: the average directional index, a measure of trend strength (Wilder 1978).

    A row with an undefined directional index (DX) counts as 0 in the seed. After seeding, it leaves ADX unchanged.
    """
    series = InputSeries(("high", "low", "close"))
    high = F.col("high")
    low = F.col("low")
    prev_close = F.lag("close").over(series.window)
    up_move = series.change("high")
    down_move = -series.change("low")
    movements = {
        "_adx_plus": F.when(up_move > _positive_part(down_move), up_move),
        "_adx_minus": F.when(down_move > _positive_part(up_move), down_move),
        "_adx_range": F.when(
            series.row > 0,
            F.greatest(high - low, F.abs(high - prev_close), F.abs(low - prev_close)),
        ),
    }
    # Wilder's running sums, each divided by the period, with row 0 counting as no movement.
    smoothed_movements = {
        name: series.average(F.coalesce(movement, F.lit(0.0)), 0, period, 1 / period)
        for name, movement in movements.items()
    }
    plus_dm = F.col("_adx_plus")
    minus_dm = F.col("_adx_minus")
    dx = F.when(
        F.col("_adx_range") != 0,
        100 * F.try_divide(F.abs(plus_dm - minus_dm), plus_dm + minus_dm),
    )
    smoothed_dx = series.average(
        F.coalesce(dx, F.lit(0.0)), period, period, F.when(dx.isNotNull(), 1 / period)
    )
    return Indicator(
        series,
        passes=[smoothed_movements, {"_adx": smoothed_dx}],
        outputs={"adx": F.when(series.row >= 2 * period - 1, F.col("_adx"))},
        lookback=2 * period,
    )
