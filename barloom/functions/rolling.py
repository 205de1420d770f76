"""Rolling statistics over an asset's last ``n`` bars. Window frames are row-based, not time-based.

``series`` is a window spec that orders each asset's bars, typically
:func:`barloom.operators.blocks.series_window`.
"""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.numeric import ColumnOrName, log_ratio, safe_divide


def _trailing_window(series: WindowSpec, n: int) -> WindowSpec:
    if n < 1:
        raise ValueError(f"a frame needs at least one bar, got {n}")
    return series.rowsBetween(1 - n, 0)


def _sum_if_complete(value: ColumnOrName, window: WindowSpec) -> Column:
    # Spark recomputes a sliding frame for every row. Propagating nulls as NaN avoids a second aggregate.
    return F.nanvl(F.sum(F.coalesce(value, F.lit(math.nan))).over(window), F.lit(None))


def last_value(value: ColumnOrName, series: WindowSpec) -> Column:
    """Forward-fill the latest non-null value, using 0 before the first one."""
    return F.coalesce(F.last(value, ignorenulls=True).over(series), F.lit(0.0))


def log_return(value: ColumnOrName, n: int, series: WindowSpec) -> Column:
    """Return ``ln(value / lag(value, n))``, or null unless both values are positive."""
    return log_ratio(value, F.lag(value, n).over(series))


def padded_mean(value: ColumnOrName, n: int, series: WindowSpec) -> Column:
    """Return the rolling sum divided by ``n``, even for a partial window, or null if the window contains a null."""
    return _sum_if_complete(value, _trailing_window(series, n)) / n


def strict_mean(value: ColumnOrName, n: int, series: WindowSpec) -> Column:
    """Return the rolling mean, or null unless the window has ``n`` non-null values."""
    window = _trailing_window(series, n)
    return F.when(F.count(value).over(window) == n, F.sum(value).over(window) / n)


def partial_mean(value: ColumnOrName, n: int, series: WindowSpec) -> Column:
    """Return the rolling mean of the non-null values, allowing partial windows."""
    window = _trailing_window(series, n)
    return F.try_divide(F.sum(value).over(window), F.count(value).over(window))


def centered_mean(value: ColumnOrName, n: int, series: WindowSpec) -> Column:
    """Return :func:`padded_mean` over a centered window. This leaks future data, so never use it as a model input."""
    return _sum_if_complete(value, series.rowsBetween(-(n // 2), (n - 1) // 2)) / n


def moving_std(value: ColumnOrName, n: int, series: WindowSpec) -> Column:
    """Return the rolling sample standard deviation, or null with fewer than two values."""
    return F.stddev_samp(value).over(_trailing_window(series, n))


def bollinger_bands(
    value: ColumnOrName, n: int, series: WindowSpec, num_std: float = 2.0
) -> tuple[Column, Column]:
    """Return the lower and upper bands: :func:`padded_mean` minus and plus ``num_std`` times :func:`moving_std`."""
    middle_band = padded_mean(value, n, series)
    offset = num_std * moving_std(value, n, series)
    return middle_band - offset, middle_band + offset


def realized_volatility(returns: ColumnOrName, n: int, series: WindowSpec) -> Column:
    """Return the population standard deviation of the last ``n`` returns, or null if any are missing."""
    window = _trailing_window(series, n)
    return F.when(
        F.count(returns).over(window) == n, F.stddev_pop(returns).over(window)
    )


def ratio_of_sums(
    numerator: ColumnOrName, denominator: ColumnOrName, n: int, series: WindowSpec
) -> Column:
    """Return the ratio of two rolling sums, treating nulls as 0, or null if ``denominator`` sums to 0."""
    window = _trailing_window(series, n)
    return safe_divide(
        F.coalesce(F.sum(numerator).over(window), F.lit(0.0)),
        F.sum(denominator).over(window),
    )
