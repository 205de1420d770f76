"""Label computation: an asset's forward return minus the beta-adjusted market return.

Unlike the features, labels use time-based window frames. The rows in a frame depend only on ``ts``,
so each series is partitioned into fixed time periods without counting rows first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_period
from barloom.functions.cross_section import market_return
from barloom.functions.numeric import log_ratio, safe_divide
from barloom.schema import ASSET, DAY, KEY, MINUTE, TS


def residual_target(
    weighted_bars: DataFrame, horizon_minutes: int = 15, beta_minutes: int = 3_750
) -> DataFrame:
    """Compute the residual return label from close prices. Uses future data by design.

    ``forward_return`` spans the horizon from the next minute's close and requires a bar exactly at
    each endpoint. ``market_return`` is its weighted cross-sectional mean per minute. ``beta`` is the
    no-intercept regression slope of asset return on market return over the trailing ``beta_minutes``,
    and ``residual`` is ``forward_return - beta * market_return``.
    """
    asset_ret = F.col("forward_return")
    market_ret = F.col("market_return")
    returns = (
        _with_forward_return(weighted_bars, horizon_minutes)
        .select(*KEY, asset_ret, market_return(asset_ret).alias("market_return"))
        .withColumns(
            {"_product": asset_ret * market_ret, "_square": market_ret * market_ret}
        )
    )
    sums = _with_trailing_sums(returns, ["_product", "_square"], beta_minutes * MINUTE)
    beta = safe_divide("_product", "_square")
    return sums.select(
        *KEY,
        asset_ret,
        market_ret,
        beta.alias("beta"),
        (asset_ret - beta * market_ret).alias("residual"),
    )


def _with_forward_return(bars: DataFrame, horizon_minutes: int) -> DataFrame:
    entry_offset = MINUTE
    exit_offset = (horizon_minutes + 1) * MINUTE
    day = epoch_period(DAY)
    replicated_df = bars.withColumn(
        "_day", F.explode(F.sequence(epoch_period(DAY, F.col(TS) - exit_offset), day))
    )
    window = Window.partitionBy(ASSET, "_day").orderBy(TS)
    entry_price, exit_price = (
        F.first("close").over(window.rangeBetween(offset, offset))
        for offset in (entry_offset, exit_offset)
    )
    return replicated_df.withColumn(
        "forward_return", log_ratio(exit_price, entry_price)
    ).filter(F.col("_day") == day)


def _with_trailing_sums(
    bars: DataFrame, columns: list[str], window_seconds: int
) -> DataFrame:
    """Replace each column with its sum over the asset's bars less than ``window_seconds`` old, nulls as 0.

    A sliding frame would sum thousands of bars per row, and subtracting cumulative sums would leave
    floating-point error where the sum should be 0. With time bucketed into periods as long as the
    frame, each frame is a prefix of one period plus a suffix of the previous one: two running sums.
    Each bar is therefore emitted twice: at its own timestamp, and shifted to when it leaves the frame.
    """
    replicated_df = bars.withColumn(
        "_at", F.explode(F.array(F.col(TS), F.col(TS) + window_seconds))
    )
    replicated_df = replicated_df.withColumn(
        "_period", epoch_period(window_seconds, "_at")
    )
    is_shifted = F.col("_at") != F.col(TS)
    period_window = Window.partitionBy(ASSET, "_period")
    prefix_window = period_window.orderBy("_at")
    suffix_window = period_window.orderBy(F.desc("_at")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    sums = {
        name: F.coalesce(
            F.sum(F.when(~is_shifted, F.col(name))).over(prefix_window), F.lit(0.0)
        )
        + F.coalesce(
            F.sum(F.when(is_shifted, F.col(name))).over(suffix_window), F.lit(0.0)
        )
        for name in columns
    }
    return replicated_df.withColumns(sums).filter(~is_shifted).drop("_at", "_period")
