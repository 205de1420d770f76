"""Cross-sectional expressions that compare assets within each minute.

Clean bars have one row per asset and minute, so window partitions are bounded by the number of assets,
regardless of history length or skew across assets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import ColumnOrName, as_column
from barloom.schema import ASSET, TS, WEIGHT

RANK_DECIMALS = 9


def cross_sectional_rank(value: ColumnOrName, decimals: int = RANK_DECIMALS) -> Column:
    """Rank values within each minute, ascending from 1. Ties get their average rank, and nulls stay null.

    Values are rounded to ``decimals`` places for comparison, so floating-point noise does not break ties.
    """
    value = as_column(value)
    minute_window = Window.partitionBy(TS).orderBy(
        F.rint(value * 10.0**decimals).asc_nulls_last()
    )
    min_rank = F.rank().over(minute_window)
    max_rank = F.count("*").over(minute_window)
    return F.when(value.isNotNull(), (min_rank + max_rank) / 2)


def market_return(asset_return: ColumnOrName, within: Sequence[str] = ()) -> Column:
    """Compute the weighted mean return across assets for each minute.

    An asset with a bar but a null return counts as 0, and its weight stays in the denominator. The
    result is null if the weights are missing or sum to 0. No shuffle is needed if the input is already
    partitioned by the ``within`` columns, which must be constant within each minute.
    """
    # Sum in asset order so that floating-point rounding does not depend on input row order.
    minute_window = (
        Window.partitionBy(TS, *within)
        .orderBy(ASSET)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    weighted_sum = F.sum(as_column(asset_return) * F.col(WEIGHT)).over(minute_window)
    return F.try_divide(
        F.coalesce(weighted_sum, F.lit(0.0)), F.sum(WEIGHT).over(minute_window)
    )
