"""Candlestick features of a single bar. Prices are used as is, even when they are inconsistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present, finite, safe_divide
from barloom.schema import PRICES


def candle_shadows() -> dict[str, Column]:
    """Return the upper and lower shadows: the distances from the open-close body to the high and the low."""
    # greatest and least skip nulls, so without this check the close would replace a missing open.
    has_body = all_present(["open", "close"])
    return {
        "upper_shadow": F.when(
            has_body, finite(F.col("high") - F.greatest("open", "close"))
        ),
        "lower_shadow": F.when(
            has_body, finite(F.least("open", "close") - F.col("low"))
        ),
    }


def price_ratios() -> dict[str, Column]:
    """Return the high/low, open/close and body-to-range ratios. The last is null when high equals low."""
    return {
        "high_low_div": safe_divide("high", "low"),
        "open_close_div": safe_divide("open", "close"),
        "hlco_ratio": safe_divide(
            F.col("open") - F.col("close"), F.col("high") - F.col("low")
        ),
    }


def central_prices() -> dict[str, Column]:
    """Return the mean and median of the non-null OHLC prices."""
    # A descending sort puts nulls last, so the non-null prices are at the start of the array.
    sorted_prices = F.sort_array(F.array(*PRICES), asc=False)
    non_null_count = sum(F.isnotnull(name).cast("int") for name in PRICES)
    total = sum(F.coalesce(name, F.lit(0.0)) for name in PRICES)
    median_high = F.get(sorted_prices, F.shiftright(non_null_count - 1, 1))
    median_low = F.get(sorted_prices, F.shiftright(non_null_count, 1))
    return {
        "mean_price": safe_divide(total, non_null_count),
        "median_price": median_high / 2 + median_low / 2,
    }
