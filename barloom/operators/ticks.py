"""Aggregate individual trades into one-minute bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import floor_to_minute
from barloom.functions.numeric import finite, safe_divide
from barloom.schema import KEY, TS


def filter_valid_trades(ticks: DataFrame) -> DataFrame:
    """Keep trades with a finite, positive price and quantity, and add each trade's minute as ``ts``."""
    valid_df = ticks.filter((finite("price") > 0) & (finite("quantity") > 0))
    return valid_df.withColumn(TS, floor_to_minute("traded_at"))


def build_bars(ticks: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate valid trades into one bar per asset and minute, including any ``extra_aggs``.

    Trades are deduplicated by ``trade_id``. Timestamp ties are broken by that id, so open and
    close don't depend on input order.
    """
    sort_key = F.struct("traded_at", "trade_id")
    return (
        filter_valid_trades(ticks)
        .dropDuplicates(["trade_id"])
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("trades"),
            F.min_by("price", sort_key).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", sort_key).alias("close"),
            F.sum("quantity").alias("volume"),
            safe_divide(
                F.sum(F.col("price") * F.col("quantity")), F.sum("quantity")
            ).alias("vwap"),
            *extra_aggs,
        )
    )
