"""Incremental computation of the built-in features from a short tail of precomputed rows, not the full history.

Window frames only need each asset's latest bars. Two things cannot be recomputed from those: the
smoothing state, which depends on all earlier bars, and past market returns, which depend on other
assets' bars. Tail rows are therefore flagged as *precomputed* and keep their stored values.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.operators.blocks import mark_single_block, block_rows
from barloom.schema import ASSET, KEY, TS

_IS_PRECOMPUTED = "_settled"
_STATE_COLUMNS = (*KEY, "high", "low", "close", "volume", "market_return_causal")


def get_state_columns(features: DataFrame) -> list[str]:
    """Return the columns needed to compute features for later bars, including the key."""
    return [
        name
        for name in features.columns
        if name in _STATE_COLUMNS or name.startswith("_")
    ]


def tail_of(
    features: DataFrame, lookback: int, per: Sequence[Column] = ()
) -> DataFrame:
    """Return the latest feature rows needed to process later bars, at most ``3 * lookback`` per asset.

    Indicators skip bars with missing prices, so the latest rows are kept separately for bars with all
    prices, with a close but no high or low, and with no close. Each task limits its rows before the shuffle.
    ``per`` adds partition expressions, producing a separate tail for each of their values.
    """
    completeness_flags = [all_present(["close"]), all_present(["high", "low", "close"])]
    row_number = F.row_number().over(
        Window.partitionBy(ASSET, *per, *completeness_flags).orderBy(F.desc(TS))
    )
    return (
        features.select(*get_state_columns(features), row_number.alias("age"))
        .filter(F.col("age") <= lookback)
        .drop("age")
    )


def compute_incremental(
    compute: Callable[[DataFrame], DataFrame],
    tail: DataFrame,
    bars: DataFrame,
    since: int,
    max_bars_per_asset: int,
    is_small: bool = False,
) -> DataFrame:
    """Compute features for ``bars``, matching the result of running ``compute`` over the full history.

    ``tail`` must be before ``since``, and ``bars`` at or after it. ``max_bars_per_asset`` is an upper bound
    on any asset's bar count; if that fits in one block, most of the work is skipped. ``is_small``
    indicates that the tail and bars of all assets combined fit in one block.
    """
    combined_df = bars.unionByName(
        tail.withColumn(_IS_PRECOMPUTED, F.lit(True)), allowMissingColumns=True
    )
    if max_bars_per_asset <= block_rows(bars.sparkSession):
        combined_df = mark_single_block(combined_df, is_small)
    return compute(combined_df).filter(F.col(TS) >= since).drop(_IS_PRECOMPUTED)


def with_column_unless_precomputed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, preserving the stored value on precomputed rows."""
    if _IS_PRECOMPUTED in df.columns:
        expr = F.when(F.col(_IS_PRECOMPUTED), F.col(name)).otherwise(expr)
    return df.withColumn(name, expr)
