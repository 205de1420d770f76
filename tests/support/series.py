"""Helpers for building and inspecting small time series in tests."""

from barloom.runtime import create_small_df
from barloom.schema import DAY


def make_single_asset_bars(spark, closes, step=DAY):
    """Create bars from close prices. The default is one bar per day, so a block can end after any bar."""
    rows = [
        (1, (i + 1) * step, None if close is None else float(close))
        for i, close in enumerate(closes)
    ]
    return create_small_df(
        spark, reversed(rows), "asset_id bigint, ts bigint, close double"
    )


def collect_column(bars, column):
    """Collect a column's values in timestamp order."""
    return [
        row[column]
        for row in sorted(bars.collect(), key=lambda row: (row.ts, row.asset_id))
    ]
