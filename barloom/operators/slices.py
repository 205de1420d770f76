"""Time-based blocks shared by all assets, for combining time-series and cross-sectional operations.

A *slice* holds the bars of all assets in a time range, plus the lookback rows that their window frames need. It
resides in a single partition, so windows, smoothing and ranks can be chained without a shuffle, and the columns
they add are never shuffled. Slices are used like the blocks of :mod:`barloom.operators.blocks`.
"""

import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_day, epoch_period
from barloom.operators.blocks import BLOCK, mark_sliced, block_rows, repartition_slices
from barloom.operators.joins import join_lookup, materialize_if_small, is_held
from barloom.runtime import collect_at_most
from barloom.schema import ASSET, DAY, MAX_DAYS, TS

# Target partition size: this many bars, with all their features, fit in task memory without spilling.
PARTITION_ROWS = 200_000

_MAX_BLOCKS_PER_SLICE = 2

# Start at six hours, since a shorter slice would consist largely of lookback rows.
_SLICE_LENGTHS = [DAY // 4 << exponent for exponent in range(20)]


class SliceLayout(NamedTuple):
    """The slice duration and the number of partitions that slices are distributed across."""

    seconds: int
    partitions: int


def bars_per_day(bars: DataFrame) -> dict[int, int]:
    """Count bars per epoch day, omitting empty days."""
    return dict(
        collect_at_most(
            bars.filter(F.isnotnull(TS)).groupBy(epoch_day()).count(), MAX_DAYS, "days"
        )
    )


def choose_slice_layout(
    bars: DataFrame, daily_counts: dict[int, int] | None = None
) -> SliceLayout:
    """Choose the longest slice duration that keeps the largest slice within a few blocks' worth of rows."""
    spark, daily_counts = bars.sparkSession, (
        bars_per_day(bars) if daily_counts is None else daily_counts
    )
    max_rows = _MAX_BLOCKS_PER_SLICE * block_rows(spark)

    def fits_row_limit(seconds: int) -> bool:
        slice_sizes = Counter()
        for day, count in daily_counts.items():
            slice_sizes[day * DAY // seconds] += count * min(seconds / DAY, 1)
        return max(slice_sizes.values(), default=0) <= max_rows

    n_partitions = max(
        math.ceil(sum(daily_counts.values()) / PARTITION_ROWS),
        spark.sparkContext.defaultParallelism,
    )
    seconds = max(filter(fits_row_limit, _SLICE_LENGTHS), default=_SLICE_LENGTHS[0])
    n_slices = len({day * DAY // seconds for day in daily_counts}) * math.ceil(
        DAY / seconds
    )
    return SliceLayout(seconds, max(min(n_partitions, n_slices), 1))


def route_to_slices(
    bars: DataFrame,
    before: int,
    counting: Sequence[Column],
    layout: SliceLayout | None = None,
) -> DataFrame:
    """Tag each bar with its slice and the later slices :func:`~barloom.operators.blocks.borrow_rows` copies it to.

    Args:
        bars: Clean bars. A table that is already bucketed by ``layout`` is not shuffled.
        before: The lookback, as the number of preceding rows that each row needs.
        counting: Row predicates. The lookback is counted separately over the rows matching each one.
        layout: The slice layout. By default it is derived from the bar counts.
    """
    seconds, n_partitions = layout or choose_slice_layout(bars)
    # Keep this non-nullable, or Spark would filter owned and lookback rows differently and scan the bars twice.
    slice_no = F.coalesce(epoch_period(seconds), F.lit(0))
    bars = bars if BLOCK in bars.columns else bars.withColumn(BLOCK, slice_no)
    target_slices = [
        F.when(
            predicate & (F.col(TS) >= F.col(f"_since_{i}")), F.col(f"_users_{i}")
        ).otherwise(F.array())
        for i, predicate in enumerate(counting)
    ]
    routes_df = _build_slice_routes(bars, before, counting)
    routed_df = mark_sliced(
        join_lookup(bars, routes_df, [ASSET, BLOCK]),
        slice_no,
        F.array_distinct(F.concat(*target_slices)),
        n_partitions,
    )
    return routed_df.drop(*set(routes_df.columns) - {ASSET, BLOCK})


def join_lookup_to_slices(slices_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join a narrow lookup table with one row per asset and slice, keeping each slice in one partition."""
    lookup_df = materialize_if_small(lookup_df)
    if is_held(lookup_df):
        return join_lookup(slices_df, lookup_df, [ASSET, BLOCK])
    return repartition_slices(slices_df.join(lookup_df, [ASSET, BLOCK], "left"))


def _build_slice_routes(
    bars: DataFrame, before: int, counting: Sequence[Column]
) -> DataFrame:
    """For each asset, slice and predicate, find the first timestamp to replicate and the target slices."""
    matching_timestamps = [
        F.collect_list(F.when(predicate, F.col(TS))) for predicate in counting
    ]
    latest_timestamps = [
        F.slice(F.sort_array(timestamps, asc=False), 1, before)
        for timestamps in matching_timestamps
    ]
    slices_df = bars.groupBy(ASSET, BLOCK).agg(
        *(
            F.array_min(timestamps).alias(f"_since_{i}")
            for i, timestamps in enumerate(latest_timestamps)
        ),
        *(
            F.size(timestamps).alias(f"_lent_{i}")
            for i, timestamps in enumerate(latest_timestamps)
        ),
    )
    asset_window = Window.partitionBy(ASSET)
    predicate_indices = range(len(counting))
    cumulative_counts = {
        f"_end_{i}": F.sum(f"_lent_{i}").over(asset_window.orderBy(BLOCK))
        for i in predicate_indices
    }
    slices_df = slices_df.withColumns(
        cumulative_counts | {"_next": F.lead(BLOCK).over(asset_window.orderBy(BLOCK))}
    )

    # A later slice needs rows from this one if fewer than `before` matching rows lie between the two.
    route_cols = []
    for i in predicate_indices:
        target_slices = F.collect_list("_next").over(
            asset_window.orderBy(f"_end_{i}").rangeBetween(0, before - 1)
        )
        route_cols += f"_since_{i}", F.when(
            F.col(f"_lent_{i}") > 0, target_slices
        ).alias(f"_users_{i}")
    return slices_df.select(ASSET, BLOCK, *route_cols)
