"""Cross-sectional ranking of multiple columns across assets within each minute."""

from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barloom.functions.cross_section import RANK_DECIMALS, cross_sectional_rank
from barloom.operators.blocks import is_sliced
from barloom.operators.grouped import map_groups, schema_with_doubles
from barloom.schema import ASSET, TS

_rank_of = cache(cross_sectional_rank)


def with_ranks(bars: DataFrame, ranked: Mapping[str, str]) -> DataFrame:
    """Add per-minute cross-sectional ranks. ``ranked`` maps each output column to its source column.

    All ranks share one shuffle, but each needs its own sort. The existing double columns are packed
    into one array for those sorts; copying it as a unit halves the runtime on a wide table.
    Slices contain complete minutes, so sliced input is ranked with one sort and no shuffle.
    """
    if is_sliced(bars):
        return _rank_within_slices(bars, ranked)
    double_cols = [name for name, dtype in bars.dtypes if dtype == "double"]
    packed_df = bars.selectExpr(
        *(f"`{name}`" for name in bars.columns if name not in double_cols),
        f"array({', '.join(f'`{name}`' for name in double_cols)}) AS _numbers",
        *(f"`{source}` AS `{name}`" for name, source in ranked.items()),
    )
    for name in ranked:
        packed_df = packed_df.withColumn(name, _rank_of(name))
    unpack_exprs = {
        name: f"_numbers[{index}] AS `{name}`" for index, name in enumerate(double_cols)
    }
    return packed_df.selectExpr(
        *(unpack_exprs.get(name, f"`{name}`") for name in [*bars.columns, *ranked])
    )


def _rank_within_slices(slices: DataFrame, ranked: Mapping[str, str]) -> DataFrame:
    def append_ranks(table: pa.Table, starts: np.ndarray) -> pa.Table:
        minute_offsets = np.repeat(starts, np.diff(starts, append=len(table)))
        for name, source in ranked.items():
            table = table.append_column(
                name, _mean_ranks(table[source], minute_offsets)
            )
        return table

    return map_groups(
        slices, [TS], ASSET, append_ranks, schema_with_doubles(slices, list(ranked))
    )


def _mean_ranks(column: pa.ChunkedArray, minute_offsets: np.ndarray) -> pa.Array:
    """Compute :func:`cross_sectional_rank` for time-ordered rows, given the start offset of each row's minute."""
    values = np.rint(column.to_numpy() * 10.0**RANK_DECIMALS)
    null_mask = column.is_null().to_numpy()
    order = np.lexsort((values, 2 * minute_offsets + null_mask))
    values = values[order]
    group_ids = 2 * minute_offsets + null_mask[order]
    is_new_rank = (values[1:] != values[:-1]) & ~np.isnan(values[:-1]) | (
        group_ids[1:] != group_ids[:-1]
    )
    tie_starts = np.flatnonzero(np.concatenate([[True], is_new_rank]))
    tie_sizes = np.diff(tie_starts, append=len(values))
    ranks = np.empty(len(values))
    ranks[order] = (
        np.repeat(tie_starts + (tie_sizes + 1) / 2, tie_sizes) - minute_offsets
    )
    return pa.array(ranks, mask=null_mask)
