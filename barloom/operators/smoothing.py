"""Exponential smoothing over full series, computed as a parallel prefix scan over blocks.

Every recursive indicator is built from one update step: ``level += rate * (value - level)``. Window
frames can't express it, but the step is affine in ``level``, as is any sequence of steps. Each block is
therefore reduced to one equivalent step, these steps are scanned per asset to find each block's
initial level, and all blocks are then computed in parallel (Blelloch 1990, "Prefix Sums and Their
Applications"). History is never truncated, and smoothing never restarts at a block boundary.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.operators.blocks import (
    BLOCK,
    is_single_block,
    is_sliced,
    select_block_columns,
    owned_rows,
)
from barloom.operators.grouped import map_groups, schema_with_doubles
from barloom.operators.slices import join_lookup_to_slices
from barloom.runtime import hash_repartition
from barloom.schema import ASSET, TS

_BLOCK_KEY = [ASSET, BLOCK]


class Smoothing(NamedTuple):
    """A smoothed level that starts at 0 and is updated on each row by ``rate * (value - level)``.

    A rate of 1 resets the level to the value. A null rate or value leaves the level unchanged.
    """

    value: Column
    rate: Column


def smooth(blocks_df: DataFrame, levels: Mapping[str, Smoothing]) -> DataFrame:
    """Add one smoothed column per level to the rows each block owns, dropping lookback rows.

    Values and rates may be window expressions. If a level's column already exists, its non-null
    values are treated as known levels, which lets a series resume from stored rows.
    """
    names, step_exprs = list(levels), {}
    for name, (value, rate) in levels.items():
        if name in blocks_df.columns:
            value = F.coalesce(name, value)
            rate = F.when(F.isnotnull(name), 1.0).otherwise(rate)
        step_exprs.update(
            zip(_step_columns(name), (value.cast("double"), 1.0 - rate), strict=True)
        )
    df = owned_rows(blocks_df.withColumns(step_exprs)).drop(*names)
    schema = schema_with_doubles(df.drop(*step_exprs), names)
    passthrough_cols = schema.names[: -len(names)]

    def smooth_blocks(table: pa.Table, starts: np.ndarray) -> pa.Table:
        return _append_columns(
            table.select(passthrough_cols),
            {
                name: _scan_levels(*_extract_steps(table, name), starts)
                for name in names
            },
        )

    return map_groups(
        df if is_single_block(df) else _seed_blocks(df, names),
        _BLOCK_KEY,
        TS,
        smooth_blocks,
        schema,
    )


def _seed_blocks(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Seed each block's first row with its full-series levels so blocks can be computed independently."""
    if is_sliced(df):
        steps_df = select_block_columns(
            df, [step_col for name in names for step_col in _step_columns(name)]
        )
        joined_df = join_lookup_to_slices(df, _compute_entry_levels(steps_df, names))
    else:
        # Use the same DataFrame for the summary and final passes so that Spark reuses the shuffle.
        joined_df = hash_repartition(df, *_BLOCK_KEY).join(
            _compute_entry_levels(df, names), _BLOCK_KEY, "left"
        )
    step_exprs = {}
    for name in names:
        value_col, decay_col = _step_columns(name)
        level_sql = f"coalesce(if({decay_col} < 1, {value_col} + {decay_col} * ({name} - {value_col}), NULL), {name})"
        step_exprs[value_col] = F.expr(
            f"if({TS} = _first_ts, {level_sql}, {value_col})"
        )
        step_exprs[decay_col] = F.expr(f"if({TS} = _first_ts, 0D, {decay_col})")
    return joined_df.withColumns(step_exprs).drop("_first_ts", *names)


def _compute_entry_levels(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each block's first timestamp and the levels just before it by reducing each block to one step."""
    key_cols = [*_BLOCK_KEY, TS]

    def summarize_blocks(table: pa.Table, starts: np.ndarray) -> pa.Table:
        steps = {}
        for name in names:
            steps.update(
                zip(
                    _step_columns(name),
                    _compose_steps(*_extract_steps(table, name), starts),
                    strict=True,
                )
            )
        return _append_columns(table.select(key_cols).take(starts), steps)

    def scan_summaries(summaries: pa.Table, starts: np.ndarray) -> pa.Table:
        initial_levels = {
            name: np.roll(_scan_levels(*_extract_steps(summaries, name), starts), 1)
            for name in names
        }
        for levels in initial_levels.values():
            levels[starts] = 0.0
        return _append_columns(summaries.select(key_cols), initial_levels)

    keys_df = df.select(*key_cols)
    step_cols = [step_col for name in names for step_col in _step_columns(name)]
    summaries_df = map_groups(
        df, _BLOCK_KEY, TS, summarize_blocks, schema_with_doubles(keys_df, step_cols)
    )
    initial_levels_df = map_groups(
        summaries_df,
        [ASSET],
        BLOCK,
        scan_summaries,
        schema_with_doubles(keys_df, names),
    )
    return initial_levels_df.withColumnRenamed(TS, "_first_ts")


def _append_columns(table: pa.Table, columns: Mapping[str, np.ndarray]) -> pa.Table:
    return pa.table(
        [*table.columns, *columns.values()], names=[*table.column_names, *columns]
    )


def _step_columns(name: str) -> tuple[str, str]:
    return f"{name}_value", f"{name}_retained"


def _extract_steps(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's value and decay factor (``1 - rate``), or NaN and 1 if it leaves the level unchanged."""
    values, decay = (table[step_col].to_numpy() for step_col in _step_columns(name))
    is_update = (decay < 1) & np.isfinite(values)
    return np.where(is_update, values, np.nan), np.where(is_update, decay, 1.0)


def _compose_steps(
    values: np.ndarray, decay: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each group's steps into a single step that is equivalent for any initial level."""
    # Starting each group at its minimum keeps constants exact and avoids cancellation error for tiny levels.
    min_values = np.nan_to_num(np.fmin.reduceat(values, starts))
    final_levels = _scan_levels(values, decay, starts, min_values)[
        np.roll(starts, -1) - 1
    ]
    total_decay = np.multiply.reduceat(decay, starts)
    return (
        min_values
        + (final_levels - min_values) / np.where(total_decay < 1, 1 - total_decay, 1.0),
        total_decay,
    )


def _scan_levels(
    values: np.ndarray,
    decay: np.ndarray,
    starts: np.ndarray,
    initial_levels: ArrayLike = 0.0,
) -> np.ndarray:
    """Compute the level after each step, for groups that begin at ``starts`` with ``initial_levels``.

    Uses recursive doubling on the level's deviation from the current value, so rounding error
    scales with price changes rather than prices, and a constant series stays exactly constant.
    """
    values = np.insert(values, starts, initial_levels)
    decay = np.insert(decay, starts, 0.0)
    is_update = decay < 1
    values = values[is_update]
    decay = decay[is_update]
    deviation = -decay * np.diff(values, prepend=0.0)
    stride = 1
    while decay.any():
        deviation[stride:] += decay[stride:] * deviation[:-stride]
        decay[stride:] = decay[stride:] * decay[:-stride]
        stride *= 2
    return np.delete(
        (values + deviation)[np.cumsum(is_update) - 1], starts + np.arange(len(starts))
    )
