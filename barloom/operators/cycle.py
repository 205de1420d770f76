"""The dominant cycle and the instantaneous trendline (Ehlers 2001, "Rocket Science for Traders").

The cycle estimate feeds back into its own filters, so unlike the other indicators it is not affine. All
:mod:`blocks <barloom.operators.blocks>` of a series still run in parallel. Each starts from an estimated entry state
and is recomputed until that state matches the previous block's exit state. Within a task, blocks are split into
short *lanes* that are vectorized with NumPy and iterated to convergence in the same way. The effect of the initial
state decays as long as prices change, so few passes are needed, and the result matches a single sequential pass.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from barloom.functions.numeric import as_column, finite
from barloom.operators.blocks import BLOCK, is_owned, merge_blocks, split_into_blocks
from barloom.operators.grouped import map_groups, schema_with_doubles
from barloom.runtime import materialize, new_scratch_path
from barloom.schema import ASSET, TS

WARMUP_ROWS = 63
LANE_ROWS = 512
# Preceding prices used to estimate a block's entry state. A poor estimate costs a pass but does not affect results.
STATE_ESTIMATE_ROWS = 1024

# Published filter parameters: smoothing weights (newest first), Hilbert taps and cycle length bounds in bars.
SMOOTHING_WEIGHTS = (0.4, 0.3, 0.2, 0.1)
OUTER_TAP, INNER_TAP = 0.0962, 0.5769
SHORTEST_CYCLE, LONGEST_CYCLE = 6, 50

# Filter state: the last six detrended and analytic values, plus the phasor, phase rotation, period and cycle.
_TAPS = 6
_FILTER_SIZE = 2 * _TAPS + 4
_TOLERANCE = 1e-12

_PRICE = "_price"
_ORIGIN = "_origin"
_OWNED = "_owned"
_PASS = "_pass"
_ENTRY = "_entry"
_EXIT = "_exit"
_ROWS_PER_CALL = 250_000


class _State(NamedTuple):
    """Running state of a series. Prices are stored as offsets from the first price to keep their sums small."""

    origin: float
    rows: int = 0
    moves: np.ndarray = np.zeros(LONGEST_CYCLE)
    averages: np.ndarray = np.zeros(len(SMOOTHING_WEIGHTS) - 1)
    filter: np.ndarray = np.zeros(_FILTER_SIZE, complex)

    def edge(self) -> np.ndarray:
        """Return the boundary state (the part that cannot be derived from recent prices) as a real array."""
        return np.concatenate([self.averages, self.filter.real, self.filter.imag])

    def with_edge(self, boundary_state: Sequence[float]) -> "_State":
        """Return a copy with the same price history and the given boundary state (see :meth:`edge`)."""
        averages, real, imaginary = np.split(
            np.array(boundary_state), [-2 * _FILTER_SIZE, -_FILTER_SIZE]
        )
        return self._replace(averages=averages, filter=real + 1j * imaginary)


def hilbert_trendline(
    bars: DataFrame, column: str = "close", output: str = "trendline"
) -> DataFrame:
    """Add the price averaged over its dominant cycle, which cancels the cycle and leaves the trend.

    Bars without a finite price are skipped, and each asset's first 63 valid bars get null during warm-up.
    """
    spark, keys = bars.sparkSession, [ASSET, BLOCK]
    prices_df = bars.withColumn(_PRICE, finite(as_column(column).cast("double")))
    split_df = split_into_blocks(
        prices_df, before=STATE_ESTIMATE_ROWS, counting=[F.isnotnull(_PRICE)]
    )
    base_df = merge_blocks(split_df).drop(_PRICE)
    base_cols = base_df.columns
    state_type = ArrayType(DoubleType())
    routing_cols = set(split_df.columns) - {*base_cols, BLOCK, _PRICE}
    blocks = materialize(split_df.withColumn(_OWNED, is_owned()).drop(*routing_cols))
    schema = (
        schema_with_doubles(base_df, [output, _ORIGIN])
        .add(BLOCK, "long")
        .add(_ENTRY, state_type)
        .add(_EXIT, state_type)
    )
    scratch_dir = new_scratch_path(spark, "trendline")
    pass_paths = []
    state_paths = []

    def run_pass(df: DataFrame, seeds: DataFrame) -> DataFrame:
        """Materialize a pass over the given blocks and return the entry and exit states of each that owns a price."""
        df = df.unionByName(
            seeds.withColumn(_OWNED, F.lit(False)), allowMissingColumns=True
        )
        trendline_df = map_groups(
            df,
            keys,
            TS,
            partial(_compute_block_trendlines, base_cols, schema.names),
            schema,
            _ROWS_PER_CALL,
        )
        pass_paths.append(f"{scratch_dir}/pass-{len(pass_paths)}")
        materialized_df = materialize(
            trendline_df.withColumn(_PASS, F.lit(len(pass_paths))), path=pass_paths[-1]
        )
        return materialized_df.where(F.isnotnull(_EXIT)).select(
            *keys, _PASS, _ORIGIN, _ENTRY, _EXIT
        )

    asset_window = Window.partitionBy(ASSET).orderBy(BLOCK)
    first_prices = (
        blocks.where(F.col(_OWNED) & F.isnotnull(_PRICE))
        .groupBy(*keys)
        .agg(F.min_by(_PRICE, TS).alias(_ORIGIN))
    )
    origin = F.first(_ORIGIN).over(asset_window)
    states_df = run_pass(
        blocks,
        first_prices.select(
            *keys, origin.alias(_ORIGIN), F.lit(None).cast(state_type).alias(_ENTRY)
        ),
    )
    while True:
        states_df = states_df.withColumn("handed", F.lag(_EXIT).over(asset_window))
        state_paths.append(f"{scratch_dir}/edges-{len(state_paths)}")
        states_df = materialize(
            states_df.withColumn("stale", _states_differ(_ENTRY, "handed")),
            path=state_paths[-1],
        )
        seeds = states_df.where("stale").select(
            *keys, _ORIGIN, F.col("handed").alias(_ENTRY)
        )
        if seeds.isEmpty():
            break
        converged_df = states_df.where(~F.col("stale")).drop("handed", "stale")
        states_df = converged_df.unionByName(
            run_pass(blocks.join(seeds, keys, "left_semi"), seeds)
        )

    result = spark.read.parquet(*pass_paths)
    if len(pass_paths) > 1:
        result = result.join(
            spark.read.parquet(*state_paths).where("stale"), [*keys, _PASS], "left_anti"
        )
    return result.to(schema_with_doubles(base_df, [output]).toNullable())


def compute_trendlines(
    chunks: Sequence[pd.Series], states: Sequence[_State | None]
) -> list[tuple[np.ndarray, _State]]:
    """Return the trendline and updated state for the next chunk of prices in each series."""
    states = [
        state or _State(prices.iloc[0])
        for prices, state in zip(chunks, states, strict=True)
    ]
    moves = [
        np.append(state.moves, prices - state.origin)
        for prices, state in zip(chunks, states, strict=True)
    ]
    cycles, filter_states = dominant_cycles(
        moves, np.column_stack([state.filter for state in states])
    )
    return list(map(_compute_trendline, moves, cycles, states, filter_states.T))


def dominant_cycles(
    series: Sequence[np.ndarray], filter_states: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each series' cycle lengths after its first ``LONGEST_CYCLE`` prices, and the final filter states."""
    signals = [
        _hilbert_transform(
            _weighted_moving_average(moves), np.arange(LONGEST_CYCLE, len(moves))
        )
        for moves in series
    ]
    sizes = np.array([len(signal) for signal in signals])
    width = min(sizes.max(), LANE_ROWS)
    n_lanes = -(-sizes // width)
    last_lanes = np.cumsum(n_lanes) - 1
    lanes = np.concatenate(
        [np.append(signal, np.zeros(-len(signal) % width)) for signal in signals]
    ).reshape(-1, width)
    lengths = np.full(len(lanes), width)
    lengths[last_lanes] = sizes - (n_lanes - 1) * width

    entry_states = np.repeat(filter_states, n_lanes, axis=1)
    cycles = np.empty_like(lanes)
    exit_states = np.empty_like(entry_states)
    stale = np.arange(len(lanes))
    while len(stale):
        cycles[stale], exit_states[:, stale] = _run_filter_lanes(
            lanes[stale], lengths[stale], entry_states[:, stale]
        )
        next_lanes = np.setdiff1d(stale, last_lanes) + 1
        is_close = np.isclose(
            entry_states[:, next_lanes],
            exit_states[:, next_lanes - 1],
            rtol=_TOLERANCE,
            atol=0,
        )
        stale = next_lanes[~is_close.all(axis=0)]
        entry_states[:, stale] = exit_states[:, stale - 1]
    by_series = np.split(cycles, last_lanes[:-1] + 1)
    return [
        lane_cycles.ravel()[:size]
        for lane_cycles, size in zip(by_series, sizes, strict=True)
    ], exit_states[:, last_lanes]


def _compute_block_trendlines(
    kept: list[str], names: list[str], table: pa.Table, starts: np.ndarray
) -> pa.Table:
    """Return each block's owned rows with their trendline, and its entry and exit states on the last priced row.

    A block that owns a price ends with an extra seed row. The seed holds the asset's first price and the block's
    entry state, which is estimated if null.
    """
    prices = table[_PRICE].to_numpy()
    owned_mask = table[_OWNED].to_numpy()
    groups = [
        rows
        for rows in np.split(np.arange(len(table)), starts[1:])
        if table[_ORIGIN][rows[-1]].is_valid
    ]
    seeds = (
        table.select([_ORIGIN, _ENTRY])
        .take(np.array([rows[-1] for rows in groups], int))
        .to_pylist()
    )
    groups = [rows[~np.isnan(prices[rows])] for rows in groups]
    owned_rows = [rows[owned_mask[rows]] for rows in groups]
    histories = [prices[rows[~owned_mask[rows]]] for rows in groups]

    entry_states = _estimate_entry_states(
        [history[-STATE_ESTIMATE_ROWS:] for history in histories],
        [seed[_ORIGIN] for seed in seeds],
    )
    entry_states = [
        estimate.with_edge(seed[_ENTRY]) if seed[_ENTRY] else estimate
        for estimate, seed in zip(entry_states, seeds, strict=True)
    ]
    results = (
        compute_trendlines(
            [pd.Series(prices[rows]) for rows in owned_rows], entry_states
        )
        if owned_rows
        else []
    )
    (trendline, origins), boundary_states = np.full((2, len(table)), np.nan), np.full(
        (2, len(table)), None
    )
    for rows, entry_state, (values, exit_state) in zip(
        owned_rows, entry_states, results, strict=True
    ):
        trendline[rows], origins[rows[-1]] = values, entry_state.origin
        boundary_states[0, rows[-1]], boundary_states[1, rows[-1]] = (
            entry_state.edge(),
            exit_state.edge(),
        )
    double_arrays = [
        pa.array(values, mask=~np.isfinite(values)) for values in (trendline, origins)
    ]
    state_arrays = [
        pa.array(states, pa.list_(pa.float64())) for states in boundary_states
    ]
    return pa.table(
        [
            *table.select(kept).columns,
            *double_arrays,
            table[BLOCK].cast("int64"),
            *state_arrays,
        ],
        names,
    ).filter(owned_mask)


def _estimate_entry_states(
    histories: Sequence[np.ndarray], origins: Sequence[float]
) -> list[_State]:
    """Estimate the state after each price history, assuming a constant price before it. Exact at a series' start."""
    states = list(map(_State, origins))
    nonempty_indices = [i for i, prices in enumerate(histories) if len(prices)]
    initial_states = [
        _State(origins[i], moves=np.full(LONGEST_CYCLE, histories[i][0] - origins[i]))
        for i in nonempty_indices
    ]
    results = (
        compute_trendlines(
            [pd.Series(histories[i]) for i in nonempty_indices], initial_states
        )
        if nonempty_indices
        else []
    )
    for i, (_, state) in zip(nonempty_indices, results, strict=True):
        states[i] = state
    return states


def _states_differ(entry_col: str, prev_exit_col: str) -> Column:
    """Check whether two states differ by more than rounding error; false if either is null."""
    matches = F.zip_with(
        entry_col,
        prev_exit_col,
        lambda a, b: (a == b) | (F.try_divide(F.abs(a - b), F.abs(b)) <= _TOLERANCE),
    )
    return F.isnotnull(matches) & ~F.forall(matches, lambda x: x.eqNullSafe(True))


def _run_filter_lanes(
    lanes: np.ndarray, lengths: np.ndarray, entry_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run the filter vectorized across lanes. The cycle length is derived from the signal's rate of phase change."""
    zeros = np.zeros(lanes.T.shape)
    detrended = np.vstack([entry_states[:_TAPS].real, zeros])
    analytic = np.vstack([entry_states[_TAPS:-4], zeros])
    (phasor, rotation), (period, cycle) = entry_states[-4:-2], entry_states[-2:].real
    cycles = np.empty_like(zeros)
    exit_states = np.empty_like(entry_states)
    lane_ends = set(lengths.tolist())
    for row, signal in enumerate(lanes.T):
        t, gain = row + _TAPS, 0.075 * period + 0.54
        detrended[t] = gain * signal
        analytic[t] = detrended[t - 3] + 1j * (gain * _hilbert_transform(detrended, t))
        prev_phasor = phasor
        phasor = phasor + 0.2 * (
            analytic[t] + 1j * gain * _hilbert_transform(analytic, t) - phasor
        )
        rotation = rotation + 0.2 * (prev_phasor * phasor.conj() - rotation)
        with np.errstate(all="ignore"):
            raw_period = 2 * np.pi / np.arctan(rotation.imag / rotation.real)
        raw_period = np.where(
            (rotation.real != 0) & (rotation.imag != 0), raw_period, period
        )
        raw_period = np.minimum(np.maximum(raw_period, 0.67 * period), 1.5 * period)
        period = period + 0.2 * (
            np.minimum(np.maximum(raw_period, SHORTEST_CYCLE), LONGEST_CYCLE) - period
        )
        cycles[row] = cycle = cycle + 0.33 * (period - cycle)
        if row + 1 in lane_ends:
            state = np.vstack(
                [
                    detrended[row + 1 : t + 1],
                    analytic[row + 1 : t + 1],
                    phasor,
                    rotation,
                    period,
                    cycle,
                ]
            )
            exit_states[:, lengths == row + 1] = state[:, lengths == row + 1]
    return cycles.T, exit_states


def _compute_trendline(
    moves: np.ndarray, cycles: np.ndarray, state: _State, filter_: np.ndarray
) -> tuple[np.ndarray, _State]:
    counts = np.arange(1, len(cycles) + 1)
    window_sizes = np.clip(np.floor(cycles + 0.5).astype(int), 1, state.rows + counts)
    prefix_sums = np.append(0.0, np.cumsum(moves))
    ends = LONGEST_CYCLE + counts
    averages = np.append(
        state.averages,
        (prefix_sums[ends] - prefix_sums[ends - window_sizes]) / window_sizes,
    )
    trendline = np.where(
        state.rows + counts > WARMUP_ROWS,
        state.origin + _weighted_moving_average(averages)[-len(cycles) :],
        np.nan,
    )
    return trendline, _State(
        state.origin,
        state.rows + len(cycles),
        moves[len(cycles) :],
        averages[len(cycles) :],
        filter_,
    )


def _weighted_moving_average(values: np.ndarray) -> np.ndarray:
    """Compute the WMA, valid from the fourth value on. Summed explicitly so equal inputs give bit-identical results."""
    return sum(
        weight * np.roll(values, lag) for lag, weight in enumerate(SMOOTHING_WEIGHTS)
    )


def _hilbert_transform(signal: np.ndarray, t: int | np.ndarray) -> np.ndarray:
    """Apply the four-tap Hilbert transform at index ``t``, phase-shifting every frequency by 90 degrees."""
    return OUTER_TAP * (signal[t] - signal[t - 6]) + INNER_TAP * (
        signal[t - 2] - signal[t - 4]
    )
