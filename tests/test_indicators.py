"""Tests that indicators computed in parallel blocks match a sequential computation over each full series."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barloom.operators import cycle, indicators
from barloom.operators.indicators import with_indicators
from barloom.plans import indicators as jobs
from tests.support import brute_force
from tests.support.series import collect_column, make_single_asset_bars


@pytest.mark.parametrize(
    ("make", "period", "closes", "expected"),
    [
        (indicators.rsi, 2, [10, 11, 10, 12, 11], [None, None, 50, 83.333333, 50]),
        (
            indicators.rsi,
            2,
            [10, None, 11, 10, None, 12],
            [None, None, None, 50, None, 83.333333],
        ),
        (indicators.rsi, 2, [3, 3, 3, 4], [None, None, 0, 100]),
        (
            indicators.rsi_backfilled,
            2,
            [10, 11, 10, 12, 11],
            [75, 75, 50, 78.571429, 50],
        ),
        (indicators.ema, 3, [2, 4, 6, 12, 4], [None, None, 4, 8, 6]),
    ],
)
def test_indicators_match_known_values_with_one_bar_per_block(
    spark, with_block_rows, make, period, closes, expected
):
    indicator = make(period)
    with with_block_rows(1):
        result = with_indicators(make_single_asset_bars(spark, closes), [indicator])
    assert collect_column(result, *indicator.outputs) == pytest.approx(expected)


def test_constant_series_stays_exactly_constant(spark):
    indicator_specs = [
        indicators.ema(30),
        indicators.dema(15),
        indicators.kama(60),
        indicators.macd(),
    ]
    result = (
        with_indicators(make_single_asset_bars(spark, [0.1] * 350), indicator_specs)
        .toPandas()
        .dropna()
    )
    assert len(result) == 290
    assert (result[["ema_30", "dema_15", "kama_60"]] == 0.1).all(axis=None)
    assert (result[["macd", "macd_signal", "macd_hist"]] == 0).all(axis=None)


def test_rsi_is_preserved_across_many_constant_price_blocks(spark):
    result = with_indicators(
        make_single_asset_bars(spark, [10, 13, 12] + [12] * 600), [indicators.rsi(2)]
    )
    assert collect_column(result, "rsi_2")[2:] == pytest.approx([75] * 601)


@pytest.mark.parametrize("block_rows", [80, 16_384])
def test_trendline_with_long_trading_halt_matches_sequential_reference(
    spark, with_block_rows, block_rows
):
    price_changes = np.random.default_rng(3).normal(0, 0.1, 20_000)
    price_changes[14_300:17_300] = 0
    closes = 100 + np.cumsum(price_changes)
    with with_block_rows(block_rows):
        result = cycle.hilbert_trendline(
            make_single_asset_bars(spark, closes, step=600)
        )
    values = np.array(collect_column(result, "trendline"), dtype=float)
    np.testing.assert_allclose(
        values, brute_force.instantaneous_trendline(closes), rtol=1e-10
    )
    assert np.isnan(values).sum() == cycle.WARMUP_ROWS


def test_single_asset_trendline_is_computed_by_multiple_tasks(spark):
    closes = 100 + np.cumsum(np.random.default_rng(4).normal(0, 0.1, 3_000))
    result = cycle.hilbert_trendline(make_single_asset_bars(spark, closes))
    written_df = (
        spark.read.schema("trendline double").parquet(*result.inputFiles()).dropna()
    )
    rows_by_task = (
        written_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(row["count"] for row in rows_by_task.collect()) < len(closes) / 2


def test_trendline_corrects_state_estimates_across_blocks_without_prices(
    spark, with_block_rows
):
    price_changes = np.random.default_rng(5).normal(0, 0.1, 6_000)
    price_changes[700:4_100] = 0
    closes = 100 + np.cumsum(price_changes)
    closes[:10] = closes[1_900:3_100] = np.nan
    with with_block_rows(1_000):
        values = np.array(
            collect_column(
                cycle.hilbert_trendline(make_single_asset_bars(spark, closes)),
                "trendline",
            ),
            dtype=float,
        )
    has_price = ~np.isnan(closes)
    np.testing.assert_allclose(
        values[has_price],
        brute_force.instantaneous_trendline(closes[has_price]),
        rtol=1e-10,
    )
    assert np.isnan(values[~has_price]).all()


@pytest.mark.parametrize("closes", [[], [None] * 3])
def test_trendline_without_prices(spark, closes):
    assert (
        collect_column(
            cycle.hilbert_trendline(make_single_asset_bars(spark, closes)), "trendline"
        )
        == closes
    )


@pytest.mark.parametrize("length", [10, 20, 35])
def test_trendline_detects_and_removes_pure_cycle(length):
    prices = 50 + np.sin(np.arange(600) * 2 * np.pi / length)
    ((trendline, state),) = cycle.compute_trendlines([pd.Series(prices)], [None])
    (cycles,), _ = cycle.dominant_cycles([prices - 50], state.filter[:, None] * 0)
    assert cycles[300:] == pytest.approx(length, abs=0.5)
    assert trendline[300:] == pytest.approx(50)
