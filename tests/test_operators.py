"""Unit tests for the operators: correctness at block boundaries and balanced partitioning under skew."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from barloom.functions import rolling
from barloom.functions.cross_section import market_return
from barloom.operators.blocks import (
    BLOCK,
    series_window,
    split_into_blocks,
    with_series_columns,
)
from barloom.operators.cross_section import with_ranks
from barloom.operators.custom import series_transform
from barloom.operators.joins import join_lookup
from barloom.operators.moments import column_moments, matrix_moments
from barloom.operators.narrowing import infer_narrowest_types
from barloom.operators.profile import value_histogram
from barloom.operators.scan import series_scan
from barloom.plans import series
from barloom.runtime import create_small_df
from tests.conftest import TEST_BLOCK_ROWS
from tests.support.frames import assert_frames_equal
from tests.support.plans import get_physical_plan
from tests.support.series import collect_column, make_single_asset_bars


@pytest.mark.parametrize(
    ("statistic", "expected"),
    [
        (rolling.padded_mean, [1 / 3, 1, 2, 3, None, None]),
        (rolling.strict_mean, [None, None, 2, 3, None, None]),
        (rolling.partial_mean, [1, 1.5, 2, 3, 3.5, 5]),
        (rolling.centered_mean, [1, 2, 3, None, None, None]),
        (rolling.moving_std, [None, 0.5**0.5, 1, 1, 0.5**0.5, 2**0.5]),
    ],
)
def test_rolling_windows_with_one_bar_per_block(
    spark, with_block_rows, statistic, expected
):
    bars = make_single_asset_bars(spark, [1, 2, 3, 4, None, 6])
    with with_block_rows(1):
        result = with_series_columns(
            bars, {"x": statistic("close", 3, series_window())}, before=2, after=1
        )
    assert collect_column(result, "x") == pytest.approx(expected)


def test_block_size_is_bounded_for_long_series(spark):
    bars = spark.range(50_000).selectExpr(
        "1L AS asset_id", "id * 3600 AS ts", "if(id % 20000 < 100, 1D, NULL) AS close"
    )
    blocks = split_into_blocks(
        bars, before=60, counting=[F.lit(True), F.isnotnull("close")]
    )
    assert (
        blocks.groupBy(BLOCK).count().agg(F.max("count")).first()[0]
        <= TEST_BLOCK_ROWS + 2 * 60 + 4 * 24
    )


def test_cross_sectional_ranks_and_market_return(spark):
    returns = [(0.1, 1.0), (0.2, 2.0), (0.2 + 1e-12, 3.0), (None, 4.0), (-0.05, None)]
    minute_df = create_small_df(
        spark,
        [(asset_id, 60, *row) for asset_id, row in enumerate(returns)],
        "asset_id bigint, ts bigint, r double, weight double",
    )
    result = with_ranks(
        minute_df.withColumn("market", market_return("r")), {"place": "r"}
    )
    assert collect_column(result, "place") == [2, 3.5, 3.5, None, 1]
    assert collect_column(result, "market") == pytest.approx([0.11] * 5)


def test_series_transform_requires_one_value_per_bar(spark):
    with pytest.raises(Exception, match="got 3 values"):
        series_transform(
            make_single_asset_bars(spark, [1, 2, 3]),
            "close",
            lambda closes: closes[1:],
            "x",
            lookback=1,
        ).collect()


def test_series_transform_rejects_insufficient_lookback(spark):
    bars = make_single_asset_bars(spark, range(250))
    for function, lookback in [
        (lambda closes: closes.cumsum(), 20),
        (lambda closes: closes.rolling(5).sum(), 3),
    ]:
        with pytest.raises(ValueError, match=f"reaches beyond lookback={lookback}"):
            series_transform(bars, "close", function, "x", lookback)


def test_series_scan_propagates_state_across_chunks(spark):
    def running_sum(chunk, total):
        assert len(chunk) < 10_000
        sums = chunk.cumsum() + (total or 0)
        return sums, sums.iloc[-1]

    closes = [1.0] * 15_000 + [None] * 20_000 + [1.0] * 25_000
    bars = make_single_asset_bars(spark, closes, step=60).union(
        make_single_asset_bars(spark, [5.0]).withColumn("asset_id", F.lit(2))
    )
    result = series_scan(bars, "close", running_sum, "total double", chunk_rows=8_000)
    assert collect_column(result.where("asset_id = 1"), "total") == [
        *range(1, 15_001),
        *[None] * 20_000,
        *range(15_001, 40_001),
    ]
    assert collect_column(result.where("asset_id = 2"), "total") == [5]
    with pytest.raises(Exception, match="got 3 values"):
        series_scan(
            make_single_asset_bars(spark, [1, 2, 3]),
            "close",
            lambda chunk, state: (chunk[1:], state),
            "x double",
        )


def test_large_lookup_is_salted_instead_of_broadcast(spark):
    skewed_df = spark.range(4_000).selectExpr(
        "if(id < 3000, 0, id % 20) AS asset_id", "id AS ts"
    )
    lookup_df = spark.range(10).selectExpr("id AS asset_id", "id * 2 AS weight")
    joined_df = join_lookup(skewed_df, lookup_df, ["asset_id"], broadcast_rows=9)
    assert "Broadcast" not in get_physical_plan(
        joined_df
    ) and "_salt" in get_physical_plan(joined_df)
    assert_frames_equal(joined_df, skewed_df.join(lookup_df, "asset_id", "left"))


@settings(deadline=None, database=None)
@given(
    arrays(
        float,
        st.tuples(st.integers(1, 12), st.just(3)),
        elements=st.sampled_from([np.nan, 0.1, 0.3, -2.0, 1e6]),
    )
)
def test_pairwise_moments_match_two_pass_reference_and_detect_constants(values):
    moments = matrix_moments(values, values)
    for i, j in np.ndindex(3, 3):
        x, y = values[~np.isnan(values[:, i] + values[:, j])][:, [i, j]].T
        assert moments[0, i, j] == len(x)
        if len(x):
            assert (moments[3, i, j] == 0) == (np.ptp(x) == 0)
            expected = x.mean(), y.mean(), len(x) * x.var(), len(x) * y.var()
            assert tuple(moments[1:5, i, j]) == pytest.approx(
                expected, rel=1e-9, abs=1e-9
            )


def test_moments_are_merged_across_batches_and_partitions(spark):
    df = spark.range(70_000, numPartitions=3).selectExpr(
        "1e9 + sin(id) AS a",
        "if(id > 15000, sin(id) + id / 1e4, NULL) AS b",
        "0.1D AS c",
    )
    moments = {
        (row.i, row.j): row for row in column_moments(df, ["a", "b", "c"]).collect()
    }
    non_null = df.dropna().toPandas()
    assert (moments[0, 1].n, moments[0, 1].sxy) == pytest.approx(
        (len(non_null), non_null.a.cov(non_null.b, ddof=0) * len(non_null))
    )
    assert (moments[1, 2].mean_y, moments[1, 2].syy, moments[1, 2].sxy) == (0.1, 0, 0)


def test_histogram_of_constant_column_has_unit_range(spark):
    bins = sorted(
        value_histogram(
            make_single_asset_bars(spark, [60, 60, None]), "close"
        ).collect()
    )
    assert (bins[0].lower_edge, bins[-1].upper_edge) == (59.5, 60.5)
    assert [row.n_values for row in bins] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]


def test_narrowest_types_strictly_contain_value_range(spark):
    schema = "a bigint, b bigint, c bigint, d bigint, e double, f double, g double"
    df = create_small_df(
        spark, [(126, 127, -(2**31), None, 1e38, 1e39, float("inf"))], schema
    )
    assert [column.narrow_type for column in infer_narrowest_types(df)] == [
        "tinyint",
        "smallint",
        "bigint",
        "bigint",
        "float",
        "double",
        "double",
    ]
