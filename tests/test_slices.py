"""Tests that time slices give the same window and rank results as the full series, without reshuffling them."""

import math
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from barloom.operators import slices
from barloom.operators.blocks import (
    borrow_rows,
    merge_blocks,
    owned_rows,
    series_window,
)
from barloom.operators.cross_section import with_ranks
from barloom.schema import DAY
from barloom.sources.table import Table, choose_table_layout
from tests.support.frames import assert_frames_equal


def test_sliced_window_frames_span_gaps_and_null_rows(spark):
    bars = (
        spark.range(900)
        .selectExpr(
            "id % 3 AS asset_id",
            "3600 * (id div 3) AS ts",
            "if(id BETWEEN 200 AND 600, NULL, sin(id)) AS close",
        )
        .filter("asset_id < 2 OR ts % (3600 * 37) = 0")
    )

    def with_rolling_sums(df, all_rows_window, non_null_window):
        windows = {"of_all": all_rows_window, "of_known": non_null_window}
        df = df.withColumns(
            {
                name: F.sum("ts").over(window.rowsBetween(-5, 0))
                for name, window in windows.items()
            }
        )
        return df.withColumn("of_known", F.when(has_close, F.col("of_known")))

    has_close = F.isnotnull("close")
    asset_window = Window.partitionBy("asset_id").orderBy("ts")
    sliced = borrow_rows(
        slices.route_to_slices(
            bars, 5, [F.lit(True), has_close], slices.SliceLayout(DAY, 3)
        )
    )
    actual = with_rolling_sums(
        sliced,
        series_window(),
        asset_window.partitionBy("asset_id", "_block", has_close),
    )
    assert_frames_equal(
        merge_blocks(actual),
        with_rolling_sums(
            bars, asset_window, asset_window.partitionBy("asset_id", has_close)
        ),
    )


def test_sliced_ranks_match_window_ranks(spark):
    values = [
        None,
        math.nan,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        1.0,
        1.0 + 1e-12,
        -3.0,
    ]
    records = [
        (asset, DAY * day, value)
        for day in range(4)
        for asset, value in enumerate(values[day:])
    ]
    bars = spark.createDataFrame(records, "asset_id bigint, ts bigint, x double")
    sliced = owned_rows(
        borrow_rows(
            slices.route_to_slices(
                bars, 1, [F.lit(True)], slices.SliceLayout(2 * DAY, 2)
            )
        )
    )
    assert_frames_equal(
        merge_blocks(with_ranks(sliced, {"rank": "x"})).drop("x"),
        with_ranks(bars, {"rank": "x"}).drop("x"),
    )


@pytest.mark.parametrize("n_buckets", [200, 400])
def test_bucket_count_scales_linearly_with_row_count(spark, monkeypatch, n_buckets):
    monkeypatch.setattr(slices, "PARTITION_ROWS", 500)
    bars = spark.range(500 * n_buckets).selectExpr("0L AS asset_id", "600 * id AS ts")
    assert choose_table_layout(bars, bucketed=True)["buckets"] == n_buckets
