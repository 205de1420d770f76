"""Tests that a scan keeps only a small batch of a series in memory at a time."""

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from barloom.operators import scan
from tests.support.frames import assert_frames_equal


def test_scan_splits_chunks_into_batches_and_propagates_state(spark):
    bars = spark.range(120_000).selectExpr(
        "id % 10 div 9 AS asset_id", "60 * id AS ts", "nullif(id % 7D, 3) AS x"
    )

    def running_sum(batch, total):
        sums = batch.cumsum() + (total or 0)
        return pd.DataFrame({"total": sums, "held": len(batch)}), sums.iloc[-1]

    result = scan.series_scan(
        bars, "x", running_sum, "total double, held bigint", chunk_rows=90_000
    )
    expected_total = F.when(
        F.isnotnull("x"), F.sum("x").over(Window.partitionBy("asset_id").orderBy("ts"))
    )
    assert_frames_equal(result.drop("held"), bars.withColumn("total", expected_total))
    assert result.agg(F.max("held")).first()[0] <= 50_000
