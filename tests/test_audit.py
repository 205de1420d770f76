"""Tests that comparing a short live period with a long history shuffles only that period."""

from pyspark.sql import functions as F

from barloom.operators.profile import compare_columns
from barloom.schema import DAY


def test_days_without_live_bars_are_filtered_before_join(spark):
    bars = spark.range(240).selectExpr("1L AS asset_id", "3600 * id AS ts")
    live_df = bars.filter(f"ts div {DAY} IN (2, 7)").withColumn("x", F.lit(1.0))
    live_df = spark.createDataFrame(live_df.toArrow()).hint("merge")
    stored_df = bars.withColumn(
        "x", F.expr(f"if(ts div {DAY} IN (2, 7), 3D, raise_error('moved in vain'))")
    )
    (result,) = compare_columns(["x"], live=live_df, stored=stored_df).collect()
    assert (result.n_bars, result.max_abs_diff) == (48, 2.0)
    assert (
        compare_columns(["x"], live=live_df.limit(0), stored=stored_df).first().n_bars
        == 0
    )
