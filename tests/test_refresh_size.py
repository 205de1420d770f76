"""Tests that an incremental refresh rewrites few bars beyond those that changed."""

from barloom.schema import DAY
from barloom.sources import table
from tests.support.frames import assert_frames_equal


def test_outlier_timestamp_does_not_skew_time_partitions(spark):
    bars = spark.range(1_000_000).selectExpr(
        "id % 4 AS asset_id", f"if(id = 0, 0, {9_000 * DAY} + 60 * (id div 4)) ts"
    )
    period_seconds = table.choose_table_layout(bars, bucketed=True)["period_days"] * DAY
    assert (
        max(
            size
            for _, size in bars.selectExpr(f"ts div {period_seconds} AS p")
            .groupBy("p")
            .count()
            .collect()
        )
        <= 200_000
    )


def test_upsert_since_timestamp_replaces_stored_bars_without_join(
    spark, tmp_path, monkeypatch
):
    def make_bars(start, stop, close):
        return spark.range(start, stop).selectExpr(
            "1L AS asset_id", "3600 * id AS ts", f"{close}D AS close"
        )

    target_table = table.Table(spark, tmp_path)
    target_table.write(make_bars(0, 60, 1), period_days=1)
    monkeypatch.delattr(table, "overlay")
    target_table.upsert(make_bars(30, 80, 2), since=3600 * 30)
    assert_frames_equal(
        target_table.read(), make_bars(0, 30, 1).union(make_bars(30, 80, 2))
    )
