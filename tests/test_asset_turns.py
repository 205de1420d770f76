"""Tests that assets are trained concurrently only when their combined training data fits in memory."""

from barloom.models import per_asset
from barloom.models.boosting import TreeSettings
from tests.support.frames import assert_frames_equal


def test_all_assets_are_trained_in_batches_limited_by_row_count(spark, monkeypatch):
    batch_row_counts = []
    original_run = per_asset.run_concurrently

    def spy_run_concurrently(session, fit, assets):
        batch_row_counts.append([n_rows for _, _, n_rows, _ in assets])
        return original_run(session, fit, assets)

    monkeypatch.setattr(per_asset, "run_concurrently", spy_run_concurrently)
    monkeypatch.setattr(per_asset, "ROWS_IN_TRAINING", 100)
    asset_expr = "bigint(CASE WHEN id < 30 THEN 0 WHEN id < 180 THEN 1 WHEN id < 220 THEN 2 ELSE 3 END)"
    bars = spark.range(280).selectExpr(
        f"{asset_expr} AS asset_id",
        "id AS ts",
        "sin(id) AS x",
        f"double({asset_expr}) AS target",
    )
    model = per_asset.PerAssetModel.fit(bars, ["x"], TreeSettings(rounds=1))
    assert batch_row_counts == [[150], [60, 40], [30]]
    assert_frames_equal(model.predict(bars), bars.withColumn("prediction", bars.target))
