"""Tests that batch scoring with per-asset models exactly matches join-based scoring."""

from dataclasses import replace

import numpy as np
import pytest

from barloom.models import per_asset
from barloom.runtime import create_small_df
from tests.support.frames import assert_frames_equal
from tests.support.plans import get_physical_plan


@pytest.mark.parametrize("assets", [[], [2], [3, -1, 0]])
def test_batch_scoring_avoids_joining_trees_to_bars(spark, monkeypatch, assets):
    rng = np.random.default_rng(5)
    trees = [
        (
            asset,
            rng.normal(size=2),
            rng.integers(2, size=28),
            rng.normal(size=28).round(),
            rng.random(32),
        )
        for asset in assets
    ]
    records = [
        (asset, *(values.tolist() for values in arrays)) for asset, *arrays in trees
    ]
    model = per_asset.PerAssetModel(
        ["x", "n"], 4, 3, create_small_df(spark, records, per_asset._MODEL_TABLE_SCHEMA)
    )
    bars = spark.range(600).selectExpr(
        "nullif(id % 7 - 2, 1) AS asset_id",
        "id AS ts",
        "int(nullif(id % 5 - 2, 2)) AS n",
        "CASE id % 11 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE 2 * sin(id) END AS x",
    )
    batch_scored_df = model.predict(bars)
    assert "Join" not in get_physical_plan(batch_scored_df)
    assert {
        bar.asset_id
        for bar in batch_scored_df.filter("prediction IS NOT NULL").collect()
    } == set(assets)

    monkeypatch.setattr(per_asset, "is_held", lambda _: False)
    assert_frames_equal(
        batch_scored_df.drop("x"),
        replace(model).predict(bars).drop("x"),
        atol=0,
        rtol=0,
    )
