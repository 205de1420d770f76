"""Tests that boosting large training sets in shared passes produces the same trees as separate Spark ML fits."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.models import boosting, draws, joint
from barloom.models.per_asset import PER_ASSET_SETTINGS, PerAssetModel

INPUT_EXPRESSIONS = {
    "x": "sin(id)",
    "twice_x": "2 * sin(id)",
    "y": "cos(id * id)",
    "often_zero": "greatest(sin(3 * id), 0D)",
    "few": "double(id % 7)",
    "flat": "1D",
    "noise": "sin(id * id)",
}
SETTINGS = replace(PER_ASSET_SETTINGS, rounds=4, rate=0.3)


def test_joint_training_of_large_assets_matches_spark_ml(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 5_000)
    feature_exprs = (f"{expr} AS {name}" for name, expr in INPUT_EXPRESSIONS.items())
    bars = spark.range(36_000).selectExpr(
        "bigint(id % 6 = 0) AS asset_id", "id AS ts", *feature_exprs
    )
    # Only asset 0 has enough bars for its split thresholds to be sampled. Asset 1 has nodes with zero impurity.
    bars = bars.selectExpr(
        "*",
        "if(asset_id = 1 AND few < 3, -9D, x * y + often_zero + cos(5 * ts)) AS target",
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            boosting.GBTRegressor,
            "fit",
            lambda *_: pytest.fail("an asset was fitted on its own"),
        )
        patch.setattr(joint, "_PASSES_AT_ONCE", 3)
        patch.setattr(joint, "_MAX_LINEAGE", 3)
        models = PerAssetModel.fit(
            bars, list(INPUT_EXPRESSIONS), SETTINGS
        ).table.collect()

    assert sorted(model.asset_id for model in models) == [0, 1]
    for model in models:
        asset_df = bars.filter(F.col("asset_id") == model.asset_id).withColumn(
            "features", F.array(*INPUT_EXPRESSIONS)
        )
        with boosting.training_set(asset_df, asset_df.count()) as train:
            expected, _ = boosting.fit_boosted_trees(train, SETTINGS)
        assert model["_split_inputs"] == expected.split_inputs.ravel().tolist()
        assert model["_thresholds"] == expected.thresholds.ravel().tolist()
        np.testing.assert_allclose(
            model["_leaves"], expected.leaves.ravel(), rtol=1e-9, atol=1e-13
        )


def test_subsample_bitmask_has_one_bit_per_round(spark):
    settings = replace(SETTINGS, rounds=70)
    is_sampled = F.array(
        *(
            F.rand(settings.seed + 1 + i) < settings.row_share
            for i in range(settings.rounds)
        )
    )
    bitmasks, expected = zip(
        *spark.range(50)
        .select(draws.subsample_bitmask(settings), is_sampled)
        .collect(),
        strict=True,
    )
    bits = np.unpackbits(
        np.array(bitmasks, "<i4").view(np.uint8),
        axis=1,
        count=settings.rounds,
        bitorder="little",
    )
    np.testing.assert_array_equal(bits, expected)
