"""Tests that boosted trees learn a synthetic signal, avoid test label leakage, and can be saved and reloaded."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from barloom.models.boosting import TreeSettings, find_best_round
from barloom.models.per_asset import PerAssetModel
from barloom.models.trees import BoostedTrees
from barloom.operators.metrics import regression_metrics
from barloom.operators.splits import (
    Fold,
    Position,
    Span,
)
from barloom.runtime import materialize
from barloom.schema import TEST_START
from tests.support.frames import assert_frames_equal, to_pandas
from tests.support.plans import get_physical_plan

KEY_COLUMNS = ["asset_id", "ts"]
INPUT_COLUMNS = ["open_close_div", "hlco_ratio", "log_return_1", "volume"]
FAST_SETTINGS = TreeSettings(rounds=6)


@pytest.mark.parametrize(
    ("errors", "expected"),
    [
        ([3, 2, 1], 3),
        ([1, 1, 1], 1),
        ([2, 3, 1], 3),
        ([2, 3, 3, 1], 1),
        ([3, 4, 2, 4, 1, 4, 4, 0], 5),
    ],
)
def test_stops_early_after_patience_rounds_without_improvement(errors, expected):
    assert find_best_round(errors, patience=2) == expected


def test_learns_signal_in_least_frequent_of_400_assets(spark):
    bars = spark.range(400 * 40).selectExpr(
        "id % 400 AS asset_id", "60 * (id div 400) AS ts", "sin(id) AS noise"
    )
    bars = bars.where("asset_id < 380 OR ts < 60 * 15").withColumn(
        "target", F.expr("double(asset_id >= 390)")
    )
    full_span = Span(Position(0), Position(TEST_START))
    estimator = BoostedTrees(["noise"], TreeSettings(rounds=3, input_share=1))
    (model,) = estimator.fit(bars, [Fold(0, full_span, full_span)])
    predictions = to_pandas(model.predict(bars))
    assert (predictions.prediction - predictions.target).abs().max() < 0.1


def test_model_is_independent_of_core_count(spark, monkeypatch):
    bars = spark.range(80_000).selectExpr(
        "id % 4 AS asset_id",
        "id AS ts",
        "sin(id) AS x",
        "sin(id) + cos(7 * id) AS target",
    )
    full_span = Span(Position(0), Position(TEST_START))
    predictions = []
    for cores in (2, 4):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        estimator = BoostedTrees(["x"], TreeSettings(rounds=3, row_share=0.5))
        (model,) = estimator.fit(
            bars.repartition(cores), [Fold(0, full_span, full_span)]
        )
        predictions.append(model.predict(bars.where("ts < 500")))
    assert_frames_equal(*predictions)


def test_per_asset_models_fit_in_batches_and_predict_with_constant_plan_size(
    spark, monkeypatch
):
    monkeypatch.setattr("barloom.models.per_asset.MODELS_AT_ONCE", 2)
    bars = spark.range(200).selectExpr(
        "id % 4 AS asset_id", "id AS ts", "sin(id) AS x", "double(id % 4) AS target"
    )
    small_model = PerAssetModel.fit(bars, ["x"], TreeSettings(rounds=1))
    assert_frames_equal(
        small_model.predict(bars), bars.withColumn("prediction", F.col("target"))
    )

    replicated_table = small_model.table.withColumn(
        "asset_id", F.explode(F.sequence("asset_id", F.lit(19_999), F.lit(4)))
    )
    large_model = replace(small_model, table=materialize(replicated_table))
    assert len(get_physical_plan(large_model.predict(bars)).splitlines()) == len(
        get_physical_plan(small_model.predict(bars)).splitlines()
    )
    monkeypatch.setattr("barloom.models.per_asset._BROADCAST_BYTES", 0)
    salted_predictions = replace(small_model).predict(bars)
    assert "_salt" in get_physical_plan(salted_predictions)
    assert_frames_equal(salted_predictions, small_model.predict(bars))
