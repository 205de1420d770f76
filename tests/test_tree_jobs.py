"""End-to-end tests for the boosted tree jobs, using all features and default settings with fewer rounds."""

import inspect
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor

from barloom.features.columns import INPUT_PRESETS, MODEL_INPUTS
from barloom.plans import training
from tests.support.frames import to_pandas
from tests.support.market import KEY_COLUMNS

ROUNDS = 3
POOLED_PARAMS = {
    "rate": 0.05,
    "max_leaves": 4,
    "input_share": 0.5,
    "row_share": 1.0,
    "seed": 55,
}


@pytest.fixture
def forbid_fitting(monkeypatch):
    return lambda: monkeypatch.setattr(
        GBTRegressor, "fit", lambda *_: pytest.fail("a saved model was fitted again")
    )


@pytest.mark.parametrize(
    ("jobs", "rounds"),
    [
        (
            [
                training.boosted_trees_holdout,
                training.holdout_learning_curve,
                training.tune_boosted_trees,
            ],
            1_000,
        ),
        (
            [
                training.boosted_trees_cross_validate,
                training.learning_curve,
                training.top_importances,
            ],
            100,
        ),
        ([training.score_saved_ensemble], 100),
        (
            [
                training.boosted_trees_by_asset,
                training.compare_feature_presets,
                training.asset_learning_curves,
            ],
            50,
        ),
    ],
)
def test_default_rounds(jobs, rounds):
    assert {inspect.signature(job).parameters["rounds"].default for job in jobs} == {
        rounds
    }
