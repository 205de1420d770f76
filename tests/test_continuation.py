"""Tests that early stopping on large training sets builds each tree once instead of refitting."""

from dataclasses import replace

import numpy as np
import pytest

from barloom.models import boosting, continuation
from barloom.models.boosting import TreeSettings
from barloom.models.trees import fit_trials
from barloom.operators.splits import Fold, Position, Span
from tests.support.frames import assert_frames_equal, to_pandas

INPUT_COLUMNS = ["x", "y", "flat"]
FOLD = Fold(
    0, Span(Position(0), Position(1_500)), Span(Position(1_500), Position(2_000))
)


@pytest.fixture
def bars(spark, monkeypatch):
    monkeypatch.setattr(boosting, "STAGE_ROUNDS", 2)
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 500)
    for name, value in {
        "REFIT_ROWS": 0,
        "_LEVELS_AT_ONCE": 5,
        "_MAX_LINEAGE": 3,
        "_BLOCK_ROWS": 200,
    }.items():
        monkeypatch.setattr(continuation, name, value)
    feature_exprs = (
        "double(id * 7 % 23) AS x",
        "if(id % 50 = 0, NULL, double(id * 5 % 17)) AS y",
        "1D AS flat",
    )
    df = spark.range(2_000).selectExpr(
        "id % 4 AS asset_id", "id AS ts", "1D AS weight", *feature_exprs
    )
    return df.selectExpr(
        "*", "sin(x / 3) + nvl(y, 0) * asset_id / 20 + sin(ts * ts) AS target"
    )


def test_continued_training_matches_single_fit(bars, monkeypatch):
    max_iters = []
    original_fit = boosting.GBTRegressor.fit

    def spy_fit(regressor, train_df):
        max_iters.append(regressor.getMaxIter())
        return original_fit(regressor, train_df)

    monkeypatch.setattr(boosting.GBTRegressor, "fit", spy_fit)
    settings = TreeSettings(
        rounds=9, rate=0.2, input_share=1.0, max_leaves=8, min_leaf_rows=150
    )
    ((single_fit, continued_fit),) = fit_trials(
        bars, INPUT_COLUMNS, [FOLD], [settings, replace(settings, patience=9)]
    )
    assert max_iters == [9] and continued_fit.rounds == 9
    assert_frames_equal(continued_fit.predict(bars), single_fit.predict(bars))
    assert continued_fit.importances() == pytest.approx(single_fit.importances())


@pytest.mark.parametrize("share", [0.0, 0.4, 1.0])
def test_single_pass_histogram_matches_two_pass_counts_and_sums(share):
    rng = np.random.default_rng(3)
    bins = rng.integers(7, size=(4, 500), dtype=np.uint8)
    residuals = rng.normal(size=500)
    feature_indices = np.array([1, 3])
    row_indices = np.flatnonzero(rng.random(500) < share)
    for histogram, column in zip(
        continuation._build_node_histogram(
            bins, feature_indices, row_indices, residuals, 8
        ),
        bins[feature_indices],
        strict=True,
    ):
        np.testing.assert_array_equal(
            histogram.imag, np.bincount(column[row_indices], minlength=8)
        )
        np.testing.assert_array_equal(
            histogram.real, np.bincount(column[row_indices], residuals[row_indices], 8)
        )
