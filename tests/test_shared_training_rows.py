"""Tests that folds share one shuffled copy of the training data and train with limited concurrency."""

from contextlib import contextmanager

import numpy as np
import pytest

from barloom.models import boosting, trees
from barloom.models.boosting import TreeSettings
from barloom.operators.splits import Fold, Position, Span

LEARNER = trees.BoostedTrees(["x"], TreeSettings(rounds=2, row_share=0.5))
FOLDS = [
    Fold(
        number,
        Span(Position(0), Position(stop)),
        Span(Position(stop), Position(stop + 200)),
    )
    for number, stop in enumerate([200, 400, 600])
]


@pytest.fixture
def bars(spark):
    return spark.range(800).selectExpr(
        "id % 4 AS asset_id", "id AS ts", "sin(id) AS x", "sin(id) + id % 3 AS target"
    )


def test_folds_share_training_data_and_match_independent_fits(bars, monkeypatch):
    copied_dfs = []
    original_dealt = trees.dealt
    original_materialize = trees.materialize
    monkeypatch.setattr(
        trees,
        "dealt",
        lambda df, num_partitions: copied_dfs.append(df)
        or original_dealt(df, num_partitions),
    )
    monkeypatch.setattr(
        trees,
        "materialize",
        lambda df: copied_dfs.append(df) or original_materialize(df),
    )
    models = LEARNER.fit(bars, FOLDS)
    assert [df.count() for df in copied_dfs if "ts" in df.columns] == [600]

    for fold, model in zip(FOLDS, models, strict=True):
        fold_df = model.encoding.apply(bars.filter(fold.train.contains()))
        with boosting.training_set(fold_df, fold_df.count()) as train:
            np.testing.assert_equal(
                model.trees, boosting.fit_boosted_trees(train, LEARNER.settings)[0]
            )


def test_large_folds_are_trained_sequentially(bars, monkeypatch):
    active_fits = []
    concurrency_levels = []
    original_fit = boosting.GBTRegressor.fit

    @contextmanager
    def track_concurrency():
        active_fits.append(None)
        concurrency_levels.append(len(active_fits))
        yield
        active_fits.pop()

    monkeypatch.setattr(boosting.GBTRegressor, "fit", track_concurrency()(original_fit))
    monkeypatch.setattr(trees, "ROWS_IN_TRAINING", 1_000)
    LEARNER.fit(bars, FOLDS)
    assert concurrency_levels == [1, 1, 1]


def test_large_training_sets_use_same_partition_count():
    assert boosting.plan_training_partitions(
        [30_000, 2_000_000, 9_000_000, 11_500_000]
    ) == [2, 12, 12, 12]


def test_shuffled_training_data_is_cached_in_memory_only(bars):
    with boosting.dealt(bars, 3) as cached_df:
        assert cached_df.count() == 800
        assert cached_df.storageLevel.useMemory and not cached_df.storageLevel.useDisk
