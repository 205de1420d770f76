"""Tests that large folds are boosted without shuffling their feature data."""

import numpy as np
import pytest
from pyspark import RDD

from barloom.models import boosting, trees
from barloom.models.boosting import TreeSettings
from barloom.operators.splits import Fold, Position, Span

LEARNER = trees.BoostedTrees(["x", "y", "z"], TreeSettings(rounds=3))
FOLDS = [
    Fold(
        number,
        Span(Position(0), Position(stop)),
        Span(Position(stop), Position(stop + 1_000)),
    )
    for number, stop in enumerate([1_000, 17_000, 30_000])
]


@pytest.fixture
def bars(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_MIN_TASK_ROWS", 2_000)
    feature_exprs = (
        "sin(id) AS x",
        "if(id % 50 = 0, NULL, id * cos(id * id) / 9000) AS y",
        "double(id % 5) AS z",
    )
    df = spark.range(31_000).selectExpr(
        "id % 4 AS asset_id", "id AS ts", *feature_exprs
    )
    return df.selectExpr(
        "*", "x * nvl(y, 2) + z / 4 + asset_id / 3 + sin(ts * ts) AS target"
    )


def test_large_folds_shuffle_only_keys_and_match_spark_ml(bars, monkeypatch):
    repartition_calls = []
    original_repartition = type(bars).repartition

    def spy_repartition(df, num_partitions, *keys):
        repartition_calls.append((num_partitions, df.columns))
        return original_repartition(df, num_partitions, *keys)

    with monkeypatch.context() as patch:
        patch.setattr(type(bars), "repartition", spy_repartition)
        models = LEARNER.fit(bars, FOLDS)
    assert [
        columns for num_partitions, columns in repartition_calls if num_partitions > 1
    ] == [["asset_id", "ts"]] * 2

    for fold, model in zip(FOLDS, models, strict=True):
        fold_df = model.encoding.apply(bars.filter(fold.train.contains()))
        with boosting.training_set(fold_df, fold_df.count()) as train:
            expected, rounds = boosting.fit_boosted_trees(train, LEARNER.settings)
        assert model.rounds == rounds
        for actual_values, expected_values in zip(model.trees, expected, strict=True):
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-13
            )


def test_large_folds_share_one_pass_per_tree_level_and_unpersist_rdds(
    spark, bars, monkeypatch
):
    folds_per_pass = []
    original_tree_reduce = RDD.treeReduce

    def spy_tree_reduce(*args):
        sums = original_tree_reduce(*args)
        folds_per_pass.append(len(sums))
        return sums

    monkeypatch.setattr(RDD, "treeReduce", spy_tree_reduce)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    LEARNER.fit(bars, FOLDS[1:])
    assert folds_per_pass == [2] * LEARNER.settings.rounds * LEARNER.settings.depth
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
