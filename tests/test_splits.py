"""Tests for the boundaries of time-series cross-validation and holdout splits."""

import pytest

from barloom.operators.splits import FoldLayout, HoldoutSplitter, Timeline, assign_folds
from barloom.runtime import create_small_df
from barloom.schema import DAY
from tests.support.series import collect_column


def _make_bars(spark, bars_per_day):
    """Create minute bars for two assets on every third day, numbered in time order."""
    keys = [
        (bar_index % 2, 3 * day * DAY + 600 + bar_index // 2 * 60)
        for day, count in enumerate(bars_per_day)
        for bar_index in range(count)
    ]
    return create_small_df(
        spark,
        [(*key, number) for number, key in enumerate(keys)],
        "asset_id bigint, ts bigint, number int",
    )


def _get_fold_ranges(bars, layout):
    """Return the (first, last) bar numbers of each fold's training and validation sets, in that order."""
    assignments = assign_folds(bars, Timeline(bars).folds(layout)).toPandas()
    bounds = assignments.groupby(["fold", "role"]).number.agg(["min", "max", "count"])
    assert (bounds["max"] - bounds["min"] + 1 == bounds["count"]).all()
    return {
        fold: list(zip(group["min"], group["max"], strict=True))
        for fold, group in bounds.groupby("fold")
    }


def test_folds_never_split_a_day(spark):
    expected = {0: [(0, 3), (4, 10)], 1: [(0, 10), (11, 12)], 2: [(0, 12), (13, 17)]}
    assert (
        _get_fold_ranges(_make_bars(spark, [4, 7, 2, 5]), FoldLayout(folds=3))
        == expected
    )


def test_max_train_bars_keeps_latest_bars(spark):
    expected = {0: [(0, 3), (4, 10)], 1: [(5, 10), (11, 12)], 2: [(7, 12), (13, 17)]}
    assert (
        _get_fold_ranges(
            _make_bars(spark, [4, 7, 2, 5]), FoldLayout(folds=3, max_train_bars=6)
        )
        == expected
    )


def test_purge_drops_gap_days_and_leading_validation_bars(spark):
    expected = {0: [(0, 3), (7, 11)], 1: [(0, 9), (13, 17)], 2: [(0, 15), (19, 23)]}
    assert (
        _get_fold_ranges(_make_bars(spark, [2] * 12), FoldLayout.purged(1, folds=3))
        == expected
    )


def test_fold_without_train_days_is_skipped_and_logged(spark, caplog):
    assert _get_fold_ranges(
        _make_bars(spark, [2] * 12), FoldLayout.purged(6, folds=3)
    ) == {2: [(0, 5)]}
    assert [
        record.args[0] for record in caplog.records if "left out" in record.message
    ] == [0, 1]


@pytest.mark.parametrize("days", [0, 5])
def test_too_few_days_raises(spark, days):
    with pytest.raises(ValueError, match="at least 6 days"):
        Timeline(_make_bars(spark, [2] * days)).folds(FoldLayout())


@pytest.mark.parametrize(
    ("bars_per_day", "minutes", "by_time", "by_bars"),
    [
        ([14], 2, "ttttttpppppvvv", "ttttttttpppvvv"),
        ([8, 2], 3 * 1_440 - 2, "ttttppppvv", "tttttpppvv"),
        ([2], 0, "pv", "pv"),
    ],
)
def test_holdout_purges_by_time_or_by_bars(
    spark, bars_per_day, minutes, by_time, by_bars
):
    bars = _make_bars(spark, bars_per_day)
    splitter = HoldoutSplitter(bars)
    for holdout, expected in [
        (splitter.purge_minutes(minutes), by_time),
        (splitter.purge_bars(3), by_bars),
    ]:
        assert (
            "".join(
                role[0]
                for role in collect_column(
                    bars.withColumn("role", holdout.role()), "role"
                )
            )
            == expected
        )
