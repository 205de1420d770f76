"""Jobs that assign bars to time-ordered train and validation sets."""

from pyspark.sql import DataFrame, SparkSession

from barloom.operators import splits
from barloom.operators.splits import (
    FoldLayout,
    HoldoutSplitter,
    Timeline,
    filter_labelled,
    filter_training_period,
)
from barloom.runtime import run_concurrently
from barloom.schema import KEY
from barloom.sources.market import MarketData

# The layouts that `fold_summary` compares, keyed by layout number.
FOLD_LAYOUTS = {
    1: FoldLayout.purged(50),
    2: FoldLayout.purged(50, max_train_days=500, max_valid_days=200),
    3: FoldLayout.purged(100, max_train_days=350, max_valid_days=200),
    4: FoldLayout.purged(100, max_train_days=500, max_valid_days=100),
}


def day_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each bar a day number, counting only days with bars. Folds never split these groups."""
    return Timeline(MarketData(spark, data_dir).bars().select(*KEY)).with_day_numbers()


def purged_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled bars into train, purged, valid (the last 20% before the test period) and test.

    ``role`` purges the 43,201 minutes before validation. ``role_by_rows`` purges the same number of
    bars, which covers far less time when many assets trade.
    """
    bars = filter_labelled(MarketData(spark, data_dir).bars()).select(*KEY)
    splitter = HoldoutSplitter(bars)
    roles = {
        "role": splitter.purge_minutes().role(),
        "role_by_rows": splitter.purge_bars().role(),
    }
    return Timeline(bars).with_row_numbers().withColumns(roles)


def group_time_folds(
    spark: SparkSession, data_dir: str, max_train_bars: int | None = None
) -> DataFrame:
    """Assign all bars to five expanding-window folds grouped by day. Requires at least six days."""
    return _build_fold_assignments(
        MarketData(spark, data_dir).bars(), FoldLayout(max_train_bars=max_train_bars)
    )


def purged_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled training bars to five folds with a 50-day gap between train and validation."""
    return _build_fold_assignments(
        filter_training_period(filter_labelled(MarketData(spark, data_dir).bars())),
        FoldLayout.purged(),
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four purged layouts by the size and time range of each fold's splits, using bars without nulls."""
    timeline = Timeline(
        filter_training_period(MarketData(spark, data_dir).bars().dropna()).select(*KEY)
    )
    layout_folds = zip(
        FOLD_LAYOUTS,
        run_concurrently(spark, timeline.folds, FOLD_LAYOUTS.values()),
        strict=True,
    )
    return splits.summarize_splits(
        splits.assign_layouts(timeline.bars, dict(layout_folds)), ["layout", "fold"]
    )


def _build_fold_assignments(bars: DataFrame, layout: FoldLayout) -> DataFrame:
    timeline = Timeline(bars.select(*KEY))
    return splits.assign_folds(
        timeline.with_day_numbers(), timeline.folds(layout)
    ).select("fold", *KEY, "day_no", "role")
