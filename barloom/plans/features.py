"""Jobs that compute feature sets, either directly from bars or through the feature store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.features import sets
from barloom.features.store import FeatureSet
from barloom.functions import candles
from barloom.operators import labels, selection
from barloom.operators.joins import join_weights
from barloom.operators.profile import time_steps
from barloom.plans.workspace import Workspace
from barloom.schema import KEY, TS
from barloom.sources.csv_bars import read_assets
from barloom.sources.market import MarketData

INTERVAL_SET = FeatureSet(
    "interval",
    "Seconds since the asset's previous bar",
    time_steps,
    prefix="gap",
    suffix="prev",
)


def base_features(
    spark: SparkSession, data_dir: str, assets_csv: str | None = None
) -> DataFrame:
    """Return clean bars with their timestamp and asset weight. Weights come from the asset table or a CSV file."""
    data = MarketData(spark, data_dir)
    return sets.base_features(
        data.bars(), read_assets(spark, assets_csv) if assets_csv else data.assets()
    )


def shadow_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the upper and lower candlestick shadows of each bar."""
    return sets.shadow_features(MarketData(spark, data_dir).bars())


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price ratios that describe the shape of each bar."""
    return sets.ratio_features(MarketData(spark, data_dir).bars())


def central_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median of each bar's OHLC prices."""
    price_exprs = candles.central_prices()
    return (
        MarketData(spark, data_dir)
        .bars()
        .withColumns(price_exprs)
        .select(*KEY, *price_exprs)
    )


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling deviation, relative strength and moving average ratios, with cross-sectional ranks."""
    return sets.drop_internal_columns(
        sets.window_features(MarketData(spark, data_dir).timed_bars())
    )


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD and the average directional index (ADX) in shared passes."""
    return sets.drop_internal_columns(
        sets.trend_features(MarketData(spark, data_dir).timed_bars())
    )


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-relative features: asset returns, market return, rolling beta and rank."""
    data = MarketData(spark, data_dir)
    return sets.market_features(data.timed_bars(), data.assets())


def volatility_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized volatility over three horizons, with its cross-sectional rank."""
    return sets.volatility_features(MarketData(spark, data_dir).timed_bars())


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all 52 input features for the per-asset models, plus the label."""
    data = MarketData(spark, data_dir)
    return sets.drop_internal_columns(
        sets.build_model_matrix(data.timed_bars(), data.assets())
    )


def baseline_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four linear baseline features on a gap-filled time grid of the supplemental bars."""
    return sets.build_baseline_features(MarketData(spark, data_dir).supplemental_bars())


def residual_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the label from prices: the 15-minute forward return minus its market component."""
    data = MarketData(spark, data_dir)
    return labels.residual_target(join_weights(data.bars(), data.assets()))


def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    force: Sequence[str] = (),
) -> DataFrame:
    """Write the seven feature sets and return a summary of each stored column.

    Sets that already exist in the workspace are skipped unless they are listed in ``force``.
    """
    return (
        Workspace(spark, workspace)
        .built_store(MarketData(spark, data_dir), force=force)
        .summary()
    )


def assemble_features(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    names: Sequence[str] | None = None,
    keep: Sequence[str] | None = None,
    keep_like: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    drop_like: Sequence[str] = (),
) -> DataFrame:
    """Combine stored feature sets into one wide table, building any missing sets first.

    ``names`` selects the sets and defaults to all of them. Columns can then be kept or dropped by
    exact name or by substring. Key columns are always kept.
    """
    store = Workspace(spark, workspace).store()
    data = MarketData(spark, data_dir)
    missing_names = (
        None if names is None else set(names).difference(store.stored_names())
    )
    store.build(
        data.finite("minute_bars"), data.assets(), missing_names, has_copies=True
    )
    return selection.select_features(
        store.load(names), keep, keep_like, drop, drop_like
    )


def refresh_feature_store(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Refresh the feature store with the supplemental bars and return rows from their first timestamp onward."""
    data = MarketData(spark, data_dir)
    store = Workspace(spark, workspace).store([INTERVAL_SET])
    store.build(data.finite("minute_bars"), data.assets(), has_copies=True)
    start_ts = store.refresh(data.supplemental_bars(), data.assets())
    return store.load().filter(F.col(TS) >= start_ts)


def custom_feature_set(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    force: Sequence[str] = (),
) -> DataFrame:
    """Add a custom feature set (time since the previous bar) to the store and return it with the close price."""
    bars = MarketData(spark, data_dir).bars()
    store = Workspace(spark, workspace).store()
    store.add(INTERVAL_SET, bars, force=INTERVAL_SET.name in force)
    return bars.select(*KEY, "close").join(
        store.load([INTERVAL_SET.name]), list(KEY), "left"
    )
