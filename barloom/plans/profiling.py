"""Jobs that profile the data and check its quality before downstream use."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import profile
from barloom.operators.cleaning import double_columns
from barloom.plans.workspace import Workspace
from barloom.runtime import materialize
from barloom.schema import KEY, VALUES
from barloom.sources.market import MarketData


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of every value column."""
    return profile.describe_columns(
        materialize(MarketData(spark, data_dir).bars().select(*VALUES)), VALUES
    )


def describe_assets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each asset's value columns in a single pass, with approximate quartiles."""
    return profile.describe_assets(MarketData(spark, data_dir).bars(), VALUES)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, NaN and infinity counts for each raw column, and the number of complete bars."""
    return profile.null_profile(
        MarketData(spark, data_dir).raw("minute_bars").dropDuplicates(list(KEY)), VALUES
    )


def feature_null_profile(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Rank the feature store's columns by null count and flag those that are entirely null."""
    features = (
        Workspace(spark, workspace).built_store(MarketData(spark, data_dir)).load()
    )
    return profile.rank_by_nulls(features, double_columns(features))


def asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each asset with its bar count and time range."""
    data = MarketData(spark, data_dir)
    return profile.asset_coverage(data.raw("minute_bars"), data.assets())


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each asset's five most frequent intervals between bars, to detect missing minutes."""
    return profile.gap_histogram(MarketData(spark, data_dir).bars())


def interval_histogram(
    spark: SparkSession, data_dir: str, below_seconds: int = 360
) -> DataFrame:
    """Build a ten-bin histogram of the short intervals between consecutive bars, across all assets."""
    intervals = profile.time_steps(MarketData(spark, data_dir).bars()).filter(
        F.col("seconds") < below_seconds
    )
    return profile.value_histogram(intervals, "seconds").withColumnRenamed(
        "n_values", "n_steps"
    )


def missing_label_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unlabelled bars per asset and day, in the train and test periods."""
    return profile.missing_label_timeline(MarketData(spark, data_dir).bars())


def series_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's volatility over its full history, scaled to 240 bars."""
    return profile.series_volatility(MarketData(spark, data_dir).bars())
