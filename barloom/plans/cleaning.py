"""Jobs that drop incomplete bars, impute missing measures or scale measures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import train_test_label
from barloom.operators import cleaning
from barloom.schema import KEY, MEASURES, TEST_START, TS
from barloom.sources.market import MarketData


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars whose seven measures and label are all finite."""
    return MarketData(spark, data_dir).bars().dropna()


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing measure with its mean across all assets. Labels are not imputed."""
    return cleaning.impute_mean(MarketData(spark, data_dir).bars(), MEASURES)


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing measures within each asset, using 0 if there is no previous value."""
    return cleaning.forward_fill(MarketData(spark, data_dir).bars(), MEASURES)


def zscore_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score the measures within each asset, preserving missing values."""
    return cleaning.zscore_by_asset(MarketData(spark, data_dir).bars(), MEASURES)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the bars into training and test sets and z-score both using training set statistics."""
    bars = (
        MarketData(spark, data_dir)
        .bars()
        .select(*KEY, train_test_label().alias("role"), *MEASURES)
    )
    return cleaning.standardize(bars, MEASURES, fit_on=F.col(TS) < TEST_START)
