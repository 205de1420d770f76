"""Jobs that ensemble and score the forecasts produced by training runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import forecasts, metrics
from barloom.operators.cleaning import clean_rows
from barloom.operators.joins import join_weights
from barloom.plans.workspace import Workspace
from barloom.sources.market import MarketData


def weighted_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model on the primary metric: the asset-weighted correlation with the label."""
    data = MarketData(spark, data_dir)
    scores_df = metrics.weighted_correlation(
        _with_labels_and_weights(data.forecasts(), data), ["run_name", "fold"]
    )
    return scores_df.select(
        "run_name", "fold", F.col("n_rows").alias("n_forecasts"), "n_scored", "score"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared error and unweighted correlation for each model and asset."""
    data = MarketData(spark, data_dir)
    return metrics.regression_metrics(
        metrics.with_labels(data.forecasts(), data.bars()),
        ["run_name", "fold", "asset_id"],
    )


def fold_ensemble(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Write one prediction per run and bar, averaged over the run's fold models."""
    ensemble_df = forecasts.fold_ensemble(MarketData(spark, data_dir).forecasts())
    return Workspace(spark, workspace).table("ensemble_predictions").write(ensemble_df)


def rank_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs by the weighted correlation of their fold-averaged forecasts, best first.

    :class:`barloom.models.evaluator.WeightedCorrelationEvaluator` exposes the same metric to Spark ML.
    """
    data = MarketData(spark, data_dir)
    scores_df = metrics.weighted_correlation(
        _with_labels_and_weights(forecasts.fold_ensemble(data.forecasts()), data),
        ["run_name"],
    )
    return metrics.rank_by_score(
        scores_df.select("run_name", "n_scored", "score"), "run_name"
    )


def fill_predictions(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fill the prediction template for each run and write the result partitioned by run."""
    data = MarketData(spark, data_dir)
    filled_df = forecasts.fill_template_per_run(
        data.template(), clean_rows(data.feed()), data.forecasts()
    )
    # Sanitize and hash run names: case-only differences and special characters can collide on some file systems.
    sanitized_name = F.substring(F.regexp_replace("run_name", r"\W", "_"), 1, 40)
    output_df = filled_df.withColumn(
        "run", F.concat_ws("-", sanitized_name, F.hex(F.xxhash64("run_name")))
    )
    return (
        Workspace(spark, workspace)
        .table("filled_templates")
        .write(output_df, partition_by=["run"])
        .drop("run")
    )


def _with_labels_and_weights(predictions: DataFrame, data: MarketData) -> DataFrame:
    return join_weights(metrics.with_labels(predictions, data.bars()), data.assets())
