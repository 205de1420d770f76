"""Evaluation metrics for scoring predictions against the label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.functions.numeric import finite, is_non_constant
from barloom.operators.joins import join_lookup
from barloom.operators.moments import correlation, pair_moments, pool_moments
from barloom.schema import KEY, PREDICTION, TARGET, WEIGHT


def with_labels(predictions: DataFrame, bars: DataFrame) -> DataFrame:
    """Left-join labels to predictions on the bar key. Unmatched predictions get a null label."""
    return predictions.join(bars.select(*KEY, TARGET), list(KEY), "left")


def weighted_moments(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute weighted moments of ``prediction`` and ``target`` over rows with a positive ``weight``.

    Weights are per asset and so have low cardinality. Rows are grouped by weight and summarized with
    Spark's numerically stable aggregates, and the weights are applied when pooling those summaries.
    """
    df = df.withColumn(WEIGHT, F.when(finite(WEIGHT) > 0, F.col(WEIGHT)))
    moments_by_weight = pair_moments(
        df, finite(PREDICTION), finite(TARGET), [*by, WEIGHT]
    )
    n = F.col("n")
    weight = F.coalesce(WEIGHT, F.lit(0.0))
    has_weight = F.isnotnull(WEIGHT)
    bias = F.col("mean_x") - F.col("mean_y")
    unweighted = {
        "n_pairs": n,
        "squared_error": F.col("sxx")
        - 2 * F.col("sxy")
        + F.col("syy")
        + n * bias * bias,
    }
    weighted = {
        "n": F.when(has_weight, n).otherwise(0),
        **{name: F.when(has_weight, F.col(name)) for name in ("mean_x", "mean_y")},
        **{name: weight * F.col(name) for name in ("mass", "sxx", "syy", "sxy")},
    }
    return pool_moments(
        moments_by_weight.withColumns(unweighted | weighted),
        by,
        ["n_rows", *unweighted],
    )


def weighted_correlation(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the primary metric per group: the weighted Pearson correlation of prediction and target.

    ``n_rows`` counts all rows, and ``n_scored`` those with both values and a positive weight. ``score``
    is null if no rows are scored or either column is constant. ``rmse`` is computed in the same pass;
    it is unweighted and covers all rows with both values.
    """
    return weighted_moments(df, by).select(
        *by,
        "n_rows",
        F.col("n").alias("n_scored"),
        correlation().alias("score"),
        F.sqrt(F.try_divide(F.abs("squared_error"), "n_pairs")).alias("rmse"),
    )


def unweighted_correlation(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the unweighted Pearson correlation of prediction and target per group, as ``score``."""
    return pair_moments(df, PREDICTION, TARGET, by).select(
        *by, correlation().alias("score")
    )


def with_unweighted_correlation(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join each group's :func:`unweighted_correlation` back to its rows."""
    return join_lookup(df, unweighted_correlation(df, by), by)


def regression_metrics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MSE, RMSE and unweighted correlation per group, over rows with both prediction and target."""
    mse = F.avg((F.col(PREDICTION) - F.col(TARGET)) ** 2)
    pearson = correlation(
        F.covar_pop(PREDICTION, TARGET), F.var_pop(PREDICTION), F.var_pop(TARGET)
    )
    return (
        df.dropna(subset=[PREDICTION, TARGET])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_scored"),
            mse.alias("mse"),
            F.sqrt(mse).alias("rmse"),
            F.when(
                is_non_constant(PREDICTION) & is_non_constant(TARGET), pearson
            ).alias("correlation"),
        )
    )


def rank_by_score(scores: DataFrame, name_column: str) -> DataFrame:
    """Add a 1-based rank as ``place``: highest score first, nulls last, ties broken by ``name_column``."""
    rank_window = Window.orderBy(F.round("score", 9).desc_nulls_last(), name_column)
    return scores.withColumn("place", F.row_number().over(rank_window))
