"""Ordinary least squares baselines on four simple features, used to benchmark more complex models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.features.columns import BASELINE_COLUMNS
from barloom.features.sets import build_baseline_features
from barloom.models.linear import fit_linear, predict_linear
from barloom.operators.joins import join_lookup
from barloom.operators.metrics import with_unweighted_correlation
from barloom.operators.selection import filter_assets
from barloom.runtime import materialize
from barloom.schema import ASSET, KEY, PREDICTION, TARGET, TS


def get_time_midpoint(bars: DataFrame) -> float:
    """Return the timestamp halfway between the first and last bar, or 0 if there are no bars."""
    return bars.agg((F.min(TS) + F.max(TS)) / 2).first()[0] or 0


def ols_by_asset(bars: DataFrame, last_train_ts: float) -> DataFrame:
    """Fit one model per asset on its own features, then predict and evaluate the rows after ``last_train_ts``."""
    return _fit_and_evaluate(
        build_baseline_features(bars), BASELINE_COLUMNS, last_train_ts
    )


def ols_multi_asset(
    bars: DataFrame, asset_ids: Sequence[int], last_train_ts: float
) -> DataFrame:
    """Like :func:`ols_by_asset`, but use the features of all given assets, at the timestamps they all share."""
    feature_exprs = {
        f"{name}_of_{i}": F.max(F.when(F.col(ASSET) == asset_id, F.col(name)))
        for i, asset_id in enumerate(asset_ids)
        for name in BASELINE_COLUMNS
    }
    pivoted_df = (
        build_baseline_features(filter_assets(bars, asset_ids))
        .groupBy(TS)
        .agg(
            F.collect_list(F.struct(ASSET, TARGET)).alias("labels"),
            *(expr.alias(name) for name, expr in feature_exprs.items()),
        )
        .filter(F.size("labels") == len(asset_ids))
    )
    return _fit_and_evaluate(
        pivoted_df.select(TS, F.inline("labels"), *feature_exprs),
        list(feature_exprs),
        last_train_ts,
    )


def _fit_and_evaluate(
    features_df: DataFrame, inputs: Sequence[str], last_train_ts: float
) -> DataFrame:
    features_df = materialize(features_df)
    is_train = F.col(TS) <= int(last_train_ts)
    coefficients_df = fit_linear(
        features_df.filter(is_train), inputs, group=ASSET
    ).withColumnRenamed("group", ASSET)
    test_df = join_lookup(
        features_df.filter(~is_train), coefficients_df, [ASSET]
    ).filter(F.isnotnull("intercept"))
    return with_unweighted_correlation(
        predict_linear(test_df, inputs).select(*KEY, TARGET, PREDICTION), [ASSET]
    )
