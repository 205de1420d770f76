"""Training jobs: holdout, cross-validation, per-asset models, and hyperparameter tuning for trees.

Features are computed over all bars before splitting, so the validation and test periods need no
warm-up of their own. Test labels are used only for scoring.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.clock import train_test_label
from barloom.functions.numeric import all_present
from barloom.models.base import Learner, SavableModel
from barloom.models.boosting import TreeSettings
from barloom.models.ensemble import FoldMean
from barloom.models.per_asset import PER_ASSET_SETTINGS, PerAssetModel
from barloom.models.runs import MAIN_MODEL, Run
from barloom.models.trees import BoostedTrees, TreeModel, fit_trials
from barloom.operators.joins import join_lookup, join_weights, filter_listed_assets
from barloom.operators.metrics import regression_metrics, weighted_correlation
from barloom.operators.splits import Fold, Holdout
from barloom.runtime import run_concurrently, create_small_df
from barloom.schema import ASSET, KEY, PREDICTION, TARGET, TEST_START, TS, WEIGHT

TRIAL_SCHEMA = (
    "trial int, max_leaves int, input_share double, row_share double, n_train bigint, n_valid bigint, "
    "valid_rmse double, is_best boolean, test_score double"
)


def train_on_holdout(
    run: Run, df: DataFrame, learner: Learner, holdout: Holdout
) -> DataFrame:
    """Fit one model on the labelled ``df``, then predict and score the validation and test bars."""
    models = [model for model in learner.fit(df, [holdout]) if model is not None]
    eval_df = df.filter(holdout.valid.start.reached()).withColumn(
        "role", holdout.role()
    )
    predictions_df = (
        models[0].predict(eval_df) if models else _empty_predictions(eval_df)
    )
    return _publish(
        run, learner, {MAIN_MODEL: model for model in models}, predictions_df, ["role"]
    )


def cross_validate(
    run: Run,
    df: DataFrame,
    learner: Learner,
    folds: Sequence[Fold],
    test_start: int = TEST_START,
) -> DataFrame:
    """Fit one model per fold, predict each fold's validation bars, and average the models over the test period."""
    models = {
        f"fold_{fold.number}": model
        for fold, model in zip(folds, learner.fit(df, folds), strict=True)
    }

    def select_split(condition: Column, role: str, fold: int | None) -> DataFrame:
        return df.filter(condition).withColumns(
            {"role": F.lit(role), "fold": F.lit(fold).cast("int")}
        )

    test_df = select_split(F.col(TS) >= test_start, "test", None)
    prediction_dfs = [
        FoldMean(models).predict(test_df) if models else _empty_predictions(test_df)
    ]
    for fold, model in zip(folds, models.values(), strict=True):
        prediction_dfs.append(
            model.predict(select_split(fold.valid.contains(), "valid", fold.number))
        )
    return _publish(
        run, learner, models, reduce(DataFrame.union, prediction_dfs), ["role", "fold"]
    )


def train_per_asset(
    run: Run,
    df: DataFrame,
    assets: DataFrame,
    inputs: Sequence[str],
    settings: TreeSettings = PER_ASSET_SETTINGS,
    test_start: int = TEST_START,
) -> DataFrame:
    """Fit a model per asset on its complete bars before the test period, then compute per-asset and overall test scores.

    The labelled ``df`` is scanned several times, so it should be materialized. Each asset's training
    row count, training RMSE and test score are written to the run's ``assets`` table.
    """
    is_test = F.col(TS) >= test_start
    model = PerAssetModel.fit(df.filter(~is_test), inputs, settings)
    predictions_df = model.predict(
        df.filter(is_test | all_present(inputs)).select(*KEY, TARGET, *inputs)
    )
    predictions_df = predictions_df.select(
        *KEY, train_test_label(test_start).alias("role"), TARGET, PREDICTION
    )
    stored_df = run.predictions.write(filter_listed_assets(predictions_df, model.table))

    def metric_for_role(role: str, metric: str) -> Column:
        return F.max(F.when(F.col("role") == role, F.col(metric)))

    summary_df = run.table("assets").write(
        regression_metrics(stored_df, [ASSET, "role"])
        .groupBy(ASSET)
        .agg(
            metric_for_role("train", "n_scored").alias("n_train"),
            metric_for_role("train", "rmse").alias("train_rmse"),
            metric_for_role("test", "correlation").alias("asset_score"),
        )
    )
    test_predictions_df = stored_df.filter(is_test).drop("role")
    overall_metrics = weighted_correlation(
        join_weights(test_predictions_df, assets)
    ).first()
    n_models, n_train = summary_df.agg(F.count("*"), F.sum("n_train")).first()
    run.publish(
        {MAIN_MODEL: model},
        inputs,
        asdict(settings),
        n_models=n_models,
        n_train=n_train or 0,
        n_test=overall_metrics.n_rows or 0,
        scores={"test": overall_metrics.score},
    )
    return join_lookup(test_predictions_df, summary_df, [ASSET]).withColumn(
        "score", F.lit(overall_metrics.score).cast("double")
    )


def tune_trees(
    run: Run,
    df: DataFrame,
    numeric_cols: Sequence[str],
    trials: Sequence[TreeSettings],
    holdout: Holdout,
) -> DataFrame:
    """Fit a model per hyperparameter trial, then test and save the one with the lowest validation RMSE."""
    spark = df.sparkSession
    row_counts = dict(df.groupBy(holdout.role()).count().collect())
    if "train" not in row_counts:
        run.publish({}, BoostedTrees(numeric_cols).inputs, {}, trials=[], scores={})
        return create_small_df(spark, [], TRIAL_SCHEMA)

    def compute_valid_rmse(model: TreeModel) -> float:
        return regression_metrics(
            model.predict(df.filter(holdout.valid.contains()))
        ).first()["rmse"]

    learners = [BoostedTrees(numeric_cols, settings) for settings in trials]
    (models,) = fit_trials(df, numeric_cols, [holdout], trials)
    valid_rmses = run_concurrently(spark, compute_valid_rmse, models)
    best_index = valid_rmses.index(min(valid_rmses))
    test_predictions_df = models[best_index].predict(
        df.filter(F.col(TS) >= holdout.test_start)
    )
    test_score = weighted_correlation(test_predictions_df).first()["score"]

    run.publish(
        {MAIN_MODEL: models[best_index]},
        learners[best_index].inputs,
        learners[best_index].describe(),
        trials=[
            learner.describe() | {"valid_rmse": rmse}
            for learner, rmse in zip(learners, valid_rmses, strict=True)
        ],
        scores={"test": test_score},
    )
    results = []
    for trial_index, (settings, rmse) in enumerate(
        zip(trials, valid_rmses, strict=True)
    ):
        hyperparams = settings.max_leaves, settings.input_share, settings.row_share
        outcome = (True, test_score) if trial_index == best_index else (False, None)
        results.append(
            (
                trial_index,
                *hyperparams,
                row_counts["train"],
                row_counts["valid"],
                rmse,
                *outcome,
            )
        )
    return create_small_df(spark, results, TRIAL_SCHEMA)


def _empty_predictions(df: DataFrame) -> DataFrame:
    return df.limit(0).withColumn(PREDICTION, F.lit(None).cast("double"))


def _publish(
    run: Run,
    learner: Learner,
    models: Mapping[str, SavableModel],
    predictions_df: DataFrame,
    group_cols: list[str],
) -> DataFrame:
    """Write the predictions, score each group, publish the run, and return the predictions with their scores."""
    stored_df = run.predictions.write(
        predictions_df.select(*KEY, *group_cols, TARGET, PREDICTION, WEIGHT)
    )
    group_key = F.concat_ws("_", *group_cols)
    scores = dict(
        weighted_correlation(stored_df, group_cols).select(group_key, "score").collect()
    )
    run.publish(models, learner.inputs, learner.describe(), scores=scores)
    score_map = F.create_map(
        *(F.lit(item) for entry in scores.items() for item in entry)
    ).cast("map<string, double>")
    return stored_df.drop(WEIGHT).withColumn("score", score_map[group_key])
