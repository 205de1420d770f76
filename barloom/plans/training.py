"""Jobs that train, save and score models. Each writes under its ``run_name`` in the workspace."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.features import columns, sets
from barloom.features.staging import staged_in_slices
from barloom.features.store import BASE_SET, FeatureSet
from barloom.models import baselines, diagnostics, training
from barloom.models.base import Learner
from barloom.models.boosting import TreeSettings
from barloom.models.ensemble import FoldMean
from barloom.models.linear import Ridge
from barloom.models.per_asset import PER_ASSET_SETTINGS, materialize_by_asset
from barloom.models.runs import Run
from barloom.models.trees import BoostedTrees, TreeModel
from barloom.operators.cleaning import double_columns
from barloom.operators.joins import join_weights, filter_listed_assets
from barloom.operators.metrics import weighted_correlation
from barloom.operators.selection import top_assets_by_weight
from barloom.operators.splits import (
    Fold,
    FoldLayout,
    Holdout,
    HoldoutSplitter,
    Timeline,
    filter_labelled,
    filter_training_period,
)
from barloom.plans.workspace import Workspace
from barloom.runtime import new_scratch_path, create_small_df
from barloom.schema import ASSET, KEY, MEASURES, PREDICTION, TARGET, WEIGHT
from barloom.sources.market import MarketData
from barloom.sources.table import Table

HOLDOUT_INPUTS = (
    *MEASURES,
    WEIGHT,
    *columns.SHADOW_COLUMNS,
    *columns.RATIO_COLUMNS,
    *columns.MARKET_COLUMNS,
    *columns.VOLATILITY_COLUMNS,
)
HOLDOUT_SETTINGS = TreeSettings(rounds=1_000, patience=20)
FOLD_TREES = BoostedTrees(
    (
        WEIGHT,
        *columns.RATIO_COLUMNS,
        *columns.WINDOW_COLUMNS,
        *columns.MARKET_COLUMNS,
        *columns.VOLATILITY_COLUMNS,
    )
)

# Two-level half-factorial design: each combination of values for any two hyperparameters appears once.
TUNING_TRIALS = tuple(
    replace(
        HOLDOUT_SETTINGS,
        max_leaves=max_leaves,
        input_share=feature_fraction,
        row_share=row_fraction,
    )
    for max_leaves, feature_fraction, row_fraction in [
        (4, 0.5, 1.0),
        (4, 0.25, 0.5),
        (8, 0.5, 0.5),
        (8, 0.25, 1.0),
    ]
)

_AVERAGES_SET = FeatureSet(
    "averages",
    "Moving averages of close and volume",
    sets.average_features,
    resumable=True,
)
_LEARNING_CURVE_TABLE = "learning_curve"
_SCORED_SCHEMA = (
    "asset_id bigint, ts bigint, target double, prediction double, score double"
)


def ridge_holdout(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run_name: str = "ridge_holdout",
) -> DataFrame:
    """Train one ridge model on the purged holdout split and score the validation and test periods."""
    return _run_holdout(
        MarketData(spark, data_dir),
        Workspace(spark, workspace),
        run_name,
        Ridge(HOLDOUT_INPUTS),
    )


def ridge_cross_validate(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run_name: str = "ridge_cross_validate",
) -> DataFrame:
    """Cross-validate ridge on five purged folds and score the test period with the mean prediction."""
    learner = Ridge((*HOLDOUT_INPUTS, *columns.WINDOW_COLUMNS))
    return _run_cross_validation(
        MarketData(spark, data_dir), Workspace(spark, workspace), run_name, learner
    )


def boosted_trees_holdout(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run_name: str = "boosted_trees_holdout",
    rounds: int = HOLDOUT_SETTINGS.rounds,
) -> DataFrame:
    """Train and score a pooled boosted tree model with early stopping on the purged holdout split."""
    ws = Workspace(spark, workspace)
    learner = BoostedTrees(HOLDOUT_INPUTS, replace(HOLDOUT_SETTINGS, rounds=rounds))
    scored_df = _run_holdout(MarketData(spark, data_dir), ws, run_name, learner)
    model = ws.run(run_name).model()
    rounds_col = F.lit(model and model.rounds).cast("int")
    return scored_df.select(
        *KEY, "role", TARGET, PREDICTION, rounds_col.alias("rounds"), "score"
    )


def holdout_learning_curve(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    rounds: int = HOLDOUT_SETTINGS.rounds,
) -> DataFrame:
    """Compute the holdout model's error and score per boosting round to diagnose early stopping.

    Uses the model from :func:`boosted_trees_holdout`, training it first with ``rounds`` if it is missing from
    the workspace. The curve is saved with that run.
    """
    ws = Workspace(spark, workspace)
    run = ws.finished_run(boosted_trees_holdout, data_dir, rounds=rounds)
    labelled_df, holdout = _load_rows_and_holdout(
        MarketData(spark, data_dir),
        ws,
        columns.get_required_feature_sets(HOLDOUT_INPUTS),
    )
    return run.table(_LEARNING_CURVE_TABLE).write(
        diagnostics.holdout_curve(labelled_df, holdout, run.model())
    )


def boosted_trees_cross_validate(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run_name: str = "boosted_trees_cross_validate",
    rounds: int = FOLD_TREES.settings.rounds,
) -> DataFrame:
    """Cross-validate boosted trees on five purged folds and score the test period with the mean prediction."""
    learner = replace(FOLD_TREES, settings=replace(FOLD_TREES.settings, rounds=rounds))
    return _run_cross_validation(
        MarketData(spark, data_dir), Workspace(spark, workspace), run_name, learner
    )


def learning_curve(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    rounds: int = FOLD_TREES.settings.rounds,
) -> DataFrame:
    """Compute the fold models' train and validation error and score per boosting round to detect overfitting.

    Uses the models from :func:`boosted_trees_cross_validate`, training them first with ``rounds`` if they are
    missing from the workspace. The curve is saved with that run.
    """
    ws = Workspace(spark, workspace)
    run = ws.finished_run(boosted_trees_cross_validate, data_dir, rounds=rounds)
    labelled_df, folds = _load_rows_and_folds(
        MarketData(spark, data_dir), ws, FOLD_TREES
    )
    return run.table(_LEARNING_CURVE_TABLE).write(
        diagnostics.learning_curve(labelled_df, folds, _load_fold_models(run))
    )


def top_importances(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    rounds: int = FOLD_TREES.settings.rounds,
) -> DataFrame:
    """Return the top 20 features by median importance across the fold models used by :func:`learning_curve`."""
    run = Workspace(spark, workspace).finished_run(
        boosted_trees_cross_validate, data_dir, rounds=rounds
    )
    return diagnostics.top_importances(spark, _load_fold_models(run))


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run_name: str = "tune_boosted_trees",
    rounds: int = HOLDOUT_SETTINGS.rounds,
) -> DataFrame:
    """Tune tree hyperparameters on the purged holdout split with all feature sets, and test the best model."""
    ws = Workspace(spark, workspace)
    labelled_df, holdout = _load_rows_and_holdout(MarketData(spark, data_dir), ws, None)
    feature_cols = [name for name in double_columns(labelled_df) if name != TARGET]
    trials = [replace(trial, rounds=rounds) for trial in TUNING_TRIALS]
    return training.tune_trees(
        ws.run(run_name), labelled_df, feature_cols, trials, holdout
    )


def boosted_trees_by_asset(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run_name: str = "boosted_trees_by_asset",
    rounds: int = PER_ASSET_SETTINGS.rounds,
) -> DataFrame:
    """Train one tree model per listed asset from raw bars and score the test period per asset and overall."""
    data = MarketData(spark, data_dir)
    run = Workspace(spark, workspace).run(run_name)
    return _run_per_asset_training(run, _build_training_matrix(data), data, rounds)


def asset_learning_curves(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    rounds: int = PER_ASSET_SETTINGS.rounds,
) -> DataFrame:
    """Compute each asset's train and test error and correlation per boosting round to detect overfitting.

    Uses the models from :func:`boosted_trees_by_asset`, training them first with ``rounds`` if they are missing
    from the workspace. The curves are saved with that run.
    """
    data = MarketData(spark, data_dir)
    run = Workspace(spark, workspace).run(boosted_trees_by_asset.__name__)
    matrix_df = _build_training_matrix(data)
    if not run.is_finished():
        _run_per_asset_training(run, matrix_df, data, rounds)
    return run.table(_LEARNING_CURVE_TABLE).write(
        diagnostics.asset_curves(matrix_df, run.model())
    )


def compare_feature_presets(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run_name: str = "preset",
    rounds: int = PER_ASSET_SETTINGS.rounds,
) -> DataFrame:
    """Train the per-asset models on 34, 42 and 52 features and compare their test scores."""
    data = MarketData(spark, data_dir)
    ws = Workspace(spark, workspace)
    matrix_df = _build_training_matrix(data)
    settings = replace(PER_ASSET_SETTINGS, rounds=rounds)

    def evaluate_preset(inputs: Sequence[str]) -> tuple:
        run = ws.run(f"{run_name}_{len(inputs)}")
        training.train_per_asset(run, matrix_df, data.assets(), inputs, settings)
        record = run.record()
        return (
            len(inputs),
            record["n_models"],
            record["n_train"],
            record["n_test"],
            record["scores"]["test"],
        )

    schema = (
        "n_inputs int, n_models bigint, n_train bigint, n_test bigint, score double"
    )
    # One preset saturates the cluster, so run them sequentially and hold only one preset's training sets at a time.
    return create_small_df(spark, map(evaluate_preset, columns.INPUT_PRESETS), schema)


def ols_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-asset OLS baseline on the first half of the supplemental period and test it on the rest."""
    bars_df = MarketData(spark, data_dir).supplemental_bars()
    return baselines.ols_by_asset(bars_df, baselines.get_time_midpoint(bars_df))


def ols_multi_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an OLS baseline for the two highest-weighted assets with bars, regressing each on the features of both."""
    data = MarketData(spark, data_dir)
    bars_df = data.supplemental_bars()
    top_assets = top_assets_by_weight(
        data.assets().join(bars_df.select(ASSET).distinct(), ASSET, "left_semi"), 2
    )
    if len(top_assets) < 2:
        return create_small_df(spark, [], _SCORED_SCHEMA)
    return baselines.ols_multi_asset(
        bars_df, top_assets, baselines.get_time_midpoint(bars_df)
    )


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict and score the supplemental bars with any type of model or run saved in ``model_dir``.

    Defaults to the model from :func:`ridge_holdout`, training it first if it is missing from the workspace.
    Features are computed incrementally from the feature store, so the new bars need no warm-up period.
    """
    data = MarketData(spark, data_dir)
    ws = Workspace(spark, workspace)
    model = ws.model(model_dir, ridge_holdout, data_dir)
    if model is None:
        return create_small_df(spark, [], _SCORED_SCHEMA)
    predictions_df = model.predict(
        _build_supplemental_inputs(data, ws, model.inputs)
    ).select(*KEY, TARGET, PREDICTION)
    return _save_and_score(predictions_df, ws.table("delivery_predictions"), data)


def score_saved_asset_models(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model_dir: str | None = None,
    rounds: int = PER_ASSET_SETTINGS.rounds,
) -> DataFrame:
    """Predict and score the supplemental bars with the per-asset models saved in ``model_dir``.

    Defaults to the models from :func:`boosted_trees_by_asset`, training them first with ``rounds`` if they are
    missing from the workspace. ``scored`` is false for bars whose asset has no model.
    """
    data = MarketData(spark, data_dir)
    ws = Workspace(spark, workspace)
    model = ws.model(model_dir, boosted_trees_by_asset, data_dir, rounds=rounds)
    predictions_df = model.predict(_build_supplemental_inputs(data, ws, model.inputs))
    predictions_df = predictions_df.select(
        *KEY, TARGET, F.isnotnull(PREDICTION).alias("scored"), PREDICTION
    )
    return _save_and_score(
        predictions_df, ws.table("delivery_predictions_by_asset"), data
    )


def score_saved_ensemble(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    run_dir: str | None = None,
    rounds: int = FOLD_TREES.settings.rounds,
) -> DataFrame:
    """Predict the supplemental bars with each fold model saved in ``run_dir``, and score the mean prediction.

    Defaults to the models from :func:`boosted_trees_cross_validate`, training them first with ``rounds`` if they
    are missing from the workspace. Folds skipped by the run have null predictions.
    """
    data = MarketData(spark, data_dir)
    ws = Workspace(spark, workspace)
    model = ws.model(run_dir, boosted_trees_cross_validate, data_dir, rounds=rounds)
    fold_fields = ", ".join(
        f"fold_{fold_index} double" for fold_index in range(FoldLayout.folds)
    )
    schema = f"asset_id bigint, ts bigint, target double, n_models int, {fold_fields}, prediction double"
    result_df = create_small_df(spark, [], schema)
    if model is not None:
        if not isinstance(model, FoldMean):
            raise ValueError(f"{run_dir} is not the run of a cross-validation")
        predictions_df = model.predict_with_folds(
            _build_supplemental_inputs(data, ws, model.inputs)
        )
        predictions_df = predictions_df.select(
            *KEY,
            TARGET,
            F.lit(len(model.folds)).alias("n_models"),
            *model.folds,
            PREDICTION,
        )
        result_df = result_df.unionByName(predictions_df, allowMissingColumns=True)
    return _save_and_score(result_df, ws.table("delivery_predictions_by_fold"), data)


def _build_supplemental_inputs(
    data: MarketData, ws: Workspace, inputs: Sequence[str]
) -> DataFrame:
    """Compute features for the supplemental bars over the merged history, resuming from the feature store."""
    names = columns.get_required_feature_sets(inputs)
    on_demand_sets = (
        []
        if set(columns.MOVING_AVERAGE_COLUMNS).isdisjoint(inputs)
        else [_AVERAGES_SET]
    )
    return ws.built_store(data, names).preview(
        data.supplemental_bars(), data.assets(), names, on_demand_sets
    )


def _save_and_score(
    predictions_df: DataFrame, table: Table, data: MarketData
) -> DataFrame:
    saved_df = table.write(predictions_df)
    score = weighted_correlation(join_weights(saved_df, data.assets())).first()["score"]
    return saved_df.withColumn("score", F.lit(score).cast("double"))


def _load_fold_models(run: Run) -> list[TreeModel]:
    model = run.model()
    return list(model.folds.values()) if model else []


def _run_holdout(
    data: MarketData, ws: Workspace, run_name: str, learner: Learner
) -> DataFrame:
    labelled_df, holdout = _load_rows_and_holdout(
        data, ws, columns.get_required_feature_sets(learner.inputs)
    )
    return training.train_on_holdout(ws.run(run_name), labelled_df, learner, holdout)


def _run_cross_validation(
    data: MarketData, ws: Workspace, run_name: str, learner: Learner
) -> DataFrame:
    labelled_df, folds = _load_rows_and_folds(data, ws, learner)
    return training.cross_validate(ws.run(run_name), labelled_df, learner, folds)


def _load_rows_and_holdout(
    data: MarketData, ws: Workspace, names: list[str] | None
) -> tuple[DataFrame, Holdout]:
    store = ws.built_store(data, names)
    holdout = HoldoutSplitter(filter_labelled(store.load([BASE_SET]))).purge_minutes()
    return filter_labelled(store.load(names and [BASE_SET, *names])), holdout


def _load_rows_and_folds(
    data: MarketData, ws: Workspace, learner: Learner
) -> tuple[DataFrame, list[Fold]]:
    names = columns.get_required_feature_sets(learner.inputs)
    store = ws.built_store(data, names)
    timeline = Timeline(filter_training_period(filter_labelled(store.load([BASE_SET]))))
    layout = FoldLayout.purged()
    return filter_labelled(store.load([BASE_SET, *names])), timeline.folds(layout)


def _run_per_asset_training(
    run: Run, matrix_df: DataFrame, data: MarketData, rounds: int
) -> DataFrame:
    settings = replace(PER_ASSET_SETTINGS, rounds=rounds)
    return training.train_per_asset(
        run, matrix_df, data.assets(), columns.MODEL_INPUTS, settings
    )


def _build_training_matrix(data: MarketData) -> DataFrame:
    bars_df = staged_in_slices(
        data.finite("minute_bars").dropna(subset=list(KEY)),
        new_scratch_path(data.spark, "bars"),
    )
    matrix_df = sets.drop_internal_columns(
        sets.build_model_matrix(bars_df, data.assets())
    )
    return materialize_by_asset(
        filter_listed_assets(filter_labelled(matrix_df), data.assets())
    )
