"""A single gradient-boosted tree model pooled across all assets.

The asset is a categorical feature, target-encoded as its mean training label. A regression tree would order
the categories that way anyway, and the encoding works for any cardinality.
"""

from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from functools import partial
from operator import call

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.functions.numeric import clamped_mean
from barloom.models import joint
from barloom.models.base import MODEL_FILE, validate_input_columns
from barloom.models.boosting import (
    FEATURES,
    Trees,
    TreeSettings,
    dealt,
    plan_training_partitions,
)
from barloom.models.continuation import boost_trials
from barloom.operators.cleaning import melt
from barloom.operators.joins import join_lookup, materialize_if_small, is_held
from barloom.operators.moments import MOMENT_SCHEMA, MOMENTS
from barloom.operators.splits import Fold, Holdout, Span, tag_spans
from barloom.runtime import materialize, run_concurrently
from barloom.schema import ASSET, KEY, PREDICTION, TARGET, WEIGHT
from barloom.sources.files import Folder

# Target encoding smoothing: each asset's mean label includes this many pseudo-observations at the global mean.
PRIOR_BARS = 10

# Spark ML caches a few hundred bytes per training bar during a fit, and spills to disk when memory runs out.
ROWS_IN_TRAINING = 16_000_000

_ASSET_LABEL = "_asset_label"
_PREDICT_BATCH_ROWS = 256


@dataclass(frozen=True)
class Encoding:
    """Encodes bars as feature vectors: the asset's mean label, then the numeric columns. ``fills`` impute nulls."""

    numbers: Sequence[str]
    fills: Sequence[float]
    asset_labels: DataFrame

    @classmethod
    def learn(
        cls, rows: DataFrame, numbers: Sequence[str], spans: Sequence[Span]
    ) -> dict[int, tuple["Encoding", int]]:
        """Fit an encoding on each non-empty span and return ``(encoding, row count)`` keyed by span index."""
        tagged_df = tag_spans(
            rows, [(span, (index,)) for index, span in enumerate(spans)], "_span int"
        )
        grouped = melt(tagged_df, [TARGET, *numbers], ["_span"]).groupBy(
            "_span", "place"
        )
        means, row_counts = {}, {}
        for span_index, _, mean, n_rows in sorted(
            grouped.agg(clamped_mean("value"), F.count("*")).collect()
        ):
            means.setdefault(span_index, []).append(mean or 0.0)
            row_counts[span_index] = n_rows
        totals_df = materialize(
            tagged_df.groupBy("_span", ASSET).agg(
                F.sum(TARGET).alias("total"), F.count("*").alias("n")
            )
        )

        def build_encoding(span_index: int) -> tuple["Encoding", int]:
            smoothed_mean = (F.col("total") + PRIOR_BARS * means[span_index][0]) / (
                F.col("n") + PRIOR_BARS
            )
            labels_df = totals_df.where(F.col("_span") == span_index).select(
                ASSET, smoothed_mean.alias(_ASSET_LABEL)
            )
            return (
                cls(list(numbers), means[span_index], materialize_if_small(labels_df)),
                row_counts[span_index],
            )

        return dict(
            zip(
                means,
                run_concurrently(rows.sparkSession, build_encoding, means),
                strict=True,
            )
        )

    def apply(self, rows: DataFrame, output: str = FEATURES) -> DataFrame:
        """Add the feature vector as an array column."""
        validate_input_columns(rows, [ASSET, *self.numbers])
        column_fills = zip([_ASSET_LABEL, *self.numbers], self.fills, strict=True)
        imputed_sql = ", ".join(
            f"coalesce(`{name}`, {fill!r}D)" for name, fill in column_fills
        )
        return join_lookup(rows, self.asset_labels, [ASSET]).select(
            *rows.columns, F.expr(f"array({imputed_sql})").alias(output)
        )


@dataclass(frozen=True)
class TreeModel:
    """Boosted trees with the encoding that they were trained on.

    Only the first ``rounds`` trees are used for prediction. Any later trees were rejected by early stopping
    and are kept only for the learning curve.
    """

    encoding: Encoding
    trees: Trees
    rounds: int

    @property
    def inputs(self) -> list[str]:
        """The input columns in feature vector order."""
        return [ASSET, *self.encoding.numbers]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is finite even for null inputs and unseen assets."""
        return add_model_predictions({PREDICTION: self}, rows)

    def predict_each_round(self, rows: DataFrame) -> DataFrame:
        """Return the cumulative ``prediction`` for each input row and 1-based ``round_no``."""
        trees = self.trees

        @F.arrow_udf("array<double>")
        def predict_staged(vectors: pa.Array) -> pa.Array:
            totals = np.concatenate(
                [
                    contributions.cumsum(axis=1)
                    for contributions in _contributions(trees, vectors)
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(totals) + 1) * totals.shape[1], totals.ravel()
            )

        staged_predictions = F.posexplode(predict_staged(FEATURES)).alias(
            "round_no", PREDICTION
        )
        return (
            self.encoding.apply(rows)
            .select(*rows.columns, staged_predictions)
            .withColumn("round_no", F.col("round_no") + 1)
        )

    def moments_each_round(self, rows: DataFrame) -> DataFrame:
        """Return partial aggregates of :meth:`predict_each_round` against the label, per ``round_no`` and batch.

        Each row holds the moments weighted by ``weight``, plus ``n_rows`` and the unweighted ``squared_error`` of the
        ``n_pairs`` labelled rows. This avoids exploding the predictions into one row per bar and round.
        """
        trees = self.trees
        column_names = ["round_no", "n_rows", "n_pairs", "squared_error", *MOMENTS]
        schema = f"round_no int, n_rows bigint, n_pairs bigint, squared_error double, {MOMENT_SCHEMA}"
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                summaries = [
                    dict(zip(column_names, summary, strict=True))
                    for summary in _moments_per_round(trees, batch)
                ]
                yield pa.RecordBatch.from_pylist(summaries, arrow_schema)

        return (
            self.encoding.apply(rows)
            .select(FEATURES, TARGET, WEIGHT)
            .mapInArrow(summarize, schema)
        )

    def importances(self) -> dict[str, float]:
        """Return each input's share of the total split gain, or 0 if it is never used in a split."""
        active_trees = self.trees.first(self.rounds)
        gains = np.bincount(
            active_trees.split_inputs.ravel(),
            active_trees.gains.ravel(),
            len(self.inputs),
        )
        return dict(
            zip(self.inputs, (gains / (gains.sum() or 1.0)).tolist(), strict=True)
        )

    def save(self, folder: Folder) -> None:
        """Write the asset target encodings as Parquet, and the trees and fill values as JSON."""
        self.encoding.asset_labels.hint("rebalance").write.parquet(folder / "assets")
        metadata = {
            "numbers": self.encoding.numbers,
            "fills": self.encoding.fills,
            "rounds": self.rounds,
        }
        trees = {name: values.tolist() for name, values in self.trees._asdict().items()}
        folder.create_json(MODEL_FILE, {"kind": "trees", **metadata, "trees": trees})

    @classmethod
    def restore(cls, folder: Folder, metadata: dict) -> "TreeModel":
        """Load the model from its folder and saved metadata."""
        labels_df = folder.spark.read.schema(
            f"{ASSET} bigint, {_ASSET_LABEL} double"
        ).parquet(folder / "assets")
        trees = Trees(
            **{name: np.array(values) for name, values in metadata["trees"].items()}
        )
        return cls(
            Encoding(
                metadata["numbers"], metadata["fills"], materialize_if_small(labels_df)
            ),
            trees,
            metadata["rounds"],
        )


@dataclass(frozen=True)
class BoostedTrees:
    """Learner for pooled boosted trees on the asset and the numeric columns ``numbers``."""

    numbers: Sequence[str]
    settings: TreeSettings = TreeSettings()

    @property
    def inputs(self) -> list[str]:
        """The input columns in feature vector order."""
        return [ASSET, *self.numbers]

    def describe(self) -> dict:
        """Return the learner name and hyperparameters."""
        return {"learner": "boosted_trees", **asdict(self.settings)}

    def fit(
        self, rows: DataFrame, splits: Sequence[Fold | Holdout]
    ) -> list[TreeModel | None]:
        """Run one distributed fit per split."""
        return [
            models[0] if models else None
            for models in fit_trials(rows, self.numbers, splits, [self.settings])
        ]


def fit_trials(
    rows: DataFrame,
    numbers: Sequence[str],
    splits: Sequence[Fold | Holdout],
    trials: Sequence[TreeSettings],
) -> list[list[TreeModel]]:
    """Fit one model per trial for each split. A split with no training bars gets an empty list.

    The rows are scanned several times, so they should be materialized. Large splits with a fixed number of rounds
    are trained jointly, without shuffling their inputs. The rest filter their training bars from a shared shuffled
    copy, with concurrency limited if their combined size would exceed ``ROWS_IN_TRAINING``.
    """
    if not splits:
        return []
    spark, rows = rows.sparkSession, rows.select(*KEY, TARGET, *numbers)
    spans = [split.train for split in splits]
    encodings = Encoding.learn(
        rows.where(_enclosing_span(spans).contains()), numbers, spans
    )
    row_counts = {index: n_rows for index, (_, n_rows) in encodings.items()}
    partition_counts = dict(
        zip(
            row_counts, plan_training_partitions(list(row_counts.values())), strict=True
        )
    )

    def fit_split(shared_df: DataFrame, index: int) -> list[TreeModel]:
        encoding, n_rows = encodings[index]
        features_df = encoding.apply(shared_df.where(spans[index].contains()))
        valid_df = encoding.apply(rows.where(splits[index].valid.contains()))
        # An asset lookup too large to broadcast needs a shuffle join, after which the rows must be repartitioned.
        is_broadcast = is_held(encoding.asset_labels)
        with (
            nullcontext(features_df)
            if is_broadcast
            else dealt(
                features_df.select(*KEY, FEATURES, TARGET), partition_counts[index]
            )
        ) as train_df:
            return [
                TreeModel(encoding, *fitted)
                for fitted in boost_trials(train_df, n_rows, trials, valid_df)
            ]

    def fit_splits_with_shared_shuffle(n_partitions: int) -> dict[int, list[TreeModel]]:
        indices = [
            index
            for index in partition_counts
            if partition_counts[index] == n_partitions
        ]
        max_concurrency = max(
            ROWS_IN_TRAINING // max(row_counts[index] for index in indices), 1
        )
        with dealt(
            rows.where(_enclosing_span([spans[index] for index in indices]).contains()),
            n_partitions,
        ) as shared_df:
            return dict(
                zip(
                    indices,
                    run_concurrently(
                        spark, partial(fit_split, shared_df), indices, max_concurrency
                    ),
                    strict=True,
                )
            )

    def fit_splits_jointly(indices: list[int]) -> dict[int, list[TreeModel]]:
        features_df, train_sets = rows, []
        for index in indices:
            train_sets.append(
                joint.TrainingSet(
                    spans[index].contains(),
                    f"_vector_{index}",
                    row_counts[index],
                    partition_counts[index],
                )
            )
            features_df = encodings[index][0].apply(features_df, train_sets[-1].vector)
        features_df = features_df.select(
            *KEY, TARGET, *(train_set.vector for train_set in train_sets)
        )
        trees_by_trial = [
            joint.fit_jointly(features_df, train_sets, settings) for settings in trials
        ]
        return {
            index: [
                TreeModel(encodings[index][0], trees, len(trees.leaves))
                for trees in split_trees
            ]
            for index, *split_trees in zip(indices, *trees_by_trial, strict=True)
        }

    broadcast_indices = [
        index
        for index, (encoding, _) in encodings.items()
        if is_held(encoding.asset_labels)
    ]
    joint_indices = [
        index
        for index in broadcast_indices
        if all(
            joint.supports_joint_training(partition_counts[index], settings)
            for settings in trials
        )
    ]
    fit_jobs = [
        partial(fit_splits_with_shared_shuffle, n_partitions)
        for n_partitions in {
            partition_counts[index]
            for index in partition_counts
            if index not in joint_indices
        }
    ]
    fit_jobs += [partial(fit_splits_jointly, joint_indices)] if joint_indices else []
    models = ChainMap(*run_concurrently(spark, call, fit_jobs))
    return [models.get(index, []) for index in range(len(splits))]


def add_model_predictions(
    models: Mapping[str, TreeModel], rows: DataFrame
) -> DataFrame:
    """Add one prediction column per model, named by its key, in a single vectorized pass."""

    def build_prediction_column(name: str, trees: Trees) -> Column:
        @F.arrow_udf("double")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        contributions.sum(axis=1)
                        for contributions in _contributions(trees, vectors)
                    ]
                )
            )

        return predict_batch(name)

    for name, model in models.items():
        rows = model.encoding.apply(rows, name)
    return rows.withColumns(
        {
            name: build_prediction_column(name, model.trees.first(model.rounds))
            for name, model in models.items()
        }
    )


def _enclosing_span(spans: Sequence[Span]) -> Span:
    return Span(min(span.start for span in spans), max(span.stop for span in spans))


def _contributions(trees: Trees, vectors: pa.Array) -> Iterator[np.ndarray]:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    for start in range(0, len(matrix), _PREDICT_BATCH_ROWS):
        yield trees.contributions(matrix[start : start + _PREDICT_BATCH_ROWS])


def _moments_per_round(trees: Trees, batch: pa.RecordBatch) -> Iterator[tuple]:
    labels, weights = (
        batch[name].to_numpy(zero_copy_only=False) for name in (TARGET, WEIGHT)
    )
    has_label = np.isfinite(labels)
    vectors = batch[FEATURES].flatten().to_numpy().reshape(len(batch), -1)[has_label]
    labels, weights = labels[has_label], weights[has_label]
    scored_indices = np.flatnonzero(np.isfinite(weights) & (weights > 0))
    weights = weights[scored_indices].astype(float)
    total_weight = weights.sum()

    def center(values: np.ndarray) -> tuple[float | None, np.ndarray]:
        """Return the weighted mean and deviations, clipping the mean so that constant values deviate by exactly 0."""
        if not len(values):
            return None, values
        mean = np.clip(
            (weights * values).sum() / total_weight, values.min(), values.max()
        )
        return mean, values - mean

    mean_y, y = center(labels[scored_indices])
    weighted_y = weights * y
    syy = (weights * y * y).sum()
    for round_no, predictions in enumerate(trees.running_totals(vectors), 1):
        mean_x, x = center(predictions[scored_indices])
        moments = (
            len(scored_indices),
            total_weight,
            mean_x,
            mean_y,
            (weights * x * x).sum(),
            syy,
            (x * weighted_y).sum(),
        )
        yield round_no, len(batch), len(labels), np.square(
            predictions - labels
        ).sum(), *moments
