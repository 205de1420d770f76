"""Per-asset gradient-boosted tree models.

Large assets are trained jointly in shared passes, each across many tasks, so data skew is not a bottleneck.
Models are stored in a table with one row per asset, which scales to any number of assets. Scoring broadcasts that
table and evaluates the trees on batches of bars. If the table is too large to broadcast, it is joined to the bars.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barloom.functions.numeric import all_present
from barloom.models import joint
from barloom.models.base import MODEL_FILE, validate_input_columns
from barloom.models.boosting import (
    FEATURES,
    Trees,
    TreeSettings,
    fit_boosted_trees,
    training_set,
    plan_training_partitions,
)
from barloom.models.trees import ROWS_IN_TRAINING
from barloom.operators.joins import join_lookup, materialize_if_small, is_held
from barloom.runtime import (
    materialize,
    run_concurrently,
    new_scratch_path,
    create_small_df,
)
from barloom.schema import ASSET, KEY, PREDICTION, TARGET
from barloom.sources.files import Folder

PER_ASSET_SETTINGS = TreeSettings(rounds=50, max_leaves=8, row_share=0.5)

# Number of models to fit before writing them out and releasing them from memory.
MODELS_AT_ONCE = 128

_MODEL_TABLE_SCHEMA = f"{ASSET} bigint, _fills array<double>, _split_inputs array<int>, _thresholds array<double>, _leaves array<double>"
_PARTITION_COLUMN = "_folder"
_NUM_STORAGE_PARTITIONS = 1024
_BROADCAST_BYTES = 32 << 20

# Inputs have high cardinality, so Parquet would build a dictionary for each column and file only to discard it.
_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


def materialize_by_asset(rows: DataFrame) -> DataFrame:
    """Materialize rows partitioned by asset bucket for cheap per-asset reads. Multiple fits can reuse the result."""
    bucketed_df = rows.withColumn(
        _PARTITION_COLUMN, F.pmod(ASSET, F.lit(_NUM_STORAGE_PARTITIONS))
    )
    return materialize(
        bucketed_df.sortWithinPartitions(_PARTITION_COLUMN, *KEY),
        [_PARTITION_COLUMN],
        None,
        _WRITE_OPTIONS,
    )


@dataclass(frozen=True)
class PerAssetModel:
    """A ``table`` of each asset's flattened trees and the training means used to impute its null inputs."""

    inputs: Sequence[str]
    rounds: int
    depth: int
    table: DataFrame

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        inputs: Sequence[str],
        settings: TreeSettings = PER_ASSET_SETTINGS,
    ) -> "PerAssetModel":
        """Train on the rows that have a label and all inputs. Assets with no such rows get no model.

        The rows are materialized first, unless they come from :func:`materialize_by_asset`. Large assets are trained
        jointly. The rest are trained with Spark ML, in batches if their combined size exceeds ``ROWS_IN_TRAINING``.
        """
        spark = rows.sparkSession
        path = new_scratch_path(rows.sparkSession, "models")
        complete_df = rows.filter(all_present([*inputs, TARGET]))
        if _PARTITION_COLUMN not in rows.columns:
            complete_df = materialize_by_asset(
                complete_df.select(*dict.fromkeys([*KEY, TARGET, *inputs]))
            )
        means = F.expr(f"array({', '.join(f'avg(`{name}`)' for name in inputs)})")
        assets = (
            complete_df.groupBy(_PARTITION_COLUMN, ASSET)
            .agg(F.count("*").alias("n_rows"), means)
            .toLocalIterator()
        )
        features_df = complete_df.select(
            *KEY,
            TARGET,
            F.array(*inputs).cast("array<double>").alias(FEATURES),
            _PARTITION_COLUMN,
        )

        def fit_asset(asset: Row) -> tuple:
            with training_set(
                features_df.filter(_build_asset_training_set(asset).condition),
                asset.n_rows,
            ) as train_df:
                return _to_model_row(asset, fit_boosted_trees(train_df, settings)[0])

        while True:
            small_assets, large_assets = [], []
            for asset in islice(assets, MODELS_AT_ONCE):
                (
                    large_assets
                    if joint.supports_joint_training(
                        _build_asset_training_set(asset).tasks, settings
                    )
                    else small_assets
                ).append(asset)
            model_rows = [
                model
                for batch in _batch_assets_by_size(small_assets)
                for model in run_concurrently(spark, fit_asset, batch)
            ]
            if large_assets:
                model_rows += map(
                    _to_model_row,
                    large_assets,
                    joint.fit_jointly(
                        features_df,
                        list(map(_build_asset_training_set, large_assets)),
                        settings,
                    ),
                )
            create_small_df(spark, model_rows, _MODEL_TABLE_SCHEMA).coalesce(
                1
            ).write.parquet(path, "append")
            if len(model_rows) < MODELS_AT_ONCE:
                break
        return cls(
            list(inputs),
            settings.rounds,
            settings.depth,
            spark.read.schema(_MODEL_TABLE_SCHEMA).parquet(path),
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, which is finite even for null inputs and null for assets without a model."""
        validate_input_columns(rows, self.inputs)
        if is_held(self._lookup):
            return rows.select("*", self._batch_prediction().alias(PREDICTION))
        prediction_sql = (
            f"aggregate({self._contributions()}, 0D, (total, step) -> total + step)"
        )
        return self._with_trees(rows).selectExpr(
            *(f"`{name}`" for name in rows.columns), f"{prediction_sql} AS {PREDICTION}"
        )

    def predict_each_round(self, rows: DataFrame) -> DataFrame:
        """Return the cumulative ``prediction`` per row and 1-based ``round_no``, omitting assets without a model."""
        validate_input_columns(rows, self.inputs)
        accumulate_sql = (
            "(totals, step) -> array_append(totals, element_at(totals, -1) + step)"
        )
        running_totals = F.expr(
            f"aggregate({self._contributions()}, array(0D), {accumulate_sql})"
        )
        staged_predictions = F.posexplode(running_totals).alias("round_no", PREDICTION)
        return (
            self._with_trees(rows)
            .select(*rows.columns, staged_predictions)
            .filter(F.col("round_no") > 0)
        )

    def save(self, folder: Folder) -> None:
        """Write the model table as Parquet and the metadata, including the input order, as JSON."""
        self.table.write.parquet(folder / "assets")
        metadata = {
            "inputs": list(self.inputs),
            "rounds": self.rounds,
            "depth": self.depth,
        }
        folder.create_json(MODEL_FILE, {"kind": "per_asset", **metadata})

    @classmethod
    def restore(cls, folder: Folder, metadata: dict) -> "PerAssetModel":
        """Load the model from its folder and saved metadata."""
        return cls(
            **metadata,
            table=folder.spark.read.schema(_MODEL_TABLE_SCHEMA).parquet(
                folder / "assets"
            ),
        )

    @property
    def _broadcast_rows(self) -> int:
        return _BROADCAST_BYTES // (
            8 * len(self.inputs) + 20 * self.rounds * 2**self.depth
        )

    @cached_property
    def _lookup(self) -> DataFrame:
        return materialize_if_small(self.table, self._broadcast_rows)

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.table.sparkSession.sparkContext.broadcast(
            _Ensembles.of(self._lookup.toArrow())
        )

    def _batch_prediction(self) -> Column:
        ensembles = self._broadcast
        rounds = self.rounds
        depth = self.depth

        @F.arrow_udf("double")
        def predict_batch(assets: pa.Array, *inputs: pa.Array) -> pa.Array:
            return ensembles.value.predict(assets, inputs, rounds, depth)

        return predict_batch(
            ASSET, *(F.expr(f"double(`{name}`)") for name in self.inputs)
        )

    def _with_trees(self, rows: DataFrame) -> DataFrame:
        return join_lookup(
            rows, self._lookup, [ASSET], broadcast_rows=self._broadcast_rows
        )

    def _contributions(self) -> str:
        """Build the SQL for a row's array of per-tree contributions; see :class:`barloom.models.boosting.Trees`."""
        n_splits = 2**self.depth - 1
        goes_left = f"bar[_split_inputs[tree * {n_splits} + node]] <= _thresholds[tree * {n_splits} + node]"
        leaf_node = f"aggregate(sequence(1, {self.depth}), 0, (node, level) -> 2 * node + if({goes_left}, 1, 2))"
        leaf_value = f"_leaves[tree * {n_splits + 1} + {leaf_node} - {n_splits}]"
        contributions = (
            f"transform(sequence(0, {self.rounds - 1}), tree -> {leaf_value})"
        )
        imputed = f"zip_with(array({', '.join(f'`{name}`' for name in self.inputs)}), _fills, (x, fill) -> nvl(x, fill))"
        # The outer transform only binds the imputed vector to a variable, so that it is evaluated once per row.
        return f"if(_leaves IS NULL, NULL, transform(array({imputed}), bar -> {contributions})[0])"


class _Ensembles(NamedTuple):
    """The model table's columns as flattened NumPy arrays, sorted by asset."""

    assets: np.ndarray
    fills: np.ndarray
    split_inputs: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Ensembles":
        table = table.drop_null().sort_by(ASSET)
        arrays = (
            table[f"_{name}"].combine_chunks().flatten().to_numpy()
            for name in cls._fields[1:]
        )
        return cls(table[ASSET].to_numpy(), *arrays)

    def predict(
        self, assets: pa.Array, inputs: Sequence[pa.Array], rounds: int, depth: int
    ) -> pa.Array:
        """Return the sum of the asset's tree outputs for each bar, or null if the asset has no model."""
        if not len(self.assets):
            return pa.nulls(len(assets), pa.float64())
        asset_ids = assets.fill_null(0).to_numpy()
        n_splits = 2**depth - 1
        model_indices = np.searchsorted(self.assets[:-1], asset_ids)
        has_model = (self.assets[model_indices] == asset_ids) & np.asarray(
            assets.is_valid()
        )
        features = self.fills.reshape(-1, len(inputs))[model_indices]
        for imputed, column in zip(features.T, inputs, strict=True):
            np.copyto(imputed, np.asarray(column), where=np.asarray(column.is_valid()))
        row_offsets = np.arange(len(asset_ids)) * len(inputs)
        predictions = np.zeros(len(asset_ids))
        for round_index in range(rounds):
            tree_indices = model_indices * rounds + round_index
            roots, nodes = tree_indices * n_splits, 0
            for _ in range(depth):
                split_indices = roots + nodes
                values = features.take(
                    row_offsets + self.split_inputs.take(split_indices)
                )
                nodes = 2 * nodes + 2 - (values <= self.thresholds.take(split_indices))
            predictions += self.leaves.take(
                tree_indices * (n_splits + 1) + nodes - n_splits
            )
        return pa.array(predictions, mask=~has_model)


def _build_asset_training_set(asset: Row) -> joint.TrainingSet:
    partition_id, asset_id, n_rows, _ = asset
    condition = F.expr(f"{_PARTITION_COLUMN} = {partition_id} AND {ASSET} = {asset_id}")
    return joint.TrainingSet(
        condition, FEATURES, n_rows, *plan_training_partitions([n_rows])
    )


def _to_model_row(asset: Row, trees: Trees) -> tuple:
    _, asset_id, _, fill_values = asset
    return (
        asset_id,
        fill_values,
        trees.split_inputs.ravel(),
        trees.thresholds.ravel(),
        trees.leaves.ravel(),
    )


def _batch_assets_by_size(assets: Iterable[Row]) -> Iterator[list[Row]]:
    """Yield batches of similarly sized assets. Only a single-asset batch can exceed ``ROWS_IN_TRAINING`` rows."""
    batch = []
    for asset in sorted(assets, key=lambda asset: -asset.n_rows):
        if (
            batch
            and sum(member.n_rows for member in [*batch, asset]) > ROWS_IN_TRAINING
        ):
            yield batch
            batch = []
        batch.append(asset)
    yield batch
