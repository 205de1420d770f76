"""An ensemble of cross-validation fold models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.models.base import Model
from barloom.models.trees import TreeModel, add_model_predictions
from barloom.schema import PREDICTION


@dataclass(frozen=True)
class FoldMean:
    """An unweighted average of named models with the same inputs. It is persisted as the run that trained them."""

    folds: Mapping[str, Model]

    @property
    def inputs(self) -> Sequence[str]:
        """The input columns shared by all fold models."""
        return next(iter(self.folds.values())).inputs

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the mean of the fold predictions as ``prediction``."""
        return self.predict_with_folds(df).drop(*self.folds)

    def predict_with_folds(self, df: DataFrame) -> DataFrame:
        """Add a prediction column named after each fold, and their mean as ``prediction``."""
        if all(isinstance(model, TreeModel) for model in self.folds.values()):
            df = add_model_predictions(self.folds, df)
        else:
            for name, model in self.folds.items():
                df = model.predict(df).withColumnRenamed(PREDICTION, name)
        return df.withColumn(PREDICTION, sum(map(F.col, self.folds)) / len(self.folds))
