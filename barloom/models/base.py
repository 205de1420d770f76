"""Interfaces and input validation shared by all models."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame

from barloom.operators.splits import Fold, Holdout
from barloom.sources.files import Folder

# Metadata file of a saved model. It is written last, so it also acts as the success marker.
MODEL_FILE = "model.json"


class Model(Protocol):
    """A fitted model, including any state learned from its input features."""

    inputs: Sequence[str]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column. Input columns are resolved by name and may contain nulls."""


class SavableModel(Model, Protocol):
    """A model produced by a learner, which can be saved."""

    def save(self, folder: Folder) -> None:
        """Write the model to a new directory."""


class Learner(Protocol):
    """A training algorithm that fits models."""

    inputs: Sequence[str]

    def describe(self) -> dict:
        """Return the learner's settings for the run metadata."""

    def fit(
        self, df: DataFrame, splits: Sequence[Fold | Holdout]
    ) -> list[SavableModel | None]:
        """Fit one model per split of the labelled rows, returning None for splits with no training bars."""


def validate_input_columns(df: DataFrame, inputs: Sequence[str]) -> None:
    """Raise ``ValueError`` if any column the model was trained on is missing."""
    missing = [name for name in inputs if name not in df.columns]
    if missing:
        raise ValueError(f"missing model inputs: {', '.join(missing)}")
