"""Storage for a training run's models, predictions and manifest in a named folder."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from barloom.models.base import MODEL_FILE, Model, SavableModel
from barloom.models.ensemble import FoldMean
from barloom.models.linear import LinearModel
from barloom.models.per_asset import PerAssetModel
from barloom.models.trees import TreeModel
from barloom.runtime import run_concurrently
from barloom.sources.files import Folder
from barloom.sources.table import ManifestLog, Table

MAIN_MODEL = "model"

_MODEL_CLASSES = {"linear": LinearModel, "trees": TreeModel, "per_asset": PerAssetModel}


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model of any kind from a folder.

    For a run folder, return the run's model. For a cross-validation run, that is an ensemble averaging
    the fold models, all of which must exist.
    """
    folder = Folder(spark, path)
    if folder.find(MODEL_FILE):
        metadata = folder.read_json(MODEL_FILE)
        return _MODEL_CLASSES[metadata.pop("kind")].restore(folder, metadata)
    model_dirs = (ManifestLog(folder).latest() or {}).get("models")
    if not model_dirs:
        raise FileNotFoundError(f"no complete model at {path}")
    models = {
        label: load_model(spark, folder / model_dir)
        for label, model_dir in model_dirs.items()
    }
    return models.get(MAIN_MODEL) or FoldMean(models)


class Run:
    """A training run stored at ``root/name``. Rerunning it publishes a new manifest that supersedes the old one."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        if not name.strip(".") or "/" in name:
            raise ValueError(
                f"a run's name must be usable as the name of a folder: {name!r}"
            )
        self.name = name
        self.folder = Folder(spark, f"{root}/{name}")
        self.predictions = self.table("predictions")
        self._records = ManifestLog(self.folder)

    def table(self, name: str) -> Table:
        """Return the named table in the run's folder."""
        return Table(self.folder.spark, self.folder / name)

    def publish(
        self,
        models: Mapping[str, SavableModel],
        inputs: Sequence[str],
        settings: dict,
        **results: object,
    ) -> None:
        """Save the models by label, then publish a manifest listing them with the inputs, settings and results."""
        model_dirs = {label: self.folder.new_name(label) for label in models}
        spark = self.folder.spark
        run_concurrently(
            spark,
            lambda label: models[label].save(
                Folder(spark, self.folder / model_dirs[label])
            ),
            models,
        )
        self._records.publish(
            {
                "name": self.name,
                "inputs": list(inputs),
                "settings": settings,
                "models": model_dirs,
                **results,
            }
        )

    def is_finished(self) -> bool:
        """Return whether the run has completed at least once."""
        return self._records.latest() is not None

    def record(self) -> dict:
        """Return the manifest of the latest completed run."""
        manifest = self._records.latest()
        if manifest is None:
            raise FileNotFoundError(f"no finished run at {self.folder.path}")
        return manifest

    def model(self) -> Model | None:
        """Load the run's model with :func:`load_model`, or return None if the run had no training data."""
        return (
            load_model(self.folder.spark, self.folder.path)
            if self.record()["models"]
            else None
        )

    def model_path(self, label: str = MAIN_MODEL) -> str | None:
        """Return the path of the model with this label, or None if the run had no training data for it."""
        model_dir = self.record()["models"].get(label)
        return model_dir and self.folder / model_dir
