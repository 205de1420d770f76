"""Storage layout for job outputs."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from barloom.features.store import FeatureSet, FeatureStore
from barloom.models.base import Model
from barloom.models.runs import Run, load_model
from barloom.runtime import new_scratch_path
from barloom.sources.market import MarketData
from barloom.sources.table import Table


class Workspace:
    """A root folder for a feature store, tables, training runs and streams, reused by all jobs that share it."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or new_scratch_path(spark, "workspace")

    def table(self, name: str) -> Table:
        """Return a handle to the named table."""
        return Table(self.spark, f"{self.path}/tables/{name}")

    def run(self, name: str) -> Run:
        """Return a handle to the named training run."""
        return Run(self.spark, f"{self.path}/runs", name)

    def finished_run(
        self, job: Callable[..., DataFrame], data_dir: str, **options: object
    ) -> Run:
        """Return the run named after ``job``, first running the job with ``options`` if that run has not finished."""
        run = self.run(job.__name__)
        if not run.is_finished():
            job(self.spark, data_dir, workspace=self.path, run_name=run.name, **options)
        return run

    def model(
        self,
        path: str | None,
        job: Callable[..., DataFrame],
        data_dir: str,
        **options: object,
    ) -> Model | None:
        """Load the model from a model or run ``path`` if given, otherwise from the job's :meth:`finished_run`."""
        return (
            load_model(self.spark, path)
            if path
            else self.finished_run(job, data_dir, **options).model()
        )

    def stream_path(self, name: str) -> str:
        """Return the folder path for the named streaming job."""
        return f"{self.path}/streams/{name}"

    def store(self, custom_sets: Sequence[FeatureSet] = ()) -> FeatureStore:
        """Return the feature store without building any feature sets."""
        return FeatureStore(self.spark, f"{self.path}/features", custom_sets)

    def built_store(
        self,
        data: MarketData,
        set_names: Collection[str] | None = None,
        force: Collection[str] = (),
    ) -> FeatureStore:
        """Return the feature store after building any missing sets in ``set_names`` (default: all sets)."""
        store = self.store()
        store.build(
            data.finite("minute_bars"), data.assets(), set_names, force, has_copies=True
        )
        return store
