"""Checkpointing of intermediate tables to shared storage, so that jobs can recover from executor loss."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barloom.runtime import new_scratch_path, get_shared_folder
from barloom.sources.files import Folder

Step = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"

# Spark config is session-wide, so steps that override it must not run concurrently.
_session_lock = threading.Lock()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet, in scratch space by default, and read the result back.

    Eager shuffle cleanup is enabled for the write, so a job's peak disk usage is that of its largest step.
    Automatic broadcast joins are limited to those AQE picks from runtime statistics, because the compressed size of
    a file with many duplicates is no guide to its size in memory. Joins outside a step use a merge hint for the same reason.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with _session_lock:
        original_conf = {
            name: spark.conf.get(name)
            for name in (
                _SHUFFLE_CLEANUP_CONF,
                _BROADCAST_THRESHOLD_CONF,
                _AQE_BROADCAST_THRESHOLD_CONF,
            )
        }
        threshold = (
            original_conf[_AQE_BROADCAST_THRESHOLD_CONF]
            or original_conf[_BROADCAST_THRESHOLD_CONF]
        )
        _apply_conf(
            spark,
            {
                _SHUFFLE_CLEANUP_CONF: "true",
                _BROADCAST_THRESHOLD_CONF: "-1",
                _AQE_BROADCAST_THRESHOLD_CONF: threshold,
            },
        )
        try:
            rows.write.parquet(path, compression="zstd")
        finally:
            _apply_conf(spark, original_conf)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def steps(spark: SparkSession) -> Iterator[Step]:
    """Yield a function like :func:`store` whose tables are deleted when the ``with`` block exits."""
    folder = Folder(spark, get_shared_folder(spark))
    try:
        yield lambda rows: store(rows, folder / folder.new_name("step"))
    finally:
        folder.discard_all_own()


def _apply_conf(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
