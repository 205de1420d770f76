"""Spark runtime utilities: session setup, shared scratch storage and concurrent job submission."""

import tempfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These settings do not affect results, so the library also works with a caller-provided session.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One micro-batch of features generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column operation makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_folders_by_session: dict[SparkSession, list[Folder]] = defaultdict(list)


def get_session(
    app_name: str = "barloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with ``settings`` overriding :data:`SESSION_DEFAULTS`."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may go without one; it gets a temporary folder that ends with the
    process. Spark's own checkpoints are pointed at the same place unless they already have a home.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _local_temp_dir().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder, valid until :func:`release_scratch` is called."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    _scratch_folders_by_session[spark].append(shared_folder)
    return shared_folder / shared_folder.new_name(purpose)


def release_scratch(spark: SparkSession) -> None:
    """Delete the scratch folders created by this session. Results not yet read or saved are lost."""
    for folder in _scratch_folders_by_session.pop(spark, []):
        folder.discard_all_own()


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    path: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in a scratch folder, and read them back.

    This truncates the lineage in a way that survives executor loss, and downstream reads still
    get column pruning and predicate pushdown. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "stage")
    rows.write.options(**options or {}).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def hash_repartition(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition a DataFrame that is small in bytes but expensive to process.

    The partition count is explicit because adaptive query execution (AQE) sizes partitions by bytes
    and would otherwise coalesce them into a few slow tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
        spark.conf.get("spark.sql.shuffle.partitions"),
    )
    return rows.repartition(
        max(int(shuffle_partitions), spark.sparkContext.defaultParallelism), *keys
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, raising ``ValueError`` if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return collected


def create_small_df(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so its size is known and reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    rows = [dict(zip(struct.names, record, strict=True)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 16,
) -> list[Result]:
    """Apply ``work`` to each item in a thread pool, so that independent Spark jobs share the cluster."""
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        return [future.result() for future in futures]


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="barloom-", ignore_cleanup_errors=True)
