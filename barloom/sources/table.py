"""Parquet tables with atomic commits, so interrupted or retried jobs never expose partial writes.

Data files are immutable. Each write stores its rows in a new subfolder and then commits a small
versioned manifest listing the table's current subfolders. Readers use the latest manifest, so they
always see a consistent snapshot. A table supports one writer at a time.

Bar tables are partitioned into periods of whole days, and the manifest maps each period to a subfolder.
Reads filtered by day list and open only the matching partitions, and upserts rewrite only the affected
ones (copy-on-write). Read overhead therefore does not grow with the number of upserts.
"""

import math
import uuid
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.functions.clock import epoch_day, epoch_period
from barloom.operators.blocks import BLOCK
from barloom.operators.cleaning import deduplicate_within_batches
from barloom.operators.selection import overlay
from barloom.operators.slices import PARTITION_ROWS, bars_per_day, choose_slice_layout
from barloom.runtime import collect_at_most
from barloom.schema import ASSET, DAY, KEY, MAX_DAYS, TS
from barloom.sources.files import Folder

# Target number of bars per file.
FILE_ROWS = 500_000

# Timestamp comes first, so that the file sort order suits both time filters and joins between tables.
_BUCKET_KEY = (TS, ASSET)
_PERIOD = "_period"
_SLICE = "_slice"
_MIN_PERIODS = 4
_MAX_PERIOD_SHARE = 1 / 16
_MAX_BUCKETS = 100_000


class ManifestLog:
    """A log of versioned manifests in a folder. The latest manifest defines the current state."""

    def __init__(self, folder: Folder):
        self._folder = folder
        self._published: list[set[str]] = []

    def latest(self) -> dict | None:
        """Return the latest manifest, or None if there is none."""
        manifest_paths = self._folder.find("_manifests/*.json")
        return self._folder.read_json(manifest_paths[-1]) if manifest_paths else None

    def publish(self, manifest: dict, subfolders: Collection[str] = ()) -> None:
        """Commit ``manifest`` as the next version and track the ``subfolders`` it references."""
        version = (self.latest() or {}).get("version", 0) + 1
        manifest_path = f"_manifests/{version:010d}.json"
        self._folder.create_json(manifest_path, manifest | {"version": version})
        self._published.append({manifest_path, *subfolders})

    def discard_own_versions(self, keep: int = 2) -> None:
        """Delete files committed by this instance that its last ``keep`` versions no longer reference."""
        expired_versions, self._published = (
            self._published[:-keep],
            self._published[-keep:],
        )
        for path in set().union(*expired_versions).difference(*self._published):
            self._folder.discard_own(path)


class Table:
    """A table at ``path`` that supports full overwrites and upserts by asset and minute."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._manifests = ManifestLog(self.folder)

    def exists(self) -> bool:
        """Return whether a data write has ever been committed."""
        return "schema" in (self._manifests.latest() or {})

    def notes(self) -> dict:
        """Return the custom metadata of the latest commit, or an empty dict if there is none."""
        return (self._manifests.latest() or {}).get("notes", {})

    def read(
        self,
        days: Collection[int] | None = None,
        since: int | None = None,
        until: int | None = None,
        with_slices: bool = False,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to epoch ``days`` or the time range ``[since, until)``.

        ``with_slices`` keeps the time slice column if the table is bucketed by time slice.
        """
        manifest = self._current()
        period_days, periods = manifest["period_days"], [
            int(period) for period in manifest["periods"]
        ]
        if period_days and days is not None:
            periods = sorted({day // period_days for day in days}.intersection(periods))
        if period_days and since is not None:
            periods = [
                period for period in periods if (period + 1) * period_days * DAY > since
            ]
        if period_days and until is not None:
            periods = [
                period for period in periods if period * period_days * DAY < until
            ]
        rows = self._scan(manifest, periods, with_slices)
        rows = rows if days is None else rows.filter(is_on_days(days))
        rows = rows if since is None else rows.filter(F.col(TS) >= since)
        return rows if until is None else rows.filter(F.col(TS) < until)

    def write(
        self,
        rows: DataFrame,
        notes: dict | None = None,
        partition_by: Sequence[str] = (),
        buckets: int | None = None,
        period_days: int | None = None,
        slice_seconds: int | None = None,
        is_dealt: bool = False,
        has_copies: bool = False,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data.

        Rows are optionally partitioned into periods of ``period_days`` or by the ``partition_by`` columns.
        Tables written with the same number of ``buckets`` join on the bar key without a shuffle. With
        ``slice_seconds``, rows are bucketed by time slice instead. Set ``is_dealt`` to skip repartitioning
        when each partition of ``rows`` is already one bucket. Set ``has_copies`` to deduplicate the bars
        by key, which needs no shuffle beyond the one for bucketing.
        """
        schema = rows.schema.toNullable().toDDL()
        layout = {
            "schema": schema,
            "partition_by": list(partition_by),
            "buckets": buckets,
            "period_days": period_days,
        }
        layout["slice_seconds"] = slice_seconds if buckets else None
        subfolder, periods = self._store(rows, layout, is_dealt, has_copies)
        manifest = layout | {
            "whole": subfolder,
            "periods": periods,
            "notes": notes or {},
        }
        self._publish(manifest)
        return self._scan(manifest, periods)

    def replace_periods(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Overwrite only the period partitions present in ``rows`` (dynamic partition overwrite)."""
        manifest = self._current()
        periods = manifest["periods"] | self._store(rows, manifest)[1]
        self._publish(
            manifest
            | {
                "whole": None,
                "periods": periods,
                "notes": manifest["notes"] | (notes or {}),
            }
        )

    def upsert(
        self,
        bars_df: DataFrame,
        notes: dict | None = None,
        days: Collection[int] | None = None,
        since: int | None = None,
    ) -> None:
        """Upsert cleaned bars, fully replacing stored rows with the same key. A new table is partitioned by day.

        Only the affected periods are rewritten. Pass ``days``, if known, to avoid an extra scan. Pass ``since``
        to skip the join with the stored rows; ``bars_df`` must then hold all bars from that time on and no others.
        """
        if not self.exists():
            self.write(bars_df, notes, period_days=1)
        elif days := collect_epoch_days(bars_df) if days is None else days:
            manifest = self._current()
            period_days = manifest["period_days"]
            periods = set(manifest["periods"])
            affected_periods = (
                periods & {str(day // period_days) for day in days}
                if period_days
                else periods
            )
            existing_df = self._scan(manifest, affected_periods)
            if since is None:
                merged_df = overlay(existing_df, bars_df)
            else:
                merged_df = existing_df.filter(F.col(TS) < since).union(
                    bars_df.select(*(f"`{name}`" for name in existing_df.columns))
                )
            self.replace_periods(merged_df, notes)

    def annotate(self, notes: dict) -> None:
        """Replace the table's custom metadata with ``notes`` without changing its data."""
        self._publish((self._manifests.latest() or {}) | {"notes": notes})

    def discard_own_versions(self, keep: int = 2) -> None:
        """Delete files written by this instance that its last ``keep`` versions no longer reference.

        Long-running jobs call this to limit the storage used by a table they rewrite in every batch.
        """
        self._manifests.discard_own_versions(keep)

    def _current(self) -> dict:
        manifest = self._manifests.latest() or {}
        if "schema" not in manifest:
            raise FileNotFoundError(f"no complete table at {self.folder.path}")
        return manifest

    def _publish(self, manifest: dict) -> None:
        subfolders = {
            path.partition("/")[0] for path in manifest.get("periods", {}).values()
        }
        self._manifests.publish(manifest, subfolders)

    def _store(
        self,
        rows: DataFrame,
        layout: dict,
        is_dealt: bool = False,
        has_copies: bool = False,
    ) -> tuple[str, dict[str, str]]:
        """Write a new subfolder and return its name and each period's path. Tables without periods use period 0."""
        subfolder = self.folder.new_name("data")
        buckets = layout["buckets"]
        partition_cols = layout["partition_by"]
        if has_copies:
            rows = (
                deduplicate_within_batches(rows)
                if buckets
                else rows.dropDuplicates(list(KEY))
            )
        if layout["period_days"]:
            rows = rows.withColumn(_PERIOD, epoch_period(layout["period_days"] * DAY))
            partition_cols = [_PERIOD]
            rows = (
                rows
                if buckets
                else rows.hint("rebalance", _PERIOD).sortWithinPartitions(_PERIOD, TS)
            )
        if buckets:
            bucket_cols = _bucket_key(layout)
            rows = (
                rows.withColumn(_SLICE, epoch_period(layout["slice_seconds"]))
                if _SLICE in bucket_cols
                else rows
            )
            rows = rows if is_dealt else rows.repartition(buckets, *bucket_cols)
            rows = (
                rows.dropDuplicates(list(dict.fromkeys([*bucket_cols, *KEY])))
                if has_copies
                else rows
            )
            writer = (
                rows.write.bucketBy(buckets, *bucket_cols)
                .sortBy(*_BUCKET_KEY)
                .option("compression", "zstd")
            )
            with _temporary_catalog_table(self.spark) as table_name:
                writer.partitionBy(*partition_cols).saveAsTable(
                    table_name, format="parquet", path=self.folder / subfolder
                )
        else:
            rows.write.partitionBy(*partition_cols).parquet(self.folder / subfolder)
        if not layout["period_days"]:
            return subfolder, {"0": subfolder}
        return subfolder, {
            path.rpartition("=")[2]: path
            for path in self.folder.find(f"{subfolder}/{_PERIOD}=*")
        }

    def _scan(
        self, manifest: dict, periods: Collection[int | str], with_slices: bool = False
    ) -> DataFrame:
        rows = self._files(manifest, periods)
        if not manifest.get("slice_seconds"):
            return rows
        return (
            rows.withColumnRenamed(_SLICE, BLOCK) if with_slices else rows.drop(_SLICE)
        )

    def _files(self, manifest: dict, periods: Collection[int | str]) -> DataFrame:
        """Read the given periods in a single scan, because a union of scans would lose the bucketing."""
        paths = sorted(manifest["periods"][str(period)] for period in periods)
        if paths and manifest["whole"] and len(paths) == len(manifest["periods"]):
            paths = [manifest["whole"]]
        recursive_lookup = str(bool(manifest["period_days"]))
        bucket_cols = _bucket_key(manifest)
        schema = (
            f"{manifest['schema']}, {_SLICE} bigint"
            if _SLICE in bucket_cols
            else manifest["schema"]
        )
        if not manifest["buckets"] or not paths:
            reader = self.spark.read.schema(schema).option(
                "recursiveFileLookup", recursive_lookup
            )
            return reader.parquet(*(self.folder / path for path in paths))
        path_glob = paths[0] if len(paths) == 1 else "{" + ",".join(paths) + "}"
        location = (self.folder / path_glob).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema}) USING parquet OPTIONS (recursiveFileLookup '{recursive_lookup}') "
                f"CLUSTERED BY ({', '.join(bucket_cols)}) INTO {manifest['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table_name)


def choose_table_layout(bars_df: DataFrame, bucketed: bool = False) -> dict:
    """Choose the period, bucket and slice options that make :meth:`Table.write` produce well-sized files.

    Each bucket is read by one task, so the bucket count scales with the row count. An upsert rewrites
    whole periods, so a bucketed table's periods are shortened until none holds a large share of the rows,
    even if the data is skewed over time.
    """
    daily_counts = {}
    if bucketed:
        daily_counts = bars_per_day(bars_df)
        slice_seconds, buckets = choose_slice_layout(bars_df, daily_counts)
        n_periods = (sum(daily_counts.values()) / FILE_ROWS) ** (1 / 3)
        n_days = max(daily_counts, default=0) - min(daily_counts, default=0) + 1
        layout = {"buckets": min(buckets, _MAX_BUCKETS), "slice_seconds": slice_seconds}
    else:
        n_rows, n_days = bars_df.agg(
            F.count("*"), F.max(epoch_day()) - F.min(epoch_day()) + 1
        ).first()
        n_periods = n_rows / FILE_ROWS
        n_days = n_days or 1
        layout = {"buckets": None}
    period_days = math.ceil(n_days / min(max(n_periods, _MIN_PERIODS), n_days))
    period_row_limit = max(
        sum(daily_counts.values()) * _MAX_PERIOD_SHARE, PARTITION_ROWS
    )
    while (
        period_days > 1
        and _max_period_rows(daily_counts, period_days) > period_row_limit
    ):
        period_days //= 2
    return layout | {"period_days": period_days}


def collect_epoch_days(bars_df: DataFrame) -> list[int]:
    """Collect the distinct epoch days in ``bars_df`` as a sorted list."""
    return sorted(
        row[0]
        for row in collect_at_most(
            bars_df.select(epoch_day()).distinct(), MAX_DAYS, "days"
        )
    )


def is_on_days(days: Collection[int]) -> Column:
    """Build a filter for the given epoch days, including their enclosing time range for predicate pushdown."""
    if not days:
        return F.lit(False)
    day_filter = F.expr(f"{TS} div {DAY} IN ({', '.join(map(str, sorted(days)))})")
    return F.col(TS).between(min(days) * DAY, (max(days) + 1) * DAY - 1) & day_filter


def _max_period_rows(daily_counts: dict[int, int], period_days: int) -> int:
    period_counts = Counter()
    for day, count in daily_counts.items():
        period_counts[day // period_days] += count
    return max(period_counts.values(), default=0)


def _bucket_key(layout: dict) -> Sequence[str]:
    return [_SLICE] if layout.get("slice_seconds") else _BUCKET_KEY


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, as bucketing requires the catalog. Dropping the table on exit keeps its files."""
    table_name = f"barloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
