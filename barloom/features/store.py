"""Feature store with one keyed table per feature set, built once and refreshed incrementally.

All sets share the same bucketing by time slice. Built-in sets are computed within the base table's buckets, and
combining sets needs no shuffle either. Each set is committed independently: after an interruption,
completed sets are kept and the rest are recomputed.

The sets also share the same partitioning by period, and the store keeps each period's tail (its latest rows per
asset). A refresh resumes from these tails and does not scan feature partitions that precede the incoming batch.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.features import sets
from barloom.features.resume import get_state_columns, compute_incremental, tail_of
from barloom.functions.clock import epoch_period
from barloom.operators.blocks import BLOCK, is_sliced
from barloom.operators.cleaning import clean_rows, double_columns
from barloom.operators.profile import aggregate_per_column, min_max_aggregates
from barloom.operators.selection import add_affixes, overlay
from barloom.operators.slices import SliceLayout
from barloom.runtime import materialize, run_concurrently, create_small_df
from barloom.schema import ASSET, DAY, KEY, MINUTE, TS
from barloom.sources.files import Folder
from barloom.sources.table import Table, collect_epoch_days, choose_table_layout

log = logging.getLogger(__name__)

BASE_SET = "base"
_TAILS_DIR = "_tails"


@dataclass(frozen=True)
class FeatureSet:
    """A named group of feature columns.

    Attributes:
        name: Name of the feature set, also used as its directory name.
        description: Description of the columns, stored in the table metadata.
        compute: Transforms clean bars into one row per bar, with the key and feature columns.
        prefix: Prepended to each non-key column name, separated by an underscore.
        suffix: Appended to each non-key column name, separated by an underscore.
        resumable: Whether ``compute`` can run incrementally from the tail of the stored rows. If not,
            the set is recomputed from the full history when new bars arrive.
    """

    name: str
    description: str
    compute: Callable[[DataFrame], DataFrame]
    prefix: str = ""
    suffix: str = ""
    resumable: bool = False

    def __post_init__(self):
        if not self.name.isidentifier() or self.name.startswith("_"):
            raise ValueError(
                f"a set's name must be a letter followed by letters, digits or underscores: {self.name!r}"
            )

    def rows(self, bars: DataFrame) -> DataFrame:
        """Compute the rows to store, checking for the key columns and applying the prefix and suffix."""
        features_df = self.compute(bars)
        if not set(KEY) <= set(features_df.columns):
            raise ValueError(
                f"feature set {self.name} must keep the columns {', '.join(KEY)}"
            )
        return add_affixes(features_df, self.prefix, self.suffix)


BUILT_IN_SETS = tuple(
    FeatureSet(name, description, compute, resumable=True)
    for name, description, compute in [
        ("shadow", "Upper and lower candle shadows", sets.shadow_features),
        ("ratio", "Price ratios that describe the bar's shape", sets.ratio_features),
        (
            "window",
            "Moving deviation, relative strength, ratios to averages, and ranks",
            sets.window_features,
        ),
        ("trend", "MACD and the average directional index", sets.trend_features),
        (
            "market",
            "Log returns, the market's return and the asset's beta to it",
            sets.market_features,
        ),
        (
            "volatility",
            "Realized volatility and its rank across assets",
            sets.volatility_features,
        ),
    ]
)


class FeatureStore:
    """Manages the base bars, built-in feature sets and custom feature sets stored under ``path``."""

    def __init__(
        self, spark: SparkSession, path: str, custom_sets: Sequence[FeatureSet] = ()
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._derived = {
            feature_set.name: feature_set
            for feature_set in (*BUILT_IN_SETS, *custom_sets)
        }
        self._tables: dict[str, Table] = {}

    def build(
        self,
        bars: DataFrame,
        assets: DataFrame,
        names: Collection[str] | None = None,
        force: Collection[str] = (),
        has_copies: bool = False,
    ) -> list[str]:
        """Build the named feature sets (default: the built-in ones) and return the names of those written.

        Existing sets are skipped unless listed in ``force``. The base set is cleaned and written first, and
        the other sets are computed from it concurrently. Any interrupted refresh is completed.
        Forcing the base set starts a new *generation* from ``bars`` and recomputes all sets.
        ``has_copies`` means the bars are clean except for duplicates, which are dropped when writing the base set.
        """
        requested_names = {
            *(
                (feature_set.name for feature_set in BUILT_IN_SETS)
                if names is None
                else names
            ),
            *force,
        }
        _validate_set_names(requested_names, [BASE_SET, *self._derived])
        base_set = FeatureSet(
            BASE_SET,
            "Clean bars with their instant and weight",
            partial(sets.base_features, assets=assets),
        )
        written_names = (
            [BASE_SET]
            if self.add(base_set, bars, BASE_SET in force, has_copies)
            else []
        )
        derived_names = [
            name
            for name in self._derived
            if name in requested_names or self._table(name).exists()
        ]
        pending_names = set(derived_names).difference(self.stored_names()).union(force)
        sliced_names = [
            name
            for name in derived_names
            if name in pending_names and self._derived[name] in BUILT_IN_SETS
        ]
        base_df = self._table(BASE_SET).read()
        sliced_base_df = self._routed_base() if sliced_names else None

        def add_derived_set(name: str) -> bool:
            return self.add(
                self._derived[name],
                sliced_base_df if name in sliced_names else base_df,
                name in force,
            )

        written_names += compress(
            derived_names, run_concurrently(self.spark, add_derived_set, derived_names)
        )
        self._catch_up([name for name in self._behind() if name in self._derived])
        self._update_tails()
        return written_names

    def add(
        self,
        feature_set: FeatureSet,
        bars: DataFrame,
        force: bool = False,
        has_copies: bool = False,
    ) -> bool:
        """Compute and write one feature set from clean ``bars``, and return whether it was written.

        An existing set is skipped unless ``force`` is true. ``has_copies`` allows duplicate bars, and is
        only valid for sets that process each bar independently.
        """
        table = self._table(feature_set.name)
        base_metadata = self._table(BASE_SET).notes()
        generation = base_metadata.get("generation", 0)
        last_batch = base_metadata.get("delivery")
        if table.notes().get("generation") == generation and not force:
            log.info(
                "feature set %s is stored already and is skipped", feature_set.name
            )
            return False
        if feature_set.name == BASE_SET and base_metadata:
            generation, last_batch = generation + 1, None
        features_df = feature_set.rows(bars)
        metadata = {
            "description": feature_set.description,
            "columns": [
                name
                for name in sets.drop_internal_columns(features_df).columns
                if name not in KEY
            ],
            "in_tails": feature_set.name == BASE_SET
            or (
                feature_set.resumable and len(get_state_columns(features_df)) > len(KEY)
            ),
            "generation": generation,
            "delivery": last_batch,
        }
        layout = self._layout(generation, clean_rows(bars) if has_copies else bars)
        table.write(
            features_df,
            metadata,
            **layout,
            is_dealt=is_sliced(bars),
            has_copies=has_copies,
        )
        return True

    def stored_names(self) -> list[str]:
        """List the committed sets of the current generation: base, built-in sets in order, then custom sets."""
        return list(self._notes())

    def load(
        self, names: Collection[str] | None = None, extra_df: DataFrame | None = None
    ) -> DataFrame:
        """Load the named feature sets (default: all stored sets), joined on the bar key.

        ``extra_df`` must have at most one row per bar, and its columns come last. It is repartitioned to match
        the sets' buckets, whereas joining it afterwards would shuffle all the features.
        """
        names = self.stored_names() if names is None else names
        stale_names = [name for name in self._behind() if name in names]
        if stale_names:
            raise RuntimeError(
                f"a refresh stopped before it reached {', '.join(stale_names)}; build or refresh again"
            )
        dfs = self._read(names)
        dfs = [
            df.drop(*set(df.columns) - {BLOCK, *sets.drop_internal_columns(df).columns})
            for df in dfs
        ]
        if extra_df is not None and BLOCK in dfs[0].columns:
            layout = self._layout(self._table(BASE_SET).notes().get("generation", 0))
            extra_df = extra_df.withColumn(BLOCK, epoch_period(layout["slice_seconds"]))
            extra_df = extra_df.repartition(layout["buckets"], BLOCK)
        return _merge_bucketed_sets(dfs if extra_df is None else [*dfs, extra_df])

    def catalog(self) -> DataFrame:
        """Return the name, description and columns of each stored feature set."""
        entries = [
            (name, metadata["description"], metadata["columns"])
            for name, metadata in self._notes().items()
        ]
        return create_small_df(
            self.spark,
            entries,
            "feature_set string, description string, columns array<string>",
        )

    def summary(self) -> DataFrame:
        """Return the row count, null count, min and max of every stored floating-point column."""
        count_aggs = F.count("*").alias("n_rows"), F.count_if(F.isnull("value")).alias(
            "n_null"
        )
        summary_dfs = []
        for name in self.stored_names():
            features_df = self.load([name])
            if double_columns(features_df):
                stats_df = aggregate_per_column(
                    features_df,
                    double_columns(features_df),
                    *count_aggs,
                    *min_max_aggregates(),
                )
                summary_dfs.append(
                    stats_df.select(F.lit(name).alias("feature_set"), "*").drop("place")
                )
        return reduce(DataFrame.unionByName, summary_dfs)

    def refresh(self, batch_df: DataFrame, assets: DataFrame) -> int | None:
        """Upsert a batch of clean bars into the base table and update every stored feature set.

        A restated bar affects other assets' ranks and all later rows, so everything from the batch's
        first minute onward is recomputed, and that minute is returned. Earlier rows are unchanged.
        Any previously interrupted refresh is also completed.
        """
        base_table = self._table(BASE_SET)
        stored_names = self.stored_names()
        _validate_set_names([BASE_SET], stored_names)
        _validate_set_names(stored_names, [BASE_SET, *self._derived])
        self._update_tails()
        first_minute = batch_df.agg(F.min(TS)).first()[0]
        if first_minute is not None:
            last_batch = self._last_delivery(BASE_SET) or {"number": 0}
            since = (
                min(first_minute, last_batch["since"])
                if self._behind()
                else first_minute
            )
            metadata = {
                "delivery": {"number": last_batch["number"] + 1, "since": since}
            }
            base_table.upsert(sets.base_features(batch_df, assets), metadata)
        self._catch_up(self._behind())
        self._update_tails()
        return first_minute

    def preview(
        self,
        batch_df: DataFrame,
        assets: DataFrame,
        names: Sequence[str],
        ad_hoc_sets: Sequence[FeatureSet] = (),
    ) -> DataFrame:
        """Dry-run a refresh: return the batch's bars with the base and named feature sets, without storing them.

        ``ad_hoc_sets`` are also included. Resumable ones must need no state beyond the prices in the tail.
        """
        since = batch_df.agg(F.min(TS)).first()[0]
        if since is None:
            return _join_on_key(
                [
                    self.load([BASE_SET, *names]).limit(0),
                    *(feature_set.rows(batch_df) for feature_set in ad_hoc_sets),
                ]
            )
        stored_df = self._table(BASE_SET).read(since=since)
        recent_df = materialize(
            overlay(stored_df, sets.base_features(batch_df, assets))
        )
        feature_sets = [*(self._derived[name] for name in names), *ad_hoc_sets]
        updates_by_name = self._continued(
            feature_sets, recent_df, since, collect_epoch_days(recent_df)
        )
        feature_dfs = run_concurrently(
            self.spark, materialize, updates_by_name.values()
        )
        return sets.drop_internal_columns(
            _join_on_key(
                [recent_df.join(batch_df, list(KEY), "left_semi"), *feature_dfs]
            )
        )

    def _routed_base(self) -> DataFrame:
        """Read the base table. If it is bucketed by slice, assign slices so the built-in sets reuse its buckets."""
        base_table = self._table(BASE_SET)
        layout = self._layout(base_table.notes()["generation"])
        bars = base_table.read(with_slices=True)
        return (
            sets.assign_feature_slices(
                bars, SliceLayout(layout["slice_seconds"], layout["buckets"])
            )
            if BLOCK in bars.columns
            else bars
        )

    def _notes(self) -> dict[str, dict]:
        """Return the table metadata of each set in :meth:`stored_names`."""
        found_names = {
            name.partition("/")[0] for name in self._folder.find("*/_manifests")
        } - {_TAILS_DIR}
        known_names = [
            name for name in (BASE_SET, *self._derived) if name in found_names
        ]
        metadata_by_name = {
            name: self._table(name).notes()
            for name in known_names + sorted(found_names.difference(known_names))
        }
        generation = metadata_by_name.get(BASE_SET, {}).get("generation", 0)
        return {
            name: metadata
            for name, metadata in metadata_by_name.items()
            if metadata.get("generation") == generation
        }

    def _last_delivery(self, name: str) -> dict | None:
        """Return the sequence number and first minute of the latest batch applied to a set, if any."""
        return self._table(name).notes().get("delivery")

    def _behind(self) -> list[str]:
        """List the stale sets: those that have not yet processed the base table's latest batch."""
        last_batch = self._last_delivery(BASE_SET)
        return (
            [
                name
                for name, metadata in self._notes().items()
                if metadata["delivery"] != last_batch
            ]
            if last_batch
            else []
        )

    def _catch_up(self, names: Sequence[str]) -> None:
        if not names:
            return
        last_batch = self._last_delivery(BASE_SET)
        since = last_batch["since"]
        recent_df = self._table(BASE_SET).read(since=since)
        days = collect_epoch_days(recent_df)
        metadata = {"delivery": last_batch}
        updates_by_name = self._continued(
            [self._derived[name] for name in names], recent_df, since, days
        )
        run_concurrently(
            self.spark,
            lambda name: self._table(name).upsert(
                updates_by_name[name], metadata, days, since
            ),
            names,
        )

    def _continued(
        self,
        feature_sets: Sequence[FeatureSet],
        recent_df: DataFrame,
        since: int,
        days: Sequence[int],
    ) -> dict[str, DataFrame]:
        """Compute each set for ``recent_df``, the base bars in ``days``, using stored history before ``since``."""
        tail_df = materialize(self._tail_before(since))

        def compute_updates(feature_set: FeatureSet) -> DataFrame:
            compute = feature_set.rows
            if feature_set.resumable:
                return compute_incremental(
                    compute, tail_df, recent_df, since, len(days) * DAY // MINUTE
                )
            return compute(
                self._table(BASE_SET).read(until=since).unionByName(recent_df)
            ).filter(F.col(TS) >= since)

        return {
            feature_set.name: compute_updates(feature_set)
            for feature_set in feature_sets
        }

    def _tail_source(self) -> dict:
        """Return the generation and set names that the stored tails must be derived from to be valid."""
        metadata_by_name = self._notes()
        names = sorted(
            name for name in metadata_by_name if metadata_by_name[name]["in_tails"]
        )
        return {"generation": metadata_by_name[BASE_SET]["generation"], "sets": names}

    def _tail_before(self, since: int) -> DataFrame:
        tails_table = self._table(_TAILS_DIR)
        source = self._tail_source()
        if tails_table.notes().get("source") != source:
            return tail_of(self._carried(source["sets"], until=since), sets.TAIL_BARS)
        period_start = since - since % (
            self._layout(source["generation"])["period_days"] * DAY
        )
        prior_tails_df = tails_table.read(until=period_start)
        current_period_df = self._carried(source["sets"], period_start, since).select(
            *prior_tails_df.columns
        )
        return tail_of(prior_tails_df.union(current_period_df), sets.TAIL_BARS)

    def _update_tails(self) -> None:
        """Write the tails of the changed periods, provided all sets are up to date."""
        tails_table = self._table(_TAILS_DIR)
        source = self._tail_source()
        last_batch = self._last_delivery(BASE_SET)
        metadata = {"source": source, "delivery": last_batch}
        if tails_table.notes() == metadata or self._behind():
            return
        period_days = self._layout(source["generation"])["period_days"]
        partition_exprs = [epoch_period(period_days * DAY)]
        if tails_table.notes().get("source") == source:
            period_start = last_batch["since"] - last_batch["since"] % (
                period_days * DAY
            )
            tails_table.replace_periods(
                tail_of(
                    self._carried(source["sets"], period_start),
                    sets.TAIL_BARS,
                    partition_exprs,
                ),
                metadata,
            )
        else:
            tails_table.write(
                tail_of(self._carried(source["sets"]), sets.TAIL_BARS, partition_exprs),
                metadata,
                period_days=period_days,
            )

    def _carried(
        self, names: Collection[str], since: int | None = None, until: int | None = None
    ) -> DataFrame:
        """Read and merge the named sets' state columns, from which tails are built."""
        return _merge_bucketed_sets(
            [
                df.select(*get_state_columns(df))
                for df in self._read(names, since, until)
            ]
        )

    def _read(
        self, names: Collection[str], since: int | None = None, until: int | None = None
    ) -> list[DataFrame]:
        stored_names = self.stored_names()
        _validate_set_names(names, stored_names)
        if not names:
            raise ValueError(f"no feature sets to load from {self._folder.path}")
        return [
            self._table(name).read(None, since, until, with_slices=True)
            for name in stored_names
            if name in names
        ]

    def _layout(self, generation: int, bars: DataFrame | None = None) -> dict:
        """Get or create a generation's shared partition and bucket layout, sized from the first set's ``bars``."""
        filename = f"_layout-{generation}.json"
        if not self._folder.find(filename):
            self._folder.create_json(filename, choose_table_layout(bars, bucketed=True))
        return self._folder.read_json(filename)

    def _table(self, name: str) -> Table:
        if name not in self._tables:
            self._tables[name] = Table(self.spark, self._folder / name)
        return self._tables[name]


def _join_on_key(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.join(df, list(KEY), "left"), dfs)


def _merge_bucketed_sets(dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge stored sets on the bar key. Slice-bucketed sets use union and groupBy, since a join would shuffle them."""
    if BLOCK not in dfs[0].columns:
        # These tables are bucketed on the bar key. Without the hint, Spark would still broadcast the smaller sets.
        return _join_on_key([df.hint("merge") for df in dfs])
    if len(dfs) == 1:
        return dfs[0].drop(BLOCK)
    group_keys = [TS, ASSET, BLOCK]
    struct_dfs = []
    agg_exprs = []
    unpack_exprs = []
    for index, df in enumerate(dfs):
        value_columns = [f"`{name}`" for name in df.columns if name not in group_keys]
        # Pack the columns into a struct: one aggregate per table is many times faster than one per column.
        struct_dfs.append(
            df.selectExpr(
                *group_keys, f"struct({', '.join(value_columns)}) AS _table_{index}"
            )
        )
        agg_exprs.append(
            F.first(f"_table_{index}", ignorenulls=True).alias(f"_table_{index}")
        )
        unpack_exprs += (f"_table_{index}.{name} AS {name}" for name in value_columns)
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs
    )
    merged_df = (
        union_df.groupBy(*group_keys).agg(*agg_exprs).filter(F.isnotnull("_table_0"))
    )
    # Unpack with inline(): with plain aliases, planning a filter on many columns (e.g. dropna) takes exponential time.
    return merged_df.selectExpr(
        *KEY, f"inline(array(struct({', '.join(unpack_exprs)})))"
    )


def _validate_set_names(names: Collection[str], known_names: Collection[str]) -> None:
    unknown_names = sorted(set(names).difference(known_names))
    if unknown_names:
        raise ValueError(
            f"unknown feature sets: {', '.join(unknown_names)} (known: {', '.join(known_names) or 'none'})"
        )
