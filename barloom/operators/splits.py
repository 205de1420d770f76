"""Split bars into training and validation sets without look-ahead bias.

Bars are ordered by ``(ts, asset_id)``, and every split consists of contiguous ranges in that
order. A :class:`Timeline` finds the range boundaries from daily counts. Each split is then a simple
filter that is pushed down to the scan, so no global sort is needed.
"""

import logging
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from barloom.functions.clock import epoch_day
from barloom.runtime import collect_at_most, create_small_df
from barloom.schema import ASSET, DAY, KEY, MAX_DAYS, MINUTE, TARGET, TEST_START, TS

log = logging.getLogger(__name__)

# 30 days in minutes, plus one minute.
DEFAULT_PURGE = 43_201

_MIN_ASSET_ID = -(2**63)


class Position(NamedTuple):
    """A position in ``(ts, asset_id)`` order. The default asset id sorts before all bars of that minute."""

    ts: int
    asset_id: int = _MIN_ASSET_ID

    def reached(self) -> Column:
        """Return a predicate matching bars at or after this position."""
        return F.expr(
            f"{TS} >= {self.ts} AND ({TS} > {self.ts} OR {ASSET} >= {self.asset_id})"
        )


class Span(NamedTuple):
    """A range of bars from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: Position
    stop: Position

    def contains(self) -> Column:
        """Return a predicate matching bars in this span. The redundant timestamp bound enables data skipping."""
        return self.start.reached() & ~self.stop.reached() & (F.col(TS) <= self.stop.ts)


class Fold(NamedTuple):
    """The training and validation spans of one cross-validation fold."""

    number: int
    train: Span
    valid: Span


class Holdout(NamedTuple):
    """A training span and a validation span, separated by purged bars and followed by the test period."""

    train: Span
    valid: Span
    test_start: int

    def role(self) -> Column:
        """Label each bar as ``'train'``, ``'purged'``, ``'valid'`` or ``'test'``."""
        eval_role = F.when(F.col(TS) >= self.test_start, "test").when(
            self.valid.contains(), "valid"
        )
        return eval_role.when(self.train.contains(), "train").otherwise("purged")


@dataclass(frozen=True)
class FoldLayout:
    """Settings for walk-forward cross-validation.

    Folds validate on consecutive windows at the end of the data and train on the preceding days.
    Only days with bars are counted.

    Attributes:
        folds: The number of folds. Each validates on ``1 / (folds + 1)`` of the days.
        gap_days: The number of days excluded between a fold's training and validation sets.
        skip_valid_bars: The number of bars dropped from the start of each validation set.
        max_train_days: The maximum number of training days per fold, keeping the latest.
        max_valid_days: The maximum number of validation days per fold.
        max_train_bars: The maximum number of training bars per fold, keeping the latest.
    """

    folds: int = 5
    gap_days: int = 0
    skip_valid_bars: int = 0
    max_train_days: int | None = None
    max_valid_days: int | None = None
    max_train_bars: int | None = None

    @classmethod
    def purged(cls, gap: int = 50, **limits: int | None) -> "FoldLayout":
        """Create a layout that excludes the ``gap`` days before each validation set and its first ``gap`` bars."""
        return cls(gap_days=gap, skip_valid_bars=gap, **limits)


class Timeline:
    """An index of the non-empty days in a table of clean bars, with their cumulative row counts."""

    def __init__(self, bars: DataFrame):
        self.bars = bars
        daily_counts = sorted(
            collect_at_most(bars.groupBy(epoch_day()).count(), MAX_DAYS, "days")
        )
        self.days = [day for day, _ in daily_counts]
        self.first_rows = [0, *accumulate(count for _, count in daily_counts)]

    @property
    def n_bars(self) -> int:
        """The number of bars."""
        return self.first_rows[-1]

    def with_day_numbers(self) -> DataFrame:
        """Return the bars with ``day_no``, a zero-based index over the days that have bars."""
        return self._with_calendar(self.bars).drop("_first_row")

    def with_row_numbers(self) -> DataFrame:
        """Return the bars with ``row_no``, their zero-based row number in time order."""
        return self._numbered(self.bars)

    def locate(self, row_numbers: Iterable[int]) -> dict[int, Position]:
        """Map row numbers to positions, reading only the days that contain them. ``n_bars`` maps to the end."""
        positions, unresolved = {}, {}
        for row_no in row_numbers:
            day_no = bisect_right(self.first_rows, row_no) - 1
            if day_no == len(self.days):
                positions[row_no] = Position((max(self.days, default=0) + 1) * DAY)
            elif row_no == self.first_rows[day_no]:
                positions[row_no] = Position(self.days[day_no] * DAY)
            else:
                unresolved[row_no] = self.days[day_no] * DAY
        if unresolved:
            day_filter = reduce(
                or_,
                (
                    F.col(TS).between(day_start, day_start + DAY - 1)
                    for day_start in set(unresolved.values())
                ),
            )
            numbered_df = self._numbered(self.bars.select(*KEY).filter(day_filter))
            for bar in numbered_df.filter(
                F.col("row_no").isin(list(unresolved))
            ).collect():
                positions[bar.row_no] = Position(bar[TS], bar[ASSET])
        return positions

    def folds(self, layout: FoldLayout) -> list[Fold]:
        """Build the folds for ``layout``. Folds with no training days are skipped with a warning."""
        n_days = len(self.days)
        if n_days <= layout.folds:
            raise ValueError(
                f"{layout.folds} folds need at least {layout.folds + 1} days with bars, got {n_days}"
            )
        valid_days = min(n_days // (layout.folds + 1), layout.max_valid_days or n_days)

        row_ranges = {}
        for fold_no in range(layout.folds):
            valid_start_day = n_days - (layout.folds - fold_no) * valid_days
            train_stop_day = valid_start_day - layout.gap_days
            if train_stop_day <= 0:
                log.warning(
                    "fold %d is left out: a gap of %d days leaves it no train days",
                    fold_no,
                    layout.gap_days,
                )
                continue
            train_start_day = max(0, train_stop_day - (layout.max_train_days or n_days))
            train_stop = self.first_rows[train_stop_day]
            valid_stop = self.first_rows[valid_start_day + valid_days]
            train_start = max(
                self.first_rows[train_start_day],
                train_stop - (layout.max_train_bars or self.n_bars),
            )
            valid_start = min(
                self.first_rows[valid_start_day] + layout.skip_valid_bars, valid_stop
            )
            row_ranges[fold_no] = [(train_start, train_stop), (valid_start, valid_stop)]

        positions = self.locate(
            row_no
            for ranges in row_ranges.values()
            for bounds in ranges
            for row_no in bounds
        )
        return [
            Fold(
                fold_no,
                *(Span(positions[start], positions[stop]) for start, stop in ranges),
            )
            for fold_no, ranges in row_ranges.items()
        ]

    def _with_calendar(self, df: DataFrame) -> DataFrame:
        calendar_rows = zip(
            self.days, range(len(self.days)), self.first_rows[:-1], strict=True
        )
        calendar_df = create_small_df(
            df.sparkSession, calendar_rows, "_day bigint, day_no int, _first_row bigint"
        )
        return df.join(F.broadcast(calendar_df), epoch_day() == F.col("_day")).drop(
            "_day"
        )

    def _numbered(self, bars: DataFrame) -> DataFrame:
        """Add ``row_no`` as the sum of day, minute and asset offsets. ``bars`` must contain complete days."""
        offset_in_day = F.sum("count").over(
            Window.partitionBy("day_no").orderBy(TS)
        ) - F.col("count")
        minutes_df = self._with_calendar(bars.groupBy(TS).count())
        minutes_df = minutes_df.select(
            TS, (F.col("_first_row") + offset_in_day).alias("_first_row")
        )
        offset_in_minute = (
            F.row_number().over(Window.partitionBy(TS).orderBy(ASSET)) - 1
        )
        return bars.join(minutes_df, TS, "left").select(
            *bars.columns, (F.col("_first_row") + offset_in_minute).alias("row_no")
        )


def filter_labelled(bars: DataFrame) -> DataFrame:
    """Return the bars with a non-null label."""
    return bars.filter(F.isnotnull(TARGET))


def filter_training_period(bars: DataFrame, test_start: int = TEST_START) -> DataFrame:
    """Return the bars before the test period."""
    return bars.filter(F.col(TS) < test_start)


class HoldoutSplitter:
    """Reserves the last ``1 / valid_parts`` of the bars before the test period for validation."""

    def __init__(
        self, bars: DataFrame, valid_parts: int = 5, test_start: int = TEST_START
    ):
        self._timeline = Timeline(filter_training_period(bars, test_start))
        self._test_start = test_start
        n_bars = self._timeline.n_bars
        self._first_valid = n_bars * (valid_parts - 1) // valid_parts
        positions = self._timeline.locate([0, self._first_valid, n_bars])
        self._start, self._valid = positions[0], Span(
            positions[self._first_valid], positions[n_bars]
        )

    def purge_minutes(self, minutes: int = DEFAULT_PURGE) -> Holdout:
        """Build a holdout that trains on bars more than ``minutes`` before the first validation bar."""
        return self._train_until(
            Position(self._first_valid_minute() - minutes * MINUTE)
        )

    def purge_bars(self, n_bars: int = DEFAULT_PURGE) -> Holdout:
        """Build a holdout that purges the last ``n_bars`` before validation, regardless of the time they span."""
        first_purged = max(0, self._first_valid - n_bars)
        return self._train_until(self._timeline.locate([first_purged])[first_purged])

    def _first_valid_minute(self) -> int:
        start = self._valid.start
        if start.asset_id != _MIN_ASSET_ID:
            return start.ts
        first_day_df = self._timeline.bars.filter(
            F.col(TS).between(start.ts, start.ts + DAY - 1)
        )
        return first_day_df.agg(F.min(TS)).first()[0] or start.ts

    def _train_until(self, stop: Position) -> Holdout:
        return Holdout(Span(self._start, stop), self._valid, self._test_start)


def tag_spans(
    bars: DataFrame, spans: Sequence[tuple[Span, tuple]], tag_ddl: str
) -> DataFrame:
    """Return one row per bar and matching span, with that span's tags; ``tag_ddl`` is their schema.

    The few spans are exploded from an array rather than given one predicate each, to keep generated code small.
    """
    bound_cols = ["_from_ts", "_from_asset", "_until_ts", "_until_asset"]
    schema = StructType.fromDDL(
        ", ".join([*(f"{name} bigint" for name in bound_cols), tag_ddl])
    )
    span_structs = F.array(
        *(
            F.struct(*map(F.lit, (*span.start, *span.stop, *tags)))
            for span, tags in spans
        )
    )
    return (
        bars.select("*", F.inline(span_structs.cast(ArrayType(schema))))
        .filter(f"{TS} > _from_ts OR {TS} = _from_ts AND {ASSET} >= _from_asset")
        .filter(f"{TS} < _until_ts OR {TS} = _until_ts AND {ASSET} < _until_asset")
        .drop(*bound_cols)
    )


def assign_folds(bars: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Return one row per bar and ``fold`` it belongs to, with its ``role``: ``'train'`` or ``'valid'``."""
    return assign_layouts(bars, {0: folds}).drop("layout")


def assign_layouts(bars: DataFrame, layouts: Mapping[int, Sequence[Fold]]) -> DataFrame:
    """Like :func:`assign_folds`, but for multiple layouts in one scan, identified by the ``layout`` column."""
    spans = [
        (span, (layout_id, fold.number, role))
        for layout_id, folds in layouts.items()
        for fold in folds
        for role, span in (("train", fold.train), ("valid", fold.valid))
    ]
    return tag_spans(bars, spans, "layout int, fold int, role string")


def summarize_splits(splits_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the bar count, day count and time range for each split and role."""
    return splits_df.groupBy(*group_cols, "role").agg(
        F.count("*").alias("n_bars"),
        F.count_distinct(epoch_day()).alias("n_days"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )
