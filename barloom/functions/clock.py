"""Conversions to and from epoch seconds. All use UTC, regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.functions.numeric import ColumnOrName, as_column
from barloom.schema import DAY, MINUTE, TEST_START, TS


def date_to_epoch(date_str: str, date_format: str = "%d/%m/%Y") -> int:
    """Parse a UTC date string (day/month/year by default) into epoch seconds."""
    return int(
        datetime.strptime(date_str, date_format)
        .replace(tzinfo=timezone.utc)
        .timestamp()
    )


def epoch_period(period_seconds: int, ts: ColumnOrName = TS) -> Column:
    """Return the index of the epoch-aligned period of length ``period_seconds`` that contains ``ts``."""
    return F.floor(as_column(ts) / period_seconds)


def epoch_day(ts: ColumnOrName = TS) -> Column:
    """Return the number of days since 1970-01-01."""
    return epoch_period(DAY, ts)


def utc_date(ts: ColumnOrName = TS) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(epoch_day(ts).cast("int"))


def utc_month(ts: ColumnOrName = TS) -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return F.substring(utc_date(ts).cast("string"), 1, 7)


def floor_to_minute(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the minute and return it as epoch seconds."""
    return epoch_period(MINUTE, F.unix_seconds(timestamp)) * MINUTE


def train_test_label(test_start: int = TEST_START) -> Column:
    """Return ``'train'`` for rows before ``test_start`` and ``'test'`` otherwise."""
    return F.when(F.col(TS) < test_start, "train").otherwise("test")
