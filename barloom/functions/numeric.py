"""Safe arithmetic expressions that return null instead of an undefined, NaN or infinite result."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def number_array(numbers: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in one JVM call rather than one per element."""
    return F.expr(f"array({', '.join(f'{float(number)!r}D' for number in numbers)})")


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    value = as_column(value)
    # Spark orders NaN above infinity, so one comparison excludes all three.
    return F.when(F.abs(value) < math.inf, value)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null on division by zero or overflow."""
    return finite(F.try_divide(numerator, denominator))


def log_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``ln(numerator / denominator)``, or null unless both are positive."""
    numerator = as_column(numerator)
    return F.when(numerator > 0, F.log(F.try_divide(numerator, denominator)))


def all_present(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all the columns are non-null."""
    return reduce(and_, (F.isnotnull(name) for name in columns))


def clamped_mean(value: ColumnOrName) -> Column:
    """Return the aggregate mean clamped to [min, max], so the mean of a constant column is exact."""
    return F.greatest(F.min(value), F.least(F.max(value), F.avg(value)))


def is_non_constant(value: ColumnOrName) -> Column:
    """Return an aggregate that is true if the values differ. Unlike a variance check, it has no rounding error."""
    return F.min(value) < F.max(value)
