"""Helpers for inspecting Spark query plans and execution."""

import io
import re
from contextlib import redirect_stdout


def get_physical_plan(df) -> str:
    """Return the DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_shuffled_columns(plan: str) -> set[str]:
    """Return the names of all columns that are shuffled in a formatted plan."""
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*", plan, re.MULTILINE)
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


def with_read_counter(df, accumulator):
    """Wrap a DataFrame so that each evaluation adds the number of rows read to an accumulator."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)
