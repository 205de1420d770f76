"""Shared input handling for operators on a DataFrame of documents."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.steps import store
from barloom.operators.joins import BROADCAST_ROWS

DOC_ID = "doc_id"
TEXT = "text"
KEY = "key"


class Corpus:
    """Documents with a unique, non-null ``key`` that increases in document order.

    ``doc_id`` is used as the key unless an id is null or duplicated. Only then are rows sorted and given a
    surrogate key.
    """

    def __init__(self, docs: DataFrame):
        self.spark = docs.sparkSession
        self._names = docs.columns
        df = _rename_passthrough_columns(docs)
        invalid_ids_df = (
            df.groupBy(DOC_ID).count().filter((F.col("count") > 1) | F.isnull(DOC_ID))
        )
        if invalid_ids_df.count():
            # The last sort key is only a salt that lets the range partitioner split heavily duplicated rows.
            sorted_df = df.withColumn(KEY, F.spark_partition_id()).orderBy(
                F.asc_nulls_last(DOC_ID), TEXT, KEY
            )
            self._rows = store(
                sorted_df.withColumn(KEY, F.monotonically_increasing_id())
            )
        else:
            self._rows = df.withColumn(KEY, F.col(DOC_ID).cast("long"))

    @property
    def texts(self) -> DataFrame:
        """The ``key``, ``doc_id`` and non-null ``text`` columns."""
        return self._rows.select(
            KEY, F.col(DOC_ID).cast("long"), sanitize_text(TEXT).alias(TEXT)
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Return the original rows whose ``key`` is not in ``excluded_df``.

        A small key set is broadcast to avoid shuffling the text.
        """
        keys_df = store(excluded_df.select(KEY))
        keys_df = keys_df.hint(
            "broadcast" if keys_df.count() <= BROADCAST_ROWS else "merge"
        )
        return self._rows.join(keys_df, KEY, "left_anti").drop(KEY).toDF(*self._names)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, for operators that process rows independently."""
    return _rename_passthrough_columns(docs).select(
        F.col(DOC_ID).cast("long"), sanitize_text(TEXT).alias(TEXT)
    )


def filter_by_text(docs: DataFrame, predicate: Callable[[Column], Column]) -> DataFrame:
    """Return the original rows whose sanitized text satisfies ``predicate``."""
    return (
        _rename_passthrough_columns(docs)
        .filter(predicate(sanitize_text(TEXT)))
        .toDF(*docs.columns)
    )


def sanitize_text(name: str) -> Column:
    """Convert a text column to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rename_passthrough_columns(docs: DataFrame) -> DataFrame:
    columns = docs.columns
    if missing := [name for name in (DOC_ID, TEXT) if name not in columns]:
        raise ValueError(f"the documents lack the columns {missing}")
    required_by_index = {columns.index(name): name for name in (DOC_ID, TEXT)}
    return docs.toDF(
        *(required_by_index.get(i, f"other_{i}") for i in range(len(columns)))
    )
