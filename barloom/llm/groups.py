"""Skew-resistant group aggregates, for data in which one key may hold most of the rows."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import run_start_mask
from barloom.llm.corpus import KEY
from barloom.llm.steps import Step

_SALTS_PER_PARTITION = 4


def with_group_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    salt_cols: Sequence[str],
    min_size: int = 1,
    **extra_aggs: Column
) -> DataFrame:
    """Add ``group_size`` and other group aggregates to each row, dropping groups of fewer than ``min_size`` rows.

    Equivalent to a window over ``group_cols``, whose values must not be null, but salted so that no task has to
    process a whole group. Aggregates are combined map-side and joined back only to the salts present in the group.
    """
    n_salts = _SALTS_PER_PARTITION * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = rows.withColumn("_salt", F.pmod(F.hash(*salt_cols), F.lit(n_salts)))
    aggregates = {
        "_salt": F.collect_set("_salt"),
        "group_size": F.count("*"),
        **extra_aggs,
    }
    groups = salted.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    salted_groups = groups.filter(F.col("group_size") >= min_size).withColumn(
        "_salt", F.explode("_salt")
    )
    return salted.join(salted_groups, [*group_cols, "_salt"]).drop("_salt")


def compute_local_counts(
    tokens: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``n_local`` for a batch of postings: the token's batch total on its first posting, 0 on the rest."""
    order = np.argsort(tokens)
    starts = np.flatnonzero(run_start_mask(tokens[order]))
    totals = (
        np.diff(starts, append=len(tokens))
        if weights is None
        else np.add.reduceat(weights[order], starts)
    )
    counts = np.zeros(len(tokens), np.int32)
    counts[np.minimum.reduceat(order, starts)] = totals
    return counts


def filter_repeated_postings(postings: DataFrame, step: Step) -> DataFrame:
    """Keep the postings (``token``, ``key``, ``n_local``, ...) whose token occurs more than once.

    Adds the token's count ``n_total`` and its smallest key ``first_key``. Intended for large inputs with few
    repeats: the postings are shuffled once, and only one per token and batch goes to the token's partition, so
    frequent tokens cause no skew. The rest are known to be repeated, and get their totals from a join whose
    skewed partitions adaptive query execution (AQE) can split.
    """
    is_first_in_batch = F.col("n_local") > 0
    token_window = Window.partitionBy("token", F.when(~is_first_in_batch, F.col(KEY)))
    totals = {
        "n_total": F.sum("n_local").over(token_window),
        "first_key": F.min(KEY).over(token_window),
    }
    repeated = step(postings.withColumns(totals).filter(F.col("n_total") != 1))
    token_totals = step(
        repeated.filter(F.col("n_local") > 1).select("token", *totals).distinct()
    )
    remaining = (
        repeated.filter(~is_first_in_batch).drop(*totals).join(token_totals, "token")
    )
    return repeated.filter(is_first_in_batch).unionByName(remaining).drop("n_local")
