"""Exact deduplication using only Spark's built-in functions."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.corpus import DOC_ID, KEY, TEXT, Corpus, ascii_lower
from barloom.llm.groups import with_group_aggregates
from barloom.llm.steps import steps, store

KeepPolicy = Literal["smallest", "largest"]


def find_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Documents are grouped by a 128-bit hash of their text, with ASCII letters lowercased if ``fold_case`` is
    set. Documents with the same hash are then compared byte by byte, so a hash collision never drops one.
    Exactly one row per group is ``kept``: the one with the smallest or largest id, depending on ``keep``.

    Null and empty texts form one group. Identical rows are duplicates, and a row with a null id is kept only
    if every id in its group is null. Other columns are ignored; empty input gives empty output.
    """
    return _flag_duplicates(Corpus(docs), keep, fold_case).drop(KEY)


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepPolicy = "smallest", fold_case: bool = False
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, preserving all columns."""
    corpus = Corpus(docs)
    return corpus.without(
        _flag_duplicates(corpus, keep, fold_case).filter(~F.col("kept"))
    )


def content_hash(column: str) -> Column:
    """Return the 128-bit MD5 hash used to group texts."""
    return F.unhex(F.md5(column))


def _flag_duplicates(corpus: Corpus, keep: KeepPolicy, fold_case: bool) -> DataFrame:
    agg_by_policy = {
        "smallest": F.min(F.struct(KEY, DOC_ID)),
        "largest": F.max(F.struct(DOC_ID, KEY)),
    }
    if keep not in agg_by_policy:
        raise ValueError(f"keep must be one of {list(agg_by_policy)}")
    normalized_text = ascii_lower(TEXT) if fold_case else F.col(TEXT)
    digests = content_hash(TEXT).alias("hash"), F.sha2(TEXT, 256).alias("text_sha256")
    hashed_df = store(
        corpus.texts.withColumn(TEXT, normalized_text).select(KEY, DOC_ID, *digests)
    )

    candidates_df = with_group_aggregates(
        hashed_df.select(KEY, "hash"), ["hash"], [KEY], min_size=2
    ).select(KEY, "hash")
    with steps(corpus.spark) as step:
        candidate_texts_df = step(
            corpus.texts.join(candidates_df, KEY).withColumn(TEXT, normalized_text)
        )
        verified_df = with_group_aggregates(
            candidate_texts_df,
            ["hash", TEXT],
            [KEY],
            min_size=2,
            keeper=agg_by_policy[keep],
        )
        duplicates_df = store(verified_df.select(KEY, "keeper", "group_size"))

    is_unique = F.isnull("keeper")
    return hashed_df.join(duplicates_df.hint("merge"), KEY, "left").select(
        KEY,
        DOC_ID,
        F.when(is_unique, F.col(DOC_ID))
        .otherwise(F.col("keeper")[DOC_ID])
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("keeper")[KEY] == F.col(KEY))).alias("kept"),
        "text_sha256",
    )
