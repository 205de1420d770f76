"""Corpus pipeline that filters, deduplicates and tokenizes raw documents with :mod:`barloom.llm`.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data folder with ``documents``, ``labels`` and
``benchmark``. All stages but the last filter rows and leave the columns unchanged. Edge cases are handled as
described in :mod:`barloom.llm`, and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from barloom.llm import bpe, decontamination, exact_dedup, jaccard_join, jobs, toxicity
from barloom.llm.chunks import resolve_tokenizer_path
from barloom.llm.steps import steps, store


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score 0.3 or more under a toxicity classifier trained on these documents' labels.

    Null or empty text is scored by the classifier's bias term alone. If there are no labels, nothing is dropped.
    """
    return toxicity.drop_toxic(
        docs, jobs.train_toxicity_classifier(docs, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the row with the smallest id.

    Null and empty texts are treated as equal, and identical rows count as duplicates.
    """
    return exact_dedup.drop_exact_duplicates(docs, fold_case=True)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, linked by Jaccard similarity >= 0.8 on five-word shingles.

    Documents without words never match and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full.

    Documents without words are kept, and items without words match nothing.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``ids`` packed as little-endian int32, with digests of the ids and the decoded text.

    Null or empty text produces no tokens.
    """
    return jobs.with_bpe_digests(
        bpe.encode_and_decode(
            docs, resolve_tokenizer_path(jobs.WORD_VOCABULARY_FILE), packed=True
        )
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to Parquet and read back by the next stage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = jobs.read_table(spark, sf_dir)
    with steps(spark) as materialize_step:
        for _, stage in filter_stages:
            docs = materialize_step(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))
