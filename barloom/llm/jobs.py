"""Predefined corpus jobs. Each applies one operator, with production settings, to the ``documents`` table."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import (
    bpe,
    decontamination,
    exact_dedup,
    jaccard_join,
    line_dedup,
    pseudonyms,
    secret_scan,
    suffix_dedup,
    token_store,
    toxicity,
)
from barloom.llm.chunks import resolve_tokenizer_path
from barloom.llm.corpus import DOC_ID, TEXT
from barloom.runtime import new_scratch_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_VOCABULARY_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
TOXICITY_THRESHOLD = 0.3

# Spark redacts config entries with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.barloom.pseudonyms.secret"
_DEMO_PSEUDONYM_KEY = "a public key for trial runs only"

log = logging.getLogger(__name__)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir), keep="largest", fold_case=True
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard_join.find_near_duplicates(
        read_table(spark, data_dir), words=3, threshold=0.9
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text with the word-level vocabulary, and return digests of both results."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY_FILE, tokenizer_dir)
    return with_bpe_digests(
        bpe.encode_and_decode(read_table(spark, data_dir), tokenizer_path, packed=True)
    ).drop("ids")


def with_bpe_digests(encoded: DataFrame) -> DataFrame:
    """Add the digest of the packed ``ids``, and replace the ``decoded`` text with its digest."""
    digests = {
        "ids_sha256": F.sha2("ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests).drop("decoded")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials with the base patterns, learn their formats, and scan for further matches of those formats."""
    docs = read_table(spark, data_dir)
    scanned = secret_scan.scan_secrets(
        docs, secret_scan.learn_formats(secret_scan.extract_labelled_credentials(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    base_spans = _format_spans(filter_spans(*secret_scan.BASE_PATTERNS))
    return scanned.select(
        DOC_ID,
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in secret_scan.BASE_PATTERNS
        ),
        F.sha2(base_spans, 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        _array_size(filter_spans(secret_scan.LEARNED_KIND)).alias("n_learned"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII with the key configured in ``spark.barloom.pseudonyms.secret``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_PSEUDONYM_KEY)
    if key == _DEMO_PSEUDONYM_KEY:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    kinds = (*pseudonyms.VALIDATED_KINDS, "account")
    pseudonymized = pseudonyms.pseudonymize(
        read_table(spark, data_dir), key.encode(), kinds
    )
    return pseudonymized.select(
        DOC_ID,
        TEXT,
        _array_size("spans").alias("n_replaced"),
        _format_spans("spans").alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of substrings of at least 100 bytes, and return removal counts and a digest of the remainder."""
    return suffix_dedup.remove_repeated_substrings(
        read_table(spark, data_dir), min_bytes=100
    ).select(
        DOC_ID,
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of lines that span at least three lines, more than 50 words, or a whole document."""
    cleaned = line_dedup.remove_repeated_lines(
        read_table(spark, data_dir), min_lines=3, short_words=50
    )
    return cleaned.select(
        DOC_ID, TEXT, "n_lines", _array_size("removed_lines").alias("n_removed")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store (in scratch space by default), then read it back and summarize each document."""
    path = path or new_scratch_path(spark, "tokens")
    token_store.write_tokens(
        read_table(spark, data_dir),
        path,
        resolve_tokenizer_path(BYTE_VOCABULARY_FILE, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    stored = token_store.read_tokens(spark, path, packed=True)
    return stored.select(DOC_ID, "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram shared with a ``benchmark`` item."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_overlaps(docs, benchmark, window_words=10).select(
        DOC_ID,
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every text with a toxicity classifier trained without the labels of the 25% holdout set."""
    docs = read_table(spark, data_dir)
    scores = toxicity.score(docs, train_toxicity_classifier(docs, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        DOC_ID, _is_holdout().alias("held_out"), "score", predicted.alias("predicted")
    )


def train_toxicity_classifier(docs: DataFrame, data_dir: str) -> toxicity.Classifier:
    """Train on the data directory's ``labels`` table, holding out 25% of the ids for evaluation."""
    return toxicity.train(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~_is_holdout())
    )


def _is_holdout() -> Column:
    return (F.crc32(F.col(DOC_ID).cast("string")) % 4).eqNullSafe(2)


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")


def _format_spans(spans: Column | str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")
