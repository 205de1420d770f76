"""Detect benchmark contamination with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each *window* of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A text that
contains the window contains all of its shingles, so the prefix only needs to hold the rarest one. Corpus
shingles are joined to these prefixes. A candidate match must pass a length filter and a positional filter
(the window has to fit in the text on both sides of the shingle), and is then verified word by word.

The benchmark can be any size because all joins run in Spark. Only a fixed-size bitmap is broadcast to tasks,
which use it to discard non-matching shingles before emitting them.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    rolling_hashes,
    slice_batches,
)
from barloom.llm.corpus import DOC_ID, KEY, TEXT, Corpus, sanitize_text
from barloom.llm.steps import steps, store
from barloom.llm.words import NON_ALPHANUMERIC, Words

SHINGLE_WORDS = 3
BITMAP_BITS = 1 << 26

# Maps the words of a batch of texts to the positions, text indices and hashes of the candidate shingles.
ShingleFilter = Callable[[Words], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words`` (matched word indices) and matched ``item_ids`` per document.

    Words are split on non-alphanumeric ASCII characters, and ASCII letters are lowercased. A window is
    ``window_words`` consecutive words of a ``benchmark`` item (``item_id``, ``text``), or all of a shorter item.
    A word matches if it is inside any occurrence of a window. Item ids are returned as sorted, distinct strings.

    Null or empty text has no words in either input. An item with a null id matches words but is not listed.
    Documents are checked independently, regardless of id. Other columns are ignored; empty input gives empty output.
    """
    return _compute_overlaps(Corpus(docs), benchmark, window_words).drop(KEY)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop the rows in which :func:`find_overlaps` finds a match, preserving all columns."""
    corpus = Corpus(docs)
    return corpus.without(
        _compute_overlaps(corpus, benchmark, window_words).filter(
            F.size("hit_words") > 0
        )
    )


def _compute_overlaps(
    corpus: Corpus, benchmark: DataFrame, window_words: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window has at least one word")
    with steps(corpus.spark) as step:
        windows_df = step(
            _extract_benchmark_windows(benchmark, window_words).distinct()
        )
        shingles_df = windows_df.select(
            "window", "length", F.posexplode("tokens").alias("offset", "token")
        )
        counts_df = step(
            _count_corpus_shingles(corpus, _build_shingle_filter(shingles_df))
        )
        rarest = F.min(
            F.struct(F.coalesce("count", F.lit(0)), "offset", "token")
        ).alias("rarest")
        prefixes_df = (
            shingles_df.join(counts_df, "token", "left")
            .groupBy("window", "length")
            .agg(rarest)
        )
        prefixes_df = step(
            prefixes_df.select("window", "length", "rarest.offset", "rarest.token")
        )

        scanned_df = step(
            _scan(corpus, _build_shingle_filter(prefixes_df), window_words)
        )
        start = F.col("place") - F.col("offset")
        in_bounds = (F.col("length") <= F.col("n_words")) & start.between(
            0, F.col("n_words") - F.col("length")
        )
        candidate_words = F.when(
            in_bounds,
            F.slice("context", start - F.col("context_start") + 1, F.col("length")),
        )
        matches_df = scanned_df.join(prefixes_df, "token").filter(
            F.array_join(candidate_words, " ") == F.col("window")
        )
        matched_positions = F.flatten(
            F.collect_list(F.sequence(start, start + F.col("length") - 1))
        )
        window_hits_df = matches_df.groupBy(KEY, "window").agg(
            matched_positions.alias("words")
        )
        hits = window_hits_df.join(
            windows_df.select("window", "item_id"), "window"
        ).groupBy(KEY)
        hits = hits.agg(
            F.flatten(F.collect_set("words")).alias("words"),
            F.collect_set("item_id").alias("item_ids"),
        )
        word_counts_df = scanned_df.filter(F.isnull("token")).select(
            KEY, DOC_ID, "n_words"
        )
        overlaps_df = word_counts_df.join(hits, KEY, "left").select(
            *word_counts_df.columns,
            F.sort_array(F.array_distinct(F.coalesce("words", F.array()))).alias(
                "hit_words"
            ),
            F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        )
        return store(overlaps_df)


def _extract_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT):
            words = Words(batch[TEXT], NON_ALPHANUMERIC)
            word_hashes = words.hashes()
            n_words = np.diff(words.bounds)
            lengths = np.minimum(n_words, window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                n_windows = np.where(lengths == length, n_words - length + 1, 0)
                starts = concat_ranges(words.bounds[:-1], n_windows)
                shingle_size = min(length, SHINGLE_WORDS)
                shingle_hashes = pa.array(
                    rolling_hashes(word_hashes, shingle_size).view(np.int64)
                )
                window_lengths = np.full(len(starts), length)
                yield pa.record_batch(
                    {
                        "item_id": batch["item_id"].take(
                            parent_indices(lengths_to_offsets(n_windows))
                        ),
                        "window": pc.binary_join(
                            _build_list_array(words.strings, starts, window_lengths),
                            " ",
                        ),
                        "length": window_lengths,
                        "tokens": _build_list_array(
                            shingle_hashes.take,
                            starts,
                            window_lengths - shingle_size + 1,
                        ),
                    }
                )

    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text(TEXT).alias(TEXT)
    )
    return items_df.mapInArrow(
        extract_windows,
        "item_id string, window string, length long, tokens array<long>",
    )


def _build_shingle_filter(shingles_df: DataFrame) -> ShingleFilter:
    """Build a single-hash Bloom filter that passes every ``token`` in ``shingles_df``, with few false positives."""
    bit_index = F.pmod("token", F.lit(BITMAP_BITS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    nonzero_blocks = (
        shingles_df.groupBy(F.shiftright(bit_index, 6))
        .agg(F.bit_or(bit_mask))
        .toArrow()
    )
    bitmap = np.zeros(BITMAP_BITS // 64, "<i8")
    bitmap[nonzero_blocks[0].to_numpy()] = nonzero_blocks[1].to_numpy()
    broadcast_bitmap = shingles_df.sparkSession.sparkContext.broadcast(
        bitmap.view(np.uint8)
    )
    shingle_sizes = [
        size
        for (size,) in shingles_df.select(F.least("length", F.lit(SHINGLE_WORDS)))
        .distinct()
        .collect()
    ]

    def find_candidates(
        words: Words, word_hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingle_hashes = rolling_hashes(word_hashes, size).view(np.int64)
        bit_indices = shingle_hashes & (BITMAP_BITS - 1)
        positions = np.flatnonzero(
            broadcast_bitmap.value[bit_indices >> 3]
            >> (bit_indices & 7).astype(np.uint8)
            & 1
        )
        text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
        in_bounds = positions + size <= words.bounds[text_indices + 1]
        return (
            positions[in_bounds],
            text_indices[in_bounds],
            shingle_hashes[positions[in_bounds]],
        )

    def filter_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word_hashes = words.hashes()
        candidates_by_size = [
            find_candidates(words, word_hashes, size)
            for size in shingle_sizes or [SHINGLE_WORDS]
        ]
        return tuple(map(np.concatenate, zip(*candidates_by_size, strict=True)))

    return filter_shingles


def _count_corpus_shingles(corpus: Corpus, shingle_filter: ShingleFilter) -> DataFrame:
    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT):
            *_, shingle_hashes = shingle_filter(Words(batch[TEXT], NON_ALPHANUMERIC))
            yield pa.record_batch(
                list(np.unique(shingle_hashes, return_counts=True)),
                names=["token", "count"],
            )

    partial_counts_df = corpus.texts.select(TEXT).mapInArrow(
        count_shingles, "token long, count long"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def _scan(
    corpus: Corpus, shingle_filter: ShingleFilter, window_words: int
) -> DataFrame:
    """Emit one row per document (with a null ``token``) and one per candidate shingle, with its context words."""
    ddl = "key long, doc_id long, n_words long, token long, place long, context_start long, context array<string>"
    schema = ddl_to_arrow_schema(ddl)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT):
            words = Words(batch[TEXT], NON_ALPHANUMERIC)
            doc_columns = [batch[KEY], batch[DOC_ID], pa.array(np.diff(words.bounds))]
            yield pa.record_batch(
                [
                    *doc_columns,
                    *(
                        pa.nulls(len(batch), data_type)
                        for data_type in schema.types[3:]
                    ),
                ],
                schema=schema,
            )
            positions, text_indices, shingle_hashes = shingle_filter(words)
            text_starts = words.bounds[text_indices]
            text_ends = words.bounds[text_indices + 1]
            context_starts = np.maximum(positions - window_words + 1, text_starts)
            context_ends = np.minimum(positions + window_words, text_ends)
            shingle_columns = [
                shingle_hashes,
                positions - text_starts,
                context_starts - text_starts,
                _build_list_array(
                    words.strings, context_starts, context_ends - context_starts
                ),
            ]
            yield pa.record_batch(
                [
                    *(column.take(text_indices) for column in doc_columns),
                    *shingle_columns,
                ],
                schema=schema,
            )

    return corpus.texts.mapInArrow(scan_partition, ddl)


def _build_list_array(
    take: Callable[[np.ndarray], pa.Array], starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()),
        take(concat_ranges(starts, lengths)),
    )
