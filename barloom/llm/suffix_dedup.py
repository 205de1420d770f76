"""Exact substring deduplication (Lee et al., 2022) using suffix sorting.

Suffixes that start with the same *window* of ``min_bytes`` bytes are adjacent in the suffix array. The array is
built in independent partitions, and only for text that could contain a duplicate:

1. A window's *anchor* (minimizer) is its ``ANCHOR_BYTES`` substring with the smallest hash. Equal windows have
   equal anchors, so anchors partition the suffixes into bins. Consecutive windows usually share an anchor and
   are shuffled together as one *segment*.
2. Anchors are counted across the corpus. A unique anchor cannot be in a duplicate, so its text is never shuffled.
3. Tasks group whole bins into blocks and :mod:`sort their suffixes <barloom.llm.suffix_sort>`. In each run of
   suffixes with the same window, all but the earliest are marked as duplicates.
4. The marked ranges are joined back to their documents and removed.
"""

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    ddl_to_arrow_schema,
    sliding_byte_view,
    rows_to_batches,
    to_byte_buffer,
    mix64,
    concat_ranges,
    batches_to_rows,
    run_start_mask,
    rolling_hashes,
    slice_batches,
)
from barloom.llm.corpus import DOC_ID, KEY, TEXT, Corpus
from barloom.llm.groups import compute_local_counts, filter_repeated_postings
from barloom.llm.steps import steps, store
from barloom.llm.suffix_sort import SuffixSorter
from barloom.runtime import hash_repartition

ANCHOR_BYTES = 32
BLOCK_BYTES = 1 << 18
# Skew threshold: if an anchor has more segments than this, each of its windows is binned by its own hash.
MAX_BIN_PIECES = 40_000

_STRIP_SIZE = 1 << 15
_WINDOWS_PER_SEGMENT = 128
_MAX_CACHED_SEGMENTS = 200_000

# (document key, start offset, content)
Segment = tuple[int, int, bytes]
# (document key, start offset, number of consecutive duplicate windows)
DuplicateRange = tuple[int, int, int]


def remove_repeated_substrings(docs_df: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, removed ``spans`` (``start``, ``end``) and ``kept`` bytes.

    Text is treated as UTF-8 bytes. A byte is removed if it is part of a ``min_bytes``-long substring that also
    starts earlier in the same document or in an earlier one. Substrings never cross document boundaries, may
    overlap their earlier occurrence, and are matched against the original input. Spans are maximal and may start
    or end inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Among duplicate rows the first
    keeps its text, and rows with a null id sort last. Other columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("repeats must be 8 bytes or longer")
    corpus = Corpus(docs_df)
    texts_df = corpus.texts.withColumn(TEXT, F.col(TEXT).cast("binary"))
    with steps(corpus.spark) as step:
        repeated_df = filter_repeated_postings(
            _build_postings(texts_df, min_bytes), step
        )
        ranges_df = _marks(
            _extract_candidate_segments(texts_df, repeated_df, min_bytes), min_bytes
        )
        ranges_by_doc_df = store(
            ranges_df.groupBy(KEY).agg(
                F.collect_list(F.array("start", "n_windows")).alias("marks")
            )
        )
    return _remove_marked_spans(
        texts_df.join(ranges_by_doc_df.hint("merge"), KEY, "left"), min_bytes
    )


def _build_postings(texts_df: DataFrame, min_bytes: int) -> DataFrame:
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT, 16 << 20):
            segment_arrays = [
                _split_anchored_segments(sub_batch, min_bytes)
                for sub_batch in slice_batches([batch], TEXT)
            ]
            tokens, keys, starts, n_windows, n_anchors = map(
                np.concatenate, zip(*segment_arrays, strict=True)
            )
            position_columns = {
                KEY: keys,
                "start": starts.astype(np.int32),
                "n_windows": n_windows.astype(np.int32),
            }
            yield pa.record_batch(
                {
                    "token": tokens,
                    **position_columns,
                    "n_local": compute_local_counts(tokens, n_anchors),
                }
            )

    # Sort so that a retried task sees the same batches.
    sorted_df = texts_df.select(KEY, TEXT).sortWithinPartitions(KEY)
    return sorted_df.mapInArrow(
        emit_postings, "token long, key long, start int, n_windows int, n_local int"
    )


def _split_anchored_segments(
    batch: pa.RecordBatch, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Split texts into segments and return each one's anchor, document key, start, window count and anchor count."""
    data, offsets = to_byte_buffer(batch[TEXT])
    change_points, anchors = _find_anchor_changes(
        np.pad(data, (0, min_bytes)), min_bytes
    )
    window_ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, offsets, window_ends]))
    boundaries = boundaries[run_start_mask(boundaries)]
    doc_indices = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    fits_in_doc = boundaries[:-1] < window_ends[doc_indices]
    starts = boundaries[:-1][fits_in_doc]
    n_windows = np.diff(boundaries)[fits_in_doc]
    doc_indices = doc_indices[fits_in_doc]
    anchors = anchors[np.searchsorted(change_points, starts, side="right") - 1]
    starts = starts - offsets[doc_indices]
    # Text with a short period produces the same anchor repeatedly, so merge those consecutive segments.
    run_starts = np.flatnonzero(
        run_start_mask(anchors)
        | run_start_mask(doc_indices)
        | run_start_mask(starts // _WINDOWS_PER_SEGMENT)
    )
    keys = batch[KEY].to_numpy()[doc_indices[run_starts]]
    n_anchors = np.diff(run_starts, append=len(starts))
    return (
        anchors[run_starts].view(np.int64),
        keys,
        starts[run_starts],
        np.add.reduceat(n_windows, run_starts),
        n_anchors,
    )


def _find_anchor_changes(
    data: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and anchor hashes of windows whose anchor position differs from the previous window's."""
    n_words = max(min(ANCHOR_BYTES, min_bytes // 2) // 8, 1)
    n_candidates = min_bytes - 8 * n_words + 1
    position_mask = np.uint64((1 << (_STRIP_SIZE + min_bytes).bit_length()) - 1)
    change_points, anchors, prev_position = [], [], -1
    for strip_start in range(0, len(data) - min_bytes + 1, _STRIP_SIZE):
        hashes = rolling_hashes(
            mix64(
                sliding_byte_view(
                    data[strip_start : strip_start + _STRIP_SIZE + min_bytes - 1], "<u8"
                )
            ),
            n_words,
            8,
        )
        rolling_min = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while shift := min(width, n_candidates - width):
            rolling_min = np.minimum(rolling_min[:-shift], rolling_min[shift:])
            width = width + shift
        window_starts = np.flatnonzero(run_start_mask(rolling_min))
        positions = (rolling_min[window_starts] & position_mask).view(np.int64)
        is_new = strip_start + positions != prev_position
        prev_position = strip_start + positions[-1]
        change_points.append(strip_start + window_starts[is_new])
        anchors.append(hashes[positions[is_new]])
    return np.concatenate(change_points), np.concatenate(anchors)


def _extract_candidate_segments(
    texts_df: DataFrame, repeated_df: DataFrame, min_bytes: int
) -> DataFrame:
    """Extract the bytes of segments with a repeated anchor. Duplicates detected within a task are emitted with null bytes."""
    ddl = "bin long, key long, start int, n_windows int, bytes binary"
    schema = ddl_to_arrow_schema(ddl)
    max_bin_segments = MAX_BIN_PIECES

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        seen: set[bytes] = set()

        def emit_segment(
            bin_id: int, key: int, start: int, content: bytes, is_skewed: bool
        ) -> Iterator[tuple]:
            n_windows = len(content) - min_bytes + 1
            if content in seen:
                yield key, key, start, n_windows, None
            elif is_skewed:
                for offset in range(n_windows):
                    window = content[offset : offset + min_bytes]
                    yield from emit_segment(
                        bin_id ^ zlib.crc32(window),
                        key,
                        start + offset,
                        window,
                        is_skewed=False,
                    )
            else:
                yield bin_id, key, start, n_windows, content
            if len(seen) >= _MAX_CACHED_SEGMENTS:
                seen.clear()
            seen.add(content)

        for key, text, segments in batches_to_rows(slice_batches(batches, TEXT)):
            for start, n_windows, anchor, n_total in segments:
                content = text[start : start + n_windows + min_bytes - 1]
                yield from emit_segment(
                    anchor, key, start, content, is_skewed=n_total > max_bin_segments
                )

    sorted_segments = F.sort_array(
        F.collect_list(F.array("start", "n_windows", "token", "n_total"))
    )
    joined_df = texts_df.select(KEY, TEXT).join(
        repeated_df.groupBy(KEY).agg(sorted_segments.alias("pieces")), KEY
    )
    return joined_df.sortWithinPartitions(KEY).mapInArrow(
        lambda batches: rows_to_batches(extract_segments(batches), schema), ddl
    )


def _marks(pieces: DataFrame, min_bytes: int) -> DataFrame:
    ddl = "key long, start int, n_windows int"
    schema = ddl_to_arrow_schema(ddl)
    block_bytes = BLOCK_BYTES

    def find_duplicate_ranges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[DuplicateRange]:
        block = []
        size = 0
        prev_bin_id = None
        prev_content = None
        for bin_id, key, start, n_windows, content in batches_to_rows(batches):
            if bin_id != prev_bin_id and size >= block_bytes:
                yield from _find_duplicate_windows(block, min_bytes)
                block, size = [], 0
            prev_bin_id = bin_id
            # A single-window bin can hold an unbounded number of duplicates. They arrive sorted, so buffer only the first.
            if content is None or (n_windows == 1 and content == prev_content):
                yield key, start, n_windows
            else:
                block.append((key, start, content))
                size, prev_content = size + len(content), content
        if block:
            yield from _find_duplicate_windows(block, min_bytes)

    sorted_df = hash_repartition(pieces, "bin").sortWithinPartitions(
        "bin", KEY, "start"
    )
    return sorted_df.mapInArrow(
        lambda batches: rows_to_batches(find_duplicate_ranges(batches), schema), ddl
    )


def _find_duplicate_windows(
    block: list[Segment], min_bytes: int
) -> Iterable[DuplicateRange]:
    """Sort a block's suffixes and return the ranges of windows that also occur at an earlier position."""
    keys, starts, contents = zip(*sorted(block), strict=True)
    sorter = SuffixSorter(list(contents))
    windows = sliding_byte_view(sorter.data, f"S{min_bytes}")
    is_duplicate = np.zeros(len(sorter.data), bool)
    n_windows = np.array([len(content) for content in contents]) - min_bytes + 1
    for suffixes in sorter.sorted_buckets(concat_ranges(sorter.starts, n_windows)):
        is_duplicate[suffixes] = True
        is_duplicate[
            np.minimum.reduceat(
                suffixes, np.flatnonzero(run_start_mask(windows[suffixes]))
            )
        ] = False
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_indices = np.searchsorted(sorter.starts, run_starts, side="right") - 1
    doc_offsets = (
        np.array(starts)[segment_indices] + run_starts - sorter.starts[segment_indices]
    )
    return zip(
        np.array(keys)[segment_indices].tolist(),
        doc_offsets.tolist(),
        (run_ends - run_starts).tolist(),
        strict=True,
    )


def _remove_marked_spans(marked_df: DataFrame, min_bytes: int) -> DataFrame:
    ddl = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    schema = ddl_to_arrow_schema(ddl)

    def remove_spans(
        doc_id: int | None, text: bytes, duplicate_ranges: list[list[int]] | None
    ) -> tuple:
        span_bounds = []
        for start, n_windows in duplicate_ranges or ():
            end = start + n_windows - 1 + min_bytes
            if span_bounds and start <= span_bounds[-1]:
                span_bounds[-1] = end
            else:
                span_bounds += start, end
        retained_bounds = [0, *span_bounds, len(text)]
        deduplicated_text = b"".join(
            text[start:end]
            for start, end in zip(
                retained_bounds[::2], retained_bounds[1::2], strict=True
            )
        )
        return (
            doc_id,
            len(text),
            list(zip(span_bounds[::2], span_bounds[1::2], strict=True)),
            deduplicated_text,
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT):
            yield from rows_to_batches(
                (remove_spans(*row) for row in batches_to_rows([batch])), schema
            )

    return marked_df.select(
        DOC_ID, TEXT, F.sort_array("marks").alias("marks")
    ).mapInArrow(process_partition, ddl)
