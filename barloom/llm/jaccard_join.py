"""Near-duplicate detection and clustering with an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are collapsed to one representative, the first of them.
2. Each document emits postings for its :mod:`PartEnum <barloom.llm.partenum>` signatures. It then skips as many
   of its most frequent shared signatures as the scheme allows, since these mostly come from boilerplate.
3. The first document with a signature is its *leader*. All documents that share any signature of a leader form
   one *bucket*, so two near-duplicates are compared once per bucket instead of once per common signature.
4. A bucket is split into blocks of bounded size, and each pair of blocks is a *tile* that one task verifies
   against the actual words. A tile returns one row per linked document, never one row per pair.

Counting links in a large bucket of distinct but similar texts requires every tile. Finding connected components
does not: a ring of adjacent block pairs connects most documents, and only those outside the bucket's largest
component are then compared with all blocks.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    lengths_to_offsets,
    to_byte_buffer,
    parent_indices,
    batches_to_rows,
    slice_batches,
)
from barloom.llm.components import connected_components, local_connected_components
from barloom.llm.corpus import DOC_ID, KEY, TEXT, Corpus
from barloom.llm.groups import (
    compute_local_counts,
    filter_repeated_postings,
    with_group_aggregates,
)
from barloom.llm.partenum import PartEnum
from barloom.llm.steps import Step, steps, store
from barloom.runtime import hash_repartition

# Approximate limits on the text size and document count of a block.
BLOCK_BYTES = 1 << 20
BLOCK_DOCUMENTS = 1024
_MATRIX_COLUMNS = 4096


def find_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, optionally ``n_links``, and ``kept`` for each document.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set holds its distinct
    n-grams of ``words`` words, or its whole word sequence if it is shorter. Two documents are linked if their sets
    have a Jaccard similarity of at least ``threshold``; there are no false negatives. ``component_id`` is the
    smallest id in the connected component, and exactly one row per component, with that id, is marked ``kept``.

    A text that is null or has no words has an empty set and no links. Duplicate rows are linked like any other
    duplicates, and null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    return _cluster_documents(
        Corpus(docs), _build_signature_scheme(words, threshold), count_links
    ).drop(KEY)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as ``kept``, with all their columns."""
    corpus = Corpus(docs)
    clustered = _cluster_documents(
        corpus, _build_signature_scheme(words, threshold), count_links=False
    )
    return corpus.without(clustered.filter(~F.col("kept")))


def _build_signature_scheme(words: int, threshold: float) -> PartEnum:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be above 0 and at most 1"
        )
    return PartEnum(words, Fraction(threshold).limit_denominator(1_000_000))


def _cluster_documents(
    corpus: Corpus, scheme: PartEnum, count_links: bool
) -> DataFrame:
    with steps(corpus.spark) as step:
        profiles = step(_build_document_profiles(corpus, scheme))
        exact_groups = store(
            with_group_aggregates(
                profiles, ["digest"], [KEY], representative=F.min(KEY)
            ).drop("digest")
        )
        with steps(corpus.spark) as temp_step:
            candidates = step(
                _find_candidates(
                    filter_repeated_postings(
                        _build_postings(corpus, scheme), temp_step
                    ),
                    exact_groups,
                )
            )

        def links_in(tiles: DataFrame) -> DataFrame:
            return step(
                _verify(tiles.join(candidates, KEY).join(corpus.texts, KEY), scheme)
            )

        bucket_members = candidates.select(
            KEY, "n_bytes", F.explode("leaders").alias("leader")
        )
        components = store(
            (_compute_components_with_degrees if count_links else _compute_components)(
                bucket_members, links_in, step
            )
        )

    # Both sides of these joins are plain shuffles, so AQE can split partitions skewed by a large group or component.
    labelled = exact_groups.hint("merge").join(
        components.withColumnRenamed("node", "representative"), "representative", "left"
    )
    labelled = labelled.withColumn(
        "component", F.coalesce("component", "representative")
    )
    n_links = (
        [(F.coalesce("n_links", F.lit(0)) + F.col("group_size") - 1).alias("n_links")]
        if count_links
        else []
    )
    return (
        labelled.hint("merge")
        .join(
            exact_groups.select(KEY, DOC_ID).toDF("component", "component_id"),
            "component",
        )
        .select(
            KEY,
            DOC_ID,
            "n_shingles",
            "component_id",
            *n_links,
            (F.col(KEY) == F.col("component")).alias("kept"),
        )
    )


def _compute_components_with_degrees(
    seats: DataFrame, links_in: Step, step: Step
) -> DataFrame:
    links = links_in(_assign_block_pairs(seats.withColumn("settled", F.lit(False))))
    degrees = links.groupBy(F.col(KEY).alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    return degrees.join(
        connected_components(links.select(KEY, "root"), step), "node", "left"
    )


def _compute_components(seats: DataFrame, links_in: Step, step: Step) -> DataFrame:
    seats = step(
        with_group_aggregates(
            seats, ["leader"], [KEY], min_size=2, n_blocks=_n_blocks(F.lit(True))
        )
    )
    block, *adjacent_blocks = (
        F.pmod(F.hash(KEY).cast("long") + offset, "n_blocks") for offset in (0, -1, 1)
    )
    paired_block = F.explode(F.array_distinct(F.array(block, *adjacent_blocks))).alias(
        "facing"
    )
    ring_links = links_in(
        seats.select(KEY, "leader", block.alias("block"), paired_block)
    )
    components = connected_components(ring_links.select(KEY, "root"), step)
    large_buckets = seats.filter(F.col("n_blocks") > 3).select(KEY, "n_bytes", "leader")
    if large_buckets.isEmpty():
        return components

    labelled = large_buckets.join(
        components.toDF(KEY, "label"), KEY, "left"
    ).withColumn("label", F.coalesce("label", KEY))
    labelled = step(
        with_group_aggregates(labelled, ["leader", "label"], [KEY]).withColumnRenamed(
            "group_size", "n_alike"
        )
    )
    with_largest = with_group_aggregates(
        labelled, ["leader"], [KEY], largest=F.max(F.struct("n_alike", "label"))
    )
    in_largest_component = (F.col("label") == F.col("largest.label")).alias("settled")
    remaining_links = links_in(
        _assign_block_pairs(
            with_largest.select(*large_buckets.columns, in_largest_component)
        )
    )
    return connected_components(
        components.union(remaining_links.select(KEY, "root")), step
    )


def _build_document_profiles(corpus: Corpus, scheme: PartEnum) -> DataFrame:
    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT):
            hashes, offsets = scheme.shingle_sets(batch[TEXT])
            shingle_sets, sizes = np.split(hashes, offsets[1:-1]), np.diff(offsets)
            # Give each empty set a unique digest, because it must not match any other document.
            digests = [
                (
                    hashlib.sha256(shingles).digest()[:16]
                    if len(shingles)
                    else key.tobytes()
                )
                for key, shingles in zip(
                    batch[KEY].to_numpy(), shingle_sets, strict=True
                )
            ]
            n_bytes = np.diff(to_byte_buffer(batch[TEXT])[1])
            stats = {
                "n_bytes": n_bytes,
                "n_shingles": sizes,
                "spare": scheme.spare(sizes),
            }
            yield pa.record_batch(
                {KEY: batch[KEY], DOC_ID: batch[DOC_ID], **stats, "digest": digests}
            )

    schema = "key long, doc_id long, n_bytes long, n_shingles long, spare long, digest binary"
    return corpus.texts.mapInArrow(profile_batches, schema)


def _build_postings(corpus: Corpus, scheme: PartEnum) -> DataFrame:
    def compute_signatures(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, set_indices = scheme.signatures(*scheme.shingle_sets(batch[TEXT]))
        return tokens, batch[KEY].to_numpy()[set_indices]

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, TEXT, 16 << 20):
            tokens, keys = map(
                np.concatenate,
                zip(
                    *map(compute_signatures, slice_batches([batch], TEXT)), strict=True
                ),
            )
            yield pa.record_batch(
                {"token": tokens, KEY: keys, "n_local": compute_local_counts(tokens)}
            )

    # Sort so that a retried task sees the same batches.
    texts = corpus.texts.select(KEY, TEXT).sortWithinPartitions(KEY)
    return texts.mapInArrow(emit_postings, "token long, key long, n_local int")


def _find_candidates(shared_postings: DataFrame, exact_groups: DataFrame) -> DataFrame:
    """Return the representatives that may have a link, each with the ``leaders`` of the buckets to search."""
    leaders_by_rarity = F.sort_array(
        F.collect_list(F.struct("n_total", "token", "first_key"))
    )["first_key"]
    leader_lists = shared_postings.groupBy(KEY).agg(leaders_by_rarity.alias("leaders"))
    prefix_length = F.size("leaders") - F.col("spare")
    representatives = (
        exact_groups.filter(F.col(KEY) == F.col("representative"))
        .join(leader_lists, KEY)
        .filter(prefix_length > 0)
    )
    leaders = F.array_distinct(F.slice("leaders", 1, prefix_length))
    return representatives.select(
        KEY, "n_bytes", F.col("group_size").alias("n_copies"), leaders.alias("leaders")
    )


def _n_blocks(condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the bucket members matching ``condition``."""
    load = F.when(
        condition,
        F.greatest(F.col("n_bytes") / BLOCK_BYTES, F.lit(1 / BLOCK_DOCUMENTS)),
    ).otherwise(0)
    return F.ceil(F.least(F.sum(load), F.count_if(condition) / 2))


def _assign_block_pairs(seats: DataFrame) -> DataFrame:
    """Assign each bucket member a ``block``, and emit one row per block it is compared with (``facing``).

    Members marked ``settled`` are already connected, so they are not compared with each other.
    """
    settled = F.col("settled")
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    block_counts = {"n_open": _n_blocks(~settled), "n_settled": _n_blocks(settled)}
    seats = with_group_aggregates(
        seats, ["leader"], [KEY], min_size=2, **block_counts
    ).filter(n_open > 0)
    block = F.when(settled, n_open + F.pmod(F.hash(KEY), n_settled)).otherwise(
        F.pmod(F.hash(KEY), n_open)
    )
    paired_block = F.explode(
        F.sequence(F.lit(0), F.when(settled, n_open).otherwise(n_open + n_settled) - 1)
    )
    return seats.select(
        KEY, "leader", block.alias("block"), paired_block.alias("facing")
    )


def _verify(members: DataFrame, scheme: PartEnum) -> DataFrame:
    """Verify candidate pairs, and return each linked document's link count and component root within each tile."""

    def extract_shingles(text: bytes) -> set[bytes]:
        words = text.lower().split()
        return {
            b" ".join(words[i : i + scheme.words])
            for i in range(max(len(words) - scheme.words, 0) + 1)
        }

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), rows in groupby(
            batches_to_rows(slice_batches(batches, TEXT)), lambda row: row[:3]
        ):
            *_, blocks, keys, n_copies, earlier_leaders, texts = zip(*rows, strict=True)
            blocks = np.array(blocks)
            keys = np.array(keys)
            n_copies = np.array(n_copies)
            left = np.flatnonzero(blocks == low)
            right = np.flatnonzero(blocks == high)
            # A pair that shares several buckets is counted only in the one with the smallest leader.
            candidate_pairs = _intersection_sizes(earlier_leaders, left, right) == 0
            candidate_pairs = (
                np.triu(candidate_pairs, 1) if low == high else candidate_pairs
            )
            if not candidate_pairs.any():
                continue
            sets = [extract_shingles(text) for text in texts]
            sizes = np.array([len(shingles) for shingles in sets])
            intersection = _intersection_sizes(sets, left, right)
            union = sizes[left, None] + sizes[right] - intersection
            is_similar = (
                intersection * scheme.threshold.denominator
                >= union * scheme.threshold.numerator
            )
            is_linked = is_similar & candidate_pairs
            n_links = np.zeros(len(keys), np.int64)
            n_links[left] += is_linked @ n_copies[right]
            n_links[right] += n_copies[left] @ is_linked
            src, dst = np.nonzero(is_linked)
            roots = keys[local_connected_components(len(keys), left[src], right[dst])]
            has_links = n_links > 0
            yield pa.record_batch(
                {
                    KEY: keys[has_links],
                    "root": roots[has_links],
                    "n_links": n_links[has_links],
                }
            )

    tile_cols = [
        "leader",
        F.least("block", "facing").alias("low"),
        F.greatest("block", "facing").alias("high"),
    ]
    earlier_leaders_col = F.filter(
        "leaders", lambda other: other < F.col("leader")
    ).alias("earlier_leaders")
    tiles = members.select(
        *tile_cols,
        "block",
        KEY,
        "n_copies",
        earlier_leaders_col,
        F.col(TEXT).cast("binary"),
    )
    tiles = hash_repartition(tiles, "leader", "low", "high").sortWithinPartitions(
        "leader", "low", "high", KEY
    )
    return tiles.mapInArrow(verify_tiles, "key long, root long, n_links long")


def _intersection_sizes(
    sets: Sequence[Iterable], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with each ``right`` set. Entries for self-pairs are not valid."""
    item_to_id: dict = {}
    item_ids = np.array(
        [
            item_to_id.setdefault(item, len(item_to_id))
            for items in sets
            for item in items
        ],
        np.int64,
    )
    is_shared = np.bincount(item_ids) > 1
    rows = parent_indices(lengths_to_offsets([len(items) for items in sets]))[
        is_shared[item_ids]
    ]
    columns = (np.cumsum(is_shared) - 1)[item_ids[is_shared[item_ids]]]
    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = is_shared.sum()
    for start in range(0, n_columns, _MATRIX_COLUMNS):
        in_chunk = (columns >= start) & (columns < start + _MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(sets), min(_MATRIX_COLUMNS, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
