"""Test suffix sorting and substring deduplication against Python reference implementations."""

import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import suffix_dedup, suffix_sort
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    sort_documents,
    make_text,
    with_edge_case_rows,
)


def reference_suffix_dedup(rows, min_bytes):
    seen = set()
    for doc_id, text in sort_documents(rows):
        data = text.encode()
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if data[start : start + min_bytes] in seen:
                removal_mask[start : start + min_bytes] = True
            seen.add(data[start : start + min_bytes])
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(data)), removal_mask.__getitem__
            )
            if is_removed
        ]
        retained = np.frombuffer(data, np.uint8)[~removal_mask].tobytes()
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained


def make_rows_with_repeated_substrings():
    rng = random.Random(0)
    source = make_text("source", 3_000)

    def sample_passage():
        start = rng.randrange(len(source))
        length = rng.choice([30, 90, 95, 100, 150, 600])
        return source[start : start + length] + make_text(
            rng.random(), rng.randrange(9)
        )

    texts = [
        "".join(sample_passage() for _ in range(rng.randrange(1, 8)))
        for _ in range(120)
    ]
    ascii_text = "".join(rng.choices("abcdefgh", k=300))
    texts += [
        ascii_text[:100],
        ascii_text[:100],
        ascii_text[100:199],
        ascii_text[100:199],
        ascii_text[150:],
        ascii_text[50:250],
    ]
    long_text = make_text("long", 30_000)
    return with_edge_case_rows(
        [
            *texts,
            "a" * 100,
            "a" * 5_000,
            "ab\0" * 700,
            ascii_text[:70] * 4,
            f"{long_text} {long_text[5_000:45_000]}",
        ]
    )


@pytest.mark.parametrize("min_bytes", [100, 8, 41])
def test_substring_dedup_matches_reference(spark, monkeypatch, min_bytes):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 20_000)
    rows = make_rows_with_repeated_substrings()
    assert_rows_equal(
        suffix_dedup.remove_repeated_substrings(
            make_documents_df(spark, rows), min_bytes
        ),
        reference_suffix_dedup(rows, min_bytes),
    )


def test_frequent_passage_is_deduplicated_across_multiple_bins(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_BIN_PIECES", 20)
    rows = [
        (
            seed,
            f"{make_text(seed, 20, 4)} {make_text('common', seed % 3 * 7)} {make_text(-seed, 20, 4)}",
        )
        for seed in range(400)
    ]
    assert_rows_equal(
        suffix_dedup.remove_repeated_substrings(make_documents_df(spark, rows, 8)),
        reference_suffix_dedup(rows, 100),
    )


def test_large_duplicate_group_is_shuffled_once_per_task(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MAX_BIN_PIECES", 20)
    original_marks = suffix_dedup._marks
    shuffled_rows = []
    monkeypatch.setattr(
        suffix_dedup,
        "_marks",
        lambda df, size: shuffled_rows.extend(df.collect()) or original_marks(df, size),
    )
    rows = [(doc_id, make_text("copy", 60)) for doc_id in range(500)]
    assert_rows_equal(
        suffix_dedup.remove_repeated_substrings(make_documents_df(spark, rows)),
        reference_suffix_dedup(rows, 100),
    )
    assert len(shuffled_rows) < sum(len(text) for _, text in rows) / 10


def assert_sorted_like_python(strings):
    sorter = suffix_sort.SuffixSorter(strings)
    suffixes = {
        start + offset: string[offset:]
        for start, string in zip(sorter.starts.tolist(), strings, strict=True)
        for offset in range(len(string) - suffix_sort.COVER_PERIOD + 1)
    }
    buckets = list(sorter.sorted_buckets(np.array(list(suffixes), np.int64)))
    assert np.concatenate(buckets).tolist() == sorted(suffixes, key=suffixes.get)
    return buckets


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0", b"\xff", b"a" * 9, b"ab" * 8]), max_size=20
        ).map(b"".join),
        min_size=1,
    )
)
def test_sorts_suffixes_with_long_common_prefixes(strings):
    assert_sorted_like_python(strings + strings[:2])


def test_sorted_suffixes_are_yielded_in_buckets(monkeypatch):
    monkeypatch.setattr(suffix_sort, "BUCKET_SUFFIXES", 1024)
    assert (
        len(
            assert_sorted_like_python(
                [make_text(seed % 30, 40).encode() for seed in range(50)]
            )
        )
        > 10
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_below_min_bytes(spark, rows):
    assert_rows_equal(
        suffix_dedup.remove_repeated_substrings(make_documents_df(spark, rows)),
        reference_suffix_dedup(rows, 100),
    )
