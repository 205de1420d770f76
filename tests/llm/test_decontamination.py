"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import random
import re
from collections import defaultdict

import pytest

from barloom.llm import decontamination
from barloom.runtime import create_small_df
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_text,
    with_edge_case_rows,
)

QUESTIONS = [make_text(f"item {index}", index + 4, 40) for index in range(20)]
ITEMS = [
    *enumerate(QUESTIONS),
    (100, QUESTIONS[9]),
    (9, QUESTIONS[9]),
    (None, "no id here"),
    (21, None),
    (22, "?!"),
]
ITEMS += [(23, "Solo"), (24, "two words"), (25, "la " * 12), (23, "ÉTÉ 42")]


def make_benchmark_df(spark, items):
    return create_small_df(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS window", "2 AS token"
    )


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(rows, items, ngram_size):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def quoting(seed):
    rng = random.Random(seed)
    excerpts = (
        rng.choice(QUESTIONS).split()[rng.randrange(3) :][: rng.randrange(8, 25)]
        for _ in range(seed % 4)
    )
    return f" {make_text(seed, seed % 3, 40)} ".join(
        rng.choice([" ", ", ", "_\n"]).join(excerpt).title() for excerpt in excerpts
    )


ROWS = with_edge_case_rows(
    [
        QUESTIONS[9],
        "SOLO!",
        *map(quoting, range(150)),
        "two",
        "words",
        "no id here",
        "la " * 30,
    ]
)
ROWS += [(900, "été 42 ÉTÉ-42"), (901, f"{make_text('long', 200_000)} {QUESTIONS[15]}")]


@pytest.mark.parametrize("size", [10, 2])
def test_overlaps_match_brute_force_reference(spark, size):
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, ROWS), make_benchmark_df(spark, ITEMS), size
    )
    assert_rows_equal(overlaps_df, reference_contamination(ROWS, ITEMS, size))


def test_saturated_bitmap_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BITMAP_BITS", 64)
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, ROWS[:100]), make_benchmark_df(spark, ITEMS)
    )
    assert_rows_equal(overlaps_df, reference_contamination(ROWS[:100], ITEMS, 10))


def test_drop_contaminated_preserves_clean_rows_and_schema(spark):
    docs_df = make_documents_df(
        spark, [(1, QUESTIONS[12]), (2, " ".join(QUESTIONS[12].split()[:9])), (3, None)]
    )
    clean_df = decontamination.drop_contaminated(
        docs_df, make_benchmark_df(spark, ITEMS)
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


@pytest.mark.parametrize(("rows", "items"), [([], ITEMS), (ROWS[:5], [])])
def test_handles_empty_documents_or_benchmark(spark, rows, items):
    overlaps_df = decontamination.find_overlaps(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert_rows_equal(overlaps_df, reference_contamination(rows, items, 10))
