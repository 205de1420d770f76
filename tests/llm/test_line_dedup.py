"""Test deduplication of repeated line sequences against a pure Python reference."""

import random

import pytest

from barloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    sort_documents,
    make_text,
    with_edge_case_rows,
)


def reference_line_dedup(rows, min_lines):
    seen = set()
    for doc_id, text in sort_documents(rows):
        lines, removed = text.split("\n"), set()
        nonblank_lines = [
            (index, line.strip(" \t\r"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for length in range(1, min_lines + 1):
            for start in range(len(nonblank_lines) - length + 1):
                indices, window = zip(
                    *nonblank_lines[start : start + length], strict=True
                )
                if (
                    length in (min_lines, len(nonblank_lines))
                    or len(" ".join(window).encode().split()) > 50
                ):
                    if window in seen:
                        removed.update(range(indices[0], indices[-1] + 1))
                    seen.add(window)
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
        yield doc_id, cleaned_text, len(lines), sorted(removed)


def make_random_lines(seed):
    rng = random.Random(seed)
    return "\n".join(
        rng.choices(
            ["menu", "menu", " menu\r", "Menu", "é", "", " ", f"own {seed}"],
            k=rng.randrange(14),
        )
    )


@pytest.mark.parametrize("min_lines", [1, 3, 5])
def test_line_dedup_matches_reference(spark, min_lines):
    rows = with_edge_case_rows([make_random_lines(seed) for seed in range(200)])
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows), min_lines),
        reference_line_dedup(rows, min_lines),
    )


@pytest.mark.parametrize("min_lines", [2, 3, 5])
def test_mixed_paragraphs_and_short_lines_match_reference(spark, min_lines):
    lines = [
        "",
        "menu",
        *(make_text(n_words, n_words) for n_words in (10, 17, 25, 26, 50, 51, 200)),
    ]
    rows = with_edge_case_rows(
        [
            "\n".join(random.Random(seed).choices(lines, k=seed % 8))
            for seed in range(100)
        ]
    )
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows), min_lines),
        reference_line_dedup(rows, min_lines),
    )


@pytest.mark.parametrize(
    ("lengths", "removed"),
    [
        ([51], [1]),
        ([25, 26], [1, 2]),
        ([60, 0, 1], [1, 2, 3]),
        ([50], []),
        ([25, 25], []),
    ],
)
def test_duplicate_passage_below_min_lines_is_removed_only_above_word_threshold(
    spark, lengths, removed
):
    passage = "\n".join(
        make_text(seed, n_words).replace(" ", " \t")
        for seed, n_words in enumerate(lengths)
    )
    rows = [(doc_id, f"head {doc_id}\n{passage}\nfoot {doc_id}") for doc_id in (1, 2)]
    cleaned_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        cleaned_df.select("doc_id", "removed_lines"), [(1, []), (2, removed)]
    )


def test_duplicate_document_below_min_lines_is_emptied(spark):
    rows = list(
        enumerate(["menu", "home\nhelp", " menu", "home\n\nhelp", "menu\nhome\nhelp"])
    )
    cleaned_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [*rows[:2], (2, ""), (3, ""), rows[4]]
    )


def test_removes_duplicates_within_long_document(spark):
    rows = [
        (1, "\n".join(f"line {i % 70_000}" for i in range(120_000))),
        (2, "line 5\nline 6\nline 8"),
    ]
    assert_rows_equal(
        remove_repeated_lines(make_documents_df(spark, rows)),
        reference_line_dedup(rows, 3),
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0
