"""Tests for exact deduplication."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from barloom.llm import exact_dedup, steps
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    sort_documents,
    make_text,
    with_edge_case_rows,
)
from tests.support.plans import get_physical_plan

LONG_TEXT = make_text("long", 300_000)
ROWS = with_edge_case_rows(
    [
        "One Text",
        "two",
        "one text",
        "ÉCU",
        "écu",
        "two",
        "two ",
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + "!",
    ]
)


def reference_exact_dedup(rows, keep, fold_case):
    ids_by_content = defaultdict(list)
    for doc_id, text in sort_documents(rows):
        ids_by_content[text.encode().lower() if fold_case else text.encode()].append(
            doc_id
        )
    for content, ids in ids_by_content.items():
        keep_id = {"smallest": min, "largest": max}[keep](
            (candidate for candidate in ids if candidate is not None), default=None
        )
        for position, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), position == ids.index(
                keep_id
            ), hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize(
    ("keep", "fold_case"), [("smallest", False), ("largest", True)]
)
def test_keeps_one_row_per_duplicate_group(spark, keep, fold_case):
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(
            make_documents_df(spark, ROWS), keep, fold_case
        ),
        reference_exact_dedup(ROWS, keep, fold_case),
    )


def test_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "content_hash", lambda text: F.length(text) % 2)
    assert_rows_equal(
        exact_dedup.find_exact_duplicates(make_documents_df(spark, ROWS)),
        reference_exact_dedup(ROWS, "smallest", False),
    )


def test_drop_exact_duplicates_preserves_schema_and_values(spark):
    docs_df = make_documents_df(
        spark, [(3, "a"), (1, None), (2, ""), (3, "a"), (None, "b")]
    )
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted((row[:3] for row in deduplicated_df.collect()), key=repr) == [
        ("web", 1, None),
        ("web", 3, "a"),
        ("web", None, "b"),
    ]


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(
        exact_dedup,
        "store",
        lambda df: plans.append(get_physical_plan(df)) or steps.store(df),
    )
    plans.append(
        get_physical_plan(
            exact_dedup.find_exact_duplicates(
                make_documents_df(spark, [(1, "a"), (2, "a")])
            )
        )
    )
    assert len(plans) == 3
    assert not any(
        udf_marker in plan
        for plan in plans
        for udf_marker in ("Python", "Pandas", "InArrow")
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.find_exact_duplicates(make_documents_df(spark, [])).count() == 0
