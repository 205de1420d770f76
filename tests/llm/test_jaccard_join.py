"""Test the Jaccard join, PartEnum signatures and connected components against brute-force references."""

import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import jaccard_join
from barloom.llm.components import connected_components, local_connected_components
from barloom.llm.partenum import PartEnum
from barloom.llm.steps import steps
from barloom.runtime import create_small_df
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    sort_documents,
    make_text,
    with_edge_case_rows,
    make_word,
)


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            make_word(rng.randrange(50))
        ] * rng.randrange(2)
    return " ".join(words)


def connected_component_labels(n_nodes, edges):
    labels = list(range(n_nodes))
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def reference_jaccard_join(rows, n, threshold):
    doc_ids = [doc_id for doc_id, _ in sort_documents(rows)]
    tokenized = [text.encode().lower().split() for _, text in sort_documents(rows)]
    shingle_sets = [
        (
            {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))}
            if words
            else set()
        )
        for words in tokenized
    ]
    edges = [
        (src, dst)
        for src, left in enumerate(shingle_sets)
        for dst, right in enumerate(shingle_sets[:src])
        if (overlap := len(left & right))
        and Fraction(overlap, len(left) + len(right) - overlap)
        >= Fraction(str(threshold))
    ]
    for node, root in enumerate(connected_component_labels(len(doc_ids), edges)):
        yield doc_ids[node], len(shingle_sets[node]), doc_ids[root], sum(
            node in edge for edge in edges
        ), node == root


def make_near_duplicate_rows():
    texts = [
        apply_random_edits(make_text(size, size), seed % 5, seed)
        for size in (300, 3, 12, 40, 85, 130)
        for seed in range(12)
    ]
    source_words = make_text("drift", 400).split()
    texts += [" ".join(source_words[start : start + 200]) for start in range(0, 200, 9)]
    long_text = make_text("long", 60_000)
    return with_edge_case_rows(
        [
            *texts,
            "One",
            "oNE\x0b",
            "one two",
            "one\xa0two",
            "a " * 500,
            "a " * 7,
            long_text,
            apply_random_edits(long_text, 200, 0),
        ]
    )


@pytest.mark.parametrize(("n", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_clusters_and_link_counts_match_brute_force(spark, n, threshold):
    rows = make_near_duplicate_rows()
    assert_rows_equal(
        jaccard_join.find_near_duplicates(make_documents_df(spark, rows), n, threshold),
        reference_jaccard_join(rows, n, threshold),
    )


def test_skewed_cluster_is_verified_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    texts = [
        apply_random_edits(make_text("hot", 120), seed % 4, seed) for seed in range(150)
    ]
    rows = list(
        enumerate(
            texts
            + [
                f"{make_text('boilerplate', 50)} {make_text(seed, seed % 40)}"
                for seed in range(300)
            ]
        )
    )
    docs = make_documents_df(spark, rows)
    expected = list(reference_jaccard_join(rows, 3, 0.9))
    assert_rows_equal(jaccard_join.find_near_duplicates(docs, 3, 0.9), expected)
    assert_rows_equal(
        jaccard_join.find_near_duplicates(docs, 3, 0.9, count_links=False),
        [(*row[:3], row[4]) for row in expected],
    )


def test_verification_work_is_linear_in_dense_cluster_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCUMENTS", 16)
    original_verify = jaccard_join._verify
    row_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "_verify",
        lambda df, scheme: row_counts.append(df.count()) or original_verify(df, scheme),
    )
    rows = [
        (doc_id, f"{make_text('page', 100)} visit {doc_id}") for doc_id in range(2_000)
    ]
    assert [
        row.doc_id
        for row in jaccard_join.drop_near_duplicates(
            make_documents_df(spark, rows)
        ).collect()
    ] == [0]
    assert sum(row_counts) <= 10 * len(rows)


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700),
    st.sampled_from(["1/3", "4/5", "9/10", "1"]),
    st.floats(0, 1),
    st.integers(0, 10**6),
)
def test_sets_at_threshold_share_more_signatures_than_can_be_pruned(
    overlap, threshold, split_fraction, seed
):
    scheme = PartEnum(1, Fraction(threshold))
    words = [f"w{seed}x{i}" for i in range(int(overlap / scheme.threshold))]
    split_index = overlap + round(split_fraction * (len(words) - overlap))
    hashes, offsets = scheme.shingle_sets(
        pa.array(
            [
                " ".join(words[:split_index]),
                " ".join(words[:overlap] + words[split_index:]),
            ]
        )
    )
    signatures, set_ids = scheme.signatures(hashes, offsets)
    assert (
        len(np.intersect1d(signatures[set_ids == 0], signatures[set_ids == 1]))
        > scheme.spare(np.diff(offsets)).max()
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((399, leaf) for leaf in range(100, 399)),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    expected = connected_component_labels(600, edges)
    assert local_connected_components(600, *np.array(edges).T).tolist() == expected
    with steps(spark) as step:
        components_df = connected_components(
            create_small_df(spark, edges, "one long, other long"), step
        )
        assert_rows_equal(
            components_df,
            [(node, root) for node, root in enumerate(expected) if node != root],
        )


def test_drop_near_duplicates_keeps_first_per_cluster_and_preserves_schema(spark):
    text = make_text(0, 200)
    docs = make_documents_df(
        spark,
        [(5, text), (2, f"{text} more"), (7, make_text(1, 200)), (8, None), (9, None)],
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [2, 7, 8, 9]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " ")]])
def test_handles_empty_input_and_blank_texts(spark, rows):
    assert_rows_equal(
        jaccard_join.find_near_duplicates(make_documents_df(spark, rows)),
        reference_jaccard_join(rows, 5, 0.8),
    )
