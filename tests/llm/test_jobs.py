"""Test the built-in corpus jobs and the pipeline on the sample datasets and synthetic cases."""

import hashlib
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from barloom import cli
from barloom.llm import jobs, sql
from barloom.llm.__main__ import JOBS
from barloom.llm.chunks import resolve_tokenizer_path
from barloom.runtime import create_small_df
from tests.llm.corpora import (
    assert_rows_equal,
    get_data_folder,
    make_documents_df,
    make_text,
)
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_secret_scan import base_spans
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.llm.test_tokens import build_expected_token_stream
from tests.llm.test_toxicity import INSULTS, text_of


@pytest.fixture(scope="module")
def given(spark):
    return [
        tuple(row)
        for row in jobs.read_table(spark, get_data_folder())
        .select("doc_id", "text")
        .collect()
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_copies, sql.EXACT_DUPLICATES_SQL),
        (jobs.near_copies, sql.NEAR_DUPLICATES_SQL),
        (jobs.benchmark_overlaps, sql.BENCHMARK_OVERLAPS_SQL),
    ],
    ids=["exact_copies", "near_copies", "benchmark_overlaps"],
)
def test_job_matches_reference_sql(spark, job, statement):
    folder = get_data_folder("sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    result = job(spark, folder)
    expected = connection.sql(statement)
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


def test_cli_writes_job_output(spark, given, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark.newSession())
    cli.main(
        ["exact_copies", get_data_folder(), "--output", str(tmp_path / "result")], JOBS
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(given)


def test_bpe_round_trip(spark, given):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_VOCABULARY_FILE))
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in given
    ]
    result = jobs.bpe_round_trip(spark, get_data_folder())
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert_rows_equal(
        result,
        [
            (
                doc_id,
                len(ids),
                sha256(pack_token_ids(ids)),
                sha256(tokenizer.decode(ids, False).encode()),
            )
            for doc_id, ids in encoded
        ],
    )


def test_secret_spans(spark):
    input_rows = (
        jobs.read_table(spark, get_data_folder("sf0.01"))
        .select("doc_id", "text")
        .collect()
    )
    results_by_id = {
        row.doc_id: row
        for row in jobs.secret_spans(spark, get_data_folder("sf0.01")).collect()
    }
    assert len(results_by_id) == len(input_rows)
    for doc_id, text in input_rows:
        expected, row = [
            f"{kind}:{start}:{end}" for kind, start, end, *_ in base_spans(text)
        ], results_by_id[doc_id]
        assert row.base_sha256 == sha256(",".join(expected).encode())
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ] == expected
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        )
    assert any(row.n_assign for row in results_by_id.values())


def test_pseudonymized_texts(spark, given):
    results_by_id = {
        row.doc_id: row
        for row in jobs.pseudonymized_texts(spark, get_data_folder()).collect()
    }
    for doc_id, text in given:
        assert len(results_by_id[doc_id].text) == len(text)
        assert (results_by_id[doc_id].text != text) == (
            results_by_id[doc_id].n_replaced > 0
        )
        assert results_by_id[doc_id].n_replaced >= text.count("@mail") + text.count(
            ") 555-"
        )


def test_repeated_substrings(spark, given):
    reference_rows = reference_suffix_dedup(given, 100)
    expected = [
        (doc_id, n_bytes, n_bytes - len(retained), len(spans), sha256(retained))
        for doc_id, n_bytes, spans, retained in reference_rows
    ]
    assert_rows_equal(jobs.repeated_substrings(spark, get_data_folder()), expected)


def test_repeated_lines(spark, given):
    expected = [
        (doc_id, text, n_lines, len(removed))
        for doc_id, text, n_lines, removed in reference_line_dedup(given, 3)
    ]
    assert_rows_equal(jobs.repeated_lines(spark, get_data_folder()), expected)


def test_stored_tokens(spark, given):
    expected = [
        (doc_id, start, n_tokens, zlib.crc32(pack_token_ids(ids)))
        for doc_id, start, n_tokens, ids in build_expected_token_stream(given, 2)
    ]
    assert_rows_equal(jobs.stored_tokens(spark, get_data_folder()), expected)


def test_toxicity_model_generalizes_without_label_leakage(spark, tmp_path):
    folder = get_data_folder("sf0.1")
    labels = {
        row.doc_id: row.toxic
        for row in jobs.read_table(spark, folder, "labels").collect()
    }
    scores = sorted(jobs.toxicity_scores(spark, folder).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    eval_pairs = [
        (row.predicted, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert eval_pairs.count((1, 1)) >= 0.8 * (
        eval_pairs.count((1, 1)) + eval_pairs.count((0, 1))
    )
    assert eval_pairs.count((1, 0)) <= 0.01 * eval_pairs.count((0, 0))

    flipped_labels = [
        (row.doc_id, labels[row.doc_id] ^ row.held_out)
        for row in scores
        if row.doc_id in labels
    ]
    create_small_df(spark, flipped_labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert sorted(jobs.toxicity_scores(spark, str(tmp_path)).collect()) == scores


QUESTION = make_text("question", 15)
CLEAN_ROWS = [(seed, text_of(seed)) for seed in range(300)]
CLEAN_ROWS += [(300, make_text("long", 50_000)), (301, None), (None, text_of(302))]
TOXIC_DOCS = [(seed, text_of(seed, INSULTS)) for seed in range(400, 480)]
EXACT_DUPLICATE_DOCS = [(500, text_of(7).replace("k", "K")), (7, text_of(7)), (501, "")]
NEAR_DUPLICATE_DOCS = [
    (600, f"{text_of(8)} kalo"),
    (601, text_of(9).replace(" ", "\n")),
]
CONTAMINATED_DOCS = [(700, f"{text_of(700)} {QUESTION}")]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("planted")
    tables = {
        "documents": (
            [
                *CLEAN_ROWS,
                *TOXIC_DOCS,
                *EXACT_DUPLICATE_DOCS,
                *NEAR_DUPLICATE_DOCS,
                *CONTAMINATED_DOCS,
            ],
            "doc_id long, text string",
        ),
        "labels": (
            [(seed, int(seed >= 400)) for seed in (*range(200), *range(400, 460))],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, QUESTION), (2, None)], "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        create_small_df(spark, rows, schema).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


def test_each_stage_drops_only_its_target_documents(spark, planted):
    groups = [
        TOXIC_DOCS,
        EXACT_DUPLICATE_DOCS,
        NEAR_DUPLICATE_DOCS,
        CONTAMINATED_DOCS,
        CLEAN_ROWS,
    ]
    for index, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        docs = make_documents_df(
            spark, [row for group in groups[index:] for row in group]
        )
        filtered_df = stage(spark, docs, planted)
        assert filtered_df.dtypes == docs.dtypes
        assert_rows_equal(
            filtered_df,
            make_documents_df(
                spark, [row for group in groups[index + 1 :] for row in group]
            ).collect(),
        )


def test_pipeline_encodes_clean_documents(spark, planted):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.WORD_VOCABULARY_FILE))
    expected = [
        (
            doc_id,
            pack_token_ids(tokenizer.encode(text or "", add_special_tokens=False).ids),
        )
        for doc_id, text in CLEAN_ROWS
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, planted).select("doc_id", "ids"), expected
    )


def test_every_stage_handles_empty_input(spark, planted):
    assert [
        stage(spark, make_documents_df(spark, []), planted).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0] * 5
