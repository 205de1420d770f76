"""Test the toxicity classifier. The insults in this module are made-up words."""

import random

import pytest

from barloom.llm import toxicity
from barloom.llm.corpus import select_texts
from barloom.runtime import create_small_df
from tests.llm.corpora import make_documents_df, make_text, with_edge_case_rows

INSULTS = ("grumblewick", "snotterfud", "blitherjack")
MISSPELLED_INSULTS = ("grumblewik", "sn0tterfud", "BLITHERJAACK")


def text_of(seed, insults=()):
    rng = random.Random(seed)
    words = make_text(seed, 40).split()
    for _ in range(4 if insults else 0):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id long, toxic int").selectExpr(
        "*", "'x' AS text"
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = with_edge_case_rows(
        [text_of(seed, INSULTS if seed % 5 == 0 else ()) for seed in range(600)]
    )
    label_rows = [(seed + 10, int(seed % 5 == 0)) for seed in range(600)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (10, 0),
        (3, 7),
    ]
    return toxicity.train(make_documents_df(spark, rows), labels(spark, label_rows))


@pytest.mark.parametrize(
    ("insults", "is_toxic"), [((), False), (INSULTS, True), (MISSPELLED_INSULTS, True)]
)
def test_classifies_unseen_texts_and_misspellings(spark, classifier, insults, is_toxic):
    docs = make_documents_df(
        spark, [(seed, text_of(seed, insults)) for seed in range(1_000, 1_100)]
    )
    assert (
        sum(
            (row.score >= 0.5) == is_toxic
            for row in toxicity.score(docs, classifier).collect()
        )
        >= 97
    )


def test_score_depends_only_on_full_document_text(spark, classifier):
    long_text = make_text("long", 200_000)
    rows = with_edge_case_rows(
        [
            text_of(0, INSULTS),
            text_of(1),
            long_text,
            long_text + " grumblewick" * 20_000,
            "x" * 500_000,
        ]
    )
    scores = toxicity.score(make_documents_df(spark, rows), classifier).collect()
    scores_by_id = dict(scores)
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert scores_by_id[1] == scores_by_id[2] == scores_by_id[3] < 0.3
    assert scores_by_id[12] < 0.3 < scores_by_id[13]
    assert scores_by_id[10] == pytest.approx(
        max(score for doc_id, score in scores if doc_id is None)
    )


def test_drop_toxic_keeps_clean_rows_and_preserves_schema(spark, classifier):
    docs = make_documents_df(
        spark, [(1, text_of(2_000, INSULTS)), (2, text_of(2_001)), (3, None)]
    )
    filtered_df = toxicity.drop_toxic(docs, classifier)
    assert filtered_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [2, 3]


@pytest.mark.parametrize("bounds", [{"max_rows": 30}, {"max_bytes": 3_050}])
def test_training_sample_is_bounded_and_independent_of_partitioning(spark, bounds):
    rows = [(seed, "x" * 100) for seed in range(200)] * 2
    labels_df = labels(spark, [(seed, seed % 2) for seed in range(200)])
    single_partition_sample, multi_partition_sample = (
        toxicity.sample_training_data(
            select_texts(make_documents_df(spark, rows, n)),
            labels_df,
            toxicity.TrainingConfig(**bounds),
        )
        for n in (1, 7)
    )
    assert len(single_partition_sample) == 30
    assert single_partition_sample == multi_partition_sample


def test_training_is_independent_of_arrow_batch_size(spark):
    rows = [
        (seed, text_of(seed, INSULTS if seed % 5 == 0 else ())) for seed in range(300)
    ]

    def fit_parameters(batch_size):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
        labels_df = labels(session, [(seed, int(seed % 5 == 0)) for seed, _ in rows])
        return [
            values.tobytes()
            for values in vars(
                toxicity.train(make_documents_df(session, rows), labels_df)
            ).values()
        ]

    assert fit_parameters(7) == fit_parameters(1_000)


@pytest.mark.parametrize(
    ("rows", "known"), [([], []), ([(1, "a")], []), ([(1, None), (2, "a")], [(1, 0)])]
)
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, rows, known):
    docs = make_documents_df(spark, rows)
    assert toxicity.drop_toxic(
        docs, toxicity.train(docs, labels(spark, known)), 0.3
    ).count() == len(rows)
