"""Helpers for building small test corpora. All text is synthetic."""

import os
import random

from barloom.runtime import create_small_df

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "hash",
    "token",
    "group_size",
    "_salt",
    "score",
    "spans",
    "ids",
    "kept",
    "other_2",
    "TEXT",
    "a.b",
)


def make_documents_df(spark, rows, n_partitions=3):
    """Build a repartitioned DataFrame from ``(doc_id, text)`` rows, adding ``source`` and the conflicting columns."""
    docs_df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return docs_df.selectExpr(
        "'web' AS source",
        "*",
        *(f"CAST(NULL AS string) AS `{name}`" for name in CONFLICTING_COLUMNS),
    )


def make_text(seed, n_words, vocab_size=5000):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocab_size)) for _ in range(n_words))


def make_word(word_id):
    """Map an integer to a unique synthetic word."""
    syllables = ("ka", "lo", "mi", "nú", "pe", "ra", "so", "tä", "vu", "we")
    return "".join(syllables[int(digit)] for digit in str(word_id))


def with_edge_case_rows(texts):
    """Assign ids starting at 10, and append nulls, empty texts, duplicate rows and ids, and int64 boundary ids."""
    first, second = texts[:2]
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, None),
        (None, first),
        (None, make_text("no id", 60)),
        (None, None),
    ]
    edge_cases += [
        (11, second),
        (11, make_text("same id", 60)),
        (-(2**63), make_text("least", 60)),
        (2**63 - 1, second),
    ]
    return [*enumerate(texts, start=10), *edge_cases]


def sort_documents(rows):
    """Sort rows by id (nulls last) and then text bytes, replacing null texts with empty strings."""
    return sorted(
        ((doc_id, text or "") for doc_id, text in rows),
        key=lambda row: (row[0] is None, row[0] or 0, row[1].encode()),
    )


def assert_rows_equal(actual_df, expected_rows):
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""

    def normalize(value):
        return [*map(normalize, value)] if isinstance(value, list | tuple) else value

    assert sorted(normalize(actual_df.collect()), key=repr) == sorted(
        normalize(list(expected_rows)), key=repr
    )


def get_data_folder(scale_factor="sf0.001"):
    """Return the test data folder for a scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)
