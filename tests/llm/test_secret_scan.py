"""Test secret scanning and grammar inference. All credentials in this module are synthetic."""

import math
import random
import re
import string
from itertools import product

import pytest

from barloom.llm import automata, secret_scan
from barloom.runtime import create_small_df
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    make_text,
    with_edge_case_rows,
)

HEX = "0123456789abcdef"
CAPITALS = string.ascii_uppercase + string.digits
FRAGMENTS = [
    *" \"':=\n😀é-",
    "TOKEN",
    "Api_Key",
    "apikey",
    "passwd",
    "ſecret",
    "toKen",
    " = ",
    "AKIA",
    "Q7" * 8,
    "3f" * 6,
    "xyz",
]


def make_random_string(seed, alphabet, length):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
    candidates = [("assign", *match.span(), match.start(2)) for match in assignments]
    candidates += [
        ("access", *match.span(), match.start())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
    ]
    candidates += [
        ("hex", *match.span(), match.start())
        for match in re.finditer("[0-9a-f]+", text)
    ]
    min_lengths = {"assign": 6, "access": 20, "hex": 24}
    spans = [
        (kind, start, end, None, None, value_start)
        for kind, start, end, value_start in candidates
        if end - value_start >= min_lengths[kind]
    ]
    return sorted(spans, key=lambda span: span[1])


def test_learned_formats_do_not_change_base_spans(spark):
    texts = [make_random_string(seed, FRAGMENTS, 30) for seed in range(500)]
    rows = with_edge_case_rows(
        [
            *texts,
            "token=token =abcdefg",
            f"{make_text('long', 200_000)} secret: {'f' * 100_000}",
        ]
    )
    docs = make_documents_df(spark, rows)
    formats = secret_scan.learn_formats(secret_scan.extract_labelled_credentials(docs))
    assert sorted(formats) == ["access", "assign", "hex"]
    base_spans_df = secret_scan.scan_secrets(docs, formats).selectExpr(
        "doc_id", "filter(spans, span -> span.kind != 'learned')"
    )
    assert_rows_equal(
        base_spans_df, [(doc_id, base_spans(text or "")) for doc_id, text in rows]
    )


def test_assignment_span_includes_keyword_and_value_offset(spark):
    spans_df = secret_scan.scan_secrets(
        make_documents_df(spark, [(1, f"é Token = '{'3f' * 12}' passwd: short")]), {}
    )
    assert_rows_equal(
        spans_df,
        [(1, [("assign", 2, 35, None, None, 11), ("hex", 11, 35, None, None, 11)])],
    )


def test_learned_formats_detect_credentials_missed_by_base_patterns(spark):
    def make_service_key(seed):
        return (
            f"zq_{make_random_string(seed, string.ascii_letters + string.digits, 32)}"
        )

    labelled = [("service", make_service_key(seed)) for seed in range(300)]
    labelled += [
        ("licence", make_random_string(seed, HEX.upper(), 32)) for seed in range(300)
    ]
    labelled += [
        ("service", None),
        (None, "abcdef"),
        ("licence", ""),
        ("licence", "ünknown letters"),
    ]
    formats = secret_scan.learn_formats(
        create_small_df(spark, labelled, "kind string, credential string")
    )

    unseen = [(make_service_key(seed), "service") for seed in range(1000, 1050)]
    unseen += [
        (make_random_string(seed, HEX.upper(), 32), "licence")
        for seed in range(1000, 1050)
    ]
    benign_text = (
        "internationalization INTERNATIONALIZATION 4000123412341234 getElementsByClassName "
        + "-" * 40
    )
    benign_text += (
        " com/docs/2019/getting-started my_long_variable_name_2 2021-06-13_2021-09-21"
    )
    rows = [
        *((doc_id, f"é use {secret}.") for doc_id, (secret, _) in enumerate(unseen)),
        (-1, benign_text),
    ]
    spans_by_id = dict(
        secret_scan.scan_secrets(make_documents_df(spark, rows), formats).collect()
    )
    assert spans_by_id.pop(-1) == []
    hits = [
        [span[:4] for span in spans_by_id[doc_id]]
        == [("learned", 6, 6 + len(secret), format_name)]
        for doc_id, (secret, format_name) in enumerate(unseen)
    ]
    assert sum(hits) >= 95


@pytest.mark.parametrize(
    "layout",
    ["x0X0x0", "x0X0x0X0x0X0x0X", "x0X.0x0.X0x.0X0.x0X", "x0X=0x0", "x0X0" * 6],
)
def test_short_and_dotted_credential_spans_exclude_surrounding_punctuation(
    spark, layout
):
    def make_secret(seed):
        alphabets = {"x": "ghjkmnpq", "X": "GHJKMNPQ", "0": string.digits}
        return "".join(
            make_random_string(f"{seed} {index}", alphabets.get(char, char), 1)
            for index, char in enumerate(layout)
        )

    training_docs = make_documents_df(
        spark, [(seed, f"token: {make_secret(seed)}") for seed in range(300)]
    )
    formats = secret_scan.learn_formats(
        secret_scan.extract_labelled_credentials(training_docs)
    )
    templates = [
        "😀 use {} now",
        "use {}.",
        "well...\n...{}...",
        "id={}",
        "backup.{}.txt",
    ]
    rows = [
        (doc_id, template.format(make_secret(1000 + doc_id)))
        for doc_id, template in enumerate(templates)
    ]
    benign_row = (
        -1,
        "Plain words, e.g. www.example.org or version 10.4.2, width=100 and 3.14159.",
    )
    spans_by_id = dict(
        secret_scan.scan_secrets(
            make_documents_df(spark, [*rows, benign_row]), formats
        ).collect()
    )
    assert spans_by_id[-1] == []
    for doc_id, template in enumerate(templates):
        start = template.index("{")
        assert [span[:4] for span in spans_by_id[doc_id]] == [
            ("learned", start, start + len(layout), "assign")
        ]


def test_long_token_is_scored_even_if_shorter_than_all_training_credentials(spark):
    labelled = [("hex", make_random_string(seed, HEX, 40)) for seed in range(300)]
    formats = secret_scan.learn_formats(
        create_small_df(spark, labelled, "kind string, credential string")
    )
    (span,) = (
        secret_scan.scan_secrets(make_documents_df(spark, [(1, "3f" * 8)]), formats)
        .first()
        .spans
    )
    assert span[:4] == ("learned", 0, 16, "hex")


def test_inference_recovers_grammar_states():
    rng = random.Random(0)

    def sample_sentence():
        pairs = ""
        while rng.random() < 0.7:
            pairs += "ab"
        return f"k{pairs}"

    automaton = automata.infer_automaton(
        [sample_sentence() for _ in range(2_000)], "abk"
    )
    assert len(automaton.moves) == 3
    assert automaton.log_likelihood("k" + "ab" * 40) == pytest.approx(
        40 * math.log(0.7) + math.log(0.3), rel=0.1
    )
    assert automaton.log_likelihood("kba") < automaton.log_likelihood("kab") - 10
    short_strings = (
        "".join(symbols)
        for length in range(8)
        for symbols in product("abk", repeat=length)
    )
    assert sum(
        math.exp(automaton.log_likelihood(symbols)) for symbols in short_strings
    ) == pytest.approx(1 - 0.7**4, abs=0.03)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, make_random_string(0, CAPITALS, 30))]]
)
def test_handles_corpus_without_labelled_credentials(spark, rows):
    docs = make_documents_df(spark, rows)
    formats = secret_scan.learn_formats(secret_scan.extract_labelled_credentials(docs))
    assert_rows_equal(
        secret_scan.scan_secrets(docs, formats), [(doc_id, []) for doc_id, _ in rows]
    )
