"""Test BPE and the token store against whole-document encodings from the tokenizers library."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from barloom.llm import bpe, chunks, rans, token_store
from barloom.llm.jobs import BYTE_VOCABULARY_FILE, WORD_VOCABULARY_FILE
from barloom.runtime import create_small_df
from tests.llm.corpora import (
    assert_rows_equal,
    make_documents_df,
    sort_documents,
    make_text,
    with_edge_case_rows,
)
from tests.support.plans import get_physical_plan

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 ᠎    　\0aA.'!7İΣß中́😀à",
    *(
        "  ",
        "'s",
        "'LL",
        "the",
        "aaaa",
        "é",
        "ΟΔΟΣ",
        "1234",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


def jumble(seed):
    rng = random.Random(seed)
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(40)))


UNICODE_SAMPLE = " ".join(
    chr(code) for code in range(1, 0x20000, 7) if not 0xD800 <= code < 0xE000
)
ROWS = with_edge_case_rows(
    [
        *map(jumble, range(400)),
        "a" * 20_001,
        "." * 999,
        make_text("long", 150_000),
        UNICODE_SAMPLE,
    ]
)


@pytest.mark.parametrize("name", [WORD_VOCABULARY_FILE, BYTE_VOCABULARY_FILE])
def test_encode_and_decode_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(bpe, "PORTION_BYTES", 5_000)
    path = chunks.resolve_tokenizer_path(name)
    tokenizer = Tokenizer.from_file(path)
    docs = make_documents_df(spark, ROWS)
    encoded = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in sort_documents(ROWS)
    ]
    expected = [
        (doc_id, len(ids), ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_rows_equal(bpe.encode_and_decode(docs, path), expected)
    assert_rows_equal(
        bpe.decode(bpe.encode(docs, path), path),
        [(doc_id, text) for doc_id, _, _, text in expected],
    )


@pytest.mark.parametrize("texts", [[], [None, ""], [" \n "]])
def test_encodes_empty_and_blank_partitions(spark, texts):
    docs = make_documents_df(spark, list(enumerate(texts)))
    result = bpe.encode_and_decode(
        docs, chunks.resolve_tokenizer_path(WORD_VOCABULARY_FILE), packed=True
    )
    assert_rows_equal(result, [(doc_id, 0, b"", "") for doc_id in range(len(texts))])


def test_decoding_skips_null_and_unknown_ids(spark):
    path = chunks.resolve_tokenizer_path(BYTE_VOCABULARY_FILE)
    encoded_df = create_small_df(
        spark,
        [(1, None), (2, [64, None, -1, 10**6, 65])],
        "doc_id long, ids array<int>",
    )
    assert_rows_equal(bpe.decode(encoded_df, path), [(1, ""), (2, "ab")])


def build_expected_token_stream(rows, end_id):
    tokenizer = Tokenizer.from_file(chunks.resolve_tokenizer_path(BYTE_VOCABULARY_FILE))
    encoded = [
        (doc_id, [*tokenizer.encode(text, add_special_tokens=False).ids, end_id])
        for doc_id, text in sort_documents(rows)
    ]
    offsets = accumulate((len(ids) for _, ids in encoded), initial=0)
    return [
        (doc_id, offset, len(ids), ids)
        for (doc_id, ids), offset in zip(encoded, offsets, strict=False)
    ]


def test_token_store_round_trip_matches_reference_token_stream(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "BLOCK_TOKENS", 2_000)
    token_store.write_tokens(
        make_documents_df(spark, ROWS),
        str(tmp_path),
        chunks.resolve_tokenizer_path(BYTE_VOCABULARY_FILE),
        end_id=70_000,
    )
    expected = build_expected_token_stream(ROWS, 70_000)
    assert_rows_equal(token_store.read_tokens(spark, str(tmp_path)), expected)

    filtered_df = token_store.read_tokens(spark, str(tmp_path), between=(100, 205))
    assert_rows_equal(
        filtered_df,
        [row for row in expected if row[0] is not None and 100 <= row[0] <= 205],
    )
    assert "GreaterThanOrEqual(last_doc_id,100)" in get_physical_plan(filtered_df)
    assert token_store.read_tokens(spark, str(tmp_path), between=(5, 9)).count() == 0

    blocks = spark.read.parquet(str(tmp_path / "blocks")).select("block").toArrow()
    assert len(blocks) > 4
    assert blocks["block"].cast(pa.binary()).nbytes < 1.2 * sum(
        n_tokens for _, _, n_tokens, _ in expected
    )
    with pytest.raises(FileExistsError):
        token_store.write_tokens(
            make_documents_df(spark, []),
            str(tmp_path),
            chunks.resolve_tokenizer_path(BYTE_VOCABULARY_FILE),
            end_id=2,
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_token_store_handles_empty_input_and_empty_texts(spark, tmp_path, rows):
    with pytest.raises(FileNotFoundError):
        token_store.read_tokens(spark, str(tmp_path))
    token_store.write_tokens(
        make_documents_df(spark, rows),
        str(tmp_path),
        chunks.resolve_tokenizer_path(BYTE_VOCABULARY_FILE),
        end_id=2,
    )
    assert_rows_equal(
        token_store.read_tokens(spark, str(tmp_path)),
        build_expected_token_stream(rows, 2),
    )


def encode_random_ids(n_ids, n_symbols, seed=0):
    ids = np.random.default_rng(seed).zipf(1.3, n_ids) % n_symbols
    codec = rans.RansCodec(
        rans.normalize_frequencies(np.bincount(ids, minlength=n_symbols))
    )
    return ids, codec, codec.encode(ids)


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 3_000), st.sampled_from([1, 2, 300, 50_257]), st.integers(0, 99))
def test_rans_round_trip_for_any_block_size(n_ids, n_symbols, seed):
    ids, codec, block = encode_random_ids(n_ids, n_symbols, seed)
    assert codec.decode(block).tolist() == ids.tolist()


def test_block_compresses_near_entropy_and_decodes_from_checkpoint():
    segment_size = rans.MAX_LANES * rans.SEGMENT_STEPS
    ids, codec, block = encode_random_ids(2 * segment_size + 777, 5_000)
    probabilities = np.unique(ids, return_counts=True)[1] / len(ids)
    assert (
        8 * len(block)
        < 1.05 * len(ids) * -(probabilities * np.log2(probabilities)).sum()
    )

    # Flip one bit to corrupt the first segment.
    corrupted_block = block[:100_000] + bytes([block[100_000] ^ 1]) + block[100_001:]
    assert np.array_equal(
        codec.decode(corrupted_block, segment_size + 5, 2 * segment_size + 9),
        ids[segment_size + 5 : 2 * segment_size + 9],
    )
    for invalid_block in (corrupted_block, block[:-4_000], block[:10]):
        with pytest.raises(rans.CorruptBlockError):
            codec.decode(invalid_block)
    with pytest.raises(rans.CorruptBlockError, match="frequency table"):
        encode_random_ids(100, 5_000)[1].decode(block)
