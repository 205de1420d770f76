"""Byte-pair encoding (BPE) using an inverted index of pair positions, and decoding.

The distinct words of a partition are concatenated into one linked list of symbols. The index maps the rank of
each mergeable pair to all positions where it occurs. Merges are applied in ascending rank order, each at all its
positions at once, and only the pairs adjacent to a merge are reindexed.

The vocabulary is loaded from a ``tokenizer.json`` with a byte-level BPE model, and token ids match those of the
``tokenizers`` library. That library handles normalization and pre-tokenization; merging is implemented here.
"""

import heapq
import json
import re
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from barloom.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from barloom.llm.chunks import (
    Tokens,
    build_ids_column,
    ids_type,
    validate_chunk_boundaries,
    tokenize_batches,
)
from barloom.llm.corpus import DOC_ID, select_texts

# Index about this many bytes of a partition's text at a time, to bound task memory.
PORTION_BYTES = 18 << 20

_NO_TOKEN = -1
_PAIR_BATCH_SIZE = 1 << 18
_STRING_BATCH_SIZE = 10_000


def encode(docs: DataFrame, tokenizer_path: str, packed: bool = False) -> DataFrame:
    """Tokenize each document into ``doc_id``, ``n_tokens`` and ``ids`` (an array, or ``packed`` 32-bit integers).

    Special tokens are not added, but any that appear literally in the text map to their ids. Null or empty text
    has no tokens. Rows are encoded independently, regardless of id; other columns are ignored.
    """
    return _encode_documents(
        docs, Vocabulary(tokenizer_path), packed, with_decoded=False
    )


def encode_and_decode(
    docs: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Return the columns of :func:`encode` plus the text ``decoded`` from the ids in the same task."""
    encoded_df = _encode_documents(
        docs, Vocabulary(tokenizer_path), packed, with_decoded=True
    )
    return encoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` array, returning ``doc_id`` and ``decoded``. Special tokens are kept in the text.

    If the vocabulary has no decoder, tokens are joined with spaces. Null and unknown ids are
    skipped, and a null array decodes to an empty string.
    """
    vocabulary = Vocabulary(tokenizer_path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"].flatten().to_numpy()
            offsets = lengths_to_offsets(batch["ids"].value_lengths().to_numpy())
            yield pa.record_batch(
                {DOC_ID: batch[DOC_ID], "decoded": vocabulary.decode(ids, offsets)}
            )

    valid_ids = F.filter(
        F.coalesce("ids", F.array()),
        lambda token_id: token_id.between(0, vocabulary.size - 1),
    )
    ids_df = encoded_df.select(
        F.col(DOC_ID).cast("long"), valid_ids.cast("array<int>").alias("ids")
    )
    decoded_df = ids_df.mapInArrow(decode_partition, "doc_id long, decoded binary")
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


class Vocabulary:
    """An array-backed byte-level BPE vocabulary, small enough to serialize with every task."""

    def __init__(self, path: str):
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        tokenizer = Tokenizer.from_str(spec_json)
        _validate_tokenizer_spec(spec)
        ids = tokenizer.get_vocab()
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self.size = max(ids.values()) + 1
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        validate_chunk_boundaries(self._words, self._special)

        alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
        self._letter_ids = np.zeros((2, ord(alphabet[-1]) + 1), np.int32)
        for char in alphabet:
            self._letter_ids[:, ord(char)] = ids[char], ids[char + suffix]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        self._merges = MergeRules(
            np.array(
                [[ids[left], ids[right], ids[left + right]] for left, right in pairs]
            )
        )

        # Visible Latin-1 bytes map to themselves. The other bytes map, in order, to code points from U+0100.
        remapped_bytes = [byte for byte in range(256) if chr(byte) not in alphabet]
        code_point_to_byte = dict(enumerate(remapped_bytes, start=256))
        token_bytes = [b""] * self.size
        for token, token_id in ids.items():
            is_byte_level = spec["decoder"] is not None and token not in self._special
            token_bytes[token_id] = (
                token.translate(code_point_to_byte).encode("latin-1")
                if is_byte_level
                else token.encode()
            )
        self._spellings = pa.array(token_bytes)
        self._separator = b" " if spec["decoder"] is None else b""

    def encode(self, chunks: pa.Array) -> Tokens:
        """Encode text chunks into token ids and per-chunk offsets."""
        word_arrays, word_counts = [], []
        for batch in _iter_string_batches(chunks):
            word_lists = list(map(self._words, batch))
            word_arrays.append(
                pa.array([word for words in word_lists for word in words], pa.string())
            )
            word_counts += map(len, word_lists)
        words = pa.concat_arrays(word_arrays).dictionary_encode()
        symbols, symbol_counts = map(
            np.concatenate,
            zip(
                *map(self._symbols, _iter_string_batches(words.dictionary)), strict=True
            ),
        )
        ids, offsets = self._merges.apply(symbols, lengths_to_offsets(symbol_counts))
        indices = words.indices.to_numpy()
        lengths = np.diff(offsets)[indices]
        return (
            ids[concat_ranges(offsets[indices], lengths)],
            lengths_to_offsets(lengths)[lengths_to_offsets(word_counts)],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), self._spellings.take(ids)
        )
        return pc.binary_join(tokens, self._separator)

    def _words(self, chunk: str) -> list[str]:
        """Pre-tokenize a chunk into words in the byte-level alphabet.

        Special tokens are marked with a leading space, which is not in that alphabet.
        """
        words = []
        for i, segment in enumerate(self._special_pattern.split(chunk)):
            if i % 2:
                words.append(f" {segment}")
            else:
                normalized = (
                    self._normalizer.normalize_str(segment)
                    if self._normalizer is not None
                    else segment
                )
                words += [
                    word for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the unmerged symbol ids of the words and the number of symbols per word."""
        special_ids = {
            i: self._special[word[1:]] for i, word in enumerate(words) if word[0] == " "
        }
        for i in special_ids:
            words[i] = " "
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        offsets = lengths_to_offsets([len(word) for word in words])
        symbols = self._letter_ids[0, code_points]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._letter_ids[1, code_points[last_positions]]
        symbols[offsets[list(special_ids)]] = list(special_ids.values())
        return symbols, np.diff(offsets)


class MergeRules:
    """BPE merge rules as (left id, right id, merged id) rows, ordered by rank."""

    def __init__(self, rules: np.ndarray):
        created_at_rank = np.full(rules.max() + 1, _NO_TOKEN)
        np.maximum.at(created_at_rank, rules[:, 2], np.arange(len(rules)))
        if (created_at_rank[rules[:, :2]].max(axis=1) >= np.arange(len(rules))).any():
            raise ValueError("a merge uses a token that a later merge makes")
        pair_keys = rules[:, 0] << 32 | rules[:, 1]
        self._rules = rules
        self._ranks = np.argsort(pair_keys)
        self._pairs = np.sort(pair_keys)

    def apply(self, symbols: np.ndarray, offsets: np.ndarray) -> Tokens:
        """Merge the symbols of a batch of non-empty words until no rule applies."""
        # Append a sentinel, so that position _NO_TOKEN (-1) holds a symbol that never merges.
        symbols = np.append(symbols, np.int32(_NO_TOKEN))
        next_pos = np.arange(1, len(symbols) + 1, dtype=np.int32)
        prev_pos = next_pos - 2
        pair_ranks = np.full_like(next_pos, _NO_TOKEN)
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[_NO_TOKEN] = (
            _NO_TOKEN
        )
        positions_by_rank: dict[int, list[np.ndarray]] = {}
        rank_heap: list[int] = []

        def index_pairs(positions: np.ndarray) -> None:
            pair_ranks[positions] = self._rank_of(
                symbols[positions], symbols[next_pos[positions]]
            )
            positions = positions[pair_ranks[positions] != _NO_TOKEN]
            positions = positions[np.argsort(pair_ranks[positions])]
            for start, end in pairwise(
                [
                    *np.flatnonzero(run_start_mask(pair_ranks[positions])).tolist(),
                    len(positions),
                ]
            ):
                rank = int(pair_ranks[positions[start]])
                if rank not in positions_by_rank:
                    heapq.heappush(rank_heap, rank)
                positions_by_rank.setdefault(rank, []).append(positions[start:end])

        for batch_start, batch_end in pairwise(
            [*range(0, len(symbols), _PAIR_BATCH_SIZE), len(symbols)]
        ):
            index_pairs(np.arange(batch_start, batch_end, dtype=np.int32))
        while rank_heap:
            rank = heapq.heappop(rank_heap)
            left, right, merged = self._rules[rank]
            positions = np.concatenate(positions_by_rank.pop(rank))
            positions = np.sort(positions[pair_ranks[positions] == rank])
            positions = positions[run_start_mask(positions)]
            if left == right:
                positions = _select_non_overlapping_pairs(positions, next_pos)
            removed = next_pos[positions]
            symbols[positions], symbols[removed], pair_ranks[removed] = (
                merged,
                _NO_TOKEN,
                _NO_TOKEN,
            )
            next_pos[positions] = next_pos[removed]
            prev_pos[next_pos[positions]] = positions
            index_pairs(np.concatenate([positions, prev_pos[positions]]))
        remaining = np.flatnonzero(symbols != _NO_TOKEN)
        return symbols[remaining], np.searchsorted(remaining, offsets)

    def _rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.minimum(
            np.searchsorted(self._pairs, pair_keys), len(self._pairs) - 1
        )
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_TOKEN
        )


def _iter_string_batches(strings: pa.Array) -> Iterator[list[str]]:
    for start in range(0, max(len(strings), 1), _STRING_BATCH_SIZE):
        yield strings[start : start + _STRING_BATCH_SIZE].to_pylist()


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Select every other pair, starting with the first, where pairs overlap in a run of identical symbols."""
    indices = np.arange(len(positions))
    overlaps = np.zeros(len(positions), bool)
    overlaps[1:] = next_pos[positions[:-1]] == positions[1:]
    return positions[
        (indices - np.maximum.accumulate(np.where(overlaps, 0, indices))) % 2 == 0
    ]


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_pre_tokenizer = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if (
        model["type"] != "BPE"
        or any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        or last_pre_tokenizer.get("type") != "ByteLevel"
        or last_pre_tokenizer["add_prefix_space"]
        or (spec["decoder"] is not None and spec["decoder"]["type"] != "ByteLevel")
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def _encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool, with_decoded: bool
) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids, offsets in tokenize_batches(
            batches, vocabulary.encode, PORTION_BYTES
        ):
            columns = {
                DOC_ID: batch[DOC_ID],
                "n_tokens": np.diff(offsets),
                "ids": build_ids_column(ids, offsets, packed),
            }
            yield pa.record_batch(
                columns
                | ({"decoded": vocabulary.decode(ids, offsets)} if with_decoded else {})
            )

    schema = f"doc_id long, n_tokens long, ids {ids_type(packed)}" + (
        ", decoded binary" if with_decoded else ""
    )
    return select_texts(docs).mapInArrow(encode_partition, schema)
