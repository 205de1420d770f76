"""Credential detection using fixed regex patterns and formats learned from labelled credentials.

A format is an :mod:`automaton <barloom.llm.automata>` over *shapes*: strings with each character replaced by its
character class. Only shapes are collected for training, so no credential leaves the executors or ends up in a model.
Every token long enough to be a credential is scored by the log-likelihood ratio of its best format against a
background model of ordinary text. This detects credentials of a known format even without a keyword or prefix.
"""

import math
import re
import string
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.arrays import ddl_to_arrow_schema, rows_to_batches, slice_batches
from barloom.llm.automata import END_SYMBOL, Automaton, infer_automaton
from barloom.llm.corpus import DOC_ID, TEXT, select_texts
from barloom.llm.steps import steps
from barloom.runtime import collect_at_most

# Base kind -> (regex, capture group containing the credential, minimum length of that group).
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
LEARNED_KIND = "learned"
MAX_FORMATS = 100

# Each character class is represented by its first character.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
    "+/=",
    "_.-",
)
_CLASS_CHARS = "".join(_CHAR_CLASSES)
_CLASS_SYMBOLS = "".join(chars[0] * len(chars) for chars in _CHAR_CLASSES)
_ALPHABET = "".join(chars[0] for chars in _CHAR_CLASSES)

# A token is a run of characters allowed in labelled credentials. "." and "=" can be either part of a credential or
# a delimiter, so tokens are split into segments on them, and any contiguous run of segments is a candidate.
_SEGMENT_PATTERN = re.compile(r"[^.=]+|[.=]")
# A mask is a shape that preserves "." and "=" and has a space for every character outside the classes.
_SHAPE_BY_CHAR = dict(zip(_CLASS_CHARS + ".=", _CLASS_SYMBOLS + ".=", strict=True))
_SHAPE_TRANSLATION_TABLE = "".join(
    _SHAPE_BY_CHAR.get(chr(code), " ") for code in range(256)
).encode()
# Formats generalize across lengths, so tokens at least this long are scored even if every labelled credential is longer.
_ALWAYS_SCORED_LENGTH = 16
_MAX_CACHED_LENGTH = 64

# Words, numbers and paths tend to have long runs of one character type. Columns are the probabilities of each class
# and of the end symbol. Rows are states: at the start or after punctuation, after a digit, after a lowercase letter,
# after one uppercase letter, and after several uppercase letters.
_BACKGROUND_PROBABILITIES = (
    (0.20, 0.11, 0.29, 0.04, 0.11, 0.10, 0.10, 0.05),
    (0.80, 0.005, 0.01, 0.005, 0.01, 0.04, 0.08, 0.05),
    (0.01, 0.25, 0.61, 0.01, 0.02, 0.02, 0.03, 0.05),
    (0.02, 0.17, 0.41, 0.09, 0.22, 0.02, 0.02, 0.05),
    (0.01, 0.01, 0.02, 0.25, 0.61, 0.02, 0.03, 0.05),
)

Span = tuple[str, int, int, str | None, float | None, int]
# (start, end, format name, log odds) of a detected credential.
_ScoredMatch = tuple[int, int, str, float]


@dataclass(frozen=True)
class CredentialFormat(Automaton):
    """The automaton for one credential kind, with the length of its shortest labelled example."""

    min_length: int


def extract_labelled_credentials(docs_df: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``credential`` of every base pattern match, as training data for :func:`learn_formats`."""
    ddl = "kind string, credential string"
    schema = ddl_to_arrow_schema(ddl)

    def extract_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
        for batch in slice_batches(batches, TEXT):
            yield from (
                (kind, credential)
                for _, kind, *_, credential in _find_base_matches(batch[TEXT])
            )

    return (
        select_texts(docs_df)
        .select(TEXT)
        .mapInArrow(lambda batches: rows_to_batches(extract_rows(batches), schema), ddl)
    )


def learn_formats(
    credentials_df: DataFrame, max_examples: int = 1000, max_length: int = 256
) -> dict[str, CredentialFormat]:
    """Infer a format for each ``kind`` from up to ``max_examples`` of its distinct ``credential`` values.

    Examples are sampled by hash. Values that are null, empty, longer than ``max_length`` or contain unsupported
    characters are filtered out. The minimum length is computed over all remaining values, not just the sample.
    """
    is_valid = F.col("credential").rlike(
        rf"\A[{re.escape(_CLASS_CHARS)}]{{1,{max_length}}}\z"
    ) & F.isnotnull("kind")
    shape = F.translate("credential", _CLASS_CHARS, _CLASS_SYMBOLS)
    sample_hash = F.xxhash64("credential")
    distinct_df = (
        credentials_df.filter(is_valid)
        .select("kind", shape.alias("shape"), sample_hash.alias("draw"))
        .distinct()
    )
    with steps(credentials_df.sparkSession) as step:
        shapes_df = step(distinct_df)

        def sample_shapes(kind: str, count: int) -> list[str]:
            # Downsample to a few times the target size first, so that each task doesn't send its own full top N.
            sampled_df = shapes_df.filter(
                (F.col("kind") == kind)
                & (F.col("draw") % max(count // (2 * max_examples), 1) == 0)
            )
            return [
                row.shape
                for row in sampled_df.orderBy("draw", "shape").take(max_examples)
            ]

        stats_df = shapes_df.groupBy("kind").agg(F.count("*"), F.min(F.length("shape")))
        kind_stats = sorted(
            collect_at_most(stats_df, MAX_FORMATS, "kinds of credentials")
        )
        return {
            kind: CredentialFormat(
                infer_automaton(sample_shapes(kind, count), _ALPHABET).moves, min_length
            )
            for kind, count, min_length in kind_stats
        }


def scan_secrets(
    docs_df: DataFrame,
    formats: Mapping[str, CredentialFormat],
    min_log_odds: float = 12.0,
) -> DataFrame:
    """Return each document's ``doc_id`` and detected credential ``spans``, each with ``kind``, ``start`` and ``end``.

    Each base kind contributes its leftmost non-overlapping matches. An assignment span starts at its keyword;
    in every span, ``secret_start`` is the offset of the credential itself. A token not contained in a base span
    is reported as ``learned``, with its ``format`` and ``log_odds``, if it scores at least ``min_log_odds``.
    Tokens are scored if they are at least as long as the shortest labelled credential, or at least 16 characters.
    A span may also start or end next to any "." or "=" within a token if that gives a higher score.
    Offsets are in code points, ends are exclusive, and spans are sorted by start and then by kind in listed order.

    Null or empty text has no spans. Rows are scanned independently, regardless of id. Other columns are
    ignored, and empty input produces empty output.
    """
    span_fields = "kind: string, start: long, end: long, format: string, log_odds: double, secret_start: long"
    ddl = f"doc_id long, spans array<struct<{span_fields}>>"
    schema = ddl_to_arrow_schema(ddl)

    def find_spans(
        texts: pa.Array, find_learned_spans: Callable[[str], Iterator[Span]]
    ) -> list[list[Span]]:
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for row_index, kind, start, end, credential in _find_base_matches(texts):
            spans[row_index].append(
                (kind, start, end, None, None, end - len(credential))
            )
        for row_index, text in enumerate(texts.to_pylist()) if formats else ():
            spans[row_index].extend(find_learned_spans(text))
        return [
            list(_drop_covered_spans(sorted(row_spans, key=lambda span: span[1])))
            for row_spans in spans
        ]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find_learned_spans = _build_learned_matcher(formats, min_log_odds)
        for batch in slice_batches(batches, TEXT):
            yield pa.record_batch(
                [batch[DOC_ID], find_spans(batch[TEXT], find_learned_spans)],
                schema=schema,
            )

    return select_texts(docs_df).mapInArrow(scan_partition, ddl)


def _build_learned_matcher(
    formats: Mapping[str, CredentialFormat], min_log_odds: float
) -> Callable[[str], Iterator[Span]]:
    """Build a function that yields a text's learned spans. Scores are cached because words have few distinct masks."""
    background = _build_background_automaton()
    shape_table = str.maketrans(_CLASS_CHARS, _CLASS_SYMBOLS)
    min_length = min(
        [_ALWAYS_SCORED_LENGTH, *(fmt.min_length for fmt in formats.values())]
    )
    token_pattern = re.compile(f"[^ ]{{{min_length},}}")

    def find_best_matches(mask: str) -> list[_ScoredMatch]:
        """Return the matches with the highest total log odds, keeping only the best candidate per state (Viterbi)."""
        best_score, best_path, candidates = 0.0, None, []
        for segment in _SEGMENT_PATTERN.finditer(mask):
            shape, end, best_by_state = (
                segment[0].translate(shape_table),
                segment.end(),
                {},
            )
            candidates += [
                (name, 0, 0, segment.start(), 0.0, best_score, best_path)
                for name in sorted(formats)
            ]
            for (
                name,
                state,
                background_state,
                start,
                score,
                prev_score,
                prev_path,
            ) in candidates:
                format_log_prob, state = formats[name].walk(shape, state)
                background_log_prob, background_state = background.walk(
                    shape, background_state
                )
                score += format_log_prob - background_log_prob
                key = (name, state, background_state, min(end - start, min_length))
                if (
                    key not in best_by_state
                    or prev_score + score > best_by_state[key][0]
                ):
                    best_by_state[key] = prev_score + score, (
                        name,
                        state,
                        background_state,
                        start,
                        score,
                        prev_score,
                        prev_path,
                    )
                log_odds = (
                    score
                    + formats[name].walk(END_SYMBOL, state)[0]
                    - background.walk(END_SYMBOL, background_state)[0]
                )
                if (
                    end - start >= min_length
                    and log_odds >= min_log_odds
                    and prev_score + max(log_odds, 0) >= best_score
                ):
                    best_score, best_path = prev_score + max(log_odds, 0), (
                        (start, end, name, log_odds),
                        prev_path,
                    )
            candidates = [candidate for _, candidate in best_by_state.values()]
        matches = []
        while best_path:
            match, best_path = best_path
            matches.append(match)
        return matches

    find_best_matches_cached = lru_cache(1 << 16)(find_best_matches)

    def match_token(token: str) -> list[_ScoredMatch]:
        return (
            find_best_matches_cached(token)
            if len(token) <= _MAX_CACHED_LENGTH
            else find_best_matches(token)
        )

    def find_learned_spans(text: str) -> Iterator[Span]:
        mask = (
            text.encode("ascii", "replace").translate(_SHAPE_TRANSLATION_TABLE).decode()
        )
        matches_by_token = {
            token: matches
            for token in set(mask.split())
            if len(token) >= min_length and (matches := match_token(token))
        }
        for token in token_pattern.finditer(mask) if matches_by_token else ():
            for start, end, name, log_odds in matches_by_token.get(token[0], ()):
                yield LEARNED_KIND, token.start() + start, token.start() + end, name, log_odds, token.start() + start

    return find_learned_spans


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. Arrow's regex engine is much faster but only reports which rows match, so it prefilters."""
    for row_index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield from (
            (row_index, match)
            for match in re.finditer(pattern, texts[row_index].as_py(), re.ASCII)
        )


def _find_base_matches(texts: pa.Array) -> Iterator[tuple[int, str, int, int, str]]:
    """Yield (row index, kind, start, end, credential) for each base pattern match. The credential is a suffix of the match."""
    for kind, (pattern, group, min_length) in BASE_PATTERNS.items():
        for row_index, match in _find_matches(texts, pattern):
            if len(match[group]) >= min_length:
                yield row_index, kind, *match.span(), match[group]


def _drop_covered_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in spans:
        kind, _, end, *_ = span
        if kind != LEARNED_KIND or end > max_end:
            yield span
        max_end = max(max_end, end)


def _build_background_automaton() -> Automaton:
    transitions = []
    for state, probabilities in enumerate(_BACKGROUND_PROBABILITIES):
        uppercase_state = 4 if state >= 3 else 3
        targets = zip(
            map(math.log, probabilities),
            (1, 2, 2, uppercase_state, uppercase_state, 0, 0, 0),
            strict=True,
        )
        transitions.append(dict(zip(_ALPHABET + END_SYMBOL, targets, strict=True)))
    return Automaton(transitions)
