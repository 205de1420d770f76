"""Store a corpus as a single stream of token ids, entropy-coded in independently decodable blocks.

A store is a directory with two entries. ``blocks`` holds the :mod:`rANS blocks <barloom.llm.rans>` in document
order, each with its stream offset and the ids and lengths of its documents. Blocks are stored as Parquet, so
Spark can commit them on any file system and readers can skip to the documents they need.
``table.json`` holds the frequency table shared by all blocks. It is written last and acts as the success marker.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from barloom.llm.arrays import (
    ddl_to_arrow_schema,
    rows_to_batches,
    lengths_to_offsets,
    to_byte_buffer,
    batches_to_rows,
    slice_batches,
    from_byte_buffer,
)
from barloom.llm.chunks import (
    Tokens,
    find_chunk_starts,
    build_ids_column,
    ids_type,
    validate_chunk_boundaries,
    tokenize_batches,
)
from barloom.llm.corpus import DOC_ID, KEY, TEXT, Corpus
from barloom.llm.rans import RansCodec, normalize_frequencies
from barloom.llm.steps import steps
from barloom.sources.files import Folder

BLOCK_TOKENS = 1 << 22
SHARD_BYTES = 44 << 20
PORTION_BYTES = 48 << 20
# Bounds the per-shard token counts collected to the driver. Past this limit, shards grow larger instead.
MAX_SHARDS = 200_000

_CHUNKS_PER_CALL = 200


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenize all documents, append ``end_id`` to each, and write them in ``doc_id`` order to a new directory.

    Requires a byte-level tokenizer from the ``tokenizers`` library. Frequencies are counted over all token ids.
    A null or empty text is stored as just ``end_id``. Duplicate rows are preserved, and null ``doc_id`` values
    sort last. Other columns are ignored, and empty input produces a store with no blocks.
    """
    corpus = Corpus(docs)
    source = Path(tokenizer_path).read_text(encoding="utf-8")
    folder = Folder(corpus.spark, path)
    if folder.find("*"):
        raise FileExistsError(f"{folder.path} is not empty")
    if end_id < 0:
        raise ValueError("the end id must not be negative")
    vocab_size = max(len(_token_byte_lengths(_load_tokenizer(source))), end_id + 1)
    with steps(corpus.spark) as step:
        raw_blocks = step(
            _build_raw_blocks(_assign_shards(corpus), source, end_id, vocab_size)
        )
        counts = np.zeros(vocab_size, np.int64)
        token_totals = (
            raw_blocks.select(F.inline(F.arrays_zip("seen", "counts")))
            .groupBy("seen")
            .sum("counts")
            .toArrow()
        )
        counts[token_totals[0].to_numpy()] = token_totals[1].to_numpy()
        shard_sizes = dict(raw_blocks.groupBy("shard").sum("n_tokens").collect())
        shard_starts = lengths_to_offsets(
            [
                shard_sizes.get(shard, 0)
                for shard in range(max(shard_sizes, default=0) + 1)
            ]
        )
        frequencies = normalize_frequencies(counts)
        _compress_blocks(raw_blocks, frequencies, shard_starts).write.parquet(
            folder / "blocks", compression="none"
        )
    metadata = {
        "n_tokens": int(counts.sum()),
        "end_id": end_id,
        "frequencies": frequencies.tolist(),
    }
    folder.create_json("table.json", metadata)


def read_tokens(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``between`` filters to an inclusive ``doc_id`` range. ``start`` is the document's offset in the token stream.
    ``ids`` includes the end id and is an array or, if ``packed``, binary little-endian unsigned 32-bit integers.
    Corrupt data fails the job rather than returning incorrect ids.
    """
    folder = Folder(spark, path)
    if not folder.find("table.json"):
        raise FileNotFoundError(f"{folder.path} is not a finished token store")
    frequencies = np.array(folder.read_json("table.json")["frequencies"])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = RansCodec(frequencies)
        for start, doc_ids, lengths, block, first, last in batches_to_rows(
            slice_batches(batches, "block")
        ):
            offsets = lengths_to_offsets(lengths)[first : last + 1]
            ids = build_ids_column(
                codec.decode(block, offsets[0], offsets[-1]),
                offsets - offsets[0],
                packed,
            )
            span_columns = {"start": start + offsets[:-1], "n_tokens": np.diff(offsets)}
            yield pa.record_batch(
                {
                    DOC_ID: pa.array(doc_ids[first:last], pa.int64()),
                    **span_columns,
                    "ids": ids,
                }
            )

    blocks, first, last = (
        spark.read.parquet(folder / "blocks"),
        F.lit(0),
        F.size("doc_ids"),
    )
    if between:
        low, high = between
        blocks = blocks.filter(
            (F.col("first_doc_id") <= high) & (F.col("last_doc_id") >= low)
        )
        first = F.size(F.filter("doc_ids", lambda doc_id: doc_id < low))
        last = F.greatest(
            first, F.size(F.filter("doc_ids", lambda doc_id: doc_id <= high))
        )
    selected_blocks = blocks.select(
        "start", "doc_ids", "lengths", "block", first.alias("first"), last.alias("last")
    )
    return selected_blocks.mapInArrow(
        decode, f"doc_id long, start long, n_tokens long, ids {ids_type(packed)}"
    )


def _assign_shards(corpus: Corpus) -> DataFrame:
    n_bytes = corpus.texts.select(F.sum(F.octet_length(TEXT))).first()[0] or 1
    min_shards = min(
        corpus.spark.sparkContext.defaultParallelism, math.ceil(n_bytes / BLOCK_TOKENS)
    )
    n_shards = min(max(math.ceil(n_bytes / SHARD_BYTES), min_shards), MAX_SHARDS)
    sorted_df = corpus.texts.repartitionByRange(n_shards, KEY).sortWithinPartitions(KEY)
    return sorted_df.select(F.spark_partition_id().alias("shard"), DOC_ID, TEXT)


def _build_raw_blocks(
    shards: DataFrame, source: str, end_id: int, vocab_size: int
) -> DataFrame:
    """Build uncompressed blocks of whole documents, each with its offset within the shard and its token counts."""
    ddl = (
        "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, "
        "seen array<long>, counts array<long>, ids binary"
    )
    schema = ddl_to_arrow_schema(ddl)
    id_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        offset = 0
        for block_batches in _group_into_blocks(
            tokenize_batches(batches, _build_chunk_encoder(source), PORTION_BYTES)
        ):
            ids = np.concatenate(
                [
                    np.insert(ids, offsets[1:], end_id)
                    for _, ids, offsets in block_batches
                ]
            )
            doc_ids = [
                doc_id
                for batch, _, _ in block_batches
                for doc_id in batch[DOC_ID].to_pylist()
            ]
            lengths = np.concatenate(
                [np.diff(offsets) + 1 for _, _, offsets in block_batches]
            )
            shard = block_batches[0][0]["shard"][0].as_py()
            counts = np.bincount(ids)
            distinct_ids = np.flatnonzero(counts)
            yield shard, offset, len(ids), doc_ids, lengths, distinct_ids, counts[
                distinct_ids
            ], ids.astype(id_dtype).tobytes()
            offset += len(ids)

    return shards.mapInArrow(
        lambda batches: rows_to_batches(build_blocks(batches), schema, size=1), ddl
    )


def _group_into_blocks(
    tokenized_batches: Iterable[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
) -> Iterator[list]:
    block, n_tokens = [], 0
    for batch, ids, offsets in tokenized_batches:
        if block and n_tokens + len(ids) + len(batch) > BLOCK_TOKENS:
            yield block
            block, n_tokens = [], 0
        block.append((batch, ids, offsets))
        n_tokens += len(ids) + len(batch)
    if block:
        yield block


def _compress_blocks(
    raw_blocks: DataFrame, frequencies: np.ndarray, shard_starts: np.ndarray
) -> DataFrame:
    ddl = (
        "shard int, start long, doc_ids array<long>, lengths array<long>, block binary"
    )
    schema = ddl_to_arrow_schema(ddl)
    id_dtype = np.min_scalar_type(len(frequencies) - 1).newbyteorder("<")

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        codec = RansCodec(frequencies)
        for shard, offset, doc_ids, lengths, ids in batches_to_rows(
            slice_batches(batches, "ids")
        ):
            yield shard, shard_starts[shard] + offset, doc_ids, lengths, codec.encode(
                np.frombuffer(ids, id_dtype)
            )

    input_df = raw_blocks.select("shard", "offset", "doc_ids", "lengths", "ids")
    encoded_df = input_df.mapInArrow(
        lambda batches: rows_to_batches(encode_blocks(batches), schema, size=1), ddl
    )
    return encoded_df.withColumns(
        {"first_doc_id": F.array_min("doc_ids"), "last_doc_id": F.array_max("doc_ids")}
    )


def _build_chunk_encoder(source: str) -> Callable[[pa.Array], Tokens]:
    """Build an encoder that tokenizes many chunks per call and recovers their offsets from token byte lengths."""
    tokenizer = _load_tokenizer(source)
    byte_lengths = _token_byte_lengths(tokenizer)

    def encode(chunks: pa.Array) -> Tokens:
        data, offsets = to_byte_buffer(chunks)
        is_split_point = ~np.isin(offsets, find_chunk_starts(data), kind="table")
        is_split_point[::_CHUNKS_PER_CALL] = True
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in from_byte_buffer(data, offsets[is_split_point]).to_pylist()
        )
        ids = np.concatenate(
            [np.array(encoding.ids, np.int32) for encoding in encodings]
        )
        return ids, np.searchsorted(lengths_to_offsets(byte_lengths[ids]), offsets)

    return encode


def _load_tokenizer(source: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(source)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if (
        not is_supported
        or tokenizer.normalizer is not None
        or any(token.lstrip or token.rstrip for token in added_tokens)
    ):
        raise ValueError(
            "only byte-level tokenizers that keep every byte of a text are supported"
        )
    validate_chunk_boundaries(
        lambda text: [word for word, _ in pre_tokenizer.pre_tokenize_str(text)],
        map(str, added_tokens),
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token's text, indexed by token id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        token_id: len(token.content.encode())
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return np.array([lengths.get(token_id, 0) for token_id in range(max(lengths) + 1)])
