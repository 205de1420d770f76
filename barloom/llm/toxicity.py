"""A bag-of-subwords toxicity classifier (Joulin et al., 2016; Bojanowski et al., 2017).

Each text is represented as the bag of its words' character n-grams. Their embeddings are averaged, and a linear
softmax layer maps the average to the probability that the text is toxic. An unseen misspelling shares most of
its n-grams, and therefore most of its embeddings, with the correctly spelled word.
"""

import mmap
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barloom.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    rolling_hashes,
    slice_batches,
)
from barloom.llm.corpus import DOC_ID, TEXT, select_texts, filter_by_text
from barloom.llm.words import NON_ALPHANUMERIC, Words

NGRAM_SIZES = (3, 4, 5)
NUM_BUCKETS = 1 << 20
EMBEDDING_DIM = 8

_BLOCK_WORDS = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at ``max_rows`` untruncated texts and ``max_bytes`` in total.

    Rows are sampled by a hash of their id. ``sparsity`` is the significance threshold, in standard errors, that
    an n-gram must reach to get a nonzero embedding; it prevents overfitting. Each epoch treats a random fraction
    of every bag, up to ``dropout``, as out of vocabulary to simulate misspellings.
    """

    max_rows: int = 20_000
    max_bytes: int = 48 << 20
    epochs: int = 80
    rate: float = 0.1
    sparsity: float = 0.25
    dropout: float = 0.6
    seed: int = 0


class _SparseBlock(NamedTuple):
    """Consecutive rows of a sparse matrix, stored as per-row entry counts, column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray | float


class SubwordBags:
    """Bag-of-subwords features, stored as two sparse matrices: texts by words, and words by n-gram buckets.

    N-grams are extracted once per distinct word. The matrices and all temporaries are kept in small blocks.
    """

    def __init__(self, texts: Iterable[pa.Array]):
        blocks, vocabularies = zip(*map(_count_words, texts), strict=True)
        encoded = pa.chunked_array(vocabularies).dictionary_encode().combine_chunks()
        words = encoded.dictionary
        self._words = [
            _hash_ngrams(words[i : i + _BLOCK_WORDS].to_pylist())
            for i in range(0, len(words), _BLOCK_WORDS)
        ]
        self._texts = blocks
        self._n_words = len(words)
        self.size = sum(len(block.lengths) for block in blocks)
        ngram_counts = np.concatenate(
            [np.zeros(0), *(block.lengths for block in self._words)]
        )
        for block, start in zip(
            blocks,
            lengths_to_offsets([len(vocab) for vocab in vocabularies]),
            strict=False,
        ):
            block.columns[:] = encoded.indices.to_numpy()[start + block.columns]
            block.values[:] /= _matvec([block], ngram_counts).repeat(block.lengths)

    def average(self, values: np.ndarray) -> np.ndarray:
        """Average per-bucket values over each text's subwords, returning 0 for texts with no subwords."""
        return _matvec(self._texts, _matvec(self._words, values))

    def back(self, values: np.ndarray, power: int = 1) -> np.ndarray:
        """Sum per-text values into buckets, weighted by a power of the bucket's relative frequency in each text."""
        return _transposed_matvec(
            self._words,
            _transposed_matvec(self._texts, values, self._n_words, power),
            NUM_BUCKETS,
        )


@dataclass(frozen=True)
class Classifier:
    """The ``embeddings`` of the active n-gram ``buckets``, and a two-class (clean, toxic) softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def chances(
        self, bags: SubwordBags, keep_fraction: np.ndarray | float = 1.0
    ) -> np.ndarray:
        """Return each text's toxicity probability. The layer is linear, so it can be applied before averaging."""
        bucket_logits = np.zeros(NUM_BUCKETS)
        bucket_logits[self.buckets] = self.embeddings @ (
            self.weights[1] - self.weights[0]
        )
        return 0.5 + 0.5 * np.tanh(
            (
                keep_fraction * bags.average(bucket_logits)
                + self.biases[1]
                - self.biases[0]
            )
            / 2
        )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig | None = None
) -> Classifier:
    """Train a classifier on a bounded sample of the documents that have ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels other than 0 and 1 are dropped, and an id with conflicting labels is treated as toxic.
    Documents are deduplicated by id. If there are no labelled texts, the classifier scores everything as 0.
    """
    config = config or TrainingConfig()
    sample = sample_training_data(select_texts(docs), labels, config)
    if not len(sample):
        non_toxic_biases = np.array([0, -np.inf])
        return Classifier(
            np.zeros(0, int),
            np.zeros((0, EMBEDDING_DIM)),
            np.zeros((2, EMBEDDING_DIM)),
            non_toxic_biases,
        )
    bags = SubwordBags(
        batch[TEXT] for batch in slice_batches(sample.to_batches(), TEXT)
    )
    targets = sample["toxic"].to_numpy().copy()
    # Fitting only needs the bags, so release the raw texts to free memory for it.
    del sample
    pa.default_memory_pool().release_unused()
    return fit(bags, targets, config)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each document's ``doc_id`` and ``score``, the toxicity probability of its full text.

    The text is the only feature. Null texts and texts with no words are scored from the softmax bias alone. Rows
    are scored independently, regardless of id. Other columns are ignored, and empty input produces empty output.
    """
    return select_texts(docs).select(
        DOC_ID, _build_scoring_udf(classifier)(TEXT).alias("score")
    )


def drop_toxic(
    docs: DataFrame, classifier: Classifier, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose :func:`score` is below the threshold, preserving all columns."""
    return filter_by_text(
        docs, lambda text: _build_scoring_udf(classifier)(text) < threshold
    )


def fit(bags: SubwordBags, targets: np.ndarray, config: TrainingConfig) -> Classifier:
    """Jointly fit embeddings and softmax with Adam, using cross-entropy loss and a group lasso on the embeddings."""
    noise_scale = np.sqrt(bags.back(np.ones(bags.size), power=2))
    buckets = np.flatnonzero(noise_scale)
    penalty = config.sparsity * noise_scale[buckets, None]
    # Each n-gram is a tiny fraction of its bag, so embeddings need a higher learning rate than the softmax layer.
    learning_rates = (100 * config.rate, config.rate, config.rate)
    rng = np.random.default_rng(config.seed)
    weights = rng.normal(size=(2, EMBEDDING_DIM)) / EMBEDDING_DIM**0.5
    biases = np.log(np.bincount(targets, minlength=2) + 0.5)
    parameters = (np.zeros((len(buckets), EMBEDDING_DIM), np.float32), weights, biases)
    classifier = Classifier(buckets, *parameters)
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [0.0] * len(parameters)
    for epoch in range(1, config.epochs + 1):
        keep_fraction = rng.uniform(1 - config.dropout, 1, bags.size)
        errors = classifier.chances(bags, keep_fraction) - targets
        bucket_gradients = bags.back(keep_fraction * errors)[buckets].astype(np.float32)
        gradients = (
            np.outer(bucket_gradients, (weights[1] - weights[0]).astype(np.float32)),
            np.outer([-1, 1], bucket_gradients @ classifier.embeddings),
            np.array([-1, 1]) * errors.sum(),
        )
        step_sizes = []
        for i, (param, gradient) in enumerate(zip(parameters, gradients, strict=True)):
            first_moments[i] += 0.2 * (gradient - first_moments[i])
            second_moments[i] += 0.05 * (
                np.square(gradient).sum(axis=-1, keepdims=True) - second_moments[i]
            )
            step_sizes.append(
                learning_rates[i]
                / (np.sqrt(second_moments[i] / (1 - 0.95**epoch)) + 1e-12)
            )
            param -= step_sizes[i] * first_moments[i] / (1 - 0.8**epoch)
        norms = np.linalg.norm(classifier.embeddings, axis=1, keepdims=True) + 1e-12
        shrinkage = step_sizes[0] * penalty * np.linalg.norm(weights[1] - weights[0])
        classifier.embeddings[:] *= np.maximum(1 - shrinkage / norms, 0)
    is_active = classifier.embeddings.any(axis=1)
    return Classifier(
        buckets[is_active], classifier.embeddings[is_active], weights, biases
    )


def sample_training_data(
    texts: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect a sample of labelled texts. Sampling uses ids and sizes, so only selected texts are shuffled.

    The result is a single batch, because Spark's batch boundaries vary between runs and would change the
    summation order during fitting.
    """
    valid_labels = labels.select(
        F.col(DOC_ID).cast("long"), F.col("toxic").try_cast("int")
    ).filter(F.col("toxic").isin(0, 1))
    text_sizes = texts.groupBy(DOC_ID).agg(F.max(F.octet_length(TEXT)).alias("n_bytes"))
    labelled = (
        valid_labels.groupBy(DOC_ID)
        .agg(F.max("toxic").alias("toxic"))
        .join(text_sizes, DOC_ID)
    )
    sort_keys = F.xxhash64(DOC_ID, F.lit(config.seed)), F.col(DOC_ID)
    candidates = (
        labelled.filter(F.col("n_bytes") <= config.max_bytes)
        .orderBy(*sort_keys)
        .limit(config.max_rows)
    )
    candidates = candidates.withColumn(
        "n_bytes", F.sum("n_bytes").over(Window.orderBy(*sort_keys))
    )
    selected = F.broadcast(candidates.filter(F.col("n_bytes") <= config.max_bytes))
    sample_df = (
        texts.join(selected, DOC_ID)
        .groupBy(DOC_ID, "toxic")
        .agg(F.max(TEXT).alias(TEXT))
    )
    sample = sample_df.orderBy(DOC_ID).toArrow().combine_chunks()
    pa.default_memory_pool().release_unused()
    return sample


def _count_words(texts: pa.Array) -> tuple[_SparseBlock, pa.Array]:
    """Return a sparse matrix of word counts per text, and its vocabulary."""
    words = Words(texts, NON_ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    pairs, counts = np.unique(
        parent_indices(words.bounds) << 32 | encoded.indices.to_numpy(),
        return_counts=True,
    )
    lengths = np.bincount(pairs >> 32, minlength=len(texts))
    return (
        _SparseBlock(
            lengths, _copy_to_mmap(pairs, np.int32), _copy_to_mmap(counts, np.float32)
        ),
        encoded.dictionary,
    )


def _hash_ngrams(words: list[str]) -> _SparseBlock:
    """Hash each word's character n-grams into buckets, after lowercasing and adding boundary markers."""
    code_points = np.frombuffer(
        f"<{'><'.join(words)}>".lower().encode("utf-32-le"), "<u4"
    )
    word_indices = np.cumsum(code_points == ord("<"), dtype=np.uint16) - 1
    char_hashes = mix64(code_points)
    buckets = np.full((len(code_points), len(NGRAM_SIZES)), -1, np.int32)
    for i, size in enumerate(NGRAM_SIZES):
        hashes = rolling_hashes(char_hashes, size).view(np.int64)
        within_word = word_indices[: len(hashes)] == word_indices[size - 1 :]
        buckets[: len(hashes), i] = np.where(
            within_word, hashes & (NUM_BUCKETS - 1), -1
        )
    lengths = np.maximum(np.bincount(word_indices)[:, None] - NGRAM_SIZES + 1, 0).sum(
        axis=1
    )
    return _SparseBlock(lengths, _copy_to_mmap(buckets[buckets >= 0], np.int32), 1.0)


def _copy_to_mmap(values: np.ndarray, dtype: type) -> np.ndarray:
    """Copy to an anonymous mmap, which is returned to the OS when freed. The heap would retain small allocations."""
    buffer = mmap.mmap(
        -1, max(len(values), 1) * np.dtype(dtype).itemsize, access=mmap.ACCESS_COPY
    )
    copy = np.frombuffer(buffer, dtype)[: len(values)]
    copy[:] = values
    return copy


def _matvec(matrix: Iterable[_SparseBlock], vector: np.ndarray) -> np.ndarray:
    products = [np.zeros(0)]
    for lengths, columns, values in matrix:
        product = np.zeros(len(lengths))
        nonempty_rows = np.flatnonzero(lengths)
        product[nonempty_rows] = np.add.reduceat(
            vector.take(columns) * values, lengths_to_offsets(lengths)[nonempty_rows]
        )
        products.append(product)
    return np.concatenate(products)


def _transposed_matvec(
    matrix: Iterable[_SparseBlock], vector: np.ndarray, n_columns: int, power: int = 1
) -> np.ndarray:
    product = np.zeros(n_columns)
    for lengths, columns, values in matrix:
        np.add.at(
            product, columns, vector[: len(lengths)].repeat(lengths) * values**power
        )
        vector = vector[len(lengths) :]
    return product


def _build_scoring_udf(classifier: Classifier) -> Callable[[Column | str], Column]:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({TEXT: texts})], TEXT)
        return pa.array(
            np.concatenate(
                [
                    np.zeros(0),
                    *(
                        classifier.chances(SubwordBags([batch[TEXT]]))
                        for batch in batches
                    ),
                ]
            )
        )

    return toxicity
