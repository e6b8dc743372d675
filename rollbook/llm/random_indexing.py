"""Word vectors learned in one pass over a corpus using random indexing (Kanerva et al., 2000; Sahlgren, 2005).

Every word has a fixed, sparse, random index vector. Its context vector is the sum of the index vectors of all its
neighbours across the corpus. The sum is order-independent, so each task computes partial sums and Spark aggregates
them. Words are hashed into a fixed number of slots, which bounds the table size regardless of vocabulary size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from rollbook.llm.texts import (
    NOT_ALPHANUMERIC,
    Columns,
    binary_array,
    hash_words,
    list_array,
    offsets_to_parent_indices,
    compute_partial_aggregates,
    to_utf8_buffer,
)

_SPACE, _MARK, _LETTER = range(3)
_BYTE_CLASSES = bytes(
    _SPACE if code == ord(" ") else _MARK if code in NOT_ALPHANUMERIC else _LETTER
    for code in range(256)
)


def learn_word_vectors(
    docs: DataFrame,
    text_col: str = "text",
    num_slots: int = 1 << 15,
    dimensions: int = 64,
    window_size: int = 2,
    seed: int = 0,
) -> np.ndarray:
    """Learn one vector per hash slot from words that co-occur within ``window_size`` positions across ``docs``.

    Each vector is the sum of two unit vectors: the word's context vector with the mean context projected out, and its
    own index vector. The index vector distinguishes tokens that appear in similar contexts, such as "," and "|".
    """
    rng = np.random.default_rng(seed)
    positive_dims = rng.integers(dimensions, size=num_slots, dtype=np.int32)
    negative_dims = (
        positive_dims + rng.integers(1, dimensions, size=num_slots, dtype=np.int32)
    ) % dimensions

    def sum_contexts(batches: Iterator[pa.Array]) -> Iterator[Columns]:
        sums = np.zeros(num_slots * dimensions, np.int64)
        for texts in batches:
            word_slots, text_offsets = _hash_words_to_slots(texts, num_slots)
            text_indices = offsets_to_parent_indices(text_offsets)
            for distance in range(1, window_size + 1):
                same_text = text_indices[distance:] == text_indices[:-distance]
                left = word_slots[:-distance][same_text]
                right = word_slots[distance:][same_text]
                for row_offsets, neighbours in (
                    (left * dimensions, right),
                    (right * dimensions, left),
                ):
                    np.add.at(sums, row_offsets + positive_dims[neighbours], 1)
                    np.add.at(sums, row_offsets + negative_dims[neighbours], -1)
        sums = sums.reshape(num_slots, dimensions)
        nonzero_slots = np.flatnonzero(sums.any(axis=1))
        yield {
            "slot": nonzero_slots,
            "context": list_array(
                sums[nonzero_slots].ravel(), np.full(len(nonzero_slots), dimensions)
            ),
        }

    partial_sums_df = compute_partial_aggregates(
        docs, text_col, sum_contexts, "slot int, context array<long>"
    )
    context_sum = array(*(F.sum(col("context")[dim]) for dim in range(dimensions)))
    totals = partial_sums_df.groupBy("slot").agg(context_sum.alias("context")).toArrow()

    contexts = np.zeros((num_slots, dimensions))
    contexts[totals["slot"].to_numpy()] = (
        pc.list_flatten(totals["context"]).to_numpy().reshape(-1, dimensions)
    )
    mean_direction = _l2_normalize(contexts.sum(axis=0))
    vectors = _l2_normalize(
        contexts - np.outer(contexts @ mean_direction, mean_direction)
    )
    vectors[np.arange(num_slots), positive_dims] += np.sqrt(0.5)
    vectors[np.arange(num_slots), negative_dims] -= np.sqrt(0.5)
    return vectors.astype(np.float32)


def get_pooled_feature_weights(vectors: np.ndarray) -> np.ndarray:
    """Return ``pool_word_vectors`` column weights that keep the embedding from dominating the three scalar features."""
    dimensions = vectors.shape[1]
    return np.repeat([2 / np.sqrt(dimensions), 1], [dimensions, 3])


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's L2-normalised mean word vector, followed by three scalar features it does not capture.

    These are the norm of the mean (which grows with repetition), ``log1p`` of the word count, and the log of the
    average number of occurrences per distinct word. A text with no words gets all zeros.
    """
    word_slots, text_offsets = _hash_words_to_slots(texts, len(vectors))
    pooled = np.zeros((len(texts), vectors.shape[1] + 3))
    for row, start, end in zip(pooled, text_offsets, text_offsets[1:]):
        if num_words := end - start:
            unique_slots, counts = np.unique(word_slots[start:end], return_counts=True)
            mean = counts.astype(np.float32) @ vectors[unique_slots] / num_words
            row[:-3] = _l2_normalize(mean)
            row[-3:] = (
                np.linalg.norm(mean),
                np.log1p(num_words),
                np.log(num_words / len(unique_slots)),
            )
    return pooled


def _hash_words_to_slots(
    texts: pa.Array, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash slot and each text's word offsets. Case is preserved; punctuation runs count as words."""
    content, text_offsets = to_utf8_buffer(texts)
    byte_classes = np.frombuffer(content.translate(_BYTE_CLASSES), np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[text_offsets] = True
    token_offsets = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[token_offsets[:-1]] != _SPACE)
    hashes = hash_words(binary_array(content, token_offsets).take(word_indices))
    return (hashes % np.uint64(num_slots)).astype(np.int32), np.searchsorted(
        token_offsets[word_indices], text_offsets
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-6)
