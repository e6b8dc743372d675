"""A document quality classifier that scores pooled word vectors with a small calibrated neural network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

from rollbook.llm.network import Network, fit_network
from rollbook.llm.random_indexing import (
    learn_word_vectors,
    pool_word_vectors,
    get_pooled_feature_weights,
)
from rollbook.llm.sampling import sample_by_hash
from rollbook.llm.texts import Columns, annotate_texts, quoted_col


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: Network

    def score(self, texts: pa.Array) -> Columns:
        return {
            "score": self.network.probabilities(
                pool_word_vectors(texts, self.word_vectors)
            ).round(9)
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    text_col: str = "text",
    key_col: str = "doc_id",
    sample_rows: int = 20_000,
    hidden_units: int = 32,
    seed: int = 0,
) -> QualityModel:
    """Learn word vectors from all of ``docs`` and train the network on at most ``sample_rows`` labelled examples.

    ``labels`` must contain ``key_col`` and ``label_col`` (1 for good, 0 for bad). Rows with a null or any other label,
    or with a null or unmatched key, are ignored. Examples with the same text and label are deduplicated. With only one
    class, every score is the smoothed positive rate. With no labels, every score is 0.5.
    """
    word_vectors = learn_word_vectors(docs, text_col, seed=seed)

    def encode_features(texts: pa.Array) -> Columns:
        return {
            "features": [
                row.tobytes() for row in pool_word_vectors(texts, word_vectors)
            ]
        }

    cast_labels_df = labels.select(
        quoted_col(key_col).alias("key"),
        quoted_col(label_col).try_cast("double").alias("label"),
    )
    sampled_labels_df = sample_by_hash(
        cast_labels_df.where("key IS NOT NULL AND label IN (0, 1)"), sample_rows
    )
    labelled_df = docs.select(
        quoted_col(key_col).alias("key"), quoted_col(text_col).alias("text")
    ).join(broadcast(sampled_labels_df), "key")
    examples_df = (
        annotate_texts(labelled_df, "text", encode_features, "features binary")
        .select("features", "label")
        .distinct()
    )
    sample = (
        examples_df.orderBy(xxhash64("features"), "label").limit(sample_rows).collect()
    )

    feature_weights = get_pooled_feature_weights(word_vectors)
    features = np.frombuffer(b"".join(row.features for row in sample)).reshape(
        -1, len(feature_weights)
    )
    network = fit_network(
        features,
        np.array([row.label for row in sample]),
        feature_weights,
        hidden_units,
        seed,
    )
    return QualityModel(word_vectors, network)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, computed independently from each full text without a shuffle.

    Null texts are treated as empty. Identical texts get the same score, duplicate rows are preserved, and an existing
    ``score`` column is overwritten.
    """
    return annotate_texts(docs, text_col, model.score, "score double")
