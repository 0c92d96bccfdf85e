"""Text quality scoring with random-indexing word vectors and a small calibrated neural network.

Every token has a sparse random *index vector*. Its *word vector* is the sum of the index vectors of its
context tokens across the corpus (Sahlgren, "An Introduction to Random Indexing", 2005). Each text is
represented by the mean and standard deviation of its word vectors, which a two-layer network maps to a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from playtally.llm.arrays import (
    mix64,
    row_indices_from_offsets,
    to_binary_array,
    unpack_binary_array,
)
from playtally.llm.network import Network, fit_network
from playtally.llm.tasks import Columns, map_rows, share, sum_counters, sanitized_text
from playtally.llm.texts import ASCII_WHITE_SPACE, token_hashes

# Tokens are runs of alphanumerics (class 1) or punctuation (class 2). Case is preserved, as all-caps is a quality signal.
_BYTE_CLASSES = np.array(
    [1 if byte > 127 or chr(byte).isalnum() else 2 for byte in range(256)], np.uint8
)
_BYTE_CLASSES[ASCII_WHITE_SPACE] = 0


def learn_word_vectors(
    docs: DataFrame, slots: int = 1 << 16, dimensions: int = 64, window: int = 2
) -> np.ndarray:
    """Learn L2-normalized word vectors from all texts and return a matrix of shape (`slots`, `dimensions`).

    Tokens are hashed to rows, so the matrix size is independent of the vocabulary. An index vector has four
    entries of 1 or -1, and the context is the `window` tokens on either side within a text. Sums are
    scaled by a signed square root; otherwise the most frequent context tokens would make all vectors similar.
    """

    def accumulate_contexts(texts: pa.Array, counters: np.ndarray) -> None:
        hashes, offsets = token_hashes(texts, _BYTE_CLASSES)
        row_starts = (hashes % slots).astype(np.int64) * dimensions
        text_indices = row_indices_from_offsets(offsets)
        random_bits = (
            mix64(hashes).view(np.uint16).reshape(-1, 4).T.astype(np.int64, order="C")
        )
        same_text_masks = {
            distance: text_indices[distance:] == text_indices[:-distance]
            for distance in range(1, window + 1)
        }
        for dim_indices, signs in zip(
            (random_bits >> 1) * dimensions >> 15, 2 * (random_bits & 1) - 1
        ):
            for distance, same_text in same_text_masks.items():
                np.add.at(
                    counters,
                    row_starts[:-distance] + dim_indices[distance:],
                    signs[distance:] * same_text,
                )
                np.add.at(
                    counters,
                    row_starts[distance:] + dim_indices[:-distance],
                    signs[:-distance] * same_text,
                )

    sums = (
        sum_counters(docs, accumulate_contexts, slots * dimensions)
        .reshape(slots, dimensions)
        .astype(np.float32)
    )
    scaled = np.copysign(np.sqrt(np.abs(sums)), sums)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's features: the mean and standard deviation of its word vectors, and log1p of its token count."""
    hashes, offsets = token_hashes(texts, _BYTE_CLASSES)
    vector_indices = (hashes % len(vectors)).astype(np.int32)
    means, mean_squares = np.zeros((2, len(texts), vectors.shape[1]))
    for i, (start, end) in enumerate(pairwise(offsets.tolist())):
        unique_indices, counts = np.unique_counts(vector_indices[start:end])
        weights = counts / max(end - start, 1)
        word_vectors = vectors[unique_indices].astype(np.float64)
        means[i], mean_squares[i] = weights @ word_vectors, weights @ (
            word_vectors * word_vectors
        )
    return np.column_stack(
        [
            means,
            np.sqrt(np.maximum(mean_squares - means**2, 0)),
            np.log1p(np.diff(offsets)),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """A quality classifier made up of broadcast word vectors and a trained network."""

    vectors: Broadcast
    network: Network

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` columns and `score`, the probability of label 1, for every row including duplicates.

        The score depends only on `text`, which is not truncated. Null text is treated as empty, with no word vectors.
        A `keep` column named `score` is overwritten.
        """

        def compute_scores(texts: pa.Array) -> Columns:
            return {
                "score": self.network.probabilities(
                    pool_word_vectors(texts, self.vectors.value)
                ).round(9)
            }

        return map_rows(docs, sanitized_text(), compute_scores, "score double", keep)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    hidden_size: int = 32,
) -> QualityModel:
    """Learn word vectors from all of `docs` (doc_id, text) and train the network on `labels` (doc_id, quality).

    The network is trained on at most `max_labelled` labelled documents, sampled by a hash of their ids.
    Labels other than 0 and 1, conflicting labels and labels with null or unknown ids are ignored; duplicate
    ids count once. If there are no valid labels, every score is 0.5.
    """
    vectors = share(docs.sparkSession, learn_word_vectors(docs))
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    valid_labels = mean_labels.filter(col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(max_labelled)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")

    def extract_features(texts: pa.Array) -> Columns:
        features = pool_word_vectors(texts, vectors.value).astype(np.float32)
        return {
            "features": to_binary_array(
                features.ravel(), np.arange(len(texts) + 1) * features.shape[1]
            )
        }

    features_df = map_rows(
        examples,
        sanitized_text(),
        extract_features,
        "features binary",
        ["draw", "label"],
    )
    train_table = (
        features_df.groupBy("draw", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = unpack_binary_array(
        train_table["features"].combine_chunks(), np.float32
    )[0].reshape(-1, 2 * vectors.value.shape[1] + 1)
    return QualityModel(
        vectors,
        fit_network(
            features.astype(np.float64), train_table["label"].to_numpy(), hidden_size
        ),
    )
