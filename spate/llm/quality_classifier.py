"""Logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., KDD 2013).

Features are the unigrams and bigrams of the lower-cased words and of their shapes (``Hello,`` is ``Aa,``). Shapes let
the model recognise all-caps text, markup and repeated words, even in unseen vocabulary and languages.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from spate.llm.columns import text_or_empty
from spate.llm.hashing import ngram_hashes, word_hashes
from spate.llm.training import sample_labelled_docs
from spate.operators.skew import repartition_across_cores
from spate.session import session_options, shipped
from spate.workspace import staged

_LOWERCASE_BYTES = ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_WORD_SHAPE_TABLE = bytes.maketrans(
    _LOWERCASE_BYTES + (ascii_uppercase + digits).encode(),
    b"a" * len(_LOWERCASE_BYTES) + b"A" * 26 + b"0" * 10,
)
# Sentinel that replaces a word's shape hash when the word repeats the previous one.
_REPETITION_FEATURE_HASH = np.uint64(0x5EED5EED5EED5EED)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``; ``l1`` keeps the model sparse.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights minimising the cumulative regularised loss, given adjusted and squared gradient sums."""
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        values: np.ndarray,
        label: int,
    ) -> None:
        """Update the accumulators ``z`` and ``n`` in place with one training example."""
        n_old = n[indices]
        weights = self.weights(z[indices], n_old)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        n[indices] = n_new = n_old + gradient**2
        z[indices] += (
            gradient - (np.sqrt(n_new) - np.sqrt(n_old)) / self.alpha * weights
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = 20_000,
    n_features: int = 1 << 18,
    epochs: int = 3,
    n_shards: int = 6,
    optimiser: Ftrl = Ftrl(),
) -> np.ndarray:
    """Fit ``n_features`` weights on at most ``max_training_rows`` documents labelled 0 or 1 in ``labels``.

    In each epoch, every shard trains on its examples starting from the broadcast state, and the states are averaged.
    Sharding and example order use hashes of the ids, so the model is independent of input partitioning. Rows with null
    labels are skipped. With no training examples, all weights are zero and every score is 0.5.
    """
    examples = sample_labelled_docs(docs, labels, label, max_training_rows).withColumn(
        "text", col("text").cast("binary")
    )
    state = np.zeros((2, n_features))
    with staged(
        examples.withColumn("shard", pmod(F.hash("doc_id"), n_shards)),
        "quality-examples",
    ) as staged_examples:
        for epoch in range(epochs):
            broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
            deltas = _train_epoch(
                staged_examples.withColumn("turn", xxhash64("doc_id", lit(epoch))),
                broadcast_state,
                optimiser,
            )
            state[:, deltas["slot"].to_numpy()] += (
                np.array([deltas["z"], deltas["n"]]) / n_shards
            )
            broadcast_state.destroy()
    return optimiser.weights(*state)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` (probability of label 1). Text with no words uses only the bias."""
    return docs.select("doc_id", _predict_probability(docs, weights).alias("score"))


def filter_by_score(
    docs: DataFrame, weights: np.ndarray, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(_predict_probability(docs, weights) >= threshold)


def features(text: bytes, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse feature vector as indices and values.

    Values are the square roots of the relative n-gram frequencies. The last feature is the bias term, fixed at 1.
    """
    words = word_hashes(text.lower())
    char_classes = np.frombuffer(b" " + text.translate(_WORD_SHAPE_TABLE), np.uint8)
    shapes = ~word_hashes(
        char_classes[1:][char_classes[1:] != char_classes[:-1]].tobytes()
    )
    shapes[1:][words[1:] == words[:-1]] = _REPETITION_FEATURE_HASH
    ngrams = np.concatenate(
        [words, ngram_hashes(words, 2), shapes, ngram_hashes(shapes, 2)]
    )
    indices, counts = np.unique(
        (ngrams % np.uint64(n_features - 1)).astype(np.int32), return_counts=True
    )
    return np.append(indices, n_features - 1), np.append(
        np.sqrt(counts / max(len(ngrams), 1)), 1.0
    )


def _train_epoch(examples: DataFrame, state: Broadcast, optimiser: Ftrl) -> pa.Table:
    """Train for one epoch and return the state deltas summed across shards, with at most one row per feature.

    Examples are streamed, so no task loads an entire shard into memory.
    """

    @shipped
    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("shard")
        ):
            z, n = state.value.copy()
            for example in shard:
                optimiser.learn(
                    z, n, *features(example["text"], len(z)), example["label"]
                )
            z, n = z - state.value[0], n - state.value[1]
            updated_indices = np.flatnonzero(z)
            yield pa.record_batch(
                {
                    "slot": updated_indices,
                    "z": z[updated_indices],
                    "n": n[updated_indices],
                }
            )

    sorted_examples = repartition_across_cores(examples, "shard").sortWithinPartitions(
        "shard", "turn"
    )
    deltas = sorted_examples.mapInArrow(train_shards, "slot long, z double, n double")
    with session_options(
        examples.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    ):
        return (
            deltas.groupBy("slot")
            .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
            .toArrow()
        )


def _predict_probability(docs: DataFrame, weights: np.ndarray) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(weights)

    @shipped
    def predict_batch(texts: pa.Array) -> pa.Array:
        model = broadcast_weights.value
        vectors = (features(text.as_py(), len(model)) for text in texts)
        return pa.array(
            _sigmoid(
                np.array(
                    [(model[indices] * values).sum() for indices, values in vectors]
                )
            )
        )

    return arrow_udf(predict_batch, "double")(text_or_empty().cast("binary"))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(margin / 2))
