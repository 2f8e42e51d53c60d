"""A linear classifier over averaged embeddings of words, word bigrams and character n-grams (Joulin et al. 2017)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from forumlens.llm.kernels.batches import list_sums
from forumlens.llm.kernels.subwords import HashedTexts, hash_to_bucket

Weights = dict[str, np.ndarray]

BUCKET_BITS = 18
_GRAM_SIZES = (1, 2, 3, 4)
# Averaging makes each embedding's gradient very small, so scale up its learning rate to compensate.
_EMBEDDING_LR_SCALE = 300


def _hashed(texts: pa.Array) -> HashedTexts:
    return HashedTexts.of(texts, _GRAM_SIZES, fold=False)


def features(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of one text and their weights in its mean embedding.

    Each word's weight is split equally three ways: the word itself, the bigram ending in it, and all its n-grams.
    """
    hashed = _hashed(text)
    counts = np.bincount(hashed.occurrences)
    n_grams = np.diff(hashed.gram_offsets)
    hashes = np.concatenate([hashed.words, hashed.pairs(), hashed.grams])
    weights = np.concatenate(
        [counts, np.ones(counts.sum()), np.repeat(counts / n_grams, n_grams)]
    )
    buckets, inverse = np.unique(
        hash_to_bucket(hashes, BUCKET_BITS), return_inverse=True
    )
    return buckets, (np.bincount(inverse, weights) / max(3 * counts.sum(), 1)).astype(
        np.float32
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train(
    texts: pa.Array, labels: np.ndarray, width: int, steps: int, rate: float, seed: int
) -> Weights:
    """Minimize cross-entropy with single-example SGD, alternating classes and linearly decaying the learning rate."""
    rng = np.random.default_rng(seed)
    examples = [features(texts[row : row + 1]) for row in range(len(texts))]
    rows_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    embeddings = np.zeros((1 << BUCKET_BITS, width), np.float32)
    bias = np.zeros(2, np.float32)
    output_weights = rng.normal(0, width**-0.5, (width, 2)).astype(np.float32)
    sampled_rows = np.stack(
        [rng.choice(rows, steps // 2) for rows in rows_by_class], axis=1
    ).ravel()
    for step, row in enumerate(sampled_rows):
        buckets, bucket_weights = examples[row]
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = bucket_weights @ vectors
        d_logits = softmax(mean_embedding @ output_weights + bias)
        d_logits[labels[row]] -= 1
        d_logits *= rate * (1 - step / len(sampled_rows))
        embeddings[buckets] = vectors - np.outer(
            _EMBEDDING_LR_SCALE * bucket_weights, output_weights @ d_logits
        )
        output_weights -= np.outer(mean_embedding, d_logits)
        bias -= d_logits
    return {"embeddings": embeddings, "output": output_weights, "bias": bias}


class Scorer:
    """Scores texts by averaging precomputed per-bucket logits, as averaging and the output layer are both linear."""

    def __init__(self, weights: Weights):
        self._logits = (weights["embeddings"] @ weights["output"]).T.astype(np.float64)
        self._bias = weights["bias"]

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        hashed = _hashed(texts)
        words, bigrams, grams = (
            hash_to_bucket(hashes, BUCKET_BITS)
            for hashes in (hashed.words, hashed.pairs(), hashed.grams)
        )
        logit_sums = []
        for logits in self._logits:
            word_logits = logits[words] + list_sums(
                logits[grams], hashed.gram_offsets
            ) / np.diff(hashed.gram_offsets)
            logit_sums.append(
                list_sums(
                    word_logits[hashed.occurrences] + logits[bigrams], hashed.offsets
                )
            )
        mean_logits = (
            np.stack(logit_sums, axis=1)
            / np.maximum(3 * np.diff(hashed.offsets), 1)[:, None]
        )
        return softmax(mean_logits + self._bias)[:, 1]
