"""Rating a text by the worst of its overlapping windows, and learning that from labels of whole texts.

Each word enters the network as its own embedding beside the pooled embeddings of its character n-grams, so an
unseen or disguised spelling of a known word still shows.

The network rates every window. A text's logit is a bias plus the softplus of its few highest ratings, so one
flagrant window is enough, doubtful ones add up, and no amount of clean text takes anything away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumlens.llm.kernels.batches import list_sums, positions_within_lists
from forumlens.llm.kernels.recurrent import ForwardPass, Weights, init_weights, sigmoid
from forumlens.llm.kernels.subwords import HashedTexts, hash_to_bucket

WINDOW_WORDS = 32
STRIDE_WORDS = 16
TOP_K_WINDOWS = 4
BUCKET_BITS = 20
_GRAM_SIZES = (4, 6, 8)
_EMBEDDING_WIDTH = 4
_WINDOW_BATCH_SIZE = 512
_TEXTS_PER_CLASS = 12
_EMBEDDINGS = ("words", "grams")
_TABLES_SHAPE = len(_EMBEDDINGS), 1 << BUCKET_BITS, _EMBEDDING_WIDTH
_INIT_SCALE = 0.01
# The first step: the texts per gradient, and how far a normalised sum of gradients is shrunk and then scaled.
_GRADIENT_BATCH_SIZE = 6
_L1_PENALTY = 1.75
_INITIAL_LEARNING_RATE = 0.15
# Later steps: how much faster than the network the embeddings move, and the share of each kind that is hidden.
_EMBEDDING_LR_MULTIPLIER = 5
_DROPOUT = {"words": 0.5, "grams": 0.1}


def _hashed(texts: pa.Array) -> HashedTexts:
    return HashedTexts.of(texts, _GRAM_SIZES, fold=True)


class Windows:
    """Windows that cover every word of some texts. A text's last window ends with it; a short text has one.

    With a ``dropout`` generator, some embeddings are hidden at random, as those of an unseen spelling are.
    """

    def __init__(
        self,
        texts: pa.Array,
        weights: Weights,
        dropout: np.random.Generator | None = None,
    ):
        self._hashed, self._weights = (hashed := _hashed(texts)), weights
        lengths = np.diff(hashed.offsets)
        last_starts = np.maximum(lengths - WINDOW_WORDS, 0)
        counts = np.where(lengths > 0, 1 + -(-last_starts // STRIDE_WORDS), 0)
        self.texts = np.repeat(np.arange(len(texts)), counts)
        self.counts = counts
        self._starts = hashed.offsets[self.texts] + np.minimum(
            positions_within_lists(counts) * STRIDE_WORDS, last_starts[self.texts]
        )
        self._ends = hashed.offsets[self.texts + 1]

        self._n_grams = np.diff(hashed.gram_offsets)
        self._buckets = {
            "words": hash_to_bucket(hashed.words, BUCKET_BITS),
            "grams": hash_to_bucket(hashed.grams, BUCKET_BITS),
        }
        vectors = {
            name: weights[name].take(some, axis=0)
            for name, some in self._buckets.items()
        }
        self._shown = {}
        for name in _EMBEDDINGS if dropout else ():
            self._shown[name] = (
                dropout.random((len(vectors[name]), 1)) >= _DROPOUT[name]
            ) / (1 - _DROPOUT[name])
            vectors[name] *= self._shown[name]
        self._pooling = np.maximum(self._n_grams, 1).astype(np.float32) ** -0.5
        spellings = [
            list_sums(values, hashed.gram_offsets) * self._pooling
            for values in vectors["grams"].T
        ]
        self._vectors = np.column_stack([vectors["words"], *spellings])

    def _contents(self, chosen: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """The distinct word at each step of each chosen window, and whether that step is within the text."""
        at = self._starts[chosen] + np.arange(WINDOW_WORDS)[:, None]
        ends = self._ends[chosen]
        return self._hashed.occurrences[np.minimum(at, ends - 1)], at < ends

    def run(self, chosen: np.ndarray | slice, recorded: bool = False) -> ForwardPass:
        words, real = self._contents(chosen)
        return ForwardPass(
            self._weights,
            np.ascontiguousarray(self._vectors.take(words, axis=0).mT),
            real,
            recorded,
        )

    def blocks(self) -> Iterator[slice]:
        return (
            slice(start, start + _WINDOW_BATCH_SIZE)
            for start in range(0, len(self.texts), _WINDOW_BATCH_SIZE)
        )

    def logits(self) -> np.ndarray:
        return np.concatenate(
            [
                np.empty(0, np.float32),
                *(self.run(block).logits for block in self.blocks()),
            ]
        )

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """The windows with each text's highest logits."""
        return np.lexsort([-logits, self.texts])[
            positions_within_lists(self.counts) < TOP_K_WINDOWS
        ]

    def probabilities(self, worst: np.ndarray, their_logits: np.ndarray) -> np.ndarray:
        """Each text's probability of class 1, which is 0 if it has no words."""
        evidence = np.bincount(
            self.texts[worst], np.logaddexp(0, their_logits), minlength=len(self.counts)
        )
        return sigmoid(evidence + self._weights["text_bias"]) * (self.counts > 0)

    def word_gradients(
        self, chosen: np.ndarray | slice, d_inputs: np.ndarray
    ) -> np.ndarray:
        """The gradient of each distinct word's input, from that of the chosen windows' inputs."""
        words, real = self._contents(chosen)
        return _sum_by_group(words[real], d_inputs.mT[real], len(self._vectors))

    def embedding_gradients(
        self, d_words: np.ndarray
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """For each table of embeddings: its name, the rows behind these words, and their gradients."""
        of_words, of_spellings = np.hsplit(d_words, 2)
        of_grams = np.repeat(
            of_spellings * self._pooling[:, None], self._n_grams, axis=0
        )
        for name, gradients in zip(_EMBEDDINGS, (of_words, of_grams)):
            rows, index = np.unique(self._buckets[name], return_inverse=True)
            yield name, rows, _sum_by_group(
                index, gradients * self._shown.get(name, True), len(rows)
            )


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(groups, column, n_groups) for column in values.T]
    ).astype(np.float32)


class Scorer:
    def __init__(self, weights: Weights):
        self._weights = weights

    def __call__(self, texts: pa.Array) -> np.ndarray:
        windows = Windows(texts, self._weights)
        logits = windows.logits()
        worst = windows.worst(logits)
        return windows.probabilities(worst, logits[worst])


def train(
    texts: pa.Array,
    labels: np.ndarray,
    n_hidden: int,
    steps: int,
    rate: float,
    seed: int,
) -> Weights:
    """Learn network and embeddings by backpropagation from a random start.

    After ``_first_step`` has moved the embeddings, everything is trained on the texts' cross-entropy, in batches with
    as many texts of each class. The network takes Adam steps (Kingma and Ba 2015) and the embeddings AdaGrad steps,
    at a rate that falls to 0.
    """
    random = np.random.default_rng(seed)
    network = init_weights(random, 2 * _EMBEDDING_WIDTH, n_hidden) | {
        "text_bias": np.float32([-TOP_K_WINDOWS])
    }
    # Both tables share one block and are changed in place, so that their memory goes back to the system with them.
    tables = random.standard_normal(_TABLES_SHAPE, np.float32)
    tables *= _INIT_SCALE
    weights = network | dict(zip(_EMBEDDINGS, tables))
    moved = _warm_up_embeddings(weights, texts, labels, random)
    # An infinite sum of earlier gradients keeps the other embeddings where they are.
    history = {
        name: np.where(rows, np.float32(1e-4), np.float32(np.inf))
        for name, rows in moved.items()
    }

    by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    means, squares = (
        {name: np.zeros_like(values) for name, values in network.items()}
        for _ in range(2)
    )
    for step in range(steps):
        batch = np.concatenate(
            [random.choice(rows, _TEXTS_PER_CLASS) for rows in by_class]
        )
        windows = Windows(texts.take(batch), weights, dropout=random)
        worst = windows.worst(windows.logits())
        run = windows.run(worst, recorded=True)
        errors = np.float32(
            windows.probabilities(worst, run.logits) - labels[batch]
        ) / len(batch)
        gradients, d_inputs = run.gradients(
            errors[windows.texts[worst]] * sigmoid(run.logits)
        )
        gradients["text_bias"] = errors.sum(keepdims=True)

        pace = rate * (1 - step / steps)
        for name, gradient in gradients.items():
            means[name] += 0.1 * (gradient - means[name])
            squares[name] += 0.01 * (gradient**2 - squares[name])
            mean = means[name] / (1 - 0.9 ** (step + 1))
            square = squares[name] / (1 - 0.99 ** (step + 1))
            weights[name] -= pace * mean / (np.sqrt(square) + 1e-6)
        for name, rows, gradient in windows.embedding_gradients(
            windows.word_gradients(worst, d_inputs)
        ):
            history[name][rows] += (gradient**2).sum(axis=1)
            weights[name][rows] -= (
                _EMBEDDING_LR_MULTIPLIER
                * pace
                * gradient
                / np.sqrt(history[name][rows, None])
            )
    # An embedding that has never moved is only noise, and as zeros it takes no room when the model is sent or saved.
    for name, rows in moved.items():
        np.copyto(weights[name], 0, where=~rows[:, None])
    return weights


def _warm_up_embeddings(
    weights: Weights, texts: pa.Array, labels: np.ndarray, random: np.random.Generator
) -> dict[str, np.ndarray]:
    """Move the embeddings by one AdaGrad step with a sparsity penalty (Duchi et al. 2011), and say which have moved.

    The network cannot tell yet which windows are the worst, so every window of every text is held to its text's
    label. An embedding moves only if its gradients from several batches agree. Without that penalty, the many words
    that occur in a single text would learn its label long before the few words that mark abuse do.
    """
    sums = dict(zip(_EMBEDDINGS, np.zeros(_TABLES_SHAPE, np.float32)))
    squares = {
        name: np.full(1 << BUCKET_BITS, 1e-12, np.float32) for name in _EMBEDDINGS
    }
    class_sizes = np.bincount(labels, pc.binary_length(texts).to_numpy()) + 1
    for batch in np.array_split(
        random.permutation(len(labels)), max(len(labels) // _GRADIENT_BATCH_SIZE, 1)
    ):
        windows = Windows(texts.take(batch), weights)
        d_words = 0
        for block in windows.blocks():
            run = windows.run(block, recorded=True)
            wanted = labels[batch][windows.texts[block]]
            errors = (
                (sigmoid(run.logits) - wanted)
                * class_sizes.mean()
                / class_sizes[wanted]
            )
            d_words += windows.word_gradients(
                block, run.gradients(np.float32(errors))[1]
            )
        for name, rows, gradient in (
            windows.embedding_gradients(d_words) if len(windows.texts) else ()
        ):
            sums[name][rows] += gradient
            squares[name][rows] += (gradient**2).sum(axis=1)

    moved = {
        name: np.vecdot(sums[name], sums[name]) > _L1_PENALTY**2 * squares[name]
        for name in _EMBEDDINGS
    }
    for name, rows in moved.items():
        normalised = sums[name][rows] / np.sqrt(squares[name][rows, None])
        kept_share = 1 - _L1_PENALTY / np.linalg.norm(normalised, axis=1, keepdims=True)
        weights[name][rows] -= _INITIAL_LEARNING_RATE * kept_share * normalised
    return moved
