"""Text quality scoring with supervised subword embeddings.

A text is represented by the mean embedding of its hashed words, word bigrams and character n-grams, which a softmax
layer classifies. Case and punctuation are preserved because they often signal low-quality text. The model is trained
by stochastic gradient descent in NumPy on a bounded sample and applied on the executors.
"""

from __future__ import annotations

from functools import partial

from forumlens.llm.classifier import Examples, TextClassifier
from forumlens.llm.kernels import subword_model


class QualityModel(TextClassifier):
    """Quality classifier (class 1 is good). A text without words embeds to zero, so only the output bias scores it."""

    _scorer = subword_model.Scorer
    _harmless = 1

    @classmethod
    def fit(
        cls,
        examples: Examples,
        width: int = 8,
        steps: int = 12_000,
        rate: float = 0.1,
        seed: int = 0,
    ) -> QualityModel:
        """Train embeddings of dimension ``width`` on ``steps`` randomly sampled examples."""
        return cls._fit(
            examples,
            partial(
                subword_model.train, width=width, steps=steps, rate=rate, seed=seed
            ),
        )
