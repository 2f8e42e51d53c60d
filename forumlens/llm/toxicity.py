"""Toxicity scoring using a bidirectional GRU with attention pooling over word and character inputs.

The network scores sliding windows of 32 words with a stride of 16. A text's score comes from its most toxic
windows, so abuse at the end of a very long text is not diluted. The model is trained in NumPy on a bounded sample,
and inference runs on the executors.
"""

from __future__ import annotations

from functools import partial

from forumlens.llm.classifier import Examples, TextClassifier
from forumlens.llm.kernels import window_model


class ToxicityModel(TextClassifier):
    """Toxicity classifier where class 1 is toxic. Texts with no words score 0."""

    _scorer = window_model.Scorer
    _harmless = 0

    @classmethod
    def fit(
        cls,
        examples: Examples,
        n_hidden: int = 12,
        steps: int = 144,
        rate: float = 0.02,
        seed: int = 0,
    ) -> ToxicityModel:
        """Train a model with ``n_hidden`` hidden units per direction for ``steps`` batches."""
        return cls._fit(
            examples,
            partial(
                window_model.train, n_hidden=n_hidden, steps=steps, rate=rate, seed=seed
            ),
        )
