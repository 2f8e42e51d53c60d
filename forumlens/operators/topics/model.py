"""Latent Dirichlet allocation (LDA), fitted by batch variational Bayes.

In each pass, tasks infer the topics of their posts and Spark sums the expected counts per term. MLlib's
online optimizer is not used because it resamples the posts in every pass, gives results that depend on the
partitioning, and must hold the whole vocabulary in one process.

Random initialization often leads to a local optimum that more passes cannot escape: one topic covers two themes while
two others split a third. Training is therefore initialized by briefly fitting several times as many candidate topics
and merging them.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    col,
    desc,
    expr,
    get,
    lit,
    posexplode,
)

from forumlens.errors import ConfigurationError, EmptyVocabularyError, MissingModelError
from forumlens.functions.arrays import argmax
from forumlens.kernels.dirichlet import expected_counts, term_affinities, topic_shares
from forumlens.kernels.matrices import SparseRows
from forumlens.operators.ranking import number_rows, top_k
from forumlens.operators.topics.term_weights import SCHEMA, Counted, TermWeights
from forumlens.operators.vocabulary import Pruning, build_vocabulary
from forumlens.runtime import cached, materialize
from forumlens.sources.formats import safe_overwrite_writer
from forumlens.sources.manifest import read_manifest, write_manifest

PASSES = 10
SEED = 42
N_KEYWORDS = 12

# Initial weights lie within this distance of 1, just enough to break symmetry between topics.
_INIT_SCALE = 0.175
_CANDIDATES_PER_TOPIC = 3
_CANDIDATE_PASSES = 3

# An indicator matrix that selects the weight columns to sum for each topic of one model.
Layout = np.ndarray


@dataclass(frozen=True)
class TopicModel:
    """An LDA model with one Dirichlet weight per vocabulary term and topic."""

    weights: TermWeights

    @classmethod
    def fit(
        cls,
        posts: DataFrame,
        tokens: Column,
        pruning: Pruning,
        n_topics: int,
        passes: int = PASSES,
        seed: int = SEED,
    ) -> TopicModel:
        """Fit by full passes over all posts, with both priors ``1 / n_topics``. An empty vocabulary gives an empty model."""
        return fit_topic_models(posts, tokens, pruning, [n_topics], passes, seed)[0]

    @property
    def n_topics(self) -> int:
        return self.weights.width

    @property
    def is_empty(self) -> bool:
        return not self.weights.totals.any()

    def require_terms(self) -> TopicModel:
        """Return the model, or raise ``EmptyVocabularyError`` if it is empty."""
        if self.is_empty:
            raise EmptyVocabularyError()
        return self

    def with_shares(self, posts: DataFrame, tokens: Column) -> DataFrame:
        """Add ``topic_shares``, which sum to 1 and are uniform for a post without vocabulary terms.

        If the model is empty, all shares are 0.
        """
        if self.is_empty:
            return posts.withColumn(
                "topic_shares", array_repeat(lit(0.0), self.n_topics)
            )
        totals = self.weights.totals

        def infer_shares(counts: SparseRows, weights: np.ndarray) -> np.ndarray:
            return topic_shares(counts, term_affinities(weights, totals))

        return self.weights.with_column(posts, "topic_shares", tokens, infer_shares)

    def assign(self, posts: DataFrame, tokens: Column) -> DataFrame:
        """Add ``topic_shares``, ``dominant_topic``, ``topic_confidence`` (that topic's share) and ``n_terms``.

        ``n_terms`` is the number of in-vocabulary tokens used for the assignment.
        """
        totals = self.require_terms().weights.totals

        def infer_shares_and_lengths(
            counts: SparseRows, weights: np.ndarray
        ) -> np.ndarray:
            doc_lengths = counts.times(np.ones((counts.width, 1)))
            return np.hstack(
                [topic_shares(counts, term_affinities(weights, totals)), doc_lengths]
            )

        shares = F.slice("_inferred", 1, self.n_topics)
        output_columns = {
            "topic_shares": shares,
            "dominant_topic": argmax(shares),
            "topic_confidence": array_max(shares),
            "n_terms": get("_inferred", self.n_topics).cast("bigint"),
        }
        inferred = self.weights.with_column(
            posts, "_inferred", tokens, infer_shares_and_lengths
        )
        return inferred.withColumns(output_columns).drop("_inferred")

    def term_probabilities(self) -> DataFrame:
        """Return ``(topic_id, term, probability)`` for every topic and term."""
        total = get(lit(self.weights.totals.tolist()), "topic_id")
        entries = self.weights.rows().select(
            "term", posexplode("weights").alias("topic_id", "weight")
        )
        return entries.select(
            "topic_id", "term", (col("weight") / total).alias("probability")
        )

    def ranked_terms(self) -> DataFrame:
        """Return ``term_probabilities`` with each term's ``term_rank`` within its topic."""
        ranked = number_rows(
            self.term_probabilities(),
            [desc("probability"), "term"],
            ["topic_id"],
            "term_rank",
        )
        return ranked.withColumn("term_rank", col("term_rank").cast("int"))

    def keywords(self, n_keywords: int = N_KEYWORDS) -> DataFrame:
        """Return ``(topic_id, rank, term)`` for each topic's most probable terms."""
        top_terms = top_k(
            self.term_probabilities(),
            n_keywords,
            [desc("probability"), "term"],
            ["topic_id"],
        )
        return top_terms.select("topic_id", "rank", "term")

    def save(self, path: str) -> None:
        """Write the weights, which include the vocabulary, as a Parquet table."""
        safe_overwrite_writer(self.weights.rows(), path).parquet(path)
        write_manifest(self.weights.spark, path, n_topics=self.n_topics)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        n_topics = read_manifest(spark, path, MissingModelError)["n_topics"]
        return cls(
            TermWeights.of(spark.read.schema(SCHEMA).parquet(path), n_topics, copy=True)
        )


def fit_topic_models(
    posts: DataFrame,
    tokens: Column,
    pruning: Pruning,
    topic_counts: Sequence[int],
    passes: int = PASSES,
    seed: int = SEED,
) -> list[TopicModel]:
    """Fit one model per topic count. Their weights are concatenated so that they share each pass over the posts."""
    if min(topic_counts, default=0) < 1:
        raise ConfigurationError("A topic model needs at least one topic.")
    candidate_counts = [count * _CANDIDATES_PER_TOPIC for count in topic_counts]

    with ExitStack() as stack:
        with cached(posts.select(tokens.alias("_tokens"))) as tokenized:
            vocabulary = build_vocabulary(tokenized, col("_tokens"), pruning)
            initial_df = materialize(
                vocabulary.select("term", _initial_weights(candidate_counts, seed))
            )
            weights = TermWeights.of(initial_df, sum(candidate_counts))
            if not weights.totals.any():
                return [
                    TopicModel(TermWeights.of(initial_df, count))
                    for count in topic_counts
                ]
            corpus = stack.enter_context(weights.counted(tokenized))

        for _ in range(_CANDIDATE_PASSES):
            weights = _run_em_pass(corpus, weights, candidate_counts)
        gram = weights.dot_products()
        candidates = zip(_build_layouts(candidate_counts), topic_counts)
        weights = weights.regrouped(
            np.hstack(
                [
                    _merge_topics(*candidate, gram, weights.totals)
                    for candidate in candidates
                ]
            )
        )
        for _ in range(passes):
            weights = _run_em_pass(corpus, weights, topic_counts)

    if len(topic_counts) == 1:
        return [TopicModel(weights)]
    return [
        TopicModel(weights.regrouped(layout)) for layout in _build_layouts(topic_counts)
    ]


def _initial_weights(topic_counts: Sequence[int], seed: int) -> Column:
    """Generate weights near 1 by hashing the seed and term, so they are independent of row order and partitioning."""
    scale = _INIT_SCALE / 2**63
    weight_exprs = (
        f"transform(sequence(1, {n}), i -> 1 + {scale}D * xxhash64({seed}, {n}, i, term))"
        for n in topic_counts
    )
    return expr(f"concat({', '.join(weight_exprs)}) AS weights")


def _build_layouts(topic_counts: Sequence[int]) -> list[Layout]:
    return np.hsplit(np.eye(sum(topic_counts)), np.cumsum(topic_counts)[:-1])


def _run_em_pass(
    corpus: Counted, weights: TermWeights, topic_counts: Sequence[int]
) -> TermWeights:
    """Return the updated weights of all models, concatenated: expected topic-term counts over the corpus plus the prior."""
    totals = weights.totals
    split_indices = np.cumsum(topic_counts)[:-1]

    def run_e_step(counts: SparseRows, local_weights: np.ndarray) -> np.ndarray:
        model_affinities = np.hsplit(
            term_affinities(local_weights, totals), split_indices
        )
        return np.hstack(
            [expected_counts(counts, affinities) for affinities in model_affinities]
        )

    return weights.summed(
        corpus, run_e_step, start=1 / np.repeat(topic_counts, topic_counts)
    )


def _merge_topics(
    layout: Layout, n_topics: int, gram: np.ndarray, totals: np.ndarray
) -> Layout:
    """Greedily merge pairs of a model's topics, preferring similar and small ones, until ``n_topics`` remain."""
    while layout.shape[1] > n_topics:
        dot_products = layout.T @ gram @ layout
        sizes = totals @ layout
        similarities = dot_products / np.sqrt(
            np.outer(dot_products.diagonal(), dot_products.diagonal())
        )
        costs = (1 - similarities) / np.add.outer(1 / sizes, 1 / sizes)
        np.fill_diagonal(costs, np.inf)
        pair = np.unravel_index(costs.argmin(), costs.shape)
        layout = np.column_stack(
            [np.delete(layout, pair, axis=1), layout[:, pair].sum(axis=1)]
        )
    return layout
