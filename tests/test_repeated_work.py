"""Check that graph and vocabulary algorithms do not send unbounded data through the driver on every iteration."""

import re
from contextlib import contextmanager

import numpy as np
import pytest
from pyspark.sql.functions import udf

from forumlens import schemas
from forumlens.functions.tokens import space_tokens
from forumlens.operators.insights import community_profiles
from forumlens.operators.topics.model import TopicModel, fit_topic_models
from forumlens.operators.vocabulary import Pruning
from forumlens.runtime import BROADCAST_BYTES, materialize
from forumlens.sources.word_tables import Lexicon
from tests.support import assert_same_rows, physical_plan, rows, session_settings


def single_broadcast_limit(spark):
    """Return a context in which the test tables are small enough to broadcast once, but not on every iteration."""
    return session_settings(spark, {BROADCAST_BYTES: "100000"})


@contextmanager
def calls(owner, name: str):
    """Spy on a function or method, yielding a list that records the first argument of each call in the block."""
    original, first_args = getattr(owner, name), []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            owner,
            name,
            lambda first, *rest: first_args.append(first) or original(first, *rest),
        )
        yield first_args


def count_broadcast_joins(df) -> int:
    return len(
        re.findall("BroadcastHashJoin", physical_plan(df).split("Initial Plan")[0])
    )


@pytest.fixture(scope="module")
def ties(spark):
    edges = [tuple(pair) for pair in ("ab", "ac", "bc", "cd", "de", "df", "ef", "gg")]
    return materialize(
        spark.createDataFrame(edges, "user_a string, user_b string").coalesce(1)
    )


@pytest.fixture(scope="module")
def posts(spark):
    texts = [
        (" ".join(f"w{(post_id * 7 + position) % 400}" for position in range(40)),)
        for post_id in range(120)
    ]
    return materialize(spark.createDataFrame(texts, "text string").coalesce(1))


def are_only_topic_products(collected: list) -> bool:
    """Return whether the only collected DataFrame is the topics x topics matrix used to merge candidate topics."""
    return [df.columns for df in collected] == [["place", "total"]]


def test_fit_collects_no_weights_and_inference_collects_them_once(spark, posts):
    def fit() -> TopicModel:
        return TopicModel.fit(
            posts, space_tokens("text"), Pruning(), n_topics=2, passes=1
        )

    expected = rows(fit().with_shares(posts, space_tokens("text")))
    with single_broadcast_limit(spark), calls(type(posts), "toArrow") as collected:
        model = fit()
        assert are_only_topic_products(collected)
        topic_shares = [
            model.with_shares(posts, space_tokens("text")) for _ in range(2)
        ]
        assert [df.columns for df in collected[1:]] == [["term", "weights"]]
    assert "Exchange" not in physical_plan(topic_shares[1])
    assert_same_rows(topic_shares[1], expected)


def test_fitting_multiple_models_collects_no_weights(spark, posts):
    def fit() -> list[TopicModel]:
        return fit_topic_models(
            posts, space_tokens("text"), Pruning(), [2, 3], passes=1
        )

    with single_broadcast_limit(spark), calls(type(posts), "toArrow") as collected:
        models = fit()
    assert are_only_topic_products(collected)
    for model, expected in zip(models, fit(), strict=True):
        assert_same_rows(model.term_probabilities(), expected.term_probabilities())


@pytest.fixture(scope="module")
def partition(spark):
    return materialize(
        spark.createDataFrame(
            zip("abcdefg", "aaadddg"), "user string, community string"
        ).coalesce(1)
    )


def test_community_profiles_tokenize_each_text_once(spark, partition):
    n_calls = spark.sparkContext.accumulator(0)
    tokenize = udf(
        lambda text: n_calls.add(1) or text.split(), "array<string>", useArrow=False
    )
    texts = [
        ("a", "good fish rare"),
        ("d", ""),
        *[("b", "good fish fish"), ("stranger", "good boat")] * 4,
    ]
    lexicon = Lexicon(
        spark.createDataFrame([("good", 2.0)], schemas.LEXICON),
        spark.createDataFrame([], schemas.MODIFIERS),
        spark.createDataFrame([], schemas.EMOJI_NAMES),
    )
    posts_df = spark.createDataFrame(texts, "author string, text string")
    profiles = (
        community_profiles(posts_df, partition, lexicon, tokenize("text"))
        .orderBy("community")
        .collect()
    )
    assert [(row.n_posts, row.keywords) for row in profiles] == [
        (5, ["fish", "good"]),
        (1, []),
        (0, []),
    ]
    assert n_calls.value == len(texts)
