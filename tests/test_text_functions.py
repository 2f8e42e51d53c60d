import math
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from forumlens.functions import cleaning, measures, tokens
from forumlens.functions.arrays import argmax
from forumlens.operators.posts import ensure_clean_text, with_engagement
from forumlens.operators.terms import term_counts
from tests import brute_force
from tests.awkward_tables import TEXT_FRAGMENTS, SEPARATORS, generate_edge_case_texts
from tests.support import assert_same_rows

STOP_WORDS = frozenset({"the", "and", "this", "is", "not", "s"})


def evaluate_columns(spark, texts, *columns):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [tuple(row) for row in df.select(*columns).collect()]


def test_basic_web_and_strict_cleaners_match_documented_behavior(spark):
    cases = {
        None: ("", "", ""),
        "see https://a.example/x today": ("see today", "see today", "see today"),
        "go www.a.example today": (
            "go www.a.example today",
            "go today",
            "go wwwaexample today",
        ),
        "awww so cute": ("awww so cute", "a cute", "awww so cute"),
        "[wiki](/r/w) end": ("end", "end", "end"),
        "[guide](https://a.example) end": ("[guide]( end", "[guide]( end", "guide end"),
        "Café isn't BAD!": ("Café isn't BAD!", "Café isn't BAD!", "caf isnt bad"),
        "HTTP://A.IO": ("HTTP://A.IO", "HTTP://A.IO", "httpaio"),
        " The cat\tand the, Dog\n": ("The cat and the, Dog", "cat the, Dog", "cat dog"),
    }
    web_col = cleaning.clean_web("text", STOP_WORDS)
    strict_col = cleaning.clean_strict("text", STOP_WORDS)
    assert evaluate_columns(
        spark, cases, cleaning.clean_basic("text"), web_col, strict_col
    ) == list(cases.values())


def assert_matches_python(spark, texts):
    columns = (
        cleaning.clean_basic("text"),
        cleaning.clean_web("text", STOP_WORDS),
        cleaning.clean_strict("text", STOP_WORDS),
        tokens.space_tokens("text"),
        tokens.stripped_tokens("text"),
        tokens.alpha_tokens("text"),
        tokens.words_and_bigrams("text", STOP_WORDS),
        tokens.word_cloud_tokens("text"),
        tokens.hashtags("text"),
        tokens.mentions("text"),
        *measures.text_stats("text").values(),
    )
    for text, actual in zip(
        texts, evaluate_columns(spark, texts, *columns), strict=True
    ):
        text = text or ""
        raw_tokens, words, text_without_links = (
            text.split(),
            brute_force.words(text, STOP_WORDS),
            brute_force.strip_links(text),
        )
        normalized_text = "".join(
            c
            for c in text_without_links
            if c.isspace() or (c.isascii() and c.isalnum())
        ).lower()
        cloud_tokens = (
            word.removesuffix("'s") for word in re.findall(r"\w[\w']*", text.lower())
        )
        assert actual == (
            " ".join(text_without_links.split()),
            brute_force.clean_web_text(text, STOP_WORDS),
            " ".join(
                word for word in normalized_text.split() if word not in STOP_WORDS
            ),
            raw_tokens,
            [
                (
                    stripped
                    if len(stripped := token.strip(string.punctuation)) >= 3
                    else token
                )
                for token in raw_tokens
            ],
            brute_force.alpha_words(text),
            words + [f"{a} {b}" for a, b in zip(words, words[1:])],
            [word for word in cloud_tokens if not word.isdecimal()],
            re.findall(r"#(\w+)", text.lower()),
            re.findall(r"@(\w+)", text, re.ASCII),
            len(text),
            len(raw_tokens),
            len("".join(raw_tokens)) / max(len(raw_tokens), 1),
            int(any("http" in token[:-1] for token in raw_tokens)),
            sum(map(str.isupper, text)) / max(len(text), 1),
            sum(not (c.isalnum() or c.isspace() or c == "_") for c in text),
        ), repr(text)


def test_text_functions_match_python_on_edge_cases(spark):
    assert_matches_python(
        spark,
        [
            *generate_edge_case_texts(300, seed=1),
            "İstanbul ΟΔΟΣ Ⅷ ǅ ẞ K",
            "𝐀" * 15 + " " + "𝐀" * 16,
        ],
    )


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS + SEPARATORS)
            | st.characters(max_codepoint=0x52F)
        ).map("".join),
        min_size=60,
        max_size=60,
    )
)
def test_text_functions_match_python_on_generated_texts(spark, texts):
    assert_matches_python(spark, texts)


def test_repeated_brackets_are_cleaned_in_linear_time(spark):
    texts = ["[" * 500_000, "[](" * 200_000]
    assert evaluate_columns(spark, texts, cleaning.clean_basic("text")) == [
        (text,) for text in texts
    ]


def test_term_counts_are_computed_per_row(spark):
    texts = generate_edge_case_texts(50, seed=2)
    posts_df = spark.createDataFrame(enumerate(texts), "post_id int, text string")
    expected = [
        (i, *entry)
        for i, text in enumerate(texts)
        for entry in Counter((text or "").split()).items()
    ]
    assert_same_rows(
        term_counts(posts_df, tokens.space_tokens("text"), "post_id"), expected
    )


def test_argmax_returns_first_index_on_tie(spark):
    assert evaluate_columns(spark, [""], argmax(lit([0.2, 0.4, 0.4]))) == [(1,)]


def test_polarity_threshold_is_exclusive(spark):
    values = [0.2, 0.21, -0.2, -0.21, None, math.nan]
    labels = evaluate_columns(
        spark, [""], *(measures.polarity(lit(value).cast("double")) for value in values)
    )
    assert labels == [(None, "positive", None, "negative", None, None)]


def test_engagement_is_normalized_across_all_posts(spark):
    posts_df = spark.createDataFrame(
        [(None, None), (-3, 0), (9, 0), (9, 9)], "score bigint, num_comments bigint"
    )
    scored_rows = with_engagement(posts_df).collect()
    assert [row.engagement_raw for row in scored_rows] == pytest.approx(
        [0, 0, 0.6 * math.log(10), math.log(10)]
    )
    assert [row.engagement_norm for row in scored_rows] == pytest.approx([0, 0, 0.6, 1])


def test_constant_engagement_normalizes_to_zero_and_missing_counts_default_to_zero(
    spark,
):
    posts_df = spark.createDataFrame([(9,), (9,)], "score bigint")
    assert [tuple(row) for row in with_engagement(posts_df).collect()] == [
        (9, pytest.approx(0.6 * math.log(10)), 0)
    ] * 2


def test_existing_clean_text_is_preserved(spark):
    posts_df = spark.createDataFrame(
        [("a", " kept http://x "), ("b", None)], "text string, clean_text string"
    )
    assert [row.clean_text for row in ensure_clean_text(posts_df).collect()] == [
        " kept http://x ",
        "",
    ]
