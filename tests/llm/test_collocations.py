"""Test phrase counts and collocations against a pure-Python reference. All texts are synthetic."""

import random
import re
from collections import Counter
from contextlib import nullcontext
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumlens.llm import collocations
from forumlens.llm.collocations import (
    mine_collocations,
    count_phrases,
    rank_collocations,
)
from forumlens.llm.kernels import phrase_runs
from forumlens.llm.kernels.batches import in_parts
from forumlens.llm.kernels.hat_trie import Trie
from forumlens.llm.kernels.phrase_runs import (
    PrefixPartitioner,
    merge_runs,
    count_and_spill_runs,
)
from forumlens.runtime import materialize
from tests.llm import corpus
from tests.support import assert_same_rows

TEXTS_SCHEMA = "lang string, text string"


def reference_counts(rows, min_count, max_words=5):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            counts[lang, ""] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + length]))
                    for i in range(len(words) - length + 1)
                )
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(counts, absorbed_from=100, limit=None):
    ranked = []
    for lang in {lang for lang, _ in counts}:
        lang_counts, scored = {
            phrase: count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang
        }, []
        candidates = {
            phrase: count for phrase, count in lang_counts.items() if " " in phrase
        }
        for phrase, count in candidates.items():
            containing_counts = (
                n
                for longer, n in candidates.items()
                if longer != phrase and f" {phrase} " in f" {longer} "
            )
            if all(100 * n < absorbed_from * count for n in containing_counts):
                split_counts = [
                    (lang_counts[phrase[:i]], lang_counts[phrase[i + 1 :]])
                    for i in range(len(phrase))
                    if phrase[i] == " "
                ]
                scores = [
                    1000 * count * lang_counts[""] // (left * right)
                    for left, right in split_counts
                ]
                scored.append(
                    (
                        phrase,
                        count,
                        *split_counts[scores.index(min(scores))],
                        lang_counts[""],
                        min(scores),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    fixed_phrases = [
        "New York",
        "of the",
        "a a a",
        "ad hoc rule",
        "x \uffff",
        "x 🦩",
        "É é",
        "one two three four five six",
    ]
    parts = [
        *fixed_phrases,
        *(corpus.prose(rng, 2) for _ in range(60)),
        *filter(None, corpus.EDGE_CASE_TEXTS),
    ]
    lengths = (rng.randint(1, 40) for _ in range(300))
    texts = [
        "".join(rng.choice(parts) + rng.choice("    \t\n;") for _ in range(length))
        for length in lengths
    ]
    labelled = [
        (rng.choice(["en", "en", "de", "und", None, "", "a b"]), text)
        for text in (*texts, None, "", "...")
    ]
    return [*labelled, *[labelled[0]] * 100, ("en", "of the " * 150_000)]


def test_trie_bursts_on_frequent_prefixes_and_spills_each_count_once():
    rng = np.random.default_rng(0)
    trie = Trie(width=3, burst_rows=16)
    expected = Counter()
    for _ in range(20):
        batch = np.minimum(rng.zipf(1.5, (300, 3)) - 1, 10**6).astype(np.int32)
        trie.add(batch, np.ones(len(batch), np.uint32))
        expected.update(map(tuple, batch.tolist()))
    assert (trie.size, trie.height) == (len(expected), 3)
    spilled = list(trie.spill(max_rows=200))
    assert max(len(counts) for _, counts in spilled) <= 200 and trie.size == 0
    actual = [
        (tuple(key), count)
        for keys, counts in spilled
        for key, count in zip(keys.tolist(), counts.tolist())
    ]
    assert sorted(actual) == sorted(expected.items())


@pytest.mark.parametrize(
    ("min_count", "bounds"), [(1, {}), (3, {"partition_bytes": 8_000, "trie_rows": 50})]
)
def test_phrase_counts_are_exact_regardless_of_partitioning(
    spark, rows, min_count, bounds
):
    df = corpus.with_clashing_columns(
        spark.createDataFrame(rows, TEXTS_SCHEMA).coalesce(3)
    ).selectExpr("*", "1 AS group")
    actual = count_phrases(df, min_count, **bounds).collect()
    assert sorted(actual) == sorted(
        (*key, count) for key, count in reference_counts(rows, min_count).items()
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("aAé🦩  \t.?\n", min_size=20, max_size=200), st.integers(1, 30))
def test_long_text_counts_are_exact_for_any_chunk_size(text, budget):
    batch = pa.record_batch({"group": [b"und"], "text": [f"word {text}".encode()]})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(phrase_runs, "in_parts", partial(in_parts, budget=budget))
        runs = pa.Table.from_batches(
            count_and_spill_runs(
                [batch], 5, PrefixPartitioner(1, np.zeros(0, np.uint64)), trie_rows=4
            )
        )
    actual = {
        (row["group"], row["phrase"]): row["count"]
        for row in merge_runs(runs, 1).to_pylist()
    }
    assert actual == reference_counts([(None, f"word {text}")], 1)


@pytest.mark.parametrize("max_words", [1, 2, 5])
def test_text_without_punctuation_is_counted_in_bounded_chunks(monkeypatch, max_words):
    text = " ".join(random.Random(0).choices(["a", "B", "é\t", "word "], k=5_000))
    batch = pa.record_batch({"group": [b"und"], "text": [text.encode()]})
    monkeypatch.setattr(phrase_runs, "in_parts", partial(in_parts, budget=500))
    assert (
        max(
            chunk["text"][0].as_buffer().size
            for chunk, _ in phrase_runs._slice_batches([batch], max_words)
        )
        < 550
    )
    runs = pa.Table.from_batches(
        count_and_spill_runs(
            [batch],
            max_words,
            PrefixPartitioner(1, np.zeros(0, np.uint64)),
            trie_rows=300,
        )
    )
    actual = {
        (row["group"], row["phrase"]): row["count"]
        for row in merge_runs(runs, 1).to_pylist()
    }
    assert actual == reference_counts([(None, text)], 1, max_words)


@pytest.mark.parametrize(
    ("texts", "parts"),
    [
        ([""], [[""]]),
        (["ab.c.déf.g"], [["ab.c"], [".déf"], [".g"]]),
        (["a.b.c", "d"], [["a.b.c", "d"]]),
    ],
)
def test_only_single_text_batches_are_split_and_only_at_delimiters(texts, parts):
    assert [
        part.to_pylist() for part in in_parts(pa.array(texts), b".", budget=3)
    ] == parts


def test_phrases_with_hot_prefix_are_balanced_across_partitions(spark):
    texts = [
        " ".join(f"of the same w{row}x{n}." for n in range(50)).encode()
        for row in range(400)
    ]
    batch = pa.record_batch({"group": [b"#"] * len(texts), "text": texts})
    partitioner = collocations._build_partitioner(
        spark.createDataFrame(pa.table(batch)), max_words=5, partition_bytes=20_000
    )
    runs = pa.Table.from_batches(
        count_and_spill_runs([batch], 5, partitioner, trie_rows=10**6)
    )
    sizes = [len(run) for run in runs["depths"].to_pylist()]
    assert len(sizes) == partitioner.n_partitions > 10 and max(sizes) < 2 * np.mean(
        sizes
    )


@pytest.mark.parametrize(
    ("absorbed_from", "limit", "large"), [(100, 25, False), (60, None, True)]
)
def test_scoring_subsumption_and_ranking_match_reference(
    spark, rows, as_if_large, absorbed_from, limit, large
):
    with as_if_large() if large else nullcontext():
        actual_df = mine_collocations(
            spark.createDataFrame(rows, TEXTS_SCHEMA).coalesce(2),
            6,
            5,
            absorbed_from,
            limit,
        )
        assert_same_rows(
            actual_df,
            reference_collocations(reference_counts(rows, 6), absorbed_from, limit),
        )


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 3 * 10**13 + 1
    counts = {
        ("x", ""): 3 * large_count - 1,
        ("x", "a"): large_count,
        ("x", "b"): large_count,
        ("x", "a b"): large_count,
    }
    counts_df = spark.createDataFrame(
        [(*key, n) for key, n in counts.items()],
        "group string, phrase string, count long",
    )
    expected = (
        "x",
        1,
        "a b",
        large_count,
        large_count,
        large_count,
        3 * large_count - 1,
        2_999,
    )
    assert_same_rows(rank_collocations(materialize(counts_df)), [expected])


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " .")]])
def test_input_without_words_returns_no_phrases(spark, rows):
    assert count_phrases(
        spark.createDataFrame(rows, TEXTS_SCHEMA).coalesce(1), 1, group=None
    ).isEmpty()
