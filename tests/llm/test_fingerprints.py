import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from forumlens.llm.fingerprints import (
    serialize_sketch,
    containment,
    merge,
    merge_sketches_by_group,
    resemblance,
    sketch,
    with_sketches,
)
from forumlens.llm.neighbours import with_next_sketches
from tests.llm import corpus
from tests.support import physical_plan


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def compare_pairs(spark, pairs, fraction):
    df = spark.createDataFrame(pairs, "a string, b string")
    df = df.withColumns({name: sketch(name, fraction) for name in "ab"})
    a, b = col("a"), col("b")
    return df.select(
        containment(a, b),
        containment(b, a),
        resemblance(a, b),
        serialize_sketch(a) == serialize_sketch(b),
    ).collect()


def test_unsampled_sketch_gives_exact_similarity_metrics(spark):
    rng = random.Random(0)
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("abAB", k=n_words)) for n_words in (5, 6, 9, 30, 200)),
    ]
    pairs = [(a, b) for a in texts for b in texts]
    expected = [
        (len(a & b) / len(a), len(a & b) / len(b), len(a & b) / len(a | b), a == b)
        for a, b in (map(shingles, pair) for pair in pairs)
    ]
    assert compare_pairs(spark, pairs, fraction=1) == expected


def test_containment_detects_passage_at_end_of_100x_longer_text(spark):
    rng = random.Random(1)
    passage, unrelated, long_text = (
        corpus.prose(rng, n_words) for n_words in (1_500, 1_500, 150_000)
    )
    pairs = [
        (query, f"{long_text} {passage}")
        for query in (passage, f"{passage} {unrelated}", unrelated)
    ]
    full_overlap, half_overlap, no_overlap = compare_pairs(spark, pairs, 1 / 8)
    assert full_overlap[:2] == (1, pytest.approx(0.01, abs=0.003))
    assert (half_overlap[0], no_overlap[0]) == (
        pytest.approx(0.5, abs=0.08),
        pytest.approx(0, abs=0.01),
    )


def test_short_texts_without_sampled_hashes_match_only_themselves(spark):
    texts = [None, "", " ", *(f"word{i}" for i in range(12))]
    pairs = [(a, b) for a in texts for b in texts]
    assert compare_pairs(spark, pairs, 1 / 8) == [
        (shingles(a) == shingles(b),) * 4 for a, b in pairs
    ]


def test_sketches_keep_hashes_below_threshold_and_merge_by_union(spark):
    rng = random.Random(2)
    df = spark.createDataFrame(
        [(None, corpus.prose(rng, 4_000), None) for _ in range(2)] * 2,
        corpus.DOCUMENTS_SCHEMA,
    )
    sketched_df = with_sketches(
        corpus.with_clashing_columns(df).withColumn("sketch", lit(0))
    )
    assert "Exchange" not in physical_plan(
        sketched_df
    ) and "Python" not in physical_plan(sketched_df)
    assert (
        corpus.clashing_values(sketched_df) == {"mine"}
        and with_sketches(df.limit(0)).count() == 0
    )

    rows = sketched_df.select(
        "sketch.hashes", sketch("text", 1)["hashes"].alias("every")
    ).collect()
    assert [row.hashes for row in rows] == [
        [value for value in row.every if value < -0.75 * 2**63] for row in rows
    ]
    assert len(rows) == 4 and len(rows[0].hashes) == pytest.approx(500, abs=70)
    union = sorted({*rows[0].hashes, *rows[1].hashes})
    assert (
        sketched_df.agg(merge(F.min("sketch"), F.max("sketch"))["hashes"]).first()[0]
        == union
    )
    assert sorted(
        merge_sketches_by_group(sketched_df, "source").collect(),
        key=lambda row: row.hash,
    ) == [(None, h) for h in union]


@pytest.mark.parametrize("n_rows", [0, 1, 60])
def test_pairs_each_document_with_next_by_descending_id_with_wraparound(spark, n_rows):
    ids = [None, 7, 7, None, *range(-(2**62), 2**62, 2**57)]
    rows = [
        (doc_id, corpus.EDGE_CASE_TEXTS[n % 17], "a")
        for n, doc_id in enumerate(ids[:n_rows])
    ]
    ordered = sorted(
        (doc_id is None, -(doc_id or 0), text or "", doc_id) for doc_id, text, _ in rows
    )
    paired = with_next_sketches(
        corpus.with_clashing_columns(
            spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA)
        )
    ).collect()
    expected = [
        (row[3], row[2], next_row[2])
        for row, next_row in zip(ordered, ordered[1:] + ordered[:1])
    ]
    assert sorted(
        ((row.doc_id, row.text, row.next_text) for row in paired), key=repr
    ) == sorted(expected, key=repr)
    sketches = {row.text: row.sketch for row in paired}
    assert all(row.next_sketch == sketches[row.next_text] for row in paired)
