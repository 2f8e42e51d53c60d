"""Tests for the invariants of the random orderings produced by sharding and source mixing."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from forumlens.errors import ConfigurationError
from forumlens.llm.curriculum import (
    SCHEDULE_SCHEMA,
    mix_sources,
    build_ramp_schedules,
    with_stored_order,
)
from forumlens.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm import corpus
from tests.support import assert_same_rows, physical_plan, session_settings


def test_communication_matrix_matches_uniform_permutation_distribution():
    senders = [0, 0, 0, 1, 1, 2]
    demands = np.array([2, 3, 1])
    exact_counts = Counter(
        tuple(
            part.count(sender)
            for sender in range(3)
            for part in (order[:2], order[2:5], order[5:])
        )
        for order in permutations(senders)
    )
    sampled_counts = Counter(
        tuple(sample_communication_matrix(np.bincount(senders), demands, seed).ravel())
        for seed in range(3_000)
    )
    frequencies = {matrix: n / 3_000 for matrix, n in sampled_counts.items()}
    assert frequencies == pytest.approx(
        {matrix: n / 720 for matrix, n in exact_counts.items()}, abs=0.02
    )


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    supplies = np.array([6 * 10**11, 0, 4 * 10**11])
    demands = np.array([5 * 10**11, 5 * 10**11 - 1, 1, 0])
    matrix = sample_communication_matrix(supplies, demands, seed=0)
    assert (
        (matrix.sum(axis=1) == supplies).all()
        and (matrix.sum(axis=0) == demands).all()
        and matrix.min() == 0
    )
    assert matrix[0, 0] == pytest.approx(3e11, rel=1e-5)


@pytest.mark.parametrize("n_shards", [3, 100])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, tmp_path, n_shards):
    rows = [
        *((i % 7 or None, text, None) for i, text in enumerate(corpus.EDGE_CASE_TEXTS)),
        *[(1, "hot", "a")] * 30,
    ]
    df = corpus.with_clashing_columns(
        spark.createDataFrame(
            [*rows, (2, "long " * 400_000, "b")], corpus.DOCUMENTS_SCHEMA
        )
    )
    write_shards(
        shuffle_into_shards(df.withColumn("Shard", lit("old")), n_shards),
        str(tmp_path / "shards"),
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(written_df.drop("shard", "slot"), df)
    assert_same_rows(
        written_df.select("shard", "slot"),
        [(i % n_shards, i // n_shards) for i in range(len(rows) + 1)],
    )


def test_shuffle_is_uniform_and_deterministic_with_one_exchange_and_no_python_udfs(
    spark,
):
    first, rerun, reseeded = (
        shuffle_into_shards(spark.range(0, 4_000, 1, 5), 4, seed) for seed in (1, 1, 2)
    )
    assert physical_plan(first).count(
        "+- Exchange"
    ) == 1 and "Python" not in physical_plan(first)
    first, rerun, reseeded = (
        df.orderBy("shard", "slot").toArrow()["id"].to_numpy()
        for df in (first, rerun, reseeded)
    )
    assert (first == rerun).all() and (first == reseeded).mean() < 0.01
    assert abs(np.corrcoef(first, np.arange(4_000))[0, 1]) < 0.06
    assert abs(np.corrcoef(first[1:], first[:-1])[0, 1]) < 0.06
    # Under a uniform shuffle, this chi-squared statistic has a mean of 81 and a standard deviation of 13.
    counts = np.histogram2d(first, np.arange(4_000), bins=10)[0]
    assert 40 < ((counts - 40) ** 2 / 40).sum() < 125


def test_sharding_is_balanced_and_independent_of_shuffle_partition_count(spark):
    def run_shuffle(n_partitions):
        with session_settings(
            spark, {"spark.sql.shuffle.partitions": str(n_partitions)}
        ):
            return shuffle_into_shards(spark.range(0, 6_000, 1, 2), 2)

    few_partitions_df = run_shuffle(1)
    many_partitions_df = run_shuffle(20)
    assert_same_rows(many_partitions_df, few_partitions_df)
    partition_sizes = Counter(
        many_partitions_df.select(spark_partition_id()).collect()
    ).values()
    assert len(partition_sizes) == 20 and max(partition_sizes) < 1.3 * 6_000 / 20
    assert re.search(
        r"Exchange shufflepartitionidpassthrough\(.*, 50000\)",
        physical_plan(run_shuffle(50_000)),
    )


def test_shuffle_is_deterministic_after_executor_loss(spark):
    sharded_df = shuffle_into_shards(spark.range(200).repartition(3), 2)
    expected = sharded_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sharded_df.collect() == expected


def test_mix_follows_each_source_schedule(spark):
    schedules = {
        "falling": [2.0, 0.0],
        "peak": [0.0, 0.0, 4.0, 0.0, 0.0],
        None: [0.5],
        "muted": [0.0],
    }
    rng = random.Random(0)
    sources = [*schedules, "unscheduled"]
    rows = [(i, "word " * rng.randint(0, 20), sources[i % 5]) for i in range(1_500)]
    df = spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA)
    order = (
        mix_sources(df, spark.createDataFrame(schedules.items(), SCHEDULE_SCHEMA))
        .training_order()
        .collect()
    )
    assert [row.step for row in order] == list(range(len(order)))
    assert [row.position for row in order] == sorted(row.position for row in order)
    assert {row.source for row in order} == {"falling", "peak", None}
    assert max(Counter((row.doc_id, row.epoch) for row in order).values()) == 1

    words_per_weight = sum(len(text.split()) for _, text, _ in rows) / 2.5
    for progress in (0.1, 0.25, 0.4, 0.5, 0.7, 1.0):
        for source, weights in schedules.items():
            times = np.linspace(0, progress, 2_001)
            expected = words_per_weight * np.trapezoid(
                np.interp(times, np.linspace(0, 1, len(weights)), weights), times
            )
            actual = sum(
                len(row.text.split())
                for row in order
                if row.source == source and row.position <= progress
            )
            assert actual == pytest.approx(expected, abs=10.5)


def test_mix_caps_targets_at_epoch_limit_and_is_deterministic(spark, as_if_large):
    # Source weights in code-point order are 5, 2, 1, 5 and 2. With 2,000 words, "B" hits its cap first, then "a".
    sizes = {"B": [10, 0], "a": [100] * 2, "b": [10] * 120, "é": [0], None: [10] * 59}
    rows = [
        (i // 2 or None, "w " * n or None, source)
        for source in sizes
        for i, n in enumerate(sizes[source])
    ]
    df = corpus.with_clashing_columns(
        spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA)
    )
    schedules = build_ramp_schedules(df, [5, 2, 1])
    mix = mix_sources(df, schedules)
    report = mix.report().collect()
    targets = {"B": 30, "a": 600, "b": 1_370 / 3, "é": 0, None: 2_740 / 3}
    assert Counter((row.source, row.size) for row in report) == Counter(
        (s, n) for s in sizes for n in sizes[s]
    )
    assert all(math.isclose(row.target, targets[row.source]) for row in report)
    assert all(
        row.taken <= 3 * row.size and row.source_size == sum(sizes[row.source])
        for row in report
    )
    assert {
        s: sum(row.taken for row in report if row.source == s) for s in sizes
    } == pytest.approx(targets, abs=5)

    documents = mix.documents().collect()
    assert mix.documents().columns == df.columns and corpus.clashing_values(
        mix.documents()
    ) == {"mine"}
    assert sum(len((row.text or "").split()) for row in documents) == sum(
        row.taken for row in report
    )
    with as_if_large():
        assert (
            mix_sources(df.repartition(3), schedules).documents().collect() == documents
        )


def test_stored_order_is_recovered_from_files(spark, tmp_path):
    df = spark.range(0, 900, 1, 12).selectExpr(
        "id AS n", "repeat('x', int(id)) AS _metadata"
    )
    df = corpus.with_clashing_columns(df)
    df.write.parquet(str(tmp_path / "order"))
    indexed_df = with_stored_order(
        spark.read.parquet(str(tmp_path / "order")), "place_in_order"
    )
    assert indexed_df.columns == [*df.columns, "place_in_order"]
    assert indexed_df.filter("n = place_in_order").count() == 900
    for input_df in (df, spark.read.parquet(str(tmp_path / "order"))):
        assert (
            with_stored_order(input_df.orderBy("n", ascending=False), "at")
            .filter("at = 899 - n")
            .count()
            == 900
        )


def test_mix_matches_reference_and_shuffles_text_once(spark, as_if_large):
    rng = random.Random(1)
    schedules = {"a": [3.0, 1.0], "b": [0.0, 2.0, 1.0]}
    rows = [(i, "word " * rng.randint(1, 30), "ab"[i % 4 > 0]) for i in range(5_000)]
    df = spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA).coalesce(1)
    sort_keys = dict(df.selectExpr("doc_id", "xxhash64(0, doc_id)").collect())
    sizes = {i: len(text.split()) for i, text, _ in rows}
    times = np.linspace(0, 1, 200_001)
    curves = {
        name: np.interp(times, np.linspace(0, 1, len(weights)), weights)
        for name, weights in schedules.items()
    }
    integrals = {
        name: np.cumsum([0, *(values[1:] + values[:-1])])
        for name, values in curves.items()
    }
    doc_positions = []
    for name, integral in integrals.items():
        target_words = (
            integral
            * sum(sizes.values())
            / sum(values[-1] for values in integrals.values())
        )
        offset = 0
        for i in (
            sorted((i for i, _, source in rows if source == name), key=sort_keys.get)
            * 3
        ):
            if offset + sizes[i] / 2 < target_words[-1]:
                doc_positions.append(
                    (np.interp(offset + sizes[i] / 2, target_words, times), i)
                )
            offset += sizes[i]

    with as_if_large():
        mix = mix_sources(df, spark.createDataFrame(schedules.items(), SCHEDULE_SCHEMA))
        assert corpus.count_text_shuffles(mix.documents()) == 1
        assert mix.documents().collect() == [rows[i] for _, i in sorted(doc_positions)]
    copy_counts = Counter(i for _, i in doc_positions)
    assert dict(mix.report().select("doc_id", "taken").collect()) == {
        i: copy_counts[i] * sizes[i] for i in sizes
    }


@pytest.mark.parametrize(
    "given", [[[-1.0]], [[math.nan]], [[1.0, None]], [[1.0], [1.0]]]
)
def test_rejects_invalid_schedule(spark, given):
    documents_df = spark.sql("SELECT 1 AS doc_id, 'word' AS text, 'a' AS source")
    with pytest.raises(ConfigurationError, match="'a' needs one schedule"):
        mix_sources(
            documents_df,
            spark.createDataFrame(
                [("a", weights) for weights in given], SCHEDULE_SCHEMA
            ).coalesce(1),
        )


def test_stored_order_is_preserved_when_file_numbers_exceed_zero_padding(
    spark, tmp_path
):
    file_ids = [(2, 0), (2, 999), (2, 1_000), (99_999, 0), (100_000, 0), (1_000_000, 0)]
    for index, (task, counter) in enumerate(file_ids):
        name = f"part-{task:05d}-3f0a-c{counter:03d}.parquet"
        pq.write_table(
            pa.table({"written": [2 * index, 2 * index + 1]}), tmp_path / name
        )
    indexed_df = with_stored_order(spark.read.parquet(str(tmp_path)), "step")
    assert sorted(indexed_df.collect()) == [
        (step, step) for step in range(2 * len(file_ids))
    ]
