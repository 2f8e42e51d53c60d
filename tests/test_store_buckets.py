"""Tests for the I/O and shuffle cost of upserts, compaction (``fold``) and subsequent reads."""

import logging
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, when

from forumlens import cli
from forumlens.errors import DuplicateKeyError, MissingKeyError
from forumlens.operators import merging
from forumlens.runtime import BUCKET_BYTES
from forumlens.sources.files import Location
from forumlens.sources.key_filters import MAX_IN_LIST_KEYS
from forumlens.sources.store import MergeOnReadStore, Store
from tests.support import (
    assert_same_rows,
    physical_plan,
    plan_nodes,
    count_rows_scanned,
    session_settings,
)

N_POSTS = 8_000


def posts(spark, score_expr="id", first=0, end=N_POSTS):
    return spark.range(first, end, 1, 1).selectExpr(
        "string(id) AS post_id", f"bigint({score_expr}) AS score"
    )


def in_bucket(bucket_id):
    return pmod(F.hash("post_id"), lit(8)) == bucket_id


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path / "the store"), fold_at=3)
    seeded_store.upsert(posts(spark))
    return seeded_store


def rows_per_part(store):
    files = Path(store.path).glob("rows-*/*.parquet")
    counts = sum(
        (
            Counter({file.parent.name: pq.read_metadata(file).num_rows})
            for file in files
        ),
        Counter(),
    )
    return [count for _, count in sorted(counts.items())]


def files_scanned_under(df, node_name=""):
    scans = (
        node
        for node in plan_nodes(df, node_name)
        if node.nodeName().startswith("Scan parquet")
    )
    return " ".join(file for scan in scans for file in scan.relation().inputFiles())


def test_upsert_and_subsequent_read_do_not_shuffle_table(
    spark, store, as_if_large, monkeypatch
):
    merged_dfs = []
    original_overlaid = merging.overlaid
    monkeypatch.setattr(
        merging,
        "overlaid",
        lambda *args, **kwargs: merged_dfs.append(original_overlaid(*args, **kwargs))
        or merged_dfs[-1],
    )
    with as_if_large():
        for score in (-1, -2):
            table_df = store.upsert(posts(spark, score, N_POSTS - 50, N_POSTS + 50))
            assert len(
                table_df.collect()
            ) == N_POSTS + 50 and "Exchange" not in physical_plan(table_df)
        store.upsert(posts(spark, "2 * id"))
        for merged_df in merged_dfs:
            assert "rows-00000001" in files_scanned_under(
                merged_df
            ) and "rows-00000001" not in files_scanned_under(merged_df, "Exchange")


def test_predicate_pushdown_and_column_pruning_apply_after_upsert(spark, store):
    table_df = store.upsert(posts(spark, -1, end=5).withColumn("text", lit("long")))
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(table_df.filter("score < 0").select("post_id"))
    assert plan.count("LessThan(score,0)") == 2 and "text" not in plan


def test_upserted_table_joins_correctly_on_key(spark, store, as_if_large):
    for score in (-1, -2):
        table_df = store.upsert(posts(spark, score, end=30))
        with as_if_large():
            for right_df in (posts(spark), table_df):
                joined_df = table_df.join(right_df.select("post_id"), "post_id", "full")
                assert joined_df.selectExpr(
                    "count(*)", "count(score)", "min(score)"
                ).first() == (N_POSTS, N_POSTS, score)


def test_cli_upserts_csv_rejects_type_mismatch_and_compacts(
    spark, store, tmp_path, capsys
):
    def run_cli(*args):
        return cli.run(
            spark, cli.build_parser().parse_args([*map(str, args), store.path])
        )

    (tmp_path / "good.csv").write_text("post_id,views\n7,12\n")
    (tmp_path / "bad.csv").write_text("post_id,views\n7,many\n")
    assert [
        *(run_cli("upsert", tmp_path / name) for name in ("good.csv", "bad.csv")),
        run_cli("fold"),
    ] == [0, 1, 0]
    assert "'views' is bigint in the table but string" in capsys.readouterr().err
    assert_same_rows(store.read().filter("views IS NOT NULL"), [("7", 7, 12)])
    assert "Join" not in physical_plan(store.read())


def test_sparse_key_lookup_avoids_full_scan(spark, store, monkeypatch):
    target_dfs = []
    original_overlaid = merging.overlaid
    monkeypatch.setattr(
        merging,
        "overlaid",
        lambda *args, **kwargs: target_dfs.extend(args[0])
        or original_overlaid(*args, **kwargs),
    )
    batch_df = posts(spark, -1, 4_321, 4_322).union(
        posts(spark).filter("id % 40 = 0").selectExpr("post_id || 'x'", "0")
    )
    assert store.upsert_with_tally(batch_df) == (200, 1, 0)
    assert len(target_dfs[0].collect()) == 1
    assert count_rows_scanned(target_dfs[0]) < N_POSTS / 6


def test_batch_exceeding_in_list_limit_uses_bucket_pruning(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    n_posts = 12 * MAX_IN_LIST_KEYS
    store.upsert(posts(spark, end=n_posts).withColumn("note", lit("loaded")))
    for note in ("edited", "edited again"):
        store.upsert(posts(spark, end=80).withColumn("note", lit(note)))
    target_dfs = []
    original_overlaid = merging.overlaid
    monkeypatch.setattr(
        merging,
        "overlaid",
        lambda *args, **kwargs: target_dfs.extend(args[0])
        or original_overlaid(*args, **kwargs),
    )

    batch_df = posts(spark, -1, end=n_posts + 400).filter(in_bucket(2))
    upsert_stats = store.upsert_with_tally(batch_df)
    assert upsert_stats.n_changed > MAX_IN_LIST_KEYS and upsert_stats.n_new > 0
    delta_df, base_df = target_dfs
    assert (
        len(base_df.collect()) == count_rows_scanned(base_df) == upsert_stats.n_changed
    )
    assert (
        2 * len(delta_df.collect())
        == count_rows_scanned(delta_df)
        == 2 * posts(spark, end=80).filter(in_bucket(2)).count()
    )

    note = expr(
        f"CASE WHEN int(post_id) < 80 THEN 'edited again' WHEN int(post_id) < {n_posts} THEN 'loaded' END"
    )
    assert_same_rows(
        store.read(),
        posts(spark, end=n_posts)
        .filter(~in_bucket(2))
        .union(batch_df)
        .withColumn("note", note),
    )


def test_compaction_rewrites_only_updated_buckets_and_reads_skip_superseded_files(
    spark, store
):
    bucket_sizes = [
        posts(spark).filter(in_bucket(bucket_id)).count() for bucket_id in (2, 5)
    ]
    store.upsert(posts(spark, "-id").filter(in_bucket(2)))
    assert rows_per_part(store) == [N_POSTS, bucket_sizes[0]]
    store.upsert(posts(spark, "-id", first=7_000, end=7_050).filter(in_bucket(5)))
    store.fold()
    assert rows_per_part(store)[-1] == bucket_sizes[1]

    table_df = store.read()
    is_negated = in_bucket(2) | in_bucket(5) & col("score").between(7_000, 7_049)
    assert_same_rows(
        table_df,
        posts(spark).withColumn(
            "score", col("score") * when(is_negated, -1).otherwise(1)
        ),
    )
    assert count_rows_scanned(table_df) == N_POSTS and "Join" not in physical_plan(
        table_df
    )


def test_read_after_full_refreshes_scans_only_latest_version(spark, store):
    for refresh in range(1, 6):
        table_df = store.upsert(posts(spark, f"id + {refresh}"))
    assert_same_rows(table_df, posts(spark, "id + 5"))
    assert (
        count_rows_scanned(table_df) == N_POSTS and len(store.superseded_paths()) == 5
    )


@pytest.mark.parametrize("n_rows", [10, N_POSTS])
def test_replayed_batch_writes_no_new_files(spark, store, tmp_path, n_rows):
    batch_df = posts(spark, "if(id % 2 = 0, id, NULL)", end=n_rows).selectExpr(
        "*", "map('x', double('NaN')) AS extra"
    )
    assert store.upsert_with_tally(batch_df.drop("extra")) == (
        0,
        n_rows // 2,
        n_rows // 2,
    )
    assert store.upsert_with_tally(batch_df) == (0, n_rows, 0)
    files_before = set(tmp_path.rglob("*"))
    assert store.upsert_with_tally(batch_df.repartition(3)) == (0, 0, n_rows)
    assert set(tmp_path.rglob("*")) == files_before


def test_random_upserts_match_reference_dict(spark, store):
    rng = random.Random(0)
    expected = {str(n): {"score": n} for n in range(N_POSTS)}
    for batch_size in (5, 40, 1, 30, 7, 20, 3, 9, 60, 1_200, 1_100, 4):
        columns = rng.sample(["score", "a", "b"], rng.randint(1, 3))
        keys = rng.sample(
            range(N_POSTS - 2 * batch_size - 20, N_POSTS + batch_size), batch_size
        )
        batch = {
            str(key): {column: rng.choice([None, 1, 2, 3]) for column in columns}
            for key in keys
        }
        n_new = len(batch.keys() - expected.keys())
        for key, values in batch.items():
            expected.setdefault(key, {}).update(values)
        schema = ", ".join(
            ["post_id string", *(f"{column} bigint" for column in columns)]
        )
        batch_df = spark.createDataFrame(
            [(key, *values.values()) for key, values in batch.items()], schema
        )
        assert store.upsert_with_tally(
            batch_df.coalesce(1)
        ).n_new == n_new and store.count() == len(expected)
        table_df = store.read()
        expected_rows = (
            (key, *map(row.get, table_df.columns[1:])) for key, row in expected.items()
        )
        assert sorted(table_df.collect()) == sorted(expected_rows)


def test_failure_before_commit_preserves_previous_version(spark, store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "create_whole", lambda *_: 1 / 0)
        store.upsert(posts(spark, -1).withColumn("more", lit(1)))
    assert_same_rows(store.read(), posts(spark))
    assert_same_rows(store.upsert(posts(spark, -1)), posts(spark, -1))


def test_bucket_count_grows_with_table_size(spark, store):
    with session_settings(spark, {BUCKET_BYTES: "6000"}):
        table_df = store.upsert(posts(spark, first=N_POSTS, end=N_POSTS + 1))
    assert len(table_df.inputFiles()) >= 32
    assert_same_rows(
        store.upsert(posts(spark, first=N_POSTS, end=N_POSTS + 2)),
        posts(spark, end=N_POSTS + 2),
    )


def test_upsert_rejects_null_batch_keys_and_duplicate_table_keys(spark, store):
    with pytest.raises(MissingKeyError, match="1 rows of the batch have no post_id"):
        store.upsert(posts(spark, end=2).selectExpr("nullif(post_id, '0') AS post_id"))
    store.replace(posts(spark).union(posts(spark, end=1)))
    with pytest.raises(DuplicateKeyError, match="'0' has 2 rows"):
        store.upsert(posts(spark, end=1))


def add_up(rows):
    return rows.groupBy(*rows.columns[:-1]).agg(F.sum("score").alias("score"))


@pytest.fixture
def totals(spark, tmp_path):
    seeded_store = MergeOnReadStore(
        spark, str(tmp_path), "post_id string, score bigint", add_up, max_parts=3
    )
    seeded_store.merge_in(posts(spark, 0), "load")
    return seeded_store


def test_single_row_micro_batches_do_not_rewrite_table(spark, totals):
    for batch_id in range(30):
        totals.merge_in(
            posts(spark, 1, batch_id % 5, batch_id % 5 + 1), f"batch-{batch_id}"
        )
    assert_same_rows(totals.read(), posts(spark, "if(id < 5, 6, 0)"))
    assert sum(rows_per_part(totals)[1:]) < 100
    assert len({Path(file).parent for file in totals.read().inputFiles()}) == 3


def test_merge_on_read_store_reads_and_rewrites_without_shuffle(
    spark, totals, as_if_large
):
    merged_dfs = []
    totals.merge = lambda rows: merged_dfs.append(add_up(rows)) or merged_dfs[-1]
    with as_if_large():
        for n_updates, expected_expr in (
            (2, "int(id < 2)"),
            (N_POSTS, "1 + int(id < 2)"),
            (1, "greatest(3 - id, 1)"),
        ):
            totals.merge_in(posts(spark, 1, end=n_updates), f"batch of {n_updates}")
            table_df = totals.read()
            assert_same_rows(table_df, posts(spark, expected_expr))
            assert "Exchange" not in physical_plan(table_df)
            assert table_df.join(posts(spark), "post_id", "full").count() == N_POSTS
        assert len(merged_dfs) == 3 and not any(
            "Exchange" in physical_plan(merged_df) for merged_df in merged_dfs
        )
    assert "Aggregate" not in physical_plan(table_df)


def test_read_aggregates_only_updated_buckets(spark, totals):
    totals.merge_in(posts(spark, 1, end=1), "one row")
    table_df = totals.read()
    assert (
        len(table_df.collect()) == N_POSTS
        and count_rows_scanned(table_df) == N_POSTS + 1
    )
    (aggregated_scan,) = (
        node
        for node in plan_nodes(table_df, "Aggregate")
        if node.nodeName().startswith("Scan parquet")
    )
    assert aggregated_scan.metrics().apply("numOutputRows").value() < N_POSTS / 6


def test_composite_key_avoids_bucket_skew_and_merges_null_keys(spark, tmp_path):
    edge_store = MergeOnReadStore(
        spark,
        str(tmp_path),
        "src string, dst bigint, score bigint",
        add_up,
        key=("src", "dst"),
    )
    hub_edges_df = spark.range(0, 800, 1, 1).selectExpr(
        "'hub' AS src", "nullif(id, 0) AS dst", "1L AS score"
    )
    edge_store.merge_in(hub_edges_df, "load")
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("rows-*/*.parquet")
        )
        < 800 / 6
    )
    edge_store.merge_in(hub_edges_df.filter("dst IS NULL OR dst = 7"), "again")
    assert_same_rows(
        edge_store.read().filter("score != 1"), [("hub", None, 2), ("hub", 7, 2)]
    )
    assert edge_store.count() == 800


def test_merge_adds_bucketing_and_increases_bucket_count_for_backlog(spark, tmp_path):
    Store(spark, str(tmp_path)).replace(posts(spark, 1, end=10), bucket_by=None)
    totals = MergeOnReadStore(
        spark, str(tmp_path), "post_id string, score bigint", add_up
    )
    totals.merge_in(posts(spark, 1, end=1), "first")
    assert "Exchange" not in physical_plan(add_up(totals.read()))
    with session_settings(spark, {BUCKET_BYTES: "3000"}):
        totals.merge_in(posts(spark, 1), "backlog")
    assert len(totals.read().inputFiles()) >= 32
    assert_same_rows(totals.read(), posts(spark, "1 + int(id < 10) + int(id < 1)"))
