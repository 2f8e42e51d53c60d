"""Test upserts that quarantine invalid rows. All posts, including the malformed ones, are synthetic."""

from contextlib import nullcontext

import pytest

from forumlens import cli
from forumlens.errors import ConfigurationError
from forumlens.jobs.screening import REASON_COLUMN, upsert_or_quarantine
from forumlens.sources.files import Location
from forumlens.sources.store import Store
from tests.support import assert_same_rows


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path / "store"))
    seeded_store.replace(
        spark.sql(
            "SELECT * FROM VALUES ('a', 1L, 1), ('b', 2L, 2) AS posts (post_id, score, views)"
        )
    )
    return seeded_store


@pytest.fixture
def quarantine(tmp_path):
    return str(tmp_path / "quarantine")


def batch(spark, columns, values):
    return spark.sql(f"SELECT * FROM VALUES {values} AS batch ({columns})")


def test_upserts_valid_rows_and_replays_corrected_quarantine(spark, store, quarantine):
    values = "('a', '1', 1L), ('b', 'hidden', 7L), ('c', '3', 1099511627776L), (NULL, '4', 4L)"
    assert upsert_or_quarantine(
        store, batch(spark, "post_id, score, views", values), quarantine
    ) == (1, 0, 1, 0, 2)
    assert_same_rows(store.read(), [("a", 1, 1), ("b", 2, 2), ("c", 3, 2**40)])
    quarantined_df = spark.read.parquet(quarantine)
    assert_same_rows(
        quarantined_df,
        [("b", "hidden", 7, "score does not fit bigint"), (None, "4", 4, "no post_id")],
    )

    assert upsert_or_quarantine(
        store, quarantined_df.replace("hidden", "9"), f"{quarantine}-2"
    ) == (0, 1, 0, 0, 1)
    assert_same_rows(store.read(), [("a", 1, 1), ("b", 9, 7), ("c", 3, 2**40)])


@pytest.mark.parametrize("large", [False, True])
def test_quarantines_duplicate_keys_without_order_column(
    spark, store, quarantine, as_if_large, large
):
    hot_key_df = spark.range(0, 60, 1, 2).selectExpr(
        "'a' AS post_id", "string(id) AS score"
    )
    input_df = hot_key_df.union(
        batch(spark, "post_id, score", "('b', '5'), ('b', 'x')")
    )
    with as_if_large() if large else nullcontext():
        assert upsert_or_quarantine(store, input_df, quarantine) == (0, 1, 0, 0, 61)
    assert_same_rows(store.read(), [("a", 1, 1), ("b", 5, 2)])
    reason_counts = spark.read.parquet(quarantine).groupBy(REASON_COLUMN).count()
    assert_same_rows(
        reason_counts, [("post_id repeats", 60), ("score does not fit bigint", 1)]
    )


def test_retry_after_failure_upserts_latest_valid_row(
    spark, store, quarantine, monkeypatch
):
    values = "('a', '5', NULL), ('a', '6', 1), ('a', '7', 2), ('a', 'x', 3), ('b', '8', NULL)"
    input_df = batch(spark, "post_id, score, poll", values)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Location, "create_whole", lambda *_: 1 / 0)
        upsert_or_quarantine(store, input_df, quarantine, order="poll")
    assert_same_rows(store.read(), [("a", 1, 1), ("b", 2, 2)])
    assert upsert_or_quarantine(store, input_df, quarantine, order="poll") == (
        0,
        2,
        0,
        2,
        1,
    )
    assert_same_rows(store.read(), [("a", 7, 1), ("b", 8, 2)])


def test_empty_batch_is_noop_and_quarantine_cannot_overwrite_store(
    spark, store, quarantine, tmp_path
):
    assert upsert_or_quarantine(store, store.read().limit(0), quarantine) == (
        0,
        0,
        0,
        0,
        0,
    )
    with pytest.raises(ConfigurationError):
        upsert_or_quarantine(store, store.read(), str(tmp_path))
    assert store.read().count() == 2 and spark.read.parquet(quarantine).isEmpty()


def test_cli_upserts_valid_rows_from_jsonl_and_csv(spark, store, quarantine, tmp_path):
    def run_cli(*args):
        return cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))

    jsonl_path = tmp_path / "export.jsonl"
    csv_path = tmp_path / "views.csv"
    scores = {"a": '"12"', "b": "2.5", "c": "1e10", "d": "null", "e": "[1]"}
    jsonl_path.write_text(
        "".join(
            f'{{"post_id": "{key}", "score": {score}}}\n'
            for key, score in scores.items()
        )
        + "{"
    )
    assert (
        run_cli("upsert-docs", jsonl_path, store.path, quarantine, "--fields", "score")
        == 0
    )
    quarantined_df = spark.read.parquet(quarantine).select("post_id", "score")
    assert_same_rows(quarantined_df, [("b", "2.5"), ("e", "[1]"), (None, None)])

    csv_path.write_text("post_id,views\na,many\nb,30\n")
    assert run_cli("upsert", csv_path, store.path, "--quarantine", quarantine) == 0
    assert_same_rows(
        spark.read.parquet(quarantine), [("a", "many", "views does not fit int")]
    )
    assert_same_rows(
        store.read(),
        [("a", 12, 1), ("b", 2, 30), ("c", 10**10, None), ("d", None, None)],
    )
