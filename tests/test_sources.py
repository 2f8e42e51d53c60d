import csv
import json
from datetime import UTC, datetime

import pandas as pd
import pytest

from forumlens import schemas
from forumlens.errors import ConfigurationError, MissingColumnError, MissingInputError
from forumlens.sources import formats
from forumlens.sources.word_tables import StopLists
from tests.awkward_tables import generate_edge_case_texts
from tests.support import assert_same_rows

SAMPLE_TIMESTAMP = datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=UTC)


@pytest.fixture(scope="module")
def posts(spark):
    texts = [
        *generate_edge_case_texts(80, seed=4),
        "NA",
        "null",
        '"',
        "\\",
        " padded ",
        "a\rb",
        "#first",
        '"\0',
    ]
    rows = [
        (
            text,
            f"00{i}",
            None,
            "",
            text,
            i or None,
            SAMPLE_TIMESTAMP if i % 2 else None,
            -i,
        )
        for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, schemas.RAW_POSTS)


def test_csv_round_trip_preserves_values(spark, posts, tmp_path):
    assert_same_rows(formats.write_csv(posts, str(tmp_path)), posts)
    assert_same_rows(formats.read_posts(spark, str(tmp_path)), posts)
    glob_df = formats.read_posts(spark, f"{tmp_path}/*.csv")
    assert glob_df.dtypes == posts.dtypes
    assert_same_rows(glob_df, posts)


def test_report_is_readable_by_standard_csv_reader(posts, tmp_path):
    formats.write_report(posts, str(tmp_path), "num_comments")
    (csv_path,) = tmp_path.glob("*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert [row["text"] for row in csv.DictReader(csv_file)] == [
            row.text or "" for row in posts.collect()
        ][::-1]


def test_external_csv_is_typed_by_column_name(spark, tmp_path):
    csv_path = tmp_path / "posts.csv"
    csv_path.write_bytes(
        b'created_utc,post_id,my.note,score\r\n2025-01-02 03:04:05,007,"a ""b""",3\r\n0,1e3,NA,\r\n'
    )
    expected = [
        (datetime(2025, 1, 2, 3, 4, 5), "007", 'a "b"', 3),
        (datetime(1970, 1, 1), "1e3", "NA", None),
    ]
    assert_same_rows(formats.read_posts(spark, str(csv_path)), expected)


def test_reads_feature_csv_written_by_pandas(spark, tmp_path):
    columns = {
        "score": [5, None],
        "dominant_topic": [None, 2],
        "topic_0": [1e-05, None],
        "text": ['a\n"b"', None],
    }
    pd.DataFrame({**columns, "created_utc_parsed": [SAMPLE_TIMESTAMP, None]}).to_csv(
        tmp_path / "features.csv", index=False
    )
    expected = [
        (5, None, 1e-05, 'a\n"b"', SAMPLE_TIMESTAMP.replace(tzinfo=None)),
        (None, 2, None, None, None),
    ]
    assert_same_rows(
        formats.read_posts(spark, str(tmp_path / "features.csv")), expected
    )


def test_non_integer_count_raises(spark, tmp_path):
    (tmp_path / "posts.csv").write_text("post_id,score\na,5.5\n")
    with pytest.raises(Exception, match="5.5"):
        formats.read_posts(spark, str(tmp_path)).collect()


def test_write_table_overwrites_previous_output(posts, tmp_path):
    for name in ("posts.csv", "posts.parquet"):
        formats.write_table(posts, str(tmp_path / name))
        assert formats.write_table(posts.limit(0), str(tmp_path / name)).count() == 0
        assert (
            formats.read_posts(posts.sparkSession, str(tmp_path / name)).columns
            == posts.columns
        )


def test_missing_json_fields_are_read_as_null(spark, tmp_path):
    (tmp_path / "posts.jsonl").write_text(
        "\n".join(map(json.dumps, [{"post_id": "a"}, {"post_id": "b", "score": 2}]))
    )
    assert_same_rows(formats.read_posts(spark, str(tmp_path)), [("a", None), ("b", 2)])


def test_parquet_schemas_are_merged_across_files(spark, tmp_path):
    for i, columns in enumerate(
        [{"post_id": ["a"], "title": ["t"]}, {"post_id": ["b"], "score": [2]}]
    ):
        pd.DataFrame(columns).to_parquet(tmp_path / f"{i}.parquet")
    assert_same_rows(
        formats.read_posts(spark, str(tmp_path)), [("a", "t", None), ("b", None, 2)]
    )


def test_truncated_json_line_raises(spark, tmp_path):
    # The malformed record is synthetic.
    (tmp_path / "posts.jsonl").write_text('{"post_id": "a"}\n{"post_id": "b", "sco\n')
    with pytest.raises(Exception, match="FAILFAST"):
        formats.read_posts(spark, str(tmp_path)).collect()


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no input at .*absent"):
        formats.read_posts(spark, str(tmp_path / "absent"))
    with pytest.raises(MissingInputError, match="no data files"):
        formats.read_posts(spark, str(tmp_path))
    (tmp_path / "posts.csv").write_text("post_id,text\n")
    with pytest.raises(MissingColumnError, match="title"):
        formats.read_posts(spark, str(tmp_path), "title", "text")


def test_rejects_output_path_containing_input(spark, tmp_path):
    formats.require_separate_paths(spark, f"{tmp_path}/posts-raw", f"{tmp_path}/posts")
    for output_path in (f"{tmp_path}/posts-raw/", f"file:{tmp_path}"):
        with pytest.raises(ConfigurationError):
            formats.require_separate_paths(spark, f"{tmp_path}/posts-raw", output_path)


def test_write_table_does_not_overwrite_unrelated_files(posts, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for output_path in (tmp_path, notes_path):
        with pytest.raises(ConfigurationError, match="not an earlier output"):
            formats.write_table(posts, str(output_path))
    assert notes_path.read_text() == "keep me"


def test_default_stop_words_are_english(spark):
    assert {"the", "and"} <= StopLists.english().clean
