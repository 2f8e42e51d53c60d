"""Test schema inference when loading CSV files with unknown columns."""

import csv
from datetime import datetime

import pytest

from forumlens import cli
from forumlens.errors import MissingInputError
from forumlens.jobs.untyped import load_csv
from forumlens.operators.column_types import infer_types
from forumlens.sources.formats import read_posts
from tests.awkward_tables import TIMESTAMP_STRINGS, generate_edge_case_texts
from tests.brute_force import profile_column
from tests.support import assert_same_rows

COLUMN_CASES = [
    ("bigint", "0", "-0", "9223372036854775807", "-9223372036854775808"),
    ("double", "1", "9223372036854775808"),
    ("double", "-0.5", "1E+3", "2e-400", "7"),
    ("boolean", "true", "FALSE", "tRuE"),
    ("timestamp", "2025-02-01", "2025-02-01T23:30:00-08:00", "2024-02-29 00:10:00.25Z"),
    ("string",),
    ("string", "true", "1"),
    ("string", "true", "t"),
    ("string", "2025-02-01", "1738368000"),
    ("string", "2025-02-01", "2025-02-30"),
    *(
        ("string", "1", invalid_number)
        for invalid_number in (
            "007",
            "NA",
            " 1",
            "1\n",
            "+1",
            "1.",
            ".5",
            "1e999",
            "NaN",
            "1d",
            "٣",
            "0x1",
        )
    ),
]


def write_rows(path, rows, **dialect):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows(rows)
    return str(path)


def test_infers_first_type_matching_all_column_values(spark, tmp_path):
    columns = [[*values, *[""] * (4 - len(values))] for _, *values in COLUMN_CASES]
    columns += [[text or ""] * 4 for text in TIMESTAMP_STRINGS]
    names = [f"column {n}." for n in range(len(columns))]
    report = load_csv(
        spark,
        write_rows(tmp_path / "in.csv", [names, *zip(*columns)]),
        str(tmp_path / "out"),
    )
    assert [row.column_type for row in report.collect()][: len(COLUMN_CASES)] == [
        dtype for dtype, *_ in COLUMN_CASES
    ]
    assert_same_rows(
        report,
        [(name, *profile_column(column)) for name, column in zip(names, columns)],
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_load_preserves_rows_and_text_regardless_of_column_names(
    spark, tmp_path, quoting
):
    rows = [
        (n, text or None, n / 4, "NA")
        for n, text in enumerate(generate_edge_case_texts(60, seed=1))
    ]
    path = write_rows(
        tmp_path / "in.csv", [("", "score", "text", "Text"), *rows], quoting=quoting
    )
    assert (
        cli.run(
            spark,
            cli.build_parser().parse_args(["load-csv", path, str(tmp_path / "out")]),
        )
        == 0
    )
    df = spark.read.parquet(str(tmp_path / "out"))
    assert df.dtypes == [
        ("_c0", "bigint"),
        ("score", "string"),
        ("text2", "double"),
        ("Text3", "string"),
    ]
    assert_same_rows(df, rows)


def test_single_value_in_last_partition_changes_inferred_type(spark):
    df = spark.range(0, 50_000, 1, 5).selectExpr(
        "string(id) AS a", "if(id = 49999, '007', string(id)) AS b"
    )
    assert infer_types(df) == {"a": "bigint", "b": "string"}


def test_header_only_csv_infers_strings_and_missing_file_raises(spark, tmp_path):
    report = load_csv(
        spark, write_rows(tmp_path / "in.csv", [("a", "b")]), str(tmp_path / "out")
    )
    assert_same_rows(report, [(name, "string", 0, None, None) for name in "ab"])
    with pytest.raises(MissingInputError):
        load_csv(spark, str(tmp_path / "absent.csv"), str(tmp_path / "out"))


def test_read_posts_infers_types_only_for_undeclared_columns(spark, tmp_path):
    header = "post_id", "ratio", "edited", "pinned", "code", "views"
    path = write_rows(
        tmp_path / "in.csv",
        [header, (1, 0.5, "2025-01-02", "True", "007", 3), (2, 1, "", "", 8, "")],
    )
    expected = [
        ("1", 0.5, datetime(2025, 1, 2), True, "007", 3),
        ("2", 1.0, None, None, "8", None),
    ]
    assert_same_rows(read_posts(spark, path), expected)
