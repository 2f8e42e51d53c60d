"""Helpers for running plans, reading tables without Spark and comparing results."""

import math
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from forumlens.runtime import checkpoint


def read_rows(data_dir, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def run_sql(data_dir, sql: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the directory's Parquet tables registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


class PlanResults:
    """Results of several plans on one data directory. Plans run concurrently because each leaves most cores idle."""

    def __init__(self, spark, data_dir: str, *plans):
        with ThreadPoolExecutor(4) as pool:
            self._runs: dict[object, Future] = {
                plan: pool.submit(lambda plan=plan: checkpoint(plan(spark, data_dir)))
                for plan in plans
            }

    def __getitem__(self, plan) -> DataFrame:
        """Return the plan's result. A failed plan only fails the tests that request it."""
        return self._runs[plan].result()


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    """Return rows as dictionaries, with timestamps converted to naive UTC datetimes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def _row_sort_key(row: tuple):
    exact_key = repr([value for value in row if not isinstance(value, float | list)])
    return exact_key, [round(value, 6) for value in row if isinstance(value, float)]


def rows(table: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by value for order-independent comparison."""
    return sorted(
        (
            table
            if isinstance(table, list)
            else (tuple(row.values()) for row in to_records(table))
        ),
        key=_row_sort_key,
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=0, abs_tol=tolerance)
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = rows(actual), rows(expected)
    differences = [
        (a, e) for a, e in zip(actual, expected) if not _values_match(a, e, tolerance)
    ]
    assert (
        not differences
    ), f"{len(differences)} rows differ; first (actual, expected): {differences[0]}"
    assert len(actual) == len(expected)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df: DataFrame) -> int:
    """Count the files read by the DataFrame's only scan, after partition pruning."""
    return (
        df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .selectedPartitions()
        .totalNumberOfFiles()
    )


def plan_nodes(df: DataFrame, ancestor: str = "") -> list:
    """Return all physical plan nodes, or only the descendants of nodes whose name contains ``ancestor``."""

    def walk(node, include: bool):
        if include:
            yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = [node.children().apply(i) for i in range(node.children().size())]
        for child in children:
            yield from walk(child, include or ancestor in node.nodeName())

    return list(walk(df._jdf.queryExecution().executedPlan(), not ancestor))


def count_rows_scanned(df: DataFrame) -> int:
    """Count the rows read by the DataFrame's Parquet scans. The DataFrame must already have been collected."""
    scans = (
        node for node in plan_nodes(df) if node.nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def started_jobs(spark):
    """Yield a function that lists the IDs of the Spark jobs started by this thread inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_job_ids() -> list[int]:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return sc.statusTracker().getJobIdsForGroup(job_group)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
