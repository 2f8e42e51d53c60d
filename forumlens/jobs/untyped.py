"""Job that loads CSV files with an unknown schema."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from forumlens.operators.column_types import profile_columns, infer_types, cast_columns
from forumlens.runtime import materialize, scratch_scope
from forumlens.sources.formats import (
    read_csv_as_strings,
    require_input,
    require_separate_paths,
    write_table,
)

log = logging.getLogger(__name__)


def load_csv(spark: SparkSession, csv_path: str, output: str) -> DataFrame:
    """Load every row of a CSV with a header into a typed table, and return its ``profile_columns`` report.

    Each column's type is inferred solely from its full set of values, never from its name. A single ``007``, ``NA``
    or padded value therefore leaves the whole column as unmodified strings.
    """
    require_input(spark, csv_path)
    require_separate_paths(spark, csv_path, output)
    with scratch_scope():
        # A multiline CSV file is read by a single task, so materialize it to parse it only once.
        raw = materialize(read_csv_as_strings(spark, csv_path))
        types = infer_types(raw)
        table = write_table(cast_columns(raw, types), output)
    log.info("Loaded %s into %s with the types %s", csv_path, output, types)
    return profile_columns(table)
