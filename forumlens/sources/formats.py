"""CSV, JSON Lines and Parquet readers and writers for post tables and reports."""

from __future__ import annotations

import uuid

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import col, regexp_replace, to_json
from pyspark.sql.types import StructType

from forumlens import schemas
from forumlens.errors import ConfigurationError, MissingInputError
from forumlens.functions.times import from_time_text
from forumlens.operators.column_types import infer_types, cast_columns
from forumlens.sources.files import Location
from forumlens.sources.manifest import has_manifest, read_manifest, write_manifest
from forumlens.sources.store import Store

_FORMAT_BY_SUFFIX = {
    "csv": "csv",
    "json": "json",
    "jsonl": "json",
    "ndjson": "json",
    "parquet": "parquet",
}

# Standard CSV with a header row and quotes escaped by doubling. Timestamps are UTC with microsecond precision.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    # Use a sentinel that never occurs in the data; otherwise Spark also reads "" as null.
    "nullValue": uuid.uuid4().hex,
    # The default is NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}


def require_input(spark: SparkSession, path: str) -> Location:
    """Validate that the input exists and return its location."""
    location = Location(spark, path)
    if not location.exists():
        raise MissingInputError(f"There is no input at {path}.")
    return location


def require_separate_paths(
    spark: SparkSession, input_path: str, *output_paths: str
) -> None:
    """Raise if overwriting any of the output paths would delete the input."""
    for output_path in output_paths:
        if Location(spark, output_path).contains(Location(spark, input_path)):
            raise ConfigurationError(
                f"The input {input_path} lies within the output {output_path}."
            )


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising if ``path`` holds data that is not a previous Spark output."""
    target = Location(df.sparkSession, path)
    is_spark_output = (target / "{_SUCCESS,_temporary,part-*}").exists()
    if not is_spark_output and (target.is_file() or (target / "*").exists()):
        raise ConfigurationError(
            f"{path} exists and is not an earlier output, so it will not be replaced."
        )
    return df.write.mode("overwrite")


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect ``csv``, ``json`` or ``parquet`` from the first data file's extension."""
    file_name = require_input(spark, path).first_data_file()
    if file_name is None:
        raise MissingInputError(f"There are no data files at {path}.")
    suffixes = reversed(file_name.lower().split(".")[1:])
    return next(
        (
            _FORMAT_BY_SUFFIX[suffix]
            for suffix in suffixes
            if suffix in _FORMAT_BY_SUFFIX
        ),
        "parquet",
    )


def read_posts(spark: SparkSession, path: str, *required_cols: str) -> DataFrame:
    """Read posts from a store, CSV with a header, JSON Lines or Parquet, and validate the required columns.

    Schemas are merged across files. A malformed record fails the job.
    """
    if (store := Store(spark, path)).exists():
        posts = store.read()
    elif (file_format := detect_format(spark, path)) == "csv":
        posts = read_csv(spark, path)
    else:
        posts = (
            spark.read.options(mergeSchema=True, mode="FAILFAST")
            .format(file_format)
            .load(path)
        )
    return schemas.require_columns(posts, *required_cols)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV with a header. An empty field is read as null and ``""`` as an empty string.

    Output from ``write_csv`` uses the schema in its manifest. For other files, known columns get their declared types,
    so numeric-looking IDs remain strings, and timestamps may use any format that ``from_time_text`` supports. Any
    other value that does not match its declared type fails the job. The types of unknown columns, if any, are
    inferred from all of their values, which requires an extra pass.
    """
    if has_manifest(spark, path):
        schema = StructType.fromJson(read_manifest(spark, path)["schema"])
        return spark.read.options(**_CSV_READ_OPTIONS).schema(schema).csv(path)

    reader, columns = _build_csv_reader(spark, path)
    dtypes = {name: schemas.get_declared_type(name) or "string" for name in columns}
    # Tools that store nullable integers as floats write values such as 5.0.
    int_casts = {
        name: regexp_replace(name, r"\.0+\z", "").cast(dtype)
        for name, dtype in dtypes.items()
        if "int" in dtype
    }
    casts = int_casts | {
        name: from_time_text(col(name))
        for name, dtype in dtypes.items()
        if dtype == "timestamp"
    }
    df = reader.schema(_to_ddl(dtypes | dict.fromkeys(casts, "string"))).csv(path)
    if unknown_cols := [
        schemas.quoted(name) for name in columns if not schemas.get_declared_type(name)
    ]:
        df = cast_columns(df, infer_types(df.select(*unknown_cols)))
    return df.withColumns(casts)


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, treating all columns as strings. Only empty fields, quoted or not, are null."""
    reader, columns = _build_csv_reader(spark, path)
    return (
        reader.option("nullValue", "")
        .schema(_to_ddl(dict.fromkeys(columns, "string")))
        .csv(path)
    )


def _build_csv_reader(
    spark: SparkSession, path: str
) -> tuple[DataFrameReader, list[str]]:
    """Return a reader and column names for CSV files sharing a header. Empty or duplicate names get an index suffix."""
    csv_df = spark.read.options(**_CSV_READ_OPTIONS).csv(path)
    if not (columns := csv_df.columns):
        raise MissingInputError(f"The CSV at {path} has no header line.")
    (header,) = spark.read.text(path, lineSep="\n").first()
    # Spark validates each file's header against the schema, which fails for auto-generated column names.
    has_index_suffix = any(
        name.endswith(str(index)) for index, name in enumerate(columns)
    )
    has_generated_names = (
        has_index_suffix
        and list(
            spark.read.options(**_CSV_READ_OPTIONS).csv(path, header=False).first()
        )
        != columns
    )
    reader = spark.read.options(**_CSV_READ_OPTIONS).option(
        "enforceSchema", has_generated_names
    )
    # Unless lineSep is set to CRLF, the parser also strips the CR from CRLF sequences inside quoted fields.
    if header.endswith("\r") and (
        not has_generated_names or len(csv_df.inputFiles()) == 1
    ):
        reader = reader.option("lineSep", "\r" if "\r" in header[:-1] else "\r\n")
    return reader, columns


def _to_ddl(dtypes: dict[str, str]) -> str:
    return ", ".join(
        f"{schemas.quoted(name)} {dtype}" for name, dtype in dtypes.items()
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV files (including headers) and a schema manifest, and return the written data.

    Array, map and struct columns are serialized as JSON strings.
    """
    nested_cols = (
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("array", "map", "struct"))
    )
    df = df.withColumns({name: to_json(schemas.quoted(name)) for name in nested_cols})
    safe_overwrite_writer(df, path).options(**_CSV_WRITE_OPTIONS).csv(path)
    write_manifest(df.sparkSession, path, schema=df.schema.jsonValue())
    return df.sparkSession.read.options(**_CSV_READ_OPTIONS).schema(df.schema).csv(path)


def write_report(df: DataFrame, path: str, *sort_cols: Column | str) -> DataFrame:
    """Write a table of bounded size, such as a top-k or one row per day, as a single sorted CSV file."""
    single_partition_df = df.repartition(1)
    return write_csv(
        (
            single_partition_df.sortWithinPartitions(*sort_cols)
            if sort_cols
            else single_partition_df
        ),
        path,
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with CSV if it ends in ``.csv`` or Parquet otherwise, and return the written data."""
    if path.rstrip("/").endswith(".csv"):
        return write_csv(df, path)
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read polled submissions from JSON Lines dumps or Parquet. A malformed record fails the job."""
    reader = spark.read.schema(schemas.SUBMISSIONS).options(
        mode="FAILFAST", timeZone="UTC"
    )
    return reader.format(detect_format(spark, path)).load(path)


def write_feed_dump(submissions: DataFrame, path: str) -> None:
    """Write submissions as JSON Lines with microsecond-precision timestamps."""
    submissions.write.options(
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", timeZone="UTC"
    ).json(path)


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    file_format: str = "parquet",
    max_batch_bytes: int = 1 << 40,
) -> DataFrame:
    """Stream files from a landing directory, splitting any backlog into size-limited micro-batches."""
    if require_input(spark, path).is_file():
        # The file stream source requires a directory or glob, so express a single file as a glob pattern.
        path = f"{path[:-1]}[{path[-1]}]"
    # Override maxFileAge: by default, Spark skips files more than a week older than the newest one it has seen.
    options = {
        "maxBytesPerTrigger": max_batch_bytes,
        "maxFileAge": "36500d",
        "mode": "FAILFAST",
        "timeZone": "UTC",
    }
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .format(file_format)
        .load(path)
    )
