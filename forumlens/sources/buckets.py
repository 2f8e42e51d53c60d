"""Bucketed Parquet directories that support shuffle-free joins and windows on the bucket key.

Spark reads bucketing metadata only from its catalog. Each directory is therefore registered as an external table
just long enough to write it or plan a scan, so no persistent metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, substring_index
from pyspark.sql.types import StructType

from forumlens.runtime import BUCKET_BYTES, get_int_setting
from forumlens.schemas import quoted
from forumlens.sources.files import Location

MIN_BUCKETS = 8
# The largest power of two that Spark allows by default.
MAX_BUCKETS = 65_536


class BucketSpec(NamedTuple):
    """A layout that hashes rows into ``n_buckets`` by ``key`` and sorts each file by that key.

    ``also`` lists the remaining columns of a composite key.
    """

    key: str
    n_buckets: int
    also: Sequence[str] = ()

    @classmethod
    def for_size(
        cls, spark: SparkSession, columns: Sequence[str], size_bytes: int
    ) -> BucketSpec:
        """Create a spec with a power-of-two bucket count based on the table size and the configured bucket size."""
        target_buckets = (
            1 << (size_bytes // get_int_setting(spark, BUCKET_BYTES)).bit_length()
        )
        return cls(
            columns[0],
            min(max(target_buckets, MIN_BUCKETS), MAX_BUCKETS),
            tuple(columns[1:]),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.key, *self.also

    def bucket_of(self, *values: Column | str) -> Column:
        """Return the bucket ID that Spark assigns to ``values``, which must match the key columns' data types."""
        return pmod(F.hash(*values), lit(self.n_buckets))

    def occupied_by(self, df: DataFrame) -> list[int]:
        """Collect the distinct bucket IDs in ``df``. The result has at most ``MAX_BUCKETS`` entries."""
        return df.agg(collect_set(self.bucket_of(*self.columns))).first()[0]

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows by bucket for writing, coalescing small partitions and splitting skewed ones."""
        return df.hint("rebalance", self.n_buckets, *self.columns)

    def write(self, df: DataFrame, path: str, **options: str) -> None:
        """Write a new bucketed directory without a shuffle. Each task writes one file per bucket in its partition."""
        spark = df.sparkSession
        writer = df.write.bucketBy(self.n_buckets, *self.columns).sortBy(*self.columns)
        with _temp_table_name(spark) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=Location(spark, path).uri(), **options
            )

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read a bucketed directory, or all directories matching a glob pattern."""
        with _temp_table_name(spark) as table_name:
            bucket_clause = f"CLUSTERED BY ({', '.join(map(quoted, self.columns))}) INTO {self.n_buckets} BUCKETS"
            ddl = f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet {bucket_clause} LOCATION :path"
            spark.sql(ddl, {"path": Location(spark, path).uri()})
            return spark.table(table_name)


def in_buckets(scan_df: DataFrame, bucket_ids: Collection[int]) -> Column:
    """Build a filter limiting a ``BucketSpec.read`` scan to ``bucket_ids``. Spark prunes files without opening them."""
    file_suffix = substring_index(
        scan_df.metadataColumn("_metadata")["file_name"], "_", -1
    )
    return substring_index(file_suffix, ".", 1).cast("int").isin(sorted(bucket_ids))


def source_folder_name(scan_df: DataFrame) -> Column:
    """Return the name of each row's source directory. Filtering on it also prunes whole files."""
    return substring_index(
        substring_index(scan_df.metadataColumn("_metadata")["file_path"], "/", -2),
        "/",
        1,
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit. Its data files are preserved."""
    table_name = f"forumlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
