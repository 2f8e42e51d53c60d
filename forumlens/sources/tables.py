"""Read input tables from a data folder that stores each one as ``<name>.parquet``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forumlens import schemas
from forumlens.sources.formats import read_landing_stream, require_input
from forumlens.sources.word_tables import Lexicon, StopLists

_SCHEMAS = {
    "submissions": schemas.SUBMISSIONS,
    "raw_posts": schemas.RAW_POSTS,
    "stored_posts": schemas.STORED_POSTS,
    "post_docs": schemas.POST_DOCS,
    "rated_posts": schemas.RATED_POSTS,
    "feature_store": schemas.FEATURE_STORE,
    "lexicon": schemas.LEXICON,
    "modifiers": schemas.MODIFIERS,
    "emoji_names": schemas.EMOJI_NAMES,
    "stop_words": schemas.STOP_WORDS,
    "word_vectors": schemas.WORD_VECTORS,
}


class Tables:
    """Reads the tables in a folder with their declared schemas. Only the requested tables need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def paths(self) -> list[str]:
        return [self.path(name) for name in _SCHEMAS]

    def __getitem__(self, name: str) -> DataFrame:
        require_input(self.spark, self.path(name))
        return self.spark.read.schema(_SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        return read_landing_stream(self.spark, self.path(name), _SCHEMAS[name])

    @cached_property
    def stop_lists(self) -> StopLists:
        return StopLists.from_table(self["stop_words"])

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self["lexicon"], self["modifiers"], self["emoji_names"])
