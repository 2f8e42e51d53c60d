"""Shared text classifier components: bounded training samples, distributed scoring and model persistence."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import ClassVar, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    xxhash64,
)

from forumlens.errors import MissingModelError
from forumlens.llm.columns import column, is_parquet_scan, sanitize_text
from forumlens.llm.kernels.batches import iter_text_batches
from forumlens.llm.kernels.subwords import HashedTexts, mix_bits
from forumlens.runtime import is_broadcastable, materialize
from forumlens.schemas import require_columns
from forumlens.sources.files import Location
from forumlens.sources.manifest import read_manifest, saving

Weights = dict[str, np.ndarray]

# Bottom-k sketch size. A text is a near duplicate if most of its k smallest word-pair hashes were already seen.
_COPY_HASHES = 16
_HASH_BATCH_SIZE = 256 << 10


@dataclass(frozen=True)
class Examples:
    """Full texts with their binary labels (0 or 1)."""

    texts: pa.Array
    labels: np.ndarray

    @classmethod
    def draw(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str,
        max_per_class: int = 2_000,
        max_bytes: int = 32 << 20,
        *,
        key: str = "doc_id",
        text: str = "text",
        seed: int = 0,
        drop_copies: bool = True,
    ) -> Examples:
        """Randomly sample labelled documents, up to ``max_per_class`` keys per class and ``max_bytes`` in total.

        Sampling uses only the keys and is independent of partitioning. One text is fetched per key, and a Parquet
        scan is pruned to the files that contain a sampled key.

        Keys that are null, have no label of 0 or 1, or have both labels are excluded. ``drop_copies`` also removes
        near duplicates: texts whose smallest word-pair hashes were mostly already seen in the same class. Repeating
        a text adds no information about its class.
        """
        require_columns(documents, key, text)
        labels = require_columns(labels, key, label).select(
            column(key), column(label).try_cast("double")
        )
        valid_labels = labels.toDF("key", "label").filter(col("label").isin(0, 1))
        consistent_labels = (
            valid_labels.groupBy("key")
            .agg(avg("label").alias("label"))
            .filter(col("label").isin(0, 1))
        )
        keys = documents.select(column(key).alias("key")).distinct()
        candidates = materialize(
            consistent_labels.join(keys, "key").withColumn(
                "draw", xxhash64(lit(seed), "key")
            )
        )
        negatives, positives = (
            candidates.filter(f"label = {class_id}")
            .orderBy("draw", "key")
            .limit(max_per_class)
            for class_id in (0, 1)
        )
        sampled_keys = broadcast(negatives.union(positives))

        pruned = _prune_files_by_key(documents, key, sampled_keys)
        texts = pruned.select(
            column(key).alias("key"), sanitize_text(text).alias("text")
        )
        max_bytes_per_class = max_bytes // 2
        cumulative_window = (
            Window.partitionBy("label")
            .orderBy("draw")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        sample = (
            texts.join(sampled_keys, "key")
            .filter(octet_length("text") <= max_bytes_per_class)
            .groupBy("label", "draw")
            .agg(F.min("text").alias("text"))
            .withColumn("bytes", F.sum(octet_length("text")).over(cumulative_window))
            .filter(col("bytes") <= max_bytes_per_class)
            .toArrow()
            .sort_by([("label", "ascending"), ("draw", "ascending")])
        )
        examples = cls(
            sample["text"].combine_chunks(), sample["label"].to_numpy().astype(np.int64)
        )
        return examples._without_copies() if drop_copies else examples

    def _without_copies(self) -> Examples:
        seen_hashes, keep_indices = (set(), set()), []
        hashed_batches = (
            HashedTexts.of(batch, (1,), fold=False)
            for batch in iter_text_batches([self.texts], _HASH_BATCH_SIZE)
        )
        pairs_per_text = (
            pairs
            for batch in hashed_batches
            for pairs in np.split(batch.pairs(), batch.offsets[1:-1])
        )
        for index, (label, pairs) in enumerate(zip(self.labels, pairs_per_text)):
            sketch = np.unique(mix_bits(mix_bits(pairs[1:]) + pairs[:-1]))[
                :_COPY_HASHES
            ].tolist()
            if 4 * len(seen_hashes[label].intersection(sketch)) <= 3 * len(sketch):
                keep_indices.append(index)
            seen_hashes[label].update(sketch)
        return Examples(
            self.texts.take(pa.array(keep_indices, pa.int64())),
            self.labels[keep_indices],
        )


def _prune_files_by_key(
    documents: DataFrame, key: str, sampled_keys: DataFrame
) -> DataFrame:
    """Prune a large Parquet scan to the files containing ``sampled_keys``, reading only the key column to find them.

    The collected paths are a subset of the file listing that the driver already holds.
    """
    if not is_parquet_scan(documents) or is_broadcastable(documents):
        return documents
    file_path = documents.metadataColumn("_metadata")["file_path"]
    matches = documents.select(column(key).alias("key"), file_path.alias("file")).join(
        sampled_keys, "key", "left_semi"
    )
    return documents.filter(
        file_path.isin(
            [row.file for row in matches.select("file").distinct().collect()]
        )
    )


@dataclass(frozen=True)
class TextClassifier:
    """A fixed-size binary classifier that predicts the probability of class 1 from the text alone.

    Training requires examples of both classes. Otherwise the model has no ``weights`` and scores every text as
    ``constant``: the only class it saw, or the harmless class if there were no examples.
    """

    weights: Weights | None
    constant: float = 0.0

    _scorer: ClassVar[Callable[[Weights], Callable[[pa.Array], np.ndarray]]]
    _harmless: ClassVar[int]

    @classmethod
    def _fit(
        cls, examples: Examples, train: Callable[[pa.Array, np.ndarray], Weights]
    ) -> Self:
        classes = set(examples.labels.tolist())
        if len(classes) < 2:
            return cls(None, float(min(classes, default=cls._harmless)))
        return cls(train(examples.texts, examples.labels))

    def score(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``score`` column, from 0 to 1, without a shuffle.

        Each row is scored independently on its full text, and null text is treated as empty. Duplicates are
        preserved, empty input gives empty output, and other columns pass through.
        """
        return documents.withColumn("score", self._probability(documents, text))

    def keep_harmless(
        self, documents: DataFrame, threshold: float, text: str = "text"
    ) -> DataFrame:
        """Return the rows classified as harmless, unchanged. Scores at or above ``threshold`` predict class 1."""
        return documents.filter(
            (self._probability(documents, text) >= threshold) == bool(self._harmless)
        )

    def _probability(self, documents: DataFrame, text: str) -> Column:
        require_columns(documents, text)
        if self.weights is None:
            return lit(self.constant)
        weights_bc = documents.sparkSession.sparkContext.broadcast(self.weights)
        scorer = type(self)._scorer

        @arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(
                pa.array, map(scorer(weights_bc.value), iter_text_batches(batches))
            )

        # Mark the UDF nondeterministic so the optimizer does not inline it into a later score filter and run it twice.
        return probability.asNondeterministic()(sanitize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **self.weights or {})
        with saving(spark, path, model=type(self).__name__, constant=self.constant):
            Location(spark, f"{path}/weights.npz").write_bytes(buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        manifest = read_manifest(spark, path, MissingModelError)
        if manifest.get("model") != cls.__name__:
            raise MissingModelError(f"{path} holds no {cls.__name__}.")
        buffer = io.BytesIO(Location(spark, f"{path}/weights.npz").read_bytes())
        return cls(dict(np.load(buffer)) or None, manifest["constant"])
