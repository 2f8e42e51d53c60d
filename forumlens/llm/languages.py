"""Language identification using bit-sliced Bloom filters of character n-grams.

Each language's filter holds its typical n-grams, selected by frequency over all labelled texts. Presence alone is
not enough: in a large corpus, quotations, boilerplate and wrong labels put nearly every n-gram in every language.
A text is assigned the language whose filter matches the largest share of its n-grams, corrected for each filter's
false positive rate, which would otherwise favour the most saturated filter.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
)

from forumlens.errors import ConfigurationError, MissingModelError
from forumlens.llm.columns import column, pack_columns, unpack_columns, sanitize_text
from forumlens.llm.kernels.batches import iter_text_batches, slice_by_text_bytes
from forumlens.llm.kernels.language_filters import (
    false_positive_rates,
    count_ngrams,
    identify,
    hash_to_slots,
    summed,
)
from forumlens.runtime import collect_bounded, materialize, scratch_scope
from forumlens.schemas import require_columns
from forumlens.sources.files import Location
from forumlens.sources.manifest import read_manifest, saving

UNDETERMINED = "und"
# These limits cap the broadcast filter table at 64 MB.
MAX_LANGUAGES = 512
MAX_SLOT_BITS = 20

# Number of n-gram counts a task buffers before flushing partial sums.
_MAX_BUFFERED_COUNTS = 2_000_000
_PREDICTION_SCHEMA = "struct<lang string, score double, margin double>"


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for ``languages`` (most training text first). ``table`` has one bit per language in each slot."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        min_share: float = 5e-6,
        max_lead: float = 4.0,
        slot_bits: int = MAX_SLOT_BITS,
        *,
        language: str = "lang",
        text: str = "text",
    ) -> LanguageFilters:
        """Fit on the full text of every row with a non-null ``language``. No text is shuffled or collected.

        A language's filter includes an n-gram with a relative frequency of at least ``min_share``, unless it is over
        ``max_lead`` times as frequent in another language. A filter of ``2 ** slot_bits`` slots therefore holds at
        most ``1 / min_share`` n-grams, regardless of corpus size. Duplicate rows are each counted, and null texts are
        treated as empty.
        """
        if (
            not 0 < min_share <= 1
            or max_lead < 1
            or not 1 <= slot_bits <= MAX_SLOT_BITS
        ):
            raise ConfigurationError(
                f"Expected 0 < min_share <= 1, max_lead >= 1 and 1 to {MAX_SLOT_BITS} slot bits."
            )
        lang_col = make_valid_utf8(column(language).cast("string")).alias("lang")
        labelled_df = require_columns(documents, language, text).select(
            lang_col, sanitize_text(text).alias("text")
        )
        with scratch_scope():
            counts_df = materialize(
                _count_ngrams(labelled_df.filter("lang IS NOT NULL"))
            )
            totals = collect_bounded(
                counts_df.groupBy("lang").agg(F.sum("count")), MAX_LANGUAGES, "language"
            )
            totals.sort(key=lambda row: (-row[1], row[0]))
            table = np.zeros((1 << slot_bits, -(-len(totals) // 8)), np.uint8)
            if totals:
                _populate_filters(
                    table,
                    _select_typical_ngrams(
                        counts_df, dict(totals), min_share, max_lead
                    ),
                )
        return cls([row.lang for row in totals], table)

    def identify(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace ``lang_pred``, ``score`` and ``margin``, using only each row's full text and no shuffle.

        ``score`` is the share of the text's n-grams that match the predicted language, and ``margin`` is the gap to
        the second-best score. Ties go to the language with more training text. Null texts and texts without letters
        get ``und`` with a score of 0, as do all texts if the model is empty. Duplicate rows are preserved, empty input
        returns an empty DataFrame, and other columns pass through.
        """
        require_columns(documents, text)
        broadcast_table = documents.sparkSession.sparkContext.broadcast(self.table)
        languages = self.languages
        fp_rates = false_positive_rates(self.table, len(languages))

        @arrow_udf(_PREDICTION_SCHEMA)
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_batches(batches):
                yield identify(
                    texts, broadcast_table.value, fp_rates, pa.array(languages)
                )

        # Mark the UDF nondeterministic so the optimizer does not copy it into a downstream filter and run it twice.
        prediction = (
            predict_language.asNondeterministic()(sanitize_text(text))
            if languages
            else lit(None).cast(_PREDICTION_SCHEMA)
        )
        output_cols = {
            "lang_pred": coalesce("found.lang", lit(UNDETERMINED)),
            **{
                name: coalesce(f"found.{name}", lit(0.0))
                for name in ("score", "margin")
            },
        }
        return unpack_columns(
            pack_columns(documents, found=prediction).withColumns(output_cols),
            *output_cols,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        with saving(
            spark,
            path,
            model=type(self).__name__,
            languages=self.languages,
            shape=self.table.shape,
        ):
            Location(spark, f"{path}/filters.zlib").write_bytes(
                zlib.compress(self.table.tobytes())
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageFilters:
        manifest = read_manifest(spark, path, MissingModelError)
        if manifest.get("model") != cls.__name__:
            raise MissingModelError(f"{path} holds no {cls.__name__}.")
        table = np.frombuffer(
            zlib.decompress(Location(spark, f"{path}/filters.zlib").read_bytes()),
            np.uint8,
        )
        return cls(manifest["languages"], table.reshape(manifest["shape"]))


def _count_ngrams(labelled_df: DataFrame) -> DataFrame:
    """Return ``(lang, gram, count)`` over all texts, pre-aggregating within each task before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        n_buffered = 0

        def flush() -> Iterator[pa.RecordBatch]:
            while buffer:
                lang, parts = buffer.popitem()
                grams, counts = summed(*map(np.concatenate, zip(*parts)))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(grams)),
                        "gram": grams.view(np.int32),
                        "n": counts,
                    }
                )

        for chunk in (
            batch[span]
            for batch in batches
            for span in slice_by_text_bytes(batch["text"])
        ):
            for lang in chunk["lang"].unique().to_pylist():
                for ngram_counts in count_ngrams(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang))
                ):
                    buffer.setdefault(lang, []).append(ngram_counts)
                    if (
                        n_buffered := n_buffered + len(ngram_counts[0])
                    ) > _MAX_BUFFERED_COUNTS:
                        yield from flush()
                        n_buffered = 0
        yield from flush()

    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "lang string, gram int, n long"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("count"))


def _select_typical_ngrams(
    counts_df: DataFrame, totals: dict[str, int], min_share: float, max_lead: float
) -> DataFrame:
    """Return the ``(language, gram)`` pairs to insert into the filters, with languages indexed in ``totals`` order."""
    totals_table = pa.table(
        {
            "lang": list(totals),
            "language": np.arange(len(totals)),
            "total": list(totals.values()),
        }
    )
    totals_df = counts_df.sparkSession.createDataFrame(totals_table)
    shares_df = counts_df.join(broadcast(totals_df), "lang").withColumn(
        "share", expr("count / total")
    )
    max_share = F.max("share").over(Window.partitionBy("gram"))
    frequent_df = shares_df.filter(col("share") >= min_share).withColumn(
        "highest", max_share
    )
    return frequent_df.filter(col("share") * max_lead >= col("highest")).select(
        "language", "gram"
    )


def _populate_filters(table: np.ndarray, ngrams_df: DataFrame) -> None:
    """Build each language's filter from its bounded n-gram set in one task, and write it to ``table`` as a bit slice."""
    n_slots = len(table)

    def build_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(n_slots, bool)
        bits[
            np.concatenate(
                hash_to_slots(
                    group["gram"].to_numpy().view(np.uint32), n_slots.bit_length() - 1
                )
            )
        ] = True
        return pa.table(
            {"language": group["language"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    for language, bits in (
        ngrams_df.groupBy("language")
        .applyInArrow(build_filter, "language long, bits binary")
        .collect()
    ):
        table[:, language // 8] |= (
            np.unpackbits(np.frombuffer(bits, np.uint8), count=n_slots) << language % 8
        )
