"""Mix data sources using weights that change over the course of training.

A source's schedule gives its weight at evenly spaced points from the start of training (0) to the end (1), with
linear interpolation in between. The area under the schedule is the source's overall weight, which determines its target
size. The cumulative area up to a point gives the share of that target required by then. Each source's documents are
read in random order over successive epochs, and each is positioned where cumulative demand reaches its midpoint.
Sorting all documents by that position gives the training order.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_replace,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import (
    column,
    is_parquet_scan,
    pack_columns,
    unpack_columns,
    word_count,
)
from forumlens.llm.pinned import BucketedRows
from forumlens.operators.ranking import number_rows
from forumlens.operators.skew import join_lookup
from forumlens.runtime import broadcast_if_small, materialize
from forumlens.schemas import require_columns

SCHEDULE_SCHEMA = "source string, weights array<double>"


@dataclass(frozen=True)
class MixPlan:
    """A plan of which documents are sampled, how often and in what order. The text has not been shuffled yet."""

    _documents: BucketedRows
    _targets: DataFrame
    _copies: DataFrame

    def training_order(self) -> DataFrame:
        """Return one row per sampled copy, range-sorted, with the document's columns, ``epoch``, ``position`` and ``step``.

        ``position`` is the training progress from 0 to 1, and ``step`` is the zero-based index in that order.
        """
        return unpack_columns(self._in_order(), "epoch", "position", "step")

    def documents(self) -> DataFrame:
        """Return the rows of ``training_order`` with only the original document columns."""
        return unpack_columns(self._in_order())

    def report(self) -> DataFrame:
        """Return each input row with ``size``, ``source_size``, ``target``, ``taken`` and ``first_step`` added.

        ``taken`` is the size times the number of copies. ``first_step`` is null if the document was not sampled.
        """
        usage = self._copies.groupBy("row_id").agg(
            count("*").alias("copies"), F.min("step").alias("first_step")
        )
        df = join_lookup(self._documents.rows, self._targets, "source").join(
            usage, "row_id", "left"
        )
        df = df.withColumn("taken", col("size") * coalesce("copies", lit(0)))
        return unpack_columns(
            df, "size", "source_size", "target", "taken", "first_step"
        )

    def _in_order(self) -> DataFrame:
        return (
            self._documents.join(self._copies)
            .select("row", "epoch", "position", "step")
            .orderBy("step")
        )


def mix_sources(
    documents: DataFrame,
    schedules: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = 3.0,
    *,
    size: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Plan a data mix whose size is ``budget_share`` times the corpus size.

    ``schedules`` has one row per ``source`` with its ``weights``; a single weight is a constant schedule. The budget is
    allocated in proportion to overall source weights. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed in the same way. The amount sampled from a source is within half a document of its target.
    ``size`` is the document size, by default the word count of ``text``. Results are deterministic for any partitioning.

    Null is treated as a regular source. Sources with no schedule or zero weight contribute nothing. A null text or
    size counts as 0, and such a document is still sampled whenever it is reached. Duplicate rows and rows with null keys
    are regular documents, and empty input gives an empty mix. Documents are never split, regardless of length.
    Position ties are broken by source, epoch and key hash. Other columns pass through, unless their names collide
    with a column added by ``training_order`` or ``report``.
    """
    if budget_share < 0 or not 0 < max_epochs < math.inf:
        raise ConfigurationError(
            "budget_share must not be negative, and max_epochs must be positive and finite."
        )
    require_columns(documents, key, source)
    # Materialize the rows so that row IDs are stable and each size is computed once.
    bucketed = BucketedRows(
        pack_columns(
            documents,
            source=_source_key(column(source)),
            draw=xxhash64(lit(seed), column(key)),
            size=greatest(
                (word_count("text") if size is None else size).cast("long"), lit(0)
            ),
        )
    )
    doc_metadata = bucketed.rows.select("row_id", "source", "draw", "size")
    source_sizes = doc_metadata.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    targets = _targets(
        materialize(
            source_sizes.join(_integrate_schedules(schedules), "source", "left")
        ),
        budget_share,
        max_epochs,
    )

    cumulative_sizes = number_rows(
        doc_metadata,
        ["draw", "size", "row_id"],
        ["source"],
        name="through",
        weight="size",
    )
    midpoint = col("epoch") * col("source_size") + col("through") - col("size") / 2
    copies = (
        join_lookup(cumulative_sizes, targets.filter("target > 0"), "source")
        .withColumn(
            "epoch",
            explode(
                expr("sequence(0, int(ceil(try_divide(target, source_size))) - 1)")
            ),
        )
        .filter(
            (midpoint < col("target"))
            | (col("size") == 0) & (midpoint == col("target"))
        )
        .withColumn("demand", midpoint / col("target") * col("weight"))
    )
    positioned = _with_position(copies).select(
        "position", "source", "epoch", "draw", "size", "row_id"
    )
    ordered = number_rows(positioned, positioned.columns, name="step")
    return MixPlan(
        bucketed,
        targets,
        materialize(
            ordered.select("row_id", "epoch", "position", expr("step - 1 AS step"))
        ),
    )


def build_ramp_schedules(
    documents: DataFrame, weights: list[float], *, source: str = "source"
) -> DataFrame:
    """Build linear schedules that start every source at ``min(weights)``.

    Sources are sorted in code-point order, nulls last, and assigned ``weights`` round-robin as their mean over training.
    """
    sources = materialize(
        documents.select(column(source).cast("string").alias("source")).distinct()
    )
    ranked = number_rows(sources, [asc_nulls_last("source")], name="rank")
    mean = lit([float(weight) for weight in weights])[(col("rank") - 1) % len(weights)]
    start = float(min(weights))
    return ranked.select("source", array(lit(start), 2 * mean - start).alias("weights"))


def with_stored_order(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row index. For a Parquet directory, rows are ordered by file number and position in the file.

    Spark reads files in arbitrary order, so use this to restore a training order that was written without
    ``step``. Only per-file row counts are shuffled. Input that is not a direct Parquet scan is first
    materialized in its current order, so every row gets an index.
    """
    if not is_parquet_scan(df):
        df = materialize(df)
    metadata = df.metadataColumn("_metadata")
    packed = pack_columns(df, file=metadata["file_path"], place=metadata["row_index"])
    row_counts = materialize(
        packed.groupBy("file").agg((F.max("place") + 1).alias("n_rows"))
    )
    end_offsets = number_rows(
        row_counts, [_zero_pad_numbers("file"), "file"], name="end", weight="n_rows"
    )
    start_offsets = end_offsets.selectExpr("file", "end - n_rows AS first")
    with_offsets = packed.join(
        broadcast_if_small(materialize(start_offsets)), "file", "left"
    )
    return unpack_columns(
        with_offsets.withColumn(name, col("first") + col("place")), name
    )


def _zero_pad_numbers(name: str) -> Column:
    """Zero-pad the numbers in a file name to ten digits. Spark pads to five, so part 100000 would sort before 99999."""
    return regexp_replace(
        regexp_replace(name, r"\d+", "0" * 10 + "$0"), r"0*(\d{10,})", "$1"
    )


def _source_key(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(source.cast("string").alias("name"))


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate schedules, pad them to at least two ``weights``, and add cumulative ``areas`` and the total, ``weight``."""
    schedules = materialize(
        require_columns(schedules, "source", "weights").select("source", "weights")
    )
    is_valid = expr(
        "size(weights) > 0 AND forall(weights, w -> w >= 0 AND w < double('inf'))"
    )
    checked = schedules.groupBy("source").agg(
        ((count("*") == 1) & (count_if(is_valid) == 1)).alias("sound")
    )
    if invalid := checked.filter("NOT sound").take(1):
        raise ConfigurationError(
            f"Source {invalid[0].source!r} needs one schedule of finite, non-negative weights."
        )

    input_weights = col("weights").cast("array<double>")
    weights = col("weights")
    n_segments = F.size(weights) - 1

    def append_area(areas: Column, segment: Column) -> Column:
        return array_append(
            areas,
            areas[segment]
            + (weights[segment] + weights[segment + 1]) / (2 * n_segments),
        )

    return (
        schedules.select(
            _source_key(col("source")).alias("source"),
            when(F.size(input_weights) == 1, concat(input_weights, input_weights))
            .otherwise(input_weights)
            .alias("weights"),
        )
        .withColumn(
            "areas",
            aggregate(sequence(lit(0), n_segments - 1), array(lit(0.0)), append_area),
        )
        .withColumn("weight", element_at("areas", -1))
    )


def _targets(sources: DataFrame, budget_share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources use the remaining budget."""
    weight = coalesce("weight", lit(0.0))
    cap = col("source_size") * float(max_epochs)
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        total_size, capped_size, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = max(
            level, (budget_share * total_size - (capped_size or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped


def _with_position(copies: DataFrame) -> DataFrame:
    """Add ``position``: the point in training at which the area under the schedule reaches ``demand``.

    Within a segment the weight is ``start + slope * t``, so the area is quadratic in ``t``. This form of the
    quadratic formula also holds for a slope of 0.
    """
    weights = col("weights")
    segment = col("line")
    n_segments = F.size("weights") - 1
    n_knots_below = F.size(F.filter("areas", lambda area: area < col("demand")))
    start = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    remaining_area = (col("demand") - col("areas")[segment]) * n_segments
    segment_offset = try_divide(
        2 * remaining_area,
        start + sqrt(greatest(start * start + 2 * slope * remaining_area, lit(0.0))),
    )
    return copies.withColumn(
        "line", least(greatest(n_knots_below, lit(1)), n_segments) - 1
    ).withColumn(
        "position",
        (segment + least(coalesce(segment_offset, lit(0.0)), lit(1.0))) / n_segments,
    )
