"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Every phrase in the corpus is counted exactly, in one pass and one shuffle. Each task counts phrases in a HAT-trie and
spills its subtrees as sorted runs, which are merged per prefix partition. A prefix too frequent for one partition, such
as a language or "of the", is split by its next word. These heavy prefixes are detected from evenly spaced samples, which
affect only partition balance, never the counts. The numbers of partitions and merge tasks both scale with the input
size. The vocabulary is never broadcast or collected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    named_struct,
    pmod,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    unhex,
    when,
    xxhash64,
)

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import column, sanitize_text
from forumlens.llm.kernels.phrase_runs import (
    PHRASES,
    RUNS,
    PrefixPartitioner,
    merge_runs,
    count_prefixes,
    count_and_spill_runs,
)
from forumlens.llm.languages import UNDETERMINED
from forumlens.operators.ranking import number_rows, top_k
from forumlens.operators.skew import join_lookup
from forumlens.runtime import materialize, release_materialized, write_with_metrics
from forumlens.schemas import require_columns

# Target bytes of input text per merge partition, and the entry count at which a task spills its trie.
PARTITION_BYTES = 2 << 20
TRIE_ROWS = 1 << 20
# Maximum number of prefixes to split, which caps the broadcast at 64 MB. The most frequent are kept.
MAX_HEAVY_PREFIXES = 8_000_000
MAX_PHRASE_WORDS = 64

# Prefix partitions merged sequentially by each task, until the task count reaches _MAX_TASKS.
_PARTITIONS_PER_TASK = 16
_MAX_TASKS = 1 << 20
_EXCERPT_BYTES = 128
_EXCERPTS_PER_PARTITION = 16
# Minimum sample count for a heavy prefix: about a sixth of the words in one partition's excerpts.
_HEAVY_PREFIX_THRESHOLD = 48


def count_phrases(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    *,
    group: str | None = "lang",
    text: str = "text",
    partition_bytes: int = PARTITION_BYTES,
    trie_rows: int = TRIE_ROWS,
) -> DataFrame:
    """Return ``(group, phrase, count)`` for phrases of up to ``max_words`` seen at least ``min_count`` times in a group.

    ASCII letters are lowercased. Text is split into segments at line breaks and ``.,;:!?``, then into words at spaces and
    tabs. Phrases never cross segments, and overlapping occurrences are counted. The empty phrase holds the total word
    count. ``partition_bytes`` and ``trie_rows`` bound task memory and do not affect the counts.

    Null groups, and all rows when ``group=None``, map to ``und``. Null text is treated as empty, long text is not
    truncated, and duplicate rows are each counted. Empty input returns an empty result. Other columns are not read.
    """
    if min_count < 1 or not 1 <= max_words <= MAX_PHRASE_WORDS:
        raise ConfigurationError(
            f"min_count must be positive, and max_words lie between 1 and {MAX_PHRASE_WORDS}."
        )
    require_columns(documents, text, *([group] if group else []))
    group_name = coalesce(
        column(group).cast("string") if group else lit(None), lit(UNDETERMINED)
    )
    # Runs store the group as an ordinary word, so encode it as a non-empty token without spaces.
    group_token = concat(lit("#"), F.hex(group_name))
    texts = documents.select(
        group_token.cast("binary").alias("group"),
        sanitize_text(text).cast("binary").alias("text"),
    )

    sc = documents.sparkSession.sparkContext
    partitioner = _build_partitioner(texts, max_words, partition_bytes)
    partitioner_bc = sc.broadcast(tuple(partitioner))
    runs = texts.mapInArrow(
        lambda batches: count_and_spill_runs(
            batches, max_words, PrefixPartitioner(*partitioner_bc.value), trie_rows
        ),
        RUNS,
    )
    n_tasks = min(
        max(partitioner.n_partitions // _PARTITIONS_PER_TASK, sc.defaultParallelism),
        _MAX_TASKS,
    )
    by_prefix = runs.repartition(n_tasks, "partition").groupBy("partition")
    merged = by_prefix.applyInArrow(
        lambda partition_runs: merge_runs(partition_runs, min_count), PHRASES
    )
    counts = (
        merged.groupBy("group", "phrase")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    return counts.withColumn("group", unhex(substr("group", lit(2))).cast("string"))


def _build_partitioner(
    texts: DataFrame, max_words: int, partition_bytes: int
) -> PrefixPartitioner:
    """Build a partitioner from the heavy prefixes in excerpts sampled at a fixed byte stride."""
    stride = max(partition_bytes // _EXCERPTS_PER_PARTITION, 1)
    first_offset = (
        pmod(xxhash64(monotonically_increasing_id()), lit(stride)).cast("int") + 1
    )
    offsets = when(
        col("first") <= length("text"), sequence("first", length("text"), lit(stride))
    )
    excerpts = texts.withColumn("first", first_offset).select(
        "group", "text", explode(offsets).alias("start")
    )
    excerpts = excerpts.select(
        "group", substring("text", col("start"), _EXCERPT_BYTES).alias("text")
    )
    excerpts, excerpt_metrics = write_with_metrics(
        materialize, excerpts, n_excerpts=count("*")
    )

    prefixes = excerpts.mapInArrow(
        lambda batches: count_prefixes(batches, max_words), "prefix long, count long"
    )
    prefix_counts = prefixes.groupBy("prefix").agg(F.sum("count").alias("count"))
    heavy_prefixes, prefix_metrics = write_with_metrics(
        materialize,
        prefix_counts.filter(col("count") >= _HEAVY_PREFIX_THRESHOLD),
        n_prefixes=count("*"),
    )
    top_prefixes = heavy_prefixes
    if prefix_metrics.n_prefixes > MAX_HEAVY_PREFIXES:
        top_prefixes = top_k(
            heavy_prefixes, MAX_HEAVY_PREFIXES, [desc("count"), "prefix"]
        )
    hashes = np.sort(
        top_prefixes.select("prefix").toArrow()["prefix"].to_numpy().view(np.uint64)
    )
    release_materialized(excerpts, heavy_prefixes)
    return PrefixPartitioner(
        excerpt_metrics.n_excerpts // _EXCERPTS_PER_PARTITION + 1, hashes
    )


def mine_collocations(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumption_pct: int = 100,
    limit: int | None = 2_000,
    *,
    group: str | None = "lang",
    text: str = "text",
) -> DataFrame:
    """Return each group's top multi-word phrases by running ``count_phrases`` and then ``rank_collocations``."""
    counts = count_phrases(documents, min_count, max_words, group=group, text=text)
    return rank_collocations(materialize(counts), subsumption_pct, limit)


def rank_collocations(
    counts: DataFrame, subsumption_pct: int = 100, limit: int | None = 2_000
) -> DataFrame:
    """Rank materialized ``count_phrases`` output, returning ``group``, ``rank``, ``phrase`` and the scoring metrics.

    Each two-way split of a phrase scores ``floor(1000 * count * n_words / (left_count * right_count))``, in exact
    arithmetic. A phrase's ``score`` is that of its lowest-scoring split, the first on a tie. A phrase is dropped if a
    longer phrase containing it accounts for at least ``subsumption_pct`` percent of its occurrences. Score ties are
    broken by higher count, then by phrase in byte order. With ``limit=None``, all ranked phrases are returned.
    """
    words = split("phrase", " ")
    candidates = counts.filter(col("phrase").contains(" "))
    splits = candidates.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
    parts = {
        "left": F.slice(words, 1, col("cut")),
        "right": F.slice(words, col("cut") + 1, MAX_PHRASE_WORDS),
    }
    for side, part in parts.items():
        side_counts = counts.select(
            _group_phrase_key("phrase").alias(side), col("count").alias(f"{side}_count")
        )
        splits = join_lookup(
            splits.withColumn(side, _group_phrase_key(array_join(part, " "))),
            side_counts,
            side,
        )
    word_totals = counts.filter("phrase = ''").selectExpr("group", "count AS n_words")
    as_decimal = "cast({} AS decimal(19))".format
    score = f"({as_decimal('count')} * {as_decimal('n_words')} * 1000) div ({as_decimal('left_count')} * {as_decimal('right_count')})"
    splits = materialize(
        join_lookup(splits, materialize(word_totals), "group").withColumn(
            "score", expr(score)
        )
    )

    # A phrase is never more frequent than its subphrases, so checking one-word extensions is enough. The splits cover those.
    subphrases = splits.selectExpr(
        "count", "stack(2, left, left_count, right, right_count) AS (part, part_count)"
    )
    subsumed = subphrases.filter(
        f"100 * {as_decimal('count')} >= {subsumption_pct} * {as_decimal('part_count')}"
    ).select("part.*")
    min_score_split = F.min(
        struct("score", "cut", "left_count", "right_count", "count", "n_words")
    ).alias("weakest")
    scored = (
        splits.groupBy("group", "phrase")
        .agg(min_score_split)
        .select("group", "phrase", "weakest.*")
    )
    collocations = materialize(
        scored.join(subsumed.distinct(), ["group", "phrase"], "left_anti")
    )

    ranked = number_rows(
        collocations, [desc("score"), desc("count"), "phrase"], ["group"], "rank"
    )
    if limit is not None:
        ranked = ranked.filter(col("rank") <= limit)
    metric_columns = "count", "left_count", "right_count", "n_words", "score"
    return ranked.select("group", col("rank").cast("long"), "phrase", *metric_columns)


def _group_phrase_key(phrase: Column | str) -> Column:
    return named_struct(lit("group"), "group", lit("phrase"), phrase)
