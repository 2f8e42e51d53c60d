"""Repair conversation structure with minimum-cost edits.

A well-formed conversation is empty, or has an optional system turn followed by alternating user and assistant turns,
ending with the assistant. Roles are identified by their first character. A turn can be kept (K), reassigned to user or
assistant (R) or deleted (D), and empty turns can be inserted (I). ``kernels.repair_grammar`` finds the minimum-cost
edit sequence by weighted CYK parsing.

Turns are shuffled once into pieces of bounded size, and their text stays in the JVM. Almost all conversations fit in
one piece. For longer ones, each piece is parsed independently and the top CYK cells determine which nonterminal each
must derive, giving the same result as parsing the whole conversation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    inline,
    left,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    transform,
    try_sum,
    unhex,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forumlens.errors import ConfigurationError
from forumlens.llm.columns import column, sanitize_text
from forumlens.llm.kernels import repair_grammar as grammar
from forumlens.llm.kernels.repair_grammar import (
    EditCosts,
    Parser,
    goals,
    ranked,
    repair,
)
from forumlens.operators.ranking import number_rows
from forumlens.operators.skew import join_lookup
from forumlens.runtime import materialize, write_with_metrics
from forumlens.schemas import quoted, require_columns

PIECE_BYTES = 2 << 20
FAULTS = ("blank", "duplicate", "truncated")
REPORT_METRICS = ("gaps", *FAULTS, "illegal", "cost")

# Estimated overhead per turn, excluding its text.
_TURN_BYTES = 256
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SORT_COLUMNS = ("turn", "role", "text")
_REPAIR_SCHEMA = "struct<cost long, audit string, places array<int>, initials string>"
_RANKED_CELL_SCHEMA = "array<struct<head string, cost long>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    *,
    key: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Return one row per conversation ``piece``, with its fault counts, edits and repaired ``turns``.

    Pass the result to ``build_repair_report`` or ``explode_repaired_turns``. ``is_whole`` flags conversations that were
    not split. ``piece_bytes`` bounds the work per task and does not affect the repair.

    A turn gets the first matching fault: ``blank`` if it contains only ASCII whitespace, ``duplicate`` if an earlier turn
    has the same role and text, and ``truncated`` if its last non-whitespace character is not one of ``.!?``. Blank and
    duplicate turns are always deleted. Ties between equal-cost repairs are broken by ``audit`` in ASCII order.

    Null turn numbers sort first and ties are ordered by role and then text, so a repeated row is a duplicate. A null
    role or text is treated as empty. Rows with a null key form one conversation. Text is never truncated, empty input
    returns an empty result, and other columns are not read.
    """
    if min(costs) < 0 or costs.insert == 0 or piece_bytes < 1:
        raise ConfigurationError(
            "No cost may be negative, and an insertion's cost and piece_bytes must be positive."
        )
    df = require_columns(turns, key, turn, role, text).select(
        struct(column(key).alias("key")).alias("id"),
        column(turn).cast("long").alias("turn"),
        sanitize_text(role).alias("role"),
        sanitize_text(text).alias("text"),
    )
    df = df.withColumn("weight", octet_length("text").cast("long") + _TURN_BYTES)
    sizes = (
        df.groupBy("id")
        .agg(F.sum("weight").alias("size"))
        .where(col("size") > piece_bytes)
    )
    long_conversations, metrics = write_with_metrics(
        materialize, sizes, n_long=count("*")
    )
    if not metrics.n_long:
        pieces = _build_unsplit_pieces(df)
    else:
        with_sizes = join_lookup(df, long_conversations, "id", "left")
        short_df, long_df = (
            with_sizes.where(f"size IS {null_check}").drop("size")
            for null_check in ("NULL", "NOT NULL")
        )
        pieces = _build_unsplit_pieces(short_df).unionByName(
            _split_long_conversations(long_df, piece_bytes, costs)
        )
    return _repair_pieces(pieces, costs).select(
        col("id.key").alias(key), "piece", "is_whole", *REPORT_METRICS, "audit", "turns"
    )


def build_repair_report(pieces: DataFrame, key: str = "conv_id") -> DataFrame:
    """Return one row per conversation with its fault counts, ``cost`` and ``audit`` (its edit codes in order).

    ``gaps`` counts missing turn numbers between the minimum and maximum, and ``illegal`` counts invalid role
    transitions between adjacent turns. Both describe the conversation before repair.
    """
    audit = expr(
        "array_join(sort_array(collect_list(struct(piece, audit))).audit, '') AS audit"
    )
    return pieces.groupBy(quoted(key)).agg(
        *(try_sum(name).alias(name) for name in REPORT_METRICS), audit
    )


def explode_repaired_turns(pieces: DataFrame, key: str = "conv_id") -> DataFrame:
    """Return one row per repaired turn. ``piece`` and ``place`` give the turn order.

    ``turn`` is the original turn number, or null for an inserted turn. ``edit`` is K, R or I.
    """
    exploded = pieces.select(
        quoted(key), "piece", posexplode("turns").alias("place", "repaired")
    )
    return exploded.select(quoted(key), "piece", "place", "repaired.*")


def _build_unsplit_pieces(turns: DataFrame) -> DataFrame:
    null_previous = lit(None).cast("struct<turn long, role string>")
    piece_defaults = {
        "piece": lit(0).cast("long"),
        "previous": null_previous,
        "seen": lit(False),
    }
    pieces = _aggregate_turns(turns.repartition("id").withColumns(piece_defaults))
    return pieces.withColumns({"is_last": lit(True), "goal": lit(None).cast("string")})


def _split_long_conversations(
    turns: DataFrame, piece_bytes: int, costs: EditCosts
) -> DataFrame:
    """Split long conversations into pieces, each with its ``goal`` nonterminal in the optimal full parse."""
    # A unique row ID lets even identical rows be split across pieces.
    numbered = materialize(turns.withColumn("row", monotonically_increasing_id()))
    piece_turns = number_rows(
        numbered,
        [*_SORT_COLUMNS, "row"],
        ["id"],
        "through",
        weight="weight",
        previous=["turn", "role"],
    )
    content_key = struct("id", "role", unhex(sha2("text", 256)).alias("digest"))
    piece_turns = piece_turns.withColumns(
        {"piece": expr(f"(through - 1) div {piece_bytes}"), "content": content_key}
    )
    content_spans = piece_turns.groupBy("content").agg(
        F.min("piece").alias("first"), F.max("piece").alias("last")
    )
    piece_turns = join_lookup(
        piece_turns,
        materialize(content_spans.where("first < last").drop("last")),
        "content",
        "left",
    )
    piece_turns = piece_turns.withColumn("seen", expr("coalesce(first < piece, false)"))
    pieces = materialize(_aggregate_turns(piece_turns.repartition("id", "piece")))

    last_pieces = pieces.groupBy("id").agg(F.max("piece").alias("last"))
    pieces = (
        join_lookup(pieces, materialize(last_pieces), "id")
        .withColumn("is_last", expr("piece = last"))
        .drop("last")
    )
    cells = pieces.select(
        "id", struct("piece", _compute_ranked_cell(costs).alias("cell")).alias("parsed")
    )
    sorted_cells = (
        materialize(cells)
        .groupBy("id")
        .agg(sort_array(collect_list("parsed")).alias("parsed"))
    )
    piece_goals = sorted_cells.select(
        "id", "parsed.piece", _select_goal_symbols("parsed.cell").alias("goal")
    )
    return pieces.join(
        piece_goals.select("id", inline(arrays_zip("piece", "goal"))), ["id", "piece"]
    )


def _aggregate_turns(piece_turns: DataFrame) -> DataFrame:
    """Collect each piece's sorted turns and their faults into ``given``, and compute the metrics that need no parsing.

    ``seen`` flags rows whose role and text appear in an earlier piece. ``previous`` supplies the predecessor only for
    a piece's first turn.
    """
    # Among identical rows, the first is the one not preceded by a duplicate.
    follows_duplicate = col("previous").eqNullSafe(struct("turn", "role"))
    occurrence = row_number().over(
        Window.partitionBy("id", "piece", "role", "text").orderBy(
            "turn", follows_duplicate
        )
    )
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(col("ending") == "", "blank")
        .when(col("seen") | (col("nth_use") > 1), "duplicate")
        .when(~col("ending").isin(*".!?"), "truncated")
    )
    annotated = piece_turns.withColumns({"nth_use": occurrence, "ending": last_char})
    pieces = annotated.withColumn("fault", fault).groupBy("id", "piece")
    sorted_turns = sort_array(
        collect_list(struct(*_SORT_COLUMNS, "nth_use", "fault", "previous"))
    )
    pieces = pieces.agg(
        sorted_turns.alias("given"),
        *(count_if(col("fault") == name).alias(name) for name in FAULTS),
    )

    previous_field = "if(i = 0, it.previous.{0}, given[i - 1].{0})".format
    gap_sizes = f"transform(given, (it, i) -> greatest(cast(it.turn AS decimal(20)) - {previous_field('turn')} - 1, 0))"
    gap_count = f"try_cast(aggregate({gap_sizes}, cast(0 AS decimal(38)), (sum, more) -> sum + more) AS long)"
    role_pair = f"concat(left({previous_field('role')}, 1), left(it.role, 1))"
    illegal_count = f"bigint(size(filter(given, (it, i) -> {role_pair} NOT IN {grammar.LEGAL_NEIGHBOURS})))"
    return pieces.withColumns({"gaps": expr(gap_count), "illegal": expr(illegal_count)})


def _encode_terminals() -> Column:
    """Encode a piece as parser input: one character per turn, plus an end marker after the conversation's last turn."""

    def encode_turn(turn: Column) -> Column:
        initial = left(turn["role"], lit(1))
        role_code = when(initial.isin(*"sua"), initial).otherwise(grammar.OTHER_ROLE)
        fault = turn["fault"]
        return (
            when(fault.isNull(), role_code)
            .when(fault == "truncated", upper(role_code))
            .otherwise(grammar.UNUSABLE)
        )

    return concat_ws(
        "", transform("given", encode_turn), when(col("is_last"), grammar.END)
    )


def _repair_pieces(pieces: DataFrame, costs: EditCosts) -> DataFrame:
    arrow_type = to_arrow_type(DataType.fromDDL(_REPAIR_SCHEMA))

    @arrow_udf(_REPAIR_SCHEMA)
    def find_min_cost_repair(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        parser = Parser(costs)
        for spans, goal_symbols in batches:
            yield pa.array(
                map(
                    repair,
                    map(parser.parse, spans.to_pylist()),
                    goal_symbols.to_pylist(),
                ),
                arrow_type,
            )

    turns_sql = """transform(
        transform(found.places, (at, i) -> struct(get(given, at) AS old, substr(found.initials, i + 1, 1) AS initial)),
        it -> struct(
            it.old.turn AS turn,
            CASE WHEN startswith(it.old.role, it.initial) THEN it.old.role
                 WHEN it.initial = 'u' THEN 'user' ELSE 'assistant' END AS role,
            coalesce(it.old.text, '') AS text,
            CASE WHEN it.old IS NULL THEN 'I' WHEN startswith(it.old.role, it.initial) THEN 'K' ELSE 'R' END AS edit
        )
    )"""
    # Mark the UDF nondeterministic so the optimizer does not inline it into a downstream filter and parse twice.
    parsed = pieces.withColumn(
        "found", find_min_cost_repair.asNondeterministic()(_encode_terminals(), "goal")
    )
    return parsed.selectExpr(
        "*",
        "found.cost",
        "found.audit",
        f"{turns_sql} AS turns",
        "goal IS NULL AS is_whole",
    )


def _compute_ranked_cell(costs: EditCosts) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(_RANKED_CELL_SCHEMA))

    @arrow_udf(_RANKED_CELL_SCHEMA)
    def compute_top_cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = Parser(costs)
        for spans in batches:
            yield pa.array(
                [ranked(parser.parse(span)) for span in spans.to_pylist()], arrow_type
            )

    return compute_top_cell(_encode_terminals())


def _select_goal_symbols(ranked_cells: str) -> Column:
    @arrow_udf("array<string>")
    def select_goals(conversations: pa.Array) -> pa.Array:
        cells = (
            [[tuple(entry.values()) for entry in cell] for cell in conversation.as_py()]
            for conversation in conversations
        )
        return pa.array(map(goals, cells), pa.list_(pa.string()))

    return select_goals(ranked_cells)
