"""Minimum-cost repair of malformed conversations using weighted CYK parsing (Aho and Peterson 1972).

A nonterminal represents turn sequences with given first and last roles and only valid role transitions. It is named
after those two initials, so ``ua`` derives user, assistant, ..., assistant. ``""`` derives a fully deleted span.
The grammar is in Chomsky normal form: every rule has two nonterminals or one turn on its right-hand side.

A chart cell maps each nonterminal to its minimum ``(cost, edit_script)``, where the script has one letter per edit.
Insertions consume no input, so they are handled as a closure: each turn's cell is closed under preceding insertions,
and a conversation ends with the ``END`` sentinel, whose cell holds the insertions after the last turn.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

Cell = dict[str, tuple[int, str]]

# Valid role transitions, by initial: system, user and assistant.
LEGAL_NEIGHBOURS = ("su", "ua", "au")
NONTERMINALS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
# A valid conversation is either empty or an optional system turn followed by complete exchanges.
START_SYMBOLS = ("", "ua", "sa")
# Binary production rules as (head, left, right).
RULES = tuple(
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left, right in product(NONTERMINALS, repeat=2)
    if not left or not right or left[1] + right[0] in LEGAL_NEIGHBOURS
)

# A terminal is a role initial or OTHER_ROLE (uppercase if the turn is truncated), UNUSABLE, or END.
OTHER_ROLE, UNUSABLE, END = "o", "x", "$"

# Maximum span length for which every split point is evaluated.
_CHART_TURNS = 12
_SPAN_CACHE_SIZE = 30_000


class EditCosts(NamedTuple):
    """The cost of each edit, plus a penalty for retaining a truncated turn. Keeping any other turn is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def _apply_binary_rules(left: Cell, right: Cell, target: Cell) -> Cell:
    """Apply all matching binary rules to two adjacent cells, updating ``target`` in place with the minimum entries."""
    for head, left_symbol, right_symbol in RULES:
        if left_symbol in left and right_symbol in right:
            candidate = (
                left[left_symbol][0] + right[right_symbol][0],
                left[left_symbol][1] + right[right_symbol][1],
            )
            if head not in target or candidate < target[head]:
                target[head] = candidate
    return target


def _merge_cells(cells: Sequence[Cell]) -> Cell:
    """Merge the cells of consecutive spans into one by pairwise tree reduction.

    One split per span is sufficient. A role sequence can be split anywhere and rejoined by a rule, so every
    derivation has an equivalent one that splits at any given position.
    """
    while len(cells) > 1:
        merged = [
            _apply_binary_rules(left, right, {})
            for left, right in zip(cells[::2], cells[1::2])
        ]
        cells = [*merged, *cells[2 * len(merged) :]]
    return cells[0]


def best_start_symbol(cell: Cell) -> str:
    """Return the lowest-cost start symbol, breaking ties by edit script."""
    return min((head for head in START_SYMBOLS if head in cell), key=cell.get)


def ranked(cell: Cell) -> list[tuple[str, int]]:
    """Return a cell's ``(nonterminal, cost)`` pairs sorted by edit script, which is all that ``goals`` needs."""
    return [
        (head, cost)
        for head, (cost, _) in sorted(cell.items(), key=lambda entry: entry[1][1])
    ]


def goals(pieces: Sequence[Sequence[tuple[str, int]]]) -> list[str]:
    """Return each piece's nonterminal in the best parse of a conversation, given the ``ranked`` cell of each piece.

    Each edit script is encoded as two characters: its rank and its nonterminal. This preserves the sort order of
    concatenated scripts, because all scripts of a non-final piece end with its last turn, so none is a prefix of
    another.
    """
    cells = [
        {
            head: (cost, chr(rank) + chr(NONTERMINALS.index(head)))
            for rank, (head, cost) in enumerate(entries)
        }
        for entries in pieces
    ]
    root_cell = _merge_cells(cells)
    _, codes = root_cell[best_start_symbol(root_cell)]
    return [NONTERMINALS[ord(code)] for code in codes[1::2]]


class Parser:
    """CYK chart parser. A cell depends only on its span's terminals, so cells are cached across conversations."""

    def __init__(self, costs: EditCosts):
        self._costs, self._chart = costs, {}
        roles = "sua" + OTHER_ROLE
        self._leaves = {
            turn: self._closed(self._edits(turn))
            for turn in (*roles, *roles.upper(), UNUSABLE, END)
        }

    def parse(self, terminals: str) -> Cell:
        """Return the cell for the entire span. Runs in linear time, since full charts cover only short blocks."""
        starts = range(0, len(terminals), _CHART_TURNS)
        return _merge_cells(
            [
                self._full_chart(terminals[start : start + _CHART_TURNS])
                for start in starts
            ]
        )

    def _full_chart(self, terminals: str) -> Cell:
        if not 0 < len(self._chart) < _SPAN_CACHE_SIZE:
            self._chart = dict(self._leaves)
        chart = self._chart
        for length in range(2, len(terminals) + 1) if terminals not in chart else ():
            for start in range(len(terminals) - length + 1):
                if (span := terminals[start : start + length]) not in chart:
                    cell = chart[span] = {}
                    for split in range(1, length):
                        _apply_binary_rules(
                            chart[span[:split]], chart[span[split:]], cell
                        )
        return chart[terminals]

    def _edits(self, terminal: str) -> Cell:
        """Apply the terminal rules to one turn: delete it (D), keep it (K) or reassign its role (R)."""
        if terminal == END:
            return {"": (0, "")}
        cell = {"": (self._costs.delete, "D")}
        role = terminal.lower()
        if terminal != UNUSABLE:
            truncation_penalty = self._costs.truncated * terminal.isupper()
            cell |= dict.fromkeys(
                ("uu", "aa"), (self._costs.rerole + truncation_penalty, "R")
            )
            if role != OTHER_ROLE:
                cell[role * 2] = truncation_penalty, "K"
        return cell

    def _closed(self, cell: Cell) -> Cell:
        """Compute the cell's insertion closure by prepending turns until no entry improves."""
        insertion_cell = dict.fromkeys(("uu", "aa"), (self._costs.insert, "I"))
        while (
            updated_cell := _apply_binary_rules(insertion_cell, cell, dict(cell))
        ) != cell:
            cell = updated_cell
        return cell


def repair(cell: Cell, goal: str | None) -> tuple[int, str, list[int], str]:
    """Return the cost, edit script and repaired turns for ``goal``, or for the best start symbol if it is ``None``.

    The repaired turns are given as their indices in the original turns (-1 for insertions) and their role initials.
    """
    head = best_start_symbol(cell) if goal is None else goal
    (cost, edit_script), source_indices, n_consumed = cell[head], [], 0
    for edit in edit_script:
        if edit != "D":
            source_indices.append(-1 if edit == "I" else n_consumed)
        n_consumed += edit != "I"
    role_initials = (head[:1] if head[:1] != "u" else "") + "ua" * len(source_indices)
    return cost, edit_script, source_indices, role_initials[: len(source_indices)]
