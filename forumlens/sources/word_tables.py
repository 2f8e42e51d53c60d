"""Stop word lists and lexicons for text cleaning, vocabulary building and sentiment scoring."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame

from forumlens.runtime import collect_bounded

# Word tables are inlined into query plans, so their row counts are limited.
MAX_STOP_WORDS = 30_000
MAX_SENTIMENT_WORDS = 200_000
MAX_MODIFIERS = 10_000
MAX_EMOJI = 10_000


@dataclass(frozen=True)
class StopLists:
    """Lowercase stop words for text cleaning, vocabulary building and word clouds."""

    clean: frozenset[str] = frozenset()
    vector: frozenset[str] = frozenset()
    cloud: frozenset[str] = frozenset()

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> StopLists:
        """Build the stop lists from ``(word, list_name)`` rows."""
        rows = collect_bounded(stop_words, MAX_STOP_WORDS, "stop word")
        list_names = ("clean", "vector", "cloud")
        return cls(
            **{
                name: frozenset(row.word for row in rows if row.list_name == name)
                for name in list_names
            }
        )

    @classmethod
    def english(cls) -> StopLists:
        """Use Spark's default English stop words for all three lists."""
        words = frozenset(StopWordsRemover.loadDefaultStopWords("english"))
        return cls(clean=words, vector=words, cloud=words)


@dataclass(frozen=True)
class Lexicon:
    """Language-specific lookup tables for sentiment scoring. All words are lowercase.

    ``valences`` has one ``(token, valence)`` row per sentiment word. ``modifiers`` has ``(token, kind, weight)``
    rows: a ``booster`` intensifies the following sentiment by its weight (or dampens it, if negative), a ``negator``
    flips its polarity, and an ``idiom`` is a phrase whose valence is its weight. ``emoji_names`` has an
    ``(emoji, description)`` row for each code point to replace with a text description.
    """

    valences: DataFrame
    modifiers: DataFrame
    emoji_names: DataFrame

    @cached_property
    def valence_of(self) -> dict[str, float]:
        return dict(
            collect_bounded(
                self.valences.select("token", "valence"), MAX_SENTIMENT_WORDS, "lexicon"
            )
        )

    @cached_property
    def modifier_of(self) -> dict[str, tuple[str, float]]:
        """Mapping from modifier token to ``(kind, weight)``."""
        return {
            row.token: (row.kind, row.weight)
            for row in collect_bounded(self.modifiers, MAX_MODIFIERS, "modifier")
        }

    @cached_property
    def emoji(self) -> dict[str, str]:
        return {
            row.emoji: row.description
            for row in collect_bounded(self.emoji_names, MAX_EMOJI, "emoji")
        }
