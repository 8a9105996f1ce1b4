"""The replaceable scoring lexicon.

A lexicon is any table with ``word, polarity, subjectivity, intensity,
is_modifier``.  Hand-typed entries may carry capitals or stray spaces;
:func:`lexicon_entries` normalizes words (trim white space, lower-case) and
keeps one entry per normalized word: the entry already in normal form, else
the one whose stored word is least by code points.

:class:`Lexicon` wraps the prepared entries with a size check.  Scoring
joins every token against it, so a lexicon proven small is broadcast;
a larger one falls back to a shuffled join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.functions.text import WHITE_SPACE_CLASS

# Broadcast the prepared lexicon only up to this many entries (each entry is
# a short word and four numbers, so this bounds the broadcast to a few tens
# of megabytes); beyond it scoring uses a shuffled join.
MAX_BROADCAST_ENTRIES = 200_000

_EDGE_SPACE = rf"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$"


def normalize_word(word):
    """Trim white space at both ends and lower-case."""
    return F.lower(F.regexp_replace(word, _EDGE_SPACE, ""))


def lexicon_entries(lexicon: DataFrame) -> DataFrame:
    """One entry per normalized word, resolving collisions deterministically."""
    norm = normalize_word(F.col("word"))
    pick = F.min(
        F.struct(
            (F.col("word") != norm).alias("not_normal"),
            F.col("word").alias("stored"),
            "polarity",
            "subjectivity",
            "intensity",
            "is_modifier",
        )
    ).alias("_e")
    return (
        lexicon.where(F.col("word").isNotNull())
        .groupBy(norm.alias("word"))
        .agg(pick)
        .select(
            "word",
            F.col("_e.polarity").alias("polarity"),
            F.col("_e.subjectivity").alias("subjectivity"),
            F.col("_e.intensity").alias("intensity"),
            F.col("_e.is_modifier").alias("is_modifier"),
        )
    )


@dataclass
class Lexicon:
    """Prepared lexicon entries and whether they may be broadcast."""

    entries: DataFrame
    size: int
    broadcastable: bool

    @classmethod
    def prepare(
        cls, lexicon: DataFrame, max_broadcast_entries: int = MAX_BROADCAST_ENTRIES
    ) -> "Lexicon":
        # The prepared entries are small and joined several times per
        # scoring pass; caching them avoids re-reading and re-normalizing
        # the source table for every join.
        entries = lexicon_entries(lexicon).cache()
        size = entries.count()
        return cls(entries, size, size <= max_broadcast_entries)

    def table(self) -> DataFrame:
        """The entries, hinted for broadcast when their size allows it."""
        return F.broadcast(self.entries) if self.broadcastable else self.entries
