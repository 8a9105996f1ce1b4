"""Backfill scores after a lexicon change.

Stored posts keep their tokens, so a new lexicon only needs the scoring
step: posts are rescored from stored tokens (no re-parsing or cleaning) and
polarity, subjectivity and label are replaced; every other column is kept.
The rescored posts become the new version of the stored table, which every
later read gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.functions.labels import classify_polarity
from posttone.operators.enrich import pack_tokens, unpack_tokens
from posttone.operators.lexicon import Lexicon
from posttone.operators.scoring import join_scores, lexicon_scorer
from posttone.schemas import POST_COLUMNS
from posttone.sources.store import KeyedTable


def rescore(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Stored posts with scores and label recomputed from their tokens."""
    scores = lexicon_scorer(lexicon)(posts.select("id", "clean_text", "tokens"), ["id"])
    kept = pack_tokens(posts.drop("polarity", "subjectivity", "label"))
    scored = unpack_tokens(join_scores(kept, ["id"], scores))
    return scored.withColumn("label", classify_polarity(F.col("polarity"))).select(*POST_COLUMNS)


def rescore_store(store: KeyedTable, lexicon: Lexicon) -> None:
    """Overwrite the scores and labels in the stored table."""
    store.replace(lambda posts: rescore(posts, lexicon))
