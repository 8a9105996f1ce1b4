"""Plugging in another scorer.

Any function ``(posts, keys) -> DataFrame`` with columns ``keys...,
polarity, subjectivity`` can replace the lexicon scorer; parsing, cleaning,
storage and reports stay the same.  Scores should already be rounded the
way labels expect (four decimals).

:func:`pandas_text_scorer` adapts a per-text Python function into such a
scorer through an Arrow-batched pandas UDF, for scorers that cannot be
written with Spark column functions.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from posttone.operators.lexicon import Lexicon
from posttone.operators.scoring import Scorer

_SCORES = T.StructType(
    [T.StructField("polarity", T.DoubleType()), T.StructField("subjectivity", T.DoubleType())]
)


def pandas_text_scorer(score_text: Callable[[str], tuple[float, float]]) -> Scorer:
    """A scorer calling ``score_text(clean_text) -> (polarity, subjectivity)``."""

    @F.pandas_udf(_SCORES)
    def score_batch(texts: pd.Series) -> pd.DataFrame:
        pairs = [score_text(t) if t else (0.0, 0.0) for t in texts]
        frame = pd.DataFrame(pairs, columns=["polarity", "subjectivity"], dtype="float64")
        return frame.round(4)

    def score(posts: DataFrame, keys: list[str]) -> DataFrame:
        scored = posts.select(*keys, score_batch(F.col("clean_text")).alias("_s"))
        return scored.select(*keys, "_s.polarity", "_s.subjectivity")

    return score


def word_balance_scorer(lexicon: Lexicon) -> Scorer:
    """Example scorer: the balance of positive and negative lexicon words.

    polarity = (positive - negative) / (positive + negative) and
    subjectivity = share of tokens that carry a polarity.  Tokens are joined
    with the lexicon, which may have any size.  Posts without such words get
    no row and count as 0.
    """

    def score(posts: DataFrame, keys: list[str]) -> DataFrame:
        signs = lexicon.table().where("polarity != 0").select("word", F.signum("polarity").alias("sign"))
        words = posts.select(*keys, F.size("tokens").alias("n"), F.explode("tokens").alias("word"))
        sums = words.join(signs, "word").groupBy(*keys).agg(
            F.round(F.avg("sign"), 4).alias("polarity"),
            F.round(F.count("*") / F.first("n"), 4).alias("subjectivity"),
        )
        return sums.select(*keys, "polarity", "subjectivity")

    return score
