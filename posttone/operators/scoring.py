"""Lexicon scoring of tokenized posts: polarity and subjectivity.

Rules, per token position:

* a *lexicon token* is one whose word is in the lexicon;
* a lexicon token is a *term* unless it is a modifier directly followed by
  another lexicon token;
* a term is *modified* when the token just before it is a modifier; its
  phrase then starts at that modifier, otherwise at the term itself;
* a term is *negated* when the token before its phrase is a negator (no,
  not, never, or a word ending in n't), or when that token is one character
  long and the one before it is a negator ("not a good");
* ``k`` is 1 unmodified, the modifier's intensity when modified, and its
  inverse when modified and negated;
* term polarity is ``clamp(polarity * k, -1, 1)``, times -0.5 when negated;
  term subjectivity is ``min(subjectivity * k, 1)``;
* each term value is rounded to 6 decimals and a post's score is the mean
  of its terms rounded to 4 decimals, halves away from zero, computed on
  integers; a post without terms scores 0.0.

Plan: every post's tokens are turned, in-row, into an array of
``(token, neighbours)`` structs and exploded; the explode is narrow, the
lexicon joins are broadcast hash joins, and the per-post sums are combined
map-side, so the only shuffle moves one small row per scored post.  When the
input is already hash-partitioned by the key (after deduplication by id)
Spark reuses that partitioning and adds no exchange at all.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posttone.functions.labels import div_round_half_away
from posttone.functions.text import is_negator
from posttone.operators.lexicon import Lexicon

# A scorer maps (key columns..., clean_text, tokens) to
# (key columns..., polarity, subjectivity).
Scorer = Callable[[DataFrame, list[str]], DataFrame]

TERM_DECIMALS = 6
SCORE_DECIMALS = 4


def _term_rows(posts: DataFrame, keys: list[str], lexicon: Lexicon) -> DataFrame:
    tokens = F.col("tokens")
    items = F.transform(
        tokens,
        lambda t, i: F.struct(
            t.alias("tok"),
            F.get(tokens, i - 1).alias("p1"),
            F.get(tokens, i - 2).alias("p2"),
            F.get(tokens, i - 3).alias("p3"),
            F.get(tokens, i + 1).alias("n1"),
        ),
    )
    exploded = posts.select(*keys, F.explode(items).alias("_t")).select(
        *keys, "_t.*"
    )
    lex = lexicon.table()
    here = lex.select(
        F.col("word").alias("tok"),
        "polarity",
        "subjectivity",
        F.col("is_modifier").alias("mod"),
    )
    before = lex.select(
        F.col("word").alias("p1"),
        F.col("is_modifier").alias("p1_mod"),
        F.col("intensity").alias("p1_intensity"),
    )
    after = lex.select(F.col("word").alias("n1"), F.lit(True).alias("n1_lex"))
    return (
        exploded.join(here, "tok", "inner")
        .join(before, "p1", "left")
        .join(after, "n1", "left")
    )


def _term_values(rows: DataFrame) -> tuple[Column, Column, Column]:
    is_term = ~(F.col("mod") & F.coalesce(F.col("n1_lex"), F.lit(False)))
    modified = F.coalesce(F.col("p1_mod"), F.lit(False))
    lead = F.when(modified, F.col("p2")).otherwise(F.col("p1"))
    lead2 = F.when(modified, F.col("p3")).otherwise(F.col("p2"))
    negated = F.coalesce(is_negator(lead), F.lit(False)) | F.coalesce(
        (F.char_length(lead) == 1) & is_negator(lead2), F.lit(False)
    )
    k = (
        F.when(~modified, F.lit(1.0))
        .when(negated, 1.0 / F.col("p1_intensity"))
        .otherwise(F.col("p1_intensity"))
    )
    pol = F.least(F.greatest(F.col("polarity") * k, F.lit(-1.0)), F.lit(1.0))
    pol = F.when(negated, pol * -0.5).otherwise(pol)
    sub = F.least(F.col("subjectivity") * k, F.lit(1.0))
    scale = 10**TERM_DECIMALS
    pol6 = F.round(F.round(pol, TERM_DECIMALS) * scale, 0).cast("bigint")
    sub6 = F.round(F.round(sub, TERM_DECIMALS) * scale, 0).cast("bigint")
    return is_term, pol6, sub6


def term_values(posts: DataFrame, keys: list[str], lexicon: Lexicon) -> DataFrame:
    """Each term with its ``word`` and its values, scaled by 10^6."""
    rows = _term_rows(posts, keys, lexicon)
    is_term, pol6, sub6 = _term_values(rows)
    return rows.where(is_term).select(*keys, F.col("tok").alias("word"), pol6.alias("pol6"), sub6.alias("sub6"))


def term_sums(posts: DataFrame, keys: list[str], lexicon: Lexicon) -> DataFrame:
    """Per key: integer sums of term values (scaled by 10^6) and term count."""
    return term_values(posts, keys, lexicon).groupBy(*keys).agg(
        F.sum("pol6").alias("pol_sum"),
        F.sum("sub6").alias("sub_sum"),
        F.count(F.lit(1)).alias("terms"),
    )


def score_from_sums(sum_col: Column, terms: Column) -> Column:
    """Mean of 6-decimal term values, rounded to 4 decimals, 0.0 without terms."""
    shift = 10 ** (TERM_DECIMALS - SCORE_DECIMALS)
    q = div_round_half_away(sum_col, terms * shift) / float(10**SCORE_DECIMALS)
    return F.when(F.coalesce(terms, F.lit(0)) > 0, q).otherwise(F.lit(0.0))


def lexicon_scorer(lexicon: Lexicon) -> Scorer:
    """The default scorer: lexicon terms with intensifiers and negation."""

    def score(posts: DataFrame, keys: list[str]) -> DataFrame:
        sums = term_sums(posts, keys, lexicon)
        return sums.select(
            *keys,
            score_from_sums(F.col("pol_sum"), F.col("terms")).alias("polarity"),
            score_from_sums(F.col("sub_sum"), F.col("terms")).alias("subjectivity"),
        )

    return score


def add_scores(posts: DataFrame, keys: list[str], scorer: Scorer) -> DataFrame:
    """Attach ``polarity`` and ``subjectivity`` to every row of ``posts``.

    ``keys`` must identify rows uniquely.  A scorer may leave out rows it
    has nothing to say about (posts without terms); they score 0.0.
    """
    return join_scores(posts, keys, scorer(posts.select(*keys, "clean_text", "tokens"), keys))


def join_scores(posts: DataFrame, keys: list[str], scores: DataFrame) -> DataFrame:
    """Attach a scorer's result to the posts; those that it left out score 0.0."""
    # Scores are one small row per scored post and usually share the posts'
    # partitioning by key: hash them per partition instead of sorting both.
    return posts.join(scores.hint("shuffle_hash"), keys, "left").withColumns(
        {
            "polarity": F.coalesce(F.col("polarity"), F.lit(0.0)),
            "subjectivity": F.coalesce(F.col("subjectivity"), F.lit(0.0)),
        }
    )
