"""Enrichment: parsed post fields to the stored post columns.

``enrich`` adds event time, clean text, tokens, scores and label to a
DataFrame of parsed posts.  The derived columns depend only on ``text``
(and the lexicon), so equal texts get equal values and a batch table and a
stream micro-batch enrich identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posttone.functions.labels import classify_polarity
from posttone.functions.text import clean_text, tokenize
from posttone.functions.time import parse_event_time
from posttone.operators.scoring import Scorer, add_scores
from posttone.schemas import POST_COLUMNS

ENRICHED_COLUMNS = POST_COLUMNS[:-1]


def add_text_features(posts: DataFrame, text: str = "text") -> DataFrame:
    """Add ``clean_text`` and ``tokens`` computed from ``text``."""
    with_clean = posts.withColumn("clean_text", clean_text(F.col(text)))
    return with_clean.withColumn("tokens", tokenize(F.col("clean_text")))


def label_featured(featured: DataFrame, keys: list[str], scorer: Scorer) -> DataFrame:
    """Add scores and ``label`` to rows that already have clean text and tokens."""
    scored = add_scores(featured, keys, scorer)
    return scored.withColumn("label", classify_polarity(F.col("polarity")))


def label_text(posts: DataFrame, keys: list[str], scorer: Scorer, text: str = "text") -> DataFrame:
    """Add clean text, tokens, scores and ``label`` to rows unique on ``keys``."""
    return label_featured(add_text_features(posts, text), keys, scorer)


def prepare(parsed: DataFrame) -> DataFrame:
    """Parsed wire fields with event time and clean text added.

    What costs most of the enrichment and does not need the lexicon; callers
    that persist posts before scoring persist this, so the cleaning runs
    once for the posts and the scores joined back to them.  Tokens take several
    times the room of the clean text and are quickly split from it.
    """
    timed = parsed.withColumn("timestamp", parse_event_time(F.col("timestamp")))
    return timed.withColumn("clean_text", clean_text(F.col("text")))


def pack_tokens(posts: DataFrame) -> DataFrame:
    """Posts to be shuffled or sorted, without tokens that their clean text gives again.

    :func:`unpack_tokens` puts them back.
    """
    split = tokenize(F.col("clean_text")).eqNullSafe(F.col("tokens"))
    return posts.withColumns({"_split": split, "tokens": F.when(~split, F.col("tokens"))})


def unpack_tokens(packed: DataFrame) -> DataFrame:
    tokens = F.when(F.col("_split"), tokenize(F.col("clean_text"))).otherwise(F.col("tokens"))
    return packed.withColumn("tokens", tokens).drop("_split")


def enrich(parsed: DataFrame, keys: list[str], scorer: Scorer, prepared: bool = False) -> DataFrame:
    """Parsed wire fields (``timestamp`` still the raw string) to enriched rows.

    Keeps ``keys`` first, then the eleven enriched columns.  With
    ``prepared``, the input already went through :func:`prepare`.
    """
    ready = parsed if prepared else prepare(parsed)
    labelled = label_featured(ready.withColumn("tokens", tokenize(F.col("clean_text"))), keys, scorer)
    extra = [k for k in keys if k not in ENRICHED_COLUMNS]
    return labelled.select(*extra, *ENRICHED_COLUMNS)
