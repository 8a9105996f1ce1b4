"""Reference SQL (DuckDB) for the jobs, as composable CTE fragments.

Each fragment file holds comma-separated common table expressions; a final
file holds one ``SELECT``.  :func:`reference` joins a job's fragments into
one ``WITH`` query over the input tables, registered as views under their
table names.  The SQL states what a job returns in plain relational terms;
tests run it in DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from importlib.resources import files

RECORDS = ("checked_records",)
STORED_POSTS = (
    "checked_records",
    "lexicon_entries",
    "stored_posts",
    "score_text",
    "stored_posts_final",
)
POST_TEXTS = ("checked_records", "lexicon_entries", "stored_posts", "score_text")
LABELLED = ("lexicon_entries", "labelled_posts_to_score", "score_text", "labelled_predictions")
TWEETS = ("lexicon_entries", "rule_keywords", "tweets", "score_text", "tweet_pairs")
ENRICHED = ("checked_records", "lexicon_entries", "enrich_posts", "score_text")

# Job name -> (fragments, final select file).
QUERIES: dict[str, tuple[tuple[str, ...], str]] = {
    "post_count": (STORED_POSTS, "post_count"),
    "label_summary": (STORED_POSTS, "label_summary"),
    "label_summary_report": (STORED_POSTS, "label_summary"),
    "sentiment_by_window": (STORED_POSTS, "sentiment_by_window"),
    "daily_label_share": (STORED_POSTS, "daily_label_share"),
    "engagement_by_label": (STORED_POSTS, "engagement_by_label"),
    "author_label_summary": (STORED_POSTS, "author_label_summary"),
    "top_negative_authors": (STORED_POSTS, "top_negative_authors"),
    "filter_time_range": (STORED_POSTS, "filter_time_range"),
    "filter_label": (STORED_POSTS, "filter_label"),
    "preview_posts": (STORED_POSTS, "preview_posts"),
    "keyword_sentiment_summary": (STORED_POSTS + ("rule_keywords",), "keyword_sentiment_summary"),
    "hashtag_trends": (STORED_POSTS + ("rule_keywords", "hashtags"), "hashtag_trends"),
    "repeated_post_campaigns": (STORED_POSTS, "repeated_texts"),
    "explain_tone_change": (STORED_POSTS + ("week_words",), "tone_changes"),
    "message_format_changes": (RECORDS + ("objects",), "message_formats"),
    "tune_label_thresholds": (LABELLED, "threshold_grid"),
    "lexicon_review": (LABELLED, "lexicon_review"),
    "decode_messages": (RECORDS, "decode_messages"),
    "parse_messages": (RECORDS, "parse_messages"),
    "parse_event_time": (RECORDS, "parse_event_time"),
    "check_posts": (RECORDS, "check_posts"),
    "quarantine_messages": (RECORDS, "quarantine_messages"),
    "dedupe_posts": (POST_TEXTS, "dedupe_posts"),
    "duplicate_post_ids": (RECORDS, "duplicate_post_ids"),
    "late_arrivals": (RECORDS, "late_arrivals"),
    "format_event_time": (RECORDS, "format_event_time"),
    "reject_reason_counts": (RECORDS, "reject_reason_counts"),
    "reject_reasons_by_partition": (RECORDS, "reject_reasons_by_partition"),
    "label_drift": (STORED_POSTS, "label_drift"),
    "author_daily_activity": (STORED_POSTS, "author_daily_activity"),
    "ingest_throughput_by_hour": (POST_TEXTS, "ingest_throughput_by_hour"),
    "strip_urls": (POST_TEXTS, "strip_urls"),
    "strip_mentions": (POST_TEXTS, "strip_mentions"),
    "strip_hash_marks": (POST_TEXTS, "strip_hash_marks"),
    "strip_symbols": (POST_TEXTS, "strip_symbols"),
    "normalize_space_case": (POST_TEXTS, "normalize_space_case"),
    "clean_text": (POST_TEXTS, "clean_text"),
    "tokenize": (POST_TEXTS, "tokenize"),
    "lexicon_entries": (("lexicon_entries",), "lexicon_entries_final"),
    "score_posts": (POST_TEXTS, "score_posts"),
    "classify_polarity": (POST_TEXTS, "classify_polarity"),
    "enrich_posts": (ENRICHED, "enrich_posts_final"),
    "label_accuracy": (LABELLED, "label_accuracy"),
    "accuracy_gate": (LABELLED, "accuracy_gate"),
    "misclassified": (LABELLED, "misclassified"),
    "evaluation_sample": (LABELLED, "evaluation_sample"),
    "error_examples": (LABELLED, "error_examples"),
    "label_confusion": (LABELLED, "label_confusion"),
    "label_precision_recall": (LABELLED, "label_precision_recall"),
    "validate_sentiment_accuracy": (LABELLED, "validate_sentiment_accuracy"),
    "ml_tokenize": ((), "ml_tokenize"),
    "normalize_tweets": (TWEETS, "normalize_tweets"),
    "track_keywords": (TWEETS, "track_keywords"),
    "cap_posts": (TWEETS, "cap_posts"),
    "tracked_tweet_sentiment": (TWEETS, "tracked_tweet_sentiment"),
}


def fragment(name: str) -> str:
    text = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip()


def compose(fragments: tuple[str, ...], final_select: str) -> str:
    """``WITH <fragments> <final_select>``; no fragments gives the select."""
    if not fragments:
        return final_select
    body = ",\n".join(fragment(f) for f in fragments)
    return f"WITH {body}\n{final_select}"


def reference(name: str) -> str:
    """The reference SQL of a job, by job name."""
    fragments, final = QUERIES[name]
    return compose(fragments, fragment(final))


def over_stored_posts(final_select: str) -> str:
    """A query over the CTE ``stored_posts``."""
    return compose(STORED_POSTS, final_select)
