"""Runnable jobs: each takes a session and a folder of input tables.

Every job reads the tables it needs from ``data_dir`` and returns a
DataFrame.  Jobs that store results (the posts table, its quarantine,
exports, layouts, models) write them under the shared folder named by
``spark.checkpoint.dir``; report jobs read the stored posts table and run
the backfill first when it does not exist yet.

Input tables: ``post_messages`` (raw topic records), ``labelled_posts``
(hand-labelled posts), ``tweets`` (live-client deliveries), ``lexicon`` and
``track_rules``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from posttone.functions import text as text_fns
from posttone.functions.labels import classify_polarity
from posttone.ml import comparison
from posttone.ml import features as ml_features
from posttone.ml import model as ml_model
from posttone.operators.custom import word_balance_scorer
from posttone.operators.dedupe import dedupe_posts as dedupe_accepted
from posttone.operators.dedupe import duplicate_post_ids as duplicates_of
from posttone.operators.enrich import add_text_features, enrich, prepare
from posttone.operators.lexicon import lexicon_entries as prepare_entries
from posttone.operators.parse import decode_messages as decode_records
from posttone.operators.scoring import add_scores
from posttone.operators.tracking import normalize_tweets as normalize_deliveries
from posttone.plans import discovery, evaluation, formats, layout, records, reports, thresholds, tone, tweets
from posttone.plans.context import Dataset
from posttone.plans.corrections import purge_authors, recover_text_ids
from posttone.plans.incremental import GrowingPosts, before
from posttone.plans.ingest import IngestResult, checked_records, ingest_messages, rejected_records
from posttone.plans.publish import labelled_messages, publish
from posttone.schemas import POST_COLUMNS
from posttone.sources import jdbc, jsonl
from posttone.sources.store import (
    KeyedTable,
    LayeredTable,
    only_writer,
    path_exists,
    posts_table,
    quarantine_table,
)
from posttone.sources.tables import LABELLED_POSTS, LEXICON, POST_MESSAGES, TRACK_RULES, TWEETS

LOG = logging.getLogger(__name__)

UTC = dt.timezone.utc
MERGE_CUTOFF = dt.datetime(2025, 5, 1, tzinfo=UTC)
RANGE_LO = dt.datetime(2025, 4, 1, tzinfo=UTC)
RANGE_HI = dt.datetime(2025, 4, 8, tzinfo=UTC)


def backfill(ds: Dataset) -> IngestResult:
    """Ingest the records of the dataset's topic table that aren't stored yet."""
    return ds.posts().ingest(ds.messages(), ds.scorer())


def stored_posts(ds: Dataset) -> DataFrame:
    """The stored posts of the records as they are now.

    Records that arrived since the last job are appended first; jobs that run at
    the same time wait for a single update.
    """
    return up_to_date(ds).read()


def up_to_date(ds: Dataset) -> GrowingPosts:
    store = ds.posts()
    done = f"{store.path}/read-{ds.version(POST_MESSAGES)}"
    if not path_exists(ds.spark, done):
        with only_writer(ds.spark, done):
            if not path_exists(ds.spark, done):
                backfill(ds)
                ds.spark.range(1).coalesce(1).write.parquet(done)
    return store


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_posts(Dataset(spark, data_dir))


def materialized(ds: Dataset, name: str, shared: DataFrame, build) -> DataFrame:
    """Write ``build(shared)`` under the run folder and return it read back.

    ``shared`` feeds several branches of the result (for example the posts
    and the scores joined back to them); it is persisted for the write so it
    is computed once, and released before returning.
    """
    path = ds.fresh_out(name)
    kept = shared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        build(kept).write.parquet(path)
    finally:
        kept.unpersist()
    return ds.spark.read.parquet(path)


# ------------------------------------------------------------ topic records


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value bytes as a UTF-8 string, with its topic position."""
    return decode_records(Dataset(spark, data_dir).messages())


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record parsed against the six-field wire schema."""
    return records.parsed_view(Dataset(spark, data_dir).messages())


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's wire timestamp parsed to a UTC instant (null if invalid)."""
    return records.event_times(Dataset(spark, data_dir).messages())


def check_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's first broken store constraint, or null when accepted."""
    return records.reject_reasons(Dataset(spark, data_dir).messages())


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected records to the quarantine table and read it back."""
    ds = Dataset(spark, data_dir)
    quarantine = ds.posts().quarantine
    quarantine.append_unseen(rejected_records(checked_records(ds.messages())))
    return quarantine.read()


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest accepted record per id, with the number of distinct copies."""
    rows = checked_records(Dataset(spark, data_dir).messages())
    return dedupe_accepted(rows.where(F.col("reject_reason").isNull()))


def duplicate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids carried by several accepted records: resends versus conflicts."""
    rows = checked_records(Dataset(spark, data_dir).messages())
    return duplicates_of(rows.where(F.col("reject_reason").isNull()))


def enrich_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct accepted record enriched, without deduplication by id."""
    ds = Dataset(spark, data_dir)
    accepted = records.accepted_distinct(
        ds.messages(),
        ["id", "text", "username", "timestamp", "like_count", "retweet_count"],
    )
    scorer = ds.scorer()
    return materialized(
        ds,
        "enriched",
        prepare(accepted),
        lambda rows: enrich(rows, ["kpartition", "koffset"], scorer, prepared=True),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted records that reached the topic more than an hour after their
    own event time, to size stream watermarks.
    """
    return records.late_arrivals(Dataset(spark, data_dir).messages(), 3600.0)


def lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of arrival delay (broker time minus event
    time), to choose a watermark.
    """
    return records.lateness_quantiles(Dataset(spark, data_dir).messages())


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event times of accepted records formatted as UTC wire strings with six
    fraction digits and a Z.
    """
    return records.formatted_event_times(Dataset(spark, data_dir).messages())


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct topic records per outcome (accepted or a reject reason) and
    their share, to watch feed quality.
    """
    return records.reject_reason_counts(Dataset(spark, data_dir).messages())


def reject_reasons_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts per topic partition, to find where bad input comes from."""
    return records.reject_reasons_by_partition(Dataset(spark, data_dir).messages())


def message_format_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and types as producers sent them, with their first and last record."""
    return formats.message_formats(Dataset(spark, data_dir).messages())


# ----------------------------------------------------------- text functions


def _post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.post_texts(Dataset(spark, data_dir).messages())


def strip_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post's text with every web address replaced by one space
    (first cleaning pass).
    """
    t = _post_texts(spark, data_dir)
    return t.select("id", text_fns.strip_urls("text").alias("stripped"))


def strip_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post's text with every @mention replaced by one space
    (second cleaning pass).
    """
    t = _post_texts(spark, data_dir)
    return t.select("id", text_fns.strip_mentions("text").alias("stripped"))


def strip_hash_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post's text with each '#' replaced by a space, the tag word kept."""
    t = _post_texts(spark, data_dir)
    return t.select("id", text_fns.strip_hash_marks("text").alias("stripped"))


def strip_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post's text with every character outside ASCII letters,
    digits, white space and ' replaced by a space.
    """
    t = _post_texts(spark, data_dir)
    return t.select("id", text_fns.strip_symbols("text").alias("stripped"))


def normalize_space_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post's text with white-space runs collapsed, trimmed and
    lower-cased.
    """
    t = _post_texts(spark, data_dir)
    return t.select("id", text_fns.normalize_space_case("text").alias("normalized"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post's cleaned text, as scoring sees it."""
    t = _post_texts(spark, data_dir)
    return t.select("id", text_fns.clean_text("text").alias("clean_text"))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored post's tokens: its cleaned text split at spaces, order and
    repeats kept.
    """
    t = _post_texts(spark, data_dir)
    return t.select("id", text_fns.tokenize(text_fns.clean_text("text")).alias("tokens"))


def lexicon_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scoring lexicon, one entry per normalized word."""
    return prepare_entries(Dataset(spark, data_dir).table(LEXICON))


def _scored_texts(spark: SparkSession, data_dir: str, name: str, columns) -> DataFrame:
    """Score each stored post's text; the deduplicated, cleaned posts are
    kept for the write so the dedupe and cleaning run once."""
    ds = Dataset(spark, data_dir)
    featured = add_text_features(records.post_texts(ds.messages()))
    scorer = ds.scorer()
    return materialized(
        ds, name, featured, lambda posts: columns(add_scores(posts, ["id"], scorer))
    )


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity and subjectivity of each stored post's tokens."""
    return _scored_texts(
        spark, data_dir, "scores", lambda df: df.select("id", "polarity", "subjectivity")
    )


def classify_polarity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's rounded polarity and its label."""
    return _scored_texts(
        spark,
        data_dir,
        "labels",
        lambda df: df.select("id", "polarity", classify_polarity("polarity").alias("label")),
    )


# ---------------------------------------------------------------- ingestion


def batch_ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored posts from raw records; a rerun appends nothing."""
    ds = Dataset(spark, data_dir)
    backfill(ds)
    return ds.posts().read()


def merge_new_posts(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Upsert: given the posts stored from records before ``cutoff``, append
    the later records' posts whose ids are not stored yet.

    The store of records before the cutoff is written once per dataset and
    cutoff and then only read; each run appends to a layer of its own and
    returns exactly the rows it appended, so the result does not depend on
    earlier runs and applying the same batch again appends nothing.
    """
    ds = Dataset(spark, data_dir)
    base_dir = ds.out("merge-base", ds.version(POST_MESSAGES), cutoff.strftime("%Y%m%dT%H%M%S"))
    base = posts_table(spark, f"{base_dir}/posts")
    base_quarantine = quarantine_table(spark, f"{base_dir}/quarantine")
    messages = ds.messages()
    before = F.col("broker_time") < F.lit(cutoff)
    if not base.complete():
        with only_writer(spark, f"{base.path}-backfill"):
            if not base.complete():
                ingest_messages(messages.where(before), ds.scorer(), base, base_quarantine)
    run_dir = ds.fresh_out("merge")
    store = LayeredTable(base, posts_table(spark, f"{run_dir}/posts"))
    quarantine = LayeredTable(base_quarantine, quarantine_table(spark, f"{run_dir}/quarantine"))
    ingest_messages(messages.where(~before), ds.scorer(), store, quarantine)
    return store.top.read()


def incremental_ingest_posts(spark: SparkSession, data_dir: str, cutoff: dt.datetime = MERGE_CUTOFF) -> DataFrame:
    """Fill one table in two scheduled runs: what the topic held at ``cutoff``,
    then all of it.  Each post has its event date and the run that stored it."""
    ds = Dataset(spark, data_dir)
    store = GrowingPosts(spark, ds.fresh_out("incremental"))
    messages = ds.messages()
    for met in (before(messages, cutoff), messages):
        store.ingest(met, ds.scorer())
    store.merge_files()
    return store.table.read().select(*POST_COLUMNS, "event_date", "run")


def purge_author_posts(
    spark: SparkSession, data_dir: str, authors: tuple[str, ...] = ("flashdeal_alerts",)
) -> DataFrame:
    """Delete what is stored of some authors from a copy of the stored posts."""
    ds = Dataset(spark, data_dir)
    posts, quarantine = _copies(ds, "purged")
    purge_authors(posts, quarantine, ds.table(POST_MESSAGES), authors)
    return posts.read()


def recover_quarantined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save quarantined records whose id came as text; returns the posts stored.

    They go to a layer of their own over the stored posts, which stay as they are.
    """
    ds = Dataset(spark, data_dir)
    folder = ds.fresh_out("recovered")
    quarantine = quarantine_table(spark, f"{folder}/quarantine")
    base = up_to_date(ds)
    quarantine.append_unseen(base.quarantine.read())
    posts = LayeredTable(base.table, posts_table(spark, f"{folder}/posts"))
    recover_text_ids(posts, quarantine, ds.scorer())
    return posts.top.read()


def _copies(ds: Dataset, name: str) -> tuple[KeyedTable, KeyedTable]:
    """The stored posts and their quarantine, copied for a job that changes them."""
    store, folder = up_to_date(ds), ds.fresh_out(name)
    posts, quarantine = posts_table(ds.spark, f"{folder}/posts"), quarantine_table(ds.spark, f"{folder}/quarantine")
    posts.append_unseen(store.read())
    quarantine.append_unseen(store.quarantine.read())
    return posts, quarantine


# ------------------------------------------------------------------ reports


def post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of posts in the stored table."""
    return reports.post_count(_posts(spark, data_dir))


def label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: stored posts and their exact mean polarity to four decimals."""
    return reports.label_summary(_posts(spark, data_dir))


def label_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the label summary as the SQL view ``post_summary``."""
    reports.register_summary_view(_posts(spark, data_dir), "post_summary")
    return spark.sql("SELECT label, total, avg_polarity FROM post_summary")


def sentiment_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label summary per one-hour event-time window, for trend charts."""
    return reports.sentiment_by_window(_posts(spark, data_dir), "1 hour")


def daily_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and label: posts, share of the day and mean polarity."""
    return reports.daily_label_share(_posts(spark, data_dir))


def engagement_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: posts, posts with counts, and mean likes and reposts."""
    return reports.engagement_by_label(_posts(spark, data_dir))


def author_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts per label and exact mean polarity."""
    return reports.author_label_summary(_posts(spark, data_dir))


def top_negative_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten authors with most negative posts, for moderation follow-up."""
    return reports.top_negative_authors(_posts(spark, data_dir), 10)


def approx_distinct_authors_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct authors per label, cheap at any scale."""
    return reports.approx_distinct_authors_by_label(_posts(spark, data_dir))


def polarity_quantiles_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate polarity quartiles per label."""
    return reports.polarity_quantiles_by_label(_posts(spark, data_dir))


def author_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author and day: posts, label counts and share of the day's posts."""
    return reports.author_daily_activity(_posts(spark, data_dir))


def ingest_throughput_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour: records read, accepted, rejected and posts stored."""
    ds = Dataset(spark, data_dir)
    messages = ds.messages()
    return records.ingest_throughput_by_hour(messages, records.first_post_hours(messages))


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily label shares against their trailing seven-day mean."""
    return reports.label_drift(_posts(spark, data_dir), 7)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts with event time in [2025-04-01, 2025-04-08) UTC."""
    dated = up_to_date(Dataset(spark, data_dir)).table.read()
    return reports.filter_time_range(layout.time_range_on_layout(dated, RANGE_LO, RANGE_HI), RANGE_LO, RANGE_HI)


def filter_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts labelled negative."""
    return reports.filter_label(_posts(spark, data_dir), ("negative",))


def preview_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stored posts with least id: clean text, tokens and label."""
    return reports.preview_posts(_posts(spark, data_dir), 10)


def keyword_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label summary of stored posts per active tracking rule."""
    ds = Dataset(spark, data_dir)
    return tweets.keyword_sentiment_summary(stored_posts(ds), ds.table(TRACK_RULES))


def hashtag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts, authors and tone per UTC day and hashtag, and whether a rule tracks it."""
    ds = Dataset(spark, data_dir)
    return discovery.hashtag_trends(stored_posts(ds), ds.table(TRACK_RULES))


def explain_tone_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words behind each week's change in mean polarity."""
    ds = Dataset(spark, data_dir)
    return tone.tone_changes(stored_posts(ds), ds.lexicon())


def repeated_post_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts posted again and again, who posts them and how they move the mean polarity."""
    return discovery.repeated_texts(_posts(spark, data_dir))


# ------------------------------------------------------- layouts and sinks


def posts_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored posts partitioned by event date; read them back."""
    ds = Dataset(spark, data_dir)
    path = ds.fresh_out("layout")
    layout.write_layout(stored_posts(ds), path)
    return layout.read_layout(spark, path)


def export_posts_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored posts as JSON Lines; read the folder back."""
    ds = Dataset(spark, data_dir)
    path = ds.fresh_out("export")
    jsonl.write_posts_jsonl(stored_posts(ds), path)
    return jsonl.read_posts_jsonl(spark, path).drop(jsonl.CORRUPT_LINE)


def jdbc_append_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored posts to an embedded database table, twice.

    The second append adds nothing.  The embedded database lives in this
    process only; point ``JdbcTarget`` at a shared server in production.
    """
    ds = Dataset(spark, data_dir)
    target = jdbc.embedded(ds.fresh_out("jdbc"))
    posts = stored_posts(ds)
    jdbc.append_posts(posts, target)
    jdbc.append_posts(posts, target)
    return jdbc.read_posts(spark, target, target.num_partitions)


# --------------------------------------------------------------- evaluation


def _predicted(spark: SparkSession, data_dir: str, sample: int = 0) -> DataFrame:
    """Labelled posts (all, or the first ``sample`` by id) with the pipeline's
    label, staged once under the run folder for the reports built on them."""
    ds = Dataset(spark, data_dir)
    rows = evaluation.evaluation_sample(ds.table(LABELLED_POSTS), sample)
    scorer = ds.scorer()
    return materialized(
        ds, "predicted", rows, lambda posts: evaluation.predict_labels(posts, scorer)
    )


def label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of labelled posts whose pipeline label equals the hand label."""
    return evaluation.label_accuracy(_predicted(spark, data_dir))


def accuracy_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether label accuracy meets the 0.70 target (inclusive)."""
    return evaluation.accuracy_gate(label_accuracy(spark, data_dir), 0.70)


def tune_label_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of polarity thresholds rated by hand labels; logs the best one."""
    ds = Dataset(spark, data_dir)
    path = ds.fresh_out("thresholds")
    thresholds.threshold_grid(ds.table(LABELLED_POSTS), ds.scorer()).write.parquet(path)
    found = spark.read.parquet(path)
    LOG.info("best thresholds: %s", thresholds.best_thresholds(found).first())
    return found


def misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts whose pipeline label differs from the hand label."""
    return evaluation.misclassified(_predicted(spark, data_dir))


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (hand label, pipeline label) pairs."""
    return evaluation.label_confusion(_predicted(spark, data_dir))


def label_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of the pipeline per label."""
    return evaluation.label_precision_recall(_predicted(spark, data_dir))


def lexicon_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the lexicon lacks, or scores against their use in labelled posts."""
    ds = Dataset(spark, data_dir)
    return discovery.lexicon_review(ds.table(LABELLED_POSTS), ds.lexicon().entries)


def evaluation_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 5,000 labelled posts by id (not a random sample)."""
    labelled = Dataset(spark, data_dir).table(LABELLED_POSTS)
    return evaluation.evaluation_sample(labelled, 5000).select(
        "post_id", "text", "expected_label"
    )


def error_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten misclassified posts of the evaluation sample."""
    return evaluation.error_examples(_predicted(spark, data_dir, 5000))


def validate_sentiment_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first 5,000 labelled posts; report accuracy and the gate.

    The labelled posts are read through the fixed seven-field schema, as
    they arrive in JSON Lines.
    """
    ds = Dataset(spark, data_dir)
    labelled = _labelled_with_fixed_schema(ds.table(LABELLED_POSTS))
    sample = evaluation.evaluation_sample(labelled, 5000)
    scorer = ds.scorer()
    predicted = materialized(
        ds, "validated", sample, lambda posts: evaluation.predict_labels(posts, scorer)
    )
    evaluation.log_examples(evaluation.error_examples(predicted))
    return evaluation.gate_report(predicted)


def _labelled_with_fixed_schema(labelled: DataFrame) -> DataFrame:
    return labelled.select(
        F.col("post_id").cast("bigint").alias("post_id"),
        F.col("text").cast("string").alias("text"),
        F.col("user").cast("string").alias("user"),
        F.col("timestamp").cast("string").alias("timestamp"),
        F.col("like_count").cast("bigint").alias("like_count"),
        F.col("retweet_count").cast("bigint").alias("retweet_count"),
        F.col("expected_label").cast("string").alias("expected_label"),
    )


def read_labelled_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled posts as JSON Lines and read them back, fixed schema."""
    ds = Dataset(spark, data_dir)
    path = ds.fresh_out("labelled-jsonl")
    jsonl.write_labelled_jsonl(ds.table(LABELLED_POSTS), path)
    return jsonl.read_labelled_jsonl(spark, path).drop(jsonl.CORRUPT_LINE)


def publish_labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish labelled posts offline as text records; return the messages."""
    ds = Dataset(spark, data_dir)
    messages = labelled_messages(ds.table(LABELLED_POSTS))
    publish(messages.select("key", "value"), folder=ds.fresh_out("published"))
    return messages.select("id", "value")


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish labelled posts offline and report sent, failed and rate."""
    ds = Dataset(spark, data_dir)
    messages = labelled_messages(ds.table(LABELLED_POSTS))
    report = publish(messages.select("key", "value"), folder=ds.fresh_out("published"))
    return spark.createDataFrame(
        [(report.sent, report.failed, report.seconds, report.rate)],
        "sent bigint, failed bigint, seconds double, rate double",
    )


# ------------------------------------------------------------------- tweets


def normalize_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery as a wire post, redeliveries included."""
    return normalize_deliveries(Dataset(spark, data_dir).table(TWEETS))


def track_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tweet, rule) pairs where a tweet's tokens contain a keyword of an
    active rule.
    """
    ds = Dataset(spark, data_dir)
    posts = tweets.delivered_posts(ds.table(TWEETS))
    return tweets.tracked_pairs(posts, ds.table(TRACK_RULES))


def cap_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1,000 delivered tweets by arrival, for a capped ingestion."""
    posts = tweets.delivered_posts(Dataset(spark, data_dir).table(TWEETS))
    return tweets.capped_ids(posts, 1000)


def ingest_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked, capped tweets as wire messages, published offline."""
    ds = Dataset(spark, data_dir)
    rules = ds.table(TRACK_RULES)
    stored = materialized(
        ds,
        "tweets-published",
        tweets.delivered_posts(ds.table(TWEETS)),
        lambda posts: tweets.publishable(posts, rules, 1000),
    )
    messages = stored.select(F.lit(None).cast("string").alias("key"), "value")
    report = publish(messages, folder=ds.fresh_out("tweet-messages"))
    LOG.info("published %d tweets, %d failed, %.1f/s", report.sent, report.failed, report.rate)
    return stored


def tracked_tweet_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label summary of delivered tweets per active tracking rule."""
    ds = Dataset(spark, data_dir)
    delivered = tweets.delivered_posts(ds.table(TWEETS)).select("id", "text")
    rules, scorer = ds.table(TRACK_RULES), ds.scorer()
    return materialized(
        ds,
        "tracked-tweet-sentiment",
        delivered,
        lambda posts: tweets.tracked_post_sentiment(posts, rules, scorer),
    )


# ----------------------------------------------------------------------- ML


def ml_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each labelled post as the classifier's tokenizer splits them."""
    return ml_features.ml_words(Dataset(spark, data_dir).table(LABELLED_POSTS))


def ml_hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts (10,000 buckets) of each labelled post."""
    words = ml_features.ml_words(Dataset(spark, data_dir).table(LABELLED_POSTS))
    return ml_features.hashed_counts(words)


def ml_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts weighted by inverse document frequency."""
    labelled = Dataset(spark, data_dir).table(LABELLED_POSTS)
    words = ml_features.ml_words(labelled)
    posts = labelled.where(F.col("text").isNotNull()).count()
    return ml_features.idf_weights(ml_features.hashed_counts(words), posts)


def saved_model_path(ds: Dataset) -> str:
    """The saved classifier of the labelled posts as they are now.

    A save that broke off leaves no last stage; a new model then takes a
    folder of its own.
    """
    folder = ds.out("model", ds.version(LABELLED_POSTS))
    with only_writer(ds.spark, folder):
        attempt = 0
        while path_exists(ds.spark, f"{folder}/{attempt}"):
            if path_exists(ds.spark, f"{folder}/{attempt}-saved"):
                return f"{folder}/{attempt}"
            attempt += 1
        path = f"{folder}/{attempt}"
        ml_model.save(ml_model.fit(ds.table(LABELLED_POSTS)), path)
        ds.spark.range(1).write.parquet(f"{path}-saved")
    return path


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the classifier, save it, reload it and label every post with text."""
    ds = Dataset(spark, data_dir)
    labelled = ds.table(LABELLED_POSTS)
    path = ds.fresh_out("model")
    ml_model.save(ml_model.fit(labelled), path)
    reloaded = ml_model.load(path)
    predicted = ml_model.predict(reloaded, labelled, "post_id")
    ml_model.log_training_accuracy(predicted, labelled)
    return predicted


def predict_posts_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved classifier's label for every stored post."""
    ds = Dataset(spark, data_dir)
    model = ml_model.load(saved_model_path(ds))
    return ml_model.predict(model, stored_posts(ds), "id")


def validate_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved classifier's accuracy on labelled posts against the 0.70 target."""
    ds = Dataset(spark, data_dir)
    model = ml_model.load(saved_model_path(ds))
    labelled = ds.table(LABELLED_POSTS)
    predicted = ml_model.predict(model, labelled, "post_id").join(
        labelled.select("post_id", "expected_label"), "post_id"
    )
    rows = predicted.withColumnRenamed("predicted_label", "label")
    acc = evaluation.label_accuracy(rows)
    return acc.select(
        "total", "correct", "accuracy", (F.col("accuracy") >= 0.70).alias("passed")
    )


def model_lexicon_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lexicon label, how often the classifier agrees with it."""
    ds = Dataset(spark, data_dir)
    posts = stored_posts(ds)
    model = ml_model.load(saved_model_path(ds))
    predicted = ml_model.predict(model, posts, "id")
    joined = posts.select("id", "label").join(predicted, "id", "left")
    agg = joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("predicted_label") == F.col("label")).alias("agree"),
    )
    return agg.withColumn("agree_share", F.col("agree") / F.col("posts"))


def compare_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both scorers' accuracy per hand label, the classifier's on unseen texts."""
    ds = Dataset(spark, data_dir)
    path = ds.fresh_out("comparison")
    comparison.compare_scorers(ds.table(LABELLED_POSTS), ds.scorer()).write.parquet(path)
    found = spark.read.parquet(path)
    LOG.info("more accurate: %s", comparison.better_scorer(found))
    return found


# -------------------------------------------------------------- extensions


def custom_scorer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with a user-supplied scorer; report the label summary.

    The example scorer counts positive and negative lexicon words; parsing,
    cleaning, storage and reports are unchanged.
    """
    ds = Dataset(spark, data_dir)
    folder = ds.fresh_out("custom-scorer")
    store = posts_table(spark, f"{folder}/posts")
    quarantine = quarantine_table(spark, f"{folder}/quarantine")
    scorer = word_balance_scorer(ds.lexicon())
    ingest_messages(ds.messages(), scorer, store, quarantine)
    return reports.label_summary(store.read())

