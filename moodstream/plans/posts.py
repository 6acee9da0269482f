"""Batch jobs over the landed post table.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame. The
lexicon scorer is applied as column expressions, so scans prune to the needed
columns, the language test reaches the Parquet scan, and aggregations use
partial (map-side) aggregation before their single shuffle; a hot author or
text is pre-aggregated in every task and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.functions import text as tx
from moodstream.functions.hashing import keyed_bucket
from moodstream.functions.labels import NEGATIVE, NEUTRAL, NOT_UNDERSTOOD, POSITIVE
from moodstream.functions.timeutil import seconds_between, utc_day, utc_hour
from moodstream.operators import filters, scoring
from moodstream.operators.features import english_stop_words
from moodstream.operators.ranking import top_k, top_k_per_group
from moodstream.operators.tracks import match_tracks
from moodstream.plans.common import lexicon, posts
from moodstream.sources.tables import read_table

# Sketch sizes of the approximate jobs: theta sketch nominal entries (log2;
# exact up to 16,384 distinct values per group, about 0.8% relative standard
# error beyond), quantile sketch accuracy (rank error about 1/accuracy), and
# the number of items the frequent-items sketch tracks.
DISTINCT_LG_ENTRIES = 14
QUANTILE_ACCURACY = 10_000
TOP_K_TRACKED = 20_000


def _english_scored(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    df = filters.language_filter(posts(spark, tables_dir).select(*cols, "lang", "text"))
    return scoring.score_posts(df, lexicon(spark, tables_dir))


def _happy_scored(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    df = posts(spark, tables_dir).select(*cols, "lang", "text")
    df = filters.keyword_filter(filters.language_filter(df))
    return scoring.label_only(df, lexicon(spark, tables_dir))


def happy_sentiment_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How English posts that mention "happy" divide by sentiment label."""
    scored = _happy_scored(spark, tables_dir)
    return scored.groupBy("label").agg(F.count("*").alias("posts"))


def language_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts tagged exactly ``en`` by the source."""
    df = posts(spark, tables_dir).select("post_id", "received_at", "lang")
    return filters.language_filter(df)


def keyword_filter(spark: SparkSession, tables_dir: str, keywords: list[str] | None = None) -> DataFrame:
    """Posts whose text has a keyword (default ``happy``) as a whole word, any case."""
    df = posts(spark, tables_dir).select("post_id", "received_at", "text")
    return filters.keyword_filter(df, keywords)


def sentence_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sentence of every post, with its UTF-16 length."""
    df = posts(spark, tables_dir).select("post_id", "received_at", "text")
    return scoring.split_rows(df, ["post_id", "received_at"])


def sentence_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sentence of every post, with its lexicon class 0..4."""
    df = posts(spark, tables_dir).select("post_id", "received_at", "text")
    return scoring.sentence_rows(df, lexicon(spark, tables_dir), ["post_id", "received_at"])


def post_sentiment_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main, average and weighted class and the label of every post."""
    df = posts(spark, tables_dir).select("post_id", "received_at", "text")
    scored = scoring.score_posts(df, lexicon(spark, tables_dir))
    return scored.select("post_id", "received_at", "main_class", "average", "weighted", "label")


def label_distribution_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per (language tag, label), all languages."""
    df = posts(spark, tables_dir).select("lang", "text")
    scored = scoring.label_only(df, lexicon(spark, tables_dir))
    return scored.groupBy("lang", "label").agg(F.count("*").alias("posts"))


def _label_counts() -> list:
    return [F.count_if(F.col("label") == F.lit(v)).alias(v.lower()) for v in
            (NEGATIVE, NEUTRAL, POSITIVE, NOT_UNDERSTOOD)]


def hourly_sentiment_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour of creation: English posts per label and mean weighted score."""
    scored = _english_scored(spark, tables_dir, "created_at")
    return (scored.groupBy(utc_hour("created_at").alias("hour"))
            .agg(F.count("*").alias("posts"), *_label_counts(),
                 F.avg(F.when(F.col("main_class") >= 0, F.col("weighted"))).alias("avg_weighted")))


def user_sentiment_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: posts, scored posts, negative and positive posts, mean weighted score."""
    df = posts(spark, tables_dir).select("user_id", "text")
    scored = scoring.score_posts(df, lexicon(spark, tables_dir))
    has = F.col("main_class") >= 0
    return (scored.groupBy("user_id")
            .agg(F.count("*").alias("posts"), F.count_if(has).alias("scored"),
                 F.count_if(F.col("label") == NEGATIVE).alias("negative"),
                 F.count_if(F.col("label") == POSITIVE).alias("positive"),
                 F.avg(F.when(has, F.col("weighted"))).alias("avg_weighted")))


def top_posting_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k authors with the most post records and their share of all records."""
    df = posts(spark, tables_dir).select("user_id")
    per_user = df.groupBy("user_id").agg(F.count("*").alias("posts"))
    top = top_k(per_user, k, [F.col("posts").desc(), F.col("user_id").asc()])
    # The total is a scalar subquery over the per-user counts, which reuses
    # their shuffle instead of scanning the posts again.
    total = per_user.agg(F.sum("posts")).scalar()
    return top.select("rank", "user_id", "posts", (F.col("posts") / total).alias("share"))


def top_negative_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k authors with the most negative English posts."""
    # The label is tested inside the aggregate: a filter on it would repeat the scorer.
    negative = F.count_if(F.col("label") == NEGATIVE)
    per_user = (_english_scored(spark, tables_dir, "user_id").groupBy("user_id")
                .agg(negative.alias("negative_posts")).where(F.col("negative_posts") > 0))
    return top_k(per_user, k, [F.col("negative_posts").desc(), F.col("user_id").asc()]).select(
        "rank", "user_id", "negative_posts")


def _hashtag_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = posts(spark, tables_dir).select("text")
    return df.select(F.explode(F.array_distinct(tx.hashtags("text"))).alias("hashtag"))


def hashtag_counts(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """The k hashtags (lower-cased) used in the most posts."""
    counts = _hashtag_rows(spark, tables_dir).groupBy("hashtag").agg(F.count("*").alias("posts"))
    return top_k(counts, k, [F.col("posts").desc(), F.col("hashtag").asc()]).select("rank", "hashtag", "posts")


def approx_top_hashtags(spark: SparkSession, tables_dir: str, k: int = 50,
                        tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Estimated top k hashtags from one pass with a bounded frequent-items sketch.

    Each estimate is an upper bound of the true count whose error is bounded
    by the sketch size, and heavy hashtags are always reported.
    """
    tags = _hashtag_rows(spark, tables_dir)
    top = tags.agg(F.expr(f"approx_top_k(hashtag, {int(k)}, {int(tracked)})").alias("_top"))
    return top.select(F.inline("_top")).select(F.col("item").alias("hashtag"),
                                               F.col("count").cast("bigint").alias("posts"))


def top_terms_by_label(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent content words of English posts, per sentiment label."""
    scored = _english_scored(spark, tables_dir)
    stop = english_stop_words()
    # A long IN list is planned as a hash-set lookup.
    words = F.filter(tx.words("text"), lambda w: (F.length(w) > 1) & ~w.isin(*stop))
    exploded = scored.select("label", F.explode(words).alias("word"))
    counts = exploded.groupBy("label", "word").agg(F.count("*").alias("occurrences"))
    return top_k_per_group(counts, ["label"], k, [F.col("occurrences").desc(), F.col("word").asc()]).select(
        "label", "rank", "word", "occurrences")


def repeated_texts(spark: SparkSession, tables_dir: str, min_rows: int = 5, k: int = 100) -> DataFrame:
    """Texts posted again and again (at least ``min_rows`` rows), the k most repeated."""
    df = posts(spark, tables_dir).select("text", "user_id", "created_at")
    # Keep texts holding at least one character that is not ASCII white space.
    df = df.where(F.regexp_like(F.col("text"), F.lit(r"[^ \t\n\x0B\f\r]")))
    per_text = (df.groupBy("text")
                .agg(F.count("*").alias("rows"), F.count_distinct("user_id").alias("users"),
                     F.min("created_at").alias("first_seen"))
                .where(F.col("rows") >= min_rows))
    # Byte order of UTF-8 text is Spark's binary string order.
    ranked = top_k(per_text, k, [F.col("rows").desc(), F.col("text").asc()])
    return ranked.select("rank", "text", "rows", "users", "first_seen")


def late_arrivals_daily(spark: SparkSession, tables_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of creation: rows, rows landing over an hour late, worst delay."""
    df = posts(spark, tables_dir).select("created_at", "received_at")
    delay = seconds_between("received_at", "created_at")
    return (df.select(utc_day("created_at").alias("day"), delay.alias("delay"))
            .groupBy("day")
            .agg(F.count("*").alias("rows"), F.count_if(F.col("delay") > late_after_seconds).alias("late_rows"),
                 F.max("delay").alias("max_delay_seconds")))


def keyed_sample_posts(spark: SparkSession, tables_dir: str, bucket: int = 0) -> DataFrame:
    """A repeatable 1% sample: every version of the posts whose id hashes to ``bucket``."""
    df = posts(spark, tables_dir)
    return df.where(keyed_bucket(F.col("post_id")) == bucket)


def _distinct_estimate(col: str):
    """Distinct non-null values from a mergeable theta sketch: partial sketches
    are built in every task and merged, so memory per group stays bounded."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, DISTINCT_LG_ENTRIES)).cast("double")


def approx_distinct_users_by_label_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors of English posts per (UTC day, label)."""
    scored = _english_scored(spark, tables_dir, "created_at", "user_id")
    return (scored.groupBy(utc_day("created_at").alias("day"), "label")
            .agg(_distinct_estimate("user_id").alias("users")))


def approx_distinct_texts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct texts per UTC day of creation."""
    df = posts(spark, tables_dir).select("created_at", "text")
    return (df.groupBy(utc_day("created_at").alias("day"))
            .agg(F.count("*").alias("rows"),
                 # The sketch passes over the empty text.
                 (_distinct_estimate("text") + F.max(F.when(F.col("text") == "", 1).otherwise(0))).alias("texts")))


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of text length (code points) per language tag."""
    df = posts(spark, tables_dir).select("lang", "text").where(F.col("text").isNotNull())
    q = F.percentile_approx(F.length("text"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = df.groupBy("lang").agg(F.count("*").alias("rows"), q.alias("_q"))
    return out.select("lang", "rows", *[F.col("_q")[i].cast("int").alias(n) for i, n in
                                        enumerate(["p50", "p90", "p99"])])


def approx_arrival_delay_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile of landing delay (seconds) per UTC day of creation."""
    df = posts(spark, tables_dir).select("created_at", "received_at")
    delay = seconds_between("received_at", "created_at")
    q = F.percentile_approx(delay, [0.5, 0.95], QUANTILE_ACCURACY)
    out = df.groupBy(utc_day("created_at").alias("day")).agg(F.count("*").alias("rows"), q.alias("_q"))
    return out.select("day", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def lexicon_term_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lexicon term: English posts containing it and its total occurrences."""
    lex_df = read_table(spark, tables_dir, "lexicon")
    lex = lexicon(spark, tables_dir)
    df = filters.language_filter(posts(spark, tables_dir).select("lang", "text"))
    ws = tx.words("text")
    if lex.inline:
        terms = sorted(t for t in lex.terms if t and t.isalpha())
        hits = df.select(F.filter(ws, lambda w: w.isin(*terms)).alias("_h"))
    else:
        hits = df.select(ws.alias("_h"))
    per_row = hits.select(F.explode(F.transform(
        F.array_distinct("_h"),
        lambda t: F.struct(t.alias("term"), F.size(F.filter("_h", lambda x: x == t)).alias("n")))).alias("_t"))
    counts = (per_row.groupBy(F.col("_t.term").alias("term"))
              .agg(F.count("*").alias("posts"), F.sum("_t.n").cast("bigint").alias("occurrences")))
    # One row per lexicon term; the counts table has at most one row per term.
    joined = lex_df.join(counts, "term", "left")
    return joined.select("term", "weight", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"),
                         F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"))


def negative_spike_hours(spark: SparkSession, tables_dir: str, min_posts: int = 20,
                         factor: float = 1.5) -> DataFrame:
    """Hours whose share of negative English posts is well above the previous day's mean."""
    scored = _english_scored(spark, tables_dir, "created_at")
    hourly = (scored.groupBy(utc_hour("created_at").alias("hour"))
              .agg(F.count("*").alias("posts"), F.count_if(F.col("label") == NEGATIVE).alias("negative"))
              .withColumn("share", F.col("negative") / F.col("posts")))
    # One row per hour: the window runs over the small hourly table.
    prev_day = Window.orderBy(F.unix_seconds("hour")).rangeBetween(-24 * 3600, -1)
    out = hourly.withColumn("baseline", F.avg("share").over(prev_day))
    spike = ((F.col("posts") >= min_posts) & F.col("baseline").isNotNull()
             & (F.col("share") > F.lit(factor) * F.col("baseline")))
    return out.withColumn("spike", F.coalesce(spike, F.lit(False))).select(
        "hour", "posts", "negative", "share", "baseline", "spike")


def track_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (track, matching post row)."""
    df = posts(spark, tables_dir).select("post_id", "received_at", "lang", "text")
    matched = match_tracks(df, read_table(spark, tables_dir, "tracks"))
    return matched.select("track_id", "topic", "post_id", "received_at")


def track_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching posts per (track, sentiment label)."""
    df = posts(spark, tables_dir).select("lang", "text")
    # Score each post once, then copy the label to every track it matches.
    scored = scoring.label_only(df, lexicon(spark, tables_dir))
    matched = match_tracks(scored, read_table(spark, tables_dir, "tracks"))
    return matched.groupBy("track_id", "topic", "label").agg(F.count("*").alias("posts")).select(
        "track_id", "topic", "label", "posts")


def message_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages the stream job publishes, computed as a batch: key = text, value = label."""
    scored = _happy_scored(spark, tables_dir)
    return scored.select(F.col("text").alias("key"), F.col("label").alias("value"))


def airline_mention_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mentioned account (such as an airline's handle): English posts
    mentioning it, their labels, and the negative share.

    A post counts once per distinct account it mentions; repeats count.
    """
    scored = _english_scored(spark, tables_dir)
    per = scored.select("label", F.explode(F.array_distinct(tx.mentions("text"))).alias("mention"))
    out = per.groupBy("mention").agg(F.count("*").alias("posts"), *_label_counts())
    return out.withColumn("negative_share", F.col("negative") / F.col("posts"))


def lexicon_coverage_by_lang(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language tag: posts, posts with at least one lexicon word, and that share.

    Shows how much text the English lexicon can score in each language; a post
    with no lexicon word can only be neutral or not understood.
    """
    lex = lexicon(spark, tables_dir)
    df = posts(spark, tables_dir).select("lang", "text")
    if lex.inline:
        terms = sorted(t for t in lex.terms if t and t.isalpha())
        hit = F.exists(tx.words("text"), lambda w: w.isin(*terms))
        flagged = df.withColumn("_hit", F.coalesce(hit, F.lit(False)))
    else:
        # Distinct texts holding a lexicon term, found by a semi-join on the
        # words, then flagged on every post row by a join on the text.
        texts = df.select("text").where(F.col("text").isNotNull()).distinct()
        terms = read_table(spark, tables_dir, "lexicon").select("term")
        hits = (texts.select("text", F.explode(F.array_distinct(tx.words("text"))).alias("term"))
                .join(terms, "term", "left_semi").select("text").distinct().withColumn("_hit", F.lit(True)))
        flagged = df.join(hits, "text", "left").withColumn("_hit", F.coalesce("_hit", F.lit(False)))
    out = flagged.groupBy("lang").agg(F.count("*").alias("posts"), F.count_if("_hit").alias("covered"))
    return out.withColumn("share", F.col("covered") / F.col("posts"))
