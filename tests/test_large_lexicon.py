"""Jobs give the same rows when the lexicon is too large to inline and the
join forms are used instead, in batches and on streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodstream.functions.text import words
from moodstream.operators import scoring
from moodstream.plans import labelled, messages, posts, streams
from moodstream.sources.records import decode_post_payload
from moodstream.sources.tables import read_table

JOBS = [posts.post_sentiment_scores, posts.label_distribution_by_lang, posts.lexicon_term_hits,
        posts.lexicon_coverage_by_lang, posts.top_negative_users, labelled.lexicon_metrics,
        messages.messages_vs_lexicon]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_join_form_matches_inline_form(spark, odd_dir, monkeypatch, job):
    inline = job(spark, odd_dir).collect()

    def joined_lexicon(session, tables_dir):
        return scoring.load_lexicon(read_table(session, tables_dir, "lexicon"), max_inline_terms=1)

    for module in (posts, labelled, messages):
        monkeypatch.setattr(module, "lexicon", joined_lexicon)
    joined = job(spark, odd_dir)
    expected = spark.createDataFrame(inline, joined.schema)
    assert joined.exceptAll(expected).count() == 0 and expected.exceptAll(joined).count() == 0


STREAM_JOBS = [streams.publish_sentiment_stream, streams.console_scored_posts, streams.publish_with_audit_table, streams.publish_feed_sentiment,
               streams.publish_tracked_topics, streams.sentiment_corrections, streams.windowed_sentiment_stream,
               streams.sliding_sentiment_average, streams.user_sessions, streams.watermarked_window_counts]


@pytest.fixture(scope="module")
def wide_lexicons(spark, small_dir):
    """A lexicon of over 20,000 terms, and the same cut down to the words in use, which fits into the plan."""
    wide = read_table(spark, small_dir, "lexicon_wide")
    texts = read_table(spark, small_dir, "posts").select("text").union(decode_post_payload(read_table(spark, small_dir, "post_feed")).select("text"))
    used = texts.select(F.explode(words("text")).alias("term")).distinct()
    inline, joined = scoring.load_lexicon(wide.join(used, "term")), scoring.load_lexicon(wide)
    assert inline.inline and not joined.inline
    return inline, joined


@pytest.mark.parametrize("job", STREAM_JOBS, ids=lambda j: j.__name__)
def test_streams_take_a_large_lexicon(spark, small_dir, monkeypatch, wide_lexicons, job):
    results = []
    for lexicon in wide_lexicons:
        monkeypatch.setattr(streams, "lexicon", lambda session, tables_dir: lexicon)
        found = job(spark, small_dir)
        # Means may differ in their last digits, as they are summed in another order.
        results.append(found.select(*[F.round(c, 9).alias(c) if t == "double" else c for c, t in found.dtypes]))
    inline, joined = results
    assert joined.exceptAll(inline).count() == 0 and inline.exceptAll(joined).count() == 0
    assert inline.count() > 0 or job is streams.watermarked_window_counts
