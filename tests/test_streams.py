"""Stream jobs: restart from a checkpoint, exactly-once outputs, merges."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from moodstream.operators import corrections, filters, latest, scoring
from moodstream.plans import streams
from moodstream.plans.common import lexicon
from moodstream.sources.records import decode_post_payload
from moodstream.sources.tables import POSTS, read_table, stream_json_posts, stream_table
from moodstream.streaming import jobs, sinks, versions


def _post(pid, lang, text, ts="2026-03-01T10:00:00Z"):
    return json.dumps({"post_id": pid, "created_at": ts, "received_at": ts, "user_id": 7, "lang": lang, "text": text})


def test_restart_adds_no_duplicates(spark):
    root = tempfile.mkdtemp(prefix="restart-")
    land, out, ckpt = (os.path.join(root, d) for d in ("land", "out", "ckpt"))
    os.makedirs(land)
    # Made-up landed posts for the test, with one malformed line.
    with open(os.path.join(land, "a.json"), "w") as f:
        f.write(_post(1, "en", "hello") + "\n" + _post(2, "es", "hola") + "\n" + "{not json\n")

    def run():
        posts = filters.language_filter(stream_json_posts(spark, land))
        jobs.publish_to_folder(posts.select(F.col("text").alias("key"), F.col("lang").alias("value")), out, ckpt)
        return spark.read.parquet(out).count()

    assert run() == 1
    with open(os.path.join(land, "b.json"), "w") as f:
        f.write(_post(3, "en", "again") + "\n")
    assert run() == 2
    assert run() == 2


def test_fan_out_replay_replaces_batch(spark):
    root = tempfile.mkdtemp(prefix="fanout-")
    a, b = os.path.join(root, "a"), os.path.join(root, "b")
    handle = sinks.fan_out([(lambda d: d, a), (lambda d: d.select("id"), b)])
    df = spark.range(5)
    handle(df, 0)
    handle(df, 0)
    handle(spark.range(5, 8), 1)
    assert sinks.read_batches(spark, a).count() == 8
    assert sinks.read_batches(spark, b).count() == 8


def test_scored_messages_stream_equals_batch(spark, small_dir):
    from moodstream.sources.tables import read_table, stream_table
    lex = scoring.load_lexicon(read_table(spark, small_dir, "lexicon"))
    root = tempfile.mkdtemp(prefix="publish-")
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    jobs.publish_to_folder(jobs.scored_messages(stream_table(spark, small_dir, "posts"), lex), out, ckpt)
    batch = jobs.scored_messages(read_table(spark, small_dir, "posts"), lex)
    got = spark.read.parquet(out)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def _rows(spark, rows):
    return spark.createDataFrame(rows, POSTS)


def test_latest_merge_is_idempotent_and_order_free(spark):
    import datetime as dt
    t = lambda m: dt.datetime(2026, 3, 1, 10, m)
    # Made-up post versions for the test: a copy, an edit and a tie with null text.
    r1 = (1, t(0), t(1), 7, "en", "first")
    r1_copy = r1
    r1_edit = (1, t(0), t(5), 7, "en", "edited")
    r1_tie = (1, t(0), t(5), 7, "en", None)
    r2 = (2, t(0), t(2), 8, "es", "otro")
    full = latest.as_posts(latest.merge(None, _rows(spark, [r1, r1_copy, r1_edit, r1_tie, r2])))
    step = latest.merge(None, _rows(spark, [r1_edit, r2]))
    step = latest.merge(step, _rows(spark, [r1, r1_tie]))
    step = latest.merge(step, _rows(spark, [r1, r1_tie]))
    got = latest.as_posts(step)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    one = {r["post_id"]: r for r in got.collect()}
    assert one[1]["text"] == "edited" and one[1]["versions"] == 2 and one[2]["versions"] == 1


def test_session_gap_is_strict(spark):
    import datetime as dt
    from pyspark.sql import types as T
    lex = scoring.load_lexicon(spark.createDataFrame([("bad", -1)], "term string, weight int"))
    base = dt.datetime(2026, 3, 1, 0, 0)
    # Made-up posts for the test, placed at and just inside the session gap.
    rows = [(1, base, "bad"), (1, base + dt.timedelta(minutes=30), "ok"),
            (1, base + dt.timedelta(minutes=59, seconds=59), "ok"), (2, base, "ok"),
            (2, base + dt.timedelta(minutes=29, seconds=59, microseconds=999999), "bad")]
    schema = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("created_at", T.TimestampType()),
                           T.StructField("text", T.StringType())])
    out = jobs.user_session_counts(spark.createDataFrame(rows, schema), lex).orderBy("user_id", "session_start").collect()
    got = [(r["user_id"], r["session_start"], r["session_end"], r["posts"], r["negative"]) for r in out]
    half = dt.timedelta(minutes=30)
    assert got == [(1, base, base + half, 1, 1),
                   (1, base + half, base + dt.timedelta(minutes=59, seconds=59) + half, 2, 0),
                   (2, base, base + dt.timedelta(minutes=29, seconds=59, microseconds=999999) + half, 2, 1)]


def _records(spark, rows):
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    return spark.createDataFrame(rows, schema)


def test_feed_landing_restart_lands_each_record_once(spark):
    import datetime as dt
    from moodstream.sources.tables import TOPIC_RECORDS
    root = tempfile.mkdtemp(prefix="feed-")
    land, posts_out, bad_out, ckpt = (os.path.join(root, d) for d in ("land", "posts", "bad", "ckpt"))
    ts = dt.datetime(2026, 3, 1, 10, 0)
    # Made-up raw topic records for the test, one of them malformed.
    good = '{"id":1,"created_at":"2026-03-01T10:00:00.000Z","lang":"en","text":"happy"}'
    first = [("posts-raw", 0, 0, ts, None, good.encode()), ("posts-raw", 0, 1, ts, None, b"{oops")]
    second = [("posts-raw", 0, 2, ts, None, good.replace('"id":1', '"id":2').encode())]
    _records(spark, first).write.parquet(os.path.join(land, "part=1"))

    def run():
        stream = spark.readStream.schema(TOPIC_RECORDS).parquet(os.path.join(land, "*"))
        jobs.land_post_feed(stream, posts_out, bad_out, ckpt)
        return sinks.read_batches(spark, posts_out).count(), sinks.read_batches(spark, bad_out).count()

    assert run() == (1, 1)
    _records(spark, second).write.parquet(os.path.join(land, "part=2"))
    assert run() == (2, 1)
    assert run() == (2, 1)
    reasons = [r["reason"] for r in sinks.read_batches(spark, bad_out).collect()]
    assert reasons and all(reasons)


def test_audit_table_equals_messages(spark, small_dir):
    from moodstream.sources.tables import read_table, stream_table
    lex = scoring.load_lexicon(read_table(spark, small_dir, "lexicon"))
    root = tempfile.mkdtemp(prefix="audit-")
    msgs, audit, ckpt = (os.path.join(root, d) for d in ("msgs", "audit", "ckpt"))
    jobs.publish_with_audit(stream_table(spark, small_dir, "posts"), lex, msgs, audit, ckpt)
    a = sinks.read_batches(spark, audit).select("key", "value")
    m = sinks.read_batches(spark, msgs)
    assert a.count() > 0 and a.exceptAll(m).count() == 0 and m.exceptAll(a).count() == 0


def test_upsert_applied_again_changes_nothing(spark):
    import datetime as dt
    t = lambda m: dt.datetime(2026, 3, 1, 10, m)
    # Made-up posts for the test.
    rows = [(1, t(0), t(1), 7, "en", "a"), (1, t(0), t(4), 7, "en", "b"), (2, t(0), t(2), 8, "es", "c"),
            (2, t(0), t(2), 8, "es", "c"), (5, t(0), t(3), 9, None, None)]
    root = tempfile.mkdtemp(prefix="upsert-")
    table, small = os.path.join(root, "table"), os.path.join(root, "small")
    for part in (rows[:1], rows[1:3], rows[3:], rows[1:3], rows[:1]):
        latest.upsert_batch(_rows(spark, part), table)
    latest.compact(spark, table, small)
    want = latest.as_posts(latest.merge(None, _rows(spark, rows)))
    for folder in (table, small):
        got = latest.as_posts(latest.read_state(spark, folder))
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # Post 1 has two versions; the copies of post 2 are one.
    assert spark.read.parquet(small).count() == 4


def test_console_prints_every_row(spark, small_dir, capsys):
    root = tempfile.mkdtemp(prefix="console-")
    jobs.print_batches(stream_table(spark, small_dir, "posts").select("post_id"), f"{root}/printed", f"{root}/_checkpoint")
    printed = [line for line in capsys.readouterr().out.splitlines() if not line.startswith("Batch ")]
    assert len(printed) == read_table(spark, small_dir, "posts").count()


def test_printed_rows_travel_compressed(spark, tmp_path, capsys):
    # Made-up texts for the test.
    rows = [(f"so happy with flight {i}", None if i % 7 == 0 else "POSITIVE") for i in range(3000)] + [("tab\there é", "NEUTRAL")]
    messages = spark.createDataFrame(rows, "key string, value string")
    want = sorted(f"{key}\t{value}" for key, value in rows)
    assert sum(len(block["lines"]) for block in jobs._packed_lines(messages).collect()) < sum(map(len, want)) / 3
    messages.write.parquet(f"{tmp_path}/in")
    jobs.print_batches(spark.readStream.schema(messages.schema).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/_checkpoint")
    assert sorted(line for line in capsys.readouterr().out.splitlines() if not line.startswith("Batch ")) == want


@pytest.fixture
def landed_in_parts(spark, tmp_path):
    """Runs a live job after each of several parts of a table has landed."""
    from moodstream import live

    def run(job, table, tables_dir, parts=2, order=1):
        rows = read_table(spark, tables_dir, table, balance=False)
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
        folder = tmp_path / f"{job}-{parts}-{order}"
        for i in range(parts)[::order]:
            rows.where(part == i).write.mode("append").parquet(f"{folder}/landed")
            live.main([job, f"{folder}/landed", tables_dir, str(folder), "--drain"])
        return f"{folder}/{job}"

    return run


def assert_same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_live_publishing_resumes(spark, small_dir, landed_in_parts):
    """New files between two runs are published once, and nothing is published again."""
    out = landed_in_parts("publish_posts", "posts", small_dir)
    got = spark.read.parquet(f"{out}/messages").select("key", "value")
    assert_same(got, jobs.scored_messages(read_table(spark, small_dir, "posts"), lexicon(spark, small_dir)))


def test_tracks_published_in_two_runs_equal_one(spark, odd_dir, landed_in_parts):
    out = landed_in_parts("publish_tracks", "post_feed", odd_dir)
    audit = sinks.read_batches(spark, f"{out}/audit")
    assert_same(audit, streams.publish_tracked_topics(spark, odd_dir))
    published = sinks.read_batches(spark, f"{out}/messages", jobs.TRACK_MESSAGE)
    assert_same(published.select(audit.columns), audit)
    # Every topic has folders of its own, which hold its messages only.
    folders = {f.split("topic=")[1].split("/")[0] for f in published.inputFiles()}
    assert folders == {r["topic"] for r in audit.select("topic").distinct().collect()}
    feed = read_table(spark, odd_dir, "post_feed")
    bad = sinks.read_batches(spark, f"{out}/quarantine")
    assert bad.count() == decode_post_payload(feed).where("not is_object").count() > 0


def test_topic_dashboard_in_three_runs_equals_one(spark, odd_dir, landed_in_parts):
    out = landed_in_parts("follow_topics", "post_feed", odd_dir, parts=3)
    found = versions.read_current(spark, f"{out}/counts")
    assert_same(found, streams.live_topic_dashboard(spark, odd_dir))
    assert found.where("posts != negative + neutral + positive + not_understood").count() == 0 < found.count()


def test_corrections_do_not_depend_on_arrival(spark, odd_dir, landed_in_parts):
    want = streams.sentiment_corrections(spark, odd_dir)
    assert want.count() > 0
    for parts, order in ((2, 1), (3, -1)):
        out = landed_in_parts("follow_corrections", "posts", odd_dir, parts, order)
        assert_same(corrections.read(spark, f"{out}/corrections"), want)


def test_late_version_withdraws_a_correction(spark, tmp_path):
    import datetime as dt
    t = lambda m: dt.datetime(2026, 3, 1, 10, m)
    words = scoring.load_lexicon(spark.createDataFrame([("bad", -1), ("good", 1)], "term string, weight int"))
    # Made-up versions of one post; the middle one arrives last.
    for row in ((1, t(0), t(1), 7, "en", "bad"), (1, t(0), t(5), 7, "en", "good"), (1, t(0), t(3), 7, "en", "so good")):
        _rows(spark, [row]).write.mode("append").parquet(f"{tmp_path}/posts")
        corrections.follow(spark.readStream.schema(POSTS).parquet(f"{tmp_path}/posts"), words, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    found = corrections.read(spark, f"{tmp_path}/out").collect()
    assert [tuple(r) for r in found] == [(1, t(3), "so good", "NEGATIVE", "POSITIVE")]


def test_readers_find_a_whole_table_during_a_rewrite(spark, tmp_path):
    table = f"{tmp_path}/counts"
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, table)
    write = versions.replacing(table)
    for size in range(1, 7):
        before = versions.read_current(spark, table) if size > 1 else None
        write(spark.range(size), size)
        # Who opened the table before the rewrite still reads that version; who opens it now reads the new one.
        assert before is None or before.count() == size - 1
        assert versions.read_current(spark, table).count() == size
    # A version that is still being written has files but no success marker.
    os.makedirs(f"{table}/version=99")
    assert versions.read_current(spark, table).count() == 6
    assert len(os.listdir(table)) == versions.KEPT_VERSIONS + 1


def test_batches_of_two_streams_stay_apart(spark, small_dir, tmp_path):
    """A stream with a new checkpoint adds its batches to a table instead of replacing some of another stream's."""
    for checkpoint in ("first", "second"):
        jobs.land_post_feed(stream_table(spark, small_dir, "post_feed"), f"{tmp_path}/posts", f"{tmp_path}/bad", f"{tmp_path}/{checkpoint}")
    once = streams.post_feed_ingest(spark, small_dir)
    assert_same(sinks.read_batches(spark, f"{tmp_path}/posts"), once.unionAll(once))


def test_distinct_rows_keep_nulls_and_microseconds_apart(spark, tmp_path):
    import datetime as dt
    t = dt.datetime(2026, 3, 1, 10, 0)
    # Made-up posts that differ only in a null or by a microsecond.
    rows = [(1, t, t, 7, "en", None), (1, t, t, 7, None, "en"), (1, t, t, 7, "en", ""), (1, t + dt.timedelta(microseconds=1), t, 7, "en", ""),
            (1, t, t, None, "7", "en"), (1, t, t, 7, "en", None)]
    for i in range(2):
        _rows(spark, rows).write.mode("append").parquet(f"{tmp_path}/posts")
        jobs.distinct_rows(spark.readStream.schema(POSTS).parquet(f"{tmp_path}/posts"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert_same(spark.read.parquet(f"{tmp_path}/out"), _rows(spark, rows).distinct())
