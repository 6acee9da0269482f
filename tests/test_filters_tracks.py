"""Keyword and language filters, and routing posts to tracks."""

from __future__ import annotations

from moodstream.operators import filters
from moodstream.operators.tracks import match_tracks
from moodstream.sources.tables import read_table

# Made-up post texts for the test, with near misses of the keyword.
TEXTS = [(1, "en", "#Happy day"), (2, "en", "HAPPY!"), (3, "en", "so happy."), (4, "en", "unhappy crew"),
         (5, "en", "happiness"), (6, "en", "happyhour now"), (7, "en-gb", "happy"), (8, None, "happy"),
         (9, "en", None), (10, "EN", "happy"), (11, "es", "feliz Happy")]


def _posts(spark):
    return spark.createDataFrame(TEXTS, "post_id long, lang string, text string")


def test_keyword_is_a_whole_word_ignoring_case(spark):
    kept = sorted(r["post_id"] for r in filters.keyword_filter(_posts(spark)).collect())
    assert kept == [1, 2, 3, 7, 8, 10, 11]


def test_keyword_list_is_trimmed_and_lowered(spark):
    kept = sorted(r["post_id"] for r in filters.keyword_filter(_posts(spark), [" Feliz ", "CREW"]).collect())
    assert kept == [4, 11]


def test_empty_keyword_list_keeps_every_row_with_text(spark):
    assert filters.keyword_filter(_posts(spark), []).count() == len(TEXTS) - 1


def test_language_tag_is_exact(spark):
    kept = sorted(r["post_id"] for r in filters.language_filter(_posts(spark)).collect())
    assert kept == [1, 2, 3, 4, 5, 6, 9]


def _tracks(spark):
    rows = [(1, "t-happy", ["happy"], ["en"]), (2, "t-all", [], ["en", "es"]), (3, "t-any-lang", [" Feliz", "CREW "], None),
            (4, "t-tag", ["#happy"], None), (5, "t-two", ["happy", "day"], None)]
    return spark.createDataFrame(rows, "track_id long, topic string, keywords array<string>, langs array<string>")


EXPECTED = {(1, 1), (1, 2), (1, 3), (1, 10)}


def _pairs(df):
    return sorted((r["track_id"], r["post_id"]) for r in df.collect())


def test_inline_and_join_matching_agree(spark, monkeypatch):
    inline = _pairs(match_tracks(_posts(spark), _tracks(spark)))
    import moodstream.operators.tracks as tr
    monkeypatch.setattr(tr, "MAX_INLINE_TRACKS", 1)
    joined = _pairs(tr.match_tracks(_posts(spark), _tracks(spark)))
    assert inline == joined
    got = set(inline)
    assert {(1, 1), (1, 2), (1, 3)} <= got and (1, 10) not in got and (1, 7) not in got
    assert (2, 11) in got and (2, 9) in got and (2, 7) not in got
    assert (3, 4) in got and (3, 11) in got
    assert not any(t == 4 for t, _ in got)
    # Post 1 holds both keywords of track 5 and matches it once.
    assert inline.count((5, 1)) == 1


def test_blank_keywords_match_no_text(spark):
    from moodstream.functions import text as tx
    # Made-up texts for the test.
    df = spark.createDataFrame([("crew here",), (None,)], "text string")
    assert df.where(tx.mentions_any("text", ["  "])).count() == 0 and df.where(tx.mentions_any("text", [])).count() == 2


def test_keywords_are_trimmed_of_all_white_space_in_both_forms(spark, monkeypatch):
    import moodstream.operators.tracks as tr
    # Made-up tracks and text for the test; the last two have no keywords.
    tracks = spark.createDataFrame([(1, "a", ["\tCrew\n"], None), (2, "b", ["  "], None), (3, "c", [], ["en"]), (4, "d", None, None)],
                                   "track_id long, topic string, keywords array<string>, langs array<string>")
    df = spark.createDataFrame([("en", "the crew")], "lang string, text string")
    for bound in (256, 1):
        monkeypatch.setattr(tr, "MAX_INLINE_TRACKS", bound)
        assert sorted(r.track_id for r in tr.match_tracks(df, tracks).collect()) == [1, 3, 4]


def test_tracks_table_matches(spark, small_dir, monkeypatch):
    posts = read_table(spark, small_dir, "posts").select("post_id", "received_at", "lang", "text")
    tracks = read_table(spark, small_dir, "tracks")
    import moodstream.operators.tracks as tr
    a = match_tracks(posts, tracks).select("track_id", "post_id", "received_at")
    monkeypatch.setattr(tr, "MAX_INLINE_TRACKS", 1)
    b = tr.match_tracks(posts, tracks).select("track_id", "post_id", "received_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
