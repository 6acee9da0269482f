"""Routing posts to output topics ("tracks") by keywords and language tags.

A post matches a track when the track has no language list or the post's tag
is in it, and the track has no keywords or one of them (trimmed, lower-cased)
is a word of the post. Small track tables are inlined into the plan as a
literal array, so matching is a per-row array filter with no shuffle. Large
tables are matched by an equi-join on keyword = word; each (row, track) pair
is kept once by keeping only the row's first matching word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import text as tx

MAX_INLINE_TRACKS = 256

_TRACK_TYPE = "struct<track_id:bigint,topic:string,match_all:boolean,keywords:array<string>,langs:array<string>>"


def _track_literal(rows) -> Column:
    items = []
    for r in rows:
        langs = r["langs"]
        items.append(F.struct(
            F.lit(int(r["track_id"])).cast("bigint").alias("track_id"),
            F.lit(r["topic"]).alias("topic"),
            F.lit(r["match_all"]).alias("match_all"),
            F.array(*[F.lit(k) for k in r["keywords"]]).cast("array<string>").alias("keywords"),
            (F.array(*[F.lit(x) for x in langs]).cast("array<string>") if langs is not None
             else F.lit(None).cast("array<string>")).alias("langs"),
        ))
    if not items:
        return F.array().cast(f"array<{_TRACK_TYPE}>")
    return F.array(*items)


def _lang_ok(langs: Column, lang: Column) -> Column:
    return langs.isNull() | F.coalesce(F.array_contains(langs, lang), F.lit(False))


def _inline_matches(df: DataFrame, rows, lang_col: str, text_col: str) -> DataFrame:
    lit = _track_literal(rows)
    with_words = df.withColumn("_words", F.coalesce(tx.words(F.col(text_col)), F.array().cast("array<string>")))
    matched = F.filter(lit, lambda t: _lang_ok(t["langs"], F.col(lang_col)) & (
        t["match_all"] | F.arrays_overlap(t["keywords"], F.col("_words"))))
    return (with_words.withColumn("_track", F.explode(matched)).drop("_words")
            .withColumn("track_id", F.col("_track.track_id"))
            .withColumn("topic", F.col("_track.topic")).drop("_track"))


def _join_matches(df: DataFrame, tracks: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    keyed = tracks.where(~F.col("match_all")).select("track_id", "topic", "langs", F.col("keywords").alias("_kws"),
                                                     F.explode("keywords").alias("_kw"))
    rows = df.withColumn("_dw", F.array_distinct(F.coalesce(tx.words(F.col(text_col)), F.array().cast("array<string>"))))
    exploded = rows.withColumn("_kw", F.explode("_dw"))
    joined = exploded.join(keyed, "_kw")
    first_hit = F.get(F.array_intersect(F.col("_dw"), F.col("_kws")), 0)
    keyed_matches = (joined.where(_lang_ok(F.col("langs"), F.col(lang_col)) & (F.col("_kw") == first_hit))
                     .drop("_kw", "_kws", "_dw", "langs"))
    # A track without keywords copies every post in its languages, so there are few of them.
    match_all = _inline_matches(df, tracks.where("match_all").collect(), lang_col, text_col)
    return keyed_matches.unionByName(match_all)


def match_tracks(df: DataFrame, tracks: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """One row per (input row, matching track): the input columns plus track_id and topic."""
    keywords = F.coalesce("keywords", F.array().cast("array<string>"))
    tracks = tracks.select("track_id", "topic", "langs", tx.clean_keywords(keywords).alias("keywords"),
                           (F.size(keywords) == 0).alias("match_all"))
    rows = tracks.limit(MAX_INLINE_TRACKS + 1).collect()
    if len(rows) <= MAX_INLINE_TRACKS:
        return _inline_matches(df, rows, lang_col, text_col)
    return _join_matches(df, tracks, lang_col, text_col)
