"""The lexicon scorer: sentence split, classes, post scores and labels."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodstream.functions.labels import sentiment_label
from moodstream.operators import scoring

LEXICON = {"happy": 1, "great": 1, "love": 1, "bad": -1, "delay": -1, "unhappy": -1,
           "worst": -2, "awful": -2, ":)": 2, "not good": -2}


def _lex(spark, terms=LEXICON, max_inline=scoring.MAX_INLINE_TERMS):
    df = spark.createDataFrame(list(terms.items()), "term string, weight int")
    return scoring.load_lexicon(df, max_inline)


def _scores_of(spark, sentences):
    """Post scores for a post whose sentences have the given (class, length)."""
    arr = [{"pos": i + 1, "sentence": "x", "n": n, "class": c} for i, (c, n) in enumerate(sentences)]
    schema = "s array<struct<pos:int,sentence:string,n:int,class:int>>"
    df = spark.createDataFrame([(arr,)], schema)
    cols = scoring.score_columns("s")
    row = df.select(*[v.alias(k) for k, v in cols.items()]).withColumn(
        "label", sentiment_label(F.col("weighted"))).first()
    return row["main_class"], row["average"], row["weighted"], row["label"]


# (class, length) pairs worked by hand: main, average, weighted, label.
HAND_CASES = [
    ([], -1, -1.0, -1.0, "NOT_UNDERSTOOD"),
    ([(0, 12)], 0, 0.0, 0.0, "NOT_UNDERSTOOD"),
    ([(0, 30), (1, 10)], 0, 0.5, 0.25, "NEGATIVE"),
    ([(3, 10), (1, 30)], 1, 2.0, 1.5, "NEUTRAL"),
    ([(1, 10), (3, 10), (4, 4)], 1, 8 / 3, 28 / 12, "NEUTRAL"),
    ([(3, 99), (2, 1)], 3, 2.5, 2.99, "NEUTRAL"),
    ([(3, 20)], 3, 3.0, 3.0, "POSITIVE"),
    ([(4, 9)], 4, 4.0, 4.0, "POSITIVE"),
]


@pytest.mark.parametrize("sentences,main,avg,weighted,label", HAND_CASES)
def test_post_scores_hand_cases(spark, sentences, main, avg, weighted, label):
    got = _scores_of(spark, sentences)
    assert got[0] == main
    assert got[1] == pytest.approx(avg)
    assert got[2] == pytest.approx(weighted)
    assert got[3] == label


@pytest.mark.parametrize("value", [4.5, 5.0, float("nan"), None])
def test_label_out_of_range_is_not_understood(spark, value):
    df = spark.createDataFrame([(value,)], "s double")
    assert df.select(sentiment_label(F.col("s"))).first()[0] == "NOT_UNDERSTOOD"


def test_sentence_split_and_utf16_length(spark):
    # Made-up post texts for the test.
    df = spark.createDataFrame([(1, "Hi there! So bad... ok?\nNo end"), (2, "a\U0001F600"), (3, ""), (4, "  \t "),
                                (5, None), (6, "trailing words   ")], "id int, text string")
    rows = scoring.split_rows(df, ["id"]).orderBy("id", "pos").collect()
    got = [(r["id"], r["pos"], r["sentence"], r["n"]) for r in rows]
    assert got == [(1, 1, "Hi there!", 9), (1, 2, "So bad...", 9), (1, 3, "ok?", 3), (1, 4, "No end", 6),
                   (2, 1, "a\U0001F600", 3), (6, 1, "trailing words", 14)]


def test_sentence_classes_negation_and_unknown_words(spark):
    lex = _lex(spark)
    df = spark.createDataFrame([(1, "Not happy about the delay? HAPPY happy! #Happy great love. zzz qqq. :) !!")],
                               "id int, text string")
    rows = scoring.sentence_rows(df, lex, ["id"]).orderBy("pos").collect()
    # "Not happy about the delay?" = 2 - 1 - 1; "HAPPY happy!" = 2 + 2; then 2 + 3 clamped to 4;
    # unknown words only give 2; a sentence of symbols has no words and is 2.
    assert [r["class"] for r in rows] == [0, 4, 4, 2, 2]


def test_empty_and_null_texts_score_minus_one(spark):
    lex = _lex(spark)
    df = spark.createDataFrame([(1, None), (2, ""), (3, "   ")], "id int, text string")
    rows = scoring.score_posts(df, lex).collect()
    assert all(r["main_class"] == -1 and r["average"] == -1.0 and r["weighted"] == -1.0 and
               r["label"] == "NOT_UNDERSTOOD" for r in rows)


def test_join_form_equals_inline_form(spark, small_dir):
    from moodstream.sources.tables import read_table
    posts = read_table(spark, small_dir, "posts").select("post_id", "received_at", "text")
    lex_df = read_table(spark, small_dir, "lexicon")
    inline = scoring.load_lexicon(lex_df)
    joined = scoring.load_lexicon(lex_df, max_inline_terms=1)
    assert inline.inline and not joined.inline
    cols = ["post_id", "received_at", "main_class", "average", "weighted", "label"]
    a = scoring.score_posts(posts, inline).select(*cols)
    b = scoring.score_posts(posts, joined).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


_word = st.sampled_from(["happy", "bad", "not", "no", "never", "great", "awful", "delay", "plane", "Ünïcode"])
_sep = st.sampled_from([" ", ", ", ". ", "! ", "? ", "\n", "... "])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(_word, _sep), min_size=0, max_size=25))
def test_weighted_lies_between_sentence_classes(spark, parts):
    text = "".join(w + s for w, s in parts)
    lex = _lex(spark)
    df = spark.createDataFrame([(text,)], "text string")
    row = scoring.score_posts(df, lex, keep_sentences=True).first()
    classes = [s["class"] for s in row["sentences"]]
    if not classes:
        assert row["weighted"] == -1.0 and row["label"] == "NOT_UNDERSTOOD"
    else:
        assert min(classes) - 1e-9 <= row["weighted"] <= max(classes) + 1e-9
        assert all(0 <= c <= 4 for c in classes)
        assert not math.isnan(row["weighted"])


def test_lexicon_bound_is_checked_with_bounded_read(spark):
    many = {f"w{i:04d}": 1 for i in range(30)}
    lex = _lex(spark, many, max_inline=10)
    assert not lex.inline and lex.table is not None


def test_rows_of_one_label_are_scored_once(spark):
    texts = ["What a delay.", "Happy and great!", "The gate is open.", None, "", "What a delay."]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    negative = scoring.labelled_as(df, _lex(spark), "NEGATIVE")
    assert negative.columns == ["id", "text"]
    assert sorted(r["id"] for r in negative.collect()) == [0, 5]
    # Sentences and words are each found by one expression.
    assert negative._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 2
