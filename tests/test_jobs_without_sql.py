"""Jobs without an exact expected-result query, checked against brute force, error
bounds of their sketches, or the laws their results must obey."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from moodstream.functions.labels import sentiment_label
from moodstream.operators.features import english_stop_words
from moodstream.plans import labelled, models, posts, streams
from tests.conftest import duck

LETTERS = regex.compile(r"\p{L}+")


def _rank_ok(values: list[float], estimate: float, q: float) -> bool:
    """The estimate is a value of the group whose rank is within 0.01 N of q N."""
    vals = sorted(values)
    n = len(vals)
    if estimate not in vals:
        return False
    below = sum(1 for v in vals if v < estimate)
    upto = sum(1 for v in vals if v <= estimate)
    target = q * n
    return below - 0.01 * n <= target <= upto + 0.01 * n


def test_top_terms_by_label_brute_force(spark, small_dir):
    stop = set(english_stop_words())
    df = spark.read.parquet(f"{small_dir}/posts.parquet").where(F.col("lang") == "en").select("text")
    from moodstream.operators import scoring
    from moodstream.sources.tables import read_table
    lex = scoring.load_lexicon(read_table(spark, small_dir, "lexicon"))
    labelled_rows = scoring.label_only(df, lex).collect()
    counts = defaultdict(Counter)
    for r in labelled_rows:
        for w in LETTERS.findall((r["text"] or "").lower()):
            if len(w) > 1 and w not in stop:
                counts[r["label"]][w] += 1
    expected = set()
    for label, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        expected |= {(label, i + 1, w, n) for i, (w, n) in enumerate(ranked)}
    got = {(r["label"], r["rank"], r["word"], r["occurrences"]) for r in posts.top_terms_by_label(spark, small_dir).collect()}
    assert got == expected


def test_approx_distinct_within_bounds(spark, small_dir):
    con = duck(small_dir)
    exact = dict(con.execute("SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT text) FROM posts GROUP BY 1").fetchall())
    rows_exact = dict(con.execute("SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), count(*) FROM posts GROUP BY 1").fetchall())
    for r in posts.approx_distinct_texts_per_day(spark, small_dir).collect():
        assert r["rows"] == rows_exact[r["day"]]
        assert abs(r["texts"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_approx_distinct_users_within_bounds(spark, small_dir):
    from moodstream.plans.posts_sql import SCORED_POSTS_CTE
    con = duck(small_dir)
    exact = {(d, l): n for d, l, n in con.execute(
        f"WITH {SCORED_POSTS_CTE} SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE), label, count(DISTINCT user_id) "
        "FROM scored WHERE lang = 'en' GROUP BY 1, 2").fetchall()}
    got = {(r["day"], r["label"]): r["users"] for r in posts.approx_distinct_users_by_label_day(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_text_length_quantiles_rank_bound(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/posts.parquet").where(F.col("text").isNotNull()).select("lang", "text").collect()
    groups = defaultdict(list)
    for r in raw:
        groups[r["lang"]].append(len(r["text"]))
    for r in posts.approx_text_length_quantiles(spark, odd_dir).collect():
        vals = groups[r["lang"]]
        assert r["rows"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(vals, r[col], q), (r["lang"], col)


def test_approx_arrival_delay_rank_bound(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/posts.parquet").select("created_at", "received_at").collect()
    groups = defaultdict(list)
    for r in raw:
        import datetime as dt
        day = r["created_at"].astimezone(dt.timezone.utc).date() if r["created_at"].tzinfo else r["created_at"].date()
        groups[day].append((r["received_at"] - r["created_at"]).total_seconds())
    for r in posts.approx_arrival_delay_percentiles(spark, odd_dir).collect():
        vals = groups[r["day"]]
        assert r["rows"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5) and _rank_ok(vals, r["p95"], 0.95)


def test_approx_top_hashtags_bounds(spark, odd_dir):
    exact = {r["hashtag"]: r["posts"] for r in posts.hashtag_counts(spark, odd_dir, k=100000).collect()}
    n = spark.read.parquet(f"{odd_dir}/posts.parquet").count()
    got = {r["hashtag"]: r["posts"] for r in posts.approx_top_hashtags(spark, odd_dir).collect()}
    assert len(got) <= 50
    for tag, est in got.items():
        assert exact[tag] <= est <= exact[tag] + 0.001 * n
    top50 = sorted(exact.items(), key=lambda kv: (-kv[1], kv[0]))[:50]
    assert all(tag in got for tag, c in top50 if c > 0.002 * n)


def test_hashed_counts_sum_to_token_count(spark, odd_dir):
    buckets = labelled.hashing_tf(spark, odd_dir).groupBy("tweet_id").agg(F.sum("count").alias("n"))
    tokens = (labelled.remove_stop_words(spark, odd_dir).groupBy("tweet_id")
              .agg(F.sum(F.size("without_stopwords")).alias("n")).where(F.col("n") > 0))
    assert buckets.exceptAll(tokens).count() == 0 and tokens.exceptAll(buckets).count() == 0


def test_remove_stop_words_brute_force(spark, odd_dir):
    stop = set(english_stop_words())
    for r in labelled.remove_stop_words(spark, odd_dir).collect():
        assert r["without_stopwords"] == [t for t in r["words"] if t.lower() not in stop]


def test_feature_vectors_laws(spark, small_dir):
    fv = labelled.feature_vectors(spark, small_dir).collect()
    index = {r["airline_sentiment"]: r["label"] for r in labelled.label_index(spark, small_dir).collect()}
    truth = {r["tweet_id"]: r["airline_sentiment"] for r in spark.read.parquet(f"{small_dir}/labelled_posts.parquet").collect()}
    for r in fv:
        assert r["feature_indices"] == sorted(r["feature_indices"])
        assert sum(r["feature_counts"]) == len(r["without_stopwords"])
        assert r["label"] == index[truth[r["tweet_id"]]]


def test_watermarked_counts_never_exceed_complete_counts(spark, small_dir):
    final = {(r["window_start"], r["label"]): r["posts"] for r in streams.watermarked_window_counts(spark, small_dir).collect()}
    complete = {(r["window_start"], r["label"]): r["posts"] for r in streams.windowed_sentiment_stream(spark, small_dir).collect()}
    assert final and all(k in complete and v <= complete[k] for k, v in final.items())


def test_learned_sentence_scorer_laws(spark, small_dir):
    out = models.learned_sentence_scorer(spark, small_dir)
    check = out.withColumn("expected", sentiment_label(F.col("weighted"))).collect()
    assert len(check) == spark.read.parquet(f"{small_dir}/posts.parquet").count()
    for r in check:
        assert r["label"] == r["expected"]
        assert r["weighted"] == -1.0 or 0.0 <= r["weighted"] <= 4.0


def test_sentence_classifier_eval_laws(spark, small_dir):
    r = models.sentence_classifier_eval(spark, small_dir).first()
    con = duck(small_dir)
    held_out = con.execute(
        "SELECT count(*) FROM labelled_sentences WHERE sentiment IN ('very negative','negative','neutral','positive','very positive') "
        "AND CAST(('0x' || substr(md5('42:' || CAST(sentence_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 80").fetchall()[0][0]
    assert r["test_rows"] == held_out
    assert 0.0 <= r["accuracy"] <= r["within_one"] <= 1.0


REPORT = re.compile(
    r"^ Random Forest:\n    Accuracy - (\S+)\n    Precision - (\S+)\n    Recall - (\S+)\n    Score - (\S+)\n\n"
    r" Logistic Regression::\n    Accuracy - (\S+)\n    Precision - (\S+)\n    Recall - (\S+)\n    Score - (\S+)\n\n\n"
    r"\nThe best accuracy is of  (\S+)\n\Z")


def test_report_layout_and_agreement(spark, small_dir):
    text = models.classifier_report_text(spark, small_dir).first()["value"]
    m = REPORT.match(text)
    assert m, text
    nums = [float(x) for x in m.groups()]
    metrics = {r["model"]: r for r in models.train_compare_classifiers(spark, small_dir).collect()}
    rf, lr = metrics["random_forest"], metrics["logistic_regression"]
    assert nums[:4] == pytest.approx([rf["accuracy"], rf["weighted_precision"], rf["weighted_recall"], rf["weighted_f1"]])
    assert nums[4:8] == pytest.approx([lr["accuracy"], lr["weighted_precision"], lr["weighted_recall"], lr["weighted_f1"]])
    assert nums[8] == pytest.approx(max(rf["accuracy"], lr["accuracy"]))
    assert rf["weighted_recall"] == pytest.approx(rf["accuracy"]) and lr["weighted_recall"] == pytest.approx(lr["accuracy"])
    assert rf["best"] != lr["best"] and (rf["best"] == (rf["accuracy"] > lr["accuracy"]))


def test_cross_validation_scores_shape(spark, small_dir):
    rows = models.cross_validation_scores(spark, small_dir).collect()
    assert len(rows) == 12
    for model in ("random_forest", "logistic_regression"):
        mine = [r for r in rows if r["model"] == model]
        assert len(mine) == 6 and sum(r["chosen"] for r in mine) == 1
        assert all(0.0 <= r["mean_f1"] <= 1.0 for r in mine)
        assert max(mine, key=lambda r: r["mean_f1"])["chosen"]


def test_score_stream_with_model_rows(spark, small_dir):
    got = models.score_stream_with_model(spark, small_dir)
    expected = (spark.read.parquet(f"{small_dir}/posts.parquet")
                .where((F.col("lang") == "en") & F.col("text").isNotNull()).select("post_id", "received_at"))
    assert got.select("post_id", "received_at").exceptAll(expected).count() == 0
    assert expected.exceptAll(got.select("post_id", "received_at")).count() == 0
    labels = {r[0] for r in spark.read.parquet(f"{small_dir}/labelled_posts.parquet").select("airline_sentiment").distinct().collect()}
    assert {r["prediction"] for r in got.select("prediction").distinct().collect()} <= labels
