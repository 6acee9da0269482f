"""Classifier features: tokens, stop words, hashed buckets, label index, keyed split."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from moodstream.functions.hashing import keyed_bucket
from moodstream.operators import features


def test_tokens_and_stop_words(spark):
    # Made-up tweet texts for the test.
    rows = [(1, "@United  The flight, was NOT good!  "), (2, " a\tb\nc"), (3, ""), (4, "   ")]
    df = spark.createDataFrame(rows, "id int, text string")
    out = {r["id"]: (r["words"], r["without_stopwords"]) for r in features.remove_stop_words(df).collect()}
    assert out[1] == (["@united", "", "the", "flight,", "was", "not", "good!"], ["@united", "", "flight,", "good!"])
    assert out[2] == (["", "a", "b", "c"], ["", "b", "c"])
    assert out[3] == ([""], [""])
    assert out[4] == ([], [])


def test_stop_word_list(spark):
    words = features.english_stop_words()
    assert len(words) == 181
    assert {"no", "not", "nor", "the", "was", "i", "me", "my"} <= set(words)


def test_hashed_buckets(spark):
    tf = HashingTF(numFeatures=1000)
    assert [tf.indexOf(w) for w in ["good", "flight", "bad", "happy", ""]] == [168, 29, 956, 347, 372]
    df = spark.createDataFrame([(1, "good good flight bad the"), (2, "")], "id int, text string")
    rows = features.bucket_rows(df, ["id"]).orderBy("id", "bucket").collect()
    assert [(r["id"], r["bucket"], r["count"]) for r in rows] == [(1, 29, 1), (1, 168, 2), (1, 956, 1), (2, 372, 1)]


def test_label_index_orders_by_frequency_then_label(spark):
    df = spark.createDataFrame([(x,) for x in "z z b b a c c c".split()], "airline_sentiment string")
    got = {r["airline_sentiment"]: r["label"] for r in features.label_index_table(df).collect()}
    assert got == {"c": 0.0, "b": 1.0, "z": 2.0, "a": 3.0}
    model = features.label_indexer().fit(df)
    assert list(model.labels) == ["c", "b", "z", "a"]


def test_keyed_split_is_partition_independent(spark):
    df = spark.range(0, 2000).select(F.col("id").cast("string").alias("k"))
    a = df.repartition(7).select("k", keyed_bucket(F.col("k")).alias("b"))
    b = df.coalesce(1).select("k", keyed_bucket(F.col("k")).alias("b"))
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("b") < 80).count() / 2000
    assert 0.75 < share < 0.85


def test_keyed_bucket_matches_digest(spark):
    import hashlib
    key = "12345"
    expected = int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 100
    got = spark.createDataFrame([(key,)], "k string").select(keyed_bucket(F.col("k"))).first()[0]
    assert got == expected
