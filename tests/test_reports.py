"""Sentence patterns of the user's own, and a lexicon learned from labels."""

from __future__ import annotations

from moodstream.operators import learned_lexicon, scoring


def test_learned_weights(spark):
    # Made-up labelled texts: 20 positive, 80 negative; "superb" is in 6 positive ones, "plane" in all.
    rows = [("positive", "SUPERB superb plane" if i < 6 else "plane") for i in range(20)] + [("negative", "plane")] * 80
    rows += [("neutral", "superb"), (None, "superb"), ("positive", None)]
    df = spark.createDataFrame(rows, "airline_sentiment string, text string")
    found = {r["term"]: r for r in learned_lexicon.learn_weights(df).collect()}
    assert {k: tuple(r)[1:] for k, r in found.items()} == {"superb": (6, 0, 4.0, 2), "plane": (20, 80, 1.0, 0)}
    assert learned_lexicon.learn_weights(df.where("airline_sentiment = 'positive'")).count() == 0
    # The result serves as the scorer's lexicon.
    scorer = scoring.load_lexicon(learned_lexicon.learn_weights(df))
    assert scoring.label_only(spark.createDataFrame([("Superb!",)], "text string"), scorer).first()["label"] == "POSITIVE"
