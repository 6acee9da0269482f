"""Judge URLs by host and path rules, and the rest by character models of the URLs that the rules settle.

Two variable-order Markov models, one of allowed and one of blocked URLs, give
every character's probability after the characters before it. A URL is allowed
if its log-likelihood difference per character reaches a threshold set on
settled URLs that the models have not seen. Everything is built from DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.common import ascii_lower, stored

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))
LONGEST = 4  # characters of the longest sequences counted
# Sequences that make up at least this share of all places, 50,000 at most, are
# broadcast to the places they stand at; the others are joined by a shuffle.
LEAST_SHARE = 1 / 50_000
SMOOTHING = 4.0
CHARACTERS = 128.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path; both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    known = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(known, parts, 1)), F.regexp_extract(known, parts, 2)


def fitting_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, both null if none does."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, rest = rule.partition("/")
        fits.append((rule, verdict, ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)))
    return (F.coalesce(*[F.when(fit, F.lit(rule)) for rule, _, fit in fits]),
            F.coalesce(*[F.when(fit, F.lit(verdict)) for _, verdict, fit in fits]))


def sequences(urls: DataFrame) -> DataFrame:
    """A row for each character of column ``url``: ``seen``, the character and those before it, digits as 0."""
    plain = F.regexp_replace(ascii_lower(F.col("url")), "[0-9]", "0")
    padded = F.concat(F.lit("^" * (LONGEST - 1)), plain, F.lit("$"))
    places = F.explode(F.sequence(F.lit(1), F.length("padded") - (LONGEST - 1)))
    return (urls.withColumn("padded", padded).select("*", places.alias("place"))
            .withColumn("seen", F.substr("padded", F.col("place"), F.lit(LONGEST))).drop("padded", "place"))


def character_models(urls: DataFrame) -> DataFrame:
    """(seen, uses, gain) for every sequence of ``LONGEST`` characters in (url, allowed); null ``allowed`` teaches nothing.

    gain: log-probability of the last character after the others among allowed
    URLs, less that among blocked ones. Each length is smoothed by the one below.
    A sequence that no URL teaches has the gain of its longest end that one does.
    """
    longest = stored(sequences(urls).groupBy("seen").agg(
        F.count("*").alias("uses"), F.count_if("allowed").alias("allow"), F.count_if(~F.col("allowed")).alias("block")), "url-sequences")
    model = None
    for length in range(1, LONGEST + 1):
        table = longest.groupBy(F.right("seen", F.lit(length)).alias("seen")).agg(*[F.sum(c).alias(c) for c in ("uses", "allow", "block")])
        table = table.withColumn("context", F.left("seen", F.lit(length - 1)))
        totals = table.groupBy("context").agg(F.sum("allow").alias("of_allow"), F.sum("block").alias("of_block"))
        table = table.join(totals, "context")
        if model is None:
            table = table.withColumns({"p_allow": F.lit(1 / CHARACTERS), "p_block": F.lit(1 / CHARACTERS), "gain": F.lit(0.0)})
        else:
            table = table.withColumn("shorter", F.right("seen", F.lit(length - 1))).join(
                model.select(F.col("seen").alias("shorter"), "p_allow", "p_block", "gain"), "shorter")
        smooth = lambda side: (F.col(side) + SMOOTHING * F.col(f"p_{side}")) / (F.col(f"of_{side}") + SMOOTHING)
        gain = F.when(F.col("allow") + F.col("block") > 0, F.log(smooth("allow") / smooth("block"))).otherwise(F.col("gain"))
        model = stored(table.select("seen", "uses", smooth("allow").alias("p_allow"), smooth("block").alias("p_block"), gain.alias("gain")), "url-model")
    return model.select("seen", "uses", "gain")


def score_urls(urls: DataFrame, model: DataFrame) -> DataFrame:
    """(url, score) for each distinct ``url``: the mean gain of its characters. ``model`` must know all their sequences."""
    least = (model.agg(F.sum("uses")).first()[0] or 0) * LEAST_SHARE
    gains = model.select(F.col("seen").alias("known"), "gain")
    places = sequences(urls.select("url").distinct()).join(F.broadcast(gains.where(F.col("uses") >= least)), F.col("seen") == F.col("known"), "left")
    # One row for all frequent sequences of a URL, and one for each other sequence.
    parts = (places.groupBy("url", F.when(F.col("known").isNull(), F.col("seen")).alias("rare"))
             .agg(F.count("*").alias("places"), F.sum("gain").alias("frequent_gain")))
    # The row of the frequent ones joins nothing: its key is longer than any sequence.
    key = F.coalesce("rare", F.concat(F.lit("-" * LONGEST), F.xxhash64("url").cast("string")))
    scored = parts.withColumn("key", key).join(gains.where(F.col("uses") < least), F.col("key") == F.col("known"), "left")
    total = F.sum(F.coalesce("frequent_gain", F.col("gain") * F.col("places")))
    return scored.groupBy("url").agg((total / F.sum("places")).alias("score"))


def best_threshold(scored: DataFrame) -> float:
    """The score that best separates (score, allowed): least sum of both error rates, midway between scores."""
    bins = scored.groupBy(F.round(F.greatest(F.lit(-20.0), F.least("score", F.lit(20.0))), 2).alias("at")).agg(
        F.count_if("allowed").alias("allow"), F.count_if(~F.col("allowed")).alias("block"))
    below = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    wrong = (F.coalesce(F.sum("allow").over(below), F.lit(0)) / F.greatest(F.sum("allow").over(everything), F.lit(1))
             + (F.sum("block").over(everything) - F.coalesce(F.sum("block").over(below), F.lit(0)))
             / F.greatest(F.sum("block").over(everything), F.lit(1)))
    middle = (F.col("at") + F.coalesce(F.lag("at").over(Window.orderBy("at")), F.col("at") - 0.01)) / 2
    best = bins.select(middle.alias("middle"), wrong.alias("wrong")).orderBy("wrong", F.abs("middle")).first()
    return best["middle"] if best else 0.0


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES) -> DataFrame:
    """(id, host, path, rule, verdict, score) of every row of ``pages``.

    A URL that a rule fits gets the rule's verdict and no score. The others are
    judged by the models, learned from four fifths of the settled URLs; the rest
    sets the threshold. Without settled URLs of both verdicts all scores are 0
    or of one sign, and URLs at the threshold are allowed. Null counts as empty.
    """
    host, path = host_and_path(F.col(url_col))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = (pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"), host.alias("host"), path.alias("path"))
              .withColumn("rule", rule).withColumn("settled", verdict))
    urls = judged.select("url", (F.col("settled") == "allow").alias("allowed"))
    settled = urls.where("allowed IS NOT NULL")
    calibration = F.abs(F.xxhash64("url") % 5) == 0
    model = character_models(urls.select("url", F.when(~calibration, F.col("allowed")).alias("allowed")))
    threshold = best_threshold(score_urls(settled.where(calibration), model).join(settled.where(calibration).distinct(), "url"))
    scores = score_urls(judged.where("settled IS NULL"), model).withColumnRenamed("url", "scored_url")
    unsettled = judged.where("settled IS NULL").join(scores, F.col("url") == F.col("scored_url"))
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return (judged.where("settled IS NOT NULL").select("id", "host", "path", "rule", F.col("settled").alias("verdict"), F.lit(None).cast("double").alias("score"))
            .unionByName(unsettled.select("id", "host", "path", "rule", by_model.alias("verdict"), "score")))
