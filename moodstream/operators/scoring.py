"""Lexicon sentiment scorer: text -> sentences -> classes -> scores -> label.

A post is split into sentences (see ``functions.text.SENTENCE_PATTERN``). Each
sentence's words are looked up in a weighted lexicon; a word's weight is
negated when the word before it is a negator. The sentence class is
``2 + sum of scores`` clamped to 0..4 (0 very negative, 4 very positive).
From the classes ``c`` and UTF-16 lengths ``n`` of a post's ``k`` sentences:

* ``main_class`` - class of the longest sentence, the first winning ties;
* ``average``    - ``sum(c) / k``;
* ``weighted``   - ``sum(c * n) / sum(n)``, which decides the label;

all three are -1 for a post without sentences.

Two physical forms compute the same result:

* inline - the lexicon becomes a literal map inside higher-order array
  functions; no shuffle at all, usable in append-mode streams. Used when the
  lexicon has at most ``MAX_INLINE_TERMS`` terms (checked by a bounded read).
* join   - for larger lexicons: the words of distinct texts are joined to the
  lexicon, their weights added up per sentence, and these sums joined back to
  the rows by a digest of the text.

The join form groups rows, which a stream could only do with unbounded state.
On a stream, a large lexicon therefore scores each micro-batch by itself into a
table, and the query goes on from that table (``sinks.through_table``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions import text as tx
from moodstream.functions.labels import sentiment_label
from moodstream.session import work_path
from moodstream.streaming import sinks

# Words that flip the sign of the next word's weight.
NEGATORS = ["not", "no", "never"]

# Largest lexicon inlined into the plan as a literal map. Map lookups in a
# literal are linear scans, so beyond this the join form is cheaper.
MAX_INLINE_TERMS = 2000

NEUTRAL_CLASS = 2
MIN_CLASS = 0
MAX_CLASS = 4


@dataclass(frozen=True)
class Lexicon:
    """A term -> weight table, inlined when small, joined when large.

    ``scored_in`` is where a large lexicon stores the scored rows of a stream; by
    default each run takes a new folder.
    """

    terms: dict | None
    table: DataFrame | None
    scored_in: str | None = None

    @property
    def inline(self) -> bool:
        return self.terms is not None


def load_lexicon(lexicon_df: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS) -> Lexicon:
    """Read at most ``max_inline_terms + 1`` rows; inline the lexicon if it fits."""
    rows = (lexicon_df.select("term", "weight")
            .where(F.col("term").isNotNull() & F.col("weight").isNotNull())
            .limit(max_inline_terms + 1).collect())
    if len(rows) <= max_inline_terms:
        return Lexicon({r["term"]: int(r["weight"]) for r in rows}, None)
    return Lexicon(None, lexicon_df.select("term", F.col("weight").cast("int").alias("weight")))


def _usable(terms: dict) -> list[tuple[str, int]]:
    # Terms that are not letter runs can never equal a word; leave them out.
    return sorted((t, w) for t, w in terms.items() if t and t.isalpha())


def _lexicon_map(terms: dict) -> Column:
    usable = _usable(terms)
    if not usable:
        return F.create_map().cast("map<string,int>")
    return F.map_from_arrays(F.array(*[F.lit(t) for t, _ in usable]),
                             F.array(*[F.lit(w) for _, w in usable]))


def _weight(lex_map: Column, terms: dict, w: Column) -> Column:
    """A word's lexicon weight, 0 if unknown.

    Map lookups in a literal map scan its keys, so the word is first tested
    against the terms as an IN list, which is planned as a hash-set lookup;
    most words are not in the lexicon and stop there.
    """
    known = [t for t, _ in _usable(terms)]
    if not known:
        return F.lit(0)
    return F.when(w.isin(*known), F.coalesce(F.try_element_at(lex_map, w), F.lit(0))).otherwise(F.lit(0))


def _negated(words: Column, j: Column, negators: list[str]) -> Column:
    prev = F.get(words, j - 1)
    return F.when(prev.isin(*negators), F.lit(-1)).otherwise(F.lit(1))


def _clamp_class(total: Column) -> Column:
    return F.least(F.greatest(total + F.lit(NEUTRAL_CLASS), F.lit(MIN_CLASS)), F.lit(MAX_CLASS))


def sentence_array(text, lexicon: Lexicon, pattern: str = tx.SENTENCE_PATTERN,
                   negators: list[str] = NEGATORS) -> Column:
    """``array<struct<pos, sentence, n, class>>`` for a text (inline form)."""
    lex = _lexicon_map(lexicon.terms)
    split = F.transform(tx.sentences(text, pattern),
                        lambda s: F.struct(s.alias("sentence"), tx.words(s).alias("words")))

    def scored(x, i):
        ws = x["words"]
        scores = F.transform(ws, lambda w, j: _weight(lex, lexicon.terms, w) * _negated(ws, j, negators))
        total = F.aggregate(scores, F.lit(0), lambda acc, v: acc + v)
        return F.struct((i + 1).alias("pos"), x["sentence"].alias("sentence"),
                        tx.utf16_length(x["sentence"]).alias("n"), _clamp_class(total).alias("class"))

    return F.coalesce(F.transform(split, scored),
                      F.array().cast("array<struct<pos:int,sentence:string,n:int,class:int>>"))


def split_array(text, pattern: str = tx.SENTENCE_PATTERN) -> Column:
    """``array<struct<pos, sentence, n>>``: sentences and their lengths, no classes."""
    return F.coalesce(
        F.transform(tx.sentences(text, pattern),
                    lambda s, i: F.struct((i + 1).alias("pos"), s.alias("sentence"), tx.utf16_length(s).alias("n"))),
        F.array().cast("array<struct<pos:int,sentence:string,n:int>>"))


def score_columns(arr) -> dict[str, Column]:
    """Post scores from a sentence array (see module docstring)."""
    arr = F.col(arr) if isinstance(arr, str) else arr
    k = F.size(arr)
    init = F.struct(F.lit(-1).alias("n"), F.lit(-1).alias("c"))
    longest = F.aggregate(arr, init, lambda acc, x: F.when(
        x["n"] > acc["n"], F.struct(x["n"].alias("n"), x["class"].alias("c"))).otherwise(acc))
    zero = F.lit(0).cast("long")
    sum_c = F.aggregate(arr, zero, lambda acc, x: acc + x["class"])
    sum_cn = F.aggregate(arr, zero, lambda acc, x: acc + x["class"] * x["n"])
    sum_n = F.aggregate(arr, zero, lambda acc, x: acc + x["n"])
    has = k > 0
    main_class = F.when(has, longest["c"]).otherwise(F.lit(-1)).cast("int")
    average = F.when(has, F.try_divide(sum_c.cast("double"), k)).otherwise(F.lit(-1.0))
    weighted = F.when(has, F.try_divide(sum_cn.cast("double"), sum_n)).otherwise(F.lit(-1.0))
    return {"main_class": main_class, "average": average, "weighted": weighted}


def _sentences_by_join(df: DataFrame, text_col: str, lexicon: Lexicon, pattern: str,
                       negators: list[str]) -> DataFrame:
    """Join form of ``sentence_array``: adds ``_sentences`` to ``df``."""
    digest = F.unhex(F.md5(F.col(text_col).cast("binary")))
    texts = df.select(digest.alias("_text"), F.col(text_col).alias("text")).where("_text is not null").dropDuplicates(["_text"])
    in_sentences = texts.select("_text", F.posexplode(F.transform(tx.sentences("text", pattern), tx.words)).alias("_pos", "_words"))
    words = in_sentences.select("_text", "_pos", F.posexplode("_words").alias("_j", "term"),
                                _negated(F.col("_words"), F.col("_j"), negators).alias("_sign"))
    # Only words of the lexicon go on from here, so few rows are grouped.
    totals = (words.join(lexicon.table, "term").groupBy("_text", "_pos").agg(F.sum(F.col("weight") * F.col("_sign")).cast("int").alias("_total"))
              .groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("_pos", "_total"))).alias("_totals")))
    total = lambda sentence: F.coalesce(F.try_element_at("_totals", sentence["pos"] - 1), F.lit(0))
    classed = F.transform(split_array(F.col(text_col), pattern), lambda sentence: F.struct(
        sentence["pos"].alias("pos"), sentence["sentence"].alias("sentence"), sentence["n"].alias("n"), _clamp_class(total(sentence)).alias("class")))
    return df.withColumn("_text", digest).join(totals, "_text", "left").withColumn("_sentences", classed).drop("_text", "_totals")


def _scored(df: DataFrame, lexicon: Lexicon, score: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """The result of ``score`` on a stream that it can't score directly; None where it can."""
    if lexicon.inline or not df.isStreaming:
        return None
    return sinks.through_table(df, score, lexicon.scored_in or work_path(df.sparkSession, "scored"))


def with_sentences(df: DataFrame, lexicon: Lexicon, text_col: str = "text", out: str = "sentences",
                   pattern: str = tx.SENTENCE_PATTERN, negators: list[str] = NEGATORS) -> DataFrame:
    """Add the scored sentence array of ``text_col`` as column ``out``."""
    if lexicon.inline:
        return df.withColumn(out, sentence_array(F.col(text_col), lexicon, pattern, negators))
    ahead = _scored(df, lexicon, lambda batch: with_sentences(batch, lexicon, text_col, out, pattern, negators))
    return ahead or _sentences_by_join(df, text_col, lexicon, pattern, negators).withColumnRenamed("_sentences", out)


def score_posts(df: DataFrame, lexicon: Lexicon, text_col: str = "text", keep_sentences: bool = False,
                pattern: str = tx.SENTENCE_PATTERN, negators: list[str] = NEGATORS) -> DataFrame:
    """Add ``main_class``, ``average``, ``weighted`` and ``label`` to every row."""
    ahead = _scored(df, lexicon, lambda batch: score_posts(batch, lexicon, text_col, keep_sentences, pattern, negators))
    if ahead:
        return ahead
    scored = with_sentences(df, lexicon, text_col, "_sent", pattern, negators)
    cols = score_columns("_sent")
    scored = scored.withColumns(cols).withColumn("label", sentiment_label(F.col("weighted")))
    if keep_sentences:
        return scored.withColumnRenamed("_sent", "sentences")
    return scored.drop("_sent")


def label_only(df: DataFrame, lexicon: Lexicon, text_col: str = "text", out: str = "label") -> DataFrame:
    """Add only the sentiment label of ``text_col`` as ``out``."""
    ahead = _scored(df, lexicon, lambda batch: label_only(batch, lexicon, text_col, out))
    if ahead:
        return ahead
    scored = with_sentences(df, lexicon, text_col, "_sent")
    return scored.withColumn(out, sentiment_label(score_columns("_sent")["weighted"])).drop("_sent")


def labelled_as(df: DataFrame, lexicon: Lexicon, label: str, text_col: str = "text") -> DataFrame:
    """The rows whose ``text_col`` has this sentiment label; no column is added."""
    labelled = label_only(df, lexicon, text_col, "_label")
    # Spark moves a filter on a computed column below the computation, and repeats it there for every use of its
    # parts: each text would be scored many times. It doesn't move filters below exploded columns.
    return labelled.withColumn("_label", F.explode(F.array("_label"))).where(F.col("_label") == label).drop("_label")


def sentence_rows(df: DataFrame, lexicon: Lexicon, keep: list[str], text_col: str = "text",
                  pattern: str = tx.SENTENCE_PATTERN) -> DataFrame:
    """One row per sentence: ``keep`` columns, then pos, sentence, n, class."""
    scored = with_sentences(df, lexicon, text_col, "_sent", pattern)
    return scored.select(*keep, F.inline("_sent"))


def split_rows(df: DataFrame, keep: list[str], text_col: str = "text",
               pattern: str = tx.SENTENCE_PATTERN) -> DataFrame:
    """One row per sentence: ``keep`` columns, then pos, sentence, n."""
    return df.select(*keep, F.inline(split_array(F.col(text_col), pattern)))
