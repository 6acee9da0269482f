"""Score texts with a hierarchical Pitman-Yor language model.

Each word is drawn in the restaurant of its context, the whole word before it.
All contexts share one parent restaurant. In a restaurant a word's occurrences
(customers) sit at tables; every table sends one customer to the parent. In each
sweep all customers are seated anew given the totals of the sweep before, and a
word's probability is averaged over the last sweeps. The parent's base measure
has no atoms: what it gives to new tables is the chance of a word never seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.llm.common import fold, stored

END = b"\n"  # closes every text; no word holds white space
STRENGTH = 1.0
# Distinct pairs of words that a task counts before it passes them on.
PAIRS_HELD = 1 << 20
# At most this many of the most frequent pairs are looked up in every task; others by a join.
COMMON_PAIRS = 1 << 18
# Texts whose rare pairs a task holds at once.
TEXTS_HELD = 500


def pairs_of(text: str | None) -> list[bytes]:
    """Each lower-cased word, and the end of the text, after the word before it and a space; nothing stands before the first."""
    # On bytes, lower() and split() touch only A-Z and the six ASCII white-space characters.
    words = (text or "").encode().lower().split()
    return [b"%b %b" % pair for pair in zip([b"", *words], [*words, END])]


def count_pairs(texts: DataFrame) -> DataFrame:
    """(context, word, uses, n) of every distinct pair in ``texts`` (text, held_out); ``n`` counts rows not held out only."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {False: Counter(), True: Counter()}

        def drained(held_out: bool) -> pa.RecordBatch:
            pairs = counts[held_out]
            split, uses = [p.split(b" ") for p in pairs], pa.array(pairs.values(), pa.int64())
            rows = pa.RecordBatch.from_arrays(
                [pa.array([c for c, _ in split], pa.binary()), pa.array([w for _, w in split], pa.binary()), uses,
                 pa.array(np.zeros(len(pairs), dtype=np.int64)) if held_out else uses], ["context", "word", "uses", "n"])
            pairs.clear()
            return rows

        for batch in batches:
            for text, held_out in zip(batch.column(0), batch.column(1).to_pylist()):
                counts[held_out].update(pairs_of(text.as_py()))
                if len(counts[held_out]) > PAIRS_HELD:
                    yield drained(held_out)
        yield from map(drained, counts)

    return (texts.mapInArrow(count, "context binary, word binary, uses long, n long")
            .groupBy("context", "word").agg(F.sum("uses").alias("uses"), F.sum("n").alias("n")))


def discount(ones: float, twos: float) -> float:
    """The discount of restaurants in which so many words have one and two customers."""
    return float(np.clip((ones + 0.5) / (ones + 2 * twos + 1), 0.05, 0.95))


def seat(customers: np.ndarray, pull: np.ndarray, discount: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Tables opened as each entry's customers sit down one after another.

    ``pull`` is the weight of opening a table. The first customer always opens
    one. Customers enter in groups of up to a sixteenth of those seated (so one
    by one at first), a group sharing one probability.
    """
    tables = np.ones(len(customers), dtype=np.int64)
    todo, seated = np.flatnonzero(customers > 1), 1
    while len(todo):
        group = np.minimum(max(1, seated // 16), customers[todo] - seated)
        stay = np.maximum(seated - discount[todo] * tables[todo], 1e-9)
        tables[todo] += rng.binomial(group, pull[todo] / (pull[todo] + stay))
        seated += max(1, seated // 16)
        todo = todo[customers[todo] > seated]
    return tables


def with_tables(totals: DataFrame, key: str, repeated: DataFrame, tables: list[Column]) -> DataFrame:
    """``totals`` with ``tables``, the sums of each of ``tables`` by ``key``; a pair seen once always has one table."""
    sums = repeated.groupBy(key).agg(F.array(*[F.sum(t) for t in tables]).alias("sums"))
    more = F.coalesce("sums", F.array_repeat(F.lit(0).cast("long"), len(tables)))
    return totals.join(sums, key, "left").withColumn("tables", F.transform(more, lambda t: t + F.col("singles"))).drop("sums")


def parent_shares(words: DataFrame, number: int) -> tuple[Column, float]:
    """Each word's probability in the parent, and that of a word never seen, averaged over ``number`` seatings.

    A word has as many customers there as tables in all contexts, at one table.
    """
    sums = words.agg(F.count("*"), *[f for i in range(number) for t in [F.get("tables", i)]
                                     for f in (F.coalesce(F.sum(t), F.lit(0)), F.count_if(t == 1), F.count_if(t == 2))]).first()
    shares, unseen = F.lit(0.0), 0.0
    for i in range(number):
        customers, ones, twos = sums[1 + 3 * i:4 + 3 * i]
        taken = discount(ones, twos)
        shares += (F.get("tables", i) - taken) / ((STRENGTH + customers) * number)
        unseen += (STRENGTH + taken * sums[0]) / ((STRENGTH + customers) * number)
    return shares, unseen


@dataclass
class Model:
    """P(word | context) is the context's ``new_table`` times the word's ``shared``, plus the pair's ``extra``.

    An unknown context has a ``new_table`` of 1, an unknown word the chance ``unseen``.
    """

    pairs: DataFrame  # context, word, uses, own: customers less discounts
    contexts: DataFrame  # context, customers, new_table
    words: DataFrame  # word, count, shared
    unseen: float

    def scored_pairs(self, floor: float) -> DataFrame:
        """(pair, uses, known, base_score, score) of every pair; ``floor`` divides the add-one word frequencies."""
        extra = F.coalesce(F.col("own") / (STRENGTH + F.col("customers")), F.lit(0.0))
        chance = F.coalesce("new_table", F.lit(1.0)) * F.coalesce("shared", F.lit(self.unseen)) + extra
        return self.pairs.join(self.contexts, "context", "left").join(self.words, "word", "left").select(
            F.concat("context", F.lit(b" "), "word").alias("pair"), "uses", F.col("count").isNotNull().cast("long").alias("known"),
            F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(floor))).alias("base_score"), F.log10(chance).alias("score"))


def learn(pairs: DataFrame, burn_in: int, samples: int) -> Model:
    """Seat the customers of all ``pairs`` (see ``count_pairs``) in ``burn_in`` and ``samples`` sweeps; the latter are averaged."""
    seen = pairs.where("n > 0")
    totals = lambda key, name: seen.groupBy(key).agg(F.sum("n").alias(name), F.count_if(F.col("n") == 1).alias("singles"))
    words, contexts = stored(totals("word", "count"), "word-counts"), stored(totals("context", "customers"), "context-counts")
    taken = discount(*seen.agg(F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first())
    # Only pairs seen more than once can have more than one table.
    repeated = seen.where("n > 1").withColumn("seatings", F.array(F.lit(1).cast("long")))

    def sweep(number: int):
        def seated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rng = np.random.default_rng([number, TaskContext.get().partitionId()])
            for batch in batches:
                customers = batch.column("n").to_numpy()
                tables = seat(customers, batch.column("pull").to_numpy(), np.full(len(customers), taken), rng)
                yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(tables)], [*batch.schema.names[:5], "tables"])
        return seated

    for number in range(burn_in + samples):
        last = [F.element_at("seatings", -1)]
        parent = stored(with_tables(words, "word", repeated, last), "word-tables")
        shared, _ = parent_shares(parent, 1)
        opened = with_tables(contexts, "context", repeated, last).select("context", (STRENGTH + taken * F.get("tables", 0)).alias("weight"))
        rows = (repeated.join(opened, "context").join(parent.select("word", shared.alias("shared")), "word")
                .select("context", "word", "uses", "n", "seatings", (F.col("weight") * F.col("shared")).alias("pull")))
        repeated = stored(rows.mapInArrow(sweep(number), "context binary, word binary, uses long, n long, seatings array<long>, tables long")
                          .withColumn("seatings", F.concat("seatings", F.array("tables"))).drop("tables"), "seatings")

    kept = [F.element_at("seatings", -i) for i in range(1, samples + 1)]
    mean = sum(kept[1:], kept[0]) / samples
    parent = stored(with_tables(words, "word", repeated, kept), "word-tables")
    shared, unseen = parent_shares(parent, samples)
    opened = F.aggregate("tables", F.lit(0).cast("long"), lambda a, b: a + b) / samples
    new_table = (STRENGTH + taken * opened) / (STRENGTH + F.col("customers"))
    own = repeated.select("context", "word", "uses", (F.col("n") - taken * mean).alias("own")).unionByName(
        pairs.where("n <= 1").select("context", "word", "uses", (F.col("n") * (1 - taken)).alias("own")))
    return Model(own, with_tables(contexts, "context", repeated, kept).select("context", "customers", new_table.alias("new_table")),
                 parent.select("word", "count", shared.alias("shared")), unseen)


def most_frequent(pairs: DataFrame, most: int) -> DataFrame:
    """The pairs above the least frequency that at most ``most`` pairs reach, in steps of a twelfth or so."""
    step = F.floor(F.log2("uses") * 8)
    least, found = None, 0
    for r in pairs.groupBy(step.alias("step")).agg(F.count("*").alias("pairs")).orderBy(F.desc("step")).collect():
        found += r["pairs"]
        if found > most:
            break
        least = r["step"]
    return pairs.where(F.lit(False) if least is None else step >= least)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 7, held_out_fold: int = 2,
                burn_in: int = 1, samples: int = 3) -> DataFrame:
    """log10 probability of every whole text, learned from all rows outside the held-out fold.

    Returns per row of ``docs``: id, held_out, n_tokens, n_known, train_tokens,
    base_score (add-one word frequencies) and score (this model). Both treat
    words never seen in training as one further word. Null text counts as empty:
    its end alone is scored. Without training rows every token is new. Rows are
    told apart by their place in the scan, so ``docs`` should be a stored table.
    """
    spark = docs.sparkSession
    held_out = fold(F.col(id_col), folds) == held_out_fold
    model = learn(stored(count_pairs(docs.select(F.col(text_col), held_out.alias("held_out"))), "pair-counts"), burn_in, samples)
    train_tokens, distinct = model.words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    pairs = stored(model.scored_pairs(train_tokens + distinct + 1), "pair-probabilities")

    common = most_frequent(pairs, COMMON_PAIRS).toArrow()
    index = {p: i for i, p in enumerate(common.column("pair").to_pylist())}
    # The last row stands for pairs that aren't common.
    lookup = spark.sparkContext.broadcast((index, np.array([np.append(common.column(c).to_numpy(), 0.0) for c in ("known", "base_score", "score")])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, values = lookup.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_HELD):
                texts = batch.slice(start, TEXTS_HELD)
                rare, own, totals = [], [], []
                for number, text in enumerate(texts.column(1), row):
                    found = pairs_of(text.as_py())
                    at = np.fromiter((index.get(p, -1) for p in found), dtype=np.int64, count=len(found))
                    # The text's own row joins no pair, as no pair holds two spaces.
                    own.append(len(rare))
                    rare += [b"  %d" % number, *[found[i] for i in np.flatnonzero(at < 0).tolist()]]
                    known, base_score, total = values[:, at].sum(axis=1).tolist()
                    totals.append((len(found), int(known), base_score, total))
                text_of = np.repeat(np.arange(len(own)), np.diff([*own, len(rare)]))
                # What belongs to the whole text stands in its own row only.
                others = np.ones(len(rare), dtype=bool)
                others[own] = False
                once = pa.array(text_of, mask=others)
                yield pa.RecordBatch.from_arrays(
                    [texts.column(0).take(once), texts.column(2).take(once), pa.array(text_of + row), pa.array(rare, pa.binary()),
                     *[pa.array(c).take(once) for c in zip(*totals)]],
                    ["id", "held_out", "row", "pair", "n_tokens", "n_known", "text_base_score", "text_score"])
                row += len(own)

    id_type = docs.schema[id_col].dataType.simpleString()
    entries = (docs.select(F.col(id_col), F.col(text_col), held_out.alias("held_out"))
               .mapInArrow(score, f"id {id_type}, held_out boolean, row long, pair binary, n_tokens long, n_known long, "
                                  "text_base_score double, text_score double"))
    joined = entries.join(pairs.drop("uses"), "pair", "left").select(
        "row", "id", "held_out", "n_tokens", F.coalesce("n_known", "known").alias("n_known"),
        F.coalesce("text_base_score", "base_score").alias("base_score"), F.coalesce("text_score", "score").alias("score"))
    return (joined.groupBy("row").agg(F.max("id").alias("id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                                      F.sum("n_known").alias("n_known"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
            .select("id", "held_out", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score"))
