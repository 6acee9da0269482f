"""Mix sources to target weights under a time-varying curriculum.

Every source has a weight schedule over training time 0..1. Its integral is the
source's overall weight, which fixes how many words the mix takes from it. The
running integral is the source's cumulative demand; inverting it turns a place
in the source's shuffled word sequence into a training position. Documents are
then range-sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.common import word_count

# Weight schedules as (time, weight) knots, dealt to the sources in order of
# name. Their integrals are 5, 2 and 1: the heavy sources fade while the light
# ones come in late.
CURRICULUM = (((0.0, 7.5), (1.0, 2.5)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.5), (1.0, 1.5)))
# Documents of a source are laid out in order of a hash; word counts are summed
# for this many equal hash ranges per source.
RANGES = 1024
# Per-source tables of up to this many sources (about 10 KB each) are broadcast.
BROADCAST_SOURCES = 2000


def schedule_column(schedule: tuple[tuple[float, float], ...]) -> Column:
    """The schedule's segments with the share of its integral reached at each end."""
    pieces = [(t0, t1, w0, w1, (t1 - t0) * (w0 + w1) / 2) for (t0, w0), (t1, w1) in zip(schedule, schedule[1:])]
    total, reached, out = sum(p[4] for p in pieces), 0.0, []
    for t0, t1, w0, w1, area in pieces:
        out.append(F.struct(F.lit(t0).alias("from_t"), F.lit(t1 - t0).alias("span"), F.lit(w0 / total).alias("w0"),
                            F.lit((w1 - w0) / total).alias("rise"), F.lit(reached).alias("from_share"),
                            F.lit(reached + area / total).alias("to_share")))
        reached += area / total
    return F.array(*out)


def training_position(schedule: Column, share: Column) -> Column:
    """The time at which the schedule's running integral reaches ``share`` (0..1) of the whole."""
    piece = F.coalesce(F.get(F.filter(schedule, lambda p: share < p["to_share"]), 0), F.element_at(schedule, -1))
    need = share - piece["from_share"]
    slope = piece["rise"] / piece["span"]
    # Root of w0*x + slope*x^2/2 = need in the form that is stable for a slope near 0.
    root = F.sqrt(F.greatest(piece["w0"] * piece["w0"] + 2 * slope * need, F.lit(0.0)))
    return piece["from_t"] + F.coalesce(F.try_divide(2 * need, piece["w0"] + root), F.lit(0.0))


def source_targets(sizes: DataFrame, curriculum=CURRICULUM, share: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Add ``schedule`` and ``target`` to a table with one row per ``source`` and its ``source_size``.

    The mix holds ``share`` times all words, split by schedule integral. No
    source gives more than ``max_repeats`` times its size; what it cannot give
    is shared among the others by weight.
    """
    weights = [sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(s, s[1:])) for s in curriculum]
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*values), (F.col("turn") % len(curriculum) + 1).cast("int"))
    table = (sizes.withColumn("turn", turn)
             .withColumn("weight", pick([F.lit(w) for w in weights]))
             .withColumn("schedule", pick([schedule_column(s) for s in curriculum]))
             .withColumn("most", F.col("source_size") * max_repeats))
    everything = Window.partitionBy()
    fullest_first = Window.orderBy(F.col("most") / F.col("weight"), "turn")
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    # Sources are capped in order of most / weight. The level is what a weight of
    # 1 receives once all sources before the first uncapped one give their most.
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (table.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything))
            .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), F.col("most")), F.col("most")))
            .select("source", "source_size", "schedule", "target"))


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                curriculum=CURRICULUM, share: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """Every row of ``docs`` as ``row`` with its size, its source's size and target, the words taken and its passes.

    ``passes`` lists (position, words) for each time the document is used, first
    pass first; a document not used has none. Documents are used whole: the one at
    which a source reaches its target is used if at least half of it lies before.
    A null source is a source of its own, last in order. The layout depends only
    on ids and texts, so reruns agree. Texts without words are placed but take nothing.
    """
    text, digest = F.col(text_col), F.xxhash64(F.col(id_col), F.col(text_col))
    # 63 hash bits: the top 10 pick the range, the rest the place inside it.
    place = F.shiftrightunsigned(digest, 1)
    width = 2 ** 63 // RANGES
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), word_count(text).alias("size"),
                       F.col(source_col).alias("source"), F.shiftrightunsigned(digest, 54).cast("int").alias("range"),
                       (place % width / float(width)).alias("inside"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("words"))
    by_source = ranges.groupBy("source").agg(F.sum("words").alias("source_size"),
                                             F.map_from_entries(F.collect_list(F.struct("range", "words"))).alias("found"))
    filled = F.transform(F.sequence(F.lit(0), F.lit(RANGES - 1)), lambda r: F.coalesce(F.try_element_at("found", r), F.lit(0)))
    start_of = F.aggregate(filled, F.array(F.lit(0).cast("long")),
                           lambda sums, words: F.concat(sums, F.array(F.element_at(sums, -1) + words)))
    from_source = by_source.select("source", "source_size", start_of.alias("starts"))
    targets = source_targets(from_source.select("source", "source_size"), curriculum, share, max_repeats)
    lookup = (from_source.drop("source_size").withColumnRenamed("source", "s")
              .join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("source"))
    if docs.select(source_col).distinct().limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        lookup = F.broadcast(lookup)
    start, end = F.element_at("starts", F.col("range") + 1), F.element_at("starts", F.col("range") + 2)
    reached = lambda n: F.col("begin") + n * F.col("source_size")
    passes = F.array(*[F.struct(
        training_position(F.col("schedule"), reached(n) / F.col("target")).alias("position"),
        F.when(reached(n) + F.col("size") / 2 <= F.col("target"), F.col("size")).otherwise(0).alias("words"))
        for n in range(max_repeats)])
    return (rows.join(lookup, F.col("source").eqNullSafe(F.col("s")))
            .withColumn("begin", (start + F.floor(F.col("inside") * F.greatest(end - start - F.col("size"), F.lit(0)))).cast("long"))
            .withColumn("passes", F.filter(passes, lambda p: p["words"] > 0))
            .withColumn("taken", F.aggregate("passes", F.lit(0).cast("long"), lambda n, p: n + p["words"]))
            .select("row", "size", "source_size", "target", "taken", "passes"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **settings) -> DataFrame:
    """The training sequence: the used documents of ``docs`` in order of position, once per pass, columns unchanged.

    Texts without words are left out, as they add none.
    """
    used = mixing_plan(docs, id_col, text_col, source_col, **settings).select("row", F.explode("passes").alias("p"))
    return used.orderBy("p.position").select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
