"""Find labels that are probably wrong, for annotators to check.

Every text is judged by a classifier that was trained on the other half of the
texts. A class is a likely label of a text if its probability reaches the mean
that the class has among texts labelled with it, so classes the models are
generally less sure of are not passed over.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.functions.hashing import keyed_bucket
from moodstream.operators import models
from moodstream.session import work_path

HALVES = 2


def cross_judged(rows: DataFrame) -> DataFrame:
    """tweet_id, label, fold and ``likely``: (probability, class) of every class that the other half's model knows.

    ``rows`` has tweet_id, text and label. Both halves need rows of at least one class.
    """
    halves = rows.withColumn("fold", keyed_bucket("tweet_id") % HALVES)
    judged = []
    for fold in range(HALVES):
        model = models.tune_on("logistic_regression", halves.where(F.col("fold") != fold), "tweet_id", "label").best
        # The pipeline makes its own ``label`` column.
        scored = model.transform(halves.where(F.col("fold") == fold).withColumnRenamed("label", "given"))
        chances = vector_to_array("probability")
        likely = F.array(*[F.struct(chances[i].alias("p"), F.lit(name).alias("class")) for i, name in enumerate(model.stages[3].labels)])
        judged.append(scored.select("tweet_id", F.col("given").alias("label"), "fold", likely.alias("likely")))
    return judged[0].unionByName(judged[1])


def suspect_labels(rows: DataFrame) -> DataFrame:
    """Every row's probability of its own label, the label suggested for it, and whether the two differ.

    A label that the judging model never saw has probability 0. No label is
    suggested where no class reaches its mean.
    """
    spark = rows.sparkSession
    own = F.filter("likely", lambda c: c["class"] == F.col("label"))
    folder = work_path(spark, "label-review")
    cross_judged(rows).withColumn("p_label", F.coalesce(F.get(own, 0)["p"], F.lit(0.0))).write.parquet(folder)
    judged = spark.read.parquet(folder)
    means = [F.lit(value) for r in judged.groupBy("label").agg(F.avg("p_label")).collect() for value in r]
    reached = F.filter("likely", lambda c: c["p"] >= F.create_map(*means)[c["class"]])
    order = lambda a, b: (F.when(a["p"] > b["p"], -1).when(a["p"] < b["p"], 1).when(a["class"] < b["class"], -1)
                          .when(a["class"] > b["class"], 1).otherwise(0))
    best = F.get(F.array_sort(reached, order), 0)
    return (judged.withColumn("best", best)
            .select("tweet_id", "label", "fold", "p_label", F.col("best.class").alias("suggested"), F.col("best.p").alias("p_suggested"),
                    F.coalesce(F.col("best.class") != F.col("label"), F.lit(False)).alias("suspect")))
