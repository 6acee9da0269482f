"""Multiclass metrics computed from a confusion table.

Everything starts from one ``groupBy(truth, prediction).count()``, whose size is
the square of the number of classes, so the metrics cost one partial
aggregation over the scored rows whatever their number.

For a true class l: tp = rows with truth = prediction = l, support = rows with
truth l, predicted = rows predicted l; P = tp / predicted (0 if never
predicted), R = tp / support, F = 2PR / (P + R) (0 when P + R = 0),
w = support / N. Weighted metrics sum over the true classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, truth: str = "truth", prediction: str = "prediction",
              group: list[str] | None = None) -> DataFrame:
    """Counts per (group..., truth, prediction)."""
    keys = list(group or []) + [truth, prediction]
    return (df.groupBy(*keys).agg(F.count("*").alias("rows"))
            .withColumnRenamed(truth, "truth").withColumnRenamed(prediction, "prediction"))


def per_class(conf: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per (group..., true class): support, predicted, tp, precision, recall, f1.

    Each confusion cell counts once for its true class and once for its
    predicted class; one grouping then gives all three counts, with null group
    values kept as their own group.
    """
    g = list(group or [])
    zero = F.lit(0).cast("bigint")
    rows = F.col("rows").cast("bigint")
    as_truth = F.struct(F.col("truth").alias("cls"), rows.alias("support"), zero.alias("predicted"),
                        F.when(F.col("truth") == F.col("prediction"), rows).otherwise(zero).alias("tp"))
    as_pred = F.struct(F.col("prediction").alias("cls"), zero.alias("support"), rows.alias("predicted"),
                       zero.alias("tp"))
    cells = conf.select(*g, F.explode(F.array(as_truth, as_pred)).alias("_c"))
    out = (cells.groupBy(*g, F.col("_c.cls").alias("truth"))
           .agg(*[F.sum(f"_c.{c}").cast("bigint").alias(c) for c in ("support", "predicted", "tp")])
           .where(F.col("support") > 0))
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.col("tp") / F.col("support")
    out = out.withColumn("precision", p).withColumn("recall", r)
    f = F.when(F.col("precision") + F.col("recall") > 0,
               2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0))
    return out.withColumn("f1", f)


def summary(conf: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per group: rows, accuracy, weighted precision, weighted recall, weighted F1."""
    g = list(group or [])
    pc = per_class(conf, g)
    totals = pc.groupBy(*g).agg(F.sum("support").alias("_n"), F.sum("tp").alias("_tp"),
                                F.sum(F.col("support") * F.col("precision")).alias("_wp"),
                                F.sum(F.col("support") * F.col("recall")).alias("_wr"),
                                F.sum(F.col("support") * F.col("f1")).alias("_wf"))
    n = F.col("_n")
    return totals.select(*g, n.cast("bigint").alias("rows"), (F.col("_tp") / n).alias("accuracy"),
                         (F.col("_wp") / n).alias("weighted_precision"),
                         (F.col("_wr") / n).alias("weighted_recall"),
                         (F.col("_wf") / n).alias("weighted_f1"))
