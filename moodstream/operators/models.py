"""Text classifiers: pipelines, grids, cross-validation and named predictions.

A pipeline is tokenizer -> stop-word remover -> hashed term counts -> label
indexer -> model, so the label index is refitted with every fold. Folds come
from a keyed hash of the row key (``foldCol``), so tuning gives the same folds
under any partitioning and repeats of a row share a fold. Regressors on the
label index get a final stage rounding their output to the nearest index
within the label range, before selection and evaluation.
"""

from __future__ import annotations

from dataclasses import dataclass
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel, ParamGridBuilder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodstream.functions.hashing import keyed_bucket
from moodstream.operators import features
from moodstream.operators.forest import DeepForestClassifier

SEED = 42
NUM_FOLDS = 2
FOLD_SALT = "fold"
# Grid points fitted at the same time by the tuner.
TUNING_PARALLELISM = 6

# Tuning grids: hashed feature widths crossed with the model's own parameter(s).
NUM_FEATURES_GRID = [10, 100, 1000]
FOREST_DEPTHS = [20, 30]
REGRESSION_REG_PARAMS = [0.1, 0.01]
BOOSTED_DEPTHS = [5, 10]
BOOSTED_ITERATIONS = [10, 100]
TREE_DEPTHS = [5, 10]


@dataclass
class Tuned:
    """A tuned pipeline and what is needed to read its predictions."""

    name: str
    cv_model: CrossValidatorModel
    grid_columns: list[str]

    @property
    def best(self) -> PipelineModel:
        return self.cv_model.bestModel

    @property
    def labels(self) -> list[str]:
        return list(self.best.stages[3].labels)


# Training rows per partition. Tree and gradient steps run one Spark job per
# level or iteration, so small training sets are best held in few partitions.
ROWS_PER_PARTITION = 50_000


def sized(df: DataFrame, rows: int, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition a training set to one partition per ``rows_per_partition`` rows, up to what the tuner can use.

    At every level of a tree or step of a regression each partition sends its own sums, so partitions must not grow in
    number with the rows as well. As the grid points are fitted at the same time, twice a point's share of the task
    slots keeps all slots busy.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    most = -(-2 * slots // TUNING_PARALLELISM)
    return df.repartition(max(1, min(most, -(-rows // rows_per_partition))))


def fold_column(key_col: str, num_folds: int = NUM_FOLDS) -> Column:
    return keyed_bucket(F.col(key_col), FOLD_SALT, num_folds)


def _rounding_stage(num_labels: int) -> SQLTransformer:
    top = max(num_labels - 1, 0)
    return SQLTransformer(statement=(
        "SELECT *, CAST(LEAST(GREATEST(ROUND(raw_prediction), 0), "
        f"{top}) AS DOUBLE) AS prediction FROM __THIS__"))


def build(name: str, num_labels: int) -> tuple[Pipeline, list, list[str]]:
    """Pipeline, parameter grid and grid column names of a named model."""
    hashing = features.hashing_tf(20)
    # A rare label may be missing from a fold's training rows; its rows then don't count in that fold.
    stages = [features.tokenizer(), features.stop_words_remover(), hashing, features.label_indexer().setHandleInvalid("skip")]
    grid = ParamGridBuilder().addGrid(hashing.numFeatures, NUM_FEATURES_GRID)
    if name == "random_forest":
        model = DeepForestClassifier(trees=10, featuresCol="rawFeatures", labelCol="label", seed=SEED)
        grid = grid.addGrid(model.maxDepth, FOREST_DEPTHS)
        cols = ["num_features", "max_depth"]
        stages.append(model)
    elif name == "logistic_regression":
        model = LogisticRegression(maxIter=10, featuresCol="rawFeatures", labelCol="label", family="multinomial",
                                   elasticNetParam=0.0, standardization=True, fitIntercept=True)
        grid = grid.addGrid(model.regParam, REGRESSION_REG_PARAMS)
        cols = ["num_features", "reg_param"]
        stages.append(model)
    elif name == "gbt_regression":
        model = GBTRegressor(maxIter=10, maxDepth=10, featuresCol="rawFeatures", labelCol="label",
                             predictionCol="raw_prediction", seed=SEED)
        grid = grid.addGrid(model.maxDepth, BOOSTED_DEPTHS).addGrid(model.maxIter, BOOSTED_ITERATIONS)
        cols = ["num_features", "max_depth", "max_iter"]
        stages += [model, _rounding_stage(num_labels)]
    elif name == "tree_regression":
        model = DecisionTreeRegressor(maxDepth=10, featuresCol="rawFeatures", labelCol="label",
                                      predictionCol="raw_prediction", seed=SEED)
        grid = grid.addGrid(model.maxDepth, TREE_DEPTHS)
        cols = ["num_features", "max_depth"]
        stages += [model, _rounding_stage(num_labels)]
    else:
        raise ValueError(f"unknown model {name!r}")
    return Pipeline(stages=stages), grid.build(), cols


def selection_metric() -> MulticlassClassificationEvaluator:
    """Weighted F1 of predicted against true label index."""
    return MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="f1")


class ForestValidator:
    """Cross-validates a forest pipeline like ``CrossValidator``, growing the trees of each width once for all depths.

    A tree cut at a lesser depth is the tree that would have been grown to it.
    """

    def __init__(self, pipeline: Pipeline, grid: list, fold_col: str, parallelism: int):
        self.pipeline, self.grid, self.fold_col, self.parallelism = pipeline, grid, fold_col, parallelism

    def scores(self, train: DataFrame, width: int, fold: int) -> dict[tuple[int, int], float]:
        """F1 on the held-out ``fold`` by (width, depth)."""
        *_, hashing, _, forest = self.pipeline.getStages()
        depths = sorted({point[forest.maxDepth] for point in self.grid})
        model = self.pipeline.fit(train.where(F.col(self.fold_col) != fold), {hashing.numFeatures: width, forest.maxDepth: depths[-1]})
        held_out = PipelineModel(model.stages[:-1]).transform(train.where(F.col(self.fold_col) == fold))
        scored = model.stages[-1].at_depths(held_out.select("label", "rawFeatures"), depths).persist()
        try:
            return {(width, depth): selection_metric().evaluate(scored.select("label", F.get("predictions", F.lit(i)).alias("prediction")))
                    for i, depth in enumerate(depths)}
        finally:
            scored.unpersist()

    def fit(self, train: DataFrame) -> CrossValidatorModel:
        *_, hashing, _, forest = self.pipeline.getStages()
        runs = [(train, width, fold) for width in sorted({p[hashing.numFeatures] for p in self.grid}) for fold in range(NUM_FOLDS)]
        with ThreadPool(min(self.parallelism, len(runs))) as pool:
            found = pool.starmap(inheritable_thread_target(train.sparkSession)(self.scores), runs)
        means = [sum(f.get((p[hashing.numFeatures], p[forest.maxDepth]), 0.0) for f in found) / NUM_FOLDS for p in self.grid]
        best = self.pipeline.fit(train, self.grid[means.index(max(means))])
        return CrossValidatorModel(best, means)._set(estimatorParamMaps=self.grid)


# Parallel fits run on threads that, unless the context clones job properties,
# share one properties object; a query finishing on one thread can then clear
# the execution id another is reading. Spark reports that as this message, and
# only that failure is retried.
_SHARED_PROPERTIES_RACE = "Cannot parse null string"
TUNING_ATTEMPTS = 3


def tune(name: str, train: DataFrame, num_labels: int, fold_col: str = "fold",
         parallelism: int = TUNING_PARALLELISM) -> Tuned:
    """Cross-validate every grid point on ``train`` and refit the best on all of it.

    No grid changes how texts become words, so that is done once for all fits.
    """
    pipeline, grid, cols = build(name, num_labels)
    to_words, pipeline = pipeline.getStages()[:2], Pipeline(stages=pipeline.getStages()[2:])
    words = PipelineModel(to_words).transform(train).select("without_stopwords", "airline_sentiment", fold_col).persist()
    if name == "random_forest":
        cv = ForestValidator(pipeline, grid, fold_col, parallelism)
    else:
        cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=selection_metric(),
                            numFolds=NUM_FOLDS, foldCol=fold_col, parallelism=parallelism, seed=SEED)
    attempt = 1
    try:
        while True:
            try:
                fitted = cv.fit(words)
                break
            except Exception as error:
                if _SHARED_PROPERTIES_RACE not in str(error) or attempt >= TUNING_ATTEMPTS:
                    raise
                attempt += 1
    finally:
        words.unpersist()
    fitted.bestModel = PipelineModel([*to_words, *fitted.bestModel.stages])
    # Rows with a label that was never trained on are predicted like any other.
    fitted.bestModel.stages[3].setHandleInvalid("keep")
    return Tuned(name, fitted, cols)


def tune_on(name: str, rows: DataFrame, key_col: str, label_col: str = "airline_sentiment") -> Tuned:
    """Tune a named model on ``rows`` (text and a label), with folds keyed by ``key_col``."""
    train = rows.select("text", F.col(label_col).alias("airline_sentiment"), fold_column(key_col).alias("fold"))
    stats = train.agg(F.count("*"), F.count_distinct("airline_sentiment")).first()
    train = sized(train, stats[0]).persist()
    try:
        return tune(name, train, stats[1])
    finally:
        train.unpersist()


def name_predictions(model: PipelineModel, df: DataFrame, out: str = "prediction_name") -> DataFrame:
    """Score ``df`` with a fitted pipeline and name each predicted class."""
    labels = F.array(*[F.lit(x) for x in model.stages[3].labels])
    return model.transform(df).withColumn(out, F.element_at(labels, F.col("prediction").cast("int") + 1))


def predicted_names(tuned: Tuned, df: DataFrame, out: str = "prediction_name") -> DataFrame:
    """Score ``df`` with the best pipeline and name each predicted class."""
    return name_predictions(tuned.best, df, out)


def grid_scores(tuned: Tuned) -> list[dict]:
    """Mean cross-validated F1 of every grid point, flagging the chosen one."""
    maps = tuned.cv_model.getEstimatorParamMaps()
    metrics = list(tuned.cv_model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: metrics[i])
    out = []
    for i, (pm, m) in enumerate(zip(maps, metrics)):
        values = {p.name: v for p, v in pm.items()}
        row = {"model": tuned.name, "num_features": int(values["numFeatures"]), "mean_f1": float(m),
               "chosen": i == best}
        second = [c for c in tuned.grid_columns if c != "num_features"]
        name_map = {"max_depth": "maxDepth", "reg_param": "regParam", "max_iter": "maxIter"}
        for c in second:
            row[c] = float(values[name_map[c]])
        out.append(row)
    return out
