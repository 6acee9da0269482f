"""Text features of the classifiers: tokens, stop words, hashed counts, labels, split.

The token, stop-word and hashing stages are MLlib's own transformers, so the
features computed here are exactly those the trained pipelines see.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, StopWordsRemover, StringIndexer, Tokenizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions.hashing import keyed_bucket

DEFAULT_NUM_FEATURES = 1000
TRAIN_BUCKETS = 80  # keyed buckets 0..79 of 100 train, the rest test

_VECTOR_PARTS = "struct<v:struct<type:int,size:int,indices:array<int>,values:array<double>>>"


def english_stop_words() -> list[str]:
    """MLlib's default English stop-word list (181 words, includes no, not, nor)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenizer(input_col: str = "text", output_col: str = "words") -> Tokenizer:
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(input_col: str = "words", output_col: str = "without_stopwords") -> StopWordsRemover:
    # Case is folded with a fixed locale, so results do not depend on the JVM's default.
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False, locale="en_US")


def hashing_tf(num_features: int = DEFAULT_NUM_FEATURES, input_col: str = "without_stopwords",
               output_col: str = "rawFeatures") -> HashingTF:
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def label_indexer(input_col: str = "airline_sentiment", output_col: str = "label") -> StringIndexer:
    """Labels to 0.0, 1.0, ... by falling frequency; ties in label order."""
    return StringIndexer(inputCol=input_col, outputCol=output_col, stringOrderType="frequencyDesc")


def tokenize(df: DataFrame, text_col: str = "text") -> DataFrame:
    return tokenizer(text_col).transform(df)


def remove_stop_words(df: DataFrame, text_col: str = "text") -> DataFrame:
    return stop_words_remover().transform(tokenize(df, text_col))


def sparse_parts(vector_col: str) -> tuple[Column, Column]:
    """Indices (ascending) and values of a vector column, as plain arrays."""
    parts = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), _VECTOR_PARTS)["v"]
    return parts["indices"], parts["values"]


def hashed_counts(df: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, text_col: str = "text") -> DataFrame:
    """Adds ``rawFeatures``: hashed raw term counts of the tokens without stop words."""
    return hashing_tf(num_features).transform(remove_stop_words(df, text_col))


def bucket_rows(df: DataFrame, keep: list[str], num_features: int = DEFAULT_NUM_FEATURES,
                text_col: str = "text") -> DataFrame:
    """One row per (input row, non-empty bucket): ``keep`` columns, bucket, count."""
    feats = hashed_counts(df, num_features, text_col)
    idx, vals = sparse_parts("rawFeatures")
    pairs = F.arrays_zip(idx.alias("bucket"), vals.alias("count"))
    return (feats.select(*keep, F.inline(pairs))
            .select(*keep, F.col("bucket").cast("int"), F.col("count").cast("bigint")))


def label_index_table(df: DataFrame, label_col: str = "airline_sentiment") -> DataFrame:
    """One row per label: its count and its index by falling frequency, ties by label."""
    counts = df.groupBy(label_col).agg(F.count("*").alias("rows"))
    # One row per distinct label: the window runs over a handful of rows.
    order = Window.orderBy(F.col("rows").desc(), F.col(label_col).asc())
    return counts.select(label_col, (F.row_number().over(order) - 1).cast("double").alias("label"), "rows")


def split_column(key_col: str) -> Column:
    """``train`` for keyed buckets below 80, else ``test``."""
    return F.when(keyed_bucket(F.col(key_col)) < TRAIN_BUCKETS, F.lit("train")).otherwise(F.lit("test"))


def feature_pipeline(num_features: int = DEFAULT_NUM_FEATURES) -> Pipeline:
    return Pipeline(stages=[tokenizer(), stop_words_remover(), hashing_tf(num_features), label_indexer()])
