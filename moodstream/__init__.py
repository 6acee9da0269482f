"""Sentiment analytics and text classification for post streams, built on Spark.

The package scores social posts sentence by sentence with a weighted word
lexicon, filters them by keyword and language, publishes and summarises the
labels with Structured Streaming, and trains and compares text classifiers
with MLlib. Every job is a DataFrame plan that runs on the cluster.

Layout:

* ``functions`` - column expressions (sentence split, words, hashing, time).
* ``sources``   - table schemas and readers, CSV export, topic record decoding.
* ``operators`` - DataFrame -> DataFrame building blocks (filters, scoring,
  features, evaluation, models, analytics).
* ``streaming`` - stream runners and exactly-once folder sinks.
* ``plans``     - the named jobs, each a function of ``(spark, tables_dir)``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
