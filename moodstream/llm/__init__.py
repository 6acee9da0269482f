"""Corpus operators for preparing language-model training data.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to the ``documents``, ``embeddings`` and ``pages`` tables.
"""
