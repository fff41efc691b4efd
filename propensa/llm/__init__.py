"""Operators that prepare text corpora and embeddings for language-model training.

Nothing else in the library imports this package.  ``jobs`` holds one function
``(spark, tables_dir) -> DataFrame`` per operator over the ``documents`` and
``embeddings`` tables; the other modules hold the operators themselves.
"""
