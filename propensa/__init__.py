"""Propensa: binary-outcome analytics on Spark DataFrames.

The library profiles a table of past contacts, splits and rebalances it
reproducibly, encodes and scales features, trains logistic-regression and
random-forest classifiers with Spark MLlib, evaluates and compares them, and
delivers scored prospect lists.  Every step is a Spark job over DataFrames;
only model parameters and small aggregates reach the Spark driver.

Packages:

* ``propensa.functions``  column expressions (normalisation, keyed hashing, binning)
* ``propensa.sources``    table and CSV readers and writers, the delimited feed parser,
                          and the shared work folder
* ``propensa.operators``  reusable DataFrame operators (profiling, sampling, features,
                          models, evaluation)
* ``propensa.plans``      the jobs over the bank campaign tables, each a function of
                          ``(spark, tables_dir)``
* ``propensa.streaming``  Structured Streaming versions of the ingest and scoring jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
