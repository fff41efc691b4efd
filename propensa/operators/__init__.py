"""Reusable DataFrame operators: profiling, frames, sampling, ordered sums, evaluation,
feature encoding, models and size-checked joins.  They take DataFrames and column
names or expressions, so they apply to any table with a two-class outcome."""
