"""Column expressions shared by the operators and jobs."""

from propensa.functions.columns import (
    category,
    clean,
    labelled_outcome,
    positive_indicator,
)
from propensa.functions.hashing import poisson_count, uniform

__all__ = [
    "category",
    "clean",
    "labelled_outcome",
    "positive_indicator",
    "poisson_count",
    "uniform",
]
