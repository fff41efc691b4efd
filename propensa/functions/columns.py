"""Normalisation of categorical text and of the yes/no outcome.

Delivered records carry the same category in several spellings (``" Married"``,
``"NO"``).  These helpers give one canonical spelling so that grouping and
encoding see one level per category.  All are built-in Spark expressions, so
they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Outcome values of a labelled record, after normalisation.
NEGATIVE = "no"
POSITIVE = "yes"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased text; NULL stays NULL."""
    return F.lower(F.trim(_col(c)))


def category(c: ColumnOrName, missing: str = "unknown") -> Column:
    """Normalised category with NULL mapped to ``missing``."""
    return F.coalesce(clean(c), F.lit(missing))


def labelled_outcome(c: ColumnOrName, negative: str = NEGATIVE, positive: str = POSITIVE) -> Column:
    """The normalised outcome when it is one of the two classes, else NULL."""
    v = clean(c)
    return F.when(v.isin(negative, positive), v)


def positive_indicator(c: ColumnOrName, positive: str = POSITIVE) -> Column:
    """1 when the normalised value equals ``positive``, else 0 (NULL included)."""
    return F.when(clean(c) == positive, F.lit(1)).otherwise(F.lit(0))
