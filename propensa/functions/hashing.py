"""Keyed pseudo-random draws that do not depend on partitioning.

Spark's ``sample`` and ``randomSplit`` draw from a per-partition generator, so
the same seed gives different rows when the input is split differently.  Here
every draw is a pure function of a salt and some key columns: a row gets the
same number on any cluster layout, and a lost task recomputes exactly the rows
it produced before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(1 << 53)


def uniform(salt: str, *cols: Column | str) -> Column:
    """A number in [0, 1) derived from ``salt`` and the key columns.

    The 64-bit xxhash of the salt and keys is cut to 53 bits, the precision of a
    double, so all values are exactly representable and uniformly spaced.
    """
    h = F.xxhash64(F.lit(salt), *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def poisson_cdf(rate: float, tail: float = 1e-17) -> list[float]:
    """Cumulative probabilities P(K <= k) of Poisson(rate) until the tail is negligible."""
    if rate < 0:
        raise ValueError(f"rate must be non-negative, got {rate}")
    out: list[float] = []
    total = 0.0
    k = 0
    while True:
        log_pmf = -rate + (k * math.log(rate) if rate > 0 else (0.0 if k == 0 else -math.inf)) - math.lgamma(k + 1)
        total += math.exp(log_pmf)
        out.append(min(total, 1.0))
        if 1.0 - total < tail or (k > rate and math.exp(log_pmf) < tail):
            break
        k += 1
    return out


def poisson_count(u: Column, rate: float) -> Column:
    """Inverse-CDF Poisson draw: the number of cumulative thresholds at or below ``u``.

    Written as a CASE chain over literal thresholds, so it compiles to plain
    comparisons inside generated code.
    """
    cdf = poisson_cdf(rate)
    expr = None
    for k, c in enumerate(cdf):
        expr = F.when(u < F.lit(c), F.lit(k)) if expr is None else expr.when(u < F.lit(c), F.lit(k))
    return expr.otherwise(F.lit(len(cdf)))
