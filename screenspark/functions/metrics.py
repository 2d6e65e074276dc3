"""Column builders for screening metrics.

All of them are built-in expressions, so they stay inside whole-stage code
generation and work on any grouping of a predictions table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(num, den) -> Column:
    """num / den, or 0 when the denominator is 0 or null."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den).otherwise(F.lit(0.0))


def fbeta(precision, recall, beta: float) -> Column:
    """(1 + b^2) p r / (b^2 p + r), and 0 when p + r = 0."""
    p, r = _col(precision), _col(recall)
    b2 = beta * beta
    den = b2 * p + r
    return F.when((p + r) != 0, (1 + b2) * p * r / den).otherwise(F.lit(0.0))


ERFC_TERMS = 60
ERFC_SPLIT = 2.0


def erfc(x) -> Column:
    """Complementary error function for x >= 0, to double precision.

    Spark SQL has none. Below ERFC_SPLIT it is 1 minus the series of erf, whose terms are
    all positive; from there on it is a continued fraction. Both are summed from the last
    of ERFC_TERMS terms to the first.
    """
    x = _col(x)
    terms = F.sequence(F.lit(ERFC_TERMS), F.lit(1))
    series = F.aggregate(terms, F.lit(1.0), lambda acc, k: 1 + acc * 2 * x * x / (2 * k + 1))
    fraction = F.aggregate(terms, x, lambda acc, k: x + k / 2 / acc)
    return F.when(x < ERFC_SPLIT, 1 - 2 / math.sqrt(math.pi) * F.exp(-x * x) * x * series).otherwise(
        F.exp(-x * x) / math.sqrt(math.pi) / fraction)


def erfc_sql(x: str) -> str:
    """The same function as a SQL expression over the SQL expression ``x``."""
    series, fraction = "1.0", x
    for k in range(ERFC_TERMS, 0, -1):
        series = f"(1 + {series} * 2 * {x} * {x} / {2 * k + 1})"
        fraction = f"({x} + {k / 2} / {fraction})"
    return (f"(CASE WHEN {x} < {ERFC_SPLIT} THEN 1 - 2 / sqrt(pi()) * exp(-{x} * {x}) * {x} * {series} "
            f"ELSE exp(-{x} * {x}) / sqrt(pi()) / {fraction} END)")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c
