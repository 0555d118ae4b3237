"""Disproportionality statistics over 2x2 counts a, b, c, d.

a: same drug and event; b: same drug, other event; c: other drug, same event;
d: neither. All are BIGINT columns; every ratio is null where it is undefined
instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used for the ROR confidence interval.
Z_95 = 1.96


def _d(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def prr(a="a", b="b", c="c", d="d") -> Column:
    """(a/(a+b)) / (c/(c+d)); null if a+b = 0, c+d = 0 or c = 0."""
    a, b, c, d = _d(a), _d(b), _d(c), _d(d)
    return F.when((a + b > 0) & (c + d > 0) & (c > 0), (a / (a + b)) / (c / (c + d)))


def ror(a="a", b="b", c="c", d="d") -> Column:
    """(a*d)/(b*c); null if b*c = 0."""
    a, b, c, d = _d(a), _d(b), _d(c), _d(d)
    return F.when(b * c != 0, (a * d) / (b * c))


def ror_bounds(a="a", b="b", c="c", d="d", z: float = Z_95) -> tuple[Column, Column]:
    """Lower and upper confidence bounds of the ROR; null if any cell is 0."""
    a, b, c, d = _d(a), _d(b), _d(c), _d(d)
    ok = (a > 0) & (b > 0) & (c > 0) & (d > 0)
    s = F.sqrt(F.lit(1.0) / a + F.lit(1.0) / b + F.lit(1.0) / c + F.lit(1.0) / d)
    log_ror = F.log((a * d) / (b * c))
    return (F.when(ok, F.exp(log_ror - F.lit(z) * s)),
            F.when(ok, F.exp(log_ror + F.lit(z) * s)))


def yates_chi_squared(a="a", b="b", c="c", d="d") -> Column:
    """n * max(|ad - bc| - n/2, 0)^2 / ((a+b)(c+d)(a+c)(b+d)); null if the denominator is 0."""
    a, b, c, d = _d(a), _d(b), _d(c), _d(d)
    n = a + b + c + d
    denom = (a + b) * (c + d) * (a + c) * (b + d)
    diff = F.greatest(F.abs(a * d - b * c) - n / F.lit(2.0), F.lit(0.0))
    return F.when(denom != 0, n * diff * diff / denom)
