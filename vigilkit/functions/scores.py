"""Signal-score parts as column expressions.

signal_score = 2 * case_severity + 3 * rarity + 2 * recency, where
rarity = 1 / (1 + pair_count) and recency = 1 - d / 365 with d the whole days
from the report date to the anchor (the newest report date in scope), clipped
to 0..365. A null pair count or date makes the score null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the signal score and the recency horizon in days.
SEVERITY_WEIGHT = 2.0
RARITY_WEIGHT = 3.0
RECENCY_WEIGHT = 2.0
RECENCY_DAYS = 365

# "Recent" is the window of this many days up to the anchor, both ends included.
RECENT_DAYS = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_days(start, end) -> Column:
    """Whole 24-hour days from ``start`` to ``end`` (truncated, not calendar dates).

    Zone-less timestamps subtract to an exact day-time interval, whose day
    field is the count of whole days whatever the session time zone.
    """
    return F.extract(F.lit("DAY"), _col(end) - _col(start)).cast("int")


def clipped_days(date, anchor, horizon: int = RECENCY_DAYS) -> Column:
    """Days to the anchor clipped to 0..horizon; null when the date is null."""
    d = whole_days(date, anchor)
    return F.when(_col(date).isNotNull(), F.least(F.greatest(d, F.lit(0)), F.lit(horizon)))


def rarity(pair_count="pair_count") -> Column:
    """1 / (1 + pair_count) as DOUBLE; null with the count."""
    return F.lit(1.0) / (F.lit(1.0) + _col(pair_count).cast("double"))


def recency(date, anchor, horizon: int = RECENCY_DAYS) -> Column:
    """1 - d / horizon as DOUBLE; null when the date is null."""
    return F.lit(1.0) - clipped_days(date, anchor, horizon).cast("double") / F.lit(float(horizon))


def signal_score(severity, pair_count, date, anchor,
                 severity_weight: float = SEVERITY_WEIGHT,
                 rarity_weight: float = RARITY_WEIGHT,
                 recency_weight: float = RECENCY_WEIGHT,
                 horizon: int = RECENCY_DAYS) -> Column:
    """The per-report signal score; null if the pair count or the date is null."""
    return (F.lit(severity_weight) * _col(severity).cast("double")
            + F.lit(rarity_weight) / (F.lit(1.0) + _col(pair_count).cast("double"))
            + F.lit(recency_weight) * recency(date, anchor, horizon))


def is_recent(date, anchor, days: int = RECENT_DAYS) -> Column:
    """True when the date is at or after anchor minus ``days`` days; null dates are false."""
    cutoff = _col(anchor) - F.expr(f"INTERVAL {int(days)} DAYS")
    return F.coalesce(_col(date) >= cutoff, F.lit(False))


def stand_in_probability(key) -> Column:
    """A fixed, model-free probability ((key * 37) mod 64) / 64 for checks downstream of a model.

    Sixty-fourths add exactly in floating point, so sums do not depend on row order.
    """
    return F.pmod(_col(key) * F.lit(37), F.lit(64)).cast("double") / F.lit(64.0)
