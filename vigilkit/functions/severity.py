"""Severity weights and report predicates as Spark column expressions.

There are three separate severity scales and they must not be merged:

- KPI severity (headline figures): a narrow outcome + event scale.
- Case severity (signal score and the triage label): a wider scale.
- Outcome severity (case notes): a 0.2..1.0 scale from the outcome alone.

Every lookup is an exact match on the lower-cased, untrimmed text, so
``FATAL`` weighs like ``Fatal`` but ``' Fatal'`` weighs nothing. A null value
weighs like an unknown one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# KPI severity weights: outcome and event, lower-cased text -> weight.
KPI_OUTCOME_WEIGHTS = {"fatal": 3, "hospitalized": 2}
KPI_EVENT_WEIGHTS = {"liver toxicity": 3, "seizure": 2}

# Case severity weights: outcome and event, lower-cased text -> weight.
CASE_OUTCOME_WEIGHTS = {"fatal": 3, "hospitalized": 2, "not recovered": 1}
CASE_EVENT_WEIGHTS = {"liver toxicity": 3, "anaphylaxis": 3, "seizure": 2}

# Outcome severity of a case note; any other or null outcome gets the default.
OUTCOME_SEVERITY = {"fatal": 1.0, "hospitalized": 0.7, "not recovered": 0.5, "recovered": 0.2}
OUTCOME_SEVERITY_DEFAULT = 0.3

# Outcomes that make a report serious, and events that flag it for review.
SERIOUS_OUTCOMES = ("fatal", "hospitalized")
FLAG_EVENTS = ("seizure", "liver toxicity")

# Case severity above this makes the triage label 1.
LABEL_THRESHOLD = 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weight_of(column, weights: dict, default=0) -> Column:
    """Look the lower-cased text up in ``weights``; unknown or null gives ``default``."""
    lowered = F.lower(_col(column))
    expr = None
    for key, value in weights.items():
        cond = lowered == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def kpi_severity(outcome="outcome", event="adverse_event") -> Column:
    """KPI severity, 0..6, as INT."""
    return (weight_of(outcome, KPI_OUTCOME_WEIGHTS) + weight_of(event, KPI_EVENT_WEIGHTS)).cast("int")


def case_severity(outcome="outcome", event="adverse_event") -> Column:
    """Case severity, 0..6, as INT."""
    return (weight_of(outcome, CASE_OUTCOME_WEIGHTS) + weight_of(event, CASE_EVENT_WEIGHTS)).cast("int")


def outcome_severity(outcome="outcome") -> Column:
    """Outcome severity of a case note, as DOUBLE."""
    weights = {k: float(v) for k, v in OUTCOME_SEVERITY.items()}
    return weight_of(outcome, weights, OUTCOME_SEVERITY_DEFAULT).cast("double")


def is_serious(outcome="outcome") -> Column:
    """True when the lower-cased outcome is fatal or hospitalized; null is false."""
    return F.coalesce(F.lower(_col(outcome)).isin(*SERIOUS_OUTCOMES), F.lit(False))


def is_flagged(outcome="outcome", event="adverse_event") -> Column:
    """Serious, or the lower-cased event is seizure or liver toxicity; null is false."""
    flag_event = F.coalesce(F.lower(_col(event)).isin(*FLAG_EVENTS), F.lit(False))
    return is_serious(outcome) | flag_event


def triage_label(outcome="outcome", event="adverse_event") -> Column:
    """The triage training label: 1 when case severity exceeds 1, else 0."""
    return (case_severity(outcome, event) > LABEL_THRESHOLD).cast("int")
