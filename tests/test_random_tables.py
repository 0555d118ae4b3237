"""Random small report tables (made up for the test) against brute-force Python versions."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vigilkit.operators import disproportionality as dp
from vigilkit.operators import scoring, trends
from vigilkit.sources.tables import REPORT_SCHEMA

DRUGS = [None, "Alpha", "alpha", "Beta", "Beta "]
EVENTS = [None, "Seizure", "SEIZURE", "Rash", "Liver toxicity"]
OUTCOMES = [None, "Fatal", "hospitalized", "Not Recovered", "Recovered", " Fatal"]
BASE = dt.datetime(2024, 1, 1)

row = st.tuples(st.sampled_from(DRUGS), st.sampled_from(EVENTS), st.sampled_from(OUTCOMES),
                st.one_of(st.none(), st.integers(min_value=0, max_value=500 * 24)))
tables = st.lists(row, min_size=1, max_size=40)


def _frame(spark, rows):
    data = []
    for i, (d, e, o, hours) in enumerate(rows):
        when = None if hours is None else BASE + dt.timedelta(hours=hours)
        data.append((i + 1, 100 + i, "F", 40.0, d, "Pain", e, o, when))
    return spark.createDataFrame(data, REPORT_SCHEMA)


def _severity(o, e):
    ow = {"fatal": 3, "hospitalized": 2, "not recovered": 1}.get((o or "").lower() if o is not None else "", 0)
    ew = {"liver toxicity": 3, "anaphylaxis": 3, "seizure": 2}.get(e.lower() if e is not None else "", 0)
    return ow + ew


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_contingency_and_prr_brute_force(spark, rows):
    got = {(r["drug_name"], r["adverse_event"]): r for r in dp.with_prr(dp.contingency(_frame(spark, rows))).collect()}
    pairs = {(d, e) for d, e, _, _ in rows if d is not None and e is not None}
    assert set(got) == pairs
    for d, e in pairs:
        a = sum(1 for x in rows if x[0] == d and x[1] == e)
        b = sum(1 for x in rows if x[0] == d and x[1] != e)
        c = sum(1 for x in rows if x[0] != d and x[1] == e)
        n = len(rows)
        r = got[(d, e)]
        assert (r["a"], r["b"], r["c"], r["d"]) == (a, b, c, n - a - b - c)
        want = None if c == 0 or (n - a - b) == 0 else (a / (a + b)) / (c / (c + (n - a - b - c)))
        assert (r["prr"] is None and want is None) or math.isclose(r["prr"], want)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_signal_score_and_slopes_brute_force(spark, rows):
    df = _frame(spark, rows)
    dated = [BASE + dt.timedelta(hours=h) for *_, h in rows if h is not None]
    anchor = max(dated) if dated else None
    scored = {r["report_seq"]: r["signal_score"] for r in scoring.score_reports(df).collect()}
    for i, (d, e, o, h) in enumerate(rows):
        if d is None or e is None or h is None:
            assert scored[i + 1] is None
            continue
        count = sum(1 for x in rows if x[0] == d and x[1] == e)
        days = min(max((anchor - (BASE + dt.timedelta(hours=h))).days, 0), 365)
        want = 2 * _severity(o, e) + 3 / (1 + count) + 2 * (1 - days / 365)
        assert math.isclose(scored[i + 1], want, rel_tol=1e-12)
    if anchor is None:
        return
    n = {(r[0], r[1]): r[2] for r in trends.grid_slopes(df).select("drug_name", "adverse_event", "n_value").collect()}
    for (d, e), value in n.items():
        want = 0
        for x in rows:
            if x[0] == d and x[1] == e and x[3] is not None:
                when = BASE + dt.timedelta(hours=x[3])
                k = (anchor.year - when.year) * 12 + anchor.month - when.month
                if 0 <= k <= 11:
                    want += 2 * (11 - k) - 11
        assert value == want
