"""Empirical-Bayes shrinkage: special functions, prior fit and the direction of shrinkage."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vigilkit.operators import disproportionality as dp
from vigilkit.operators import ebgm


def test_special_functions(spark):
    xs = [0.3, 1.0, 2.5, 9.0, 150.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", ebgm.lgamma_col(F.col("x")).alias("lg"), ebgm.digamma_col(F.col("x")).alias("dg")).collect()
    for r in got:
        assert math.isclose(r["lg"], math.lgamma(r["x"]), abs_tol=1e-8)
        h = 1e-5
        numeric = (math.lgamma(r["x"] + h) - math.lgamma(r["x"] - h)) / (2 * h)
        assert math.isclose(r["dg"], numeric, abs_tol=1e-5)


def test_shrinkage_direction(spark, sf001):
    reports = spark.read.parquet(f"{sf001}/case_reports.parquet")
    out = ebgm.ebgm(dp.contingency(reports)).collect()
    assert out and all(r["ebgm"] > 0 and 0.0 <= r["q"] <= 1.0 for r in out)
    big = [r for r in out if r["a"] >= 100]
    for r in big:
        assert abs(math.log(r["ebgm"]) - math.log(r["rr"])) < 0.25
    small_high = [r for r in out if r["a"] <= 2 and r["rr"] > 10]
    assert small_high and all(r["ebgm"] < r["rr"] for r in small_high)


def test_incomplete_gamma_and_bounds(spark, sf001):
    import numpy as np
    xs = np.array([0.1, 0.7, 2.0, 5.5, 12.0, 40.0])
    for a in (1, 3, 7):
        exact = 1 - np.exp(-xs) * sum(xs ** k / math.factorial(k) for k in range(a))
        assert np.allclose(ebgm.gamma_p(np.full_like(xs, float(a)), xs), exact, atol=1e-10)
    reports = spark.read.parquet(f"{sf001}/case_reports.parquet")
    out = ebgm.ebgm(dp.contingency(reports)).collect()
    for r in out:
        assert r["eb05"] <= r["ebgm"] <= r["eb95"]


def test_bounds_of_very_large_counts():
    import numpy as np
    # One step across the border of the two ways: P(a + 1, x) = P(a, x) - x^a exp(-x) / gamma(a + 1).
    a = ebgm.LARGE_SHAPE - 0.5
    for x in (a * 0.97, a, a + 40, a * 1.03):
        below, above = (ebgm.gamma_p(np.array([s]), np.array([x]))[0] for s in (a, a + 1))
        assert math.isclose(above, below - math.exp(a * math.log(x) - x - math.lgamma(a + 1)), abs_tol=1e-7)
    prior = (0.2, 0.1, 2.0, 4.0, 1 / 3)
    for count in (1e4, 1e6, 1e8):
        n, e, q = np.array([count]), np.array([count / 2]), np.array([0.5])
        assert math.isclose(ebgm.gamma_p(n, n)[0], 0.5 + 1 / (3 * math.sqrt(2 * math.pi * count)), abs_tol=1e-6)
        low, high = (ebgm.posterior_quantile(p, n, e, q, prior)[0] for p in (0.05, 0.95))
        # About 1.645 standard deviations to either side of twice as many reports as expected.
        assert math.isclose((high - low) / 2, 2 * 1.6449 / math.sqrt(count), rel_tol=0.05)


def test_review_ranking_order(spark, sf001):
    from vigilkit.plans import signals
    rows = sorted(signals.ebgm_review_ranking(spark, sf001).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(x["eb05"] >= y["eb05"] for x, y in zip(rows, rows[1:]))
    assert all(r["eb05"] <= r["ebgm"] <= r["eb95"] for r in rows)
