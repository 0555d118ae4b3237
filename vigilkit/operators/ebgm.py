"""Empirical-Bayes screening of drug-event pairs (gamma-Poisson shrinkage).

For a pair with observed count ``N = a`` and expected count
``E = (a+b)(a+c)/n`` under independence, N is Poisson(lambda * E), and the
relative reporting rate lambda has a prior fitted to all pairs: a mixture
of two gammas, P * Gamma(alpha1, beta1) + (1 - P) * Gamma(alpha2, beta2)
(DuMouchel's gamma-Poisson shrinker). Given N, the posterior is a mixture of
Gamma(alpha_i + N, beta_i + E) with weight Q for the first component, and

    EBGM = exp(E[log lambda | N]) = exp(Q (psi(alpha1+N) - ln(beta1+E))
                                        + (1-Q) (psi(alpha2+N) - ln(beta2+E))).

Pairs with little data shrink toward the bulk of all pairs; well-supported
pairs keep close to N/E. EB05 and EB95 are the 5% and 95% quantiles of the
posterior of lambda (bisection on the mixture CDF, one Arrow batch of pairs at
a time); EB05 is the usual ranking key for review.

The five prior parameters are fitted by maximum likelihood of the negative
binomial marginals. The fit runs on a bounded summary: pairs are counted per
(N, E) cell, with N exact up to ``EXACT_N`` and both N and E quantized on a
fine log scale beyond, so the summary size depends on the grid, not on the
number of reports. All per-pair work runs in Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Counts kept exact up to this value; above it N is binned on a log scale.
EXACT_N = 100
# Log-scale bin widths (natural log) of large counts and of expected counts.
N_LOG_BIN = 0.01
E_LOG_BIN = 0.02
# Starting prior (alpha1, beta1, alpha2, beta2, P), the usual published starting point.
START = (0.2, 0.1, 2.0, 4.0, 1 / 3)
# Shape of a gamma distribution above which its normal approximation errs by less than 1e-8.
LARGE_SHAPE = 5000

_HALF_LOG_2PI = 0.5 * math.log(2 * math.pi)


# ---- special functions as Spark column expressions (x > 0) --------------------

def lgamma_col(x: Column) -> Column:
    """log Gamma(x): recurrence shift by six, then the Stirling series."""
    shift = sum((F.log(x + F.lit(float(k))) for k in range(1, 6)), F.log(x))
    y = x + F.lit(6.0)
    inv = F.lit(1.0) / y
    inv2 = inv * inv
    series = ((y - F.lit(0.5)) * F.log(y) - y + F.lit(_HALF_LOG_2PI)
              + inv * (F.lit(1 / 12) - inv2 * (F.lit(1 / 360) - inv2 * F.lit(1 / 1260))))
    return series - shift


def digamma_col(x: Column) -> Column:
    """psi(x): recurrence shift by six, then the asymptotic series."""
    shift = sum((F.lit(1.0) / (x + F.lit(float(k))) for k in range(6)), F.lit(0.0))
    y = x + F.lit(6.0)
    inv2 = F.lit(1.0) / (y * y)
    series = (F.log(y) - F.lit(0.5) / y
              - inv2 * (F.lit(1 / 12) - inv2 * (F.lit(1 / 120) - inv2 * (F.lit(1 / 252) - inv2 * F.lit(1 / 240)))))
    return series - shift


def log_nb_col(n: Column, e: Column, alpha: float, beta: float) -> Column:
    """log P(N = n) when lambda ~ Gamma(alpha, beta) and N ~ Poisson(lambda * e)."""
    a, b = F.lit(float(alpha)), F.lit(float(beta))
    n = n.cast("double")
    return (lgamma_col(a + n) - F.lit(math.lgamma(alpha)) - lgamma_col(n + F.lit(1.0))
            + a * F.log(b / (b + e)) + n * F.log(e / (b + e)))


# ---- the same in numpy for the fit ------------------------------------------------

def _lgamma_np(x: np.ndarray) -> np.ndarray:
    shift = np.log(x) + sum(np.log(x + k) for k in range(1, 6))
    y = x + 6.0
    inv = 1.0 / y
    inv2 = inv * inv
    return (y - 0.5) * np.log(y) - y + _HALF_LOG_2PI + inv * (1 / 12 - inv2 * (1 / 360 - inv2 / 1260)) - shift


def _log_nb_np(n, e, alpha, beta):
    return (_lgamma_np(alpha + n) - math.lgamma(alpha) - _lgamma_np(n + 1.0)
            + alpha * np.log(beta / (beta + e)) + n * np.log(e / (beta + e)))


def _neg_log_lik(theta, n, e, w):
    a1, b1, a2, b2 = np.exp(theta[:4])
    p = 1.0 / (1.0 + math.exp(-theta[4]))
    l1 = _log_nb_np(n, e, a1, b1) + math.log(p)
    l2 = _log_nb_np(n, e, a2, b2) + math.log1p(-p)
    top = np.maximum(l1, l2)
    return -float(np.sum(w * (top + np.log(np.exp(l1 - top) + np.exp(l2 - top)))))


def _nelder_mead(f, x0, step=0.5, iters=2000, tol=1e-10):
    dim = len(x0)
    pts = [np.array(x0, dtype=float)]
    for i in range(dim):
        p = np.array(x0, dtype=float)
        p[i] += step
        pts.append(p)
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (abs(vals[0]) + tol):
            break
        centre = np.mean(pts[:-1], axis=0)
        refl = centre + (centre - pts[-1])
        fr = f(refl)
        if fr < vals[0]:
            exp_ = centre + 2.0 * (centre - pts[-1])
            fe = f(exp_)
            pts[-1], vals[-1] = (exp_, fe) if fe < fr else (refl, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            contr = centre + 0.5 * (pts[-1] - centre)
            fc = f(contr)
            if fc < vals[-1]:
                pts[-1], vals[-1] = contr, fc
            else:
                for i in range(1, len(pts)):
                    pts[i] = pts[0] + 0.5 * (pts[i] - pts[0])
                    vals[i] = f(pts[i])
    best = int(np.argmin(vals))
    return pts[best]


def fit_summary(pairs: DataFrame) -> DataFrame:
    """(n, e, w): pairs counted per quantized (N, E) cell; its size is set by the bins."""
    n = F.col("a").cast("double")
    n_key = F.when(n <= EXACT_N, n).otherwise(F.round(F.log(n) / F.lit(N_LOG_BIN)) + F.lit(1e6))
    e_key = F.round(F.log(F.col("expected")) / F.lit(E_LOG_BIN))
    return (pairs.where(F.col("expected") > 0)
            .groupBy(n_key.alias("nk"), e_key.alias("ek"))
            .agg(F.avg(n).alias("n"), F.avg("expected").alias("e"), F.count(F.lit(1)).alias("w"))
            .select("n", "e", "w"))


def fit_prior(pairs: DataFrame, start=START) -> tuple[float, float, float, float, float]:
    """Maximum-likelihood two-gamma prior from the (N, E) summary of all pairs."""
    rows = fit_summary(pairs).collect()
    if not rows:
        return tuple(start)
    n = np.array([r["n"] for r in rows], dtype=float)
    e = np.array([r["e"] for r in rows], dtype=float)
    w = np.array([r["w"] for r in rows], dtype=float)
    a1, b1, a2, b2, p = start
    theta0 = [math.log(a1), math.log(b1), math.log(a2), math.log(b2), math.log(p / (1 - p))]
    best = _nelder_mead(lambda t: _neg_log_lik(t, n, e, w), theta0)
    a1, b1, a2, b2 = (float(v) for v in np.exp(best[:4]))
    p = 1.0 / (1.0 + math.exp(-float(best[4])))
    return a1, b1, a2, b2, p


def with_expected(ct: DataFrame) -> DataFrame:
    """Add E = (a+b)(a+c)/n and the observed-to-expected ratio."""
    n = (F.col("a") + F.col("b") + F.col("c") + F.col("d")).cast("double")
    e = (F.col("a") + F.col("b")).cast("double") * (F.col("a") + F.col("c")).cast("double") / n
    return ct.withColumn("expected", e).withColumn("rr", F.col("a") / F.col("expected"))


def shrink(pairs: DataFrame, prior) -> DataFrame:
    """Posterior weight, EBGM and its log2 for every pair under a fitted prior."""
    a1, b1, a2, b2, p = prior
    n = F.col("a").cast("double")
    e = F.col("expected")
    l1 = log_nb_col(n, e, a1, b1) + F.lit(math.log(p))
    l2 = log_nb_col(n, e, a2, b2) + F.lit(math.log1p(-p))
    q = F.lit(1.0) / (F.lit(1.0) + F.exp(l2 - l1))
    m1 = digamma_col(F.lit(a1) + n) - F.log(F.lit(b1) + e)
    m2 = digamma_col(F.lit(a2) + n) - F.log(F.lit(b2) + e)
    post_log = q * m1 + (F.lit(1.0) - q) * m2
    return (pairs.withColumn("q", q).withColumn("ebgm", F.exp(post_log))
            .withColumn("ic", post_log / F.lit(math.log(2.0))))


def _gamma_p_large(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """P(a, x) for large a: the uniform normal approximation with its first correction term."""
    mu = (x - a) / a
    eta = np.sign(mu) * np.sqrt(np.maximum(2.0 * (mu - np.log1p(mu)), 0.0))
    near = np.abs(eta) < 0.01
    correction = np.where(near, -1 / 3 + eta / 12 - 2 * eta ** 2 / 135,
                          1.0 / np.where(near, 1.0, mu) - 1.0 / np.where(near, 1.0, eta))
    tail = np.array([math.erfc(z) for z in eta * np.sqrt(a / 2.0)], dtype=float) / 2.0
    return 1.0 - tail - np.exp(-a * eta ** 2 / 2.0) / np.sqrt(2.0 * math.pi * a) * correction


def gamma_p(a: np.ndarray, x: np.ndarray, max_terms: int = 1000, eps: float = 1e-15) -> np.ndarray:
    """Regularized lower incomplete gamma P(a, x), vectorized.

    The power series is used below x = a + 1 and the continued fraction for
    the upper tail above it; both stop once every element has converged. Both
    need ever more terms as a grows, so a large a takes the normal approximation.
    """
    a = np.asarray(a, dtype=float)
    x = np.asarray(x, dtype=float)
    out = np.zeros(np.broadcast(a, x).shape)
    a, x = np.broadcast_to(a, out.shape), np.broadcast_to(x, out.shape)
    pos = x > 0
    large = pos & (a > LARGE_SHAPE)
    out[large] = _gamma_p_large(a[large], x[large])
    log_front = np.where(pos, a * np.log(np.where(pos, x, 1.0)) - x - _lgamma_np(a), -np.inf)
    pos = pos & ~large
    low = pos & (x < a + 1.0)
    if low.any():
        aa, xx = a[low], x[low]
        term = 1.0 / aa
        total = term.copy()
        for k in range(1, max_terms):
            term = term * xx / (aa + k)
            total = total + term
            if np.all(np.abs(term) <= eps * np.abs(total)):
                break
        out[low] = np.exp(log_front[low]) * total
    high = pos & ~low
    if high.any():
        aa, xx = a[high], x[high]
        tiny = 1e-300
        b = xx + 1.0 - aa
        c = np.full_like(b, 1.0 / tiny)
        d = 1.0 / b
        h = d.copy()
        for i in range(1, max_terms):
            an = -i * (i - aa)
            b = b + 2.0
            d = an * d + b
            d = np.where(np.abs(d) < tiny, tiny, d)
            c = b + an / c
            c = np.where(np.abs(c) < tiny, tiny, c)
            d = 1.0 / d
            step = d * c
            h = h * step
            if np.all(np.abs(step - 1.0) <= eps):
                break
        out[high] = 1.0 - np.exp(log_front[high]) * h
    return np.clip(out, 0.0, 1.0)


def _mixture_cdf_pdf(lam, n, e, q, prior):
    a1, b1, a2, b2, _ = prior
    s1, r1, s2, r2 = a1 + n, b1 + e, a2 + n, b2 + e
    cdf = q * gamma_p(s1, lam * r1) + (1.0 - q) * gamma_p(s2, lam * r2)
    log_lam = np.log(lam)
    pdf1 = np.exp(s1 * np.log(r1) + (s1 - 1.0) * log_lam - r1 * lam - _lgamma_np(s1))
    pdf2 = np.exp(s2 * np.log(r2) + (s2 - 1.0) * log_lam - r2 * lam - _lgamma_np(s2))
    return cdf, q * pdf1 + (1.0 - q) * pdf2


def posterior_quantile(prob: float, n, e, q, prior, iters: int = 60, tol: float = 1e-10) -> np.ndarray:
    """The ``prob`` quantile of the posterior gamma mixture of lambda.

    Safeguarded Newton steps on log lambda: each step keeps a bracket that
    the answer cannot leave and falls back to bisection when Newton would step
    outside it, so it converges like Newton and never worse than bisection.
    """
    n, e, q = (np.asarray(v, dtype=float) for v in (n, e, q))
    lo = np.full(n.shape, math.log(1e-12))
    hi = np.full(n.shape, math.log(1e8))
    a1, b1, a2, b2, _ = prior
    mean = q * (a1 + n) / (b1 + e) + (1.0 - q) * (a2 + n) / (b2 + e)
    u = np.clip(np.log(mean), lo, hi)
    for _ in range(iters):
        lam = np.exp(u)
        cdf, pdf = _mixture_cdf_pdf(lam, n, e, q, prior)
        gap = cdf - prob
        lo = np.where(gap < 0, u, lo)
        hi = np.where(gap < 0, hi, u)
        with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
            newton = u - gap / (pdf * lam)
        inside = np.isfinite(newton) & (newton > lo) & (newton < hi)
        nxt = np.where(inside, newton, (lo + hi) / 2.0)
        done = np.abs(nxt - u) <= tol
        u = nxt
        if np.all(done):
            break
    return np.exp(u)


def with_bounds(scored: DataFrame, prior, lower: float = 0.05, upper: float = 0.95) -> DataFrame:
    """EB05 and EB95: posterior quantiles of lambda, computed on Arrow batches of pairs."""
    bounds_type = T.StructType([T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType())])

    @F.pandas_udf(bounds_type)
    def bounds(n: pd.Series, e: pd.Series, q: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"lo": posterior_quantile(lower, n, e, q, prior),
                             "hi": posterior_quantile(upper, n, e, q, prior)})

    b = bounds(F.col("a").cast("double"), F.col("expected"), F.col("q"))
    # The pair table is small after aggregation (adaptive execution may pack it into one
    # partition) but each row costs a root search, so spread it over the cluster's cores.
    width = scored.sparkSession.sparkContext.defaultParallelism
    with_b = scored.repartition(width).withColumn("_b", b)
    return with_b.withColumns({"eb05": F.col("_b.lo"), "eb95": F.col("_b.hi")}).drop("_b")


def ebgm(ct: DataFrame) -> DataFrame:
    """EBGM, EB05 and EB95 of every pair of a contingency table, with the fitted prior as columns."""
    pairs = with_expected(ct)
    prior = fit_prior(pairs)
    names = ("prior_alpha1", "prior_beta1", "prior_alpha2", "prior_beta2", "prior_p")
    out = with_bounds(shrink(pairs, prior), prior)
    return out.withColumns({name: F.lit(v) for name, v in zip(names, prior)})
