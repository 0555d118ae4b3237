"""Signal jobs: disproportionality statistics, monthly trends, alerts and triaged pairs.

Each public function takes ``(spark, data_dir)``; SQL constants state the
deterministic ones in DuckDB SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.functions import scores, severity, stats
from vigilkit.operators import disproportionality as dp
from vigilkit.operators import delays, ebgm, ranking, scoring, trends
from vigilkit.sources.tables import PAIR, read_reports, read_table

# Slopes turned into alerts, the serious-volume alert threshold, and pairs marked as steepest.
ALERT_SLOPES = 3
VOLUME_ALERT_MIN = 10
TOP_TRENDS = 5
TOP_TRIAGED = 5


# ---- disproportionality ----------------------------------------------------

def contingency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """a, b, c, d of every observed pair over all stored reports."""
    return dp.contingency(read_reports(spark, data_dir))


def prr_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR of every observed pair against all other reports."""
    return dp.with_prr(dp.contingency(read_reports(spark, data_dir)))


def prr_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR and 2x2 counts of each watched pair, including pairs never reported."""
    ct = dp.requested_contingency(read_reports(spark, data_dir), read_table(spark, data_dir, "watch_pairs"))
    return dp.with_prr(ct)


def prr_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR with each distinct observed pair counted once."""
    return dp.with_prr(dp.distinct_pair_contingency(read_reports(spark, data_dir)))


def prr_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR of each pair within each calendar year of report date."""
    reports = read_reports(spark, data_dir).where(F.col("date_reported").isNotNull())
    yearly = reports.withColumn("year", F.year("date_reported"))
    return dp.with_prr(dp.contingency(yearly, by=["year"]))


def reporting_odds_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROR with its 95% confidence interval for every observed pair."""
    return dp.ror_table(dp.contingency(read_reports(spark, data_dir)))


def prr_chi_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yates-corrected chi-squared beside the PRR of every observed pair."""
    return dp.chi_squared_table(dp.contingency(read_reports(spark, data_dir)))


def ebgm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical-Bayes shrunk observed-to-expected ratios of every observed pair."""
    scored = ebgm.ebgm(dp.contingency(read_reports(spark, data_dir)))
    return scored.select(*PAIR, "a", "expected", "rr", "q", "ebgm", "eb05", "eb95", "ic", "prior_alpha1",
                         "prior_beta1", "prior_alpha2", "prior_beta2", "prior_p")


def signal_first_detected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month each pair first met the signal criterion (PRR >= 2, chi-squared >= 4, a >= 3).

    Counts are cumulative to the end of each month, so the result dates when
    a pair would first have been flagged by routine screening.
    """
    return dp.first_signals(read_reports(spark, data_dir))


# Sex groups: upper-cased, trimmed text M or MALE is M, F or FEMALE is F, anything else U.
SEX_GROUPS = {"M": "M", "MALE": "M", "F": "F", "FEMALE": "F"}
# Age bands as (label, upper bound) in years: below 18, below 45, below 65, up to 120 inclusive.
# Zero, negative, missing or larger ages are 'unknown'.
AGE_BANDS = (("0-17", 18.0), ("18-44", 45.0), ("45-64", 65.0))
OLDEST_BAND, MAX_AGE = "65+", 120.0


def sex_group() -> F.Column:
    text = F.upper(F.trim(F.col("sex")))
    out = None
    for key, value in SEX_GROUPS.items():
        out = F.when(text == key, value) if out is None else out.when(text == key, value)
    return out.otherwise(F.lit("U"))


def age_band() -> F.Column:
    age = F.col("age")
    out = F.when(age.isNull() | (age <= 0) | (age > MAX_AGE), F.lit("unknown"))
    for label, upper in AGE_BANDS:
        out = out.when(age < upper, F.lit(label))
    return out.otherwise(F.lit(OLDEST_BAND))


def stratified_prr(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR of every pair within each sex group and age band.

    Each stratum is its own population (null drug or event included), so a
    signal confined to one group shows there even when the overall PRR is
    diluted. One aggregate over (stratum, drug, event) feeds every 2x2 table.
    """
    reports = read_reports(spark, data_dir).withColumns({"sex_group": sex_group(), "age_band": age_band()})
    return dp.with_prr(dp.contingency(reports, by=["sex_group", "age_band"]))


def ebgm_review_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observed pair in review order: EB05 descending, with EBGM, PRR and the trend N.

    EB05, the lower 5% posterior bound of the reporting ratio, puts pairs with
    strong and well-supported excess reporting first; PRR and the twelve-month
    N show whether the excess is raw or rising. Pairs without rows in the
    window have N = 0.
    """
    reports = read_reports(spark, data_dir)
    ct = dp.contingency(reports)
    scored = ebgm.ebgm(ct).select(*PAIR, "a", "expected", "ebgm", "eb05", "eb95", stats.prr().alias("prr"))
    slopes = trends.sparse_slopes(reports)
    joined = (scored.join(slopes, on=PAIR, how="left")
              .withColumn("n_value", F.coalesce(F.col("n_value"), F.lit(0).cast("bigint"))))
    ranked = ranking.global_rank(joined, [F.col("eb05").desc(), F.col("drug_name").asc(),
                                          F.col("adverse_event").asc()])
    return ranked.select("rank", *PAIR, "a", "expected", "ebgm", "eb05", "eb95", "prr", "n_value")


# ---- trends ------------------------------------------------------------------

def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per pair and calendar month over all history."""
    return trends.monthly_counts(read_reports(spark, data_dir))


def dense_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled drugs x events x twelve-month grid."""
    return trends.dense_grid(read_reports(spark, data_dir))


def trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """N, slope, alert band and rank of every grid pair."""
    slopes = trends.grid_slopes(read_reports(spark, data_dir))
    ranked = ranking.global_rank(slopes, [F.col("n_value").desc(), F.col("drug_name").asc(),
                                          F.col("adverse_event").asc()])
    return ranked.select(*PAIR, "n_value", "slope", trends.band().alias("band"), "rank")


def signal_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every grid pair's twelve-month series and slope; the five steepest get a rank."""
    reports = read_reports(spark, data_dir)
    ser = trends.series(reports)
    top = trends.top_slopes(reports, TOP_TRENDS).select(*PAIR, F.col("rank").alias("top_rank"))
    return (ser.join(top, on=PAIR, how="left")
            .select(*PAIR,
                    F.concat_ws("__", "drug_name", "adverse_event").alias("key"),
                    F.concat_ws(" - ", "drug_name", "adverse_event").alias("label"),
                    "points", trends.slope().alias("slope"), "top_rank"))


def observed_pair_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve-month counts and slope of every observed pair, also corrected for reports that are still to arrive."""
    return delays.observed_trends(read_reports(spark, data_dir))


def watch_pair_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve monthly counts and slope of each watched pair only."""
    return trends.watch_series(read_reports(spark, data_dir), read_table(spark, data_dir, "watch_pairs"))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three steepest grid trends with a band, then a serious-volume alert.

    The volume alert appears when at least ten serious reports are dated in
    the 30 days up to the anchor. Positions number the alerts in this order.
    """
    reports = read_reports(spark, data_dir)
    steep, n_trends = trends.top_slopes_counted(reports, ALERT_SLOPES)
    trend_alerts = steep.select(
        F.col("rank").alias("position"),
        F.format_string("Emerging signal: %s — %s (slope %.2f)", "drug_name", "adverse_event",
                        "slope").alias("message"),
        trends.band().alias("severity"))
    anchor = scoring.anchor_of(reports)
    n_serious = reports.agg(F.count_if(severity.is_serious() & scores.is_recent("date_reported", anchor))
                            .alias("n"))
    volume = (n_serious.where(F.col("n") >= VOLUME_ALERT_MIN)
              .select(F.lit(n_trends + 1).cast("int").alias("position"),
                      F.format_string("High severity volume: %d serious outcomes in 30 days", "n").alias("message"),
                      F.lit("high").alias("severity")))
    return trend_alerts.unionByName(volume)


def pair_signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review row per observed pair: volume, 2x2 counts, PRR, trend N, recent volume, risk.

    A single aggregate over (drug, event) - null keys kept - collects every
    per-pair quantity; the marginals and the risk formula then work on that
    small table only.
    """
    reports = read_reports(spark, data_dir)
    anchor = scoring.anchor_of(reports)
    dated = F.col("date_reported").isNotNull()
    x = trends.month_index("date_reported", anchor)
    cells = reports.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("cell"),
        F.count_if(dated).alias("dated"),
        F.sum(F.when(dated, severity.case_severity())).alias("_sev"),
        F.sum(scores.clipped_days("date_reported", anchor)).alias("_days"),
        F.coalesce(F.sum(F.lit(2) * x - F.lit(11)), F.lit(0)).cast("bigint").alias("n_value"),
        F.count_if(scores.is_recent("date_reported", anchor)).alias("recent_30d"))
    out = dp.contingency_from_cells(cells, dp.row_totals(reports),
                                    keep=["dated", "_sev", "_days", "n_value", "recent_30d"])
    m = F.col("dated").cast("double")
    avg_risk = (F.lit(scores.SEVERITY_WEIGHT) * F.col("_sev") / m
                + F.lit(scores.RARITY_WEIGHT) / (F.lit(1.0) + F.col("a").cast("double"))
                + F.lit(scores.RECENCY_WEIGHT)
                * (F.lit(1.0) - F.col("_days") / (F.lit(float(scores.RECENCY_DAYS)) * m)))
    return out.select(*PAIR, F.col("a").alias("count"), "a", "b", "c", "d", stats.prr().alias("prr"),
                      "n_value", "recent_30d", F.when(F.col("dated") > 0, avg_risk).alias("avg_risk"))


# ---- triaged cases with a stand-in probability -------------------------------

def _triaged(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = read_table(spark, data_dir, "triage_cases")
    p = scores.stand_in_probability("case_id")
    return cases.withColumn("probability", p).where(F.col("probability") > 0.5)


def triaged_pair_stats(triaged: DataFrame) -> DataFrame:
    """Count and mean probability of triaged rows per observed pair."""
    return (triaged.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull())
            .groupBy(*PAIR).agg(F.count(F.lit(1)).alias("count"), F.avg("probability").alias("avg_prob"),
                                F.sum("probability").alias("risk_score")))


def triaged_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triaged cases per pair with a stand-in probability: count and mean probability."""
    return triaged_pair_stats(_triaged(spark, data_dir)).select(*PAIR, "count", "avg_prob")


def top_pairs_by_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five triaged pairs with the highest summed probability."""
    st = triaged_pair_stats(_triaged(spark, data_dir))
    order = [F.col("risk_score").desc(), F.col("drug_name").asc(), F.col("adverse_event").asc()]
    return ranking.top_k(st, order, TOP_TRIAGED).select("rank", *PAIR, "count", "avg_prob", "risk_score")


def top_pairs_by_prr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five triaged pairs with the highest PRR, triaged rows being the whole population."""
    triaged = _triaged(spark, data_dir)
    st = triaged_pair_stats(triaged)
    ct = dp.with_prr(dp.contingency(triaged))
    joined = st.join(ct.select(*PAIR, "prr"), on=PAIR)
    order = [F.col("prr").desc_nulls_last(), F.col("drug_name").asc(), F.col("adverse_event").asc()]
    return ranking.top_k(joined, order, TOP_TRIAGED).select("rank", *PAIR, "count", "avg_prob", "prr")


# ---- SQL statements of the same results --------------------------------------

_CT = """
cells AS (SELECT drug_name, adverse_event, count(*) AS cell FROM {src} GROUP BY ALL),
nd AS (SELECT drug_name, sum(cell) AS n_drug FROM cells WHERE drug_name IS NOT NULL GROUP BY 1),
ne AS (SELECT adverse_event, sum(cell) AS n_event FROM cells WHERE adverse_event IS NOT NULL GROUP BY 1),
ct AS (SELECT c.drug_name, c.adverse_event, c.cell::BIGINT AS a, (nd.n_drug - c.cell)::BIGINT AS b,
         (ne.n_event - c.cell)::BIGINT AS c,
         ((SELECT sum(cell) FROM cells) - nd.n_drug - ne.n_event + c.cell)::BIGINT AS d
       FROM cells c JOIN nd ON c.drug_name = nd.drug_name JOIN ne ON c.adverse_event = ne.adverse_event)
"""
_PRR = """CASE WHEN a + b > 0 AND c + d > 0 AND c > 0 THEN (a::DOUBLE / (a + b)) / (c::DOUBLE / (c + d)) END"""

CONTINGENCY_TABLES_SQL = "WITH " + _CT.format(src="case_reports") + "SELECT * FROM ct"

PRR_ALL_PAIRS_SQL = "WITH " + _CT.format(src="case_reports") + f"SELECT *, {_PRR} AS prr FROM ct"

PRR_REQUESTED_PAIRS_SQL = """
WITH n AS (SELECT count(*) AS n FROM case_reports),
x AS (SELECT w.watch_id,
  (SELECT count(*) FROM case_reports r WHERE r.drug_name = w.drug_name AND r.adverse_event = w.adverse_event) AS a,
  (SELECT count(*) FROM case_reports r WHERE r.drug_name = w.drug_name) AS nd,
  (SELECT count(*) FROM case_reports r WHERE r.adverse_event = w.adverse_event) AS ne
  FROM watch_pairs w)
SELECT watch_id, a::BIGINT AS a, (nd - a)::BIGINT AS b, (ne - a)::BIGINT AS c,
  ((SELECT n FROM n) - nd - ne + a)::BIGINT AS d,
  CASE WHEN nd > 0 AND (SELECT n FROM n) - nd > 0 AND ne - a > 0
       THEN (a::DOUBLE / nd) / ((ne - a)::DOUBLE / ((SELECT n FROM n) - nd)) END AS prr
FROM x
"""

PRR_DISTINCT_PAIRS_SQL = "WITH " + _CT.format(
    src="(SELECT DISTINCT drug_name, adverse_event FROM case_reports "
        "WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL)") + f"SELECT *, {_PRR} AS prr FROM ct"

PRR_BY_YEAR_SQL = """
WITH cells AS (SELECT year(date_reported)::INT AS year, drug_name, adverse_event, count(*) AS cell
               FROM case_reports WHERE date_reported IS NOT NULL GROUP BY ALL),
n AS (SELECT year, sum(cell) AS n FROM cells GROUP BY 1),
nd AS (SELECT year, drug_name, sum(cell) AS n_drug FROM cells WHERE drug_name IS NOT NULL GROUP BY 1, 2),
ne AS (SELECT year, adverse_event, sum(cell) AS n_event FROM cells WHERE adverse_event IS NOT NULL GROUP BY 1, 2),
ct AS (SELECT c.year, c.drug_name, c.adverse_event, c.cell::BIGINT AS a, (nd.n_drug - c.cell)::BIGINT AS b,
         (ne.n_event - c.cell)::BIGINT AS c, (n.n - nd.n_drug - ne.n_event + c.cell)::BIGINT AS d
       FROM cells c JOIN nd ON c.year = nd.year AND c.drug_name = nd.drug_name
       JOIN ne ON c.year = ne.year AND c.adverse_event = ne.adverse_event JOIN n ON c.year = n.year)
SELECT *, """ + _PRR + """ AS prr FROM ct
"""

REPORTING_ODDS_RATIO_SQL = "WITH " + _CT.format(src="case_reports") + """
SELECT *, CASE WHEN b * c <> 0 THEN (a::DOUBLE * d) / (b::DOUBLE * c) END AS ror,
  CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN
    exp(ln((a::DOUBLE * d) / (b::DOUBLE * c)) - 1.96 * sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d)) END AS ror_lower,
  CASE WHEN a > 0 AND b > 0 AND c > 0 AND d > 0 THEN
    exp(ln((a::DOUBLE * d) / (b::DOUBLE * c)) + 1.96 * sqrt(1.0 / a + 1.0 / b + 1.0 / c + 1.0 / d)) END AS ror_upper
FROM ct
"""

PRR_CHI_SQUARED_SQL = "WITH " + _CT.format(src="case_reports") + f"""
SELECT *, {_PRR} AS prr,
  CASE WHEN (a + b)::DOUBLE * (c + d) * (a + c) * (b + d) <> 0 THEN
    (a + b + c + d)::DOUBLE * pow(greatest(abs(a::DOUBLE * d - b::DOUBLE * c) - (a + b + c + d) / 2.0, 0), 2)
    / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) END AS chi_squared
FROM ct
"""

MONTHLY_COUNTS_SQL = """
SELECT drug_name, adverse_event, date_trunc('month', date_reported)::DATE AS month, count(*) AS count
FROM case_reports WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL AND date_reported IS NOT NULL
GROUP BY 1, 2, 3
"""

_GRID = """
g AS (SELECT * FROM case_reports WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL
      AND date_reported IS NOT NULL),
am AS (SELECT date_trunc('month', max(date_reported))::DATE AS m FROM case_reports),
months AS (SELECT x::INT AS x, (SELECT m FROM am) - to_months(11 - x) AS month FROM range(12) t(x)),
pairs AS (SELECT * FROM (SELECT DISTINCT drug_name FROM g) CROSS JOIN (SELECT DISTINCT adverse_event FROM g)),
cnt AS (SELECT drug_name, adverse_event, date_trunc('month', date_reported)::DATE AS month, count(*) AS count
        FROM g GROUP BY 1, 2, 3),
grid AS (SELECT p.drug_name, p.adverse_event, months.month::DATE AS month, months.x,
           coalesce(cnt.count, 0)::BIGINT AS count
         FROM pairs p CROSS JOIN months
         LEFT JOIN cnt ON cnt.drug_name = p.drug_name AND cnt.adverse_event = p.adverse_event
           AND cnt.month = months.month),
sl AS (SELECT drug_name, adverse_event, sum((2 * x - 11) * count)::BIGINT AS n_value FROM grid GROUP BY 1, 2)
"""

DENSE_MONTH_GRID_SQL = "WITH " + _GRID + "SELECT drug_name, adverse_event, month, x, count FROM grid"

TREND_SLOPES_SQL = "WITH " + _GRID + """
SELECT drug_name, adverse_event, n_value, n_value / 286.0 AS slope,
  CASE WHEN n_value >= 143 THEN 'high' WHEN n_value >= 58 THEN 'medium' ELSE 'low' END AS band,
  (row_number() OVER (ORDER BY n_value DESC, drug_name, adverse_event))::INT AS rank
FROM sl
"""

SIGNAL_TRENDS_SQL = "WITH " + _GRID + """,
pts AS (SELECT drug_name, adverse_event,
          list({'month': strftime(month, '%Y-%m'), 'count': count} ORDER BY x) AS points
        FROM grid GROUP BY 1, 2),
rk AS (SELECT drug_name, adverse_event, n_value,
         row_number() OVER (ORDER BY n_value DESC, drug_name, adverse_event) AS r FROM sl)
SELECT p.drug_name, p.adverse_event, p.drug_name || '__' || p.adverse_event AS key,
  p.drug_name || ' - ' || p.adverse_event AS label, p.points, rk.n_value / 286.0 AS slope,
  CASE WHEN rk.r <= 5 THEN rk.r::INT END AS top_rank
FROM pts p JOIN rk ON p.drug_name = rk.drug_name AND p.adverse_event = rk.adverse_event
"""

WATCH_PAIR_TRENDS_SQL = """
WITH am AS (SELECT date_trunc('month', max(date_reported))::DATE AS m FROM case_reports),
months AS (SELECT x::INT AS x, (SELECT m FROM am) - to_months(11 - x) AS month FROM range(12) t(x)),
cells AS (SELECT w.watch_id, months.x,
  (SELECT count(*) FROM case_reports r WHERE r.drug_name = w.drug_name AND r.adverse_event = w.adverse_event
     AND date_trunc('month', r.date_reported) = months.month) AS count
  FROM watch_pairs w CROSS JOIN months)
SELECT watch_id, list(count::BIGINT ORDER BY x) AS counts, sum((2 * x - 11) * count)::BIGINT AS n_value,
  sum((2 * x - 11) * count) / 286.0 AS slope
FROM cells GROUP BY watch_id
"""

ALERTS_SQL = "WITH " + _GRID + """,
top3 AS (SELECT row_number() OVER (ORDER BY n_value DESC, drug_name, adverse_event) AS position,
           drug_name, adverse_event, n_value FROM sl ORDER BY position LIMIT 3),
vol AS (SELECT count_if(coalesce(lower(outcome) IN ('fatal', 'hospitalized'), false)
          AND date_reported >= (SELECT max(date_reported) FROM case_reports) - INTERVAL 30 DAY) AS n
        FROM case_reports)
SELECT position::INT AS position,
  'Emerging signal: ' || drug_name || ' — ' || adverse_event || ' (slope ' || printf('%.2f', n_value / 286.0)
    || ')' AS message,
  CASE WHEN n_value >= 143 THEN 'high' WHEN n_value >= 58 THEN 'medium' ELSE 'low' END AS severity
FROM top3
UNION ALL
SELECT ((SELECT count(*) FROM top3) + 1)::INT, 'High severity volume: ' || n || ' serious outcomes in 30 days', 'high'
FROM vol WHERE n >= 10
"""

PAIR_SIGNAL_SUMMARY_SQL = """
WITH anc AS (SELECT max(date_reported) AS anchor FROM case_reports),
r AS (SELECT c.*, anc.anchor,
        (CASE lower(outcome) WHEN 'fatal' THEN 3 WHEN 'hospitalized' THEN 2 WHEN 'not recovered' THEN 1 ELSE 0 END
         + CASE lower(adverse_event) WHEN 'liver toxicity' THEN 3 WHEN 'anaphylaxis' THEN 3
           WHEN 'seizure' THEN 2 ELSE 0 END) AS sev,
        CASE WHEN date_reported IS NOT NULL THEN
          least(greatest((epoch_us(anc.anchor) - epoch_us(date_reported)) // 86400000000, 0), 365) END AS days,
        11 - ((year(anc.anchor) - year(date_reported)) * 12 + month(anc.anchor) - month(date_reported)) AS x
      FROM case_reports c CROSS JOIN anc),
""" + _CT.format(src="case_reports")[1:] + """,
per AS (SELECT drug_name, adverse_event, count(date_reported) AS dated,
          sum(CASE WHEN date_reported IS NOT NULL THEN sev END) AS s, sum(days) AS sd,
          coalesce(sum(CASE WHEN x BETWEEN 0 AND 11 THEN 2 * x - 11 END), 0)::BIGINT AS n_value,
          coalesce(count_if(date_reported >= anchor - INTERVAL 30 DAY), 0)::BIGINT AS recent_30d
        FROM r WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY 1, 2)
SELECT ct.drug_name, ct.adverse_event, ct.a AS count, ct.a, ct.b, ct.c, ct.d,
  """ + _PRR + """ AS prr, per.n_value, per.recent_30d,
  CASE WHEN per.dated > 0 THEN 2.0 * per.s / per.dated + 3.0 / (1 + ct.a)
       + 2.0 * (1 - per.sd / (365.0 * per.dated)) END::DOUBLE AS avg_risk
FROM ct JOIN per ON ct.drug_name = per.drug_name AND ct.adverse_event = per.adverse_event
"""

_TRIAGED = """
t AS (SELECT *, ((case_id * 37) % 64)::DOUBLE / 64 AS p FROM triage_cases),
tr AS (SELECT * FROM t WHERE p > 0.5),
st AS (SELECT drug_name, adverse_event, count(*) AS count, avg(p) AS avg_prob, sum(p) AS risk_score FROM tr
       WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY 1, 2)
"""

TRIAGED_PAIRS_SQL = "WITH " + _TRIAGED + "SELECT drug_name, adverse_event, count, avg_prob FROM st"

TOP_PAIRS_BY_TRIAGE_SQL = "WITH " + _TRIAGED + """
SELECT (row_number() OVER (ORDER BY risk_score DESC, drug_name, adverse_event))::INT AS rank,
  drug_name, adverse_event, count, avg_prob, risk_score
FROM st ORDER BY rank LIMIT 5
"""

TOP_PAIRS_BY_PRR_SQL = "WITH " + _TRIAGED + "," + _CT.format(src="tr")[1:] + f"""
SELECT (row_number() OVER (ORDER BY prr DESC NULLS LAST, drug_name, adverse_event))::INT AS rank,
  drug_name, adverse_event, count, avg_prob, prr FROM (
  SELECT st.*, {_PRR} AS prr FROM st JOIN ct USING (drug_name, adverse_event))
ORDER BY rank LIMIT 5
"""

SIGNAL_FIRST_DETECTED_SQL = """
WITH m AS (SELECT drug_name, adverse_event, date_trunc('month', date_reported)::DATE AS month FROM case_reports
           WHERE date_reported IS NOT NULL),
last AS (SELECT max(month) AS lm FROM m),
pf AS (SELECT drug_name, adverse_event, min(month) AS f FROM m
       WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL GROUP BY 1, 2),
grid AS (SELECT drug_name, adverse_event,
           unnest(generate_series(f, (SELECT lm FROM last), INTERVAL 1 MONTH))::DATE AS month FROM pf),
ct AS (SELECT g.drug_name, g.adverse_event, g.month,
  (SELECT count(*) FROM m WHERE m.drug_name = g.drug_name AND m.adverse_event = g.adverse_event
     AND m.month <= g.month) AS a,
  (SELECT count(*) FROM m WHERE m.drug_name = g.drug_name AND m.month <= g.month) AS nd,
  (SELECT count(*) FROM m WHERE m.adverse_event = g.adverse_event AND m.month <= g.month) AS ne,
  (SELECT count(*) FROM m WHERE m.month <= g.month) AS n
  FROM grid g),
x AS (SELECT drug_name, adverse_event, month, a::BIGINT AS a, (nd - a)::BIGINT AS b, (ne - a)::BIGINT AS c,
        (n - nd - ne + a)::BIGINT AS d FROM ct),
s AS (SELECT *, """ + _PRR + """ AS prr,
  CASE WHEN (a + b)::DOUBLE * (c + d) * (a + c) * (b + d) <> 0 THEN
    (a + b + c + d)::DOUBLE * pow(greatest(abs(a::DOUBLE * d - b::DOUBLE * c) - (a + b + c + d) / 2.0, 0), 2)
    / ((a + b)::DOUBLE * (c + d) * (a + c) * (b + d)) END AS chi_squared FROM x),
h AS (SELECT *, row_number() OVER (PARTITION BY drug_name, adverse_event ORDER BY month) AS rn FROM s
      WHERE a >= 3 AND prr >= 2 AND chi_squared >= 4)
SELECT drug_name, adverse_event, month AS first_month, a, b, c, d, prr, chi_squared FROM h WHERE rn = 1
"""

STRATIFIED_PRR_SQL = """
WITH r AS (
  SELECT *,
    CASE upper(trim(sex)) WHEN 'M' THEN 'M' WHEN 'MALE' THEN 'M' WHEN 'F' THEN 'F' WHEN 'FEMALE' THEN 'F'
      ELSE 'U' END AS sex_group,
    CASE WHEN age IS NULL OR age <= 0 OR age > 120 THEN 'unknown' WHEN age < 18 THEN '0-17'
      WHEN age < 45 THEN '18-44' WHEN age < 65 THEN '45-64' ELSE '65+' END AS age_band
  FROM case_reports),
cells AS (SELECT sex_group, age_band, drug_name, adverse_event, count(*) AS cell FROM r GROUP BY ALL),
n AS (SELECT sex_group, age_band, sum(cell) AS n FROM cells GROUP BY 1, 2),
nd AS (SELECT sex_group, age_band, drug_name, sum(cell) AS n_drug FROM cells WHERE drug_name IS NOT NULL
       GROUP BY 1, 2, 3),
ne AS (SELECT sex_group, age_band, adverse_event, sum(cell) AS n_event FROM cells WHERE adverse_event IS NOT NULL
       GROUP BY 1, 2, 3),
ct AS (SELECT c.sex_group, c.age_band, c.drug_name, c.adverse_event, c.cell::BIGINT AS a,
         (nd.n_drug - c.cell)::BIGINT AS b, (ne.n_event - c.cell)::BIGINT AS c,
         (n.n - nd.n_drug - ne.n_event + c.cell)::BIGINT AS d
       FROM cells c
       JOIN nd ON c.sex_group = nd.sex_group AND c.age_band = nd.age_band AND c.drug_name = nd.drug_name
       JOIN ne ON c.sex_group = ne.sex_group AND c.age_band = ne.age_band AND c.adverse_event = ne.adverse_event
       JOIN n ON c.sex_group = n.sex_group AND c.age_band = n.age_band)
SELECT *, """ + _PRR + """ AS prr FROM ct
"""

OBSERVED_PAIR_TRENDS_SQL = """
WITH ends AS (SELECT max(date_reported) AS anchor, max(received_at) AS newest FROM case_reports),
r AS (
  SELECT drug_name, adverse_event,
    11 - (12 * (year(anchor) - year(date_reported)) + month(anchor) - month(date_reported)) AS x,
    greatest((epoch_us(received_at) - epoch_us(date_reported)) // 86400000000, 0) AS delay,
    greatest((epoch_us(newest) - epoch_us(date_reported)) // 86400000000, 0) AS age
  FROM case_reports, ends WHERE date_reported IS NOT NULL),
steps AS (
  SELECT s, 1 - (SELECT count(*) FROM r WHERE delay = s) / (SELECT count(*) FROM r WHERE delay <= s AND age >= s) AS kept
  FROM (SELECT DISTINCT delay AS s FROM r)),
f AS (SELECT age, coalesce((SELECT product(kept) FROM steps WHERE s > age), 1) AS f FROM (SELECT DISTINCT age FROM r)),
w AS (SELECT r.*, f.f FROM r JOIN f USING (age) WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL),
cells AS (
  SELECT p.drug_name, p.adverse_event, m.x, count(w.x) AS n, coalesce(sum(CASE WHEN w.f > 0 THEN 1 / w.f END), 0) AS e,
    count(*) FILTER (w.f = 0) AS unknown
  FROM (SELECT DISTINCT drug_name, adverse_event FROM w) p CROSS JOIN range(12) m(x)
    LEFT JOIN w ON w.drug_name = p.drug_name AND w.adverse_event = p.adverse_event AND w.x = m.x GROUP BY ALL)
SELECT drug_name, adverse_event, list(n ORDER BY x) AS counts, (sum((2 * x - 11) * n) / 286)::DOUBLE AS slope,
  CASE WHEN sum(unknown) = 0 THEN list(e::DOUBLE ORDER BY x) END AS expected,
  CASE WHEN sum(unknown) = 0 THEN round(sum((2 * x - 11) * e) / 286, 6)::DOUBLE END AS adjusted_slope
FROM cells GROUP BY ALL
"""
