"""2x2 contingency tables and disproportionality statistics for all pairs at once.

The population is every row in scope, null drug or event included (a null
never equals anything). Rather than counting four cells per pair with four
scans, one aggregate over (drug, event) - null keys kept as their own groups -
yields every marginal:

    n_drug = sum of the drug's cells, n_event = sum of the event's cells,
    n = sum of all cells,
    a = cell, b = n_drug - a, c = n_event - a, d = n - a - b - c.

The report columns are read once (one shuffle with map-side combining); the
marginals are window sums over the much smaller cell table. The total is a
plain row count, which reads no column unless strata are asked for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.functions import stats
from vigilkit.sources.tables import PAIR


def cell_counts(df: DataFrame, by: Sequence[str] = (), drug: str = "drug_name",
                event: str = "adverse_event") -> DataFrame:
    """Rows per (by..., drug, event), null keys kept as groups."""
    return df.groupBy(*by, drug, event).agg(F.count(F.lit(1)).alias("cell"))


def row_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``n``, the rows of ``df``, in each stratum if ``by`` names any."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def contingency_from_cells(cells: DataFrame, totals: DataFrame, by: Sequence[str] = (),
                           keep: Sequence[str] = ()) -> DataFrame:
    """a, b, c, d of every observed pair (both keys non-null) from a cell table.

    ``totals`` comes from ``row_totals``; further columns of ``cells`` named in ``keep`` stay.
    """
    drug, event = PAIR
    sums = {"n_drug": F.sum("cell").over(Window.partitionBy(*by, drug)),
            "n_event": F.sum("cell").over(Window.partitionBy(*by, event))}
    out = cells.withColumns(sums).where(F.col(drug).isNotNull() & F.col(event).isNotNull())
    out = out.join(totals, on=list(by)) if by else out.withColumn("n", totals.scalar())
    a = F.col("cell")
    return out.select(*by, drug, event,
                      a.alias("a"),
                      (F.col("n_drug") - a).alias("b"),
                      (F.col("n_event") - a).alias("c"),
                      (F.col("n") - F.col("n_drug") - F.col("n_event") + a).alias("d"), *keep)


def contingency(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """a, b, c, d of every observed (drug_name, adverse_event) pair of ``df``."""
    return contingency_from_cells(cell_counts(df, by), row_totals(df, by), by)


def with_prr(df: DataFrame) -> DataFrame:
    return df.withColumn("prr", stats.prr())


def requested_contingency(df: DataFrame, requests: DataFrame, id_col: str = "watch_id") -> DataFrame:
    """a, b, c, d for requested pairs, including pairs never reported.

    Requested values compare exactly; a null requested value matches nothing.
    """
    cells = cell_counts(df)
    n = cells.select(F.sum("cell")).scalar()
    n_drug = cells.where(F.col("drug_name").isNotNull()).groupBy("drug_name").agg(F.sum("cell").alias("n_drug"))
    n_event = (cells.where(F.col("adverse_event").isNotNull()).groupBy("adverse_event")
               .agg(F.sum("cell").alias("n_event")))
    pairs = cells.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull())
    req = requests.select(id_col, *PAIR)
    out = (req.join(pairs, on=PAIR, how="left").join(n_drug, on="drug_name", how="left")
           .join(n_event, on="adverse_event", how="left"))
    a = F.coalesce(F.col("cell"), F.lit(0))
    nd = F.coalesce(F.col("n_drug"), F.lit(0))
    ne = F.coalesce(F.col("n_event"), F.lit(0))
    return out.select(id_col, a.alias("a"), (nd - a).alias("b"), (ne - a).alias("c"),
                      (F.coalesce(n, F.lit(0)) - nd - ne + a).alias("d"))


def distinct_pair_contingency(df: DataFrame) -> DataFrame:
    """a, b, c, d with each distinct observed pair as one unit of the population."""
    pairs = (df.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull())
             .select(*PAIR).distinct().withColumn("cell", F.lit(1).cast("bigint")))
    return contingency_from_cells(pairs, row_totals(pairs))


def ror_table(ct: DataFrame) -> DataFrame:
    lower, upper = stats.ror_bounds()
    return ct.withColumns({"ror": stats.ror(), "ror_lower": lower, "ror_upper": upper})


def chi_squared_table(ct: DataFrame) -> DataFrame:
    return ct.withColumns({"prr": stats.prr(), "chi_squared": stats.yates_chi_squared()})


# Signal criterion on cumulative counts: PRR at least 2, Yates chi-squared at least 4,
# and at least 3 reports of the pair.
SIGNAL_MIN_PRR = 2.0
SIGNAL_MIN_CHI2 = 4.0
SIGNAL_MIN_A = 3


def _month_range(df: DataFrame, key_cols, first_col: str, last_month) -> DataFrame:
    """One row per key and month from the key's first month through ``last_month``."""
    months = F.sequence(F.col(first_col), last_month, F.expr("INTERVAL 1 MONTH"))
    return df.select(*key_cols, F.explode(months).alias("month"))


def cumulative_contingency(df: DataFrame) -> DataFrame:
    """a, b, c, d of every observed pair at the end of every month since its first report.

    Counts are cumulative over dated reports (null drug or event included in
    the population). Each pair gets one row per month from its first month to
    the newest month, so a pair's statistics move with the marginals even in
    months without its own reports. Cumulative sums run as windows over one
    key's months, which hold at most one row per calendar month.
    """
    from pyspark.sql import Window
    from vigilkit.operators import trends
    dated = df.where(F.col("date_reported").isNotNull()).withColumn("month", trends.month_of())
    cells = dated.groupBy("drug_name", "adverse_event", "month").agg(F.count(F.lit(1)).alias("cell"))
    last = cells.select(F.max("month")).scalar()

    def cumulative(keys, cond, name):
        per_month = cells.where(cond).groupBy(*keys, "month").agg(F.sum("cell").alias("_m"))
        firsts = per_month.groupBy(*keys).agg(F.min("month").alias("_first"))
        dense = _month_range(firsts, keys, "_first", last)
        joined = dense.join(per_month, on=[*keys, "month"], how="left")
        w = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
        return joined.select(*keys, "month", F.sum(F.coalesce(F.col("_m"), F.lit(0))).over(w).alias(name))

    has_pair = F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull()
    a = cumulative(["drug_name", "adverse_event"], has_pair, "a_cum")
    nd = cumulative(["drug_name"], F.col("drug_name").isNotNull(), "nd_cum")
    ne = cumulative(["adverse_event"], F.col("adverse_event").isNotNull(), "ne_cum")
    total_month = cells.groupBy("month").agg(F.sum("cell").alias("_m"))
    first_all = total_month.select(F.min("month").alias("_first"))
    dense_all = _month_range(first_all, [], "_first", last)
    total = (dense_all.join(total_month, on="month", how="left")
             .select("month", F.sum(F.coalesce(F.col("_m"), F.lit(0)))
                     .over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)).alias("n_cum")))
    out = (a.join(nd, on=["drug_name", "month"]).join(ne, on=["adverse_event", "month"])
           .join(total, on="month"))
    av = F.col("a_cum")
    return out.select("drug_name", "adverse_event", "month", av.alias("a"), (F.col("nd_cum") - av).alias("b"),
                      (F.col("ne_cum") - av).alias("c"),
                      (F.col("n_cum") - F.col("nd_cum") - F.col("ne_cum") + av).alias("d"))


def first_signals(df: DataFrame, min_prr: float = SIGNAL_MIN_PRR, min_chi2: float = SIGNAL_MIN_CHI2,
                  min_a: int = SIGNAL_MIN_A) -> DataFrame:
    """The first month in which each pair meets the signal criterion on cumulative counts."""
    ct = cumulative_contingency(df)
    scored = ct.withColumns({"prr": stats.prr(), "chi_squared": stats.yates_chi_squared()})
    hits = scored.where((F.col("a") >= min_a) & (F.col("prr") >= min_prr) & (F.col("chi_squared") >= min_chi2))
    first = hits.groupBy("drug_name", "adverse_event").agg(
        F.min_by(F.struct("month", "a", "b", "c", "d", "prr", "chi_squared"), F.col("month")).alias("f"))
    return first.select("drug_name", "adverse_event", F.col("f.month").alias("first_month"), "f.a", "f.b", "f.c",
                        "f.d", "f.prr", "f.chi_squared")
