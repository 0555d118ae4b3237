"""Monthly counts, the twelve-month window and least-squares trend slopes.

Months x = 0..11 are the twelve calendar months ending with the anchor's
month (anchor: newest report date in scope). For counts c(x) the
least-squares slope of c on x is N / 286 with the integer
N = sum((2x - 11) * c(x)), so ranking and banding use the exact integer N.
Because a zero month adds nothing to N, N is a plain sum over the report rows
of the window: no dense grid is needed to compute it.

The grid of a query is every distinct drug with every distinct event among
rows with drug, event and date present. Queries that must list every grid
pair (zero-filled) build it from the two distinct lists; the grid grows with
drugs x events, so callers wanting only some pairs should use
``watch_series``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilkit.operators import scoring
from vigilkit.sources.tables import PAIR

# Number of months in the trend window, and the denominator of the slope:
# sum over x = 0..11 of (x - 5.5)^2 = 143, so slope = N / (2 * 143).
WINDOW_MONTHS = 12
SLOPE_DENOMINATOR = 286
# Alert bands on N: high if N >= 143 (slope >= 0.5), medium if N >= 58 (slope >= 0.2).
HIGH_N = 143
MEDIUM_N = 58


def month_of(date="date_reported") -> Column:
    """First day of the calendar month, as DATE."""
    c = F.col(date) if isinstance(date, str) else date
    return F.trunc(c.cast("date"), "month")


def month_index(date, anchor) -> Column:
    """x in 0..11 of the date's month, or null outside the window."""
    d = F.col(date) if isinstance(date, str) else date
    k = ((F.year(anchor) - F.year(d)) * 12 + (F.month(anchor) - F.month(d)))
    x = F.lit(WINDOW_MONTHS - 1) - k
    return F.when((x >= 0) & (x <= WINDOW_MONTHS - 1), x)


def grid_rows(df: DataFrame) -> DataFrame:
    """Rows with drug, event and date all present: the rows that define the grid."""
    return df.where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull()
                    & F.col("date_reported").isNotNull())


def monthly_counts(df: DataFrame, by=PAIR) -> DataFrame:
    """Rows per key and calendar month over all history (null keys and dates left out)."""
    rows = df.where(F.col("date_reported").isNotNull())
    for c in by:
        rows = rows.where(F.col(c).isNotNull())
    return rows.groupBy(*by, month_of().alias("month")).agg(F.count(F.lit(1)).alias("count"))


def window_counts(df: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Sparse counts per grid pair and month index x of the twelve-month window."""
    rows = grid_rows(df)
    anchor = scoring.anchor_of(df) if anchor is None else anchor
    x = month_index("date_reported", anchor)
    return (rows.withColumn("x", x).where(F.col("x").isNotNull())
            .groupBy(*PAIR, "x").agg(F.count(F.lit(1)).alias("count")))


def sparse_slopes(df: DataFrame, anchor: Column | None = None) -> DataFrame:
    """N for every pair with rows in the window (pairs absent here have N = 0)."""
    rows = grid_rows(df)
    anchor = scoring.anchor_of(df) if anchor is None else anchor
    x = month_index("date_reported", anchor)
    return (rows.withColumn("x", x).where(F.col("x").isNotNull())
            .groupBy(*PAIR).agg(F.sum(F.lit(2) * F.col("x") - F.lit(11)).cast("bigint").alias("n_value")))


def grid_pairs(df: DataFrame) -> DataFrame:
    """Every distinct drug with every distinct event of the grid rows."""
    rows = grid_rows(df)
    drugs = rows.select("drug_name").distinct()
    events = rows.select("adverse_event").distinct()
    return drugs.crossJoin(events)


def band(n_value="n_value") -> Column:
    n = F.col(n_value) if isinstance(n_value, str) else n_value
    return (F.when(n >= HIGH_N, F.lit("high")).when(n >= MEDIUM_N, F.lit("medium"))
            .otherwise(F.lit("low")))


def slope(n_value="n_value") -> Column:
    n = F.col(n_value) if isinstance(n_value, str) else n_value
    return n.cast("double") / F.lit(float(SLOPE_DENOMINATOR))


def grid_slopes(df: DataFrame) -> DataFrame:
    """N and slope of every grid pair, never-observed pairs with N = 0."""
    n = sparse_slopes(df)
    return (grid_pairs(df).join(n, on=PAIR, how="left")
            .withColumn("n_value", F.coalesce(F.col("n_value"), F.lit(0).cast("bigint")))
            .withColumn("slope", slope()))


def first_level_pairs(rows: DataFrame, moving: DataFrame, k: int) -> DataFrame:
    """Grid pairs with N = 0, the first ``k`` by drug and event among them.

    ``moving`` holds the pairs with another N. Every drug that isn't moving with
    all events has a level pair, so the first ``k`` such drugs are enough.
    """
    events = rows.select("adverse_event").distinct()
    busy = moving.groupBy("drug_name").agg(F.count(F.lit(1)).alias("_moving"))
    level = (rows.select("drug_name").distinct().join(busy, on="drug_name", how="left")
             .where(F.coalesce("_moving", F.lit(0)) < events.select(F.count(F.lit(1))).scalar()))
    names = [r["drug_name"] for r in level.orderBy("drug_name").limit(k).collect()]
    pairs = events.select(F.explode(F.lit(names).cast("array<string>")).alias("drug_name"), "adverse_event")
    return pairs.join(moving, on=PAIR, how="left_anti").withColumn("n_value", F.lit(0).cast("bigint"))


def top_slopes_counted(df: DataFrame, k: int, positive_only: bool = False) -> tuple[DataFrame, int]:
    """The ``k`` grid pairs with the largest N (ties by drug, event), and how many there are.

    When at least ``k`` pairs have a positive N - the usual case - no zero or
    negative pair can enter the top k, so the answer comes from the sparse
    sums alone; only otherwise are the first level pairs looked up. The choice
    rests on one scalar count, which also gives the number of rows returned.
    With ``positive_only`` only rising pairs are ranked, so fewer than ``k``
    rows may come back.
    """
    from vigilkit.operators import ranking
    order = [F.col("n_value").desc(), F.col("drug_name").asc(), F.col("adverse_event").asc()]
    sparse = sparse_slopes(df)
    positive = sparse.where(F.col("n_value") > 0).withColumn("slope", slope())
    n_positive = positive.count()
    if positive_only or n_positive >= k:
        return ranking.top_k(positive, order, k), min(k, n_positive)
    rows = grid_rows(df)
    cells = rows.agg(F.count_distinct("drug_name") * F.count_distinct("adverse_event")).first()[0] or 0
    moving = sparse.where(F.col("n_value") != 0)
    candidates = moving.unionByName(first_level_pairs(rows, moving, k)).withColumn("slope", slope())
    return ranking.top_k(candidates, order, k), min(k, int(cells))


def top_slopes(df: DataFrame, k: int, positive_only: bool = False) -> DataFrame:
    """The ``k`` grid pairs with the largest N (ties by drug, event); see ``top_slopes_counted``."""
    return top_slopes_counted(df, k, positive_only)[0]


def window_months(anchor: Column) -> Column:
    """The twelve month starts of the window, oldest first, as ARRAY<DATE>."""
    last = F.trunc(anchor.cast("date"), "month")
    return F.transform(F.sequence(F.lit(0), F.lit(WINDOW_MONTHS - 1)),
                       lambda i: F.add_months(last, i - F.lit(WINDOW_MONTHS - 1)))


def count_vectors(df: DataFrame, anchor: Column | None = None) -> DataFrame:
    """Per pair with window rows: ARRAY<BIGINT> of the twelve monthly counts, and N."""
    anchor = scoring.anchor_of(df) if anchor is None else anchor
    wc = window_counts(df, anchor)
    vec = F.array(*[F.sum(F.when(F.col("x") == i, F.col("count")).otherwise(F.lit(0)))
                    .cast("bigint") for i in range(WINDOW_MONTHS)])
    n = F.sum((F.lit(2) * F.col("x") - F.lit(11)) * F.col("count")).cast("bigint")
    return wc.groupBy(*PAIR).agg(vec.alias("counts"), n.alias("n_value"))


def zero_vector() -> Column:
    return F.array(*[F.lit(0).cast("bigint") for _ in range(WINDOW_MONTHS)])


def dense_grid(df: DataFrame) -> DataFrame:
    """drugs x events x 12 rows: month, x and the zero-filled count."""
    anchor = scoring.anchor_of(df)
    vec = count_vectors(df, anchor)
    grid = (grid_pairs(df).join(vec.select(*PAIR, "counts"), on=PAIR, how="left")
            .withColumn("_anchor", anchor))
    cells = F.arrays_zip(window_months(F.col("_anchor")).alias("month"),
                         F.coalesce(F.col("counts"), zero_vector()).alias("count"))
    return (grid.select(*PAIR, F.posexplode(cells).alias("x", "cell"))
            .select(*PAIR, F.col("cell.month").alias("month"), F.col("x").cast("int").alias("x"),
                    F.col("cell.count").alias("count")))


def series(df: DataFrame) -> DataFrame:
    """Every grid pair with its twelve (yyyy-MM, count) points and N."""
    anchor = scoring.anchor_of(df)
    vec = count_vectors(df, anchor)
    grid = grid_pairs(df).join(vec, on=PAIR, how="left").withColumn("_anchor", anchor)
    counts = F.coalesce(F.col("counts"), zero_vector())
    labels = F.transform(window_months(F.col("_anchor")), lambda m: F.date_format(m, "yyyy-MM"))
    points = F.transform(F.arrays_zip(labels.alias("month"), counts.alias("count")),
                         lambda p: F.struct(p["month"].alias("month"), p["count"].alias("count")))
    return grid.select(*PAIR, points.alias("points"),
                       F.coalesce(F.col("n_value"), F.lit(0).cast("bigint")).alias("n_value"))


def watch_series(df: DataFrame, watch: DataFrame, id_col: str = "watch_id") -> DataFrame:
    """Twelve monthly counts and N for requested pairs only, without the grid.

    Only rows of requested pairs are counted (a semi-join on the exact
    values, so the aggregate never sees other pairs); a null or never-reported
    pair gets zeros. The anchor is that of all of ``df``.
    """
    anchor = scoring.anchor_of(df)
    wanted = watch.select(*PAIR).where(F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull())
    rows = (df.where(F.col("date_reported").isNotNull())
            .join(wanted.distinct(), on=PAIR, how="left_semi"))
    x = month_index("date_reported", anchor)
    wc = (rows.withColumn("x", x).where(F.col("x").isNotNull())
          .groupBy(*PAIR, "x").agg(F.count(F.lit(1)).alias("count")))
    joined = watch.select(id_col, *PAIR).join(wc, on=PAIR, how="left")
    vec = F.array(*[F.sum(F.when(F.col("x") == i, F.col("count")).otherwise(F.lit(0)))
                    .cast("bigint") for i in range(WINDOW_MONTHS)])
    n = F.coalesce(F.sum((F.lit(2) * F.col("x") - F.lit(11)) * F.col("count")), F.lit(0)).cast("bigint")
    out = joined.groupBy(id_col).agg(vec.alias("counts"), n.alias("n_value"))
    return out.withColumn("slope", slope())
