"""Report search: filters, then scoring within the filtered rows.

Text filters are regular expressions found anywhere in the value, ignoring
case with Unicode case folding (Java regex dialect); a null value never
matches. An empty or missing filter is off. Age bounds are inclusive and drop
null ages; date bounds are inclusive, a date meaning midnight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilkit.functions import dates, scores, severity
from vigilkit.operators import ranking, scoring
from vigilkit.operators.parallel import broadcast_within
from vigilkit.session import work_root
from vigilkit.sources.tables import PAIR

# Inline flags that make a pattern case-insensitive with Unicode case folding.
REGEX_FLAGS = "(?iU)"

# Bounds on the rows one search may return.
MAX_LIMIT = 2000
MIN_AGE, MAX_AGE = 0, 120


def regex_found(column, pattern) -> Column:
    """True when ``pattern`` matches somewhere in ``column``, ignoring case.

    ``pattern`` is a Python string or a string column; null text never matches.
    """
    col = F.col(column) if isinstance(column, str) else column
    pat = F.lit(REGEX_FLAGS + pattern) if isinstance(pattern, str) else F.concat(F.lit(REGEX_FLAGS), pattern)
    return F.coalesce(F.rlike(col, pat), F.lit(False))


def regex_is_valid(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression (checked on the executors)."""
    probe = F.concat(F.lit(REGEX_FLAGS), pattern)
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"),
                           F.lit("matches"), probe, F.lit("")).isNotNull()


def filter_reports(df: DataFrame, drug: str | None = None, event: str | None = None,
                   sex: str | None = None, min_age: int | None = None, max_age: int | None = None,
                   start_date: str | None = None, end_date: str | None = None) -> DataFrame:
    """Apply the optional search filters, combined with AND."""
    for bound in (min_age, max_age):
        if bound is not None and not MIN_AGE <= bound <= MAX_AGE:
            raise ValueError(f"age bounds must lie in {MIN_AGE}..{MAX_AGE}")
    out = df
    if drug:
        out = out.where(regex_found("drug_name", drug))
    if event:
        out = out.where(regex_found("adverse_event", event))
    if sex:
        out = out.where(F.upper("sex") == F.upper(F.lit(sex)))
    if min_age is not None:
        out = out.where(F.col("age") >= F.lit(float(min_age)))
    if max_age is not None:
        out = out.where(F.col("age") <= F.lit(float(max_age)))
    start = dates.parse_bound(start_date)
    end = dates.parse_bound(end_date)
    if start is not None:
        out = out.where(F.col("date_reported") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        out = out.where(F.col("date_reported") <= F.lit(end).cast("timestamp_ntz"))
    return out


def search_reports(df: DataFrame, limit: int = 100, **filters) -> DataFrame:
    """Filter, score within the kept rows, and return the top ``limit`` rows.

    Ranked by signal score descending, nulls last, ties by report_seq; the
    date is rendered as yyyy-MM-dd.
    """
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must lie in 1..{MAX_LIMIT}")
    scored = scoring.score_reports(filter_reports(df, **filters))
    order = [F.col("signal_score").desc_nulls_last(), F.col("report_seq").asc()]
    best = ranking.top_k(scored, order, limit)
    return best.select(
        "rank", "report_seq", "patient_id", "sex", "age", "drug_name", "indication",
        "adverse_event", "outcome", F.date_format("date_reported", "yyyy-MM-dd").alias("date_reported"),
        "signal_score")


def _nonblank(c: str) -> Column:
    return F.when(F.col(c) != F.lit(""), F.col(c))


def normalize_searches(searches: DataFrame) -> DataFrame:
    """Stored search requests with blank filters turned off and bounds parsed.

    Adds ``valid``: false when a text pattern does not compile, in which case
    the search returns no rows.
    """
    out = (searches
           .withColumn("drug_pat", _nonblank("drug"))
           .withColumn("event_pat", _nonblank("event"))
           .withColumn("sex_val", _nonblank("sex"))
           .withColumn("start_ts", dates.parse_report_date(_nonblank("start_date")))
           .withColumn("end_ts", dates.parse_report_date(_nonblank("end_date"))))
    valid = ((F.col("drug_pat").isNull() | regex_is_valid(F.col("drug_pat")))
             & (F.col("event_pat").isNull() | regex_is_valid(F.col("event_pat"))))
    return out.withColumn("valid", valid)


def _matching(searches: DataFrame, cells: DataFrame, column: str, pattern: str, name: str) -> DataFrame:
    """Each distinct value of ``column`` with the ids of the searches whose pattern lets it through.

    This compares two small tables, the search list and the values of one
    column, never the report rows. A search without this filter lets every value through, null included.
    """
    through = F.col(pattern).isNull() | regex_found(F.col(column), F.col(pattern))
    found = cells.select(column).distinct().join(searches.select("search_id", pattern), through)
    return found.groupBy(column).agg(F.collect_list("search_id").alias(name))


def searches_of_pairs(reports: DataFrame, searches: DataFrame) -> DataFrame:
    """Every observed pair that a search's text patterns let through, with the ids of these ``searches``."""
    work_root(reports.sparkSession)
    pairs = reports.select(*PAIR).distinct().checkpoint()  # read several times below
    drugs = _matching(searches, pairs, "drug_name", "drug_pat", "by_drug").withColumnRenamed("drug_name", "_drug")
    events = _matching(searches, pairs, "adverse_event", "event_pat", "by_event").withColumnRenamed("adverse_event", "_event")
    return (pairs.join(drugs, F.col("drug_name").eqNullSafe(F.col("_drug")))
            .join(events, F.col("adverse_event").eqNullSafe(F.col("_event")))
            .select(*PAIR, F.array_intersect("by_drug", "by_event").alias("searches")).where(F.size("searches") > 0))


def _kept(rows: DataFrame, pairs: DataFrame, params: DataFrame) -> DataFrame:
    """``rows``, each once for every search that keeps it, with that search's entry in ``pairs`` and its parameters."""
    named = pairs.select(F.col("drug_name").alias("_drug"), F.col("adverse_event").alias("_event"), "searches")
    same_pair = F.col("drug_name").eqNullSafe(F.col("_drug")) & F.col("adverse_event").eqNullSafe(F.col("_event"))
    matched = rows.join(named, same_pair).select(*rows.columns, F.explode("searches").alias("search"))
    if isinstance(matched.schema["search"].dataType, T.StructType):
        matched = matched.select(*rows.columns, "search.*")
    else:
        matched = matched.withColumnRenamed("search", "search_id")
    return matched.join(params, "search_id").where(
        (F.col("sex_val").isNull() | (F.upper("sex") == F.col("sex_val")))
        & (F.col("min_age").isNull() | (F.col("age") >= F.col("min_age")))
        & (F.col("max_age").isNull() | (F.col("age") <= F.col("max_age")))
        & (F.col("start_ts").isNull() | (F.col("date_reported") >= F.col("start_ts")))
        & (F.col("end_ts").isNull() | (F.col("date_reported") <= F.col("end_ts"))))


def run_saved_searches(reports: DataFrame, searches: DataFrame) -> DataFrame:
    """Run every stored search over the reports at once.

    Each search keeps its own rows, then pair counts, anchor and scores are
    computed per search over those rows only; each search returns its top
    ``max_rows`` rows by score.

    Text patterns are matched once per distinct drug and event; a report meets only the searches of its pair. A first
    pass counts what each search keeps of a pair, a second one scores. Both join the reports with the table of
    pairs, never with one another, and only the best rows of each partition are shuffled to be ranked.
    """
    n_searches, most = searches.agg(F.count(F.lit(1)), F.max("max_rows")).first()
    valid = normalize_searches(searches).where("valid")
    params = valid.select("search_id", F.upper("sex_val").alias("sex_val"), "min_age", "max_age", "start_ts", "end_ts", "max_rows")
    rows = reports.select("report_seq", *PAIR, "sex", "age", "date_reported", severity.case_severity().alias("severity"))

    counted = (_kept(rows.drop("report_seq", "severity"), searches_of_pairs(reports, valid), broadcast_within(params, n_searches))
               .groupBy(*PAIR, "search_id").agg(F.count(F.lit(1)).alias("n"), F.max("date_reported").alias("newest")).checkpoint())
    known = F.col("drug_name").isNotNull() & F.col("adverse_event").isNotNull()
    entry = F.struct("search_id", F.when(known, F.col("n")).alias("pair_count"))
    pairs = counted.groupBy(*PAIR).agg(F.collect_list(entry).alias("searches"))
    params = params.join(counted.groupBy("search_id").agg(F.max("newest").alias("anchor")), "search_id")

    score = scores.signal_score("severity", "pair_count", "date_reported", "anchor")
    scored = (_kept(rows, pairs, broadcast_within(params, n_searches))
              .select("search_id", "max_rows", "report_seq", score.alias("signal_score")))
    order = [F.col("signal_score").desc_nulls_last(), F.col("report_seq").asc()]
    best = ranking.top_k_per_group(scored, ["search_id"], order, most or 0, salt_of=F.spark_partition_id(), limit_col="max_rows")
    return best.select("search_id", "rank", "report_seq", "signal_score")
