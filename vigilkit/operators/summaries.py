"""Headline figures, the pair heatmap, event drill-downs and per-drug profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.functions import scores, severity
from vigilkit.operators import ranking, scoring, search, trends
from vigilkit.sources.tables import PAIR

# Drugs listed among the headline figures, emerging signals counted at most,
# and rows kept in each drill-down list.
TOP_DRUGS = 5
MAX_NEW_SIGNALS = 5
DRILL_DOWN_ROWS = 10


def _ordered_array(rows: DataFrame, group_cols, rank_col: str, fields: list[str], name: str) -> DataFrame:
    """Collect ranked rows (at most a fixed few per group) into an array ordered by rank."""
    packed = F.struct(F.col(rank_col).alias("_r"), *[F.col(f) for f in fields])
    agg = rows.groupBy(*group_cols).agg(F.sort_array(F.collect_list(packed)).alias("_a"))
    return agg.select(*group_cols, F.transform("_a", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
                      .alias(name))


def drug_severity(df: DataFrame) -> DataFrame:
    """Rows and mean KPI severity per exact drug (null drug left out)."""
    return (df.where(F.col("drug_name").isNotNull()).groupBy("drug_name")
            .agg(F.count(F.lit(1)).alias("reports"), F.avg(severity.kpi_severity()).alias("score")))


def kpis(df: DataFrame, top_n: int = TOP_DRUGS) -> DataFrame:
    """One row: total and flagged reports, emerging-signal count and the top drugs.

    The emerging-signal count is min(5, drugs x events) over the trend grid;
    it counts grid pairs, not rising ones. An empty table gives zeros and an
    empty array.
    """
    totals = df.agg(F.count(F.lit(1)).alias("total_reports"),
                    F.count_if(severity.is_flagged()).alias("flagged_events"))
    grid = trends.grid_rows(df).agg((F.count_distinct("drug_name") * F.count_distinct("adverse_event"))
                                    .alias("cells"))
    new_signals = grid.select(F.least(F.col("cells"), F.lit(MAX_NEW_SIGNALS)).cast("int")).scalar()
    order = [F.col("score").desc(), F.col("drug_name").asc()]
    top = ranking.top_k(drug_severity(df), order, top_n)
    packed = F.struct(F.col("rank").alias("_r"), "drug_name", "score")
    top_arr = top.agg(F.sort_array(F.collect_list(packed)).alias("a")).select(
        F.transform("a", lambda s: F.struct(s["drug_name"].alias("drug_name"), s["score"].alias("score"))))
    return totals.select(
        "total_reports", "flagged_events",
        F.coalesce(new_signals, F.lit(0)).alias("new_signals_detected"),
        F.coalesce(top_arr.scalar(), F.array().cast("array<struct<drug_name:string,score:double>>"))
        .alias("top_risk_drugs"))


def heatmap(df: DataFrame) -> DataFrame:
    """Observed pairs with their row count and intensity relative to the largest cell."""
    counts = scoring.pair_counts(df, "count")
    biggest = counts.select(F.max("count")).scalar()
    return counts.withColumn("intensity", F.col("count").cast("double") / biggest.cast("double"))


def _case_struct() -> list[str]:
    return ["patient_id", "drug_name", "date_reported"]


def event_stats(df: DataFrame, event: str) -> DataFrame:
    """Drill-down for one event pattern (regex, ignoring case): one row.

    The anchor is the newest date among the matched rows. No match gives
    zeros and empty arrays.
    """
    matched = df.where(search.regex_found("adverse_event", event)) if event else \
        df.where(F.col("adverse_event").isNotNull())
    anchor = scoring.anchor_of(matched)
    totals = matched.agg(F.count(F.lit(1)).alias("total"),
                         F.count_if(scores.is_recent("date_reported", anchor)).alias("recent_30d"))
    by_drug = (matched.where(F.col("drug_name").isNotNull()).groupBy("drug_name")
               .agg(F.count(F.lit(1)).alias("count")))
    top_drugs = ranking.top_k(by_drug, [F.col("count").desc(), F.col("drug_name").asc()], DRILL_DOWN_ROWS)
    cases = ranking.top_k(matched, [F.col("date_reported").desc_nulls_last(), F.col("report_seq").asc()],
                          DRILL_DOWN_ROWS)
    one = F.lit(1)
    drugs_arr = _ordered_array(top_drugs.withColumn("_g", one), ["_g"], "rank", ["drug_name", "count"], "by_drug")
    cases_arr = _ordered_array(cases.withColumn("_g", one), ["_g"], "rank", _case_struct(), "cases")
    drug_type = "array<struct<drug_name:string,count:bigint>>"
    case_type = "array<struct<patient_id:bigint,drug_name:string,date_reported:timestamp_ntz>>"
    return totals.select(
        F.lit(event).alias("event"), "total", "recent_30d",
        F.coalesce(drugs_arr.select("by_drug").scalar(), F.array().cast(drug_type)).alias("by_drug"),
        F.coalesce(cases_arr.select("cases").scalar(), F.array().cast(case_type)).alias("cases"))


def event_stats_all(df: DataFrame, salt_buckets: int | None = ranking.DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The event drill-down for every distinct exact event value, in one pass.

    Lists are exact per-event top-k with salting, so a hot event never lands
    whole in one task.
    """
    rows = df.where(F.col("adverse_event").isNotNull())
    # Totals from (event, timestamp) cells: reports mostly share midnight timestamps, so
    # the cells are far fewer than the rows, and only they meet the per-event anchors.
    cells = rows.groupBy("adverse_event", "date_reported").agg(F.count(F.lit(1)).alias("_n"))
    anchors = cells.groupBy("adverse_event").agg(F.max("date_reported").alias("anchor"))
    recent = scores.is_recent("date_reported", F.col("anchor"))
    totals = (cells.join(anchors, on="adverse_event").groupBy("adverse_event").agg(
        F.sum("_n").alias("total"),
        F.coalesce(F.sum(F.when(recent, F.col("_n"))), F.lit(0)).cast("bigint").alias("recent_30d")))
    by_drug = (rows.where(F.col("drug_name").isNotNull()).groupBy("adverse_event", "drug_name")
               .agg(F.count(F.lit(1)).alias("count")))
    top_drugs = ranking.top_k_per_group(by_drug, ["adverse_event"],
                                        [F.col("count").desc(), F.col("drug_name").asc()], DRILL_DOWN_ROWS,
                                        salt_buckets=salt_buckets)
    cases = ranking.top_k_per_group(rows, ["adverse_event"],
                                    [F.col("date_reported").desc_nulls_last(), F.col("report_seq").asc()],
                                    DRILL_DOWN_ROWS, salt_of=F.col("report_seq"), salt_buckets=salt_buckets)
    drugs_arr = _ordered_array(top_drugs, ["adverse_event"], "rank", ["drug_name", "count"], "by_drug")
    cases_arr = _ordered_array(cases, ["adverse_event"], "rank", _case_struct(), "cases")
    drug_type = "array<struct<drug_name:string,count:bigint>>"
    return (totals.join(drugs_arr, on="adverse_event", how="left").join(cases_arr, on="adverse_event")
            .select("adverse_event", "total", "recent_30d",
                    F.coalesce(F.col("by_drug"), F.array().cast(drug_type)).alias("by_drug"), "cases"))


def drug_summary(df: DataFrame) -> DataFrame:
    """Per drug: volume, flagged, serious, distinct events, recent volume and date range.

    "Recent" is measured against the newest date of the whole table.
    """
    anchor = scoring.anchor_of(df)
    return (df.where(F.col("drug_name").isNotNull()).groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(severity.is_flagged()).alias("flagged"),
        F.count_if(severity.is_serious()).alias("serious"),
        F.count_distinct("adverse_event").alias("events"),
        F.count_if(scores.is_recent("date_reported", anchor)).alias("recent_30d"),
        F.min("date_reported").alias("first_date"),
        F.max("date_reported").alias("last_date")))


def monthly_drug_volume(df: DataFrame) -> DataFrame:
    """Reports and serious outcomes per drug and calendar month over all history."""
    rows = df.where(F.col("drug_name").isNotNull() & F.col("date_reported").isNotNull())
    return rows.groupBy("drug_name", trends.month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(severity.is_serious()).alias("serious"))


def quality_counts(df: DataFrame) -> DataFrame:
    """Per column: rows, null cells, blank text cells and padded text cells, in one pass.

    Blank: empty or white space only after trimming, or the text nan in any
    case. Padded: leading or trailing white space. Both are 0 for non-text.
    """
    text_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__nulls"))
        if c in text_cols:
            blank = col.rlike(r"^\s*$") | (F.lower(col) == F.lit("nan"))
            padded = col.rlike(r"^\s|\s$")
            aggs.append(F.count_if(blank).alias(f"{c}__blanks"))
            aggs.append(F.count_if(padded).alias(f"{c}__padded"))
    wide = df.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    per_col = [F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                        F.col(f"{c}__nulls").alias("nulls"),
                        (F.col(f"{c}__blanks") if c in text_cols else zero).alias("blanks"),
                        (F.col(f"{c}__padded") if c in text_cols else zero).alias("padded"))
               for c in df.columns]
    return wide.select(F.explode(F.array(*per_col)).alias("q")).select("q.*")


def _exact_text(df: DataFrame, name: str) -> Column:
    """A value as text with its length before it, so that joined values stay apart; a null differs from every text."""
    kind, value = dict(df.dtypes)[name], F.col(name)
    if kind in ("float", "double"):
        value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # 0.0 equals -0.0
    elif kind == "timestamp":
        value = F.unix_micros(value)
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def duplicate_groups(df: DataFrame, fields=("patient_id", "sex", "age", "drug_name", "indication",
                                            "adverse_event", "outcome", "date_reported")) -> DataFrame:
    """Groups of two or more reports equal in every content field (null equals null).

    Reports are compared by 128 bits of a SHA-256 digest of these fields, so the texts,
    however wide, are neither shuffled nor sorted. Lists are built only for
    reports that have a copy.
    """
    digest = F.unhex(F.substring(F.sha2(F.concat(*[_exact_text(df, c) for c in fields]).cast("binary"), 256), 1, 32))
    slim = df.select(digest.alias("_digest"), "report_seq", "received_at")
    copies = slim.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("_digest"))).where(F.col("copies") >= 2)
    return (copies.groupBy("_digest").agg(
        F.min("report_seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list("report_seq")).alias("seqs"),
        F.min("received_at").alias("first_received"))
        .select("first_seq", "copies", "seqs", "first_received"))


def top_pairs(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most reported pairs by exact count (an upper bound on any sketch's error)."""
    counts = scoring.pair_counts(df, "approx_count")
    order = [F.col("approx_count").desc(), F.col("drug_name").asc(), F.col("adverse_event").asc()]
    return ranking.top_k(counts, order, k).select("rank", *PAIR, "approx_count")


def distinct_patients_by_drug(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact reports and HyperLogLog++ distinct patients per drug."""
    return (df.where(F.col("drug_name").isNotNull()).groupBy("drug_name")
            .agg(F.count(F.lit(1)).alias("reports"),
                 F.approx_count_distinct("patient_id", rsd).alias("approx_patients")))


def age_quantiles_by_event(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact age count and approximate median and 90th percentile per event."""
    rows = df.where(F.col("adverse_event").isNotNull() & F.col("age").isNotNull())
    q = F.percentile_approx("age", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (rows.groupBy("adverse_event").agg(F.count(F.lit(1)).alias("ages"), q.alias("_q"))
            .select("adverse_event", "ages", F.col("_q")[0].alias("age_p50"), F.col("_q")[1].alias("age_p90")))


def repeat_patient_pairs(df: DataFrame) -> DataFrame:
    """Per observed pair: patients reporting it, patients reporting it more than once, and extra reports.

    Repeated reports of one patient for one pair are follow-ups or copies
    rather than independent cases; pairs without any have zeros. Two partial aggregates: first per
    (patient, drug, event), then per pair; rows without a patient are left out.
    """
    per_patient = (df.where(F.col("patient_id").isNotNull() & F.col("drug_name").isNotNull()
                            & F.col("adverse_event").isNotNull())
                   .groupBy("patient_id", *PAIR).agg(F.count(F.lit(1)).alias("_n")))
    return (per_patient.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("patients"),
        F.count_if(F.col("_n") >= 2).alias("repeat_patients"),
        F.sum(F.col("_n") - F.lit(1)).cast("bigint").alias("repeat_reports")))
