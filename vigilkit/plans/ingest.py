"""Ingest jobs: upload receipts, the stored table after all uploads, and old exports.

Uploads apply in (uploaded_at, upload_id) order and each accepted upload
replaces the stored table, so after a run the table holds the last accepted
file and its earlier versions the ones before. All files are validated, parsed
and written in distributed passes over all lines; only putting the written
tables in use goes file by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilkit.functions import dates
from vigilkit.operators import cleaning, linkage, ranking, upload_changes as changes
from vigilkit.session import new_run_folder
from vigilkit.sources import uploads
from vigilkit.sources.store import ReportStore, check_columns
from vigilkit.sources.tables import REPORT_COLUMNS, REPORT_SCHEMA, read_reports, read_table

# Columns an old export must carry (it has ``id`` instead of a patient id).
LEGACY_REQUIRED = ("id", "drug_name", "adverse_event", "outcome", "date_reported")


def upload_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One receipt per uploaded file."""
    return uploads.receipts(read_table(spark, data_dir, "upload_files"), read_table(spark, data_dir, "upload_lines"))


def ingest_uploads(spark: SparkSession, files: DataFrame, lines: DataFrame, store: ReportStore) -> DataFrame:
    """Validate all uploads, then replace the stored table by each accepted file in upload order.

    Returns the receipts. A run with no accepted file leaves the store untouched.
    """
    rec = uploads.receipts(files, lines)
    accepted = files.join(rec.where("accepted").select("upload_id", "rows"), on="upload_id")
    in_order = accepted.orderBy("uploaded_at", "upload_id").select("upload_id", "header", "rows").collect()  # one row a file
    if not in_order:
        return rec
    # Tables with the same extra columns are written by one job, however many there are.
    by_extras: dict[tuple[str, ...], list[int]] = {}
    for n, upload in enumerate(in_order):
        by_extras.setdefault(uploads.extra_names(upload["header"]), []).append(n)
    layouts = {n: layout for layout, members in enumerate(by_extras.values()) for n in members}
    chosen = spark.createDataFrame([(u["upload_id"], u["header"], n, layouts[n]) for n, u in enumerate(in_order)],
                                   T.StructType([files.schema["upload_id"]]).add("header", "string").add("table_no", "integer").add("layout", "integer"))
    width = max(len(upload["header"].split(",")) for upload in in_order)
    own_lines = lines.join(chosen.drop("header"), on="upload_id")
    conformed = uploads.conform_lines(own_lines, chosen, width, keep_extra=True, carry=["table_no", "layout"])
    folder = new_run_folder(spark, "parsed_uploads")
    conformed.write.partitionBy("layout").mode("append").parquet(folder)
    parsed = spark.read.schema(conformed.schema).parquet(folder)
    staged = {}
    for layout, (extras, members) in enumerate(by_extras.items()):
        tables, key = uploads.with_extra_columns(parsed.where(F.col("layout") == layout), extras, "table_no")
        staged |= store.stage(tables, key, members)
        staged |= {n: tables.where("false").drop(key) for n in members if not in_order[n]["rows"]}  # no lines, no folder
    for n in range(len(in_order)):
        store.replace(staged[n])
    return rec


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every upload in order to a fresh stored table and return the final table."""
    store = ReportStore(spark, new_run_folder(spark, "report_store"))
    ingest_uploads(spark, read_table(spark, data_dir, "upload_files"),
                   read_table(spark, data_dir, "upload_lines"), store)
    if not store.exists():
        return spark.createDataFrame([], REPORT_SCHEMA)
    return store.read().select(*REPORT_COLUMNS)


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """An old export in the report layout.

    Rows are numbered 1..n in ascending ``id`` order (a distributed rank, no
    single-task window); that number is both report_seq and patient_id, and
    ``id`` is kept as ``legacy_id``. Only ``yyyy-MM-dd`` dates parse.
    """
    check_columns(legacy, LEGACY_REQUIRED)
    ranked = ranking.global_rank(legacy, [F.col("id").asc()], rank_col="_n", rank_type="bigint")
    seq = F.col("_n").cast("bigint")
    return ranked.select(
        seq.alias("report_seq"), seq.alias("patient_id"), "sex", F.col("age").cast("double").alias("age"),
        "drug_name", "indication", "adverse_event", "outcome",
        dates.parse_iso_date("date_reported").alias("date_reported"), F.col("id").alias("legacy_id"))


def conform_legacy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The old system's export, conformed, written to a stored table and read back."""
    store = ReportStore(spark, new_run_folder(spark, "legacy_store"))
    store.replace(conform_legacy(read_table(spark, data_dir, "legacy_reports")))
    return store.read()


def pool_legacy_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reports and those of the older system that they lack, written as a new table and read from there."""
    legacy = conform_legacy(read_table(spark, data_dir, "legacy_reports"))
    pooled = linkage.pool_reports(read_reports(spark, data_dir), legacy)
    folder = new_run_folder(spark, "pooled_reports")
    pooled.write.mode("append").parquet(folder)
    return spark.read.schema(pooled.schema).parquet(folder)


def upload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each accepted upload kept and lost of the one it replaced."""
    return changes.upload_changes(read_table(spark, data_dir, "upload_files"), read_table(spark, data_dir, "upload_lines"))


def write_analysis_reports(reports: DataFrame, folder: str) -> tuple[str, str]:
    """Write the cleaned reports, and as stored those without drug or event, below ``folder``; returns both paths."""
    cleaned, set_aside = f"{folder}/cleaned", f"{folder}/quarantine"
    reports.where(cleaning.lacks_pair()).write.parquet(set_aside)
    cleaning.clean_reports(reports).write.parquet(cleaned)
    return cleaned, set_aside


def analysis_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reports made ready for analysis, written as a new table and read from there."""
    cleaned, _ = write_analysis_reports(read_reports(spark, data_dir), new_run_folder(spark, "analysis_reports"))
    return spark.read.parquet(cleaned)


UPLOAD_RECEIPTS_SQL = """
WITH f AS (SELECT upload_id, string_split(header, ',') AS names FROM upload_files),
l AS (SELECT l.upload_id, count(*) AS n,
        count_if(length(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'))
                 - length(replace(regexp_replace(line, '"(?:[^"]|"")*"', '', 'g'), ',', '')) + 1 > len(f.names))
          AS too_long
      FROM upload_lines l JOIN f USING (upload_id) GROUP BY 1),
r AS (SELECT f.upload_id, f.names,
        list_filter(['drug_name', 'adverse_event', 'outcome', 'date_reported'],
                    lambda c: NOT list_contains(f.names, c)) AS missing_columns,
        coalesce(l.too_long, 0) > 0 AS parse_error, coalesce(l.n, 0) AS n
      FROM f LEFT JOIN l USING (upload_id))
SELECT upload_id, len(missing_columns) = 0 AND NOT parse_error AS accepted, missing_columns, parse_error,
  CASE WHEN len(missing_columns) = 0 AND NOT parse_error THEN n END::BIGINT AS rows,
  CASE WHEN len(missing_columns) = 0 AND NOT parse_error THEN
    list_concat(names, list_filter(['patient_id', 'sex', 'age', 'indication'],
                                   lambda c: NOT list_contains(names, c))) END AS columns
FROM r
"""

CONFORM_LEGACY_REPORTS_SQL = """
SELECT row_number() OVER (ORDER BY id) AS report_seq, row_number() OVER (ORDER BY id) AS patient_id,
  sex, age::DOUBLE AS age, drug_name, indication, adverse_event, outcome,
  CASE WHEN regexp_full_match(date_reported, '\\d{4}-\\d{2}-\\d{2}')
       THEN try_strptime(date_reported, '%Y-%m-%d') END AS date_reported,
  id AS legacy_id
FROM legacy_reports
"""

POOL_LEGACY_REPORTS_SQL = """
WITH ours AS (
  SELECT min(report_seq) AS source_id, count(*) AS copies, patient_id, sex, age, drug_name, indication, adverse_event, outcome, date_reported
  FROM case_reports GROUP BY ALL),
theirs AS (
  SELECT id, row_number() OVER (ORDER BY id) AS patient_id, sex, age::DOUBLE AS age, drug_name, indication, adverse_event, outcome,
    CASE WHEN regexp_full_match(date_reported, '\\d{4}-\\d{2}-\\d{2}') THEN try_strptime(date_reported, '%Y-%m-%d') END AS date_reported
  FROM legacy_reports)
SELECT 'stored' AS source, source_id, patient_id, sex, age, drug_name, indication, adverse_event, outcome, date_reported, copies FROM ours
UNION ALL
SELECT 'legacy', id, patient_id, sex, age, drug_name, indication, adverse_event, outcome, date_reported, 1 FROM theirs t
WHERE date_reported IS NULL OR NOT EXISTS (
  SELECT 1 FROM case_reports r WHERE r.date_reported::DATE = t.date_reported::DATE AND floor(r.age) IS NOT DISTINCT FROM t.age
    AND r.sex IS NOT DISTINCT FROM t.sex AND r.drug_name IS NOT DISTINCT FROM t.drug_name AND r.indication IS NOT DISTINCT FROM t.indication
    AND r.adverse_event IS NOT DISTINCT FROM t.adverse_event AND r.outcome IS NOT DISTINCT FROM t.outcome)
"""

UPLOAD_CHANGES_SQL = """
WITH f AS (SELECT upload_id, uploaded_at, string_split(header, ',') AS names FROM upload_files),
parsed AS (
  SELECT upload_id, names, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS cells
  FROM upload_lines JOIN f USING (upload_id)),
cells AS (SELECT upload_id, len(cells) > len(names) AS too_long, list_transform(['drug_name', 'adverse_event', 'outcome', 'date_reported'],
    lambda c: CASE WHEN cells[list_position(names, c)] NOT IN ('', 'NA', 'N/A', 'null', 'None', 'nan')
              THEN cells[list_position(names, c)] END) AS v FROM parsed),
accepted AS (
  SELECT upload_id, row_number() OVER (ORDER BY uploaded_at, upload_id) AS n,
    (SELECT count(*) FROM cells c WHERE c.upload_id = f.upload_id) AS rows
  FROM f WHERE list_has_all(names, ['drug_name', 'adverse_event', 'outcome', 'date_reported'])
    AND upload_id NOT IN (SELECT upload_id FROM cells WHERE too_long)),
counted AS (SELECT n, v, count(*) AS k FROM cells JOIN accepted USING (upload_id) GROUP BY ALL),
kept AS (SELECT x.n, sum(least(x.k, y.k)) AS kept FROM counted x JOIN counted y ON y.n = x.n - 1 AND x.v IS NOT DISTINCT FROM y.v GROUP BY 1),
pairs AS (SELECT DISTINCT n, v[1] AS drug, v[2] AS event FROM counted WHERE v[1] IS NOT NULL AND v[2] IS NOT NULL),
lost AS (SELECT n + 1 AS n, count(*) AS lost FROM pairs p
         WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.n = p.n + 1 AND q.drug = p.drug AND q.event = p.event) GROUP BY 1)
SELECT a.upload_id, b.upload_id AS previous_id, a.rows, coalesce(b.rows, 0) AS previous_rows, coalesce(kept, 0)::BIGINT AS kept,
  coalesce(lost, 0) AS lost_pairs
FROM accepted a LEFT JOIN accepted b ON b.n = a.n - 1 LEFT JOIN kept ON kept.n = a.n LEFT JOIN lost ON lost.n = a.n
"""

_TERMS = ("drug_name", "indication", "adverse_event", "outcome")
_BLANKS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
ANALYSIS_REPORTS_SQL = f"""
WITH trimmed AS (SELECT * REPLACE ({", ".join(f"trim({c}, {_BLANKS}) AS {c}" for c in _TERMS)}) FROM case_reports),
named AS (SELECT * REPLACE ({", ".join(f"CASE WHEN lower({c}) NOT IN ('', 'nan') THEN {c} END AS {c}" for c in _TERMS)}) FROM trimmed),
{", ".join(f"""best_{c} AS (SELECT lower({c}) AS k, {c} AS best FROM named WHERE {c} IS NOT NULL GROUP BY lower({c}), {c}
  QUALIFY row_number() OVER (PARTITION BY lower({c}) ORDER BY count(*) DESC, {c}) = 1)""" for c in _TERMS)},
spelled AS (
  SELECT report_seq, received_at, patient_id, date_reported, {", ".join(f"best_{c}.best AS {c}" for c in _TERMS)},
    CASE WHEN lower(trim(sex)) IN ('m', 'male') THEN 'M' WHEN lower(trim(sex)) IN ('f', 'female') THEN 'F' ELSE 'Unknown' END AS sex,
    CASE WHEN age > 0 AND age <= 120 THEN age END AS age
  FROM named {" ".join(f"LEFT JOIN best_{c} ON best_{c}.k = lower(named.{c})" for c in _TERMS)})
SELECT min(report_seq) AS report_seq, patient_id, sex, age, drug_name, indication, adverse_event, outcome, date_reported,
  arg_min(received_at, report_seq) AS received_at, count(*) AS copies
FROM spelled WHERE drug_name IS NOT NULL AND adverse_event IS NOT NULL
GROUP BY patient_id, sex, age, drug_name, indication, adverse_event, outcome, date_reported
"""
