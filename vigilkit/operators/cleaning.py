"""One spelling per term, coded sex, plausible ages and each report once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.session import work_root
from vigilkit.sources.tables import PAIR, REPORT_COLUMNS

# Columns whose values are terms, each with one right spelling.
TERMS = ("drug_name", "indication", "adverse_event", "outcome")
WHITE_SPACE = " \t\n\x0b\f\r"
# Lower-cased text of the column sex, and its code.
SEX_CODES = {"m": "M", "male": "M", "f": "F", "female": "F"}
OLDEST = 120


def clean_text(column: str) -> Column:
    """The text without white space at its ends; null if nothing or only ``nan`` is left."""
    text = F.btrim(F.col(column), F.lit(WHITE_SPACE))
    return F.when(~F.lower(text).isin("", "nan"), text)


def sex_code(column: str = "sex") -> Column:
    """M, F or Unknown."""
    text = F.lower(F.btrim(F.col(column), F.lit(WHITE_SPACE)))
    code = F.lit(None).cast("string")
    for written, short in SEX_CODES.items():
        code = F.when(text == written, short).otherwise(code)
    return F.coalesce(code, F.lit("Unknown"))


def respellings(cleaned: DataFrame) -> DataFrame:
    """``term``, ``written`` and ``preferred`` of every spelling that differs from the most frequent one of the same letters.

    Ties go to the spelling that is first by code point. Equal rows are counted before their terms are taken
    apart, so what is shuffled grows with the vocabulary. A window holds the spellings of one word.
    """
    counted = cleaned.groupBy(*TERMS).agg(F.count(F.lit(1)).alias("n"))
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("term"), F.col(c).alias("written")) for c in TERMS]))
    spellings = (counted.select(cells.alias("cell"), "n").where("cell.written IS NOT NULL")
                 .groupBy("cell.term", "cell.written").agg(F.sum("n").alias("n")))
    same_letters = Window.partitionBy("term", F.lower("written")).orderBy(F.desc("n"), "written")
    return (spellings.withColumn("preferred", F.first("written").over(same_letters))
            .where("written <> preferred").select("term", "written", "preferred"))


def lacks_pair() -> Column:
    """Whether a report, as it is stored, has no drug or no event."""
    return clean_text("drug_name").isNull() | clean_text("adverse_event").isNull()


def clean_reports(reports: DataFrame) -> DataFrame:
    """Reports with a drug and an event, cleaned, equal ones as one row with the number of its ``copies``.

    The first ``report_seq`` of equal reports stays, with its ``received_at``. The most frequent spelling is
    taken over all rows, those without drug or event included.
    """
    cleaned = reports.withColumns({c: clean_text(c) for c in TERMS})
    work_root(reports.sparkSession)
    changes = respellings(cleaned).checkpoint()  # few rows, read once for each term
    out = cleaned.where(" AND ".join(f"{c} IS NOT NULL" for c in PAIR))
    for term in TERMS:
        change = changes.where(F.col("term") == term).select(F.col("written").alias(term), "preferred")
        out = out.join(change, on=term, how="left").withColumn(term, F.coalesce("preferred", term)).drop("preferred")
    age = F.when((F.col("age") > 0) & (F.col("age") <= OLDEST), F.col("age"))
    content = [c for c in REPORT_COLUMNS if c != "report_seq"]
    return (out.withColumns({"sex": sex_code(), "age": age}).groupBy(*content)
            .agg(F.min("report_seq").alias("first_seq"), F.min_by("received_at", "report_seq").alias("received_at"),
                 F.count(F.lit(1)).alias("copies"))
            .select(F.col("first_seq").alias("report_seq"), *content, "received_at", "copies"))
