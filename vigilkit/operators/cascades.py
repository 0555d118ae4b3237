"""Prescribing cascades: one drug taken against the adverse event of another.

If a drug causes an event, patients start treatments of that event after it more often
than before it. The order of the two in each patient shows this without any
control group, since a patient is compared with nobody else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _first_days(reports: DataFrame, drug: str, condition: str, of: str, day: str) -> DataFrame:
    """The first day on which each patient has a report of a drug with a value of ``of``."""
    return (reports.where(F.col(of).isNotNull())
            .groupBy("patient_id", F.col("drug_name").alias(drug), F.col(of).alias(condition))
            .agg(F.min(F.to_date("date_reported")).alias(day)))


def prescribing_cascades(reports: DataFrame) -> DataFrame:
    """For each reaction to a drug and each other drug taken against it, which of the two patients had first.

    ``patients_after`` started the treatment after the reaction, ``patients_before`` before it; patients with both on
    one day count for neither. ``relative`` compares their ratio with that of all treatments of the event, which takes out
    how often the event is treated at all. Reports without patient, drug or date take no part.
    """
    named = [F.when(~F.col(c).isin("", "nan"), F.col(c)).alias(c) for c in ("drug_name", "adverse_event", "indication")]
    usable = reports.select("patient_id", "date_reported", *named).dropna(subset=["patient_id", "date_reported", "drug_name"])
    reactions = _first_days(usable, "drug_name", "adverse_event", "adverse_event", "reacted")
    treatments = _first_days(usable, "treatment_drug", "adverse_event", "indication", "treated")
    both = (reactions.join(treatments, on=["patient_id", "adverse_event"])
            .where("drug_name <> treatment_drug AND reacted <> treated"))
    counted = both.groupBy("drug_name", "adverse_event", "treatment_drug").agg(
        F.count_if(F.col("treated") > F.col("reacted")).alias("patients_after"),
        F.count_if(F.col("treated") < F.col("reacted")).alias("patients_before"))
    usual = counted.groupBy("adverse_event").agg(F.sum("patients_after").alias("after"), F.sum("patients_before").alias("before"))
    divided = lambda above, below: F.try_divide(F.col(above).cast("double"), F.col(below))
    return (counted.join(usual, on="adverse_event").withColumn("ratio", divided("patients_after", "patients_before"))
            .select("drug_name", "adverse_event", "treatment_drug", "patients_after", "patients_before", "ratio",
                    F.try_divide("ratio", divided("after", "before")).alias("relative")))
