"""Disproportionality of single ingredients, and of two ingredients taken together.

A drug text may name a combination product, such as "A 40 mg / B 2.5 mg,
film-coated tablets". Reports are first counted per drug text and event; only
that much smaller table is split into ingredients.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.functions import stats
from vigilkit.operators.disproportionality import cell_counts, row_totals

# A dose at the end of an ingredient: a number apart from the name, then mg.
_DOSE = r"(^| +)\d+(\.\d+)? *mg$"


def ingredients(drug: str = "drug_name") -> Column:
    """The different ingredients of a drug text, without doses and dosage form.

    The text is cut at its first comma and split at slashes between spaces.
    A null text has none.
    """
    pieces = F.split(F.substring_index(drug, ",", 1), "(?<= )/(?= )")
    names = F.transform(pieces, lambda piece: F.trim(F.regexp_replace(F.trim(piece), _DOSE, "")))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def ingredient_contingency(df: DataFrame) -> DataFrame:
    """a, b, c, d and PRR of every ingredient with every event reported with it.

    Each report counts once toward each of its ingredients; the population is every row of ``df``.
    """
    cells = cell_counts(df)
    events = cells.groupBy("adverse_event").agg(F.sum("cell").alias("n_event"))
    own = (cells.select(F.explode(ingredients()).alias("ingredient"), "adverse_event", "cell")
           .groupBy("ingredient", "adverse_event").agg(F.sum("cell").alias("a"))
           .withColumn("n_own", F.sum("a").over(Window.partitionBy("ingredient"))))
    out = own.join(events, on="adverse_event").withColumn("n", row_totals(df).scalar())
    return out.select("ingredient", "adverse_event", "a", (F.col("n_own") - F.col("a")).alias("b"),
                      (F.col("n_event") - F.col("a")).alias("c"),
                      (F.col("n") - F.col("n_own") - F.col("n_event") + F.col("a")).alias("d")
                      ).withColumn("prr", stats.prr())


def interactions(df: DataFrame) -> DataFrame:
    """Events reported with two ingredients together, against what either alone explains.

    ``expected`` adds up the excess odds of the event under each single
    ingredient over those without both; ``omega`` is the log2 ratio of observed
    to expected reports, each plus a half. Both are null where an odds has no
    report without the event to divide by.
    """
    cells = cell_counts(df).withColumn("names", F.array_sort(ingredients()))
    single = (cells.select(F.explode("names").alias("name"), "adverse_event", "cell")
              .groupBy("name", "adverse_event").agg(F.sum("cell").alias("with_event"))
              .withColumn("rows", F.sum("with_event").over(Window.partitionBy("name"))))
    both = cells.where(F.size("names") > 1).select(
        F.posexplode("names").alias("at", "ingredient_a"), "names", "adverse_event", "cell")
    both = both.select("ingredient_a", F.explode(F.slice("names", F.col("at") + 2, F.size("names"))).alias("ingredient_b"),
                       "adverse_event", "cell")
    keys = ["ingredient_a", "ingredient_b"]
    both = (both.groupBy(*keys, "adverse_event").agg(F.sum("cell").alias("observed"))
            .withColumn("together", F.sum("observed").over(Window.partitionBy(*keys)))
            .where(F.col("adverse_event").isNotNull()))
    events = cells.groupBy("adverse_event").agg(F.sum("cell").alias("event_rows"))
    for side in "ab":
        both = both.join(single.select(F.col("name").alias(f"ingredient_{side}"), "adverse_event",
                                       F.col("with_event").alias(f"with_{side}"), F.col("rows").alias(f"rows_{side}")),
                         on=[f"ingredient_{side}", "adverse_event"])
    both = both.join(events, on="adverse_event").withColumn("n", row_totals(df).scalar())

    def odds(with_event: Column, rows: Column) -> Column:
        return F.try_divide(with_event.cast("double"), (rows - with_event).cast("double"))

    observed, together = F.col("observed"), F.col("together")
    only_a = odds(F.col("with_a") - observed, F.col("rows_a") - together)
    only_b = odds(F.col("with_b") - observed, F.col("rows_b") - together)
    neither = odds(F.col("event_rows") - F.col("with_a") - F.col("with_b") + observed,
                   F.col("n") - F.col("rows_a") - F.col("rows_b") + together)
    out = both.select(*keys, "adverse_event", "together", "observed", only_a.alias("only_a"), only_b.alias("only_b"),
                      neither.alias("neither"))
    excess = F.greatest("neither", "only_a") + F.greatest("neither", "only_b") - F.col("neither") + 1
    known = F.col("neither").isNotNull() & F.col("only_a").isNotNull() & F.col("only_b").isNotNull()
    expected = F.when(known, F.col("together") * (1 - 1 / excess))
    return out.withColumn("expected", expected).select(
        *keys, "adverse_event", "together", "observed", "expected",
        F.log2((F.col("observed") + 0.5) / (F.col("expected") + 0.5)).alias("omega"))
