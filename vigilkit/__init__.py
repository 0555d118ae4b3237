"""vigilkit: drug-safety (pharmacovigilance) analytics on Apache Spark.

The library turns a table of adverse-event reports into the figures a safety
team reviews: severity scores and rankings, drug-event pair summaries,
disproportionality statistics (PRR, ROR, chi-squared, empirical-Bayes),
monthly trends and alerts, annotated case notes, a random-forest triage model
and streaming versions of the running counts.

Layout:

- ``vigilkit.functions``: column expressions (weights, scores, text, dates).
- ``vigilkit.sources``: readers, upload parsing and conforming, table writers.
- ``vigilkit.operators``: DataFrame -> DataFrame building blocks.
- ``vigilkit.ml``: the triage model (a random forest).
- ``vigilkit.streaming``: Structured Streaming jobs.
- ``vigilkit.plans``: ready-made jobs taking ``(spark, data_dir)``.
"""

__all__ = ["functions", "sources", "operators", "ml", "streaming", "plans"]
