"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight for each term the model learns a short vector for each, whose
products weigh pairs of terms. So it can tell an insult aimed at a group from
the two words apart, which a sum of single weights can't.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilkit.llm.storage import quoted

# The model is fitted on at most this many labelled documents, taken by a hash of their id.
TRAINING_ROWS = 20_000
# Hash buckets of terms, and the length of a term's vector.
TERM_BUCKETS, FACTORS = 1 << 18, 4
# Only terms that chance would tie to the label this rarely are learned; others would teach the labels' errors.
CHANCE = 1e-5
# Documents with this score or more are toxic.
THRESHOLD = 0.5
_WORD_MARKS = ".,;:!?\"'()[]{}<>|*_#\t\n\r\f\v"


def terms(text: Column) -> Column:
    """The distinct lower-case words of a text, without punctuation around them."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), _WORD_MARKS, " " * len(_WORD_MARKS))
    return F.array_distinct(F.split(plain, " "))


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, seed: int = 7) -> PipelineModel | None:
    """Learn from the texts whose ``doc_id`` has a label ``toxic`` of 0 or 1.

    Rows without id, text or label are left out; of several labels of a
    document the highest counts. Returns None if fewer than two
    classes are left or no term goes with the label.
    """
    known = (labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows))
    rows = (docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(known), "doc_id")
            .select(terms(F.col("text")).alias("terms"), F.col("toxic").cast("double").alias("toxic")))
    hashing = HashingTF(inputCol="terms", outputCol="hashed", numFeatures=TERM_BUCKETS, binary=True)
    rows = hashing.transform(rows).select("hashed", "toxic").persist()
    try:
        if rows.select("toxic").distinct().count() < 2:
            return None
        chosen = UnivariateFeatureSelector(featuresCol="hashed", labelCol="toxic", outputCol="features",
                                           selectionMode="fpr")
        chosen = chosen.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(CHANCE).fit(rows)
        if not chosen.selectedFeatures:
            return None
        learner = FMClassifier(featuresCol="features", labelCol="toxic", factorSize=FACTORS, maxIter=100, stepSize=0.3,
                               regParam=1e-5, initStd=0.001, seed=seed, solver="adamW")
        return PipelineModel([hashing, chosen, learner.fit(chosen.transform(rows).select("features", "toxic"))])
    finally:
        rows.unpersist()


def score(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic; 0 without a model.

    Uses the text alone. Null texts count as empty. A column ``score`` of ``docs`` is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    used = ["terms", "hashed", "features", "rawPrediction", "probability", "prediction"]
    inner = docs.select(F.struct(*quoted(docs)).alias("_row"), terms(F.col("text")).alias("terms"))
    scored = model.transform(inner).withColumn("_score", vector_to_array("probability")[1]).drop(*used)
    return scored.select("_row.*", F.col("_score").alias("score"))
