"""The triage model: a random forest predicting whether a case is a signal.

Label: 1 when case severity exceeds 1. Features, in order: sex, drug_name,
indication and adverse_event as integer category codes, and age standardized.

Codes: per feature, the distinct texts of the training reports (a null taken
as the text ``nan``) sorted in code-point order get 0..k-1. When new cases are
encoded, an unseen text or a null gets -1, while the text ``nan`` keeps its
code. Age: z-score with the mean and population standard deviation of the
non-null training ages (a zero deviation scales by 1); a null age becomes 0.0.

The codes are a table that cases are joined with, so a vocabulary of any size
works and none of its texts passes through the Spark driver. A saved bundle
holds that table, the age scaling and the forest in one folder.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.functions import severity
from vigilkit.ml import forest as forests
from vigilkit.operators import ranking
from vigilkit.session import work_root
from vigilkit.sources.versions import latest_version, mark_complete, new_version

# Categorical features in model order, their code columns, and the numeric feature.
CATEGORICAL = ("sex", "drug_name", "indication", "adverse_event")
CODE_COLUMNS = {"sex": "sex_code", "drug_name": "drug_code", "indication": "indication_code",
                "adverse_event": "event_code"}
AGE = "age"
# Text standing for a null category at training time.
NULL_CATEGORY = "nan"
# Forest settings. There are enough bins for rare events to be told from their neighbours in code order.
NUM_TREES = 100
SEED = 42
FEATURES_PER_SPLIT = 3
MAX_DEPTH = 10
MAX_BINS = 512
# A feature with more values than bins is cut by about so many rows; trees grow on all of them.
CUT_ROWS = MAX_BINS * MAX_BINS
# Codes of a feature are sent to every task while its texts, added up, are smaller than this.
BROADCAST_MAX_BYTES = 32 << 20
# Held-out share and seed of the train/test split.
TEST_SHARE = 0.2
SPLIT_SEED = 42


def label_column() -> F.Column:
    return severity.triage_label()


def with_null_category(df: DataFrame) -> DataFrame:
    """Training view: null categorical values become the text ``nan``."""
    return df.fillna(NULL_CATEGORY, subset=list(CATEGORICAL))


def split_column(key: str = "report_seq", seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> F.Column:
    """'test' or 'train' from a hash of the seed and the key only.

    The md5 digest of ``'<seed>:<key>'`` is uniform, so comparing its first
    eight hex digits with ``test_share * 16^8`` selects the test share; reruns,
    repartitioning and row order never change a row's side.
    """
    threshold = format(int(test_share * 16 ** 8), "08x")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.when(F.substring(digest, 1, 8) < F.lit(threshold), F.lit("test")).otherwise(F.lit("train"))


def age_stats(df: DataFrame) -> DataFrame:
    """One row: count, mean, population deviation and scale of the non-null ages."""
    ages = df.where(F.col(AGE).isNotNull())
    agg = ages.agg(F.count(AGE).alias("ages"), F.avg(AGE).alias("age_mean"), F.stddev_pop(AGE).alias("age_sd"))
    return agg.withColumn("age_scale", F.when(F.col("age_sd") == 0, F.lit(1.0)).otherwise(F.col("age_sd")))


def category_codes(df: DataFrame) -> DataFrame:
    """(feature, value, code) for every categorical feature, codes in code-point order.

    The distinct values are ranked with a distributed global rank over
    (feature, value); subtracting each feature's first rank gives 0..k-1.
    """
    parts = None
    for feat in CATEGORICAL:
        vals = (with_null_category(df.select(*CATEGORICAL)).select(F.lit(feat).alias("feature"),
                                                                   F.col(feat).alias("value")).distinct())
        parts = vals if parts is None else parts.unionByName(vals)
    ranked = ranking.global_rank(parts, [F.col("feature").asc(), F.col("value").asc()], rank_col="_r")
    first = ranked.groupBy("feature").agg(F.min("_r").alias("_first"))
    return (ranked.join(first, on="feature")
            .select("feature", "value", (F.col("_r") - F.col("_first")).cast("int").alias("code")))


def feature_columns() -> list[str]:
    return [CODE_COLUMNS[f] for f in CATEGORICAL] + ["age_scaled"]


@dataclass
class Encoder:
    """Category codes (feature, value, code), the bytes of each feature's texts, and the age scaling."""

    codes: DataFrame
    text_bytes: dict[str, int]
    age_mean: float
    age_scale: float

    @classmethod
    def of(cls, codes: DataFrame, age_mean: float, age_scale: float) -> Encoder:
        sizes = codes.groupBy("feature").agg(F.sum(F.octet_length("value")).alias("bytes"))
        return cls(codes, {row.feature: row.bytes for row in sizes.collect()}, age_mean, age_scale)

    def encode(self, df: DataFrame) -> DataFrame:
        """Code columns and scaled age added to ``df``; works on streams, too."""
        out = df
        for feature, column in CODE_COLUMNS.items():
            codes = self.codes.where(F.col("feature") == feature).select(F.col("value").alias("_value"), F.col("code").alias(column))
            if self.text_bytes.get(feature, 0) <= BROADCAST_MAX_BYTES:
                codes = F.broadcast(codes)
            out = out.join(codes, F.col(feature) == F.col("_value"), "left").drop("_value")
            out = out.withColumn(column, F.coalesce(column, F.lit(-1)))
        scaled = (F.col(AGE).cast("double") - F.lit(self.age_mean)) / F.lit(self.age_scale)
        return out.withColumn("age_scaled", F.coalesce(scaled, F.lit(0.0)))


@dataclass
class TriageModel:
    """The encoder and the forest that was trained on what it returned."""

    encoder: Encoder
    forest: forests.Forest


def fit_encoder(reports: DataFrame) -> Encoder:
    """Fit codes and age scaling on all reports. The codes are kept in the shared work folder."""
    stats = age_stats(reports).first()
    mean, scale = (float(stats["age_mean"]), float(stats["age_scale"])) if stats["ages"] else (0.0, 1.0)
    work_root(reports.sparkSession)
    return Encoder.of(category_codes(reports).checkpoint(), mean, scale)


def _cuts(encoder: Encoder, rows: DataFrame, count: int, max_bins: int) -> list[np.ndarray]:
    """Each feature's cuts between bins: between all codes if there are few enough, else by a part of the rows."""
    codes = {r["feature"]: r["count"] for r in encoder.codes.groupBy("feature").count().collect()}
    picked = F.pmod(F.xxhash64("report_seq", *CATEGORICAL, AGE), F.lit(count // CUT_ROWS + 1)) == 0
    seen = encoder.encode(rows.where(picked).limit(2 * CUT_ROWS)).select(*feature_columns()).toPandas()
    values = [np.arange(codes[f]) if codes[f] <= max_bins else seen[CODE_COLUMNS[f]].to_numpy() for f in CATEGORICAL]
    return [forests.cuts_of(v.astype(float), max_bins) for v in [*values, seen["age_scaled"].to_numpy()]]


def train(reports: DataFrame, num_trees: int = NUM_TREES, seed: int = SEED,
          max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS) -> tuple[TriageModel, DataFrame]:
    """Label, encode, split 80/20 and fit the forest.

    Codes and scaling are fitted on all reports, as the label rule is known
    for every stored report. Returns the model and the labelled
    held-out rows (with ``label`` and ``split``) for evaluation. Training data
    with a single label is refused. The same reports give the same forest on any machine.
    """
    labelled = with_null_category(reports).withColumn("label", label_column().cast("double"))
    labelled = labelled.withColumn("split", split_column())
    train_rows = labelled.where(F.col("split") == "train")
    found = train_rows.agg(F.count_distinct("label").alias("labels"), F.count(F.lit(1)).alias("rows")).first()
    if found["labels"] < 2:
        raise ValueError("training data holds one label only; a forest needs both classes")
    encoder = fit_encoder(reports)
    fitted = forests.fit(encoder.encode(train_rows), feature_columns(), "label", ["report_seq"],
                         _cuts(encoder, train_rows, found["rows"], max_bins), found["rows"], num_trees, max_depth,
                         FEATURES_PER_SPLIT, seed)
    return TriageModel(encoder, fitted), labelled.where(F.col("split") == "test")


def predict(model: TriageModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``is_signal`` and ``probability`` (of class 1); works on streams, too.

    A row takes far longer to score than to move, so rows are dealt to all cores first: a table may lie in a few
    files, or its file may have one row group, which one task reads however many it is split into.
    """
    forest = model.forest

    @F.pandas_udf("double")
    def probability(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.probability([c.to_numpy() for c in columns]))

    # Spark repeats a deterministic function in a filter on its result, and would score every row twice.
    encoded = model.encoder.encode(df).repartition(df.sparkSession.sparkContext.defaultParallelism)
    scored = encoded.withColumn("_probability", probability.asNondeterministic()(*feature_columns()))
    return scored.select(*df.columns, (F.col("_probability") > 0.5).alias("is_signal"), F.col("_probability").alias("probability"))


def save(model: TriageModel, path: str) -> None:
    """Save the bundle as a new version below ``path``; loads take the newest complete one.

    A job that dies while writing leaves the previous bundle in use.
    """
    spark, version, encoder = model.encoder.codes.sparkSession, new_version(path), model.encoder
    encoder.codes.write.parquet(f"{version}/codes")
    spark.createDataFrame([(encoder.age_mean, encoder.age_scale)], "mean double, scale double").write.parquet(f"{version}/age")
    model.forest.save(spark, f"{version}/forest")
    mark_complete(spark, version)


_LOADED: dict[tuple[str, str], TriageModel] = {}


def load(path: str) -> TriageModel:
    """Load the newest saved bundle below ``path``; a missing model raises.

    A bundle is read once per Spark application.
    """
    spark = SparkSession.getActiveSession()
    version = latest_version(spark, path, marker="_COMPLETE")
    if version is None:
        raise FileNotFoundError(f"no saved triage model at {path}")
    key = (spark.sparkContext.applicationId, version)
    if key not in _LOADED:
        age = spark.read.parquet(f"{version}/age").first()
        encoder = Encoder.of(spark.read.parquet(f"{version}/codes"), age["mean"], age["scale"])
        _LOADED[key] = TriageModel(encoder, forests.Forest.load(spark, f"{version}/forest"))
    return _LOADED[key]


def load_or_train(spark: SparkSession, reports: DataFrame, path: str) -> TriageModel:
    """The saved bundle at ``path``, or a new one trained on ``reports`` and saved there."""
    if latest_version(spark, path, marker="_COMPLETE") is None:
        model, _ = train(reports)
        save(model, path)
    return load(path)


def classification_report(labelled: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted means.

    One aggregate builds the 2x2 confusion counts; all ratios follow from
    them, with 0/0 taken as 0.
    """
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    cm = labelled.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp1"), F.count_if((y == 0) & (p == 0)).alias("tp0"),
        F.count_if(p == 1).alias("pred1"), F.count_if(p == 0).alias("pred0"),
        F.count_if(y == 1).alias("sup1"), F.count_if(y == 0).alias("sup0"))

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    def f1(pc, rc):
        return F.when(pc + rc > 0, F.lit(2.0) * pc * rc / (pc + rc)).otherwise(F.lit(0.0))

    p0, r0 = ratio("tp0", "pred0"), ratio("tp0", "sup0")
    p1, r1 = ratio("tp1", "pred1"), ratio("tp1", "sup1")
    total = F.col("sup0") + F.col("sup1")
    acc = F.when(total > 0, (F.col("tp0") + F.col("tp1")) / total).otherwise(F.lit(0.0))
    w0 = F.when(total > 0, F.col("sup0") / total).otherwise(F.lit(0.0))
    w1 = F.when(total > 0, F.col("sup1") / total).otherwise(F.lit(0.0))
    null = F.lit(None).cast("double")
    rows = F.array(
        F.struct(F.lit("0").alias("label"), p0.alias("precision"), r0.alias("recall"), f1(p0, r0).alias("f1"),
                 F.col("sup0").alias("support")),
        F.struct(F.lit("1").alias("label"), p1.alias("precision"), r1.alias("recall"), f1(p1, r1).alias("f1"),
                 F.col("sup1").alias("support")),
        F.struct(F.lit("accuracy").alias("label"), null.alias("precision"), null.alias("recall"),
                 acc.alias("f1"), total.alias("support")),
        F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"),
                 ((r0 + r1) / 2).alias("recall"), ((f1(p0, r0) + f1(p1, r1)) / 2).alias("f1"),
                 total.alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), (w0 * p0 + w1 * p1).alias("precision"),
                 (w0 * r0 + w1 * r1).alias("recall"), (w0 * f1(p0, r0) + w1 * f1(p1, r1)).alias("f1"),
                 total.alias("support")))
    return cm.select(F.explode(rows).alias("r")).select(
        "r.label", "r.precision", "r.recall", "r.f1", F.col("r.support").cast("bigint").alias("support"))
