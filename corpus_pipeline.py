"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept and writes its result
to the shared work folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.llm import near_duplicates, packing, repeated_text, surrogates, toxicity
from vigilkit.llm.jobs import END_ID
from vigilkit.llm.storage import quoted, stored
from vigilkit.llm.tokens import read_bytes, tokenizer_path
from vigilkit.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _slim(docs: DataFrame) -> DataFrame:
    """Id and text, with all other columns in one, so that no name of theirs can clash with an operator's."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("document"))


def _full(slim: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The columns of documents again, with a new text and its length."""
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.char_length(text).cast("long")}
    kinds = {"n_chars": slim.schema["document"].dataType["n_chars"].dataType} if "n_chars" in columns else {}
    return slim.select(*[(new[c].cast(kinds[c]) if c in kinds else new[c] if c in new else F.col(f"document.`{c}`")).alias(c)
                         for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that a model fitted on the labelled ones finds toxic."""
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels"))
    scored = toxicity.score(docs.select(F.struct(*quoted(docs)).alias("document"), "text"), model)
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.deduplicate(docs)


def _without(data: Column, removed: Column) -> Column:
    """The text of UTF-8 ``data`` without some spans of bytes. A character that an edge splits goes as a whole."""
    codes = lambda start, n: F.hex(F.substring(data, (start + 1).cast("int"), n.cast("int")))
    n_bytes = lambda found: F.length(found) / 2
    split = lambda at: codes(at, F.lit(1)).rlike("^[89AB]")
    begun = lambda at: F.regexp_extract(codes(F.greatest(at - 3, F.lit(0)), F.least(at, F.lit(3))), "^(?:..)*([C-F].(?:[89AB].)*)$", 1)
    before = F.transform(removed, lambda span: (span["start"] - F.when(split(span["start"]), n_bytes(begun(span["start"]))).otherwise(0)).cast("int"))
    after = F.transform(removed, lambda span: (span["end"] + n_bytes(F.regexp_extract(codes(span["end"], F.lit(3)), "^(?:[89AB].)*", 0))).cast("int"))
    kept = F.zip_with(F.concat(F.array(F.lit(0)), after), F.concat(before, F.array(F.length(data))),
                      lambda start, end: F.substring(data, start + 1, F.greatest(end - start, F.lit(0))).cast("string"))
    return F.array_join(kept, "")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that occurred before. Characters that are cut in two go as a whole."""
    cut = repeated_text.remove_repeats(_slim(docs)).withColumn("_data", F.col("text").cast("binary"))
    left = F.when(F.col("n_removed") > 0, _without(F.col("_data"), F.col("removed"))).otherwise(F.col("text"))
    return _full(cut, left, docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put surrogates in place of personal data. The key is the setting ``spark.vigilkit.surrogateKey``."""
    key = spark.conf.get("spark.vigilkit.surrogateKey", "change-this-key")
    return _full(surrogates.replace(_slim(docs), key), F.col("text"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the texts out in sequences of up to 4096 tokens."""
    return packing.pack(docs, read_bytes(tokenizer_path("word_bpe_49k.json")), END_ID, keep_words=False)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
