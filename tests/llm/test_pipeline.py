"""The whole corpus pipeline and its stages on documents made up here."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `source-url` string, `a.b` string"


def _rows():
    chance = random.Random(8)
    words = [f"{a}{b}{c}" for a in "btkmns" for b in "aeiou" for c in ("r", "lo", "mi", "")]
    prose = lambda n: " ".join(chance.choices(words, k=n))
    passage = prose(60)
    texts = [prose(80) + (" you vile gutter scum" if i % 4 == 0 else "") for i in range(80)]
    texts += [texts[1], texts[1] + " more", f"{prose(30)} {passage}", f"{prose(30)} {passage}", "Write to jo.poe@corp.test now", None, ""]
    return [(i, text, "en", "web", len(text or ""), "u", "v") for i, text in enumerate(texts)]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(row[0], 1, int("scum" in (row[1] or ""))) for row in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_every_stage_does_its_part(spark, tmp_path):
    rows = _rows()
    data_dir = _write(spark, rows, tmp_path)
    docs, kept = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).checkpoint()
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == [field.split()[0].strip("`") for field in SCHEMA.split(", ")] and all(r["a.b"] == "v" for r in kept[name].values())
    toxic = {i for i, text, *_ in rows if "scum" in (text or "")}
    assert set(kept["toxicity"]) == set(range(len(rows))) - toxic
    assert set(kept["toxicity"]) - set(kept["near duplicates"]) == {80, 81}
    assert len(kept["repeated passages"][83].text) < len(rows[83][1]) - 200 and kept["repeated passages"][82].text == rows[82][1]
    assert "jo.poe" not in kept["personal data"][84].text and kept["personal data"][85].text is None
    packed = corpus_pipeline.run(spark, data_dir).groupBy("doc_id").agg(F.sum("length").alias("length"), F.max("doc_tokens").alias("tokens")).collect()
    assert {r.doc_id for r in packed} == set(kept["personal data"]) and all(r.length == r.tokens for r in packed)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None, None, None)] * 2])
def test_empty_tables_and_rows(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, _write(spark, rows, tmp_path)).count() <= len(rows)
