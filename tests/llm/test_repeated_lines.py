"""Lines that documents share, against a plain version, on rows made up here."""

from __future__ import annotations

import hashlib
import random

import pytest

from vigilkit.llm import jobs, repeated_lines

ENDS = " \t\n\v\f\r"


def _plain(rows, at_least=2):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(ENDS))
    order = lambda doc_id: (doc_id is None, doc_id or 0)
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or len(holders[key(line)]) < at_least
                or doc_id == min(holders[key(line)], key=order)]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def _rows():
    chance = random.Random(2)
    lines = ["All rights reserved.", "  all rights RESERVED.\t", "short", "ÉCLAIR and coffee", "éclair and coffee", "Éclair AND coffee\r",
             "a line with \x1c odd \x85 space\x85", "a line with \x1c odd \x85 space", "漢字 漢字 漢字 漢", "ten chars!", "nine char", ""]
    texts = ["\n".join(chance.choices(lines, k=chance.randint(1, 12))) for _ in range(60)]
    long = "\n".join(f"line number {i} of a long text" for i in range(5000))
    return [*enumerate(texts), (60, None), (61, ""), (62, "\n\n"), (63, long), (64, f"new\n{long}"), (3, "ten chars!\n漢字 漢字 漢字 漢"),
            (5, texts[5]), (None, "All rights reserved.\nonly here, without id"), (None, "only here, without id")]


@pytest.mark.parametrize("share", [repeated_lines.COMMON_SHARE, 0, 1])
@pytest.mark.parametrize("at_least", [2, 4])
def test_shared_lines_stay_in_one_document(spark, monkeypatch, share, at_least):
    monkeypatch.setattr(repeated_lines, "COMMON_SHARE", share)
    rows = _rows()
    docs = spark.createDataFrame([(*row, "x", "y", "z") for row in rows], "doc_id long, text string, n_lines string, `a.b` string, key string")
    got = repeated_lines.remove_shared_lines(docs.repartition(4), at_least)
    assert got.columns == ["doc_id", "text", "a.b", "key", "n_lines", "n_dropped"]
    found = [(r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got.collect()]
    assert sorted(found, key=str) == sorted(_plain(rows, at_least), key=str)


def test_the_job_gives_digests(spark, tmp_path):
    rows = [(1, "Shared by the two\nmine"), (2, "shared by the two "), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(map(tuple, jobs.documents_without_shared_lines(spark, str(tmp_path)).collect())) == [
        (1, 2, 0, digest(rows[0][1])), (2, 1, 1, digest("")), (3, 1, 0, digest(""))]


def test_no_documents(spark):
    assert repeated_lines.remove_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
