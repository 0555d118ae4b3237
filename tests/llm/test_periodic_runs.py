"""Runs against a plain version that tries every period, on texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from vigilkit.llm import periodic_runs


def _plain(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                continue
            if i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period), period)
            start = i + 1
    return sorted((start, end, period) for (start, end), period in found.items())


def _texts(seed):
    chance = random.Random(seed)
    for _ in range(150):
        words = [b"w%d" % chance.randrange(chance.choice([1, 2, 3, 60])) for _ in range(chance.randint(0, 60))]
        for _ in range(chance.randint(0, 3)):
            start = chance.randint(0, len(words))
            words[start:start + 20] = words[start:start + chance.randint(1, 20)] * chance.randint(1, 6)
        yield words


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_all_periods(seed, monkeypatch):
    if seed % 2:
        monkeypatch.setattr(periodic_runs, "_BLOCK", 50)
    texts = list(_texts(seed))
    assert periodic_runs.find_runs(texts) == [_plain(words) for words in texts]


def test_a_grammar_spells_its_text():
    words = np.random.default_rng(5).integers(0, 3, 500).tolist()
    grammar = periodic_runs.Grammar()
    root = periodic_runs.re_pair(words, 0, grammar)

    def spell(symbol, place):
        if symbol < 0:
            return [words[place]]
        start, middle, _ = grammar.nodes[symbol]
        return spell(grammar.left[symbol], start) + spell(grammar.right[symbol], middle)

    assert spell(root, 0) == words
    assert all(spell(node, start) == words[start:end] for node, (start, _, end) in enumerate(grammar.nodes))


def test_long_texts_of_one_sentence():
    sentence = [b"%d" % i for i in range(7000)]
    assert periodic_runs.find_runs([[b"a"] * 50_000, [b"x", *sentence * 5]]) == [[(0, 50_000, 1)], [(1, 35_001, 7000)]]


def test_documents_keep_their_columns(spark):
    rows = [(1, " one  two\n" + "ho ho ha  " * 7, "a", "b"), (1, None, "a", None), (None, "", "a", "b"), (2, "no\tthing \x85 here", "a", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string, runs string")
    got = periodic_runs.collapse_runs(docs)
    assert got.columns == ["doc_id", "text", "a.b", "runs", "collapsed"]
    assert [([tuple(run) for run in row.runs], row.collapsed) for row in got.collect()] == [
        ([(2, 21, 3)], "one two ho ho ha "), ([], None), ([], ""), ([], "no thing \x85 here")]
    assert [tuple(row)[1:6] for row in periodic_runs.describe_runs(docs).collect()] == [(1, 2, 21, 3, 7000), *[(0, None, None, None, None)] * 3]
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []
