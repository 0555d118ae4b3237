"""Document operators against brute-force versions, other libraries and exact round trips, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import tokenizers
import xxhash

import corpus_pipeline
from vigilkit.llm import (
    fingerprints,
    jobs,
    near_duplicates,
    neighbours,
    packing,
    prefix_bpe,
    repeated_text,
    suffixes,
    surrogates,
    token_store,
    toxicity,
    word_pieces,
)
from vigilkit.llm.tokens import chunk_encoder, read_bytes, tokenizer_path

SCHEMA = "doc_id long, text string, kept string, score string, n_entities string"  # with names that operators add
PASSAGE = "This made-up passage is long enough to count: it goes on for well over a hundred bytes, é, ü and 漢字 included. "


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(chance.choices(words, k=60)) for _ in range(6)]
    near = [" ".join(w if chance.random() > 0.02 else "new" for w in chance.choice(base).split()) for _ in range(40)]
    odd = [None, "", "  \t\n", "one", "One  ONE two", PASSAGE * 3, "x" + PASSAGE, "a" * 500, "<|end|> it's 12345   😀"]
    return [*base, *base[:2], *near, *odd, " ".join(chance.choices(words, k=20_000))]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, text, "k", "s", "n") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _by_id(df):
    return {row.doc_id: row for row in df.collect()}


def _without_repeats(texts):
    seen = set()
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(c for c, g in zip(data, gone) if not g)
        yield len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()


@pytest.mark.parametrize("runs", [repeated_text.RUNS_OF_ANCHOR, 2])
def test_repeated_stretches_go(spark, data_dir, texts, monkeypatch, runs):
    monkeypatch.setattr(repeated_text, "RUNS_OF_ANCHOR", runs)
    got = _by_id(jobs.documents_without_repeats(spark, data_dir))
    assert [tuple(got[i])[1:] for i in range(len(texts))] == list(_without_repeats(texts))


def test_only_characters_split_by_a_cut_go(spark):
    """The letters around the passage share a byte with those around its first occurrence."""
    texts = [f"é{PASSAGE}é", f"a\ufffd ĩ{PASSAGE}è end\ufffd", f"\ufffd{PASSAGE}\ufffd", "\ufffd", None]
    got = _by_id(corpus_pipeline.cut_repeats(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ""))
    assert [got[i].text for i in range(len(texts))] == [texts[0], "a\ufffd  end\ufffd", "\ufffd\ufffd", "\ufffd", None]


def test_suffixes_sort_like_plain_bytes():
    chance = np.random.default_rng(1)
    data = chance.integers(97, 99, 3000).astype(np.uint8)
    starts, groups = chance.integers(0, 2900, 300), np.sort(chance.integers(0, 4, 300))
    lengths = np.full(300, 60)
    order, shared = suffixes.sort_suffixes(suffixes.HashedBytes(data), starts, lengths, groups)
    want, want_shared = suffixes._plain_sort(data.tobytes(), starts, lengths, groups)
    part = lambda i: data[starts[i]:starts[i] + 60].tobytes()
    assert [part(i) for i in order] == [part(i) for i in want] and list(shared) == list(want_shared)


def _groups(texts, size, percent):
    sets, root = [], list(range(len(texts)))
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 5])
def test_near_duplicates_match_all_pairs(docs, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    got = _by_id(near_duplicates.components(docs, 3, 85))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == _groups(texts, 3, 85)


def test_one_document_of_each_group_stays(spark, docs, texts):
    kept = near_duplicates.deduplicate(docs)
    want = [i for i, (_, root) in enumerate(_groups(texts, 5, 80)) if root == i]
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == want
    twice = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c"), (1, "c"), (2, None)], "doc_id long, text string")
    assert sorted(near_duplicates.deduplicate(twice).collect(), key=str) == sorted(twice.distinct().collect(), key=str)


def test_surrogates_are_consistent_and_distinct(spark):
    """The people, numbers and addresses are made up for this test."""
    rows = [(1, "Mail ann.lee@corp.test or call (555) 123-4567. Mr. Carl Moss, 10.1.2.3."), (2, "ANN.LEE@corp.test; (555) 123 4567"),
            (3, "bob@corp.test 123-45-6789"), (4, None), (5, "Nothing personal: 12 of 34."), (5, "Nothing personal: 12 of 34.")]
    df = spark.createDataFrame([(*row, "old") for row in rows], "doc_id long, text string, n_entities string")
    got = _by_id(surrogates.replace(df, "key"))
    first, second, third = (got[i].text for i in (1, 2, 3))
    assert [got[i].n_entities for i in range(1, 6)] == [4, 2, 2, 0, 0] and got[4].text is None and got[5].text == rows[4][1]
    assert not any(old in (first + second + third).lower() for old in ("ann.lee", "bob@", "123-4567", "6789", "moss", "10.1.2.3"))
    mail = first.split()[1]
    assert second.split(";")[0] == mail and third.split()[0] != mail and first.split()[4:6][0].startswith("(")
    digits = lambda text: "".join(c for c in text if c.isdigit())
    assert digits(first.split("call ")[1].split(". Mr")[0]) == digits(second.split("; ")[1])
    assert _by_id(surrogates.replace(df, "key")) == got and _by_id(surrogates.replace(df, "other"))[1].text != first


def test_phone_and_card_numbers_of_all_formats_are_found(spark):
    """The numbers are made up for this test or reserved for examples."""
    numbers = [
        "555-123-4567", "555.123.4567", "1-555-123-4567", "(555) 123-4567", "+1 555 123 4567", "+15551234567", "+44 20 7946 0958",
        "+44 (0)20 7946 0958", "0044 20 7946 0958", "+49 30 1234567", "+33 6 12 34 56 78", "06 12 34 56 78", "06.12.34.56.78",
        "020 7946 0958", "(020) 7946 0958", "07700 900123", "030/1234567", "+7 495 123-45-67", "8 (495) 123-45-67",
        "3782 822463 10005", "3782-822463-10005", "378282246310005", "4111 1111 1111 1111"]
    texts = [text for n in numbers for text in (f"Call {n}.", f"({n}), 12 people", f"{n} 10.1.2.3")]
    got = _by_id(surrogates.replace(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    assert [t for i, t in enumerate(texts) if got[i].n_entities != 1 + t.endswith(".3")] == []
    shape = lambda text: re.sub(r"\d", "0", text.removesuffix("10.1.2.3"))
    assert [t for i, t in enumerate(texts) if numbers[i // 3] in got[i].text or shape(t) not in re.sub(r"\d", "0", got[i].text)] == []


def test_plain_numbers_stay(spark):
    texts = ["12 of 34", "1,234,567.89", "1 234 567 890", "5551234567", "123456789012345", "2024-01-15 10:30", "15.01.2024",
             "3.14159265358979", "0.555 123 4567", "ISBN 978-0-306-40615-7", "ISSN 0317-8471", "1990-2024", "+5 000", "-100 200 300",
             "v10.20.30", "20240115-103000", "0012345678901234567", "05-12-24 10 30"]
    got = _by_id(surrogates.replace(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    assert [got[i].text for i in range(len(texts))] == texts


def test_names_keep_their_surname_and_go_without_a_title_too(spark):
    """The people are made up for this test."""
    texts = ["Mr. Carl Moss met Dr. Carl Moss. Then Carl Moss left; Moss's hat and MOSS stayed. Will it rain?", "Mr. Moss, Mrs. Moss",
             "Mr. John F. Kennard said: F. Kennard", "Prof. Dr. Anna van der Berg-Lund and Frau O'Brady. Anna knows O'Brady.",
             "Mr. Will Stone came. Will Stone stay? Will he?", "The Elm Dr. The house. Carl Moss", "Señor Luis Garza Peña y Señora Rita Garza",
             "Господин Иван Котов. Котов ушёл.", "Mr. He left. He did."]
    got = _by_id(surrogates.replace(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "key"))
    new = [got[i].text for i in range(len(texts))]
    carl, moss = re.match(r"Mr\. (\w+) (\w+) met", new[0]).groups()
    assert new[0] == texts[0].replace("Carl", carl).replace("Moss", moss).replace("MOSS", moss.upper()) and moss not in texts[0]
    assert new[1] == f"Mr. {moss}, Mrs. {moss}" and new[5] == texts[5] and [got[i].n_entities for i in (0, 1, 5)] == [5, 2, 0]
    first, initial, last = re.fullmatch(r"Mr\. (\w+) (\w)\. (\w+) said: \2\. \3", new[2]).groups()
    assert initial != "F" and not {first, last} & {"John", "Kennard"}
    anna, berg, brady = re.fullmatch(r"Prof\. Dr\. (\w+) van der (\w+) and Frau (\w+)\. \1 knows \3\.", new[3]).groups()
    assert len({anna, berg, brady, "Anna"}) == 4
    assert re.fullmatch(r"Mr\. (\w+) (\w+) came\. \1 \2 stay\? Will he\?", new[4]) and "Stone" not in new[4]
    assert re.fullmatch(r"Señor (\w+) (\w+) (\w+) y Señora (\w+) \2", new[6]) and not re.search("Luis|Garza|Peña|Rita", new[6])
    assert re.fullmatch(r"Господин (\w+) (\w+)\. \2 ушёл\.", new[7]) and "Котов" not in new[7]
    assert re.fullmatch(r"Mr\. (?!He)\w+ left\. He did\.", new[8])


def _simhash(text):
    votes = [0] * 64
    for word in (text or "").lower().split():
        value = xxhash.xxh64_intdigest(word, 42)
        votes = [v + len(word) * (1 if value >> bit & 1 else -1) for bit, v in enumerate(votes)]
    return sum(1 << bit for bit, v in enumerate(votes) if v > 0)


def test_fingerprints_match_plain_votes(spark, data_dir, texts):
    plain = [text or "" for text in texts]
    got = _by_id(jobs.edited_fingerprints(spark, data_dir))
    for i, text in enumerate(plain[:-1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + plain[i + 1][:half]
        one, two, three = _simhash(text), _simhash(edited), _simhash(plain[i + 1])
        like = lambda a, b: 1 - (a ^ b).bit_count() / 64
        if " " not in text + plain[i + 1]:
            assert (got[i].fingerprint, got[i].near_edited, got[i].near_next) == (f"{one:016x}", like(one, two), like(one, three))
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())


def test_near_fingerprints_are_all_found(spark):
    chance = random.Random(2)
    values = [chance.getrandbits(64) for _ in range(30)]
    values += [v ^ sum(1 << b for b in chance.sample(range(64), k)) for v in values for k in (1, 3, 4)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(r.query, r.found) for r in fingerprints.within_radius(df, df).collect()}
    assert got == {(signed[i], signed[j]) for i, a in enumerate(values) for j, b in enumerate(values) if 0 < (a ^ b).bit_count() <= 3}


def test_toxicity_learns_pairs_of_terms(spark):
    """Made-up texts: "gits" alone and "folk" alone are harmless, together they are toxic."""
    chance = random.Random(3)
    rows = []
    for i in range(600):
        insult, group = chance.random() < 0.5, chance.random() < 0.5
        text = chance.choices("ab cd ef gh".split(), k=5) + ["Gits!"] * insult + ["folk"] * group
        chance.shuffle(text)
        rows.append((i, " ".join(text), int(insult and group)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(df, df.select("doc_id", "toxic").where("doc_id < 400"))
    scored = toxicity.score(df, model).where("doc_id >= 400").collect()
    assert sum((r.score >= toxicity.THRESHOLD) == r.toxic for r in scored) >= 0.98 * len(scored)
    assert toxicity.fit(df, df.select("doc_id", "toxic").where("toxic = 0")) is None
    assert toxicity.score(spark.createDataFrame([(None,), ("",)], "text string"), model).where("score BETWEEN 0 AND 1").count() == 2


def test_nearest_vectors_match_brute_force(spark):
    chance = np.random.default_rng(6)
    vectors = chance.normal(size=(1500, 12)).round(3)
    vectors[700:720] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(2000, None), (2100, [0.0] * 12), (2200, [float("nan")] * 12), (2300, [None] * 12), (None, [1.0] * 12)]
    usable = neighbours.usable(spark.createDataFrame(rows + bad, "v long, e array<double>"), "v", "e")
    got = {}
    for r in neighbours.nearest(usable.where("id % 100 = 0"), usable, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 1500, 100)) and [i for i, _ in got[0]] == list(range(700, 710))
    found = 0
    for query, results in got.items():
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort([np.arange(1500), far]) if i != query][:10]
        assert len(results) == 10 and np.allclose([score for _, score in results], [far[i] for i, _ in results], atol=1e-12)
        found += len({i for i, _ in results}.intersection(best))
    assert found >= 0.9 * 150


def test_word_pieces_match_greedy_search():
    starts, inner = ["a", "ab", "abc", "b"], ["a", "b", "c", "bca", "cab"]
    counter, chance = word_pieces.PieceCounter(starts, inner), random.Random(8)

    def greedy(word):
        count, pieces = 0, starts
        while word:
            piece = max((p for p in pieces if word.startswith(p)), key=len, default=None)
            if piece is None:
                return None
            word, count, pieces = word[len(piece):], count + 1, inner
        return count

    words = ["".join(chance.choices("abcd", [9, 9, 9, 1], k=chance.randint(1, 12))) for _ in range(500)]
    assert [counter.count(w) for w in words] == [greedy(w) for w in words]


def test_token_store_round_trip(spark, data_dir, texts):
    ids = np.random.default_rng(1).integers(0, 90, 5000).astype(np.uint32)
    ids[::97] = 4_000_000_000
    assert (token_store.decode_ids(*token_store.encode_ids(ids), len(ids)) == ids).all()
    encoder = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    got, start = _by_id(jobs.stored_token_ids(spark, data_dir)), 0
    for i, text in enumerate(texts):
        want = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(got[i])[1:] == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_byte_bpe_matches_another_encoder(spark, data_dir, texts):
    table = read_bytes(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    ranks = prefix_bpe.parse_ranks(table)
    encoder = tiktoken.Encoding("test", pat_str=prefix_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = _by_id(jobs.byte_bpe_round_trip(spark, data_dir))
    for i, text in enumerate(texts):
        ids = encoder.encode(text or "", disallowed_special=())
        digests = [hashlib.sha256(x).hexdigest() for x in (",".join(map(str, ids)).encode(), (text or "").encode())]
        assert tuple(got[i])[1:4] == (len(ids), *digests)
    bpe = prefix_bpe.PrefixBpe(ranks)
    edited = prefix_bpe.EditableEncoding(bpe, b"international")
    edited.append(b"isation")
    edited.replace(5, 9, b"xyz")
    assert edited.tokens() == bpe.encode(b"interxyzonalisation")


def test_packing_loses_no_token(spark, data_dir, texts):
    encoder = tokenizers.Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    pieces = jobs.packed_sequences(spark, data_dir).collect()
    sequences, lengths = {}, Counter()
    for piece in pieces:
        sequences.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
        lengths[piece.doc_id] += piece.length
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert lengths[i] == len(ids)
        for piece in (p for p in pieces if p.doc_id == i):
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start:piece.start + piece.length].tobytes())


def test_cuts_are_the_cheapest():
    chance = random.Random(9)
    for _ in range(100):
        positions = [0, *np.cumsum(chance.choices(range(1, 6), k=9)).tolist()]
        penalties = chance.choices(range(5), k=10)
        costs = dict(zip(positions, penalties))

        def cost(cuts):
            return sum(10 - (b - a) + costs[b] for a, b in zip([0, *cuts], cuts))

        ways = [[p for i, p in enumerate(positions[1:-1]) if mask >> i & 1] + positions[-1:] for mask in range(256)]
        fits = [w for w in ways if all(b - a <= 10 for a, b in zip([0, *w], w))]
        assert cost(packing.choose_cuts(positions, penalties, 10)) == min(map(cost, fits))


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    for job in (jobs.word_piece_counts, jobs.documents_without_repeats, jobs.stored_token_ids, jobs.documents_without_personal_data,
                jobs.edited_fingerprints, jobs.near_duplicate_groups, jobs.byte_bpe_round_trip, jobs.packed_sequences):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_of_chunks_equal_those_of_whole_texts(name):
    encoder = chunk_encoder(read_bytes(tokenizer_path(name)))
    # Made-up strings of white space, separators, marks and letters in any order.
    pieces = ["a", "b.", ",", ".", "..", "'s", "'", "Z", "é", "É", "ñu", "\u0301", "İ", " ", "  ", "\n", "\t", "\x1c", "\x85", "9", "!", "_", "<|endoftext|>"]
    draw = random.Random(3)
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 14))) for _ in range(5000)]
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [one.ids for one in whole]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_of_any_letter_end_before_punctuation(name):
    encoder = chunk_encoder(read_bytes(tokenizer_path(name)))
    texts = [f"{chr(i)}.{chr(i)}_ {chr(i)}'s" for i in range(0x110000) if chr(i).isalnum()]
    whole = encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    for text, ids, one in zip(texts, encoder.encode(texts), whole):
        assert np.frombuffer(ids, "<u4").tolist() == one.ids, ascii(text)
