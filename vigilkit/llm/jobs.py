"""One ready-made job per operator, each over the whole of its table.

``documents`` has doc_id, text, lang, source and n_chars; ``embeddings`` has
vec_id and embedding; ``labels`` has doc_id and toxic. Tokenizer files come
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilkit.llm import (
    fingerprints,
    near_duplicates,
    neighbours,
    packing,
    prefix_bpe,
    repeated_lines,
    repeated_text,
    surrogates,
    token_store,
    toxicity,
    whitening,
    word_pieces,
)
from vigilkit.llm.storage import new_folder
from vigilkit.llm.tokens import read_bytes, tokenizer_path
from vigilkit.sources.tables import read_table

# Follows every document in token streams.
END_ID = 2


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, tokens and the most tokens of one word in every document, by greedy longest match."""
    table = read_bytes(tokenizer_path("byte_bpe_50k.tiktoken"))
    return word_pieces.count_tokens(read_table(spark, data_dir, "documents"), table)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to a store, and check sums of what it then holds."""
    path = new_folder(spark, "tokens")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path,
                             read_bytes(tokenizer_path("byte_bpe_50k.json")), END_ID)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    table = read_bytes(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return prefix_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), table)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of up to 4096 tokens."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), read_bytes(tokenizer_path("word_bpe_49k.json")), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document, of an edited copy, and their likeness."""
    return fingerprints.compare_edited(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def documents_without_personal_data(spark: SparkSession, data_dir: str, key: str = "change-this-key") -> DataFrame:
    """All documents with personal data replaced by surrogates. Set a secret ``key`` of your own."""
    return surrogates.replace(read_table(spark, data_dir, "documents"), key)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, similarity 0.85 or more."""
    found = near_duplicates.components(read_table(spark, data_dir, "documents"), size=3, percent=85)
    return found.select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without stretches of 100 bytes that occurred before."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_text.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, among all others."""
    vectors = neighbours.usable(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    return neighbours.nearest(vectors.where("id % 100 = 0"), vectors, 10)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in its first 16 principal components, each with variance 1.

    A ``deviation`` too large for a long is null.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    model = whitening.fit(embeddings, "embedding")
    return whitening.transform(embeddings, "vec_id", "embedding", model).select(
        F.col("id").alias("vec_id"), "component", F.lit(model.n).cast("long").alias("n"),
        F.expr("try_cast(deviation AS long)").alias("deviation"), "whitened", "explained",
        F.lit(model.identity_error).alias("identity_error"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document loses because others have them too, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.remove_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
