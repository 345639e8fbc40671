"""The operators of this package applied to whole tables of a table directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (bpe, language_id, merkle_manifest, mixing, personal_data, quality_ledger,
                         secret_scan, sharding, shingle_join, token_alignment, token_store, toxicity,
                         vector_dedup)
from tessera.llm.expressions import listed
from tessera.session import scratch_path
from tessera.tables import load

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
SHARDS = 16
END_ID = 2


def word_tokenizer() -> str:
    """The word-end tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return bpe.encode_documents(docs, word_tokenizer()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files."""
    path = scratch_path(spark, "tokens")
    token_store.write_tokens(load(spark, tables_dir, "documents"), path, word_tokenizer(), END_ID)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of policy 2 for every document."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    ledger = quality_ledger.record(quality_ledger.measure(docs))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_ledger.passes(quality_ledger.BASE_RULES)).alias("base_failed"),
        quality_ledger.passes(quality_ledger.POLICIES["2"]).alias("kept"), "n_lines", "n_shouted", "failed")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of the known forms."""
    found = load(spark, tables_dir, "documents").select(
        "doc_id", secret_scan.secrets_of(F.col("text")).alias("found"))
    spans = {kind: F.col(f"found.{kind}") for kind in secret_scan.KINDS}
    known = {kind: spans[kind] for kind in secret_scan.KINDS[:3]}
    return found.select(
        "doc_id", *[F.size(found_spans).cast("long").alias(f"n_{kind}") for kind, found_spans in known.items()],
        F.sha2(listed(known, by_start=True).cast("binary"), 256).alias("base_sha256"),
        listed(spans, by_start=True).alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of the known forms."""
    found = personal_data.find_personal_data(load(spark, tables_dir, "documents"))
    spans = {kind: F.col(kind) for kind in [*personal_data.KINDS, "other"]}
    known = {kind: spans[kind] for kind in personal_data.KINDS}
    return found.select(
        "doc_id", *[F.size(found_spans).cast("long").alias(f"n_{kind}") for kind, found_spans in known.items()],
        F.sha2(listed(known, by_start=False).cast("binary"), 256).alias("base_sha256"),
        listed(spans, by_start=False).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.mix(load(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out from fitting."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = load(spark, tables_dir, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out from learning."""
    docs = load(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    models = language_id.learn(docs.where(~held_out).select("text", "lang"))
    found = language_id.predict(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), F.coalesce("language", F.lit("und")).alias("lang_pred"),
                        "score", "typical")


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of three-word shingles and near-duplicate group of every document."""
    return shingle_join.near_duplicates(load(spark, tables_dir, "documents"), size=3, percent=90)


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct neighbours and near-duplicate group of every vector at a cosine of 0.95 or more."""
    return vector_dedup.near_duplicates(load(spark, tables_dir, "embeddings"))


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leaf, proof and root of every document, checked against a copy that lost some line ends."""
    docs = load(spark, tables_dir, "documents")
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.lit(False))
    text = F.when(tampered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = merkle_manifest.climb(merkle_manifest.build_manifest(docs, {"text": text}))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root", "verified")


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, PIECE_MODEL), "rb") as file:
        pieces = file.read()
    return token_alignment.align_documents(
        load(spark, tables_dir, "documents"), bpe.read_tokenizer(os.path.join(folder, BYTE_TOKENIZER)), pieces)


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document and its place there; all shards hold nearly the same bytes."""
    rows = sharding.measured(load(spark, tables_dir, "documents"))
    shard_of = sharding.rebalance(spark, scratch_path(spark, "shard-map"), rows, SHARDS)
    return sharding.assign(rows, shard_of).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
