"""From raw documents to token ids for training, in five stages.

Each stage works on all that the one before it kept.  ``run`` stores every stage's result as
Parquet under the session's checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, mixing, personal_data, quality_ledger, secret_scan, shingle_join
from tessera.llm.queries import word_tokenizer
from tessera.session import delete_tables, materialize, temporary_tables
from tessera.tables import load


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that quality policy 3 rejects; short clean texts stay.

    Null and empty texts break no rule of this policy and stay, as does every copy of a good row.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")  # measurements get columns beside the row
    ledger = quality_ledger.record(quality_ledger.measure(rows))
    return ledger.where(quality_ledger.passes(quality_ledger.POLICIES["3"])).select("row.*")


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Every document as one column ``row`` with a ``row_key`` of its own, as ``doc_id`` may be null or repeated."""
    return materialize(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_key")), "keyed-rows")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share most five-word passages, keep one row, that with the smallest id.

    Null and empty texts are like no other and stay; of repeated rows one stays.
    """
    rows = with_row_keys(docs)
    groups = shingle_join.near_duplicates(rows.select(F.col("row_key").alias("doc_id"), "row.text")).select(
        F.col("doc_id").alias("row_key"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    kept = groups.join(rows.select("row_key", "row.doc_id"), "row_key").groupBy("component_id").agg(first.alias("first")).select("first.row_key")
    return rows.join(kept, "row_key", "left_semi").select("row.*")


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and secrets by their kind.

    Null and empty texts stay as they are, repeated rows are masked alike.  ``n_chars``, where
    there is such a column, follows the text.
    """
    masked = secret_scan.mask_secrets(personal_data.mask_personal_data(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its share of the words.

    A document that is taken several times is as many rows; a last part counts as a whole one.
    Null and blank texts have no words to give and are left out; repeated rows are drawn one by one.
    """
    rows = with_row_keys(docs)
    # rows without an id are drawn by their text
    named = rows.select("row_key", F.coalesce("row.doc_id", F.xxhash64("row.text")).alias("doc_id"), "row.text", "row.source")
    drawn = mixing.mix(named, "row_key").where("taken > 0").select("row_key", F.ceil(F.col("taken") / F.col("size")).cast("int").alias("times"))
    return rows.join(drawn, "row_key").select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none, repeated rows equal ones."""
    return bpe.encode_documents(docs, word_tokenizer()).select("doc_id", "source", "n_tokens", "ids")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_private_data),
    ("source mix", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    Tables that only served a stage are deleted after it, and its result after the next stage.
    """
    docs, before = load(spark, sf_dir, "documents"), []
    for name, stage in STAGES:
        with temporary_tables(spark) as written:
            docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
            result = [written.pop()]
        delete_tables(spark, before)
        before = result
    return docs
