"""Search jobs: loading documents, keeping the latest revision, answering requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tuple_line
from tessera.operators.search import (
    VOCABULARY_SIZE,
    TfIdfIndex,
    build_index,
    knn_vote,
    nearest_documents_by_block,
    query_weights,
)
from tessera.plans.storage import merge_deliveries, new_rows, read_parquet_if_exists
from tessera.session import materialize
from tessera.sources.documents import document_rejects, parse_documents
from tessera.sources.sinks import write_lines

LINE_KEY = ["file_name", "line_no"]
DOCUMENT_BUCKETS = 32
DOCUMENT_COLUMNS = ["file_name", "line_no", "doc_id", "text", "ingest_ts"]


def ingest_wiki_lines(lines: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Append new document lines to the documents table and other lines to the quarantine.

    One row per (file_name, line_no); lines already loaded are skipped, so re-running on
    the same files adds nothing.  A doc_id may occur on several rows (revisions).
    """
    spark = lines.sparkSession
    docs = parse_documents(lines, keep=("file_name", "line_no", "ingest_ts", "value"))
    docs = docs.dropDuplicates(LINE_KEY).select(*DOCUMENT_COLUMNS)
    docs = new_rows(docs, read_parquet_if_exists(spark, table_path), LINE_KEY)
    docs.write.mode("append").parquet(table_path)

    rejects = document_rejects(lines)
    rejects = new_rows(rejects, read_parquet_if_exists(spark, rejects_path), LINE_KEY)
    rejects.write.mode("append").parquet(rejects_path)
    return spark.read.parquet(table_path).select(*DOCUMENT_COLUMNS)


def upsert_documents(rows: DataFrame, table_path: str) -> DataFrame:
    """Merge document rows into the stored table of latest revisions, in the order they arrived.

    The greatest (ingest_ts, file_name, line_no) of a doc_id wins.  The table is stored in
    ``DOCUMENT_BUCKETS`` buckets of ids; a delivery rewrites those that it touches.
    """
    rows = rows.select("doc_id", "text", "file_name", "line_no", "ingest_ts").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(DOCUMENT_BUCKETS)).cast("int"))
    return merge_deliveries(table_path, rows, "bucket", ["doc_id", "bucket"], ["ingest_ts", "file_name", "line_no"]).drop("bucket")


def answer_requests(index: TfIdfIndex, requests: DataFrame) -> DataFrame:
    """Nearest-document answers ``(query_id, doc_id, votes)`` for a table of requests.

    Documents that cannot be among the nearest are skipped by the block."""
    qw = query_weights(requests, index.vocabulary, index.idf)
    return knn_vote(nearest_documents_by_block(requests, qw, index))


def wiki_knn_search(lines: DataFrame, requests: DataFrame, out_dir: str,
                    size: int = VOCABULARY_SIZE) -> DataFrame:
    """Raw document lines to an index, then every request's answer, saved as text.

    N counts every raw line; lines without the id, url and body markers are dropped.  The
    index is built once, written to the checkpoint folder and reused for all requests.
    Answers are written as ``(doc_id,votes)`` lines to ``out_dir`` (which must not exist)
    and returned.
    """
    index = build_index(lines, parse_documents(lines), size).materialize()
    answers = materialize(answer_requests(index, requests), "answers")
    write_lines(answers, out_dir, tuple_line(F.col("doc_id"), F.col("votes").cast("string")))
    return answers


# Reference SQL (DuckDB): one document row per distinct (file_name, line_no).
INGEST_WIKI_LINES_SQL = """
SELECT DISTINCT file_name, line_no,
       substring(value, instr(value, 'id="') + 4,
                 greatest(instr(value, '" url=') - instr(value, 'id="') - 4, 0)) AS doc_id,
       substring(value, instr(value, '">') + 2,
                 greatest(length(value) - instr(value, '">') - 7, 0)) AS text,
       ingest_ts
FROM wiki_lines
WHERE instr(value, 'id="') > 0 AND instr(value, '" url=') > 0 AND instr(value, '">') > 0
"""

# Reference SQL (DuckDB): the latest revision of every document.
UPSERT_DOCUMENTS_SQL = f"""
SELECT doc_id, text, file_name, line_no, ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id
                               ORDER BY ingest_ts DESC, file_name DESC, line_no DESC) AS r
  FROM ({INGEST_WIKI_LINES_SQL}) d) v
WHERE r = 1
"""
