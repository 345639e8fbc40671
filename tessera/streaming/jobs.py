"""Streaming versions of the ingest, word-count, ranking and search jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import space_tokens
from tessera.operators.search import (
    TfIdfIndex,
    add_up_counts,
    doc_term_counts,
    in_text_parts,
    index_from_counts,
    tokenize_documents,
)
from tessera.operators.trips import clean_trips, rankings_from_sums, ranking_contributions
from tessera.plans.search_jobs import answer_requests
from tessera.plans.trip_jobs import ingest_trip_lines
from tessera.session import materialize, temporary_tables
from tessera.sources.documents import parse_documents
from tessera.sources.lines import number_lines, with_places
from tessera.sources.trips import parse_trips


def read_text_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of text files as they land in ``path``, blank lines included, oldest files first.

    Every batch holds whole files; ``number_lines`` turns it into a table of numbered lines."""
    return with_places(spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch).load(path))


def stream_trip_files(files: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Load trip files into the typed trip table as they land, from ``read_text_stream``.

    A batch that is replayed after a failure numbers its lines as before, so nothing is added twice.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_trip_lines(number_lines(batch), table_path, rejects_path)

    return _start(files.writeStream.foreachBatch(load_batch), checkpoint, available_now)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_ingest_trip_lines(lines: DataFrame, table_path: str, rejects_path: str,
                             checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Load trip lines into the typed trip table as they arrive.

    Every micro-batch runs the batch ingest, which skips (file_name, line_no) keys already
    in the table; a batch replayed after a failure therefore adds nothing twice, and the
    checkpoint makes sure no batch is skipped.
    """
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_trip_lines(batch, table_path, rejects_path)

    return _start(lines.writeStream.foreachBatch(load_batch), checkpoint, available_now)


def stream_word_count(lines: DataFrame, out_path: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    """Running count of every space-separated token; the full table is rewritten after each
    batch.  Counts are streaming aggregation state kept in the checkpoint."""
    counts = (lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def stream_trip_rankings(lines: DataFrame, out_path: str, checkpoint: str, n: int = 10,
                         available_now: bool = False) -> StreamingQuery:
    """The three trip rankings kept current as trip lines arrive.

    One stateful aggregation holds the sums per (medallion, driver) pair, per driver and per
    pickup hour; after each batch the rankings are recomputed from that state and rewritten.
    Every arriving row counts once per occurrence, as in the batch job.
    """
    sums = (ranking_contributions(clean_trips(parse_trips(lines)))
            .groupBy("g", "k1", "k2").agg(F.sum("num").alias("num"), F.sum("den").alias("den")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        rankings_from_sums(batch, n).write.mode("overwrite").parquet(out_path)

    writer = sums.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def stream_search_queries(index: TfIdfIndex, requests: DataFrame, out_path: str,
                          checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Answer search requests as they arrive against an index built once.

    Each batch's answers go to ``<out_path>/batch=<id>``, overwritten if the batch is
    replayed, so every request is answered exactly once across restarts.
    """
    def answer(batch: DataFrame, batch_id: int) -> None:
        (answer_requests(index, batch).write.mode("overwrite")
         .parquet(f"{out_path.rstrip('/')}/batch={batch_id}"))

    return _start(requests.writeStream.foreachBatch(answer), checkpoint, available_now)


def incremental_index(lines: DataFrame, out_path: str, checkpoint: str, size: int = 20000,
                      available_now: bool = False) -> StreamingQuery:
    """Keep a TF-IDF index current as document lines arrive.

    Every batch is counted once: its occurrences per (doc_id, term), and its number of lines as the
    row with NULL doc_id and term, go to ``<checkpoint>/term-counts/batch=<id>``, overwritten if the
    batch is replayed.  Then the vocabulary, N, IDF and weights are recomputed from these counts
    and the index table is rewritten, so it always equals the batch index over every line
    received so far.
    """
    counts_path = f"{checkpoint.rstrip('/')}/term-counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = doc_term_counts(tokenize_documents(in_text_parts(parse_documents(batch, keep=()))))
        n_lines = batch.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(None).cast("string").alias("doc_id"), F.lit(None).cast("string").alias("term"), "n")
        fresh.unionByName(n_lines).write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")
        stored = spark.read.schema(fresh.schema).parquet(counts_path)
        n_docs = stored.where(F.col("term").isNull()).agg(F.sum("n").alias("n_docs"))
        with temporary_tables(spark):
            counts = materialize(add_up_counts(stored.where(F.col("term").isNotNull())), "doc-term-counts")
            index = index_from_counts(counts, n_docs, size, write_small_tables=True)
            index.weights.write.mode("overwrite").parquet(out_path)

    return _start(lines.writeStream.foreachBatch(publish), checkpoint, available_now)
