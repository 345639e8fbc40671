"""Term counts of whole documents, one row each.

A row per (document, term) repeats the document's id and the term for every count, and weights are
wide numbers that hardly compress.  Here a document is one row with its vocabulary positions and
their counts, which takes a few bytes a term to shuffle and store.  Weights follow from the counts
and the IDF, so they are made where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import ascii_runs

OCCURRENCES_PER_TASK = 2_000_000
COUNTS = "doc_id string, pos array<int>, n array<int>"
VECTORS = "doc_id string, pos array<int>, weight array<double>"


def _summed(width: int):
    # Defined inside, so that the function reaches Python workers by value.
    def summed(doc_id: pa.Array, doc: np.ndarray, pos: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        """One row per document with its positions in order, each once."""
        key, at = np.unique(doc * width + pos, return_inverse=True)
        doc, pos = np.divmod(key, width)
        begin = pa.array(np.searchsorted(doc, np.arange(len(doc_id) + 1)), pa.int32())
        total = np.bincount(at, n, len(key))
        return pa.RecordBatch.from_arrays([doc_id, pa.ListArray.from_arrays(begin, pa.array(pos, pa.int32())),
                                           pa.ListArray.from_arrays(begin, pa.array(total.astype(np.int32)))], ["doc_id", "pos", "n"])
    return summed


def by_document(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """``rows`` dealt by document into parts of about ``OCCURRENCES_PER_TASK`` vocabulary terms, which
    bounds a task's memory.  ``vocab`` has the occurrences ``n`` of every term."""
    occurrences = vocab.agg(F.sum("n")).first()[0] or 0
    return rows.repartition(max(2, 1 + occurrences // OCCURRENCES_PER_TASK), "doc_id")


def document_counts(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """``doc_id`` and the arrays ``pos`` and ``n``: how often each vocabulary term occurs in a document.

    Tasks count each text where it is; only counts are shuffled, to add up the rows that share an id.
    Documents without a vocabulary term have no row.
    """
    table = vocab.select("term", "pos").toArrow().combine_chunks()  # at most the vocabulary cap
    known = docs.sparkSession.sparkContext.broadcast((table["term"].to_pylist(), np.array(table["pos"], dtype=np.int64)))
    summed = _summed(table.num_rows + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, pos = pa.array(known.value[0], pa.string()), known.value[1]
        for batch in batches:
            runs = batch.column("runs")
            at = pc.index_in(pc.ascii_lower(runs.flatten()), value_set=terms).fill_null(-1).to_numpy()
            doc = np.repeat(np.arange(batch.num_rows), runs.value_lengths().fill_null(0).to_numpy())
            yield summed(batch.column("doc_id"), doc[at >= 0], pos[at[at >= 0]], np.ones((at >= 0).sum()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pos = batch.column("pos")
            yield summed(batch.column("doc_id"), np.repeat(np.arange(batch.num_rows), pos.value_lengths().to_numpy()),
                         pos.flatten().to_numpy(), batch.column("n").flatten().to_numpy())

    counted = docs.select("doc_id", ascii_runs(F.col("text")).alias("runs")).mapInArrow(count, COUNTS).where(F.size("pos") > 0)
    rows = by_document(counted, vocab).groupBy("doc_id").agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("pos", "n")))
    return rows.mapInArrow(add_up, COUNTS)


def single_weights(counts: DataFrame, idf: DataFrame, vocab: DataFrame) -> DataFrame:
    """``doc_id, pos, term, weight`` of every document and term, in parts of bounded size by document."""
    terms = F.broadcast(idf.join(vocab.select("pos", "term"), "pos"))
    total = F.aggregate("n", F.lit(0).cast("bigint"), lambda a, b: a + b)
    single = by_document(counts, vocab).select("doc_id", total.alias("total"), F.inline(F.arrays_zip("pos", "n")))
    return single.join(terms, "pos").select("doc_id", "pos", "term", (F.col("n") / F.col("total") * F.col("idf")).alias("weight"))


def weight_vectors(counts: DataFrame, idf: DataFrame) -> DataFrame:
    """One row per document with the arrays ``pos`` and ``weight``, made in the tasks that read the counts."""
    table = idf.select("pos", "idf").toArrow()  # at most the vocabulary cap
    by_pos = np.zeros(1 + max(table["pos"].to_pylist(), default=0))
    by_pos[np.array(table["pos"], dtype=np.int64)] = np.array(table["idf"])
    sent = counts.sparkSession.sparkContext.broadcast(by_pos)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pos, n = batch.column("pos"), batch.column("n").flatten().to_numpy()
                sizes = pos.value_lengths().to_numpy()
                begin = np.append(0, np.cumsum(sizes))
                weight = n / np.repeat(np.add.reduceat(n, begin[:-1], dtype=np.int64), sizes) * sent.value[pos.flatten().to_numpy()]
                lists = pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(weight))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pos, lists], ["doc_id", "pos", "weight"])

    return counts.mapInArrow(weigh, VECTORS)
