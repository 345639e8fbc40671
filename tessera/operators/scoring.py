"""Scores of requests against documents, computed where the documents are.

Joining the weights of requests and documents gives a row for every pair that shares a term, which
soon outgrows both inputs.  Here a document is one row with its positions and weights.  The
requests are sent to all tasks, a bounded part at a time, and each task multiplies them with blocks
of its own documents.  A search passes on only the best documents of every request.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUEST_ROWS_PER_BROADCAST = 1_000_000
DOCUMENTS_PER_PRODUCT, REQUEST_ROWS_PER_PRODUCT = 512, 2048
PAIRS = "query_id bigint, doc_id string, score double"


def document_vectors(weights: DataFrame) -> DataFrame:
    """One row per document of (doc_id, pos, weight): ``doc_id`` and the arrays ``pos`` and ``weight``.

    Weights that come as such rows stay as they are."""
    if dict(weights.dtypes)["pos"].startswith("array"):
        return weights
    return weights.groupBy("doc_id").agg(F.collect_list("pos").alias("pos"), F.collect_list("weight").alias("weight"))


def _in_parts(qw: DataFrame) -> Iterator[DataFrame]:
    parts = math.ceil(qw.count() / REQUEST_ROWS_PER_BROADCAST)
    for part in range(parts):
        yield qw.where(F.pmod(F.xxhash64("query_id"), F.lit(parts)) == part)


def _products(requests, per_product: int | None = None):
    # Defined inside, so that the functions reach Python workers by value.
    rows_per_product = REQUEST_ROWS_PER_PRODUCT * max(1, DOCUMENTS_PER_PRODUCT // (per_product or DOCUMENTS_PER_PRODUCT))
    per_product = per_product or DOCUMENTS_PER_PRODUCT

    def products(batch: pa.RecordBatch, limit: np.ndarray | None) -> Iterator[tuple]:
        """``(requests, first document, scores, which pairs share a position)`` of each product.

        With ``limit`` the last is left out, as pairs are then chosen by their score.  The highest
        weights of a block bound its scores: requests whose limit it cannot reach skip the block."""
        row, pos, weight = (requests.value[c] for c in ("row", "pos", "weight"))
        known, slot = np.unique(pos, return_inverse=True)
        begins = np.flatnonzero(np.diff(row, prepend=-1))
        cuts = np.append(begins, len(row))
        cuts = cuts[np.unique(np.searchsorted(cuts, np.append(np.arange(0, len(row), rows_per_product), len(row))))]
        sizes = np.array(batch.column("pos").value_lengths())
        ends = np.cumsum(sizes)
        doc_pos, doc_weight = np.array(batch.column("pos").flatten()), np.array(batch.column("weight").flatten())
        for start in range(0, batch.num_rows, per_product):
            n = min(per_product, batch.num_rows - start)
            part = slice(ends[start] - sizes[start], ends[start + n - 1])
            at = np.minimum(np.searchsorted(known, doc_pos[part]), len(known) - 1)
            use = known[at] == doc_pos[part]
            at, doc = at[use], np.repeat(np.arange(n), sizes[start:start + n])[use]
            dense, there = np.zeros((len(known), n)), np.zeros((len(known), n), dtype=bool)
            dense[at, doc], there[at, doc] = doc_weight[part][use], True
            useful = there.any(axis=1)[slot]
            if limit is not None:
                useful &= (np.add.reduceat(dense.max(axis=1)[slot] * weight, begins) >= limit)[row]
            for a, b in zip(cuts[:-1], cuts[1:]):
                hit = a + np.flatnonzero(useful[a:b])
                if len(hit):
                    first = np.flatnonzero(np.diff(row[hit], prepend=-1))
                    terms = np.diff(np.append(first, len(hit)))
                    scores, shared = dense[slot[hit[first]]], there[slot[hit[first]]] if limit is None else None
                    scores *= weight[hit[first], None]
                    for nth in range(1, terms.max()):  # a request's further terms, one at a time
                        more = np.flatnonzero(terms > nth)
                        term = hit[first[more] + nth]
                        further = dense[slot[term]]
                        further *= weight[term, None]
                        scores[more] += further
                        if limit is None:
                            shared[more] |= there[slot[term]]
                    yield row[hit[first]], start, scores, shared
    return products


def _sent(part: DataFrame, limits: dict | None = None):
    """The requests of ``part`` on all executors: their ids, and position and weight by row number.

    Requests with few terms come first, so that those of one product have about as many."""
    table = part.select("query_id", "pos", "weight").toArrow()
    ids, row, terms = np.unique(np.array(table["query_id"]), return_inverse=True, return_counts=True)
    by_terms = np.argsort(terms, kind="stable")
    ids, row = ids[by_terms], np.argsort(by_terms)[row]
    order = np.argsort(row, kind="stable")
    return part.sparkSession.sparkContext.broadcast({
        "ids": ids, "row": row[order], "pos": np.array(table["pos"])[order], "weight": np.array(table["weight"])[order],
        "k": None if limits is None else np.array([limits.get(i, 0) for i in ids.tolist()], dtype=np.int64)})


def pair_scores(qw: DataFrame, vectors: DataFrame) -> DataFrame:
    """``query_id, doc_id, score`` of every request and document that share a position.

    The rows leave the tasks as they are made; none is shuffled."""
    found = None
    for part in _in_parts(qw):
        requests = _sent(part)
        products = _products(requests)

        def score(batches: Iterator[pa.RecordBatch], requests=requests, products=products) -> Iterator[pa.RecordBatch]:
            ids = requests.value["ids"]
            for batch in batches:
                for who, start, scores, shared in products(batch, None):
                    r, d = np.nonzero(shared)
                    yield pa.RecordBatch.from_arrays([pa.array(ids[who[r]]), batch.column("doc_id").take(pa.array(start + d)), pa.array(scores[r, d])],
                                                     ["query_id", "doc_id", "score"])

        rows = vectors.select("doc_id", "pos", "weight").mapInArrow(score, PAIRS)
        found = rows if found is None else found.unionByName(rows)
    return qw.sparkSession.createDataFrame([], PAIRS) if found is None else found


def best_documents(qw: DataFrame, vectors: DataFrame, limits: DataFrame, decimals: int,
                   docs_per_block: int | None = None) -> DataFrame:
    """Scored documents that hold the ``k`` best of every request in ``limits`` (query_id, k).

    Only scores above 0 count.  Each task drops documents that ``k`` others of its own beat, by the
    score rounded to ``decimals`` and then by the smaller doc_id, so ``k`` rows per request and task remain at most.
    Documents are scored in the order of ``vectors``, ``docs_per_block`` at a time.
    """
    found, unit = None, 10.0 ** -decimals
    for part in _in_parts(qw.join(limits.select("query_id"), "query_id", "left_semi")):
        own = limits.join(part.select("query_id").distinct(), "query_id", "left_semi").groupBy("query_id").agg(F.max("k").alias("k")).toArrow()
        requests = _sent(part, dict(zip(own["query_id"].to_pylist(), own["k"].to_pylist())))
        products = _products(requests, docs_per_block)

        def search(batches: Iterator[pa.RecordBatch], requests=requests, products=products) -> Iterator[pa.RecordBatch]:
            ids, k = requests.value["ids"], requests.value["k"]
            limit = np.full(len(ids), np.finfo(float).tiny)  # scores below can't be among the k best
            most = 2 * int(k.sum()) + 100_000

            def leading(who: np.ndarray, rounded: np.ndarray) -> np.ndarray:
                """Which of the ordered scores are the k best of their request; those that have k get a higher limit."""
                first = np.flatnonzero(np.diff(who, prepend=-1))
                place = np.arange(len(who)) - np.repeat(first, np.diff(np.append(first, len(who))))
                last = place == k[who] - 1
                limit[who[last]] = np.maximum(limit[who[last]], rounded[last] - unit)
                return place < k[who]

            def best(pending: list[tuple]) -> tuple:
                who, doc, score = (np.concatenate(x) for x in zip(*pending))
                rounded = np.round(score, decimals)
                order = np.lexsort((doc, -rounded, who))
                order = order[leading(who[order], rounded[order])]
                return who[order], doc[order], score[order]

            def merged(found: list[pa.Table]) -> pa.Table:
                """The k best of each request over several batches, whose documents are told apart by their ids."""
                table = pa.concat_tables(found)
                table = table.append_column("rounded", pa.array(np.round(np.array(table["score"]), decimals)))
                table = table.take(pc.sort_indices(table, [("who", "ascending"), ("rounded", "descending"), ("doc_id", "ascending")]))
                return table.filter(pa.array(leading(np.array(table["who"]), np.array(table["rounded"])))).drop_columns("rounded")

            found = None
            for batch in batches:
                if not batch.num_rows:
                    continue
                by_id = np.array(pc.array_sort_indices(batch.column("doc_id")))
                place = np.argsort(by_id)  # documents are told apart by their place in the order of ids
                pending, size = [], 0
                for who, start, scores, _ in products(batch, limit):
                    many = np.flatnonzero((scores >= limit[who, None]).sum(axis=1) > k[who])
                    if len(many):  # more than k: the k-th of them is a limit
                        ordered = np.sort(scores[many], axis=1)
                        kth = ordered[np.arange(len(many)), scores.shape[1] - k[who[many]]]
                        limit[who[many]] = np.maximum(limit[who[many]], kth - unit)
                    r, d = np.nonzero(scores >= limit[who, None])
                    pending.append((who[r], place[start + d], scores[r, d]))
                    size += len(r)
                    if size > most:
                        pending = [best(pending)]
                        size = len(pending[0][0])
                        most = max(most, 2 * size)
                if size:
                    who, doc, score = best(pending)
                    fresh = pa.table({"who": who, "doc_id": batch.column("doc_id").take(pa.array(by_id[doc])), "score": score})
                    found = fresh if found is None else merged([found, fresh])
            for batch in [] if found is None else found.to_batches(max_chunksize=100_000):
                yield pa.RecordBatch.from_arrays([pa.array(ids[np.array(batch.column("who"))]), batch.column("doc_id"), batch.column("score")],
                                                 ["query_id", "doc_id", "score"])

        rows = vectors.select("doc_id", "pos", "weight").mapInArrow(search, PAIRS)
        found = rows if found is None else found.unionByName(rows)
    return qw.sparkSession.createDataFrame([], PAIRS) if found is None else found
