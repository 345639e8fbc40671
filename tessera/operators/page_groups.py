"""Grouping documents by content without labels: spherical k-means over TF-IDF weights."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.scoring import document_vectors
from tessera.session import materialize

#: Documents from which the first centres are chosen, and how often that is tried.
FIRST_DOCUMENTS, TRIES = 1000, 12
#: Rounds over all documents at most, and the share of moving documents at which they end.
ROUNDS, SETTLED = 60, 0.001


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; rows of zeros stay."""
    length = np.sqrt((rows * rows).sum(axis=1, keepdims=True))
    return rows / np.where(length > 0, length, 1)


def first_centres(sample: np.ndarray, groups: int) -> np.ndarray:
    """The best of several groupings of a sample, each begun with documents far from each other."""
    rng, best = np.random.default_rng(3), (-1.0, np.zeros((groups, sample.shape[1])))
    for _ in range(TRIES if len(sample) else 0):
        centres = sample[[rng.integers(len(sample))]]
        while len(centres) < groups:
            far = np.maximum(1 - (sample @ centres.T).max(axis=1), 1e-12)
            centres = np.vstack([centres, sample[rng.choice(len(sample), p=far / far.sum())]])
        for _ in range(15):
            group = (sample @ centres.T).argmax(axis=1)
            sums = np.zeros_like(centres)
            np.add.at(sums, group, sample)
            centres = np.where(sums.any(axis=1, keepdims=True), unit(sums), centres)
        best = max(best, (float((sample @ centres.T).max(axis=1).sum()), centres), key=lambda b: b[0])
    return best[1]


def page_groups(weights: DataFrame, groups: int = 8) -> DataFrame:
    """``doc_id, group_no, similarity`` of every document in (doc_id, pos, weight), one row per weight or per document.

    ``similarity`` is the cosine between a document and the centre of its group.  Every round is one
    pass in which tasks add up the directions of their own documents; only the centres, ``groups``
    rows as wide as the vocabulary, reach the driver.  Documents whose weights are all 0 have similarity 0.
    """
    spark = weights.sparkSession
    docs = materialize(document_vectors(weights), "document-vectors")
    width = (docs.agg(F.max(F.array_max("pos"))).first()[0] or 0) + 1

    def directions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Positions and values of all documents, and where each one begins."""
        sizes = np.array(batch.column("pos").value_lengths())
        pos, value = np.array(batch.column("pos").flatten()), np.array(batch.column("weight").flatten())
        first = np.cumsum(sizes) - sizes
        length = np.sqrt(np.add.reduceat(value * value, first))
        return pos, value / np.repeat(np.where(length > 0, length, 1), sizes), first

    def step(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, float]:
        """Centres of the groups under ``new``, and the share of documents that ``old`` groups otherwise."""
        shared = spark.sparkContext.broadcast((old, new))

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            before, now = shared.value
            sums, moved = np.zeros_like(now), 0
            for batch in batches:
                if batch.num_rows:
                    pos, value, first = directions(batch)
                    group, other = (np.add.reduceat(value[:, None] * c.T[pos], first).argmax(axis=1) for c in (now, before))
                    moved += int((group != other).sum())
                    np.add.at(sums, (np.repeat(group, np.diff(np.append(first, len(pos)))), pos), value)
            group, pos = np.nonzero(sums)
            yield pa.RecordBatch.from_pydict({"g": pa.array(np.append(group, -1), pa.int64()), "pos": pa.array(np.append(pos, 0), pa.int64()),
                                              "total": pa.array(np.append(sums[group, pos], float(moved)))})

        found = docs.mapInArrow(add, "g long, pos long, total double").groupBy("g", "pos").agg(F.sum("total").alias("total")).toArrow()
        g, pos, total = (np.array(found.column(c)) for c in ("g", "pos", "total"))
        sums = np.zeros_like(new)
        sums[g[g >= 0], pos[g >= 0]] = total[g >= 0]
        return np.where(sums.any(axis=1, keepdims=True), unit(sums), new), float(total[g < 0].sum())

    n = docs.count()
    chosen = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIRST_DOCUMENTS).collect()
    sample = np.zeros((len(chosen), width), dtype=np.float32)
    for k, row in enumerate(chosen):
        sample[k, row["pos"]] = row["weight"]
    old = new = first_centres(unit(sample), groups).astype(np.float64)
    for round_no in range(ROUNDS):
        following, moved = step(old, new)
        old, new = new, following
        if round_no and moved <= SETTLED * n:
            break
    shared = spark.sparkContext.broadcast((old, new))  # groups under the first, whose centres the second are

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pos, value, first = directions(batch)
                group, near = (np.add.reduceat(value[:, None] * c.T[pos], first) for c in shared.value)
                group = group.argmax(axis=1)
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "group_no": pa.array(group.astype(np.int32)),
                                                  "similarity": pa.array(near[np.arange(len(group)), group])})

    return docs.mapInArrow(place, "doc_id string, group_no int, similarity double")
