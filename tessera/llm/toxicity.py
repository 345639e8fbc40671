"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and word beginnings.  Besides a weight, each has a short vector; the product of
two vectors is the weight of seeing both terms in one text, so an insult counts differently
beside the mention of a group than alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.hashing import TERMS, grouped, hash_words

#: Labelled texts that the model is fitted on at most, chosen by the hash of their id.
TRAINING_TEXTS = 20_000
#: Every term falls into one of so many buckets, so the model's size does not grow with the corpus.
BUCKETS = 1 << 18
FACTORS = 8
PREFIXES = (4, 5)
THRESHOLD = 0.7
#: Texts per gradient step, passes over the training texts, and the steps made at least.
STEP_TEXTS, PASSES, MIN_STEPS = 256, 6, 300


def sums(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of the values between neighbouring edges; zero where there are none."""
    total = np.zeros((len(edges) - 1, *values.shape[1:]), dtype=np.float32)
    filled = edges[1:] > edges[:-1]
    if filled.any():
        total[filled] = np.add.reduceat(values, edges[:-1][filled], axis=0)
    return total


@dataclass
class Model:
    bias: float
    weights: np.ndarray  # one for each bucket
    vectors: np.ndarray  # buckets by factors

    def score(self, edges: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the label, and sum of the vectors, of texts given by their buckets."""
        vectors = self.vectors[buckets]
        product = sums(vectors, edges)
        pairs = 0.5 * ((product ** 2).sum(axis=1) - sums((vectors ** 2).sum(axis=1), edges))
        return 1 / (1 + np.exp(-np.clip(self.bias + sums(self.weights[buckets], edges) + pairs, -30, 30))), product


def text_terms(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Batches of texts: first and next index, the text of each term, and the terms."""
    for first, after, codes, starts in grouped(texts):
        at, *hashes = hash_words(codes, TERMS, PREFIXES)
        owner = np.searchsorted(starts, at, side="right") - 1
        # a beginning is another term than a word spelled the same
        terms = [h ^ np.uint64(k) for k, h in enumerate(hashes)]
        yield first, after, np.tile(owner, len(terms)), np.concatenate(terms)


def text_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batches of texts, in order: where each text's buckets begin and end, and the distinct buckets."""
    for first, after, owner, terms in text_terms(texts):
        pairs = np.unique(owner.astype(np.int64) * BUCKETS + (terms % np.uint64(BUCKETS)).astype(np.int64))
        yield np.searchsorted(pairs, np.arange(after - first + 1) * BUCKETS), (pairs % BUCKETS).astype(np.int32)


def fit_machine(edges: np.ndarray, buckets: np.ndarray, label: np.ndarray, rate: float = 1.0, sparsity: float = 10.0,
                vector_rate: float = 0.002, decay: float = 1e-3) -> Model:
    """Fit bias, weights and vectors to the labels of texts given by their buckets.

    Weights follow the regularised leader: one stays at zero until the slopes of its bucket add up
    to more than ``sparsity``, so the many rare terms do not learn single texts by heart.
    """
    rng, share = np.random.default_rng(3), label.mean()
    model = Model(float(np.log((share + 1e-3) / (1 - share + 1e-3))), np.zeros(BUCKETS, dtype=np.float32),
                  rng.normal(0, 1e-3, (BUCKETS, FACTORS)).astype(np.float32))
    steps = []
    for start in range(0, len(label), STEP_TEXTS):
        own = edges[start:start + STEP_TEXTS + 1]
        part = buckets[own[0]:own[-1]]
        order = np.argsort(part, kind="stable")
        distinct, begin = np.unique(part[order], return_index=True)
        owner = np.repeat(np.arange(len(own) - 1, dtype=np.int16), np.diff(own))[order]
        steps.append((own - own[0], part, label[start:start + STEP_TEXTS], distinct, np.append(begin, len(part)), owner))
    lead, squares = np.zeros(BUCKETS, dtype=np.float32), np.zeros(BUCKETS, dtype=np.float32)
    vector_squares, bias_squares = np.ones(BUCKETS, dtype=np.float32), 1.0
    for _ in range(max(PASSES, -(-MIN_STEPS // len(steps)))):
        for own, part, wanted, distinct, begin, owner in steps:
            found, product = model.score(own, part)
            error = (found - wanted).astype(np.float32)
            slope = sums(error[owner], begin)
            vectors = model.vectors[distinct]
            turn = sums((error[:, None] * product)[owner], begin) - slope[:, None] * vectors + decay * vectors
            before = squares[distinct]
            after = before + slope ** 2
            lead[distinct] += slope - (np.sqrt(after) - np.sqrt(before)) / rate * model.weights[distinct]
            squares[distinct] = after
            pull = lead[distinct]
            model.weights[distinct] = -np.sign(pull) * np.maximum(np.abs(pull) - sparsity, 0) * rate / (1 + np.sqrt(after))
            vector_squares[distinct] += (turn ** 2).mean(axis=1)
            model.vectors[distinct] = vectors - vector_rate * turn / np.sqrt(vector_squares[distinct])[:, None]
            bias_squares += float(error.sum()) ** 2
            model.bias -= rate * float(error.sum()) / bias_squares ** 0.5
    return model


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on documents (doc_id, text) and labels (doc_id, label 0 or 1).

    Null labels and null texts are ignored.  At most ``TRAINING_TEXTS`` labelled texts are used,
    with all of their terms; without any toxic one the model gives every text the same low score.
    The driver holds a few bytes for each distinct term of each training text.
    """
    chosen = labels.where("label is not null").groupBy("doc_id").agg(F.max("label").cast("int").alias("label")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS)
    # at most TRAINING_TEXTS pairs of numbers
    labelled = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select(
        F.xxhash64("text").alias("place"), "text", "label")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for edges, buckets in text_buckets(batch.column("text").to_pylist()):
                part = batch.slice(first, len(edges) - 1)
                first += len(edges) - 1
                yield pa.RecordBatch.from_pydict({"place": part.column("place"), "label": part.column("label"), "buckets":
                                                  pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(buckets))})

    # the same order, and so the same model, however the texts are stored
    seen = labelled.mapInArrow(rows, "place long, label int, buckets array<int>").toArrow().sort_by(
        [("place", "ascending"), ("label", "ascending")])
    label = seen.column("label").to_numpy().astype(np.float32)
    if not label.any():
        return Model(-6.0, np.zeros(BUCKETS, dtype=np.float32), np.zeros((BUCKETS, FACTORS), dtype=np.float32))
    lists = seen.column("buckets")
    edges = np.concatenate(([0], np.cumsum(np.concatenate([c.value_lengths().to_numpy() for c in lists.chunks]), dtype=np.int64)))
    return fit_machine(edges, np.concatenate([c.flatten().to_numpy() for c in lists.chunks]), label)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) from the whole text.

    A null or empty text gets the score of a text without terms.  Earlier columns of these names are replaced.
    """
    kept = docs.drop("score", "predicted")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([shared.value.score(*part)[0] for part in text_buckets(
                batch.column(text).to_pylist())] or [np.zeros(0)]).astype(np.float64)
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {
                "score": pa.array(found), "predicted": pa.array((found >= THRESHOLD).astype(np.int32))})

    return kept.mapInArrow(scores, kept.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)
