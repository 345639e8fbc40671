"""Near-duplicate vectors by learned binary codes.

Iterative quantisation turns the principal axes of a sample so that the signs of the turned
coordinates lose as little as possible.  The sign codes are cut into pieces, one hash table
each; vectors meet where a piece differs in at most one bit.  What meets is compared by the
cosine of the original vectors.

Pieces grow wider with the logarithm of the number of vectors, so a bucket holds as many unrelated
ones in a large table as in a small one.  Wider pieces agree less often, so there are more of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.session import materialize

#: Vectors of a length at most that its rotation is learned from; all are indexed.
LEARNING_VECTORS = 20_000
ITERATIONS = 30
NARROWEST, WIDEST = 16, 32
#: Share of the pairs at a cosine of 0.95 that may differ in two or more bits of every piece, were bits independent.
MISSED = 0.06
#: Share of differing bits beyond which codes are not compared: at a cosine of 0.95 a tenth differs on average.
MOST_APART = 20 / 64


@dataclass(frozen=True)
class Layout:
    """Bits of a piece and number of pieces; a 64-bit word of a code holds as many whole pieces as fit."""

    width: int
    pieces: int

    @property
    def in_word(self) -> int:
        return 64 // self.width

    @property
    def words(self) -> int:
        return -(-self.pieces // self.in_word)

    @property
    def bits(self) -> int:
        return self.width * self.pieces


def layout_for(vectors: int) -> Layout:
    """Pieces with about one value for each of the vectors, and as many of them as keep the share missed."""
    width = min(max(math.ceil(math.log2(max(vectors, 1))), NARROWEST), WIDEST)
    apart = math.acos(0.95) / math.pi
    meets = (1 - apart) ** width + width * apart * (1 - apart) ** (width - 1)
    return Layout(width, round(math.log(MISSED) / math.log(1 - meets)))


def learn_rotation(sample: np.ndarray, n_bits: int) -> np.ndarray:
    """Matrix whose products' signs are balanced binary codes of unit vectors."""
    rng = np.random.default_rng(5)
    dimensions = sample.shape[1]
    _, axes = np.linalg.eigh(sample.T @ sample)
    axes = axes[:, ::-1][:, :n_bits]
    if dimensions < n_bits:  # more bits than axes: further random directions
        axes = np.hstack([axes, rng.normal(size=(dimensions, n_bits - dimensions))])
    projected = sample @ axes
    turn = np.linalg.qr(rng.normal(size=(n_bits, n_bits)))[0]
    for _ in range(ITERATIONS):
        left, _, right = np.linalg.svd(np.sign(projected @ turn).T @ projected)
        turn = right.T @ left.T
    return axes @ turn


def valid(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components that are not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def codes_of(vectors: DataFrame, rotations: dict[int, np.ndarray], layout: Layout) -> DataFrame:
    """Sign codes of the vectors (vec_id, vector) under the rotation for their length, in columns word0, word1, ..."""
    shared = vectors.sparkSession.sparkContext.broadcast(rotations)
    words, in_word, width = layout.words, layout.in_word, layout.width

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                values = np.array(part.column("vector").flatten()).reshape(part.num_rows, -1)
                signs = values @ shared.value[int(length)] > 0
                bits = np.zeros((part.num_rows, words, 64), dtype=bool)
                for word in range(words):
                    own = signs[:, word * in_word * width:(word + 1) * in_word * width]
                    bits[:, word, :own.shape[1]] = own
                codes = np.packbits(bits, axis=2, bitorder="little").view(np.int64)[:, :, 0]
                yield pa.RecordBatch.from_pydict({"vec_id": part.column("vec_id"), "length": part.column("length")} | {
                    f"word{k}": pa.array(np.ascontiguousarray(codes[:, k])) for k in range(words)})

    return vectors.select("vec_id", F.size("vector").alias("length"), "vector").mapInArrow(
        encode, "vec_id long, length int, " + ", ".join(f"word{k} long" for k in range(words)))


def candidates(codes: DataFrame, layout: Layout) -> DataFrame:
    """Pairs (a < b) of one length whose codes have a piece that differs in at most one bit; each pair once."""
    words = [f"word{k}" for k in range(layout.words)]

    def piece(word_of: list[Column], k: int) -> Column:
        return F.shiftrightunsigned(word_of[k // layout.in_word], k % layout.in_word * layout.width).bitwiseAND(F.lit((1 << layout.width) - 1))

    flips = F.array(*[F.lit(x).cast("long") for x in (0, *(1 << k for k in range(layout.width)))])
    keys = F.array(*[piece([F.col(w) for w in words], k) for k in range(layout.pieces)])
    stored = codes.select("vec_id", "length", *words, F.posexplode(keys).alias("k", "key"))
    asked = stored.select(F.col("vec_id").alias("b"), "length", *words, "k", "key", F.explode(flips).alias("flip")).select(
        "b", "length", *words, "k", F.col("key").bitwiseXOR(F.col("flip")).alias("key"))
    apart = [F.col(f"s.{w}").bitwiseXOR(F.col(f"q.{w}")) for w in words]
    n_apart, fresh = F.lit(0), F.lit(True)
    for word in apart:
        n_apart = n_apart + F.bit_count(word)
    for k in range(layout.pieces - 1):
        fresh = fresh & ((F.col("s.k") <= k) | (F.bit_count(piece(apart, k)) > 1))
    met = (F.col("s.length") == F.col("q.length")) & (F.col("s.k") == F.col("q.k")) & (F.col("s.key") == F.col("q.key")) & (F.col("vec_id") < F.col("b"))
    return stored.alias("s").join(asked.alias("q"), met & (n_apart <= int(MOST_APART * layout.bits)) & fresh).select(
        F.col("vec_id").alias("a"), "b")


def near_duplicates(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding).

    Vectors of one length link at a cosine of at least ``cosine``.  Null, zero and unfinished
    vectors link with nothing.  Equal vectors are compared once and
    count as each other's links.  ``vec_id`` must be unique; other columns are ignored.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where(valid(F.col("vector")))
    lengths = [row["n"] for row in usable.select(F.size("vector").alias("n")).distinct().orderBy("n").collect()]
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    # squares of very large or small components would leave the range of doubles
    largest = F.array_max(F.transform("vector", F.abs))
    scaled = usable.withColumn("largest", largest).withColumn("vector", F.transform("vector", lambda x: x / F.col("largest")))
    unit = scaled.withColumn("norm", norm(F.col("vector"))).select(
        "vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))
    unit = materialize(unit, "unit-vectors")
    copies = materialize(unit.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n_copies")), "vector-copies")
    layout, rotations = layout_for(copies.count()), {}
    for length in lengths:
        sample = unit.where(F.size("vector") == length).orderBy(F.xxhash64("vec_id")).limit(LEARNING_VECTORS).select("vector").toArrow()
        rotations[length] = learn_rotation(np.array(sample.column("vector").combine_chunks().flatten()).reshape(-1, length), layout.bits)
    firsts = copies.select(F.col("first_id").alias("vec_id"), "vector", "n_copies")
    pairs = candidates(materialize(codes_of(firsts, rotations, layout), "vector-codes"), layout)
    left, right = (firsts.select(F.col("vec_id").alias(i), F.col("vector").alias(f"v{i}"), F.col("n_copies").alias(f"n{i}")) for i in "ab")
    product = F.aggregate(F.zip_with("va", "vb", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = materialize(pairs.join(left, "a").join(right, "b").where(product >= cosine).select("a", "b", "na", "nb"), "vector-links")
    near = links.select(F.col("a").alias("first_id"), F.col("nb").alias("n")).unionAll(
        links.select(F.col("b").alias("first_id"), F.col("na").alias("n"))).groupBy("first_id").agg(F.sum("n").alias("n_near"))
    groups = copies.join(near, "first_id", "left").join(
        components(links).withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "vector", (F.coalesce("n_near", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))
    found = unit.join(groups, "vector").select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
