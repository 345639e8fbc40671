"""Jaccard join of documents on word shingles with signature trees.

Documents whose smallest shingle hashes agree in a band meet in a block.  In crowded blocks every
document is first compared with the most central one that it meets, which joins most of a family
of near copies at a cost in proportion to its size.  Only documents that are not joined yet
are then paired.  A tree stands over the documents of a block: every node holds the union of the
token bitmaps below it and the range of their set sizes.  Pairs of nodes are followed from the root
down and dropped as soon as the largest overlap that they allow is too small, or if all below them
is joined already.  What is left is decided on the whole sets.

A pair with a similarity of 0.8 misses all 20 bands once in 1.7 million times, one of 0.9 once in
200 billion; all later steps are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.hashing import grouped, hash_words, mixed
from tessera.session import materialize

BANDS, ROWS = 20, 3
#: Bits of a document's token bitmap.
BITS = 1024
#: Weight of the documents of one block that a task compares; heavier blocks are cut and their parts
#: paired.  A document weighs 1, and 1 more for every ``HEAVY`` shingles, which bounds a part's bytes.
PART, HEAVY = 1024, 4096
#: Documents that make a block crowded.
CROWD = 8
#: Rows of the table that keeps texts without possible partners out of the last comparison.
FILTER_WORDS = 1 << 20
#: Children of a tree node.
FAN = 8

_factors = np.random.default_rng(11).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[str | None], size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of the distinct shingles of each text; empty without words.

    ASCII letters are lower-cased.  A text with fewer words than a shingle is one shingle.
    """
    salts = mixed(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    for first, after, codes, starts in grouped(texts):
        at, words = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for offset, part in parts_with_offsets(codes):
            begin, hashes = hash_words(part)
            at, words = np.concatenate((at, begin + offset)), np.concatenate((words, hashes))
        edges = np.searchsorted(at, np.append(starts, len(codes)))
        windows = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
        for k in range(size):
            windows += words[k:k + len(windows)] * salts[k]
        windows = mixed(windows)
        for low, high in zip(edges[:-1], edges[1:]):
            if high - low >= size:
                yield np.unique(windows[low:high - size + 1])
            elif high > low:
                yield mixed(np.array([(words[low:high] * salts[:high - low]).sum() + np.uint64(high - low)], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)


def parts_with_offsets(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    from tessera.llm.hashing import parts_of

    offset = 0
    for part in parts_of(codes):
        yield offset, part
        offset += len(part)


def bands_of(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the smallest shingle hashes."""
    lowest = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[start:start + 4096, None] * _factors).min(axis=0))
    salted = mixed(lowest + np.arange(BANDS * ROWS, dtype=np.uint64)).reshape(BANDS, ROWS)
    return mixed(salted.sum(axis=1)).view(np.int64)


def bitmap_of(shingles: np.ndarray) -> bytes:
    bits = np.zeros(BITS, dtype=np.uint8)
    bits[(shingles >> np.uint64(40)) % BITS] = 1
    return np.packbits(bits).tobytes()


def profiles(docs: DataFrame, size: int) -> DataFrame:
    """Set size, digest, bands and bitmap of every document."""
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column("text").to_pylist(), size):
                digest = np.array([shingles.sum(), np.bitwise_xor.reduce(mixed(shingles + np.uint64(1)))], dtype=np.uint64).view(np.int64)
                some = len(shingles) > 0
                rows.append((len(shingles), *digest.tolist(), bands_of(shingles) if some else None, bitmap_of(shingles) if some else None))
            n, x, y, bands, bitmap = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(n, pa.int64()), "x": pa.array(x, pa.int64()),
                "y": pa.array(y, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64())), "bitmap": pa.array(bitmap, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, x long, y long, bands array<long>, bitmap binary")


def tree_pairs(bitmaps: np.ndarray, sizes: np.ndarray, families: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents (i < j) of different families whose bitmaps and sizes allow the similarity."""
    _, family, members = np.unique(families, return_inverse=True, return_counts=True)
    # members of a family lie side by side, so that whole nodes belong to it
    order = np.lexsort((bitmaps[:, 0], sizes, np.where(members[family] > 1, family, -1)))
    bits = np.bitwise_count(bitmaps[order]).sum(axis=1, dtype=np.int64)
    levels = [(bitmaps[order], sizes[order], sizes[order], bits, family[order], family[order])]
    while len(levels[-1][1]) > FAN:
        union, low, high, fewest, first, last = levels[-1]
        at = np.arange(0, len(low), FAN)
        levels.append((np.bitwise_or.reduceat(union, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                       np.minimum.reduceat(fewest, at), np.minimum.reduceat(first, at), np.maximum.reduceat(last, at)))
    left, right = np.triu_indices(len(levels[-1][1]))
    for depth in range(len(levels) - 1, -1, -1):
        union, low, high, fewest, first, last = levels[depth]
        kept = []
        for start in range(0, len(left), 1 << 16):
            a, b = left[start:start + (1 << 16)], right[start:start + (1 << 16)]
            common = np.bitwise_count(union[a] & union[b]).sum(axis=1, dtype=np.int64)
            # each bit of a set that the other side lacks is a shingle outside the overlap
            most = np.minimum(high[a] - np.maximum(fewest[a] - common, 0), high[b] - np.maximum(fewest[b] - common, 0))
            joined = (first[a] == last[a]) & (first[b] == last[b]) & (first[a] == first[b])
            kept.append(start + np.flatnonzero(~joined & ((100 + percent) * most >= percent * (low[a] + low[b]))))
        chosen = np.concatenate(kept) if kept else np.zeros(0, dtype=int)
        left, right = left[chosen], right[chosen]
        if depth:
            below = len(levels[depth - 1][1])
            steps = np.arange(FAN)
            a = np.repeat(left[:, None] * FAN + steps, FAN, axis=1).ravel()
            b = np.tile(right[:, None] * FAN + steps, (1, FAN)).ravel()
            good = (a < below) & (b < below) & (a <= b)
            left, right = a[good], b[good]
    apart = left != right
    i, j = order[left[apart]], order[right[apart]]
    return np.minimum(i, j), np.maximum(i, j)


def by_group(rows: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of the rows that share their keys, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in rows:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        edges = [0, *change.tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[0].as_py() != batch.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for low, high in zip(edges[:-1], edges[1:]):
            held.append(batch.slice(low, high - low))
            if high < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def shared_blocks(sets: DataFrame) -> DataFrame:
    """One row for each document and band in which it meets others, with the size of that block."""
    weight = (1 + F.col("n_shingles") / HEAVY).alias("weight")
    members = sets.select("doc_id", weight, F.posexplode("bands").alias("band", "key"))
    blocks = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    return materialize(members.join(blocks, ["band", "key"]), "shingle-blocks")


def centre_pairs(blocks: DataFrame) -> DataFrame:
    """Every document of a crowded block with the most central document that it meets there.

    The text that a family was copied from shares more blocks, and larger ones, than its copies do,
    as each of them left some blocks by its own edits.
    """
    crowded = blocks.where(F.col("n") >= CROWD)
    standing = crowded.groupBy("doc_id").agg(F.struct(F.sum("n").alias("n"), (-F.col("doc_id")).alias("id")).alias("standing"))
    centres = crowded.join(standing, "doc_id").groupBy("band", "key").agg(F.max("standing").alias("centre"))
    met = crowded.join(centres, ["band", "key"]).groupBy("doc_id").agg(
        F.first("weight").alias("weight"), (-F.max("centre")["id"]).alias("centre")).where("doc_id <> centre")
    parts = met.groupBy("centre").agg(F.ceil(F.sum("weight") / PART).alias("parts"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    cells = met.join(parts, "centre").groupBy("centre", own.alias("own")).agg(F.collect_list("doc_id").alias("others"))
    ids = F.concat(F.array("centre"), "others")
    return cells.select(
        F.xxhash64("centre", "own").alias("cell"), ids.alias("ids"), ids.alias("families"),
        F.transform("others", lambda _: F.lit(0)).alias("a"), F.transform("others", lambda _, i: i + 1).alias("b"))


def possible_pairs(sets: DataFrame, blocks: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs that the signature trees leave, one row for each cell of documents that met.

    ``joined`` holds the component of documents that are joined already.  ``a`` and ``b`` are places
    in ``ids``.  A cell has at most two parts of a block.  Parts of a block's largest family don't
    meet each other.
    """
    members = blocks.select("doc_id", "weight", "band", "key").join(
        joined.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left").withColumn(
        "family", F.coalesce("component", "doc_id"))
    families = members.groupBy("band", "key", "family").agg(F.sum("weight").alias("weight"))
    mixed_blocks = families.groupBy("band", "key").agg(
        F.count("*").alias("n"), F.sum("weight").alias("total"), F.max(F.struct("weight", "family")).alias("largest")).where("n > 1")
    cut = F.col("total") > PART
    inner = F.when(cut, F.ceil(F.col("largest.weight") / PART)).otherwise(F.lit(0)).cast("int")
    outer = F.when(cut, F.ceil((F.col("total") - F.col("largest.weight")) / PART)).otherwise(F.lit(1)).cast("int")
    sized = mixed_blocks.select("band", "key", F.col("largest.family").alias("largest"), inner.alias("inner"), outer.alias("outer"))
    within = (F.col("inner") > 0) & (F.col("family") == F.col("largest"))
    own = F.when(within, F.pmod(F.xxhash64("doc_id"), F.greatest("inner", F.lit(1)))).otherwise(
        F.col("inner") + F.pmod(F.xxhash64("doc_id"), F.col("outer"))).cast("int")
    met = F.sequence(F.when(within, F.col("inner")).otherwise(F.lit(0)), F.col("inner") + F.col("outer") - 1)
    placed = members.join(sized, ["band", "key"]).select("doc_id", "family", "band", "key", own.alias("own"), F.explode(met).alias("other"))
    cells = placed.select("doc_id", "family", "band", "own", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"),
                          F.xxhash64("band", "key", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    full = cells.join(sets.select("doc_id", "n_shingles", "bitmap", "bands"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, ["cell"]):
            n = group.num_rows
            if n < 2:
                continue
            own = group.column("own").to_numpy()
            bitmaps = np.frombuffer(b"".join(group.column("bitmap").to_pylist()), dtype=np.uint64).reshape(n, -1)
            families = group.column("family").to_numpy()
            i, j = tree_pairs(bitmaps, group.column("n_shingles").to_numpy(), families, percent)
            bands = np.array(group.column("bands").combine_chunks().flatten()).reshape(n, -1)
            here = group.column("band")[0].as_py()
            # a pair counts in the first band that it shares; two parts of a block meet only across
            fresh = ~(bands[i, :here] == bands[j, :here]).any(axis=1)
            if group.column("p")[0].as_py() != group.column("q")[0].as_py():
                fresh &= own[i] != own[j]
            i, j = i[fresh], j[fresh]
            if len(i):
                taking_part, place = np.unique(np.concatenate((i, j)), return_inverse=True)
                yield pa.RecordBatch.from_pydict({
                    "cell": group.column("cell").slice(0, 1).combine_chunks(),
                    "ids": pa.array([group.column("doc_id").to_numpy()[taking_part]]), "families": pa.array([families[taking_part]]),
                    "a": pa.array([place[:len(i)].astype(np.int32)]), "b": pa.array([place[len(i):].astype(np.int32)])})

    return full.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        compare, "cell long, ids array<long>, families array<long>, a array<int>, b array<int>")


def find_root(parent: dict[int, int], x: int) -> int:
    while parent.setdefault(x, x) != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def possibly_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id may be among ``ids``, so that few texts reach a later join.

    The ids set bits of a table that has at most ``FILTER_WORDS`` rows, whatever their number.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_WORDS * 64))
    word, bit = F.floor(place / 64), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    words = ids.select(word.alias("_word"), bit.alias("_bit")).groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return docs.join(F.broadcast(words), (word == F.col("_word")) & (F.col("_bits").bitwiseAND(bit) != 0), "left_semi")


def decided(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join the truly similar documents of each cell, decided on whole sets."""
    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch.column("text").to_pylist(), size)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "shingles": pa.array(sets, pa.binary())})

    wanted = pairs.select("cell", F.explode("ids").alias("doc_id"))
    texts = possibly_in(docs.select("doc_id", "text"), wanted)
    sets = wanted.join(texts.mapInArrow(sets_of, "doc_id long, shingles binary"), "doc_id")
    rows = sets.select("cell", "doc_id", "shingles", *[F.lit(None).cast(t).alias(c) for c, t in (
        ("ids", "array<long>"), ("families", "array<long>"), ("a", "array<int>"), ("b", "array<int>"))]).unionAll(pairs.select(
            "cell", F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("binary").alias("shingles"), "ids", "families", "a", "b"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, ["cell"]):
            last = group.num_rows - 1
            sets = {i: np.frombuffer(raw, dtype=np.uint64) for i, raw in zip(
                group.column("doc_id").to_pylist()[:last], group.column("shingles").to_pylist())}
            ids, families, a, b = (group.column(c)[last].as_py() for c in ("ids", "families", "a", "b"))
            parent = dict(zip(families, families)) | dict(zip(ids, families))  # a family's smallest id may be elsewhere
            for i, j in zip(a, b):
                x, y = find_root(parent, ids[i]), find_root(parent, ids[j])
                if x != y:  # ids that are joined already need no further look
                    small, large = sorted((sets[ids[i]], sets[ids[j]]), key=len)
                    place = np.minimum(np.searchsorted(large, small), len(large) - 1)
                    common = int((large[place] == small).sum())
                    if 100 * common >= percent * (len(small) + len(large) - common):
                        parent[max(x, y)] = min(x, y)
            joined = [(x, root) for x in list(parent) if (root := find_root(parent, x)) != x]
            if joined:
                x, root = zip(*joined)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(root, pa.int64())], ["a", "b"])

    # a cell's pairs follow its sets
    return rows.repartition("cell").sortWithinPartitions("cell", F.col("doc_id").asc_nulls_last()).mapInArrow(decide, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links.

    Two documents link when their sets of ``size``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; 80 is the lowest that the bands are laid out for.  Null or blank texts have no shingles and link with nothing.
    Repeated rows get equal results; a row without ``doc_id`` has no component.  Other columns are
    ignored.
    """
    found = materialize(profiles(docs, size), "shingle-profiles")
    same = ["n_shingles", "x", "y"]
    groups = found.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    firsts = found.join(groups.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    blocks = shared_blocks(firsts)
    joined = components(decided(docs, materialize(centre_pairs(blocks), "centre-pairs"), size, percent))
    pairs = materialize(possible_pairs(firsts, blocks, joined, percent), "shingle-pairs")
    roots = components(decided(docs, pairs, size, percent).unionAll(joined.select(F.col("id").alias("a"), F.col("component").alias("b"))))
    groups = groups.join(roots, F.col("first_id") == F.col("id"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    return found.select("doc_id", *same).join(groups, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
