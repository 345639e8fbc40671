"""Alignment of the tokens of two tokenizers by inverted pair bitmaps.

Two tokenizers cut the same text at different places.  Where both cut, a group of tokens ends, and
all tokens of a group are linked with each other.  For every linked pair of token ids an inverted
list says which documents hold it: a compressed bitmap over a chunk of documents, OR-merged from
all places where the pair occurs, with further bit planes for how often it occurs in each.
Counting bits gives the documents and links of each pair; the lists then carry every pair's
score back to their documents, so rows of (document, pair) are never shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.bpe import byte_alphabet
from tessera.llm.shingle_join import by_group
from tessera.session import materialize

#: A chunk is closed at either limit; a longer text is a chunk of its own.
CHUNK_DOCUMENTS, CHUNK_CHARACTERS = 4096, 4 << 20
BITMAP_BYTES = CHUNK_DOCUMENTS // 8
#: Links expanded together; a single group is never cut.
LINKS_TOGETHER = 4 << 20

#: How byte-level vocabularies of this family split a text before merging.
SPLITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that overflows the stack of the faster encoder.
LONG_GAP = re.compile(r"\s{5000}")

DOCUMENT = "place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
#: Lists of pairs share the column ``n_links``.
PAIR = "a int, b int, n_docs int, members binary, planes binary"

_aligners: dict[int, "Aligner"] = {}


class Aligner:
    """Both tokenizers and the bytes of their tokens; one instance serves a worker."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        spec, alphabet = json.loads(byte_tokenizer), byte_alphabet()
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(alphabet[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_str(byte_tokenizer)
        self.whole.encode_special_tokens = True
        self.whole.no_truncation()
        self.whole.no_padding()
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes_a[i] = token
        shown = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(shown)]
        self.lengths_a, self.lengths_b = (np.array(list(map(len, t)), dtype=np.int64) for t in (self.bytes_a, self.bytes_b))
        self.size = max(len(self.bytes_a), len(self.bytes_b))
        # an id as text with each of the signs that can follow it
        self.written = [f"{i}{sign}" for sign in ",|;" for i in range(self.size)]

    def encode(self, text: str | None) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none where their bytes do not give the text after a space."""
        if not text:
            return [], []
        spaced = " " + text
        a = self.whole.encode(spaced, add_special_tokens=False).ids if LONG_GAP.search(text) else self.fast.encode_ordinary(spaced)
        b, want = self.pieces.encode(text), spaced.encode()
        same = b"".join(map(self.bytes_a.__getitem__, a)) == want and b"".join(map(self.bytes_b.__getitem__, b)) == want
        return (a, b) if same else ([], [])

    def align(self, texts: list[str | None]) -> "Alignment":
        return Alignment(self, [self.encode(text) for text in texts])


class Alignment:
    """The groups and links of some texts, as arrays over all of their tokens."""

    def __init__(self, aligner: Aligner, encoded: list[tuple[list[int], list[int]]]):
        self.aligner, n = aligner, len(encoded)
        self.n_a, self.n_b = (np.array([len(e[side]) for e in encoded], dtype=np.int64) for side in (0, 1))
        self.a, self.b = (np.array([i for e in encoded for i in e[side]], dtype=np.int64) for side in (0, 1))
        ends_a, ends_b = np.cumsum(aligner.lengths_a[self.a]), np.cumsum(aligner.lengths_b[self.b])
        # both sides of a text have the same bytes, so every text ends a group
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        self.group_a, self.group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        groups = np.arange(len(shared))
        self.first_a, self.first_b = np.searchsorted(self.group_a, groups), np.searchsorted(self.group_b, groups)
        self.document = np.repeat(np.arange(n), self.n_a)[self.first_a]
        self.n_groups = np.bincount(self.document, minlength=n)

    def written_groups(self) -> Iterator[str]:
        """``a1,a2|b1;a3|b2,b3`` for each text."""
        size, a, b = self.aligner.size, self.group_a, self.group_b
        codes = np.zeros(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + self.first_b[a]] = self.a + size * np.append(a[1:] != a[:-1], True)[:len(a)]
        after_a = np.append(self.first_a, len(a))[b + 1]
        codes[np.arange(len(b)) + after_a] = self.b + 2 * size * np.append(b[1:] != b[:-1], True)[:len(b)]
        edges = np.concatenate(([0], np.cumsum(self.n_a + self.n_b)))
        for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield "".join(map(self.aligner.written.__getitem__, codes[low:high].tolist()))[:-1]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct (pair, text) ascending: pair as ``a * size + b``, text, and number of links."""
        size = self.aligner.size
        (group_a, a, times_a), (group_b, b, times_b) = (self.distinct(g, ids) for g, ids in ((self.group_a, self.a), (self.group_b, self.b)))
        first_b = np.searchsorted(group_b, np.arange(len(self.document) + 1))
        partners = np.diff(first_b)[group_a]
        total = np.cumsum(partners)
        kept = []
        start = 0
        while start < len(a):
            stop = max(int(np.searchsorted(total, (total[start - 1] if start else 0) + LINKS_TOGETHER)), start + 1)
            some = partners[start:stop]
            left = np.repeat(np.arange(start, stop), some)
            right = np.arange(len(left)) - np.repeat(np.cumsum(some) - some, some) + first_b[group_a[left]]
            key = (a[left] * size + b[right]) * CHUNK_DOCUMENTS + self.document[group_a[left]]
            kept.append(self.summed(key, times_a[left] * times_b[right]))
            start = stop
        if not kept:
            return (np.zeros(0, dtype=np.int64),) * 3
        key, times = kept[0] if len(kept) == 1 else self.summed(*map(np.concatenate, zip(*kept)))
        return key // CHUNK_DOCUMENTS, key % CHUNK_DOCUMENTS, times

    def distinct(self, group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different ids of each group and how often they occur in it."""
        keys, times = self.summed(group * self.aligner.size + ids, np.ones(len(ids), dtype=np.int64))
        return keys // self.aligner.size, keys % self.aligner.size, times

    @staticmethod
    def summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys ascending with the sums of their ``times``."""
        if not len(keys):
            return keys, times
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        return keys[first], np.add.reduceat(times[order], first)


def inverted(pair: np.ndarray, text: np.ndarray, times: np.ndarray, size: int) -> pa.RecordBatch:
    """One list per pair from ``Alignment.links``.

    ``members`` holds the texts as 16-bit numbers or, once that is shorter, as a bitmap.  Plane k
    of ``planes`` has a bit for each member, set where bit k of its links less one is set.
    """
    first = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(pair) else np.zeros(0, dtype=np.int64)
    ends = np.append(first, len(pair))[1:]
    numbers, counts = text.astype("<u2").tobytes(), ends - first
    members = [numbers[2 * low:2 * high] for low, high in zip(first.tolist(), ends.tolist())]
    for k in np.flatnonzero(2 * counts > BITMAP_BYTES).tolist():
        bits = np.zeros(CHUNK_DOCUMENTS, dtype=np.uint8)
        bits[text[first[k]:ends[k]]] = 1
        members[k] = np.packbits(bits, bitorder="little").tobytes()
    planes = [b""] * len(first)
    most = np.maximum.reduceat(times, first) if len(first) else first
    for k in np.flatnonzero(most > 1).tolist():
        above, width = times[first[k]:ends[k]] - 1, int(most[k] - 1).bit_length()
        planes[k] = np.packbits((above >> np.arange(width)[:, None]) & 1, axis=1, bitorder="little").tobytes()
    return pa.RecordBatch.from_pydict({
        "a": pa.array((pair[first] // size).astype(np.int32)), "b": pa.array((pair[first] % size).astype(np.int32)),
        "n_docs": pa.array(counts.astype(np.int32)), "n_links": pa.array(np.add.reduceat(times, first) if len(first) else first),
        "members": pa.array(members, pa.binary()), "planes": pa.array(planes, pa.binary())})


def members_of(n: int, members: bytes, planes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Texts of a list and the links of each; undoes ``inverted``."""
    if 2 * n > BITMAP_BYTES:
        text = np.flatnonzero(np.unpackbits(np.frombuffer(members, dtype=np.uint8), bitorder="little"))
    else:
        text = np.frombuffer(members, dtype="<u2").astype(np.int64)
    times = np.ones(n, dtype=np.int64)
    if planes:
        rows = np.frombuffer(planes, dtype=np.uint8).reshape(-1, -(-n // 8))
        bits = np.unpackbits(rows, axis=1, count=n, bitorder="little").astype(np.int64)
        times += (bits << np.arange(len(bits))[:, None]).sum(axis=0)
    return text, times


def aligner_for(byte_tokenizer: str, piece_model: bytes) -> Aligner:
    """The worker's aligner for these tokenizers, made on first use."""
    key = hash((byte_tokenizer, piece_model))
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(byte_tokenizer, piece_model)
    return _aligners[key]


def filled(batch: dict, schema: pa.Schema, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([batch.get(f.name, pa.nulls(n, f.type)) for f in schema], schema=schema)


def inverted_lists(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Rows of documents and rows of pairs, told apart by ``a``, which is null for documents.

    ``chunk`` and ``place`` say where a document is in the lists of its chunk.
    """
    shared = docs.sparkSession.sparkContext.broadcast((byte_tokenizer, piece_model))
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    columns = f"chunk long, {DOCUMENT}, {PAIR}"
    fields = [(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))]

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, aligner = pa.schema(fields), aligner_for(*shared.value)
        ids, texts, held, chunk = [], [], 0, TaskContext.get().partitionId() << 32

        def closed() -> Iterator[pa.RecordBatch]:
            found, n = aligner.align(texts), len(texts)
            pair, text, times = found.links()
            digests = [sha256(g.encode()).hexdigest() if g else "" for g in found.written_groups()]
            n_links = np.zeros(n, dtype=np.int64)
            np.add.at(n_links, text, times)
            yield filled({"chunk": pa.array([chunk] * n, pa.int64()), "place": pa.array(range(n), pa.int32()), "doc_id": pa.array(ids, pa.int64()),
                          "n_a": pa.array(found.n_a), "n_b": pa.array(found.n_b), "n_groups": pa.array(found.n_groups.astype(np.int64)),
                          "n_links": pa.array(n_links), "groups_sha256": pa.array(digests, pa.string())}, schema, n)
            lists = inverted(pair, text, times, aligner.size)
            yield filled({"chunk": pa.array([chunk] * lists.num_rows, pa.int64())} | dict(zip(lists.schema.names, lists.columns)),
                         schema, lists.num_rows)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                size = len(text or "")
                if texts and (len(texts) == CHUNK_DOCUMENTS or held + size > CHUNK_CHARACTERS):
                    yield from closed()
                    ids, texts, held, chunk = [], [], 0, chunk + 1
                ids.append(doc_id)
                texts.append(text)
                held += size
        if texts:
            yield from closed()

    return materialize(docs.select("doc_id", "text").mapInArrow(invert, columns), "pair-lists")


def pair_counts(lists: DataFrame) -> DataFrame:
    """Documents and links of every pair (a, b), and ``best``: no partner of ``a`` is in more documents."""
    counts = lists.where("a is not null").groupBy("a", "b").agg(F.sum("n_docs").cast("long").alias("count"), F.sum("n_links").alias("links"))
    # an id has at most as many partners as the other vocabulary has tokens
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def align_documents(docs: DataFrame, byte_tokenizer: str, piece_model: bytes) -> DataFrame:
    """Token, group and link counts of every document, and how common its links are.

    ``byte_tokenizer`` is the JSON of a byte-level tokenizer, which gets each text after a space, and
    ``piece_model`` a model of pieces that adds the space itself.  ``count_sum`` adds up, over the
    document's links, the number of documents that hold the same pair; ``n_best`` counts the links
    that are in the most documents among all pairs of their first token.  Null and empty texts, and
    those that a tokenizer does not give back unchanged, have zeros and an empty digest.  Repeated
    rows count as documents of their own; other columns are ignored.
    """
    lists = inverted_lists(docs, byte_tokenizer, piece_model)
    scored = lists.where("a is not null").select("chunk", "a", "b", "n_docs", "members", "planes").join(
        pair_counts(lists).select("a", "b", "count", "best"), ["a", "b"]).drop("a", "b")
    documents = lists.where("a is null").select("chunk", *[c.split()[0] for c in DOCUMENT.split(", ")])
    rows = scored.unionByName(documents, allowMissingColumns=True)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in by_group(batches, ["chunk"]):
            is_document = group.column("place").is_valid()
            own, pairs = group.filter(is_document), group.filter(pa.compute.invert(is_document))
            n_best, count_sum = np.zeros(CHUNK_DOCUMENTS, dtype=np.int64), np.zeros(CHUNK_DOCUMENTS, dtype=np.int64)
            for n, members, planes, count, best in zip(*(pairs.column(c).to_pylist() for c in ("n_docs", "members", "planes", "count", "best"))):
                text, times = members_of(n, members, planes)
                count_sum[text] += count * times
                if best:
                    n_best[text] += times
            place = own.column("place").to_numpy()
            yield pa.RecordBatch.from_pydict(
                {c: own.column(c).combine_chunks() for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                | {"n_best": pa.array(n_best[place]), "count_sum": pa.array(count_sum[place]), "groups_sha256": own.column("groups_sha256").combine_chunks()})

    return rows.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(
        settle, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
