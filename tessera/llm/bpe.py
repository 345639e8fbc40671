"""Byte-pair encoding and decoding of whole documents by forced boundaries.

A byte pair that occurs inside no vocabulary entry can never be covered by one token, so where
such a pair separates two kinds of characters the text may be cut and the pieces encoded on
their own.  Words repeat, so a worker encodes each distinct fragment once with the tokenizers
library and afterwards only concatenates stored results.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct fragments that a worker remembers before it starts anew.
REMEMBERED_FRAGMENTS = 600_000
#: Fragments longer than this are encoded each time, so the memory has a bound.
LONGEST_REMEMBERED = 64
#: Fragments of a text looked up together.
FRAGMENTS_TOGETHER = 100_000
#: Texts encoded between two output batches.
DOCUMENTS_PER_BATCH = 256

_encoders: dict[str, "FragmentEncoder"] = {}


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def forced_cuts(tokenizer_json: str) -> np.ndarray:
    """256 x 256 table of byte pairs between which a text may always be cut.

    A pair qualifies if no token (special ones included) holds it and it separates ASCII
    characters of different kinds: letters, digits and other signs.  White space separates
    words anyway.  Pairs with a byte outside ASCII never qualify, as normalisation may join
    the characters they belong to.
    """
    spec = json.loads(tokenizer_json)
    alphabet, suffix = byte_alphabet(), spec["model"].get("end_of_word_suffix") or ""
    inside = np.zeros((256, 256), dtype=bool)
    surfaces = [bytes(alphabet[c] for c in token.removesuffix(suffix) if c in alphabet)
                for token in spec["model"]["vocab"]]
    surfaces += [token["content"].encode() for token in spec["added_tokens"]]
    for surface in surfaces:
        codes = np.frombuffer(surface.lower(), dtype=np.uint8)
        inside[codes[:-1], codes[1:]] = True
    kind = np.zeros(256, dtype=np.uint8)
    kind[33:127] = 3
    for b in range(33, 127):
        kind[b] = 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 3
    differ = (kind[:, None] != kind[None, :]) & (kind[:, None] > 0) & (kind[None, :] > 0)
    lower = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
    return differ & ~inside[lower[:, None], lower[None, :]]


class FragmentEncoder:
    """Encodes texts fragment by fragment; one instance serves a worker for all its tasks."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts = forced_cuts(tokenizer_json)
        self.special = [t["content"].encode() for t in json.loads(tokenizer_json)["added_tokens"]]
        self.ids: dict[bytes, bytes] = {}
        self.pairs: dict[bytes, tuple[bytes, str]] = {}
        self.normalize = self.tokenizer.normalizer.normalize_str
        self.merge = self.tokenizer.model.tokenize
        self.shown = {b: c for c, b in byte_alphabet().items()}
        self.pack = struct.Struct("<I").pack

    def fragments(self, text: str) -> list[bytes]:
        """The independent pieces of a text, in order; white space between them is dropped."""
        raw = text.encode("utf-8", "replace")
        codes = np.frombuffer(raw, dtype=np.uint8)
        if len(codes) > 1:
            at = np.flatnonzero(self.cuts[codes[:-1], codes[1:]]) + 1
            if len(at):
                raw = np.insert(codes, at, 32).tobytes()
        lowered = raw.lower()
        # a special token counts only as it is written, so its look-alikes keep their case
        return (raw if any(s in lowered for s in self.special) else lowered).split()

    def learn(self, fragments: list[bytes], decode: bool) -> None:
        """Encode fragments that this worker has not met.

        A fragment of letters alone is a single word to the tokenizer, so its merges can be
        asked for directly, which spares the set-up of a whole encoding.
        """
        others = []
        for fragment in fragments:
            word = fragment.decode()
            if not (word.isascii() and word.islower()):
                word = self.normalize(word)
            if word.isalpha():
                tokens = self.merge(word if word.isascii() else
                                    word.encode().decode("latin-1").translate(self.shown))
                ids = b"".join([self.pack(t.id) for t in tokens])
                if decode:
                    self.pairs[fragment] = ids, " ".join([t.value for t in tokens])
                else:
                    self.ids[fragment] = ids
            else:
                others.append(fragment)
        for fragment, (ids, string) in zip(others, self.encode_whole([f.decode() for f in others], decode)):
            if decode:
                self.pairs[fragment] = ids, string
            else:
                self.ids[fragment] = ids

    def encode_whole(self, texts: list[str], decode: bool) -> list[tuple[bytes, str]]:
        """Encode and decode texts as they are, without cutting them."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        strings = self.tokenizer.decode_batch(ids, skip_special_tokens=False) if decode else [""] * len(ids)
        return [(np.array(i, dtype="<u4").tobytes(), s) for i, s in zip(ids, strings)]

    def encode(self, texts: list[str | None], decode: bool = True) -> list[tuple[bytes, str]]:
        """Little-endian 32-bit ids of each text and the text that they decode to.

        Without ``decode`` the second part is empty.
        """
        found = []
        for text in texts:
            parts, results = self.fragments(text or ""), []
            for start in range(0, len(parts), FRAGMENTS_TOGETHER):
                results += self.look_up(parts[start:start + FRAGMENTS_TOGETHER], decode)
            if decode:
                found.append((b"".join([p[0] for p in results]), " ".join([p[1] for p in results if p[1]])))
            else:
                found.append((b"".join(results), ""))
        return found

    def look_up(self, parts: list[bytes], decode: bool) -> list:
        """What was learned of each fragment; long ones are forgotten afterwards."""
        known = self.pairs if decode else self.ids
        if len(known) > REMEMBERED_FRAGMENTS:
            known.clear()
        new = set(parts).difference(known)
        if new:
            self.learn(list(new), decode)
        found = list(map(known.__getitem__, parts))
        for fragment in new:
            if len(fragment) > LONGEST_REMEMBERED:
                del known[fragment]
        return found


def encoder_for(tokenizer_json: str) -> FragmentEncoder:
    """The worker's encoder for this tokenizer, made on first use."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = FragmentEncoder(tokenizer_json)
    return _encoders[tokenizer_json]


def read_tokenizer(path: str) -> str:
    """The tokenizer file's JSON, which travels to the workers with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_json: str, text: str = "text",
                     decode: bool = True) -> DataFrame:
    """Add ``ids`` (binary, little-endian unsigned 32-bit), ``n_tokens`` and ``decoded``.

    All other columns are kept, but for earlier ones of these names, which are replaced.  A
    null or empty text has no ids and decodes to the empty string.  Texts are encoded whole.
    """
    added = ["ids", "n_tokens", "decoded"] if decode else ["ids", "n_tokens"]
    kept = docs.drop(*[c for c in docs.columns if c in ("ids", "n_tokens", "decoded") and c != text])
    types = {"ids": "binary", "n_tokens": "long", "decoded": "string"}
    blank = kept.select("*", *[F.lit(None).cast(types[c]).alias(c) for c in added if c != text])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(shared.value)
        for whole in batches:
            for start in range(0, whole.num_rows, DOCUMENTS_PER_BATCH):
                batch = whole.slice(start, DOCUMENTS_PER_BATCH)
                found = encoder.encode(batch.column(text).to_pylist(), decode)
                columns = {name: batch.column(name) for name in batch.schema.names}
                columns["ids"] = pa.array([f[0] for f in found], pa.binary())
                columns["n_tokens"] = pa.array([len(f[0]) // 4 for f in found], pa.int64())
                if decode:
                    columns["decoded"] = pa.array([f[1] for f in found], pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    return kept.mapInArrow(encode, blank.schema)


def decode_documents(encoded: DataFrame, tokenizer_json: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of each row's ids; null ids decode to the empty string."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)
    kept = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder_for(shared.value).tokenizer
        for batch in batches:
            numbers = [np.frombuffer(i.as_py() or b"", dtype="<u4").tolist() for i in batch.column(ids)]
            texts = tokenizer.decode_batch(numbers, skip_special_tokens=False)
            yield pa.RecordBatch.from_pydict(
                {n: batch.column(n) for n in batch.schema.names} | {"decoded": pa.array(texts, pa.string())})

    return kept.mapInArrow(decode, kept.withColumn("decoded", F.lit("")).schema)
