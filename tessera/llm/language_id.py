"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of four-character sequences, counted over all labelled texts.  The
models share one sorted array of sequence keys with a column of log probabilities per language.
A text belongs to the language with the lowest cross-entropy per character; how high that
usually is for each language tells texts apart that fit none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters are folded to 64 classes: 0 between words, 1 to 26 for a to z, the rest by code
#: point.  So there are at most 64 ** 4 sequences, whatever the corpus holds.
CLASSES = 64
ORDER = 4
DISCOUNT = 0.75
#: Characters looked at together.
CHUNK = 1 << 20
#: Sequences from which a text's cross-entropy is steady; shorter texts count where a language has no other.
STEADY = 100
#: Bits per character that make one language e times as likely as another, at full length.
SHARPNESS = 0.05

#: End of the planes of Unicode that hold letters.
LAST_LETTERS = 0x40000

_folds: list[np.ndarray] = []


def fold() -> np.ndarray:
    """Class of each code point below ``LAST_LETTERS``; no letters lie beyond, nor has the last one any."""
    if not _folds:
        table = np.zeros(LAST_LETTERS + 1, dtype=np.uint32)
        for code in range(LAST_LETTERS):
            if chr(code).isalpha():
                table[code] = code - 96 if 97 <= code <= 122 else 27 + code % 37
        _folds.append(table)
    return _folds[0]


def sequences(text: str) -> Iterator[np.ndarray]:
    """Keys of all four-character sequences of a text, padded by one gap at each end of a part."""
    for start in range(0, len(text), CHUNK):
        raw = text[start:start + CHUNK].lower().encode("utf-32-le", "surrogatepass")
        codes = fold()[np.minimum(np.frombuffer(raw, dtype=np.uint32), LAST_LETTERS)]
        codes = np.concatenate(([0], codes, [0, 0, 0])).astype(np.uint32)
        codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
        codes = np.concatenate((codes, np.zeros(3, dtype=np.uint32)))
        keys = ((codes[:-3] * CLASSES + codes[1:-2]) * CLASSES + codes[2:-1]) * CLASSES + codes[3:]
        yield keys[keys % CLASSES ** 3 > 0] if len(keys) else keys


@dataclass
class Models:
    languages: list[str]
    keys: np.ndarray  # sorted
    log2: np.ndarray  # keys by languages
    unseen: np.ndarray  # for keys that no language has
    usual: np.ndarray | None = None  # highest usual cross-entropy of each language

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per sequence under each language, and the number of sequences."""
        total, n = np.zeros(len(self.languages)), 0
        for keys in sequences(text):
            found, times = np.unique(keys, return_counts=True) if len(keys) > 4096 else (keys, np.ones(len(keys)))
            place = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            known = self.keys[place] == found
            total -= times[known] @ self.log2[place[known]] + times[~known].sum() * self.unseen
            n += len(keys)
        return total / max(n, 1), n


def count_sequences(labelled: DataFrame) -> DataFrame:
    """Occurrences of each sequence per language, from rows (text, lang)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        sizes: dict[str, int] = {}

        def emptied(language: str) -> pa.RecordBatch:
            keys, times = np.unique(np.concatenate(held.pop(language)), return_counts=True)
            sizes.pop(language)
            return pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(keys), pa.string()),
                                               "key": pa.array(keys.astype(np.int64)), "n": pa.array(times.astype(np.int64))})

        for batch in batches:
            for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                for keys in sequences(text):
                    held.setdefault(language, []).append(keys)
                    sizes[language] = sizes.get(language, 0) + len(keys)
                    if sizes[language] > 8 * CHUNK:
                        yield emptied(language)
        for language in list(held):
            yield emptied(language)

    return labelled.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def kneser_ney(keys: np.ndarray, counts: np.ndarray, every: np.ndarray) -> tuple[np.ndarray, float]:
    """Log probabilities, base 2, of the last class of ``every`` key after the others.

    ``keys`` and ``counts`` are one language's sequences.  Shorter contexts count the different
    classes before a sequence instead of its occurrences.
    """
    levels = [(keys, counts.astype(float))]
    for order in range(ORDER - 1, 0, -1):
        shorter, kinds = np.unique(levels[-1][0] % CLASSES ** order, return_counts=True)
        levels.append((shorter, kinds.astype(float)))
    probability = np.full(len(every), 1 / CLASSES)
    for order, (known, times) in enumerate(reversed(levels), 1):
        wanted = every % CLASSES ** order
        place = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
        own = np.where(known[place] == wanted, times[place], 0)
        context, begin = np.unique(known // CLASSES, return_index=True)
        totals, kinds = np.add.reduceat(times, begin), np.diff(np.append(begin, len(known)))
        place = np.minimum(np.searchsorted(context, wanted // CLASSES), len(context) - 1)
        seen = context[place] == wanted // CLASSES
        within = (np.maximum(own - DISCOUNT, 0) + DISCOUNT * kinds[place] * probability) / totals[place]
        probability = np.where(seen, within, probability)
    return np.log2(probability), float(np.log2(DISCOUNT / max(counts.sum(), 1) / CLASSES))


def usual_entropies(labelled: DataFrame, models: Models) -> dict[str, float]:
    """Cross-entropy that 99% of each language's texts (text, lang) stay below under its own model."""
    shared = labelled.sparkSession.sparkContext.broadcast(models)

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {name: k for k, name in enumerate(shared.value.languages)}
        for batch in batches:
            names = batch.column("lang").to_pylist()
            found = [shared.value.entropies(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang"), "n": pa.array([n for _, n in found], pa.int64()),
                "entropy": pa.array([float(e[place[name]]) if n else None for name, (e, n) in zip(names, found)], pa.float64())})

    limit = lambda value: F.percentile_approx(value, 0.99, 10_000)
    found = labelled.mapInArrow(own, "lang string, n long, entropy double").where("n > 0").groupBy("lang").agg(
        F.coalesce(limit(F.when(F.col("n") >= STEADY, F.col("entropy"))), limit(F.col("entropy"))).alias("usual"))
    return {row["lang"]: row["usual"] for row in found.collect()}


def learn(labelled: DataFrame) -> Models:
    """Models of all languages in rows (text, lang); null texts and languages are ignored.

    All labelled texts are counted, and all set the usual cross-entropy of their language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = count_sequences(labelled).toArrow()
    language, key, n = (counts.column(c).to_numpy() for c in ("lang", "key", "n"))
    languages, every = sorted(set(language)), np.unique(key)
    columns = []
    for name in languages:
        mine = np.flatnonzero(language == name)
        mine = mine[np.argsort(key[mine])]
        columns.append(kneser_ney(key[mine], n[mine], every))
    models = Models(languages, every, np.array([c[0] for c in columns]).T.reshape(len(every), len(languages)), np.array([c[1] for c in columns]))
    if languages:
        usual = usual_entropies(labelled, models)
        models.usual = np.array([1.5 * max(usual[name], 1.0) for name in languages])
    return models


def predict(docs: DataFrame, models: Models, text: str = "text") -> DataFrame:
    """Add ``language``, ``score`` (0 to 1) and ``typical`` from the whole text.

    A null text or one without letters has a null language and score 0.  ``typical`` is false
    where the text fits even its best language unusually badly, for callers that reject such
    texts.  Earlier columns of these names are replaced.
    """
    kept = docs.drop("language", "score", "typical")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def best(text: str | None) -> tuple[str | None, float, bool]:
        if not text or not shared.value.languages:
            return None, 0.0, False
        entropy, n = shared.value.entropies(text)
        if not n:
            return None, 0.0, False
        lowest = int(np.argmin(entropy))
        odds = np.exp(-(entropy - entropy[lowest]) / SHARPNESS * min(n, 400) / 400)
        return shared.value.languages[lowest], float(1 / odds.sum()), bool(entropy[lowest] <= shared.value.usual[lowest])

    def languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [best(t.as_py()) for t in batch.column(text)]
            yield pa.RecordBatch.from_pydict({n: batch.column(n) for n in batch.schema.names} | {
                "language": pa.array([f[0] for f in found], pa.string()),
                "score": pa.array([f[1] for f in found], pa.float64()), "typical": pa.array([f[2] for f in found], pa.bool_())})

    return kept.mapInArrow(languages, kept.withColumns(
        {"language": F.lit(None).cast("string"), "score": F.lit(0.0), "typical": F.lit(True)}).schema)
