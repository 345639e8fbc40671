"""Hashes of all words of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed at a time; a longer text is hashed in parts cut at white space.
CHUNK = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C17 | 3)
WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)
#: Everything but ASCII letters and the bytes of other characters separates terms.
TERMS = np.where(np.array([chr(b).isalpha() or b > 127 for b in range(256)]), LOWER, 32).astype(np.uint8)

_values = np.random.default_rng(7).integers(0, 2**64, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least n of each."""
    if not _powers or len(_powers[0][0]) < n:
        size = max(n, CHUNK + 4096)
        up, down = np.full(size, BASE), np.full(size, np.uint64(pow(int(BASE), -1, 2**64)))
        up[0] = down[0] = 1
        _powers[0] = np.cumprod(up), np.cumprod(down)
    return _powers[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def parts_of(raw: bytes) -> Iterator[np.ndarray]:
    """The bytes of a text, in parts that end between words."""
    codes, start = np.frombuffer(raw, dtype=np.uint8), 0
    while len(codes) - start > CHUNK:
        gaps = np.flatnonzero(WHITE[codes[start + CHUNK // 2:start + CHUNK]])
        if len(gaps):
            stop = start + CHUNK // 2 + int(gaps[-1]) + 1
        else:
            later = np.flatnonzero(WHITE[codes[start + CHUNK:]])
            stop = start + CHUNK + int(later[0]) + 1 if len(later) else len(codes)
        yield codes[start:stop]
        start = stop
    yield codes[start:]


def hash_words(codes: np.ndarray, table: np.ndarray = LOWER, prefixes: tuple[int, ...] = ()) -> list[np.ndarray]:
    """Starts and hashes of the words in a byte array, then hashes of their first n bytes.

    ``table`` maps bytes to the ones that are hashed, white space among them separates words.
    Words shorter than a prefix get their whole hash there.
    """
    codes = table[codes]
    gap = np.concatenate(([True], WHITE[codes], [True]))
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(_values[codes] * up[:len(codes)], out=sums[1:])
    low, back = sums[starts], down[starts]
    return [starts] + [mixed((sums[np.minimum(ends, starts + n)] - low) * back) for n in (len(codes), *prefixes)]


def grouped(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Batches of short texts: first and next index, joined bytes, start of each text in them.

    A text above the chunk size comes alone, whole.
    """
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "replace")
        if held and size + len(raw) > CHUNK:
            yield first, k, np.frombuffer(b" ".join(held), dtype=np.uint8), np.cumsum([0] + [len(h) + 1 for h in held[:-1]])
            first, held, size = k, [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield first, len(texts), np.frombuffer(b" ".join(held), dtype=np.uint8), np.cumsum([0] + [len(h) + 1 for h in held[:-1]])
