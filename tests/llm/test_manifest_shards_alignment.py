"""The manifest, shards and token alignment against brute-force versions."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tessera.llm import merkle_manifest, queries, sharding, token_alignment
from tessera.session import scratch_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, page string"
# made up for the tests, with odd characters and a string that looks like a special token
ODD_TEXTS = [None, "", " ", "one\ntwo\n", "a<|endoftext|>b <s>", "naïve 日本語 \U0001f600", "▁ low line", "x" * 3000,
             "  two  spaces\t\n", "\x00\x01", "same text", "same text", " " * 6000 + "end", "é İ ß"]


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def rows_of(n, sources):
    rng = random.Random(n)
    texts = [*ODD_TEXTS, *(" ".join(rng.choices(["river", "Stone", "cloud\n", "12", "meadow,"], k=rng.randint(1, 40))) for _ in range(n))]
    return [(k * 7 % 1009 if k < 1000 else k, t, None if k % 5 == 0 else "en", sources[min(rng.randrange(2 * len(sources)), len(sources) - 1)],
             None if k % 4 == 0 else k, "p", "q") for k, t in enumerate(texts)]


def tree(nodes):
    """Levels of a tree from its lowest nodes up."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([h(*below[k:k + 3]) for k in range(0, len(below), 3)])
    return levels


def way_up(levels, i, present):
    others = ""
    for nodes in levels[:-1]:
        run = nodes[i - i % 3:i - i % 3 + 3]
        others += "".join(x for k, x in enumerate(run) if k != i % 3)
        run[i % 3] = present
        present, i = h(*run), i // 3
    return others, present


def expected_proofs(rows):
    def leaf(row, text):
        values = [row[0], row[3], row[2], row[4], text]
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda r: r[0]):
        by_source[row[3]].append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r, r[1]) for r in by_source[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    found = {}
    for place, source in enumerate(sources):
        for i, row in enumerate(by_source[source]):
            tampered = row[1] and zlib.crc32(str(row[0]).encode()) % 2 == 0
            present = leaf(row, row[1].replace("\n", "") if tampered else row[1])
            low, present = way_up(trees[source], i, present)
            high, present = way_up(top, place, present)
            found[row[0]] = (trees[source][0][i], trees[source][-1][0], top[-1][0], h(low + high), present, present == top[-1][0])
    return found


@pytest.mark.parametrize("n, sources", [(0, ["only"]), (900, ["hot", None, "b", "é"]), (500, [f"host{k}" for k in range(300)])])
def test_proofs_equal_a_tree_built_in_one_place(spark, tmp_path, n, sources):
    rows = rows_of(n, sources)
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.manifest_proofs(spark, str(tmp_path)).collect()}
    assert found == expected_proofs(rows)


def test_manifest_of_repeated_rows_and_of_none(spark):
    rows = [(None, "text", None, None, None, "p", "q")] * 10 + [(1, "text", "en", "a", 4, "p", "q")] * 2
    docs = spark.createDataFrame(rows, SCHEMA)
    found = merkle_manifest.climb(merkle_manifest.build_manifest(docs)).collect()
    assert len(found) == 12 and all(r["verified"] for r in found) and len({r["root"] for r in found}) == 1
    assert merkle_manifest.climb(merkle_manifest.build_manifest(docs.where("false"))).count() == 0


def test_shards_have_near_equal_sizes_and_gapless_places(spark, tmp_path):
    rows = rows_of(900, ["a"]) + [(None, None, None, None, None, "p", "q")] * 3
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.balanced_shards(spark, str(tmp_path)).collect()
    want = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == want
    loads, places = defaultdict(int), defaultdict(list)
    for r in found:
        loads[r["shard"]] += r["size"]
        places[r["shard"]].append(r["slot"])
    average = sum(loads.values()) / 16
    assert len(loads) == 16 and max(loads.values()) < max(1.02 * average, average + 6002)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_another_shard_takes_few_slots(spark):
    rng = random.Random(3)
    sizes = [rng.randint(0, 1000) for _ in range(sharding.SLOTS)]
    old = sharding.rebalanced([s % 16 for s in range(sharding.SLOTS)], sizes, 16)
    for shards in (17, 15):
        new = sharding.rebalanced(old, sizes, shards)
        loads = [sum(s for s, at in zip(sizes, new) if at == shard) for shard in range(shards)]
        moved = sum(s for s, a, b in zip(sizes, old, new) if a != b)
        assert max(loads) - min(loads) <= 1000 and moved <= 1.1 * sum(sizes) / min(shards, 16)


def test_map_versions_stay_readable(spark):
    path = scratch_path(spark, "map")
    rows = sharding.measured(spark.createDataFrame([(k, "x" * k) for k in range(200)], "doc_id long, text string"))
    four = sharding.rebalance(spark, path, rows, 4)
    five = sharding.rebalance(spark, path, rows, 5)
    assert sharding.read_map(spark, path, 1) == (1, four) and sharding.read_map(spark, path) == (2, five)
    assert max(four) == 3 and max(five) == 4
    docs = spark.createDataFrame([(k, "x" * k, 9) for k in range(200)], "doc_id long, text string, shard int")
    out = scratch_path(spark, "shards")
    sharding.write_shards(docs, five, out)
    stored = {r["doc_id"]: r["shard"] for r in spark.read.parquet(out).collect()}
    assert stored == {r["doc_id"]: r["shard"] for r in sharding.assign(rows, five).collect()}
    assert sharding.assign(sharding.measured(docs.where("false")), five).count() == 0


def expected_alignment(texts):
    """Counts of every text from all pairs of tokens that share a group."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = list(range(33, 127)) + list(range(161, 173)) + list(range(174, 256))
    alphabet = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    groups = []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        surface_a = [bytes(alphabet[c] for c in one.id_to_token(i)) for i in a]
        surface_b = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(surface_a) != b"".join(surface_b) or b"".join(surface_a) != (" " + text).encode():
            groups.append([])
            continue
        found, x, y, i, j = [([], [])], 0, 0, 0, 0
        while i < len(a) or j < len(b):
            if x <= y and i < len(a):
                found[-1][0].append(a[i])
                x, i = x + len(surface_a[i]), i + 1
            else:
                found[-1][1].append(b[j])
                y, j = y + len(surface_b[j]), j + 1
            if x == y and found[-1][0] and found[-1][1]:
                found.append(([], []))
        groups.append(found[:-1])
    links = [Counter((p, q) for left, right in g for p in left for q in right) for g in groups]
    count = Counter(pair for own in links for pair in own)
    highest = defaultdict(int)
    for (p, _), n in count.items():
        highest[p] = max(highest[p], n)
    for g, own in zip(groups, links):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in g)
        yield (sum(len(left) for left, _ in g), sum(len(right) for _, right in g), len(g), sum(own.values()),
               sum(n for (p, q), n in own.items() if count[p, q] == highest[p]), sum(n * count[pair] for pair, n in own.items()),
               h(written) if written else "")


def test_alignment_equals_all_pairs(spark, tmp_path):
    rows = rows_of(600, ["a"])
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: tuple(r)[1:] for r in queries.aligned_tokens(spark, str(tmp_path)).collect()}
    assert found == {row[0]: want for row, want in zip(rows, expected_alignment([r[1] for r in rows]))}


def test_alignment_of_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as one, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as two:
        none = spark.createDataFrame([], SCHEMA)
        assert token_alignment.align_documents(none, one.read(), two.read()).count() == 0


def test_lists_come_back_from_bitmaps_and_planes():
    import numpy as np

    rng = np.random.default_rng(2)
    for n in (1, 255, 256, 257, 4096):
        text = np.sort(rng.choice(token_alignment.CHUNK_DOCUMENTS, n, replace=False))
        times = rng.integers(1, 9, n)
        row = token_alignment.inverted(np.full(n, 5), text, times, 50_000).to_pylist()[0]
        again = token_alignment.members_of(row["n_docs"], row["members"], row["planes"])
        assert (again[0] == text).all() and (again[1] == times).all() and row["n_links"] == times.sum()
