"""Spans against brute force, long texts, and inputs at the edge of what the operators take."""

from __future__ import annotations

import os
import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import bpe, expressions, language_id, personal_data, queries, secret_scan, vector_dedup

WORD = r"[^\x20\x09-\x0D]+"


def digest(spans):
    return sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans).encode()).hexdigest()


def secrets_in(text):
    assign = re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
    found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    kinds = ["assign", "access", "hex"]
    return sorted(found, key=lambda s: (s[1], kinds.index(s[0])))


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        total += int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


def personal_data_in(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if max(map(int, m[0].split("."))) <= 255]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Texts of invented credentials and personal data, glued together in odd ways."""
    rng = random.Random(4)
    parts = ["token=abcdef1", "Password : 'x9.y8=z7'", "api_key:abc", "AKIA" + "Q7" * 8, "AKIA12", "0123456789abcdef" * 2, "a@b.org", "x.y@z", "@",
             "10.0.0.1", "300.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (415) 555-0100", "+12", "é日", "\n", " ", " ", " ", "write to", "12345"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(600)), " ".join(rng.choices(parts, k=3000))]
    folder = str(tmp_path_factory.mktemp("spans"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(folder + "/documents.parquet")
    return folder, texts


def test_secret_digests(spark, made_up):
    folder, texts = made_up
    for r in queries.secret_spans(spark, folder).collect():
        want = secrets_in(texts[r["doc_id"]] or "")
        assert r["base_sha256"] == digest(want), texts[r["doc_id"]]
        assert [r["n_assign"], r["n_access"], r["n_hex"]] == [sum(k == kind for k, *_ in want) for kind in ("assign", "access", "hex")]


def test_personal_data_digests(spark, made_up):
    folder, texts = made_up
    for r in queries.personal_data_spans(spark, folder).collect():
        want = personal_data_in(texts[r["doc_id"]] or "")
        assert r["base_sha256"] == digest(want), texts[r["doc_id"]]


def test_spans_outside_others(spark):
    rng = random.Random(5)
    rows = []
    for k in range(200):
        edges = sorted(rng.sample(range(60), 2 * rng.randint(0, 6)))
        others = [(a, a + rng.randint(1, 15)) for a in rng.choices(range(60), k=rng.randint(0, 4))]
        rows.append((k, [(a, b, "", "") for a, b in zip(edges[::2], edges[1::2])], [(a, b, "", "") for a, b in others]))
    kind = f"array<{expressions.SPAN}>"
    found = spark.createDataFrame(rows, f"k int, own {kind}, others {kind}").select("k", expressions.outside(F.col("own"), F.col("others")).alias("left"))
    for r in found.collect():
        _, own, others = rows[r["k"]]
        assert [tuple(s) for s in r["left"]] == [s for s in own if not any(s[0] < o[1] and o[0] < s[1] for o in others)]


def test_texts_with_thousands_of_findings_are_masked(spark):
    # invented addresses
    parts = [f"né{k} to a{k}@b.org" for k in range(3000)]
    docs = spark.createDataFrame([(1, " ".join(parts), "x")], "doc_id long, text string, other string")
    found = personal_data.mask_personal_data(docs).first()
    assert found["text"] == " ".join(f"né{k} to <email>" for k in range(3000)) and found["other"] == "x"


def test_patterns_keep_whole_words(spark):
    # invented people; the word before "to" is longer than a line
    word = "w" * 100
    texts = [f"{word} to person{k}@mail.example.org" for k in range(8)] + [f"{word} to handle-99-1234", f"x{word} to handle-99-5678"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: [s["hit"] for s in r["other"]] for r in personal_data.find_personal_data(docs).collect()}
    assert found[8] == ["handle-99-1234"] and found[9] == []


def test_long_hyphenated_strings_are_scanned(spark):
    texts = ["ab1-" * 30_000, "word/" * 20_000, "a1" * 50_000]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select(secret_scan.secrets_of(F.col("text"))["entropy"].alias("e"))
    assert [len(r["e"]) for r in found.collect()] == [0, 0, 0]


def test_long_fragments_are_cut_and_encoded(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["ab" * 60 + "12 short words", "汉字" * 3000, "日本語 " * 40 + "é" * 200 + "!!9", " ".join(f"w{k}x" for k in range(3000))]
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    encoder = bpe.FragmentEncoder(bpe.read_tokenizer(path))
    for text, (ids, decoded) in zip(texts, encoder.encode(texts)):
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want and decoded == tokenizer.decode(want, skip_special_tokens=False)
    assert max(map(len, encoder.pairs)) <= bpe.LONGEST_REMEMBERED


def test_signs_beyond_the_basic_plane_are_no_letters(spark):
    learned = spark.createDataFrame([("some english words " * 9, "en"), ("einige deutsche worte " * 9, "de")], "text string, lang string")
    asked = spark.createDataFrame([("\U0001f600 \U0001f680!", None), ("\U00020000\U00020001", "letters")], "text string, want string")
    found = {r["want"]: r["language"] for r in language_id.predict(asked, language_id.learn(learned)).collect()}
    assert found[None] is None and found["letters"] is not None


def test_vectors_of_extreme_lengths(spark):
    rows = [[1e-170, 0.0], [1e200, 0.0], [0.0, 1e200], [3e-310, 0.0], [0.0, 5.0]]
    found = vector_dedup.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == {0: 0, 1: 0, 2: 2, 3: 0, 4: 2}
