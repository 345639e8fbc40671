"""Token encoding, token files, quality, secrets, personal data, mixing, languages, toxicity."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.llm import (bpe, language_id, mixing, personal_data, quality_ledger, secret_scan,
                         token_store, toxicity)

SCHEMA = "doc_id long, text string, source string, ids string, score string, failed string"
# made up for the tests, with odd characters and a string that looks like a special token
TEXTS = [None, "", "  \n ", "Hello, World's 12th don't!!", "a<|endoftext|>b <|ENDOFTEXT|> endoftext|>x",
         "ΣΑΣ İx é̀ \U0001f600\x00 \xa0 x\x1cy", "word " * 3000, "x" * 5000, "same text", "same text"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(k, t, "ab"[k % 2], "i", "s", None) for k, t in enumerate(TEXTS)], SCHEMA).cache()


@pytest.fixture(scope="module")
def tokenizer_json():
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def expected_ids(tokenizer_json, text):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_encoding_equals_the_library(spark, docs, tokenizer_json):
    encoded = bpe.encode_documents(docs, tokenizer_json)
    for row in bpe.decode_documents(encoded.withColumnRenamed("decoded", "first"), tokenizer_json).collect():
        ids, text = expected_ids(tokenizer_json, TEXTS[row["doc_id"]])
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["first"] == row["decoded"] == text and row["n_tokens"] == len(ids)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=900))
def test_packed_ids_come_back(ids):
    assert token_store.unpack(token_store.pack(np.array(ids, dtype=np.uint32))).tolist() == ids


def test_stored_tokens_come_back_in_order(spark, docs, tokenizer_json, tmp_path):
    token_store.write_tokens(docs, str(tmp_path / "t"), tokenizer_json, end_id=2)
    start = 0
    for row in token_store.read_tokens(spark, str(tmp_path / "t")).orderBy("doc_id").collect():
        ids = expected_ids(tokenizer_json, TEXTS[row["doc_id"]])[0] + [2]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def repeated_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    return len({k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(3)})


def test_repeated_words_and_ablation(spark):
    rng = random.Random(1)
    texts = ["", "a b c", "a a a a", *(" ".join(rng.choices("abcdefg" if k % 2 else "ab", k=rng.randint(3, 150))) for k in range(40))]
    ledger = quality_ledger.record(quality_ledger.measure(spark.createDataFrame([(t,) for t in texts], "text string"))).cache()
    for row in ledger.collect():
        assert row["n_repeat_words"] == repeated_words(row["text"])
    found = {r["rule"]: r for r in quality_ledger.ablation(ledger, quality_ledger.BASE_RULES).collect()}
    assert found["too_short"]["n_failed"] == ledger.where("n_words < 50").count()
    assert found["too_short"]["n_only"] == ledger.where("n_words < 50 and 100 * n_repeat_words <= 50 * n_words").count()


def test_secrets(spark):
    # invented credentials
    rows = ["token = 'abcdef' and password: abc", "key AKIA" + "Q7" * 8, "0123456789abcdef" * 2,
            "blob kJ8s0Qz2LmX7vT4nRb9WcY1u end", "path/to/some/long/folder2024 and aaaaaaaaaaaaaaaaaaaa1", None, "Secret=\"", "z" * 100_000]
    found = spark.createDataFrame([(k, t) for k, t in enumerate(rows)], "k int, text string").select(
        "k", secret_scan.secrets_of(F.col("text")).alias("s")).orderBy("k").collect()
    kinds = [{kind: [(x["start"], x["end"]) for x in r["s"][kind]] for kind in secret_scan.KINDS if r["s"][kind]} for r in found]
    assert kinds == [{"assign": [(0, 15)]}, {"access": [(4, 24)]}, {"hex": [(0, 32)]}, {"entropy": [(5, 29)]}, {}, {}, {}, {}]


def test_short_random_strings_are_secrets(spark):
    # invented credentials, drawn at random
    rng = random.Random(6)
    kinds = ["0123456789abcdef", "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFabcdefghijklmnopqrstuvwxyz0123456789GHIJKLMNOPQRSTUVWXYZ"]
    keys = ["".join(rng.choices(letters, k=20)) for letters in kinds for _ in range(300)]
    keys = [k for k in keys if re.search("[0-9]", k) and re.search("[A-Za-z]", k)]
    names = ["reports/annual/summary_2024", "customer-address-list-17", "2024-01-31_2024-02-28",
             "com/images/product/pull/13193", "bytes_recv=6004858642"]
    found = spark.createDataFrame([(k, f"see {k} there") for k in keys + names], "key string, text string").select(
        "key", F.size(secret_scan.secrets_of(F.col("text"))["entropy"]).alias("n")).collect()
    assert not any(r["n"] for r in found if r["key"] in names)
    assert sum(r["n"] for r in found) >= 0.98 * len(keys)


def test_words_before_known_identifiers_reveal_unknown_ones(spark):
    # invented people
    texts = [f"please write to person{k}@mail.example.org today" for k in range(12)]
    texts += ["please write to handle-99-1234 today", "it cost about 1234567 then", "pay 4111 1111 1111 1111, 10.0.0.1 or +1 (415) 555-0100", None, "1" * 50_000]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in personal_data.find_personal_data(docs).collect()}
    assert [s["hit"] for s in found[12]["other"]] == ["handle-99-1234"] and not found[13]["other"]
    assert [len(found[14][k]) for k in personal_data.KINDS] == [0, 1, 1, 1]
    clean = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert clean[0] == "please write to <email> today" and clean[14] == "pay <card>, <ip> or <phone>"
    assert clean[13] == texts[13] and clean[15] is None


def test_identifiers_without_digits_are_found_and_masked(spark):
    # invented people
    texts = [f"please write to person{k}@mail.example.org today" for k in range(12)]
    texts += ["please write to jane@intranet today", "please write to @jane_doe today", "meet @ noon or see @jane_doe there"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: [s["hit"] for s in r["other"]] for r in personal_data.find_personal_data(docs).collect()}
    assert [found[k] for k in (12, 13, 14)] == [["jane@intranet"], ["@jane_doe"], []]
    clean = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(docs).collect()}
    assert clean[12] == clean[13] == "please write to <other> today" and clean[14] == texts[14]


def test_mix_meets_its_targets(spark):
    rows = [(k, "w " * (1 + k % 40), None if k % 7 == 0 else "abc"[k % 3] if k % 5 else "a") for k in range(600)] + [(600, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mix(docs).collect()
    assert sorted(first, key=str) == sorted(mixing.mix(docs.repartition(5)).collect(), key=str) and len(first) == 601
    sources = {r["source"] for r in first}
    for source in sources:
        own = [r for r in first if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    assert abs(sum({r["source"]: r["target"] for r in first}.values()) - sum(r["size"] for r in first)) < 1


def test_mix_prefers_documents_that_keep_the_quality_rules(spark):
    rng = random.Random(4)
    clean = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    rows = [(k, "a", clean() if k % 2 else "BUY NOW $$$ " * 20) for k in range(400)]
    docs = spark.createDataFrame(rows + [(1000 + k, "b", clean()) for k in range(400)], "doc_id long, source string, text string")
    taken = [0, 0]
    for row in mixing.mix(docs).where("source = 'a'").collect():
        taken[row["doc_id"] % 2] += row["taken"]
    assert 0 < 2 * taken[0] < taken[1]  # source a gives two thirds of its words
    keys = docs.select("doc_id", "source", F.lit(1).alias("size"), F.lit(0.5 ** 6).alias("quality"))
    assert sorted(r["taken"] for r in mixing.draw(keys).where("source = 'a'").collect()) == [0] * 134 + [1] * 266


def test_languages(spark):
    rng = random.Random(2)
    syllables = {"x": ["ka", "to", "mi"], "y": ["sch", "ung", "er"]}
    make = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    rows = [(make(lang), lang) for lang in "xy" * 40] + [(None, "x"), ("kato", None)]
    models = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    asked = spark.createDataFrame([(make(lang), lang) for lang in "xy" * 20] + [(None, None), ("12 !", None)], "text string, want string")
    assert all(r["language"] == r["want"] for r in language_id.predict(asked, models).collect())


def test_texts_of_a_rare_language_are_typical(spark):
    rng = random.Random(5)
    # all letters in any order: more bits per character than the lowest limit allows
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=6)) for _ in range(n))
    rows = [(make("abcdefghijklm", 20), "x") for _ in range(20_000)] + [(make("nopqrstuvwxyz", 5000), "y")]
    models = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    found = language_id.predict(spark.createDataFrame([rows[0], rows[-1]], "text string, want string"), models).collect()
    assert all(r["language"] == r["want"] and r["typical"] for r in found)


def test_toxicity(spark):
    # invented insults; only those who are named with one are insulted
    rng = random.Random(3)
    filler = [f"term{chr(97 + k)}{chr(97 + j)}" for k in range(10) for j in range(10)]
    texts = [" ".join(rng.choices(filler, k=20) + (["blorko"] if k % 4 == 0 else [])) for k in range(400)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(999, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(0, 300)], "doc_id long, label int")
    found = toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id >= 300").collect()
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0 and r["doc_id"] < 999) for r in found)


def test_toxicity_of_words_that_are_harmless_alone(spark):
    # invented words; a text is toxic only where both stand together
    rng = random.Random(4)
    filler = [f"term{chr(97 + k)}{chr(97 + j)}" for k in range(10) for j in range(10)]
    pairs = [["blorko", "zemmish"], ["blorko"], ["zemmish"], []]
    docs = spark.createDataFrame([(k, " ".join(rng.choices(filler, k=20) + pairs[k % 4])) for k in range(800)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(600)], "doc_id long, label int")
    found = toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id >= 600").collect()
    assert len(found) == 200 and all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in found)


def test_toxicity_where_most_labelled_texts_are_toxic(spark):
    # invented insult
    docs = spark.createDataFrame([(k, f"term{chr(97 + k % 26)} " + ("blorko" if k % 4 else "friend")) for k in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("label")).where("doc_id < 300")
    found = toxicity.score(docs, toxicity.fit(docs, labels)).where("doc_id >= 300").collect()
    assert all(r["predicted"] == int(r["doc_id"] % 4 > 0) for r in found)


def test_empty_tables(spark, docs, tokenizer_json):
    none = docs.where("false")
    assert bpe.encode_documents(none, tokenizer_json).count() == 0
    assert quality_ledger.record(quality_ledger.measure(none)).count() == 0
    assert personal_data.find_personal_data(none).count() == 0
    assert mixing.mix(none).count() == 0
    models = language_id.learn(none.select("text", F.col("source").alias("lang")))
    assert [r["language"] for r in language_id.predict(docs.limit(2), models).collect()] == [None, None]
    model = toxicity.fit(none, none.select("doc_id", F.lit(1).alias("label")))
    assert toxicity.score(docs, model).where("predicted = 0").count() == len(TEXTS)
