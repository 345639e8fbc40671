"""Personal data in texts: known forms, and identifiers found by the words before them.

Addresses, card and phone numbers that match a known form are seeds.  The two words before a
seed are a pattern.  Patterns and the identifiers that follow them form a graph: a pattern is
trusted as far as its identifiers are, an identifier as far as its best pattern is.  After a few
rounds, trusted patterns mark the identifiers of unknown form that follow them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.folds import let
from tessera.llm.expressions import BLANK, SPAN, find_spans, masked, outside
from tessera.session import materialize

KINDS = ["email", "ip", "card", "phone"]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A token that could identify somebody: it holds a digit or an at sign; without an at sign it needs three digits.
CANDIDATE = r"(?<![A-Za-z0-9@._+-])[A-Za-z0-9@._+-]*[0-9@][A-Za-z0-9@._+-]*"

#: Different known identifiers that a pattern needs, and the trust from which it marks others.
MIN_SEEDS = 5
MIN_TRUST = 0.8
ROUNDS = 3


def digits_of(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def is_card(hit: Column) -> Column:
    """13 to 19 digits whose Luhn sum is a multiple of ten."""
    def luhn(reverse: Column) -> Column:
        def value(i: Column) -> Column:
            digit = F.substring(reverse, i, F.lit(1)).cast("int")
            return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))
        places = F.sequence(F.lit(1), F.length(reverse))
        return F.aggregate(F.transform(places, value), F.lit(0), lambda a, b: a + b) % 10 == 0
    return let(F.reverse(digits_of(hit)), lambda d: F.when(F.length(d).between(13, 19), luhn(d)).otherwise(F.lit(False)))


def is_ip(hit: Column) -> Column:
    """No part above 255; leading zeros do not count."""
    return F.forall(F.split(hit, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)


def two_words_before(piece: Column) -> Column:
    """The last two words of a text with the white space after them; empty if there are fewer."""
    word = r"[^\x20\x09-\x0D]++"
    return F.reverse(F.regexp_extract(F.reverse(piece), f"^{BLANK}*+{word}{BLANK}++{word}", 0))


def known_spans(text: Column) -> Column:
    """Struct of span arrays for ``KINDS``, and ``candidate`` tokens that overlap none of them."""
    text = F.coalesce(text, F.lit(""))
    found = F.struct(
        find_spans(text, EMAIL, lambda hit: F.lit(True), "@", two_words_before).alias("email"),
        find_spans(text, IP, is_ip, r"[0-9]\.[0-9]", two_words_before).alias("ip"),
        find_spans(text, CARD, is_card, r"[0-9][\x20-]?[0-9]", two_words_before).alias("card"),
        find_spans(text, PHONE, lambda hit: F.length(digits_of(hit)).between(9, 15), r"\+[0-9]", two_words_before).alias("phone"),
        find_spans(text, CANDIDATE, lambda hit: (F.length(hit) >= 6) & (hit.contains("@") | (F.length(digits_of(hit)) >= 3)),
                   "[0-9@]", two_words_before).alias("candidate"))
    return let(found, lambda s: F.struct(
        *[s[kind].alias(kind) for kind in KINDS],
        outside(s["candidate"], F.concat(*[s[kind] for kind in KINDS])).cast(f"array<{SPAN}>").alias("candidate")))


def pattern_of(before: Column) -> Column:
    """The words before an identifier, in lower case and without digits; null if there are none."""
    return F.nullif(F.regexp_replace(F.trim(F.regexp_replace(F.lower(before), BLANK + "+", " ")), "[0-9]+", "0"), F.lit(""))


def trusted_patterns(edges: DataFrame) -> DataFrame:
    """Patterns that mark identifiers, from edges (pattern, identifier, seed)."""
    edges = edges.groupBy("pattern", "identifier").agg(F.max("seed").alias("seed"))
    worth = edges.groupBy("pattern").agg(F.sum(F.col("seed").cast("int")).alias("seeds")).where(F.col("seeds") >= MIN_SEEDS)
    edges = materialize(edges.join(worth.select("pattern"), "pattern", "left_semi"), "pattern-graph")
    scored = edges.withColumn("trust", F.col("seed").cast("double"))
    for round_no in range(ROUNDS):
        patterns = scored.groupBy("pattern").agg((F.sum("trust") / (F.count("*") + 1)).alias("pattern_trust"))
        if round_no < ROUNDS - 1:
            best = edges.join(patterns, "pattern").groupBy("identifier").agg(F.max("pattern_trust").alias("best"))
            scored = edges.join(best, "identifier").withColumn(
                "trust", F.when(F.col("seed"), F.lit(1.0)).otherwise(F.col("best")))
    return patterns.where(F.col("pattern_trust") >= MIN_TRUST)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Span arrays per document: one column per kind of ``KINDS`` and ``other``, found by context.

    Returns ``doc_id``, ``text_key`` (a hash of the text, null for a null text) and the arrays;
    other columns are ignored.  Null and empty texts have no spans, repeated rows get equal
    ones.  Seeds of different kinds may overlap; spans in ``other`` overlap none of them.
    """
    text = F.col("text")
    spans = materialize(docs.select("doc_id", F.when(text.isNotNull(), F.xxhash64(text)).alias("text_key"),
                                    known_spans(text).alias("s")).select("doc_id", "text_key", "s.*"), "personal-data")

    def edges(column: str, seed: bool) -> DataFrame:
        return spans.select("doc_id", "text_key", F.explode(column).alias("span")).select(
            "doc_id", "text_key", "span", pattern_of(F.col("span.before")).alias("pattern"),
            F.lower("span.hit").alias("identifier"), F.lit(seed).alias("seed")).where("pattern is not null")

    known = edges("email", True)
    for kind in KINDS[1:]:
        known = known.unionAll(edges(kind, True))
    unknown = edges("candidate", False)
    patterns = trusted_patterns(known.unionAll(unknown).select("pattern", "identifier", "seed"))
    found = unknown.join(patterns, "pattern", "left_semi").groupBy("doc_id", "text_key").agg(
        F.collect_set("span").alias("other"))
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id")) & F.col("a.text_key").eqNullSafe(F.col("b.text_key"))
    return spans.drop("candidate").alias("a").join(found.alias("b"), same, "left").select(
        "a.*", F.coalesce("b.other", F.array().cast(f"array<{SPAN}>")).alias("other"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with every piece of personal data replaced by its kind in angle brackets.

    All columns are kept; those of texts without findings are unchanged.
    """
    def places(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    found = find_personal_data(docs).select("doc_id", "text_key", F.concat(*[places(kind) for kind in [*KINDS, "other"]]).alias("spans")).where(
        F.size("spans") > 0).distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.xxhash64("d.text") == F.col("f.text_key"))
    text = F.when(F.col("f.spans").isNull(), F.col("d.text")).otherwise(masked(F.col("d.text"), F.col("f.spans")))
    return docs.alias("d").join(found.alias("f"), same, "left").select(
        *[text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in docs.columns])
