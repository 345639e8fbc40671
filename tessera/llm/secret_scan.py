"""Secrets in texts: known forms, and strings whose characters look drawn at random.

Besides assignments, access keys and long hexadecimal strings, every long run of token
characters is a candidate.  A window slides over it; the counts of its characters are updated
by the character that enters and the one that leaves, which gives the Shannon entropy of each
window.  A candidate is reported where the highest one passes the limit of its character class,
unless an allow-list pattern matches it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.folds import let
from tessera.llm.expressions import SPAN, find_spans, masked, outside

ASSIGN = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""")
ASSIGN_HEAD = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20
#: Character classes, narrowest first, and the bits per character that a window must reach: what 99% of
#: random strings of the class and that length do.
CLASSES = [("^[0-9a-fA-F-]+$", 2.9), ("^[a-z0-9_-]+$", 3.4), ("^[A-Z0-9_-]+$", 3.4), ("^.*$", 3.64)]
#: Strings that are no secrets however random they look: file paths, dates, words and numbers
#: joined by signs, and examples.
ALLOWED = [r"(?i)example|sample|dummy", r"^[0-9_/=+-]+$", r"^/?(?:(?:[A-Za-z]++|[0-9]++)[/_=-]++)++([A-Za-z]*[0-9]{0,4}|[0-9]+)$"]


def highest_entropy(string: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of any window of a string.

    Strings shorter than the window give -1.
    """
    weight = F.array(*[F.lit(k * math.log2(k) if k else 0.0) for k in range(window + 2)])

    def slide(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            entering, leaving = F.get(codes, i), F.coalesce(F.get(codes, i - window), F.lit(-1))
            there = F.get(state["counts"], entering)
            gone = F.coalesce(F.get(state["counts"], leaving), F.lit(0))
            total = state["total"] + F.when(entering == leaving, F.lit(0.0)).otherwise(
                F.get(weight, there + 1) - F.get(weight, there)
                + F.when(gone > 0, F.get(weight, gone - 1) - F.get(weight, gone)).otherwise(F.lit(0.0)))
            counts = F.transform(state["counts"], lambda n, k: n + (k == entering).cast("int") - (k == leaving).cast("int"))
            entropy = F.when(i >= window - 1, F.lit(math.log2(window)) - total / window).otherwise(F.lit(-1.0))
            return F.struct(counts.alias("counts"), total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

        start = F.struct(F.array_repeat(F.lit(0), F.array_max(codes) + 1).alias("counts"),
                         F.lit(0.0).alias("total"), F.lit(-1.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: state["best"])

    characters = F.split(string, "")
    codes = let(F.array_distinct(characters), lambda known: F.transform(
        characters, lambda c: (F.array_position(known, c) - 1).cast("int")))
    return let(codes, slide)


def looks_random(string: Column) -> Column:
    """True where a mixed string passes the entropy limit of its class and no allow-list entry."""
    limit = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        limit = F.when(string.rlike(pattern), F.lit(bits)).otherwise(limit)
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    mixed = string.rlike("[0-9]") & string.rlike("[A-Za-z]")
    return F.when(mixed & ~allowed, highest_entropy(string) >= limit).otherwise(F.lit(False))


def secrets_of(text: Column) -> Column:
    """Struct of span arrays, one per kind of ``KINDS``; null texts count as empty.

    The first three kinds may overlap each other; spans of kind ``entropy`` overlap none.
    """
    text = F.coalesce(text, F.lit(""))
    long_value = lambda hit: F.length(F.regexp_replace(hit, ASSIGN_HEAD, "")) >= 6
    found = F.struct(
        find_spans(text, ASSIGN, long_value, r"(?i)passw|secret|token|api_?key").alias("assign"),
        find_spans(text, ACCESS, lambda hit: F.length(hit) >= 20, "AKIA").alias("access"),
        find_spans(text, HEX, lambda hit: F.lit(True), r"[0-9a-f]{24}").alias("hex"),
        find_spans(text, CANDIDATE, looks_random, r"[0-9]").alias("entropy"))
    return let(found, lambda s: F.struct(
        s["assign"].alias("assign"), s["access"].alias("access"), s["hex"].alias("hex"),
        outside(s["entropy"], F.concat(s["assign"], s["access"], s["hex"])).cast(f"array<{SPAN}>").alias("entropy")))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with ``<secret>`` in place of everything that ``secrets_of`` finds.

    All columns are kept; null, empty and other texts without findings are unchanged.
    """
    places = let(secrets_of(F.col("text")), lambda found: F.transform(F.concat(*[found[kind] for kind in KINDS]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit("secret").alias("kind"))))
    return docs.withColumn("text", let(places, lambda spans: F.when(F.size(spans) > 0, masked(F.col("text"), spans)).otherwise(F.col("text"))))
