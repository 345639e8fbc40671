"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements and one bit per
failed rule, so a changed policy, or the question what a rule costs, needs no second look at
the texts: both are bitwise operations on the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.folds import let
from tessera.llm.expressions import BLANK, words_of

SYMBOLS = "#*$%&|<>"
CAPITALS = r"\p{Lu}\p{Lu}"

#: Rules in the order of their bits; a document fails where the condition is true.
RULES = {
    "too_short": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 3 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 60 * n_lines",
    "shouting": "100 * n_shouted > 40 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
BASE_RULES = ["too_short", "repeated_passages"]
#: Versions of the policy: the rules whose failure rejects a document.
POLICIES = {
    "1": BASE_RULES,
    "2": list(RULES),
    "3": list(RULES)[1:],  # short texts may stay
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_shouted"]


def repeated_words(words: Column) -> Column:
    """Number of words inside a three-word window that the text holds at least twice."""
    def covered(places: Column) -> Column:
        steps = F.zip_with(places, F.slice(places, F.lit(2), F.greatest(F.size(places), F.lit(1))),
                           lambda here, following: F.least(F.coalesce(following - here, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def places(windows: Column) -> Column:
        """Positions of the windows that have an equal one, ascending."""
        def of(repeated: Column) -> Column:
            numbered = F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i")))
            few = F.filter(numbered, lambda x: F.array_contains(repeated, x["w"]))
            ordered = F.array_sort(numbered)
            many = let(ordered, lambda t: F.array_sort(F.filter(
                t, lambda x, k: F.coalesce(x["w"] == F.get(t, k - 1)["w"], F.lit(False))
                | F.coalesce(x["w"] == F.get(t, k + 1)["w"], F.lit(False))), lambda x, y: x["i"] - y["i"]))
            # comparing with each of a few repeated windows is faster than sorting all of them
            return F.transform(F.when(F.size(repeated) <= 32, few).otherwise(many), lambda x: x["i"])

        repeated = let(F.sort_array(windows), lambda t: F.array_distinct(F.filter(
            t, lambda w, k: F.coalesce(w == F.get(t, k - 1), F.lit(False)))))
        return let(repeated, of)

    def count(hashes: Column) -> Column:
        # the last two windows are cut short, so they equal no other one
        windows = F.transform(hashes, lambda w, i: F.xxhash64(w, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            let(places(w), covered)))

    return let(F.transform(words, lambda w: F.xxhash64(w)), count)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules read; a null text measures as an empty one.

    Other columns are kept, but for those named like a measurement, which are replaced.
    """
    kept = docs.drop(*[m for m in [*MEASURES, "_m"] if m != text])
    whole = F.coalesce(F.col(text), F.lit(""))
    n_symbols = F.when(whole.rlike(f"[{SYMBOLS}]"), F.length(F.regexp_replace(whole, f"[^{SYMBOLS}]+", ""))).otherwise(F.lit(0))

    def of(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"),
            F.when(whole.rlike(CAPITALS), F.size(F.filter(words, lambda w: w.rlike(CAPITALS) & (F.upper(w) == w))))
            .otherwise(F.lit(0)).alias("n_shouted"))

    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = kept.withColumn("_m", let(F.struct(words_of(whole).alias("w"), lines.alias("l")), lambda x: F.struct(
        of(x["w"]).alias("words"), F.size(x["l"]).alias("n_lines"),
        (F.size(x["l"]) - F.size(F.array_distinct(x["l"]))).alias("n_dup_lines"))))
    values = {"n_symbols": n_symbols, "n_lines": F.col("_m.n_lines"), "n_dup_lines": F.col("_m.n_dup_lines")}
    return measured.select(*kept.columns, *[
        values.get(m, F.col(f"_m.words.{m}") if m not in values else None).cast("long").alias(m) for m in MEASURES])


def record(measured: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Add ``failed``, with bit k set where the k-th rule fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(rules.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measured.withColumn("failed", total)


def mask(names: list[str], rules: dict[str, str] = RULES) -> int:
    """The bits of the named rules."""
    return sum(1 << list(rules).index(name) for name in names)


def passes(names: list[str], rules: dict[str, str] = RULES) -> Column:
    """True where none of the named rules failed."""
    return F.col("failed").bitwiseAND(F.lit(mask(names, rules))) == 0


def ablation(ledger: DataFrame, names: list[str], rules: dict[str, str] = RULES) -> DataFrame:
    """Per rule of a policy: documents that fail it and documents that only this rule rejects."""
    chosen = F.col("failed").bitwiseAND(F.lit(mask(names, rules)))
    counts = ledger.groupBy(chosen.alias("failed")).count()
    sums = [F.struct(
        F.lit(name).alias("rule"),
        F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.lit(mask([name], rules))) != 0, F.col("count"))), F.lit(0)).alias("n_failed"),
        F.coalesce(F.sum(F.when(F.col("failed") == mask([name], rules), F.col("count"))), F.lit(0)).alias("n_only"))
        for name in names]
    return counts.agg(F.array(*sums).alias("rules")).select(F.inline("rules"))
