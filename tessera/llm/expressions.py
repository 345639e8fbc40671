"""Column helpers for finding where a pattern matches and for masking what was found."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.folds import BLOCK, collect_fold, let

#: White space that separates words.
BLANK = r"[\x20\x09-\x0D]"
SPAN = "struct<start:int,end:int,hit:string,before:string>"


def words_of(text: Column) -> Column:
    """The words of a text, split at white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK + "+"), "")


def find_spans(text: Column, pattern: str, accept: Callable[[Column], Column], hint: str,
               before: Callable[[Column], Column] = lambda piece: F.lit("")) -> Column:
    """Leftmost non-overlapping matches that ``accept`` keeps, as an array of spans.

    Positions count code points from 0, the end is exclusive.  ``before`` makes the field of that
    name from the text between a match and the one before it.  Texts without ``hint``, a
    cheap pattern that every match contains, are not searched.
    """
    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.char_length(pair["piece"])
        end = start + F.char_length(pair["hit"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("hit"),
                        before(pair["piece"]).alias("before")).cast(SPAN)
        return F.coalesce(end, start), F.when(pair["hit"].isNotNull() & accept(pair["hit"]), span)

    pairs = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda piece, hit: F.struct(piece.alias("piece"), hit.alias("hit")))
    return F.when(text.rlike(hint), collect_fold(pairs, F.lit(0), "int", SPAN, step)).otherwise(
        F.array().cast(f"array<{SPAN}>"))


def outside(spans: Column, others: Column) -> Column:
    """The spans that overlap none of ``others``; the spans themselves must not overlap.

    Both are gone through once in order of their starts.  A span is held back until the next one
    begins, as up to then another may still cut into it.
    """
    def tagged(items: Column, own: bool) -> Column:
        return F.transform(items, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s["end"].alias("end"), s.alias("span")))

    def step(state: Column, item: Column) -> tuple[Column, Column]:
        held = F.when(item["own"] | (item["start"] >= state["held"]["end"]), state["held"])
        following = F.when(item["own"], F.when(item["start"] >= state["reach"], item["span"])).otherwise(held)
        reach = F.when(item["own"], state["reach"]).otherwise(F.greatest(state["reach"], item["end"]))
        return F.struct(reach.alias("reach"), following.alias("held")), F.when(item["own"], state["held"])

    last = F.array(F.struct(F.lit(2**31 - 1).alias("start"), F.lit(True).alias("own"), F.lit(2**31 - 1).alias("end"),
                            F.lit(None).cast(SPAN).alias("span")))
    ordered = F.array_sort(F.concat(tagged(others, False), tagged(spans, True), last))
    start = F.struct(F.lit(0).alias("reach"), F.lit(None).cast(SPAN).alias("held"))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), collect_fold(
        ordered, start, f"struct<reach:int,held:{SPAN}>", SPAN, step)).otherwise(spans)


def masked(text: Column, spans: Column) -> Column:
    """The text with ``<kind>`` in place of every span (start, end, kind); overlaps are joined.

    Spans are first turned into the gaps between them.  A place in a string is found by counting
    its characters, so the text is cut into one stretch per block of gaps before it is cut finely.
    """
    gap = "struct<start:int,end:int,kind:string>"

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        before = F.struct(at.alias("start"), span["start"].alias("end"), span["kind"].alias("kind")).cast(gap)
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, before)

    def stretch(gaps: Column) -> Column:
        first = F.get(gaps, 0)["start"]
        part = F.substring(text, first + 1, F.element_at(gaps, -1)["end"] - first)
        return let(part, lambda p: F.array_join(F.transform(gaps, lambda g: F.concat(
            F.substring(p, g["start"] - first + 1, g["end"] - g["start"]), g["kind"])), ""))

    end = F.array(F.struct(F.length(text).alias("start"), F.length(text).alias("end"), F.lit("").alias("kind")))
    shown = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("kind")))
    gaps = collect_fold(F.concat(F.array_sort(shown), end), F.lit(0), "int", gap, step)
    return let(gaps, lambda whole: F.array_join(F.transform(
        F.sequence(F.lit(1), F.size(whole), F.lit(BLOCK)), lambda k: stretch(F.slice(whole, k, F.lit(BLOCK)))), ""))


def listed(spans: dict[str, Column], by_start: bool) -> Column:
    """``kind:start:end`` of all spans, joined by commas.

    ``spans`` maps kinds to span arrays.  The order is by start, then kind, or by kind, then start.
    """
    def entries(rank: int, kind: str) -> Column:
        return F.transform(spans[kind], lambda s: F.struct(
            (s["start"] if by_start else F.lit(rank)).alias("first"),
            (F.lit(rank) if by_start else s["start"]).alias("second"),
            F.concat_ws(":", F.lit(kind), s["start"].cast("string"), s["end"].cast("string")).alias("entry")))

    ordered = F.array_sort(F.concat(*[entries(rank, kind) for rank, kind in enumerate(spans)]))
    return F.array_join(F.transform(ordered, lambda e: e["entry"]), ",")
