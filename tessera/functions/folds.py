"""Helpers for expressions over arrays: naming a value, and folding while collecting results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items that ``collect_fold`` gathers before it joins them to the rest.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def collect_fold(items: Column, state: Column, state_type: str, item_type: str,
                 step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """Go through ``items`` with a running state and collect what the steps give.

    ``step(state, item)`` returns the next state and an item to collect or null.  Results are
    gathered in blocks that are joined at the end, as an array that grows by one is copied each
    time; the work then grows with the number of items and not with its square.
    """
    rows = f"array<{item_type}>"
    inner = f"struct<state:{state_type},found:{rows}>"
    outer = f"struct<state:{state_type},blocks:array<{rows}>>"

    def one(held: Column, item: Column) -> Column:
        following, given = step(held["state"], item)
        return let(given, lambda g: F.struct(following.alias("state"), F.when(
            g.isNotNull(), F.concat(held["found"], F.array(g))).otherwise(held["found"]).alias("found"))).cast(inner)

    def block(held: Column, first: Column, whole: Column) -> Column:
        empty = F.struct(held["state"].alias("state"), F.array().cast(rows).alias("found")).cast(inner)
        return let(F.aggregate(F.slice(whole, first, F.lit(BLOCK)), empty, one), lambda part: F.struct(
            part["state"].alias("state"), F.concat(held["blocks"], F.array(part["found"])).alias("blocks"))).cast(outer)

    empty = F.struct(state.alias("state"), F.array().cast(f"array<{rows}>").alias("blocks")).cast(outer)
    return let(items, lambda whole: F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK)), empty,
        lambda held, first: block(held, first, whole), lambda held: F.flatten(held["blocks"])))
