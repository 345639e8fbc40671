"""String expressions: tokenisers, keys and output formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms are maximal runs of ASCII letters; everything else separates them.
ASCII_TERM_PATTERN = "[A-Za-z]+"


def space_tokens(line: Column) -> Column:
    """Tokens of ``line`` split at every U+0020, empty tokens kept (m spaces give m+1)."""
    return F.split(line, " ", -1)


def space_tokens_trimmed(line: Column) -> Column:
    """Space tokens with each line's trailing empty tokens dropped.

    An empty line still yields one empty token, a non-empty line of spaces yields none,
    and leading empty tokens stay.
    """
    stripped = F.rtrim(line, F.lit(" "))
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def ascii_runs(text: Column) -> Column:
    """Maximal runs of ASCII letters in ``text``, case kept (lower-case them after exploding).

    Terms are extracted before lower-casing so that characters such as the Kelvin sign,
    which lower-case to an ASCII letter, still act as separators.
    """
    return F.regexp_extract_all(text, F.lit(ASCII_TERM_PATTERN), 0)


def exact_datetime(text: Column) -> Column:
    """``text`` as a time without zone if it is a valid ``yyyy-MM-dd HH:mm:ss``, else NULL."""
    written = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & ~text.endswith("\n")
    return F.when(written, text.try_cast("timestamp_ntz"))


def hour_key(datetime_text: Column) -> Column:
    """Pickup hour key: drop the last six characters, then keep the last two (fewer if short).

    For ``2024-01-01 08:05:00`` this is ``08``; malformed text yields whatever characters
    sit in those places.
    """
    head = F.substring(datetime_text, F.lit(1), F.greatest(F.length(datetime_text) - 6, F.lit(0)))
    return F.right(head, F.lit(2))


def tuple_line(key: Column, value: Column) -> Column:
    """The saved text form of a pair: ``(key,value)``."""
    return F.concat(F.lit("("), key, F.lit(","), value, F.lit(")"))
