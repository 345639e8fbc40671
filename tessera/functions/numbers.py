"""Strict parsing of numeric text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with at most one point, optional exponent,
# with surrounding white space (space, tab, CR, LF) allowed.  Group 1 is the number itself.
DECIMAL_PATTERN = (
    r"^[ \t\r\n]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\r\n]*\z"
)


# Characters a decimal number may contain: digits, sign, point, exponent and the white space
# allowed around it.
DECIMAL_CHARACTERS = "0123456789+-.eE \t\r\n"


def strict_double(text: Column) -> Column:
    """``text`` as a double when it is a finite decimal, else NULL.

    Spark's own cast also accepts ``nan``, ``inf``, hexadecimal floats and suffixes such as
    ``1d``; those, empty fields and overflowing exponents all become NULL here, so one bad
    field can never turn into a number that takes over a ranking.

    A field passes when it consists only of ``DECIMAL_CHARACTERS`` and Spark's cast accepts
    it, which admits exactly the strings matching ``DECIMAL_PATTERN`` but costs a character
    translation instead of a regular-expression match.  ``nullif`` evaluates its input once.
    """
    only_decimal = F.translate(text, DECIMAL_CHARACTERS, "") == ""
    value = F.when(only_decimal, text.try_cast("double"))
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))
