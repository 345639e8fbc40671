"""Column expressions shared by the operators.  All are built-in Spark expressions."""

from tessera.functions.numbers import strict_double
from tessera.functions.text import (
    hour_key,
    space_tokens,
    space_tokens_trimmed,
    tuple_line,
)

__all__ = ["strict_double", "hour_key", "space_tokens", "space_tokens_trimmed",
           "tuple_line"]
