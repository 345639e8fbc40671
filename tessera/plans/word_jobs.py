"""Word-count jobs: a report delivered to the caller, and a saved count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.operators.words import report_lines, saved_lines, word_count
from tessera.session import materialize
from tessera.sources.sinks import write_lines


def word_count_report(lines: DataFrame) -> DataFrame:
    """Every distinct token with its count and a ``word: count`` report line."""
    return report_lines(word_count(lines)).select("word", "n", "line")


def word_count_saved(lines: DataFrame, out_dir: str) -> DataFrame:
    """Count tokens with trailing empty tokens dropped and save ``(word,count)`` lines.

    Every task writes its own part of the folder; writing fails if ``out_dir`` exists.
    Returns the saved rows, read back from the counts written once.
    """
    counts = materialize(saved_lines(word_count(lines, keep_trailing_empty=False)), "word-counts")
    write_lines(counts, out_dir, "line")
    return counts.select("word", "n", "line")
