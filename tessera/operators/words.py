"""Word counts over text lines split at single spaces."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens, space_tokens_trimmed
from tessera.operators.ranking import top_n
from tessera.session import materialize


def split_words(lines: DataFrame) -> DataFrame:
    """One row per space-separated token, with its 1-based ``token_no`` in the line.

    Empty tokens, tabs, carriage returns, punctuation and case stay as written.
    """
    return lines.select("file_name", "line_no",
                        F.posexplode(space_tokens(F.col("value"))).alias("pos", "word")) \
        .select("file_name", "line_no", (F.col("pos") + 1).cast("int").alias("token_no"), "word")


def word_count(lines: DataFrame, keep_trailing_empty: bool = True) -> DataFrame:
    """Occurrences of every distinct token, compared exactly.

    ``keep_trailing_empty=False`` drops each line's trailing empty tokens first, the way a
    JVM ``String.split(" ")`` does.  Counting uses partial aggregation in every task, so a
    very frequent token (the empty string, ``the``) sends one row per task to the shuffle.
    """
    tokens = space_tokens(F.col("value")) if keep_trailing_empty else \
        space_tokens_trimmed(F.col("value"))
    return (lines.select(F.explode(tokens).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_pairs(lines: DataFrame) -> DataFrame:
    """How strongly every two neighbouring words belong together, as a signed log-likelihood ratio.

    A pair is a non-empty word and the next one of its line; a line that was loaded twice counts
    once.  Pairs are counted first, so the totals of a frequent word are added up from one row per
    partner.  The score is negative for words that meet less often than by chance.
    """
    words = F.array_remove(space_tokens(F.col("value")), "")
    once = lines.select("file_name", "line_no", "value").dropDuplicates(["file_name", "line_no"])
    followed = once.select(words.alias("w")).where(F.size("w") > 1).select(F.explode(F.arrays_zip(
        F.slice("w", F.lit(1), F.size("w") - 1).alias("first"), F.slice("w", F.lit(2), F.size("w") - 1).alias("second"))).alias("p"))
    pairs = materialize(followed.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("n")), "word-pairs")
    firsts, seconds = (pairs.groupBy(side).agg(F.sum("n").alias(total)) for side, total in (("first", "a"), ("second", "b")))
    total = F.broadcast(pairs.agg(F.sum("n").alias("t")))

    def part(seen: str, row: str, column: str) -> str:
        return f"CASE WHEN {seen} > 0 THEN ({seen}) * (ln({seen}) + ln(t) - ln({row}) - ln({column})) ELSE 0 END"

    ratio = F.expr("2 * (" + " + ".join([part("n", "a", "b"), part("a - n", "a", "t - b"), part("b - n", "t - a", "b"),
                                          part("t - a - b + n", "t - a", "t - b")]) + ")")
    return pairs.join(firsts, "first").join(seconds, "second").crossJoin(total).select(
        "first", "second", "n", F.when(F.col("n") * F.col("t").cast("double") < F.col("a") * F.col("b").cast("double"), -ratio).otherwise(ratio).alias("score"))


def top_words(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most frequent tokens, ties by token in code-point order."""
    return top_n(counts, "n", ["word"], n)


def report_lines(counts: DataFrame) -> DataFrame:
    """``word: count`` report line for every counted token."""
    return counts.withColumn("line", F.concat(F.col("word"), F.lit(": "),
                                              F.col("n").cast("string")))


def saved_lines(counts: DataFrame) -> DataFrame:
    """``(word,count)`` saved line for every counted token."""
    return counts.withColumn("line", F.concat(F.lit("("), F.col("word"), F.lit(","),
                                              F.col("n").cast("string"), F.lit(")")))


def word_count_by_volume(lines: DataFrame) -> DataFrame:
    """Occurrences of every distinct token in each file."""
    return (lines.select("file_name", F.explode(space_tokens(F.col("value"))).alias("word"))
            .groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n")))


def approx_top_words(lines: DataFrame, support: float = 0.001, error: float = 0.0002) -> DataFrame:
    """Frequent tokens and estimated counts from one sketch of bounded size.

    A token that makes up more than ``support`` of all tokens is reported; its estimate is off
    by at most ``error`` times their number.
    """
    tokens = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    kept, tracked = math.ceil(2 / support), math.ceil(2 / error)
    sketch = tokens.agg(F.expr(f"approx_top_k(word, {kept}, {tracked})").alias("top"),
                        F.count(F.lit(1)).alias("total"))
    return sketch.select("total", F.inline("top").alias("word", "n_est")).where(
        F.col("n_est") >= (support - error) * F.col("total")).select("word", "n_est")



# Reference SQL (DuckDB): every space-separated token with its 1-based position.
SPLIT_WORDS_SQL = """
SELECT file_name, line_no, CAST(t.i AS INTEGER) AS token_no, t.word
FROM (SELECT file_name, line_no, string_split(value, ' ') AS w FROM book_lines) b,
     LATERAL (SELECT unnest(w) AS word, unnest(range(1, len(w) + 1)) AS i) t
"""

# Reference SQL (DuckDB): occurrences of every space-separated token.
WORD_COUNT_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM book_lines) t
GROUP BY word
"""

# Reference SQL (DuckDB): token counts with trailing empty tokens of each line dropped.
WORD_COUNT_TRIMMED_SQL = """
SELECT word, count(*) AS n
FROM (SELECT unnest(CASE WHEN value = '' THEN [''::VARCHAR]
                         WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(value, ' '), ' ') END) AS word
      FROM book_lines) t
GROUP BY word
"""

# Reference SQL (DuckDB): the ten most frequent tokens.
TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n
FROM ({WORD_COUNT_SQL}) c ORDER BY rank LIMIT 10
"""

# Reference SQL (DuckDB): printed report lines.
WORD_COUNT_REPORT_SQL = f"""
SELECT word, n, word || ': ' || CAST(n AS VARCHAR) AS line FROM ({WORD_COUNT_SQL}) c
"""

# Reference SQL (DuckDB): saved lines of the trimmed word count.
WORD_COUNT_SAVED_SQL = f"""
SELECT word, n, '(' || word || ',' || CAST(n AS VARCHAR) || ')' AS line
FROM ({WORD_COUNT_TRIMMED_SQL}) c
"""
