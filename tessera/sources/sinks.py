"""Writing results as text folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_lines(df: DataFrame, path: str, line: Column | str = "value",
                order_by: list | None = None, single_file: bool = False) -> None:
    """Write one text line per row to a new folder at ``path``; fail if it already exists.

    ``single_file`` writes one file, with rows in ``order_by`` order; use it only for
    results of bounded size such as top-k reports.  Otherwise every task writes its own part.
    """
    out = df.select((line if not isinstance(line, str) else df[line]).alias("value"),
                    *(order_by or []))
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    out.select("value").write.mode("errorifexists").text(path)
