"""Raw tagged document lines to (doc_id, text).

A document line looks like ``<doc id="ID" url="..." title="...">BODY</doc>``.  The id is
the text between the first ``id="`` and the first ``" url=``; the body is everything after
the first ``">`` without its last six characters (the closing tag).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_OPEN = 'id="'
ID_CLOSE = '" url='
BODY_OPEN = '">'
CLOSING_TAG_LENGTH = 6


def _markers(value: Column) -> tuple[Column, Column, Column]:
    return F.instr(value, ID_OPEN), F.instr(value, ID_CLOSE), F.instr(value, BODY_OPEN)


def is_document(value: Column) -> Column:
    """The line carries all three markers needed to extract an id and a body."""
    id_open, id_close, body_open = _markers(value)
    return (id_open > 0) & (id_close > 0) & (body_open > 0)


def parse_documents(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One (doc_id, text) row per document line; other lines are dropped.

    Ids stay strings and may repeat (revisions, reloaded lines).  An id whose closing
    marker comes before its opening one is empty, as is a body of six characters or fewer.
    """
    value = F.col("value")
    id_open, id_close, body_open = _markers(value)
    id_start = id_open + len(ID_OPEN)
    doc_id = F.substring(value, id_start, F.greatest(id_close - id_start, F.lit(0)))
    body_start = body_open + len(BODY_OPEN)
    body_length = F.length(value) - body_start + 1 - CLOSING_TAG_LENGTH
    text = F.substring(value, body_start, F.greatest(body_length, F.lit(0)))
    return lines.where(is_document(value)).select(*keep, doc_id.alias("doc_id"),
                                                   text.alias("text"))


def document_rejects(lines: DataFrame) -> DataFrame:
    """Lines that are not documents, one row per (file_name, line_no), raw value kept."""
    return (lines.where(~is_document(F.col("value")))
            .select("file_name", "line_no", "value")
            .dropDuplicates(["file_name", "line_no"]))


# Reference SQL (DuckDB): document id and body of every document line of wiki_lines.
PARSE_DOCUMENTS_SQL = """
SELECT file_name, line_no,
       substring(value, instr(value, 'id="') + 4,
                 greatest(instr(value, '" url=') - instr(value, 'id="') - 4, 0)) AS doc_id,
       substring(value, instr(value, '">') + 2,
                 greatest(length(value) - instr(value, '">') - 7, 0)) AS text
FROM wiki_lines
WHERE instr(value, 'id="') > 0 AND instr(value, '" url=') > 0 AND instr(value, '">') > 0
"""
