"""Reading raw text lines, parsing them into typed tables, and writing text results."""

from tessera.sources.documents import document_rejects, parse_documents
from tessera.sources.lines import load_lines, number_lines
from tessera.sources.sinks import write_lines
from tessera.sources.trips import (
    TRIP_COLUMNS,
    field_count,
    is_header,
    parse_trips,
    trip_line_rejects,
)

__all__ = ["load_lines", "number_lines", "write_lines", "parse_documents", "document_rejects", "TRIP_COLUMNS",
           "field_count", "is_header", "parse_trips", "trip_line_rejects"]
