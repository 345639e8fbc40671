"""Structured Streaming jobs: continuous ingest, running counts and rankings, live search.

Each job takes a streaming DataFrame (for example ``spark.readStream.schema(...).parquet``
over a landing folder, or ``read_text_stream``), output paths and a checkpoint folder on
shared storage, and returns the started ``StreamingQuery``.  Progress and state live in the
checkpoint, so a stopped job restarted with the same checkpoint neither loses nor repeats
input.
"""
