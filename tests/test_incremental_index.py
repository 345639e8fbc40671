"""The index that follows a stream of document lines."""

from __future__ import annotations

import tempfile

from tessera.operators.search import build_index
from tessera.sources.documents import parse_documents
from tessera.streaming.jobs import incremental_index


def test_every_batch_is_counted_once_and_added_to_the_earlier_ones(spark):
    base = tempfile.mkdtemp(prefix="tessera-index-")
    # made up for the test: document 1 comes again in the second delivery
    deliveries = [[("1", "cat cat dog"), ("2", "dog bird")], [("1", "cat fish"), ("3", "fish")]]
    lines = [[(f'<doc id="{i}" url="u" title="t">{text}</doc>',) for i, text in d] + [("stray line",)] for d in deliveries]
    for rows in lines:
        spark.createDataFrame(rows, "value string").coalesce(1).write.mode("append").parquet(f"{base}/landing")
        stream = spark.readStream.schema("value string").parquet(f"{base}/landing")
        incremental_index(stream, f"{base}/index", f"{base}/checkpoint", available_now=True).awaitTermination()
    everything = spark.createDataFrame(lines[0] + lines[1], "value string")
    wanted = build_index(everything, parse_documents(everything, keep=())).weights
    rows = lambda df: sorted((r.doc_id, r.pos, r.term, round(r.weight, 12)) for r in df.collect())
    assert rows(spark.read.parquet(f"{base}/index")) == rows(wanted)
    second = spark.read.parquet(f"{base}/checkpoint/term-counts/batch=1").collect()
    assert {(r.doc_id, r.term, r.n) for r in second} == {("1", "cat", 1), ("1", "fish", 1), ("3", "fish", 1), (None, None, 3)}
