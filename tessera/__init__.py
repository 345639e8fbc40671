"""tessera: DataFrame jobs for taxi-trip analytics, word counts, TF-IDF search and line fitting.

Every operator is a plain function from Spark DataFrames to Spark DataFrames built from
built-in expressions, so Catalyst can prune columns, push filters into the scan and plan
partial aggregation.  Sub-packages:

* ``sources``   - reading raw text lines and parsing them into typed tables; text sinks.
* ``functions`` - column expressions shared by the operators (strict numbers, tokens, keys).
* ``operators`` - the relational building blocks (rankings, word counts, TF-IDF, fits).
* ``plans``     - whole jobs composed from operators, and table-directory entry points.
* ``streaming`` - Structured Streaming versions of the ingest, ranking, count and search jobs.
"""

__version__ = "0.1.0"
