"""accesslens: web-server access-log analytics on Apache Spark.

The library turns raw access-log lines into a de-duplicated, zstd-compressed
Parquet snapshot grown night by night behind a strict high-water mark, and
offers reports over that snapshot as plain ``DataFrame -> DataFrame``
functions built from Spark's own column functions.

Layout:

* ``sources``   – reading the snapshot, the raw lines and the site table;
                  parsing CSV log lines; the versioned snapshot store.
* ``functions`` – column expressions (request split, UTC day, agent labels,
                  referer tests).
* ``operators`` – reusable DataFrame operators (per-group top-k, null-aware
                  exclusion, skew-safe sessionisation, PageRank, ...).
* ``plans``     – the reports and jobs themselves.
* ``streaming`` – Structured Streaming ingest and live reports.
"""

__version__ = "0.1.0"
