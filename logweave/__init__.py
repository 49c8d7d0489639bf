"""logweave: web-server access-log analytics on Spark DataFrames.

The library turns Common Log Format (CLF) text into a typed request table,
sets malformed lines aside with a reason, extracts and exports lines by
predicate or time range, and reports on traffic, status codes, hosts,
endpoints, sessions and streams.  Every operator is a DataFrame -> DataFrame
function built from Spark's own expressions, so Catalyst plans it and the same
code runs on a laptop or a cluster.

Packages:

* ``logweave.functions``  column expressions: the CLF grammar, stamps, charsets
* ``logweave.sources``    readers and writers of text, legacy archives, tables
* ``logweave.operators``  ingest, extraction and the analytical operators
* ``logweave.plans``      multi-step batch jobs: the report, incremental loads
* ``logweave.streaming``  Structured Streaming jobs over a collector feed
* ``logweave.jobs``       one ready-made job per report, reading a folder of tables
"""

__version__ = "0.1.0"
