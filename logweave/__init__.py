"""logweave: log, clickstream and text analytics on Spark DataFrames.

Building blocks live in ``operators`` (filters, joins, aggregates, rankings,
sampling, set operations, layout and user functions), ``functions`` (column
expressions), ``sources`` (readers, parsers and writers), ``plans`` (batch
reports as DataFrame -> DataFrame functions) and ``streaming`` (Structured
Streaming jobs).  ``jobs`` holds runnable entry points that read a folder of
Parquet tables and return a result DataFrame.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
