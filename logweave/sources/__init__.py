"""Readers, parsers and writers.

``tables`` reads the Parquet tables a job is pointed at (batch or stream),
``device_log``, ``news_feed`` and ``scores`` turn raw log lines and messages
into typed rows with a quarantine for bad input, and ``files``, ``jdbc`` and
``catalog`` hold the sinks.
"""
