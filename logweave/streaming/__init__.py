"""Structured Streaming jobs.

``sources`` opens streams (a table folder, text files, a message bus),
``runner`` starts queries with a checkpoint each, ``partials`` writes
idempotent per-micro-batch partial aggregates and merges them on read, and
``news``, ``words``, ``shop`` and ``ads`` hold the live reports.
"""
