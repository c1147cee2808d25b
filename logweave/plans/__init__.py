"""Batch reports as DataFrame -> DataFrame functions.

Inputs are typed DataFrames (parsed logs or tables); parameters default to
the values the reports have always used.  Reading and writing stay in
``logweave.jobs`` and ``logweave.sources``.
"""
