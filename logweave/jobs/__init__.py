"""Runnable jobs: each reads a folder of Parquet tables and returns its result.

Every job has the signature ``job(spark, tables_dir, **parameters)``;
parameters default to the report's usual values.  Jobs that write (tables,
files, quarantines, checkpoints) write below a fresh folder of the shared
work root (see ``logweave.workspace``) and return what they wrote, read back.
"""
