"""Runnable jobs: each reads the landed tables from a folder and returns its result.

Every job is a function of ``(spark, folder)`` where ``folder`` holds the
tables as ``<name>.parquet``. Jobs that write (lake tables, raw-zone files,
stream outputs) write under the session's shared checkpoint folder.
"""
