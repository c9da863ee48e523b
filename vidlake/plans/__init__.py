"""Runnable jobs.  Each public function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one ``<name>.parquet`` per landed table.
"""
