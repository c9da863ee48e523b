"""Scalar column functions.  All are native Spark expressions (no Python UDF)."""
