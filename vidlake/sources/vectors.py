"""Vector indexes: one Parquet table holding ids, texts, vectors and the encoder name."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def save_index(df: DataFrame, path: str, replace: bool = False) -> str:
    """Write a vector table and return its path.

    An existing table at ``path`` is an error unless ``replace`` is set.
    """
    df.write.mode("overwrite" if replace else "errorifexists").parquet(path)
    return path


def load_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a vector table written by ``save_index``."""
    return spark.read.parquet(path)


def replace_table(df: DataFrame, name: str, base: str) -> str:
    """Make ``name`` stand for the rows of ``df`` in SQL; returns the folder under ``base`` that holds them.

    The rows are written first, and only then does the name turn to them in one
    step, so that readers find either the old table or the new one, and a write
    that fails leaves the old one readable.  ``df`` may read the old table, and
    its columns may differ.  A name that belongs to a table made otherwise is refused.
    """
    path = f"{base.rstrip('/')}/{name}/version={uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return path
