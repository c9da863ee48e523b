"""Reading named Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Load table ``name`` stored as ``<base>/<name>.parquet``.

    The scan is lazy: Catalyst pushes later filters and projections into it.
    """
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is there, in whatever store Spark reads it from; a store that fails raises."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(location)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what lies in the folder ``path``, nothing if it isn't there."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return sorted(f.getPath().getName() for f in files.listStatus(location)) if files.exists(location) else []


def read_tables(spark: SparkSession, path: str, glob: str = "*.parquet",
                recursive: bool = False) -> DataFrame:
    """Load every Parquet part file under ``path`` whose name matches ``glob``.

    With ``recursive`` the folder tree is walked and partition folders are not
    turned into columns; otherwise ``key=value`` folders become columns as usual.
    """
    reader = spark.read.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)
