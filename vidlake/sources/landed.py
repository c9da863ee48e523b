"""Landed JSON Lines, curated Parquet and quality reports on shared storage.

Layout under a base folder::

    raw/<entity>/run_id=<id>/part-*.json        landed rows, UTF-8 JSON Lines
    curated/<entity>/run_id=<id>/part-*.parquet  curated rows
    quality/run_id=<id>/entity=<name>/...        rule results

Every write replaces only the runs that it is given (by default those in the
written rows), so rerunning a run is idempotent and other runs survive.  A run
that is given but has no rows ends up empty.  Run ids are text throughout.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vidlake.operators.curate import type_entity
from vidlake.schemas import Entity, landed_schema
from vidlake.sources.tables import path_exists

#: Property of the SQL tables that ``register_tables`` makes.
MADE_HERE = "vidlake.registered"


def read_raw(spark: SparkSession, path: str, entity: Entity, multiline: bool = False,
             with_run: bool = True) -> DataFrame:
    """Scan landed JSON with the entity's fixed schema; the schema is never inferred.

    Malformed lines become all-null rows (permissive mode), which the
    required-value filter of curation removes.  ``multiline`` reads files that
    hold one JSON array instead of one record per line.
    """
    schema = landed_schema(entity) if with_run else T.StructType(
        [*entity.raw_schema.fields, T.StructField("run_id", T.StringType())])
    reader = spark.read.schema(schema).option("mode", "PERMISSIVE")
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.json(path)


def run_id_from(execution_id: str | None, request_id: str | None = None) -> str | None:
    """The run id of a workflow execution: the last ':' segment of its id, else the request id."""
    if execution_id:
        return execution_id.rsplit(":", 1)[-1]
    return request_id


def _overwrite_runs(df: DataFrame, path: str, fmt: str, partition_by: list[str],
                    run_ids: Iterable[str] | None = None, **options: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy(*partition_by).format(fmt).save(path))
    if run_ids is None:
        return
    filled = {r["run_id"] for r in df.select("run_id").distinct().collect()}
    for run in sorted(set(run_ids) - filled):
        folder = f"{path}/run_id={quote(run, safe=' ')}"
        if path_exists(df.sparkSession, folder):
            df.limit(0).drop("run_id").write.mode("overwrite").format(fmt).save(folder)


def write_runs(df: DataFrame, path: str, run_ids: Iterable[str] | None = None) -> str:
    """Write any table with a run_id as Parquet under ``<path>/run_id=<id>/``; returns the path."""
    _overwrite_runs(df, path, "parquet", ["run_id"], run_ids)
    return path


def read_curated(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Curated rows written under ``path``, in curated column order and with run ids as text."""
    empty = type_entity(spark.createDataFrame([], landed_schema(entity)), entity)
    return spark.read.schema(empty.select(*entity.curated_columns).schema).parquet(path).select(*entity.curated_columns)


def write_raw(tables: dict[str, DataFrame], base: str, run_ids: Iterable[str] | None = None) -> dict:
    """Write each entity's rows as JSON Lines under ``raw/<entity>/run_id=<id>/``.

    Null fields are written as ``null`` rather than left out.  Returns a
    manifest: the entity paths and the run ids.
    """
    paths = {}
    for name, df in tables.items():
        path = f"{base.rstrip('/')}/raw/{name}"
        _overwrite_runs(df, path, "json", ["run_id"], run_ids, ignoreNullFields="false", encoding="UTF-8")
        paths[name] = path
    return {"run_ids": sorted(run_ids) if run_ids is not None else None, "paths": paths}


def write_curated(df: DataFrame, base: str, entity: Entity, run_ids: Iterable[str] | None = None) -> str:
    """Write curated rows as Parquet under ``curated/<entity>/run_id=<id>/``; returns the path."""
    return write_runs(df, f"{base.rstrip('/')}/curated/{entity.name}", run_ids)


def write_quality_report(report: DataFrame, base: str) -> str:
    """Store rule results under ``quality/run_id=<id>/entity=<name>/``; returns the path."""
    path = f"{base.rstrip('/')}/quality"
    _overwrite_runs(report, path, "parquet", ["run_id", "entity"])
    return path


def register_tables(spark: SparkSession, tables: dict[str, str]) -> None:
    """Make curated folders queryable in SQL as external tables; a failure only warns.

    ``tables`` maps a table name to its folder.  A table that this function made
    earlier is made anew, so that it has exactly the folder's partitions; its
    files stay.  Any other table of that name is left alone, with a warning.
    """
    for name, path in tables.items():
        try:
            if spark.catalog.tableExists(name):
                own = spark.sql(f"SHOW TBLPROPERTIES {name}").filter(F.col("key") == MADE_HERE)
                if own.isEmpty():
                    warnings.warn(f"table {name} exists and was not made here; not registering {path}",
                                  RuntimeWarning, stacklevel=2)
                    continue
                spark.sql(f"DROP TABLE {name}")
            found = spark.read.parquet(path)
            columns = ", ".join(f"`{c}` {'string' if c == 'run_id' else kind}" for c, kind in found.dtypes)
            spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (run_id) "
                      f"LOCATION '{path}' TBLPROPERTIES ('{MADE_HERE}' = 'true')")
            spark.catalog.recoverPartitions(name)
        except Exception as exc:
            warnings.warn(f"could not register table {name}: {exc}", RuntimeWarning, stacklevel=2)
