"""Curate an entity's landed files as they arrive, matching a batch curation of everything landed.

Each micro-batch of new files is typed, filtered and reduced to one row per
(run, key), merged with the curated rows of the runs it touches, and published in
their place together with the runs' quality reports.  Each batch reads and writes
only the runs it touches, once, and readers see a run's old rows until its new ones
are complete.  Because picking the greatest row is associative and idempotent, the
result is the batch curation of all files seen so far, whatever the split
into batches, the arrival order, late files, or a batch repeated after a
restart.  Progress is kept in
the stream checkpoint, so a restart processes only files not yet committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidlake.operators.curate import drop_missing, type_entity
from vidlake.operators.dedup import latest_per_key
from vidlake.operators.quality import evaluate_entity
from vidlake.schemas import Entity, landed_schema
from vidlake.sources.published import Published


def curated_table(out: str, entity: Entity) -> Published:
    return Published(f"{out}/curated/{entity.name}")


def quality_table(out: str, entity: Entity) -> Published:
    return Published(f"{out}/quality/{entity.name}")


def _best(rows: DataFrame, entity: Entity) -> DataFrame:
    return latest_per_key(rows, ["run_id", entity.key], ["published_at", *entity.tiebreak]).select(*entity.curated_columns)


def curate_batch(batch: DataFrame, entity: Entity, curated: Published, quality: Published) -> None:
    """Merge one micro-batch of landed rows into the ``curated`` table, and its runs' reports into ``quality``."""
    spark = batch.sparkSession
    runs = [r["run_id"] for r in batch.select("run_id").distinct().collect()]
    if not runs:
        return
    new = _best(drop_missing(type_entity(batch, entity), entity.required), entity)
    curated.publish(_best(new.unionByName(curated.read(spark, new.schema, runs)), entity), runs)
    seen = spark.createDataFrame([(r,) for r in runs], "run_id string")
    quality.publish(evaluate_entity(curated.read(spark, new.schema, runs), entity, seen), runs)


def curate_on_arrival(spark: SparkSession, landing: str, entity: Entity, out: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, fmt: str = "json"):
    """Start a stream over ``landing`` that curates every new file; returns the StreamingQuery.

    Files are read with the entity's fixed landed schema.  The trigger
    processes everything available (in batches of ``max_files_per_trigger``
    files) and stops; schedule it, or call it again when files land.
    """
    reader = spark.readStream.schema(landed_schema(entity)).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream, tables = reader.load(landing), (curated_table(out, entity), quality_table(out, entity))
    return (stream.writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint)
            .foreachBatch(lambda df, batch_id: curate_batch(df, entity, *tables)).start())


def run_until_caught_up(spark: SparkSession, landing: str, entity: Entity, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every file landed so far, then return the curated table."""
    query = curate_on_arrival(spark, landing, entity, out, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_curated(spark, out, entity)


def read_curated(spark: SparkSession, out: str, entity: Entity) -> DataFrame:
    """The curated table of ``entity`` under ``out``, in curated column order."""
    empty = type_entity(spark.createDataFrame([], landed_schema(entity)), entity)
    return curated_table(out, entity).read(spark, empty.select(*entity.curated_columns).schema)
