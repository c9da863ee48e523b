"""Reading part files by name, and replacing named tables."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from vidlake.plans import retrieval
from vidlake.sources.tables import read_tables
from vidlake.sources.vectors import replace_table
from vidlake.testing import diff, duckdb_rows, register_views, spark_rows


def test_part_files_are_found_at_any_depth(spark, scratch):
    rows = spark.range(100).withColumn("x", F.col("id") % 3)
    rows.filter("x = 0").repartition(3).write.parquet(f"{scratch}/a")
    rows.filter("x = 1").write.parquet(f"{scratch}/b/c=1/d")
    rows.filter("x = 2").write.parquet(f"{scratch}/b/e")
    rows.write.json(f"{scratch}/b/other")
    assert spark_rows(read_tables(spark, scratch, "*.parquet", recursive=True)) == spark_rows(rows)
    one = next(f for f in sorted(os.listdir(f"{scratch}/b/e")) if f.endswith(".parquet"))
    assert read_tables(spark, scratch, one, recursive=True).filter("x <> 2").isEmpty()


def test_a_failed_replacement_leaves_the_old_table(spark, scratch):
    replace_table(spark.range(5), "replaced_numbers", scratch)
    broken = spark.range(9).withColumn("id", F.when(F.col("id") > 7, F.raise_error(F.lit("made up"))).otherwise(F.col("id")))
    with pytest.raises(Exception, match="made up"):
        replace_table(broken, "replaced_numbers", scratch)
    assert spark.sql("SELECT count(*) FROM replaced_numbers").first()[0] == 5
    replace_table(spark.table("replaced_numbers").withColumn("x", F.lit("new")), "replaced_numbers", scratch)
    assert spark.table("replaced_numbers").columns == ["id", "x"] and spark.table("replaced_numbers").count() == 5
    spark.sql("DROP VIEW replaced_numbers")


def test_the_last_run_holds_the_vector_table(spark, odd):
    con = duckdb.connect()
    register_views(con, odd, ["vector_runs", "comment_vectors"])
    names, want = duckdb_rows(con, retrieval.REPLACE_VECTOR_TABLE_SQL)
    found = retrieval.replace_vector_table(spark, odd)
    assert found.columns == names and spark_rows(found) == want, diff(spark_rows(found), want)
