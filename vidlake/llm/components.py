"""Connected components of a table of links, by joins that never gather a component."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.llm.blocks import keep


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for all linked nodes but the roots.

    Every node points to its smallest neighbour, chains of pointers are
    shortened by doubling, and the links between what remains are contracted,
    until none is left.  Each round at least halves the number of nodes.
    """
    a, b = links.columns
    left = keep(spark, links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).filter("hi <> lo").distinct(), "links")
    found = None
    while not left.isEmpty():
        point = keep(spark, left.groupBy("hi").agg(F.min("lo").alias("lo")), "pointers")
        while True:
            ahead = point.select(F.col("hi").alias("lo"), F.col("lo").alias("next"))
            moved = keep(spark, point.join(ahead, "lo", "left").select("hi", F.coalesce("next", "lo").alias("lo"), "next"), "pointers")
            point = moved.select("hi", "lo")
            if moved.filter("next is not null").isEmpty():
                break
        to = lambda name: point.select(F.col("hi").alias(name), F.col("lo").alias(f"{name}_root"))
        if found is None:
            found = point.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        else:
            older = found.join(to("root"), "root", "left").select("node", F.coalesce("root_root", "root").alias("root"))
            found = older.union(point.select(F.col("hi").alias("node"), F.col("lo").alias("root")))
        found = keep(spark, found, "roots")
        joined = left.join(to("hi"), "hi", "left").join(to("lo"), "lo", "left").select(
            F.coalesce("hi_root", "hi").alias("x"), F.coalesce("lo_root", "lo").alias("y"))
        left = keep(spark, joined.select(F.greatest("x", "y").alias("hi"), F.least("x", "y").alias("lo"))
                    .filter("hi <> lo").distinct(), "links")
    return left.selectExpr("hi node", "lo root") if found is None else found
