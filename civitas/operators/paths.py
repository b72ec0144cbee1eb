"""Shortest distances from one vertex along weighted directed edges.

Each round follows the edges of those vertices alone whose distance fell in the round
before, and keeps what is shorter than anything known.  A round appends its
improvements to one table, so nothing known is written twice, no list of vertices
reaches the driver, and a lost executor repeats no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.session import fresh_dir
from civitas.sources.tables import materialize


def distances(spark: SparkSession, vertices: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """``vertex`` and its least ``distance`` from ``source``; null where no path leads or ``source`` is no vertex.

    ``edges`` holds src, dst and weight.  Edges with a null, negative or NaN weight are left out.
    """
    vertices = vertices.select("vertex")
    usable = edges.where((F.col("weight") >= 0) & ~F.isnan("weight") & (F.col("src") != F.col("dst")))
    usable = materialize(spark, usable.select("src", "dst", "weight"), "usable_edges")
    folder, step = fresh_dir(spark, "distances"), 0
    schema = "vertex string, distance double, step int"
    vertices.where(F.col("vertex") == source).select("vertex", F.lit(0.0).alias("distance")).write.parquet(f"{folder}/step=0")
    known = spark.read.schema(schema).parquet(folder)
    while not (latest := known.where(F.col("step") == step)).isEmpty():
        best = known.groupBy("vertex").agg(F.min("distance").alias("known"))
        reached = (latest.join(usable, latest["vertex"] == usable["src"])
                   .groupBy(F.col("dst").alias("vertex")).agg(F.min(F.col("distance") + F.col("weight")).alias("distance")))
        shorter = reached.join(best, "vertex", "left").where(F.col("known").isNull() | (F.col("distance") < F.col("known")))
        step += 1
        shorter.select("vertex", "distance").write.parquet(f"{folder}/step={step}")
        known = spark.read.schema(schema).parquet(folder)
    return vertices.join(known.groupBy("vertex").agg(F.min("distance").alias("distance")), "vertex", "left")
