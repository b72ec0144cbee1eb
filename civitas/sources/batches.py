"""Plain Parquet tables that a streaming job adds to, one folder ``batch=<id>`` per micro-batch.

A batch repeated after a failure overwrites its own folder.  What a key holds now follows
from the rows of all batches: the row of the latest one, or a sum.  Tables whose batches look up
their keys' earlier rows are also laid out by ranges of the key, so that such a lookup
reads only the ranges it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

#: Neighbouring keys of a range, and the number of ranges; beyond their product ranges are used again.
RANGE_KEYS, RANGES = 100_000, 1024


def start_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Make sure that ``table`` can be read before its first batch."""
    write_batch(spark.createDataFrame([], schema), table, -1)


def write_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of ``table`` with the ``batch`` that brought them."""
    return spark.read.schema(StructType(schema.fields).add("batch", LongType())).parquet(table)


def key_range(key: str) -> Column:
    return F.pmod(F.floor(F.col(key) / RANGE_KEYS), F.lit(RANGES)).cast("int")


def write_keyed_batch(rows: DataFrame, table: str, batch_id: int, key: str) -> DataFrame:
    """Write a batch by ranges of the whole-number column ``key``; return all rows so far of the keys in it, with their ``batch``."""
    spark, schema = rows.sparkSession, StructType(rows.schema.fields)
    (rows.withColumn("range", key_range(key)).hint("rebalance", "range")
     .write.mode("overwrite").partitionBy("range").parquet(f"{table}/batch={batch_id}"))
    written = spark.read.schema(schema.add("batch", LongType()).add("range", IntegerType())).parquet(table)
    new = written.where(F.col("batch") == batch_id)
    touched = [r.range for r in new.select("range").distinct().collect() if r.range is not None]  # RANGES numbers at most
    earlier = written.where((F.col("batch") < batch_id) & F.col("range").isin(touched))
    return new.unionByName(earlier.join(new.select(key).distinct(), key, "left_semi")).drop("range")
