"""Reading the input tables and writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from civitas.operators.latest import latest_by
from civitas.session import fresh_dir


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Parquet scan of one table; filters and projections reach the scan."""
    return spark.read.parquet(table_path(base, name))


def read_csv(spark: SparkSession, path: str, schema=None, string_cols=()) -> DataFrame:
    """CSV with a header line and double-quoted fields; types inferred unless ``schema`` is given.

    Columns named in ``string_cols`` are kept as text (ids with leading zeros, codes).
    """
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", "false")
    if schema is None:
        inferred = reader.option("inferSchema", "true").csv(path).schema
        schema = StructType([StructField(f.name, StringType() if f.name in string_cols else f.dataType, True)
                             for f in inferred.fields])
    df = reader.schema(schema).csv(path)
    return df.select(*[F.col(c).cast("string").alias(c) if c in string_cols else F.col(c) for c in df.columns])


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Make a DataFrame queryable by ``spark.sql`` under ``name``."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a parquet table and return its path.

    The default mode refuses to overwrite an existing folder.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def upsert_latest(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Append the newest row per key of ``updates`` to the table at ``path``; return each key's row of greatest ``order``.

    Older rows that arrive late, and updates repeated after a failure, change nothing.
    """
    write_table(latest_by(updates, keys, order), path, "append")
    return latest_by(spark.read.parquet(path), keys, order)


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back.

    Cuts the lineage (a lost executor recomputes from the written files, not
    from the raw input) and leaves the result as a table others can read.
    """
    path = fresh_dir(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)
