"""Assign documents to output shards by jump consistent hashing of a stable key.

The shard of a row depends only on its key and the number of shards, so no ring
table is stored, shards can be computed anywhere, and going from n to n+1 shards
moves only the rows that land in the new shard (about 1 in n+1).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.sources.tables import read_table

SHARDS = 16
#: Rows of a shard are numbered within so many blocks, so that no task sorts a whole shard.
SLOT_BLOCKS = 4096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key, by the jump consistent hash."""
    state = keys.astype(np.uint64)
    shard = np.full(len(state), -1, np.int64)
    jump = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump[moving] = ((shard[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number (0 to ``shards`` - 1) of a 64-bit key column."""
    @F.pandas_udf("int")
    def pick(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))
    return pick(key)


def assign_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with its size, text checksum, shard, slot in the shard, and shard if one more is added.

    Columns ``size`` (UTF-8 bytes of ``text`` plus 1), ``text_crc32``, ``law``,
    ``shard``, ``slot`` and ``grown_shard`` replace input columns of the same
    names.  Slots number each shard's rows from 0 without gaps.  A null text
    counts as empty; rows with a null key share one shard; rows with equal keys
    stay in one shard and get slots of their own.
    """
    hashed = F.xxhash64(F.col(key))
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = docs.withColumns({
        "size": F.octet_length(text).cast("long") + 1,
        "text_crc32": F.crc32(text.cast("binary")),
        "law": F.lit("key"),
        "shard": shard_of(hashed, shards),
        "grown_shard": shard_of(hashed, shards + 1),
        "_block": F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_BLOCKS)).cast("int"),
    })
    # One row per shard and block: at most shards * SLOT_BLOCKS rows, however many documents.
    counts = (docs.select(shard_of(hashed, shards).alias("shard"),
                          F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_BLOCKS)).cast("int").alias("_block"))
              .groupBy("shard", "_block").agg(F.count("*").alias("_n")))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy(key, "text_crc32", "size")
    return (placed.withColumn("_row", F.row_number().over(within) - 1)
            .join(F.broadcast(starts), ["shard", "_block"])
            .withColumn("slot", (F.col("_start") + F.col("_row")).cast("long"))
            .drop("_block", "_row", "_start"))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write rows with a ``shard`` column as one folder per shard, each shard spread over several files."""
    spread = assigned.repartition("shard", F.floor(F.col("slot") / 100_000))
    spread.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard, slot and next shard of every document, without its text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
