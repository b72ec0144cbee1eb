"""Grouped rates, shares and column statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from civitas.functions.scalars import with_scalars


def rate_by(df: DataFrame, groups: Sequence[str], numerator: str, denominator: str,
            name: str = "rate") -> DataFrame:
    """Per group, ``sum(numerator) / sum(denominator)`` (a fraction, null for a zero denominator)."""
    return df.groupBy(*groups).agg(
        F.try_divide(F.sum(numerator).cast("double"), F.sum(denominator).cast("double")).alias(name))


def share_by(df: DataFrame, groups: Sequence[str], value: str, name: str = "share",
             total: float | Column | None = None) -> DataFrame:
    """Per group, its ``sum(value)`` over the sum across all groups.

    The grand total is computed from the data unless ``total`` is given.  It is
    a one-row aggregate of the grouped result, used as a scalar subquery that
    reuses the grouped shuffle, so the input is scanned and shuffled once.  A zero total
    gives null shares.
    """
    grouped = df.groupBy(*groups).agg(F.sum(value).alias("_part"))
    if total is None:
        tot = grouped.agg(F.sum("_part").alias("_total"))
        joined = with_scalars(grouped, tot)
    else:
        joined = grouped.withColumn("_total", total if isinstance(total, Column) else F.lit(total))
    return joined.select(
        *groups,
        F.when(F.col("_total") != 0, F.col("_part").cast("double") / F.col("_total").cast("double")).alias(name))


def column_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean, sample variance and sample standard deviation of each column, one row per column.

    All columns are summarised in a single aggregation pass (partial
    aggregates per partition, one tiny final merge).
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.var_samp(x).alias(f"{c}__var"),
                 F.stddev_samp(x).alias(f"{c}__sd")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"{c}__mean").alias("mean"),
                     F.col(f"{c}__var").alias("variance"), F.col(f"{c}__sd").alias("stddev")) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def distinct_keys(df: DataFrame, key: str, limit: int | None = None) -> DataFrame:
    """Distinct values of ``key``; with ``limit``, the smallest ``limit`` of them (a top-k, not a sample)."""
    keys = df.select(key).distinct()
    return keys if limit is None else keys.orderBy(key).limit(limit)
