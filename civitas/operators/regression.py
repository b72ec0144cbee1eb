"""Per-group linear trend models over standardized columns.

Fits run as grouped aggregates (sums of products), so the number of Spark
jobs does not depend on the number of groups and each group is fitted from
partial sums merged across partitions - a hot group costs no more than a
normal one.  Global statistics are a one-row table, broadcast to every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from civitas.functions.scalars import with_scalars


def stats_row(stats: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pivot the long statistics table (column, mean, stddev, ...) into one wide row."""
    aggs = []
    for c in cols:
        aggs += [F.max(F.when(F.col("column") == c, F.col("mean"))).alias(f"{c}__mean"),
                 F.max(F.when(F.col("column") == c, F.col("stddev"))).alias(f"{c}__sd")]
    return stats.agg(*aggs)


def zscore(x: Column, mean: Column, sd: Column) -> Column:
    """(x - mean) / sd, null when sd is zero or null."""
    return F.when(sd != 0, (x.cast("double") - mean) / sd)


def unscale(z: Column, mean: Column, sd: Column) -> Column:
    """Inverse of :func:`zscore`: z * sd + mean."""
    return z * sd + mean


def standardize(df: DataFrame, cols: Sequence[str], stats_wide: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add a z-score column ``names[c]`` for every ``c`` in ``cols`` using the one-row ``stats_wide``."""
    joined = with_scalars(df, stats_wide)
    out = joined.select(*df.columns, *[
        zscore(F.col(c), F.col(f"{c}__mean"), F.col(f"{c}__sd")).alias(names[c]) for c in cols])
    return out


def time_split(df: DataFrame, order: str, train_end: int = 20, test_at: int = 21) -> DataFrame:
    """Add ``split``: 'train' up to ``train_end``, 'test' at ``test_at``, null otherwise."""
    return df.withColumn("split", F.when(F.col(order) <= train_end, F.lit("train"))
                         .when(F.col(order) == test_at, F.lit("test")))


def ordinal_split(df: DataFrame, position: str, cutoff: int) -> DataFrame:
    """Add ``split``: 'train' for positions up to ``cutoff``, 'test' after it."""
    return df.withColumn("split", F.when(F.col(position) <= cutoff, F.lit("train")).otherwise(F.lit("test")))


def fit_with_intercept(df: DataFrame, key: str, x: str, targets: dict[str, str]) -> DataFrame:
    """Ordinary least squares with an intercept, per ``key``: key, target, slope, intercept, n_train."""
    rows = [F.struct(F.lit(name).alias("target"), F.regr_slope(F.col(col), F.col(x)).alias("slope"),
                     F.regr_intercept(F.col(col), F.col(x)).alias("intercept")) for name, col in targets.items()]
    fitted = df.groupBy(key).agg(F.count(F.lit(1)).alias("n_train"), F.array(*rows).alias("m"))
    return fitted.select(key, F.explode("m").alias("m"), "n_train").select(key, "m.target", "m.slope", "m.intercept",
                                                                          "n_train")


def fit_through_origin(df: DataFrame, key: str, x: str, targets: dict[str, str]) -> DataFrame:
    """Least-squares slope of each target on ``x`` with no intercept, per ``key``.

    ``targets`` maps the target name reported in the output to its column.
    slope = sum(x*y) / sum(x^2); null when sum(x^2) is 0 or any value used is
    null.  One row per key and target: key, target, slope, n_train.
    """
    xc = F.col(x)
    aggs = [F.count(F.lit(1)).alias("n_train"), F.sum(xc * xc).alias("_sxx"),
            F.max(F.when(xc.isNull(), 1).otherwise(0)).alias("_xnull")]
    for name, col in targets.items():
        yc = F.col(col)
        aggs += [F.sum(xc * yc).alias(f"_sxy_{name}"), F.max(F.when(yc.isNull(), 1).otherwise(0)).alias(f"_ynull_{name}")]
    sums = df.groupBy(key).agg(*aggs)
    rows = [F.struct(
        F.lit(name).alias("target"),
        F.when((F.col("_xnull") == 0) & (F.col(f"_ynull_{name}") == 0) & (F.col("_sxx") != 0),
               F.col(f"_sxy_{name}") / F.col("_sxx")).alias("slope")) for name in targets]
    return sums.select(key, F.explode(F.array(*rows)).alias("m"), "n_train").select(key, "m.target", "m.slope", "n_train")


def as_of_row(df: DataFrame, key: str, order: str, preferred, fallback, keep: Sequence[str],
              used: str = "week_used") -> DataFrame:
    """Per key, the row at ``preferred`` if present, else the row at ``fallback``.

    An as-of lookup with a one-step tolerance, done as one grouped ``max_by``.
    Requires ``preferred > fallback``.
    """
    cand = df.filter(F.col(order).isin(preferred, fallback))
    picked = cand.groupBy(key).agg(F.max_by(F.struct(F.col(order).alias(used), *keep), F.col(order)).alias("r"))
    return picked.select(key, "r.*")
