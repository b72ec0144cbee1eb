"""Many regular time series at once: ``(series_id, t, y)`` with t = 1, 2, ... per series.

Everything here is a window or aggregate plan partitioned by ``series_id``, so
series are processed in parallel and each series stays in one task.  Series are
short by construction (one point per period), so a series never outgrows a task.
The one true recurrence (the EWMA) runs over whole series that arrive in Arrow
batches: growing an array inside ``aggregate`` copies it at every step.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

KEY = "series_id"
#: Series whose values a Python task holds at once.
SERIES_AT_ONCE = 1000


def _w(key: str = KEY):
    return Window.partitionBy(key).orderBy("t")


def sig_round(x: Column, digits: int = 9) -> Column:
    """Round to ``digits`` significant digits (0 stays 0), for tie-aware comparisons."""
    scale = F.lit(digits - 1) - F.floor(F.log10(F.abs(x)))
    return F.when(x == 0, F.lit(0.0)).otherwise(F.expr("1.0") * F.round(x * F.pow(F.lit(10.0), scale), 0) /
                                                F.pow(F.lit(10.0), scale))


def regular_monthly(points: DataFrame, key: str, period: str, value: str, end: Column | None = None,
                    fill: str = "previous") -> DataFrame:
    """Gap-free monthly series: one row per month from each series' first month to its last.

    ``end`` overrides the last month (for example one global last month).
    Missing months take the previous month's value (``fill="previous"``) or
    0 (``fill="zero"``).  Output: key, period, t (from 1), y double.
    """
    bounds = points.groupBy(key).agg(F.min(period).alias("_first"), F.max(period).alias("_last"))
    if end is not None:
        bounds = bounds.withColumn("_last", end)
    cal = bounds.select(
        key, F.posexplode(F.sequence(F.col("_first"), F.col("_last"), F.expr("INTERVAL 1 MONTH"))).alias("_pos", period))
    cal = cal.select(key, period, (F.col("_pos") + 1).cast("int").alias("t"))
    joined = cal.join(points.select(key, period, F.col(value).cast("double").alias("_v")), [key, period], "left")
    if fill == "zero":
        y = F.coalesce(F.col("_v"), F.lit(0.0))
    else:
        y = F.last("_v", ignorenulls=True).over(
            Window.partitionBy(key).orderBy("t").rowsBetween(Window.unboundedPreceding, 0))
    return joined.select(key, period, "t", y.alias("y"))


def moving_average(series: DataFrame, m: int = 10, key: str = KEY) -> DataFrame:
    """Trailing mean of the last ``m`` points; null for t < m."""
    frame = _w(key).rowsBetween(1 - m, 0)
    ma = F.when(F.count("y").over(frame) == m, F.avg("y").over(frame))
    return series.select(key, "t", "y", ma.alias("ma"))


def _flat_forecast(fitted: DataFrame, level: str, k: int, key: str) -> DataFrame:
    """Fits shifted by one step plus ``k`` flat future points: key, t (1..n+k), y, yhat, h.

    ``h`` counts the steps after the last point and is null for the fits, so whoever filters by it spares their work.
    """
    past = fitted.select(key, "t", "y", F.lag(level, 1).over(_w(key)).alias("yhat"), F.lit(None).cast("int").alias("h"))
    last = fitted.groupBy(key).agg(F.max("t").alias("n"), F.max_by(level, "t").alias("_last"))
    future = last.select(key, "n", "_last", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("h")).select(
        key, (F.col("n") + F.col("h")).alias("t"), F.lit(None).cast("double").alias("y"), F.col("_last").alias("yhat"), "h")
    return past.unionByName(future)


def moving_average_forecast(series: DataFrame, m: int = 10, k: int = 20, key: str = KEY) -> DataFrame:
    """Each point predicted by the previous trailing mean; ``k`` future points equal the last mean."""
    return _flat_forecast(moving_average(series, m, key), "ma", k, key)


def _sorted_values(series: DataFrame, key: str) -> DataFrame:
    """Per series, the values as one array ordered by t (series are short and bounded)."""
    return series.groupBy(key).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("t", "y"))), lambda s: s["y"]).alias("ys"),
        F.min("t").alias("t0"))


def ewma(series: DataFrame, alpha: float = 0.25, key: str = KEY) -> DataFrame:
    """Exponentially weighted moving average of every series: s[1] = y[1]; s[t] = alpha*y[t] + (1-alpha)*s[t-1]."""
    rest = 1 - alpha

    def step(level: float | None, y: float | None) -> float | None:
        return None if level is None or y is None else alpha * y + rest * level

    def smoothed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, SERIES_AT_ONCE) for whole in batches for at in range(0, whole.num_rows, SERIES_AT_ONCE)):
            paths = [list(accumulate(ys, step)) for ys in batch.column("ys").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, pa.list_(pa.float64()))], [*batch.schema.names, "path"])

    arr = _sorted_values(series, key)
    path = arr.mapInArrow(smoothed, StructType([*arr.schema, StructField("path", ArrayType(DoubleType()))]))
    return path.select(key, "t0", F.posexplode(F.arrays_zip(F.col("ys").alias("y"), F.col("path").alias("ewma"))).alias("i", "r")).select(
        key, (F.col("t0") + F.col("i")).cast("int").alias("t"), "r.y", "r.ewma")


def ewma_forecast(series: DataFrame, alpha: float = 0.25, k: int = 20, key: str = KEY) -> DataFrame:
    """Each point predicted by the previous smoothed value; ``k`` flat future points."""
    return _flat_forecast(ewma(series, alpha, key), "ewma", k, key)


def ewma_sweep(series: DataFrame, alphas: Sequence[float] = (0.25, 1.0, 0.2, 0.05), key: str = KEY) -> DataFrame:
    """One-step squared error of the EWMA for each alpha; ``is_best`` marks the least (9 significant digits).

    Only the running level and the error sum are carried through the fold.
    """
    arr = _sorted_values(series, key)
    cand = arr.select("*", F.explode(F.array(*[F.lit(float(a)) for a in alphas])).alias("alpha"))
    init = F.struct(F.element_at("ys", 1).alias("s"), F.lit(0.0).alias("sse"))
    a = F.col("alpha")
    fold = F.aggregate(
        F.slice("ys", 2, F.greatest(F.size("ys") - 1, F.lit(0))), init,
        lambda acc, y: F.struct((a * y + (1 - a) * acc["s"]).alias("s"),
                                (acc["sse"] + (y - acc["s"]) * (y - acc["s"])).alias("sse")))
    scored = cand.select(key, "alpha", fold["sse"].alias("sse"))
    best = F.min(sig_round(F.col("sse"))).over(Window.partitionBy(key))
    return scored.select(key, "alpha", "sse", (sig_round(F.col("sse")) == best).alias("is_best"))


def _centered_trend(p: int, key: str) -> Column:
    """Classical centred moving average of order p (2 x p for even p); null near the ends."""
    w = _w(key)
    half = p // 2
    frame = w.rowsBetween(-half, half)
    total = F.sum("y").over(frame)
    count = F.count("y").over(frame)
    if p % 2 == 0:
        value = (total - 0.5 * F.lag("y", half).over(w) - 0.5 * F.lead("y", half).over(w)) / p
        return F.when(count == 2 * half + 1, value)
    return F.when(count == p, total / p)


def decompose(series: DataFrame, kind: str = "additive", p: int = 12, key: str = KEY) -> DataFrame:
    """Classical decomposition: key, t, y, trend, seasonal, remainder.

    Series shorter than 2p (and, for the multiplicative kind, series with any
    y <= 0) give no rows.  Every step is a window within the series, so its points are shuffled once.
    """
    mult = kind == "multiplicative"
    everything = (Window.unboundedPreceding, Window.unboundedFollowing)
    whole = _w(key).rowsBetween(*everything)
    s = series.select(key, "t", "y", _centered_trend(p, key).alias("trend"), ((F.col("t") - 1) % p).alias("phase"),
                      F.count(F.lit(1)).over(whole).alias("_n"), F.min("y").over(whole).alias("_min"))
    s = s.filter(F.col(key).isNotNull() & (F.col("_n") >= 2 * p))
    if mult:
        s = s.filter(F.col("_min") > 0)
    phase = Window.partitionBy(key, "phase").orderBy("t")
    detr = (F.col("y") / F.col("trend")) if mult else (F.col("y") - F.col("trend"))
    s = s.withColumn("_d", detr).select(key, "t", "y", "trend", F.avg("_d").over(phase.rowsBetween(*everything)).alias("_fig"),
                                        F.row_number().over(phase).alias("_year"))
    norm = F.avg(F.when(F.col("_year") == 1, F.col("_fig"))).over(Window.partitionBy(key))  # each phase counts once
    out = s.withColumn("seasonal", (F.col("_fig") / norm) if mult else (F.col("_fig") - norm))
    rem = (F.col("y") / (F.col("trend") * F.col("seasonal"))) if mult else (F.col("y") - F.col("trend") - F.col("seasonal"))
    return out.select(key, "t", "y", "trend", "seasonal", rem.alias("remainder"))


def decomposition_fit(additive: DataFrame, multiplicative: DataFrame, key: str = KEY) -> DataFrame:
    """Series rebuilt from trend and season next to the actual values, for both kinds."""
    a = additive.select(F.lit("additive").alias("kind"), key, "t", "y", (F.col("trend") + F.col("seasonal")).alias("yhat"))
    m = multiplicative.select(F.lit("multiplicative").alias("kind"), key, "t", "y",
                              (F.col("trend") * F.col("seasonal")).alias("yhat"))
    return a.unionByName(m)


def seasonality_choice(fit: DataFrame, key: str = KEY) -> DataFrame:
    """Per series and kind: mse of the rebuilt series; ``is_best`` for the smaller (9 significant digits)."""
    scored = fit.filter(F.col("yhat").isNotNull()).groupBy(key, "kind").agg(
        F.avg(F.pow(F.col("y") - F.col("yhat"), 2)).alias("mse"))
    best = F.min(sig_round(F.col("mse"))).over(Window.partitionBy(key))
    return scored.select(key, "kind", "mse", (sig_round(F.col("mse")) == best).alias("is_best"))
