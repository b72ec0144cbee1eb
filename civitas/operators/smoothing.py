"""Holt and Holt-Winters smoothing of many series: fits, forecasts, bounds.

The level/trend/season recurrences read their own previous output, which no
window function can express, so each series is handed to a vectorized NumPy
kernel through ``groupBy(series_id).applyInPandas``: Spark shuffles and
schedules the series, Arrow moves them in batches, and one kernel call runs
every candidate set of constants at once (candidates are a vector axis, time is
the only loop).  Series are short (one point per period), so one series always
fits a task.

Kinds: ``level`` (level only), ``holt`` (level and trend), ``additive`` and
``multiplicative`` (level, trend and a season of period ``p``).  Formulas, with one-step fit
yhat[t] and states l, b, s:

* level: start l[1] = y[1], no trend; yhat[t] = l[t-1]
* holt: start l[2] = y[2], b[2] = y[2] - y[1]; yhat[t] = l[t-1] + b[t-1]
* seasonal: start from a classical decomposition of the first 2p points
  (intercept and slope of its trend give l[p], b[p]; its seasonal figure gives
  s[1..p]); yhat[t] = l[t-1] + b[t-1] (+ or x) s[t-p]
* b[t] = beta (l[t] - l[t-1]) + (1 - beta) b[t-1]
* forecast fit[h] = l[n] + h b[n] (+ or x) s[n - p + 1 + (h-1) mod p]
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("holt", "additive", "multiplicative")
Z95 = 1.959964  # standard normal quantile for a two-sided 95% interval
#: Series whose forecasts a task makes in one pass.
SERIES_AT_ONCE = 1000
#: Series of similar length whose fitted paths a task holds at once.
FITS_AT_ONCE = 200


# ---------------------------------------------------------------- kernels (one series)


def decomposition_start(y: np.ndarray, p: int, kind: str) -> tuple[float, float, np.ndarray]:
    """Starting level, trend and p seasons from the decomposition of the first 2p points.

    ``y`` may hold one series per column; each result then has a last axis for them.
    """
    head, half = y[:2 * p], p // 2
    weights = np.r_[0.5, np.ones(p - 1), 0.5] / p if p % 2 == 0 else np.ones(p) / p
    values = np.stack([weights @ head[i:i + len(weights)] for i in range(2 * p - len(weights) + 1)])
    trend = np.full(head.shape, np.nan)
    trend[half:half + len(values)] = values
    detrended = head / trend if kind == "multiplicative" else head - trend
    figure = np.nanmean(detrended.reshape(2, p, *head.shape[1:]), axis=0)
    figure = figure / figure.mean(axis=0) if kind == "multiplicative" else figure - figure.mean(axis=0)
    x = np.arange(1, len(values) + 1, dtype=float)
    x -= (middle := x.mean())
    slope = x @ values / (x @ x)
    return values.mean(axis=0) - slope * middle, slope, figure


def min_points(kind: str, p: int) -> int:
    return {"level": 2, "holt": 3}.get(kind, 2 * p)


def run(y: np.ndarray, kind: str, alpha, beta, gamma=0.0, p: int = 12, paths: bool = True):
    """Run the recurrence for K candidate constant sets at once.

    ``alpha``, ``beta``, ``gamma`` broadcast to shape (K,).  ``y`` is one series for all sets, or holds a series
    per column for each of K sets or for a single one.  Returns a dict with
    ``sse`` (K,), the final ``level``/``trend`` (K,), the last p ``seasons`` (p, K)
    and, when ``paths`` is set, per-step ``yhat``/``l``/``b``/``s`` arrays (T, K)
    for t = first fitted point .. n.
    """
    alpha, beta, gamma = (np.atleast_1d(np.asarray(v, dtype=float)) for v in (alpha, beta, gamma))
    k = max(alpha.size, beta.size, gamma.size, np.size(y[0]))
    alpha, beta, gamma = (np.broadcast_to(v, (k,)) for v in (alpha, beta, gamma))
    n = len(y)
    mult = kind == "multiplicative"
    if kind == "level":
        lvl = np.full(k, y[0])
        trd = np.zeros(k)
        beta = np.zeros(k)
        start = 1
        season = None
    elif kind == "holt":
        lvl = np.full(k, y[1])
        trd = np.full(k, y[1] - y[0])
        start = 2
        season = None
    else:
        # One by one, so that no digit of a series' fit depends on how many others are fitted with it.
        starts = [decomposition_start(one, p, kind) for one in np.ascontiguousarray(np.atleast_2d(y.T))]
        l0, b0, fig = (np.stack(part, axis=-1) for part in zip(*starts))
        lvl, trd = np.full(k, l0), np.full(k, b0)
        season = np.broadcast_to(fig, (p, k)).copy()  # s[t-p] for the next p steps, ring order
        start = p
    steps = n - start
    sse = np.zeros(k)
    if paths:
        out = {name: np.empty((steps, k)) for name in ("yhat", "l", "b", "s")}
    with np.errstate(all="ignore"):
        for i in range(steps):
            yt = y[start + i]
            if season is None:
                yhat = lvl + trd
                new_l = alpha * yt + (1 - alpha) * (lvl + trd)
                s_new = None
            else:
                s_old = season[i % p]
                if mult:
                    yhat = (lvl + trd) * s_old
                    new_l = alpha * (yt / s_old) + (1 - alpha) * (lvl + trd)
                    s_new = gamma * (yt / new_l) + (1 - gamma) * s_old
                else:
                    yhat = lvl + trd + s_old
                    new_l = alpha * (yt - s_old) + (1 - alpha) * (lvl + trd)
                    s_new = gamma * (yt - new_l) + (1 - gamma) * s_old
                season[i % p] = s_new
            trd = beta * (new_l - lvl) + (1 - beta) * trd
            lvl = new_l
            err = yt - yhat
            sse += err * err
            if paths:
                out["yhat"][i], out["l"][i], out["b"][i] = yhat, lvl, trd
                out["s"][i] = s_new if s_new is not None else np.nan
    res = {"sse": sse, "level": lvl, "trend": trd, "start": start}
    if season is not None:
        # reorder the ring so row j is s[n - p + 1 + j]
        res["seasons"] = np.roll(season, -(steps % p), axis=0)
    if paths:
        res.update(out)
    return res


def run_one(y: np.ndarray, kind: str, alpha: float, beta: float, gamma: float = 0.0, p: int = 12) -> dict:
    """What :func:`run` returns for a single set of constants, many times sooner: plain numbers need no vectors."""
    seasonal, times = kind in ("additive", "multiplicative"), kind == "multiplicative"
    if kind == "level":
        return run(y, kind, alpha, beta, gamma, p)
    start = p if seasonal else 2
    level, trend, ring = decomposition_start(y, p, kind) if seasonal else (y[1], y[1] - y[0], np.zeros(0))
    level, trend, ring = float(level), float(trend), ring.tolist()
    sse, season, steps = 0.0, math.nan, []
    try:
        for i, value in enumerate(y[start:].tolist()):
            ahead = level + trend
            if times:
                old = ring[i % p]
                guess, new = ahead * old, alpha * (value / old) + (1 - alpha) * ahead
                ring[i % p] = season = gamma * (value / new) + (1 - gamma) * old
            elif seasonal:
                old = ring[i % p]
                guess, new = ahead + old, alpha * (value - old) + (1 - alpha) * ahead
                ring[i % p] = season = gamma * (value - new) + (1 - gamma) * old
            else:
                guess, new = ahead, alpha * value + (1 - alpha) * ahead
            trend = beta * (new - level) + (1 - beta) * trend
            level = new
            sse += (value - guess) * (value - guess)
            steps.append((guess, level, trend, season))
    except ZeroDivisionError:  # vectors carry on with infinite values
        return run(y, kind, alpha, beta, gamma, p)
    paths = np.array(steps, dtype=float).reshape(-1, 4, 1)
    out = {"sse": np.array([sse]), "level": np.array([level]), "trend": np.array([trend]), "start": start,
           **{name: paths[:, i] for i, name in enumerate(("yhat", "l", "b", "s"))}}
    return out | {"seasons": np.roll(np.array(ring)[:, None], -(len(steps) % p), axis=0)} if seasonal else out


def run_many(series: list[np.ndarray], kind: str, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray, p: int = 12) -> dict:
    """Final states of many series, each with its own constants, in one pass over time.

    Returns ``level``, ``trend`` and ``seasons`` as :func:`run` does, and ``variance``, that of the one-step errors.
    """
    lengths = np.array([len(y) for y in series])
    order = np.argsort(-lengths, kind="stable")  # those still going at any time come first
    lengths, alpha, beta, gamma = (np.asarray(v)[order] for v in (lengths, alpha, beta, gamma))
    values = np.ones((lengths[0], len(series)))
    for column, i in enumerate(order):
        values[:lengths[column], column] = series[i]
    seasonal, times = kind in ("additive", "multiplicative"), kind == "multiplicative"
    start = p if seasonal else min_points(kind, p) - 1
    with np.errstate(all="ignore"):
        if seasonal:
            level, trend, ring = decomposition_start(values, p, kind)
        else:
            level, ring = values[start - 1].copy(), np.zeros((p, len(series)))
            trend = values[1] - values[0] if kind == "holt" else np.zeros(len(series))
        errors = np.zeros((lengths[0] - start, len(series)))
        for i, going in enumerate(np.searchsorted(-lengths, -np.arange(start, lengths[0]))):
            now, a, b, old = values[start + i, :going], alpha[:going], beta[:going], ring[i % p, :going]
            ahead = level[:going] + trend[:going]
            errors[i, :going] = now - (ahead * old if times else ahead + old)
            new = a * (now / old if times else now - old) + (1 - a) * ahead
            if seasonal:
                ring[i % p, :going] = gamma[:going] * (now / new if times else now - new) + (1 - gamma[:going]) * old
            if kind != "level":
                trend[:going] = b * (new - level[:going]) + (1 - b) * trend[:going]
            level[:going] = new
        steps = lengths - start
        apart = np.where(np.arange(len(errors))[:, None] < steps, errors - errors.sum(axis=0) / steps, 0)
        variance = np.where(steps > 1, (apart ** 2).sum(axis=0) / (steps - 1), np.nan)
    seasons = np.take_along_axis(ring, (np.arange(p)[:, None] + steps) % p, axis=0)
    back = np.argsort(order)
    return {"level": level[back], "trend": trend[back], "seasons": seasons[:, back], "variance": variance[back]}


def forecasts(state: dict, kind: str, k: int, p: int = 12) -> np.ndarray:
    """fit[h] for h = 1..k (first axis) from each final state."""
    base = state["level"] + np.arange(1, k + 1, dtype=float)[:, None] * state["trend"]
    if kind in ("level", "holt"):
        return base
    s = state["seasons"][np.arange(k) % p]
    return base * s if kind == "multiplicative" else base + s


def forecast(state: dict, kind: str, k: int, p: int = 12) -> np.ndarray:
    """fit[h] for h = 1..k from the final state of a single-candidate run."""
    return forecasts(state, kind, k, p)[:, 0]


def halfwidths(state: dict, kind: str, variance: np.ndarray, alpha: np.ndarray, beta: np.ndarray, gamma: np.ndarray,
               k: int, p: int = 12, z: float = Z95) -> np.ndarray:
    """z * sqrt(variance V[h]) for h = 1..k (first axis) and each final state with its constants."""
    j = np.arange(1, k, dtype=float)[:, None]
    psi = alpha * (1 + j * (0.0 if kind == "level" else beta))
    if kind in ("additive", "multiplicative"):
        psi = psi + np.where(j % p == 0, gamma * (1 - alpha), 0.0)
    with np.errstate(all="ignore"):
        if kind == "multiplicative":
            s = state["seasons"]
            total = np.stack([((psi[:h] * (s[h % p] / s[(h - np.arange(1, h + 1)) % p])) ** 2).sum(axis=0) for h in range(k)])
        else:
            total = np.concatenate([np.zeros((1, psi.shape[1])), np.cumsum(psi ** 2, axis=0)])
        return z * np.sqrt(variance * (1.0 + total))


def interval_halfwidth(state: dict, kind: str, resid: np.ndarray, alpha: float, beta: float, gamma: float,
                       k: int, p: int = 12, z: float = Z95) -> np.ndarray:
    """z * sqrt(sigma^2 V[h]) for h = 1..k, sigma^2 the sample variance of one-step residuals."""
    sigma2 = float(np.var(resid, ddof=1)) if len(resid) > 1 else float("nan")
    constants = (np.array([float(c)]) for c in (alpha, beta, gamma))
    return halfwidths(state, kind, np.array([sigma2]), *constants, k, p, z)[:, 0]


# ---------------------------------------------------------------- Spark wrappers


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` into at least as many partitions as the cluster has cores.

    Series tables are small in bytes but each series costs real CPU, so the
    partition count is set explicitly (AQE does not merge an explicit count)
    and the grouped kernels below run on every core.  The grouping that
    follows reuses this partitioning without another shuffle.
    """
    sc = df.sparkSession.sparkContext
    n = max(sc.defaultParallelism, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "1")))
    return df.repartition(n, *keys)


def whole_series(series: DataFrame) -> DataFrame:
    """One row per series with its times ``t`` and values ``y`` in order, spread over all cores."""
    points = (spread(series.select("series_id", "t", "y"), "series_id").groupBy("series_id")
              .agg(F.array_sort(F.collect_list(F.struct("t", "y"))).alias("points")))
    return points.select("series_id", F.col("points.t").alias("t"), F.col("points.y").alias("y"))


def usable(y: np.ndarray, kind: str, p: int) -> bool:
    """Whether a series is long and positive enough for a fit of this kind."""
    if len(y) < min_points(kind, p) or np.isnan(y).any():
        return False
    return not (kind == "multiplicative" and (y <= 0).any())


FIT_SCHEMA = "series_id string, t int, y double, yhat double, level double, trend double, season double"


def fit(series: DataFrame, kind: str, alpha: float, beta: float, gamma: float | None = None, p: int = 12) -> DataFrame:
    """One-step fits and states of every series with given constants (rows from the first fitted t)."""
    g = 0.0 if gamma is None else float(gamma)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(name, np.asarray(t, dtype="int32"), np.asarray(y, dtype=float)) for name, t, y in zip(batch["series_id"], batch["t"], batch["y"])]
            rows = sorted((row for row in rows if usable(row[2], kind, p)), key=lambda row: len(row[2]))
            for some in (rows[at:at + FITS_AT_ONCE] for at in range(0, len(rows), FITS_AT_ONCE)):
                names, times, series = zip(*some)
                values = np.ones((len(series[-1]), len(series)))  # what follows a shorter series changes none of its steps
                for column, y in enumerate(series):
                    values[:len(y), column] = y
                r = run(values, kind, alpha, beta, g, p)
                start, steps = r["start"], np.array([len(y) for y in series]) - r["start"]
                own = np.arange(len(r["yhat"])) < steps[:, None]
                yield pd.DataFrame({
                    "series_id": np.repeat(np.array(names, object), steps), "t": np.concatenate([t[start:] for t in times]),
                    "y": values[start:].T[own], **{name: r[path].T[own] for name, path in (("yhat", "yhat"), ("level", "l"), ("trend", "b"), ("season", "s"))}})

    out = whole_series(series).mapInPandas(fitted, FIT_SCHEMA)
    return out if kind in ("additive", "multiplicative") else out.drop("season")


FORECAST_SCHEMA = "series_id string, kind string, h int, fit double, lwr double, upr double"


def forecast_with_bounds(series: DataFrame, constants: DataFrame, k: int = 24, p: int = 12, z: float = Z95) -> DataFrame:
    """Forecasts h = 1..k with normal bounds for each (series, kind) row of ``constants``.

    ``constants`` holds series_id, kind, alpha, beta, gamma, once for each series and kind; it is joined to the
    whole series, and a task goes through its series in batches.
    """
    given = constants.groupBy("series_id").agg(F.collect_list(F.struct(
        "kind", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in ("alpha", "beta", "gamma")])).alias("models"))
    joined = whole_series(series).select("series_id", "y").join(given, "series_id")

    def ahead(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole.iloc[at:at + SERIES_AT_ONCE] for whole in batches for at in range(0, len(whole), SERIES_AT_ONCE)):
            fitting = defaultdict(list)
            for name, values, models in zip(batch["series_id"], batch["y"], batch["models"]):
                y = np.asarray(values, dtype=float)
                for model in models:
                    if usable(y, model["kind"], p):
                        fitting[model["kind"]].append((name, y, model["alpha"], model["beta"], model["gamma"]))
            for kind, some in fitting.items():
                names, series, *constants = zip(*some)
                constants = [np.array(c, dtype=float) for c in constants]
                state = run_many(series, kind, *constants, p)
                fit, width = (v.T.ravel() for v in (
                    forecasts(state, kind, k, p), halfwidths(state, kind, state["variance"], *constants, k, p, z)))
                yield pd.DataFrame({"series_id": np.repeat(np.array(names, object), k), "kind": kind,
                                    "h": np.tile(np.arange(1, k + 1, dtype="int32"), len(names)), "fit": fit,
                                    "lwr": fit - width, "upr": fit + width})

    return spread(joined, "series_id").mapInPandas(ahead, FORECAST_SCHEMA)


def constants_frame(series: DataFrame, kind: str, alpha: float, beta: float, gamma: float | None) -> DataFrame:
    """The same constants for every series, as a ``constants`` table for :func:`forecast_with_bounds`."""
    return series.select("series_id").distinct().select(
        "series_id", F.lit(kind).alias("kind"), F.lit(float(alpha)).alias("alpha"), F.lit(float(beta)).alias("beta"),
        F.lit(None if gamma is None else float(gamma)).cast("double").alias("gamma"))
