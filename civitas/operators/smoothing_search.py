"""Smoothing constants of least one-step squared error, for many series at once.

The squared error of a Holt or Holt-Winters fit has several valleys, some of
them narrow: with a quick trend the fit swings, and one level constant may happen
to swing along with the data.  So every series is first scored on a grid, fine in
the level constant and denser towards 0, where the best constants of smooth series
lie.  From the best valleys of that grid the constants go downhill with damped
Gauss-Newton steps, whose exact derivatives are carried along with the recurrence.
Grid and walk are in single precision; the lowest few starts of each series then go on
in double precision until they arrive.

One pass over time serves the whole grid of a few series, or many starts of many series
(a vector axis); Spark spreads the series over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.smoothing import KINDS, decomposition_start, run_one, usable, whole_series

#: Grid of the level, trend and season constant.
LEVELS = np.concatenate([[1e-6, 0.001, 0.004, 0.012, 0.03], np.linspace(0.05, 0.25, 11), np.linspace(0.3, 1, 15)])
TRENDS = np.array([0, 0.003, 0.01, 0.03, 0.08, 0.2, 0.4, 0.7, 0.85, 1])
SEASONS = np.array([0, 0.03, 0.1, 0.25, 0.5, 0.75, 1])
LEAST = np.array([LEVELS[0], 0, 0])
#: Starts taken for each trend constant of the grid.
STARTS = 8
ROUNDS = 100
#: A start has arrived when ``CALM_STEPS`` steps lowered its error by less than this share, or no step of any size does.
SMALL, CALM_STEPS = 1e-7, 3
LEAST_DAMPING, MOST_DAMPING = 1e-7, 1e9
#: Rounds that every start walks, then the share of the way at which two starts count as next to each other.
FREE_ROUNDS, NEXT_TO = 2, 0.004
STEPS_LEFT = 30
#: ``SMALL`` and ``CALM_STEPS`` of the walk in single precision; its lowest starts of each series are then finished in double.
ROUGH, ROUGH_STEPS = 1e-3, 2
FINISHERS, WITHIN = 4, 1.1
SERIES_AT_ONCE, FITS_AT_ONCE, POINTS_AT_ONCE = 1000, 40_000, 4096


class Errors:
    """One-step squared errors of several series under one kind of smoothing, with their derivatives."""

    def __init__(self, series: list[np.ndarray], kind: str, p: int):
        self.kind, self.p = kind, p
        self.seasonal = kind in ("additive", "multiplicative")
        self.constants = {"level": 1, "holt": 2}.get(kind, 3)
        self.first = {"level": 1, "holt": 2}.get(kind, p)
        self.lengths = np.array([len(y) for y in series])
        self.y = np.ones((self.lengths.max(), len(series)))
        for i, y in enumerate(series):
            self.y[:len(y), i] = y
        if self.seasonal:
            self.level, self.trend, self.season = decomposition_start(self.y, p, kind)
        else:
            self.level, self.season = self.y[self.first - 1], np.zeros((p, len(series)))
            self.trend = self.y[1] - self.y[0] if kind == "holt" else np.zeros(len(series))

    def rough(self) -> Errors:
        """The same errors in single precision, in units of each series' size: enough to tell valleys apart, in half the time."""
        out, ratio = copy(self), self.kind == "multiplicative"
        within = np.arange(len(self.y))[:, None] < self.lengths
        middle = 0 if ratio else self.y.sum(axis=0, where=within) / self.lengths
        size = np.abs(self.y - middle).max(axis=0, where=within, initial=0)
        size = np.where(size > 0, size, 1)
        out.y, out.level, out.trend, out.season = (a.astype(np.float32) for a in (
            (self.y - middle) / size, (self.level - middle) / size, self.trend / size, self.season / (1 if ratio else size)))
        return out

    def __call__(self, owner: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Error of series ``owner[k]`` under the constants ``points[k]``, infinite where the fit breaks down."""
        return self.slopes(owner, points)[0]

    def on_grid(self, grid: np.ndarray) -> np.ndarray:
        """Error of every series (first axis) under each constants of ``grid``, infinite where the fit breaks down.

        A few series of similar length at a time meet the whole grid, so that the states stay in the processor's cache.
        """
        scores = np.zeros((len(self.lengths), len(grid)), self.y.dtype)
        order, many = np.argsort(self.lengths, kind="stable"), max(1, FITS_AT_ONCE // len(grid))
        for at in range(0, len(order), many):
            some = order[at:at + many]
            scores[some] = self._on_grid(some, grid)
        return np.where(np.isfinite(scores), scores, np.inf)

    def _on_grid(self, some: np.ndarray, grid: np.ndarray) -> np.ndarray:
        shape, times = (len(some), len(grid)), self.kind == "multiplicative"
        alpha, beta, gamma = (np.tile(c.astype(self.y.dtype), (len(some), 1)) for c in grid.T)
        rise, turn = alpha * beta, gamma if times else gamma * (1 - alpha)
        scores, total = np.empty(shape, self.y.dtype), np.zeros(shape, self.y.dtype)
        ahead, error, surprise, change = np.empty((4, *shape), self.y.dtype)
        level, trend = (np.repeat(start[some, None], len(grid), axis=1) for start in (self.level, self.trend))
        ring = np.repeat(self.season[:, some, None], len(grid), axis=2)
        values, lengths = self.y[:, some, None], self.lengths[some]
        with np.errstate(all="ignore"):
            for t in range(self.first, lengths.max()):
                season = ring[(t - self.first) % self.p]
                np.add(level, trend, out=ahead)
                if times:
                    np.subtract(values[t], np.multiply(ahead, season, out=error), out=error)
                    np.divide(error, season, out=surprise)
                else:
                    np.subtract(values[t], ahead, out=error)
                    if self.seasonal:
                        error -= season
                    surprise = error
                np.add(ahead, np.multiply(alpha, surprise, out=change), out=level)
                trend += np.multiply(rise, surprise, out=change)
                if times:
                    np.subtract(np.divide(values[t], level, out=change), season, out=change)
                    season += np.multiply(turn, change, out=change)
                elif self.seasonal:
                    season += np.multiply(turn, surprise, out=change)
                total += np.multiply(error, error, out=change)
                for i in np.flatnonzero(lengths == t + 1):
                    scores[i] = total[i]
        return scores

    def slopes(self, owner: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Errors, half their gradient (constants, k) and the Gauss-Newton half of their curvature."""
        order = np.argsort(-self.lengths[owner], kind="stable")
        parts = [self._slopes(owner[some], points[some])
                 for some in (order[at:at + POINTS_AT_ONCE] for at in range(0, len(order), POINTS_AT_ONCE))]
        back = np.argsort(order)
        return tuple(np.concatenate(part, axis=-1)[..., back] for part in zip(*parts))

    def _slopes(self, owner: np.ndarray, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`slopes`, for few enough points to stay in the processor's cache, those of long series first.

        A surprise moves the level by ``alpha``, the trend by ``rise`` and the season by ``turn`` times its size.
        Each state holds its derivatives by these three (first axis) and then its value, which mostly follow the
        same rule; the chain rule then gives the derivatives by the constants.
        """
        alpha, beta, gamma = np.ascontiguousarray(points.T, self.y.dtype)
        m, size, times = self.constants, len(owner), self.kind == "multiplicative"
        rise, turn = alpha * beta, gamma if times else gamma * (1 - alpha)
        values, lengths = self.y.take(owner, axis=1), self.lengths[owner]
        level, trend, ring = (np.zeros((*shape, m + 1, size), self.y.dtype) for shape in ((), (), (self.p,)))
        level[m], trend[m], ring[:, m] = self.level[owner], self.trend[owner], self.season[:, owner]
        sums, over = np.zeros((m + 1, m + 1, size), self.y.dtype), np.zeros((self.p, m + 1, size), self.y.dtype)
        change, longest = np.empty_like(level), lengths[0]
        going = np.searchsorted(-lengths, -np.arange(longest))  # points whose series has a value at each time
        with np.errstate(all="ignore"):
            for t in range(self.first, longest):
                place = (t - self.first) % self.p
                season, ahead = ring[place], over[place]  # ``ahead`` becomes the forecast less the value
                level += trend
                if times:
                    np.multiply(level, season[m], out=ahead)
                    ahead[:m] += np.multiply(level[m], season[:m], out=change[:m])
                    ahead[m] -= values[t]
                    excess = ahead / season[m]
                    excess[:m] -= np.multiply(excess[m] / season[m], season[:m], out=change[:m])
                else:
                    if self.seasonal:
                        np.add(level, season, out=ahead)
                    else:
                        ahead[:] = level
                    ahead[m] -= values[t]
                    excess = ahead
                level -= np.multiply(alpha, excess, out=change)
                level[0] -= excess[m]
                if m > 1:
                    trend -= np.multiply(rise, excess, out=change)
                    trend[1] -= excess[m]
                if times:
                    aim = values[t] / level[m]
                    np.multiply(aim / level[m], level[:m], out=change[:m])
                    change[:m] += season[:m]
                    np.subtract(season[m], aim, out=change[m])
                    season[2] -= change[m]
                    season -= np.multiply(turn, change, out=change)
                elif self.seasonal:
                    season -= np.multiply(turn, excess, out=change)
                    season[2] -= excess[m]
                ahead[:, going[t]:] = 0
                if place == self.p - 1 or t == longest - 1:
                    for i in range(m + 1):
                        for j in range(i + 1):
                            sums[i, j] += np.einsum("tk,tk->k", over[:place + 1, i], over[:place + 1, j])
            for i in range(m + 1):
                sums[:i, i] = sums[i, :i]
            sums = sums.astype(float)
            # Derivatives of alpha, rise and turn by the constant of each, and of all three by the level constant.
            own, cross = (np.ones(size), alpha, 1 if times else 1 - alpha), (0, beta, 0 if times else -gamma)

            def by_constants(slopes: np.ndarray) -> np.ndarray:
                out = np.stack([own[i] * slopes[i] for i in range(m)])
                for i in range(1, m):
                    out[0] += cross[i] * slopes[i]
                return out

            gradient = by_constants(sums[:m, m])
            curvature = by_constants(by_constants(sums[:m, :m]).swapaxes(0, 1))
        return np.where(np.isfinite(sums[m, m]), sums[m, m], np.inf), gradient, curvature


def _leading(owner: np.ndarray, points: np.ndarray, reached: np.ndarray, shift: float) -> np.ndarray:
    """Whether each start has the least error of those of its series that are next to it."""
    cells = np.floor(points / NEXT_TO + shift).astype(np.int64)
    key = ((owner * 1024 + cells[:, 0]) * 1024 + cells[:, 1]) * 1024 + cells[:, 2]
    order = np.lexsort((reached, key))
    leads = np.zeros(len(owner), bool)
    leads[order] = np.diff(key[order], prepend=-1) != 0
    return leads


def downhill(errors: Errors, owner: np.ndarray, points: np.ndarray, small: float = SMALL,
             calm_steps: int = CALM_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Walk from each start towards the bottom of its valley; returns the constants reached and their errors.

    Constants stay within their bounds: one that a step would push out is held there for the step.
    A start ends early once a better one of its series walks next to it, or once its steps have become
    so small that ``STEPS_LEFT`` more of them would not bring it down to the best start of its series.
    """
    m = errors.constants
    least, axes = LEAST[:m], np.arange(m)
    points, reached = points.copy(), np.full(len(owner), np.inf)
    at, live = points.copy(), np.arange(len(owner))
    error, gradient, curvature = errors.slopes(owner, at)
    damping, calm, gain = np.full(len(owner), 0.01), np.zeros(len(owner), int), np.full(len(owner), np.inf)
    lowest = np.full(len(errors.lengths), np.inf)
    for turn in range(ROUNDS):
        held = ((at[:, :m].T <= least[:, None]) & (gradient > 0)) | ((at[:, :m].T >= 1) & (gradient < 0))
        # Each constant is measured by its own curvature, so that the damping suits all of them.
        scale = np.sqrt(curvature[axes, axes])
        scale = np.where(scale > 0, scale, 1)
        slope = np.where(held, 0, gradient / scale).T
        matrix = np.moveaxis(np.where(held[:, None] | held, 0, curvature / scale[:, None] / scale), -1, 0)
        matrix[:, axes, axes] = 1 + damping[:, None]
        sound = np.isfinite(matrix).all(axis=(1, 2)) & np.isfinite(slope).all(axis=1)
        matrix, slope = np.where(sound[:, None, None], matrix, np.eye(m)), np.where(sound[:, None], slope, 0)
        step = np.linalg.solve(matrix, slope[..., None])[..., 0] / scale.T
        new = at.copy()
        new[:, :m] = np.clip(at[:, :m] - np.where(np.isfinite(step), step, 0), least, 1)
        new_error, new_gradient, new_curvature = errors.slopes(owner[live], new)
        better = new_error < error
        calm = np.where(better, np.where(error - new_error > small * error, 0, calm + 1), calm)
        gain = np.where(better, error - new_error, gain)
        damping = np.maximum(damping * np.where(better, 0.2, 8), LEAST_DAMPING)
        at, error = np.where(better[:, None], new, at), np.where(better, new_error, error)
        gradient, curvature = np.where(better, new_gradient, gradient), np.where(better, new_curvature, curvature)
        points[live], reached[live] = at, error
        np.minimum.at(lowest, owner[live], error)
        go = (calm < calm_steps) & (damping < MOST_DAMPING)
        if turn >= FREE_ROUNDS:
            go &= (error <= lowest[owner[live]]) | ~better | (error - STEPS_LEFT * gain < lowest[owner[live]])
            go &= _leading(owner, points, reached, turn % 2 / 2)[live]
        if not go.any():
            break
        live, at, error, damping, calm, gain = live[go], at[go], error[go], damping[go], calm[go], gain[go]
        gradient, curvature = gradient[..., go], curvature[..., go]
    return points, reached


def _lowest(owner: np.ndarray, points: np.ndarray, reached: np.ndarray) -> np.ndarray:
    """The ``FINISHERS`` lowest starts of each series, of those next to each other only the lower."""
    leads = np.flatnonzero(_leading(owner, points, reached, 0))
    leads = leads[np.lexsort((reached[leads], owner[leads]))]
    first = np.searchsorted(owner[leads], owner[leads])
    lowest = reached[leads[first]]
    return leads[(np.arange(len(leads)) - first < FINISHERS) & (reached[leads] <= lowest * WITHIN + 1e-9)]


def search(series: list[np.ndarray], kind: str, p: int = 12) -> list[tuple | None]:
    """(alpha, beta, gamma, sse) of least error for each series; constants that the kind lacks are None.

    A series without any finite error gives None.  Equal errors go to the smaller constants.
    """
    if not series:
        return []
    errors, n = Errors(series, kind, p), len(series)
    rough = errors.rough()
    m = errors.constants
    axes = [LEVELS, TRENDS if m > 1 else np.zeros(1), SEASONS if m > 2 else np.zeros(1)]
    grid = np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1).reshape(-1, 3)
    score = rough.on_grid(grid).reshape(n, *map(len, axes))
    # Valleys: no grid neighbour with another level or season constant is lower.
    edge = np.pad(score, ((0, 0), (1, 1), (0, 0), (1, 1)), constant_values=np.inf)
    beside = [edge[:, :-2, :, 1:-1], edge[:, 2:, :, 1:-1], edge[:, 1:-1, :, :-2], edge[:, 1:-1, :, 2:]]
    valley = np.where((score <= np.minimum.reduce(beside)), score, np.inf)
    by_trend = np.moveaxis(valley, 2, 1).reshape(n, len(axes[1]), -1)
    place = np.moveaxis(np.arange(len(grid)).reshape(score.shape[1:]), 1, 0).reshape(len(axes[1]), -1)
    lowest = np.argsort(by_trend, axis=2, kind="stable")[:, :, :STARTS]
    open_ = np.isfinite(np.take_along_axis(by_trend, lowest, axis=2)).ravel()
    starts = place[np.arange(len(place))[:, None], lowest]
    owner = np.repeat(np.arange(n), starts[0].size)
    owner, starts = owner[open_], starts.ravel()[open_]
    best: list[tuple | None] = [None] * n
    if len(owner):
        points, reached = downhill(rough, owner, grid[starts], ROUGH, ROUGH_STEPS)
        last = _lowest(owner, points, reached)
        owner = owner[last]
        points, reached = downhill(errors, owner, points[last])
        order = np.lexsort((*points.T[::-1], reached))[::-1]  # the best comes last
        for k in order[np.isfinite(reached[order])]:
            best[owner[k]] = (*(float(points[k, i]) if i < m else None for i in range(3)), float(reached[k]))
    return best


# ---------------------------------------------------------------- Spark wrappers


def _searched(batches: Iterator[pd.DataFrame], kinds: tuple[str, ...], p: int) -> Iterator[tuple[str, list[tuple]]]:
    """By kind, (series_id, t, y, best constants with their error) of the series that have a fit, some at a time."""
    for batch in batches:
        for at in range(0, len(batch), SERIES_AT_ONCE):
            names, times, values = (batch[c].iloc[at:at + SERIES_AT_ONCE].tolist() for c in ("series_id", "t", "y"))
            values = [np.asarray(y, dtype=float) for y in values]
            for kind in kinds:
                fitting = [i for i, y in enumerate(values) if usable(y, kind, p)]
                found = zip(fitting, search([values[i] for i in fitting], kind, p))
                yield kind, [(names[i], times[i], values[i], best) for i, best in found if best]


def search_constants(series: DataFrame, kinds=KINDS, p: int = 12) -> DataFrame:
    """Per series and kind, the constants with the least one-step squared error (``sse``)."""
    kinds = tuple(kinds)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [(name, kind, *best) for kind, some in _searched(batches, kinds, p) for name, _, _, best in some]
        yield pd.DataFrame(rows, columns=["series_id", "kind", "alpha", "beta", "gamma", "sse"]).astype(
            {c: float for c in ("alpha", "beta", "gamma", "sse")})

    out = whole_series(series).mapInPandas(found, "series_id string, kind string, alpha double, beta double, gamma double, sse double")
    return out.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("beta", "gamma")})


BEST_SCHEMA = ("series_id string, kind string, t int, y double, yhat double, level double, trend double, season double, "
               "alpha double, beta double, gamma double")


def best_fit(series: DataFrame, kinds=KINDS, p: int = 12) -> DataFrame:
    """One-step fits and states of every series and kind with the constants of least error."""
    kinds = tuple(kinds)

    def fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for kind, some in _searched(batches, kinds, p):
            if not some:
                continue
            names, times, values, best = zip(*some)
            runs = [run_one(y, kind, alpha, beta or 0.0, gamma or 0.0, p) for y, (alpha, beta, gamma, _) in zip(values, best)]
            start, steps = runs[0]["start"], [len(r["yhat"]) for r in runs]
            constants = np.repeat(np.array(best, dtype=float), steps, axis=0)
            yield pd.DataFrame({
                "series_id": np.repeat(np.array(names, object), steps), "kind": kind,
                "t": np.concatenate([t[start:] for t in times]).astype("int32"), "y": np.concatenate([y[start:] for y in values]),
                **{name: np.concatenate([r[path][:, 0] for r in runs])
                   for name, path in (("yhat", "yhat"), ("level", "l"), ("trend", "b"), ("season", "s"))},
                "alpha": constants[:, 0], "beta": constants[:, 1], "gamma": constants[:, 2]})

    out = whole_series(series).mapInPandas(fitted, BEST_SCHEMA)
    return out.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("season", "beta", "gamma")})
