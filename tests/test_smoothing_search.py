"""Searched smoothing constants against a search that uses no derivatives and far more points."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from civitas.operators import smoothing as SM
from civitas.operators import smoothing_search as SE
from civitas.plans import incident_trends, routes


def thorough(y: np.ndarray, kind: str, seed: int = 5) -> tuple[float, np.ndarray]:
    """Least error among 6,000 scattered constants and ever closer neighbours of the 30 best."""
    draw = np.random.default_rng(seed)

    def errors(points):
        sse = SM.run(y, kind, *points.T, 12, paths=False)["sse"]
        return np.where(np.isfinite(sse), sse, np.inf)

    points = draw.random((6000, 3))
    points = np.where(draw.random(points.shape) < 0.4, 10 ** (-4 * points), points)
    sse = errors(points)
    order = np.argsort(sse)[:30]
    points, sse, width = points[order], sse[order], np.full(30, 0.1)
    for _ in range(40):
        near = np.clip(points[:, None] + width[:, None, None] * draw.normal(size=(30, 40, 3)) * draw.random((30, 40, 1)), 1e-6, 1)
        found = errors(near.reshape(-1, 3)).reshape(30, 40)
        at = found.argmin(axis=1)
        better = found.min(axis=1) < sse
        points[better], sse[better] = near[better, at[better]], found.min(axis=1)[better]
        width *= np.where(better, 1.3, 0.6)
    return float(sse.min()), points[sse.argmin()]


def by_series(rows) -> dict[str, np.ndarray]:
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.series_id, r.t)):
        out[r.series_id].append(float(r.y))
    return {name: np.array(y) for name, y in out.items()}


def test_nothing_better_for_routes(spark, sf001):
    series = by_series(routes.regular_monthly_series(spark, sf001).collect())
    rows = routes.smoothing_parameter_search(spark, sf001).collect()
    assert {(r.series_id, r.kind) for r in rows} == {
        (name, kind) for name, y in series.items() for kind in SM.KINDS if SM.usable(y, kind, 12)}
    for r in rows:
        y = series[r.series_id]
        assert 0 < r.alpha <= 1 and 0 <= r.beta <= 1 and (r.gamma is None) == (r.kind == "holt")
        assert r.sse == pytest.approx(SM.run(y, r.kind, r.alpha, r.beta, r.gamma or 0.0)["sse"][0], rel=1e-9)
        assert r.sse <= thorough(y, r.kind)[0] * 1.001 + 1e-9 * (y @ y), (r.series_id, r.kind)


def test_incident_type_forecast_values(spark, data_root):
    """Forecasts follow from constants that no other search beats."""
    folder = f"{data_root}/sf0.1"
    series = by_series(incident_trends.incident_monthly_counts(spark, folder).collect())
    got = defaultdict(dict)
    for r in incident_trends.incident_type_forecast(spark, folder).collect():
        got[r.series_id][r.h] = r.fit
    assert got.keys() == {name for name, y in series.items() if len(y) >= 24}
    for name, fits in got.items():
        y = series[name] + 1
        sse, point = thorough(y, "multiplicative")
        (*mine, reached), = SE.search([y], "multiplicative")
        assert reached <= sse * 1.001, name
        assert [fits[h] for h in range(1, 13)] == pytest.approx(
            SM.forecast(SM.run(y, "multiplicative", *mine), "multiplicative", 12).tolist(), rel=1e-6)
        if reached > sse * 0.9999:  # the same valley: both searches must forecast alike
            assert list(fits.values()) == pytest.approx(
                SM.forecast(SM.run(y, "multiplicative", *point), "multiplicative", 12)[np.array(list(fits)) - 1].tolist(), rel=0.05)


@pytest.mark.parametrize("kind", ["level", *SM.KINDS])
def test_derivatives(kind):
    """Gradient against finite differences, with series of different lengths side by side."""
    draw = np.random.default_rng(2)
    series = [60 + 20 * np.sin(np.arange(n) / 2) + draw.normal(size=n) * 5 for n in (30, 47)]
    errors = SE.Errors(series, kind, 12)
    owner, points = np.array([0, 1, 1]), np.array([[0.3, 0.1, 0.2], [0.7, 0.5, 0.4], [0.05, 0.9, 0.8]])
    _, gradient, _ = errors.slopes(owner, points)
    for i in range(errors.constants):
        step = np.zeros(3)
        step[i] = 1e-6
        slope = (errors(owner, points + step) - errors(owner, points - step)) / 2e-6
        assert 2 * gradient[i] == pytest.approx(slope, rel=1e-4)
    for k in range(3):
        own = SM.run(series[owner[k]], kind, *points[k], 12)["sse"][0]
        assert errors(owner, points)[k] == pytest.approx(own, rel=1e-9)


def test_odd_series(spark):
    """A null, too few points or a constant series: no row, no row, and an error of zero."""
    rows = [("null", t, None if t == 5 else 1.0) for t in range(1, 31)] + [("short", 1, 2.0), ("short", 2, 3.0)]
    rows += [("flat", t, 7.0) for t in range(1, 31)]
    got = SE.search_constants(spark.createDataFrame(rows, "series_id string, t int, y double")).collect()
    assert {r.series_id for r in got} == {"flat"} and len(got) == 3
    assert all(r.sse == pytest.approx(0, abs=1e-18) for r in got)
    assert SE.search_constants(spark.createDataFrame([], "series_id string, t int, y double")).count() == 0


def wavy(count: int, length: int = 60) -> list[np.ndarray]:
    draw = np.random.default_rng(8)
    return [90 + 25 * np.sin((np.arange(length) + i) / 1.9) + draw.normal(size=length) * 6 for i in range(count)]


@pytest.mark.parametrize("kind", SM.KINDS)
def test_few_steps_for_each_series(kind, monkeypatch):
    """Starts that walk side by side or end in a higher valley are given up, so the work for a series stays small."""
    steps, slopes = [], SE.Errors.slopes

    def counted(self, owner, *rest, **more):
        steps.append(len(owner))
        return slopes(self, owner, *rest, **more)

    monkeypatch.setattr(SE.Errors, "slopes", counted)
    assert all(SE.search(wavy(20), kind))
    assert sum(steps) < 20 * (200 if kind == "holt" else 700)


@pytest.mark.parametrize("kind", SM.KINDS)
def test_few_steps_in_double_precision(kind, monkeypatch):
    """Only the last steps of a series' lowest starts need double precision, which takes twice the time."""
    steps, slopes = [], SE.Errors.slopes

    def counted(self, owner, *rest):
        steps.append(len(owner) if self.y.dtype == np.float64 else 0)
        return slopes(self, owner, *rest)

    monkeypatch.setattr(SE.Errors, "slopes", counted)
    assert all(SE.search(wavy(20), kind))
    assert sum(steps) < 20 * 60


@pytest.mark.parametrize("kind", SM.KINDS)
def test_size_of_the_values_changes_nothing(kind):
    """Very large and very small values, and small waves on a high level, have the constants that plain ones have."""
    series = wavy(4)
    for size in (1e-30, 1e30):
        for plain, other in zip(SE.search(series, kind), SE.search([y * size for y in series], kind)):
            assert other[3] == pytest.approx(plain[3] * size ** 2, rel=1e-5)
    if kind != "multiplicative":
        for plain, other in zip(SE.search(series, kind), SE.search([y + 1e7 for y in series], kind)):
            assert other[3] == pytest.approx(plain[3], rel=1e-5)
    assert SE.search([series[0] * 1e200], kind) == [None]  # its squared error has no finite value


@pytest.mark.parametrize("kind", ["level", *SM.KINDS])
def test_grid_and_single_fits_agree(kind):
    """The grid's errors and the path of single constants are those of the plain recurrence."""
    series, grid = [wavy(1, 31)[0], wavy(2, 50)[1]], np.random.default_rng(3).random((9, 3))
    if kind == "level":
        grid[:, 1] = 0
    scores = SE.Errors(series, kind, 12).on_grid(grid)
    for y, row in zip(series, scores):
        assert row.tolist() == pytest.approx(SM.run(y, kind, *grid.T)["sse"].tolist(), rel=1e-9)
        want, got = SM.run(y, kind, *grid[0]), SM.run_one(y, kind, *grid[0])
        assert want.keys() == got.keys()
        for name, values in want.items():
            np.testing.assert_allclose(got[name], values, rtol=1e-9)


def test_forecasts_of_many_series_at_once(spark):
    """Series and their models arrive in batches, not as one Python call for each pair."""
    series = {f"s{i}": y for i, y in enumerate(wavy(5))}
    points = spark.createDataFrame([(n, t + 1, float(v)) for n, y in series.items() for t, v in enumerate(y)],
                                   "series_id string, t int, y double")
    models = [(n, k, 0.3, 0.1, None if k == "holt" else 0.2) for n in series for k in SM.KINDS]
    out = SM.forecast_with_bounds(points, spark.createDataFrame(
        models, "series_id string, kind string, alpha double, beta double, gamma double"), 6)
    assert "FlatMapGroups" not in out._jdf.queryExecution().toString()
    rows = defaultdict(dict)
    for r in out.collect():
        rows[r.series_id, r.kind][r.h] = r
    assert rows.keys() == {m[:2] for m in models}
    for (name, kind), ahead in rows.items():
        want = SM.forecast(SM.run(series[name], kind, 0.3, 0.1, 0.2), kind, 6)
        assert [ahead[h].fit for h in range(1, 7)] == pytest.approx(want.tolist())
        assert all(r.lwr < r.fit < r.upr for r in ahead.values())


@pytest.mark.parametrize("kind", ["level", *SM.KINDS])
def test_states_of_many_series(kind):
    """One pass over series of different lengths ends in the states, forecasts and bounds of each series by itself."""
    series = [wavy(1, n)[0] for n in (31, 60, 24, 47, 60)]
    constants = np.random.default_rng(4).random((3, len(series)))
    states = SM.run_many(series, kind, *constants)
    fits = SM.forecasts(states, kind, 15)
    widths = SM.halfwidths(states, kind, states["variance"], *constants, 15)
    for i, y in enumerate(series):
        own = SM.run(y, kind, *constants[:, i])
        assert fits[:, i] == pytest.approx(SM.forecast(own, kind, 15))
        errors = y[own["start"]:] - own["yhat"][:, 0]
        assert widths[:, i] == pytest.approx(SM.interval_halfwidth(own, kind, errors, *constants[:, i], 15))
