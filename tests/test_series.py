"""Route series jobs against reference SQL, and smoothing kernels against worked airline values."""

from __future__ import annotations

import numpy as np
import pytest

from civitas.operators import series as S
from civitas.operators import smoothing as SM
from civitas.operators import smoothing_search as SE
from civitas.plans import routes as rt
from tests.compare import assert_same

CASES = [
    (rt.latest_series_points, rt.LATEST_SERIES_POINTS_SQL),
    (rt.regular_monthly_series, rt.REGULAR_MONTHLY_SERIES_SQL),
    (rt.moving_average, rt.MOVING_AVERAGE_SQL),
    (rt.moving_average_forecast, rt.MOVING_AVERAGE_FORECAST_SQL),
    (rt.ewma, rt.EWMA_SQL),
    (rt.ewma_forecast, rt.EWMA_FORECAST_SQL),
    (rt.ewma_alpha_sweep, rt.EWMA_ALPHA_SWEEP_SQL),
    (rt.decompose_additive, rt.DECOMPOSE_ADDITIVE_SQL),
    (rt.decompose_multiplicative, rt.DECOMPOSE_MULTIPLICATIVE_SQL),
    (rt.decomposition_fit, rt.DECOMPOSITION_FIT_SQL),
    (rt.seasonality_choice, rt.SEASONALITY_CHOICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql, digits=5)


# Monthly airline passengers 1949-1960 (Box and Jenkins, Series G).
AIRLINE = [int(v) for v in """
112 118 132 129 121 135 148 148 136 119 104 118
115 126 141 135 125 149 170 170 158 133 114 140
145 150 178 163 172 178 199 199 184 162 146 166
171 180 193 181 183 218 230 242 209 191 172 194
196 196 236 235 229 243 264 272 237 211 180 201
204 188 235 227 234 264 302 293 259 229 203 229
242 233 267 269 270 315 364 347 312 274 237 278
284 277 317 313 318 374 413 405 355 306 271 306
315 301 356 348 355 422 465 467 404 347 305 336
340 318 362 348 363 435 491 505 404 359 310 337
360 342 406 396 420 472 548 559 463 407 362 405
417 391 419 461 472 535 622 606 508 461 390 432
""".split()]


@pytest.fixture(scope="module")
def airline(spark):
    rows = [("air", i + 1, float(v)) for i, v in enumerate(AIRLINE)]
    return spark.createDataFrame(rows, "series_id string, t int, y double")


def test_airline_window_operators(spark, airline):
    ma = {r.t: r.ma for r in S.moving_average(airline, 10).collect()}
    assert ma[9] is None and ma[10] == pytest.approx(129.8) and ma[144] == pytest.approx(490.6)
    fc = S.moving_average_forecast(airline, 10, 20).collect()
    assert len(fc) == 164 and all(r.yhat == pytest.approx(490.6) for r in fc if r.t > 144)
    ew = {r.t: r.ewma for r in S.ewma(airline, 0.25).collect()}
    assert (ew[1], ew[2], ew[3]) == (112, 113.5, 118.125) and ew[144] == pytest.approx(466.691508, abs=1e-6)
    add = {r.t: r for r in S.decompose(airline, "additive").collect()}
    assert add[6].trend is None and add[139].trend is None
    assert add[7].trend == pytest.approx(126.791667, abs=1e-6) and add[138].trend == pytest.approx(475.041667, abs=1e-6)
    assert add[1].seasonal == pytest.approx(-24.748737, abs=1e-6) and add[7].seasonal == pytest.approx(63.830808, abs=1e-6)
    mul = {r.t: r for r in S.decompose(airline, "multiplicative").collect()}
    assert mul[1].seasonal == pytest.approx(0.910230, abs=1e-6) and mul[11].seasonal == pytest.approx(0.801178, abs=1e-6)
    choice = {r.kind: r for r in S.seasonality_choice(S.decomposition_fit(
        S.decompose(airline, "additive"), S.decompose(airline, "multiplicative"))).collect()}
    assert choice["additive"].mse == pytest.approx(371.786921, abs=1e-5)
    assert choice["multiplicative"].mse == pytest.approx(97.695239, abs=1e-5)
    assert choice["multiplicative"].is_best and not choice["additive"].is_best


def test_ewma_alpha_one_is_identity(spark, airline):
    assert all(r.y == r.ewma for r in S.ewma(airline, 1.0).collect())


def test_ewma_copies_no_growing_arrays(spark):
    """Long series are smoothed in one pass each; a missing value leaves the rest of its series empty."""
    rows = [("long", t, float(t % 7)) for t in range(1, 3001)] + [("gap", 1, 2.0), ("gap", 2, None), ("gap", 3, 4.0)]
    out = S.ewma(spark.createDataFrame(rows, "series_id string, t int, y double"), 0.25)
    assert "aggregate(" not in out._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.series_id, r.t): r.ewma for r in out.collect()}
    assert len(got) == len(rows) and [got["gap", t] for t in (1, 2, 3)] == [2.0, None, None]
    level = 1.0
    for t in range(1, 3001):
        level = 0.25 * (t % 7) + 0.75 * level
        assert got["long", t] == pytest.approx(level, rel=1e-12)


@pytest.mark.parametrize("kind,l0,b0,first,sse,lvl,trd,f1,f24,hw1,hw24", [
    ("holt", 118, 6, 124, 337837.829113, 475.548361, 0.652666, 476.201027, 491.212342, None, None),
    ("additive", 124.316919, 1.145688, 110.643162, 135466.207181, 489.904042, 2.451542, 474.209502, 522.207562,
     63.023848, 218.565580),
    ("multiplicative", 124.316919, 1.145688, 111.081809, 43636.569292, 496.346014, 3.723087, 451.919654, 527.914455,
     35.682081, 114.028568),
])
def test_fixed_constant_fits(kind, l0, b0, first, sse, lvl, trd, f1, f24, hw1, hw24):
    y = np.array(AIRLINE, dtype=float)
    if kind != "holt":
        a, b, _ = SM.decomposition_start(y, 12, kind)
        assert (a, b) == (pytest.approx(l0, abs=1e-6), pytest.approx(b0, abs=1e-6))
    r = SM.run(y, kind, 0.3, 0.1, 0.1, 12)
    assert r["yhat"][0, 0] == pytest.approx(first, abs=1e-6)
    assert r["sse"][0] == pytest.approx(sse, abs=1e-4)
    assert (r["level"][0], r["trend"][0]) == (pytest.approx(lvl, abs=1e-6), pytest.approx(trd, abs=1e-6))
    fc = SM.forecast(r, kind, 24, 12)
    assert (fc[0], fc[23]) == (pytest.approx(f1, abs=1e-6), pytest.approx(f24, abs=1e-6))
    if hw1 is not None:
        resid = y[r["start"]:] - r["yhat"][:, 0]
        hw = SM.interval_halfwidth(r, kind, resid, 0.3, 0.1, 0.1, 24, 12)
        assert (hw[0], hw[23]) == (pytest.approx(hw1, abs=1e-5), pytest.approx(hw24, abs=1e-5))


def _scalar_holt_winters(y, kind, a, b, g, p=12):
    """Plain-loop recurrence written independently of the vectorized kernel."""
    l, tr, s = SM.decomposition_start(np.array(y, dtype=float), p, kind)
    seasons = list(s)
    sse = 0.0
    for t in range(p, len(y)):
        st = seasons[t - p]
        yhat = (l + tr) * st if kind == "multiplicative" else l + tr + st
        nl = a * (y[t] / st if kind == "multiplicative" else y[t] - st) + (1 - a) * (l + tr)
        seasons.append(g * (y[t] / nl if kind == "multiplicative" else y[t] - nl) + (1 - g) * st)
        tr = b * (nl - l) + (1 - b) * tr
        l = nl
        sse += (y[t] - yhat) ** 2
    return sse


def test_vectorized_matches_scalar_loop():
    y = AIRLINE
    a, b, g = np.array([0.1, 0.5, 0.9]), np.array([0.0, 0.2, 1.0]), np.array([0.3, 0.0, 0.7])
    for kind in ("additive", "multiplicative"):
        got = SM.run(np.array(y, dtype=float), kind, a, b, g, 12, paths=False)["sse"]
        for i in range(3):
            assert got[i] == pytest.approx(_scalar_holt_winters(y, kind, a[i], b[i], g[i]), rel=1e-12)


@pytest.mark.parametrize("kind,sse", [("holt", 163636.0), ("additive", 21860.2), ("multiplicative", 16570.8)])
def test_search_reaches_recorded_optimum(kind, sse):
    a, b, g, got = SE.search([np.array(AIRLINE, dtype=float)], kind, 12)[0]
    assert got <= sse * 1.001


def test_fit_job_shapes(spark, sf001):
    hf = rt.holt_fit(spark, sf001)
    assert hf.columns == ["series_id", "t", "y", "yhat", "level", "trend"]
    assert hf.filter("t < 3").count() == 0
    mf = rt.holt_winters_multiplicative_fit(spark, sf001)
    assert mf.filter("t <= 12").count() == 0 and mf.count() > 0
    fc = rt.smoothing_prediction_intervals(spark, sf001).collect()
    assert all(r.lwr <= r.fit <= r.upr for r in fc)


def test_incident_series_match_sql(spark, sf001, odd):
    from civitas.plans import incident_trends as it
    for base in (sf001, odd):
        assert_same(it.incident_monthly_counts(spark, base), base, it.INCIDENT_MONTHLY_COUNTS_SQL)
        assert_same(it.incident_seasonality_choice(spark, base), base, it.INCIDENT_SEASONALITY_CHOICE_SQL, digits=5)


def test_incident_type_forecast_shape(spark, sf001):
    from civitas.plans import incident_trends as it
    fc = it.incident_type_forecast(spark, sf001)
    rows = fc.collect()
    assert rows and all(1 <= r.h <= 12 and r.fit == r.fit for r in rows)


@pytest.mark.parametrize("job,sql", [
    (rt.holt_fit, rt.HOLT_FIT_SQL),
    (rt.holt_winters_additive_fit, rt.HOLT_WINTERS_ADDITIVE_FIT_SQL),
    (rt.holt_winters_multiplicative_fit, rt.HOLT_WINTERS_MULTIPLICATIVE_FIT_SQL),
    (rt.smoothing_forecast, rt.SMOOTHING_FORECAST_SQL),
    (rt.smoothing_prediction_intervals, rt.SMOOTHING_PREDICTION_INTERVALS_SQL),
], ids=["holt_fit", "hw_additive", "hw_multiplicative", "smoothing_forecast", "smoothing_intervals"])
def test_smoothing_matches_recursive_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql, digits=4)


@pytest.mark.parametrize("kind", ["additive", "multiplicative"])
def test_decomposition_shuffles_once(spark, kind):
    """All steps stay within a series, so its points cross the network once, however many steps there are."""
    points = spark.createDataFrame([("a", t, 5.0 + t % 12) for t in range(1, 40)] + [(None, 1, 1.0)], "series_id string, t int, y double")
    out = S.decompose(points, kind)
    assert out._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert {r.series_id for r in out.collect()} == {"a"}


@pytest.mark.parametrize("forecast", [S.moving_average_forecast, S.ewma_forecast])
def test_future_points_spare_the_fits(spark, forecast):
    """Whoever asks for the steps ahead only does not pay for the fits of all past points."""
    points = spark.createDataFrame([("a", t, float(t)) for t in range(1, 31)], "series_id string, t int, y double")
    ahead = forecast(points, k=3).where("h IS NOT NULL")
    assert "lag(" not in ahead._jdf.queryExecution().optimizedPlan().toString()
    assert [(r.t, r.h) for r in ahead.orderBy("t").collect()] == [(31, 1), (32, 2), (33, 3)]


@pytest.mark.parametrize("kind", ["level", "holt", "additive", "multiplicative"])
def test_run_takes_a_series_per_column(kind):
    y = np.random.default_rng(3).uniform(50, 150, (40, 5))
    together = SM.run(y, kind, 0.3, 0.1, 0.5)
    for column in range(5):
        alone = SM.run(y[:, column], kind, 0.3, 0.1, 0.5)
        for name in ("sse", "level", "trend", "yhat", "l", "b", "s"):
            np.testing.assert_array_equal(together[name][..., column], alone[name][..., 0])


@pytest.mark.parametrize("kind", ["holt", "additive", "multiplicative"])
def test_fit_of_odd_series(spark, kind):
    """Series of many lengths, one without a name, one with a gap, one with a 0 and one that is too short."""
    rng = np.random.default_rng(4)
    series = {name: rng.uniform(50, 150, n).tolist() for name, n in (("a", 24), ("b", 61), (None, 30), ("gap", 40), ("zero", 40), ("short", 2))}
    series["gap"][7], series["zero"][9] = None, 0.0
    rows = [(name, t, v) for name, y in series.items() for t, v in enumerate(y, 1)]
    found = SM.fit(spark.createDataFrame(rows[::-1], "series_id string, t int, y double"), kind, 0.3, 0.1, 0.5)
    want = {}
    for name, y in series.items():
        if name not in ("gap", "short") and not (name == "zero" and kind == "multiplicative"):
            r = SM.run(np.array(y), kind, 0.3, 0.1, 0.5)
            want |= {(name, r["start"] + i + 1): (y[r["start"] + i], r["yhat"][i, 0], r["l"][i, 0], r["b"][i, 0]) for i in range(len(r["yhat"]))}
    got = {(r.series_id, r.t): (r.y, r.yhat, r.level, r.trend) for r in found.collect()}
    assert got.keys() == want.keys() and found.count() == len(want)
    assert all(got[k] == pytest.approx(want[k], rel=1e-12) for k in want)
