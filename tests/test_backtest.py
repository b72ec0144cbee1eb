"""Backtest of the forecasting models by direct calculation, and unusual months against SQL."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from civitas.operators import smoothing as SM
from civitas.operators import smoothing_search as SE
from civitas.plans import incident_trends, routes
from tests.compare import assert_same


def forecasts(y: np.ndarray, model: str, constants: tuple) -> np.ndarray:
    """The 24 months after ``y`` as the model sees them."""
    if model == "moving_average":
        return np.full(24, y[-10:].mean())
    if model == "ewma":
        level = y[0]
        for value in y[1:]:
            level += 0.25 * (value - level)
        return np.full(24, level)
    return SM.forecast(SM.run(y, model, *constants), model, 24)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_backtest(spark, data_root, name):
    series, rows = defaultdict(list), defaultdict(dict)
    for r in routes.regular_monthly_series(spark, f"{data_root}/{name}").orderBy("series_id", "t").collect():
        series[r.series_id].append(float(r.y))
    for r in routes.series_forecast_backtest(spark, f"{data_root}/{name}").collect():
        assert r.model not in rows[r.series_id]
        rows[r.series_id][r.model] = r
    assert rows.keys() == {s for s, y in series.items() if len(y) >= 48}
    for s, models in rows.items():
        seen, held = np.array(series[s][:-24]), np.array(series[s][-24:])
        assert models.keys() == {"moving_average", "ewma", *(k for k in SM.KINDS if SM.usable(seen, k, 12))}
        for model, r in models.items():
            off = forecasts(seen, model, (r.alpha, r.beta, r.gamma or 0.0)) - held
            assert r.rmse == pytest.approx(np.sqrt((off ** 2).mean()), rel=1e-9)
            assert r.is_best == (float(f"{r.rmse:.8e}") == min(float(f"{x.rmse:.8e}") for x in models.values()))
    some = sorted(rows)[:3]
    for s in some:  # constants come from the earlier months alone
        (*_, sse), = SE.search([np.array(series[s][:-24])], "holt")
        r = rows[s]["holt"]
        assert SM.run(np.array(series[s][:-24]), "holt", r.alpha, r.beta)["sse"][0] == pytest.approx(sse, rel=1e-6)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_unusual_months(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_same(incident_trends.unusual_incident_months(spark, folder), folder, incident_trends.UNUSUAL_INCIDENT_MONTHS_SQL, digits=5)
