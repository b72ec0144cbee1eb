"""Beat forecast pipeline against reference SQL and the hand-worked panel."""

from __future__ import annotations

import pytest

from civitas.operators.aggregates import column_stats
from civitas.plans import beat_forecast as bf
from tests.compare import assert_same

CASES = [
    (bf.weekly_beat_panel, bf.WEEKLY_BEAT_PANEL_SQL),
    (bf.panel_column_stats, bf.PANEL_COLUMN_STATS_SQL),
    (bf.standardized_panel, bf.STANDARDIZED_PANEL_SQL),
    (bf.beat_trend_models, bf.BEAT_TREND_MODELS_SQL),
    (bf.beat_evaluation_rows, bf.BEAT_EVALUATION_ROWS_SQL),
    (bf.beat_trend_forecast, bf.BEAT_TREND_FORECAST_SQL),
    (bf.beat_forecast_mse, bf.BEAT_FORECAST_MSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql)


def test_hand_worked_panel(spark):
    rows = [("0111", 18, 5, 4, 1), ("0111", 19, 7, 5, 2), ("0111", 20, 8, 6, 2), ("0111", 21, 10, 7, 3),
            ("0222", 18, 13, 9, 4), ("0222", 19, 10, 7, 3), ("0222", 20, 9, 8, 1), ("0333", 18, 2, 2, 0)]
    panel = spark.createDataFrame(rows, "key string, week int, total long, n_other long, n_flagged long")
    stats = column_stats(panel, bf.PANEL_COLS)
    got = {r.column: r for r in stats.collect()}
    assert got["week"].mean == pytest.approx(19.125)
    assert got["total"].stddev == pytest.approx(3.380617, abs=1e-6)
    models = bf.trend_models(bf.standardized(panel, stats))
    slopes = {(r.key, r.target): r.slope for r in models.collect()}
    assert slopes[("0111", "n_other")] == pytest.approx(0.576110, abs=1e-6)
    assert slopes[("0222", "n_flagged")] == pytest.approx(-1.365481, abs=1e-6)
    pred = {r.key: r for r in bf.forecast(panel, stats, models, bf.evaluation_rows(panel)).collect()}
    assert set(pred) == {"0111", "0222"}
    assert (pred["0111"].week_used, pred["0111"].actual) == (21, 10.0)
    assert pred["0111"].predicted == pytest.approx(11.206107, abs=1e-6)
    assert pred["0222"].week_used == 20 and pred["0222"].predicted == pytest.approx(5.862595, abs=1e-6)
    m = bf.mse(bf.forecast(panel, stats, models, bf.evaluation_rows(panel))).collect()[0]
    assert (m.n, m.mse) == (2, pytest.approx(5.649001, abs=1e-6))


def test_intercept_forecast_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(bf.beat_trend_forecast_intercept(spark, base), base, bf.BEAT_TREND_FORECAST_INTERCEPT_SQL)
