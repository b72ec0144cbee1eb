"""Yearly change of arrest rates, topics asked per month, and best smoothing fits, by direct calculation."""

from __future__ import annotations

from collections import defaultdict

import pytest

from civitas.operators.smoothing import run
from civitas.plans import incidents, questions, routes


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_yearly_change(spark, data_root, name):
    folder, sums = f"{data_root}/{name}", defaultdict(lambda: [0, 0])
    for r in incidents.incident_facts(spark, folder).select("year", "month", "arrest", "crime").collect():
        if r.year is not None and r.month is not None:
            sums[r.year, r.month][0] += r.crime
            sums[r.year, r.month][1] += r.arrest
    got = {(r.year, r.month): r for r in incidents.arrest_rate_yearly_change(spark, folder).collect()}
    assert got.keys() == sums.keys()
    for (year, month), (crimes, arrests) in sums.items():
        row, before = got[year, month], sums.get((str(int(year) - 1), month))
        assert (row.incidents, row.arrests, row.rate) == (crimes, arrests, pytest.approx(arrests / crimes))
        assert row.change == (pytest.approx(arrests / crimes - before[1] / before[0]) if before else None)


def test_every_asked_question_counts(spark, sf001):
    rows = questions.asked_topics_by_month(spark, sf001).collect()
    assert len({(r.month, r.topic_id) for r in rows}) == len(rows)
    asked = spark.read.parquet(f"{sf001}/asked_questions.parquet").select("ask_id").distinct().count()
    assert sum(r.questions for r in rows) >= asked and any(r.topic_id is None for r in rows)


def test_best_fit_follows_its_constants(spark, sf001):
    """The fitted path is that of the row's constants, and its squared errors sum to the search's least error."""
    best = {(r.series_id, r.kind): r for r in routes.smoothing_parameter_search(spark, sf001).collect()}
    series = defaultdict(list)
    for r in routes.regular_monthly_series(spark, sf001).orderBy("series_id", "t").collect():
        series[r.series_id].append(float(r.y))
    paths = defaultdict(list)
    for r in routes.best_smoothing_fit(spark, sf001).orderBy("t").collect():
        paths[r.series_id, r.kind].append(r)
    assert paths.keys() == best.keys()
    for (name, kind), rows in list(paths.items())[:60]:
        want = run(series[name], kind, rows[0].alpha, rows[0].beta, rows[0].gamma or 0.0)
        assert [r.yhat for r in rows] == pytest.approx(want["yhat"][:, 0].tolist())
        assert sum((r.y - r.yhat) ** 2 for r in rows) == pytest.approx(best[name, kind].sse, rel=1e-9)
