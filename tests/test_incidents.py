"""Incident jobs against reference SQL and small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest

from civitas.plans import incidents as inc
from tests.compare import assert_same

CASES = [
    (inc.incident_facts, inc.INCIDENT_FACTS_SQL),
    (inc.arrest_rate_by_month, inc.ARREST_RATE_BY_MONTH_SQL),
    (inc.arrest_share_by_month, inc.ARREST_SHARE_BY_MONTH_SQL),
    (inc.arrest_share_by_weekday, inc.ARREST_SHARE_BY_WEEKDAY_SQL),
    (inc.arrest_rate_by_beat_year, inc.ARREST_RATE_BY_BEAT_YEAR_SQL),
    (inc.violent_share_by_beat, inc.VIOLENT_SHARE_BY_BEAT_SQL),
    (inc.incident_quarantine, inc.INCIDENT_QUARANTINE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql)


def test_current_incidents_table(spark, sf001):
    assert_same(inc.current_incidents(spark, sf001), sf001, inc.CURRENT_INCIDENTS_SQL)


def test_current_incidents_merge_in_batches(spark, sf001, tmp_path):
    """Merging the export in two batches, newest first, gives the same table."""
    from civitas.sources.tables import read_table, upsert_latest
    df = read_table(spark, sf001, "incidents")
    late = df.filter("updated_on >= timestamp'2015-06-01'")
    early = df.filter("updated_on < timestamp'2015-06-01'")
    table = str(tmp_path / "cur")
    upsert_latest(spark, table, late, ["incident_id"], "updated_on")
    out = upsert_latest(spark, table, early, ["incident_id"], "updated_on")
    assert_same(out, sf001, inc.CURRENT_INCIDENTS_SQL)


def test_facts_examples(spark):
    rows = [
        (1, "01/01/2015 12:05:00 AM", "false", dt.datetime(2016, 1, 1)),
        (2, "05/17/2015 11:59:00 PM", "true", dt.datetime(2016, 1, 1)),
        (3, "05/18/2015 12:00:00 AM", "TRUE", dt.datetime(2016, 1, 1)),
        (4, "01/01/2016 01:00:00 PM", "true", dt.datetime(2016, 1, 1)),
        (5, "02/30/2015 01:00:00 PM", "true", dt.datetime(2016, 1, 1)),
        (6, " 06/07/2015 08:30:00 AM", None, dt.datetime(2016, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "incident_id long, date_text string, arrest string, updated_on timestamp_ntz")
    got = {r.incident_id: r for r in inc.facts(df).collect()}
    assert (got[1].arrest, got[1].day, got[1].week, got[1].month) == (0, 3, 1, "01")
    assert (got[2].arrest, got[2].day, got[2].week) == (1, 6, 20)
    assert (got[3].arrest, got[3].day, got[3].week) == (0, 0, 21)
    assert (got[4].day, got[4].week, got[4].year) == (4, 53, "2016")
    assert got[5].month is None and got[5].arrest == 1
    assert got[6].day is None and got[6].arrest == 0
