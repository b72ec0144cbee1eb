"""Small building blocks: readers, splits, keys, fits, evidence edits and level-only smoothing."""

from __future__ import annotations

import numpy as np
import pytest

from civitas.operators import bayes as B
from civitas.operators import smoothing as SM
from civitas.operators import smoothing_search as SE
from civitas.operators.aggregates import distinct_keys
from civitas.operators.regression import fit_with_intercept, ordinal_split, time_split
from civitas.sources.lines import read_lines, split_fields
from civitas.sources.tables import read_csv
from tests.test_series import AIRLINE


def test_read_lines_drops_every_header(spark, tmp_path):
    p = tmp_path / "export.csv"
    p.write_text("ID,Date\n1,a\nID,Date\n2,b\n")
    got = [r.line for r in read_lines(spark, str(p), drop_header_lines=True).orderBy("line_id").collect()]
    assert got == ["1,a", "2,b"]


def test_read_csv_keeps_text_columns(spark, tmp_path):
    p = tmp_path / "q.csv"
    p.write_text('id,beat,text\n1,0111,"a, quoted ""one"""\n2,0222,plain\n')
    df = read_csv(spark, str(p), string_cols=("beat",))
    rows = {r.id: (r.beat, r.text) for r in df.collect()}
    assert rows == {1: ("0111", 'a, quoted "one"'), 2: ("0222", "plain")}


def test_split_fields_plain(spark):
    df = spark.createDataFrame([("a,b,c",), ("x",)], "line string")
    got = [(r.first, r.third) for r in split_fields(df, "line", {"first": 0, "third": 2}).collect()]
    assert got == [("a", "c"), ("x", None)]


def test_splits_and_keys(spark):
    df = spark.createDataFrame([(w,) for w in (19, 20, 21, 22)], "week int")
    assert [r.split for r in time_split(df, "week").orderBy("week").collect()] == ["train", "train", "test", None]
    assert [r.split for r in ordinal_split(df, "week", 20).orderBy("week").collect()] == ["train", "train", "test", "test"]
    keys = spark.createDataFrame([("b",), ("a",), ("c",), ("a",)], "k string")
    assert [r.k for r in distinct_keys(keys, "k", 2).collect()] == ["a", "b"]
    assert distinct_keys(keys, "k").count() == 3


def test_fit_with_intercept_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=30)
    y = 2.5 * x - 1.0 + rng.normal(scale=0.1, size=30)
    df = spark.createDataFrame([("k", float(a), float(b)) for a, b in zip(x, y)], "key string, x double, y double")
    r = fit_with_intercept(df, "key", "x", {"y": "y"}).collect()[0]
    slope, intercept = np.polyfit(x, y, 1)
    assert (r.slope, r.intercept, r.n_train) == (pytest.approx(slope), pytest.approx(intercept), 30)


def test_set_and_clear_evidence(spark):
    ev = spark.createDataFrame([(1, "A", "a1"), (1, "B", "b1")], "case_id long, node string, state string")
    upd = spark.createDataFrame([(1, "B", "b3"), (2, "C", "c4")], "case_id long, node string, state string")
    out = B.set_evidence(ev, upd)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "A", "a1"), (1, "B", "b3"), (2, "C", "c4")]
    rem = spark.createDataFrame([(1, "B")], "case_id long, node string")
    assert sorted(tuple(r) for r in B.clear_evidence(out, rem).collect()) == [(1, "A", "a1"), (2, "C", "c4")]


def test_level_only_search_prefers_alpha_one():
    a, b, g, sse = SE.search([np.array(AIRLINE, dtype=float)], "level", 12)[0]
    assert b is None and g is None
    assert a == pytest.approx(1.0, abs=0.01) and sse <= 162504 * 1.001


def test_level_fit_and_forecast(spark):
    df = spark.createDataFrame([("s", i + 1, float(v)) for i, v in enumerate(AIRLINE)], "series_id string, t int, y double")
    fit = SM.fit(df, "level", 0.5, 0.0)
    assert fit.columns == ["series_id", "t", "y", "yhat", "level", "trend"] and fit.filter("t < 2").count() == 0
    fc = SM.forecast_with_bounds(df, SM.constants_frame(df, "level", 0.5, 0.0, None), 3).collect()
    assert len({round(r.fit, 9) for r in fc}) == 1
