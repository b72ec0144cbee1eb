"""Raw-line parsing and reports against an independent Python csv parse of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pandas as pd
import pytest

from civitas.plans import incident_lines as il


def _py_parse(df: pd.DataFrame):
    df = df.sort_values("line_id")
    header = df["line"].iloc[0]
    valid, bad = {}, set()
    for lid, line in zip(df["line_id"], df["line"]):
        if line == header or line.strip() == "":
            continue
        f = next(csv.reader([line]))
        ok = len(f) == 22 and re.fullmatch(r"-?[0-9]+", f[0]) is not None
        ts = None
        if ok and re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} (AM|PM)", f[2]):
            try:
                ts = dt.datetime.strptime(f[2], "%m/%d/%Y %I:%M:%S %p")
            except ValueError:
                ts = None
        if ok and ts is not None:
            valid[lid] = (int(f[0]), ts, f[5], f[8] == "true", f[10] or None)
        else:
            bad.add(lid)
    return valid, bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_python_csv(spark, data_root, folder, tmp_path):
    base = os.path.join(data_root, folder)
    pdf = pd.read_parquet(os.path.join(base, "incident_lines.parquet"))
    want, bad = _py_parse(pdf)
    out = il.parse_incident_lines(spark, base, str(tmp_path / "out"))
    got = {r.line_id: (r.incident_id, r.occurred_at, r.primary_type, r.arrest, r.beat) for r in out.collect()}
    assert got == want
    q = {r.line_id for r in spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()}
    assert q == bad


def _py_reports(pdf: pd.DataFrame):
    pdf = pdf.sort_values("line_id")
    header = pdf["line"].iloc[0]
    rows = []
    for line in pdf["line"]:
        if line == header:
            continue
        f = next(csv.reader([line])) if line else []
        d = f[2] if len(f) > 2 else None
        day = None
        if d and re.match(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", d):
            try:
                day = dt.datetime.strptime(d[:10], "%m/%d/%Y").date()
            except ValueError:
                day = None
        arrest = 1 if len(f) > 8 and f[8] == "true" else 0
        rows.append((arrest, day.strftime("%m") if day else None, str(day.weekday()) if day else None))
    df = pd.DataFrame(rows, columns=["arrest", "month", "day"])
    total = df["arrest"].sum()
    out = {}
    for grp, g in df.groupby("month", dropna=False):
        key = None if pd.isna(grp) else grp
        out[("arrest_rate_by_month", key)] = g["arrest"].sum() / len(g)
        out[("arrest_share_by_month", key)] = g["arrest"].sum() / total if total else None
    for grp, g in df.groupby("day", dropna=False):
        key = None if pd.isna(grp) else grp
        out[("arrest_share_by_weekday", key)] = g["arrest"].sum() / total if total else None
    return out


def test_reports_match_python(spark, data_root, tmp_path):
    base = os.path.join(data_root, "sf0.01")
    want = _py_reports(pd.read_parquet(os.path.join(base, "incident_lines.parquet")))
    got = {(r.report, r.grp): r.value for r in il.incident_reports(spark, base, str(tmp_path / "rep")).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)
    with pytest.raises(Exception):
        il.incident_reports(spark, base, str(tmp_path / "rep")).collect()


def test_quarantine_query_lists_rejected_lines(spark, data_root, tmp_path):
    base = os.path.join(data_root, "odd")
    _, bad = _py_parse(pd.read_parquet(os.path.join(base, "incident_lines.parquet")))
    got = il.incident_line_quarantine(spark, base, str(tmp_path / "q")).collect()
    assert {r.line_id for r in got} == bad and all(r.reason in ("field_count", "bad_id", "bad_date") for r in got)


def test_unclosed_and_many_quotes_parse_like_csv(spark):
    """Made-up damaged lines: fields cut inside quotes, escaped quotes, and thousands of quoted fields."""
    import csv
    from pyspark.sql import functions as F
    from civitas.sources.lines import csv_fields
    lines = ['1,"a, b",c', '1,"(41.8, -87', ',,', "", '"x ""y"" z",""', '"",', ",".join(['"a,b"'] * 10_000), '"' + 'a""' * 3 + '"']
    got = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i long, line string").select("i", csv_fields(F.col("line")).alias("f"))
    for row in got.collect():
        assert row.f == (next(csv.reader([lines[row.i]]), []) or [""])
