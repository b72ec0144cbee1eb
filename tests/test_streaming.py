"""Streaming jobs: restarted halfway and after a failed batch, each must end equal to its batch job."""

from __future__ import annotations

import math
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from civitas.plans import beat_forecast, graphs, incident_lines, networks, questions, routes
from civitas.streaming import jobs

TABLES = ["incidents", "incident_lines", "series_points", "bank_questions", "bank_answers", "generic_answers",
          "asked_questions", "graph_edges", "graph_vertices", "bn_nodes", "bn_cases", "bn_evidence"]


def _stage(src_base: str, dst_base: str, streamed: str, parts: int, first: int):
    """Link the static tables and write the streamed table as ``parts`` files, only the first ``first`` now."""
    os.makedirs(dst_base, exist_ok=True)
    for t in TABLES:
        if t != streamed and not os.path.exists(os.path.join(dst_base, f"{t}.parquet")):
            os.symlink(os.path.join(src_base, f"{t}.parquet"), os.path.join(dst_base, f"{t}.parquet"))
    table = pq.read_table(os.path.join(src_base, f"{streamed}.parquet"))
    folder = os.path.join(dst_base, f"{streamed}.parquet")
    os.makedirs(folder, exist_ok=True)
    size = math.ceil(table.num_rows / parts)
    chunks = [table.slice(i * size, size) for i in range(parts)]

    def release(upto):
        for i in range(upto):
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            if not os.path.exists(path):
                pq.write_table(chunks[i], path)
    release(first)
    return lambda: release(parts)


def _rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v) for v in r))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


CASES = [
    ("graph_edges", jobs.stream_directed_edges, graphs.directed_edges),
    ("series_points", jobs.stream_latest_series_points, routes.latest_series_points),
    ("incident_lines", jobs.stream_incident_ingest, incident_lines.parse_incident_lines),
    ("incidents", jobs.stream_weekly_beat_panel, beat_forecast.weekly_beat_panel),
    ("asked_questions", jobs.stream_answer_questions, questions.answer_questions),
    ("bn_evidence", jobs.stream_case_marginals, networks.case_marginals),
]


@pytest.mark.parametrize("table,stream_job,batch_job", CASES, ids=[c[1].__name__ for c in CASES])
def test_restart_equals_batch(spark, sf001, tmp_path, table, stream_job, batch_job):
    base = str(tmp_path / "in")
    release_rest = _stage(sf001, base, table, parts=4, first=2)
    out = str(tmp_path / "out")
    stream_job(spark, base, out, max_files_per_trigger=1)
    release_rest()
    failed = []

    def fail_once(batch_id):
        if batch_id == 3 and not failed:
            failed.append(batch_id)
            raise RuntimeError("injected failure")
    with pytest.raises(Exception):
        stream_job(spark, base, out, max_files_per_trigger=1, on_batch=fail_once)
    got = stream_job(spark, base, out, max_files_per_trigger=1)
    want = batch_job(spark, sf001)
    assert _rows(got) == _rows(want)


KEYED = [c for c in CASES if c[1] in (jobs.stream_directed_edges, jobs.stream_latest_series_points,
                                      jobs.stream_weekly_beat_panel, jobs.stream_case_marginals)]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("table,stream_job,batch_job", KEYED, ids=[c[1].__name__ for c in KEYED])
def test_late_failure_equals_batch(spark, data_root, tmp_path, table, stream_job, batch_job, data):
    """A run that fails in its last batch and is started again ends at the batch result."""
    src = os.path.join(data_root, data)
    base = str(tmp_path / "in")
    release_rest = _stage(src, base, table, parts=5, first=3)
    out = str(tmp_path / "out")
    stream_job(spark, base, out, max_files_per_trigger=1)
    release_rest()
    failed = []

    def fail_once(batch_id):
        if batch_id == 4 and not failed:
            failed.append(batch_id)
            raise RuntimeError("injected failure")
    with pytest.raises(Exception):
        stream_job(spark, base, out, max_files_per_trigger=1, on_batch=fail_once)
    got = stream_job(spark, base, out, max_files_per_trigger=1)
    want = batch_job(spark, src)
    assert _rows(got) == _rows(want)


def test_current_marginals_need_no_shuffle_while_no_case_was_scored_again(spark, sf001, tmp_path):
    plan = jobs.stream_case_marginals(spark, sf001, str(tmp_path / "out"))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "Sort" not in plan


def test_repeated_cases_have_one_result_after_every_batch(spark, sf001, tmp_path):
    """Case 1 is listed twice, case 2 in two networks, case 3 has no evidence and case 4 takes its evidence back."""
    base = tmp_path / "in"
    (base / "bn_evidence.parquet").mkdir(parents=True)
    nodes = pq.read_table(os.path.join(sf001, "bn_nodes.parquet")).to_pandas().query("network == 'incident_net'")
    pd.concat([nodes, nodes.assign(network="other_net")]).to_parquet(base / "bn_nodes.parquet")
    cases = pd.DataFrame({"case_id": [1, 1, 2, 2, 3, 4], "network": ["incident_net"] * 3 + ["other_net"] + ["incident_net"] * 2})
    cases.to_parquet(base / "bn_cases.parquet")
    log = pd.DataFrame([(1, 1, "arrest", "yes", "set"), (2, 2, "arrest", "no", "set"), (3, 4, "weekend", "yes", "set"),
                        (4, 1, "weekend", "no", "set"), (5, 2, "arrest", "yes", "set"), (6, 4, "weekend", None, "clear")],
                       columns=["evidence_id", "case_id", "node", "state", "action"])
    for i in range(2):
        log[3 * i:3 * i + 3].to_parquet(base / "bn_evidence.parquet" / f"part-{i}.parquet")
    got = _rows(jobs.stream_case_marginals(spark, str(base), str(tmp_path / "out"), max_files_per_trigger=1))
    assert len({r[:3] for r in got}) == len(got)
    assert got == sorted(set(_rows(networks.case_marginals(spark, str(base)))), key=lambda r: tuple((x is None, str(x)) for x in r))
