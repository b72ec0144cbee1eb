"""Network checks and scoring against reference SQL, exact enumeration and the worked example."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pytest

from civitas.operators import bayes as B
from civitas.plans import networks as nw
from civitas.sources.tables import read_table
from tests.compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (nw.validate_network, nw.VALIDATE_NETWORK_SQL),
    (nw.validate_evidence, nw.VALIDATE_EVIDENCE_SQL),
    (nw.case_evidence, nw.CASE_EVIDENCE_SQL),
], ids=["validate_network", "validate_evidence", "case_evidence"])
def test_matches_sql(spark, sf001, odd, job, sql):
    for base in (sf001, odd):
        assert_same(job(spark, base), base, sql)


def test_incident_net_is_valid(spark, sf001):
    probs = {r.network for r in nw.validate_network(spark, sf001).collect()}
    assert probs == {"draft_net"}


def _network(defs):
    return B.Network([r.asDict() for r in defs.collect()])


def _toy(spark):
    bcpt = np.array([[[0.2, 0.1, 0.01, 0.2], [0.33, 0.3, 0.2, 0.9]],
                     [[0.4, 0.5, 0.01, 0.1], [0.33, 0.1, 0.7, 0.05]],
                     [[0.4, 0.4, 0.98, 0.7], [0.34, 0.6, 0.1, 0.05]]])
    rows = [("toy", "A", 1, ["a1", "a2"], [], [2], [0.9, 0.1]),
            ("toy", "C", 2, ["c1", "c2", "c3", "c4"], [], [4], [0.1, 0.2, 0.3, 0.4]),
            ("toy", "B", 3, ["b1", "b2", "b3"], ["A", "C"], [3, 2, 4], bcpt.ravel().tolist())]
    return spark.createDataFrame(rows, "network string, node string, seq int, states array<string>, "
                                       "parents array<string>, shape array<int>, probabilities array<double>")


@pytest.mark.parametrize("evidence,expect", [
    ({}, {"A": [0.9, 0.1], "B": [0.162, 0.193, 0.645], "C": [0.1, 0.2, 0.3, 0.4]}),
    ({"B": "b3"}, {"A": [0.968372, 0.031628], "B": [0, 0, 1], "C": [0.061085, 0.130233, 0.414884, 0.393798]}),
    ({"B": "b3", "C": "c4"}, {"A": [0.992126, 0.007874], "B": [0, 0, 1], "C": [0, 0, 0, 1]}),
    ({"C": "c4"}, {"A": [0.9, 0.1], "B": [0.27, 0.095, 0.635], "C": [0, 0, 0, 1]}),
])
def test_worked_example(spark, evidence, expect):
    marg, pe = _network(_toy(spark)).score([evidence])
    for node, vals in expect.items():
        got = marg[node][0] / pe[0]
        assert got == pytest.approx(vals, abs=1e-6)


def test_factor_rows(spark):
    f = {(r.node, r.state, tuple(r.parent_states)): r.p for r in B.network_factors(_toy(spark)).collect()}
    assert f[("A", "a2", ())] == pytest.approx(0.1)
    assert f[("B", "b3", ("a1", "c3"))] == pytest.approx(0.98)
    assert f[("B", "b1", ("a2", "c4"))] == pytest.approx(0.9)
    assert len(f) == 2 + 4 + 24


def _enumerate(defs_rows, evidence):
    """Brute-force posterior from every joint assignment, independent of the einsum kernel."""
    nodes = sorted(defs_rows, key=lambda r: r["seq"])
    names = [r["node"] for r in nodes]
    states = {r["node"]: list(r["states"]) for r in nodes}
    idx = np.indices([len(states[n]) for n in names]).reshape(len(names), -1)
    a = dict(zip(names, idx))
    keep = np.ones(idx.shape[1], dtype=bool)
    for n, s in evidence.items():
        keep &= a[n] == states[n].index(s)
    p = np.ones(idx.shape[1])
    for r in nodes:
        tab = np.asarray(r["probabilities"]).reshape(r["shape"])
        p *= tab[tuple([a[r["node"]]] + [a[q] for q in r["parents"]])]
    p = np.where(keep, p, 0.0)
    marg = {n: np.bincount(a[n], weights=p, minlength=len(states[n])) for n in names}
    return marg, p.sum()


def test_incident_net_against_enumeration(spark, sf001):
    defs = read_table(spark, sf001, "bn_nodes").filter("network = 'incident_net'")
    rows = [r.asDict() for r in defs.collect()]
    net = _network(defs)
    cases = [{}, {"arrest": "yes"}, {"weapon": "firearm", "weather": "snow"}]
    for ev in cases:
        marg, pe = net.score([ev, ev])
        want, total = _enumerate(rows, ev)
        assert pe[1] == pytest.approx(total, rel=1e-9)
        for n in net.names:
            assert marg[n][1] == pytest.approx(want[n], rel=1e-9, abs=1e-15)


def test_case_jobs_consistent(spark, sf001):
    cm = nw.case_marginals(spark, sf001)
    sums = cm.groupBy("case_id", "node").agg({"p": "sum"}).collect()
    assert all(s[2] is None or abs(s[2] - 1) < 1e-9 for s in sums)
    n_cases = read_table(spark, sf001, "bn_cases").count()
    assert cm.select("case_id").distinct().count() == n_cases
    ep = nw.evidence_probability(spark, sf001)
    assert ep.count() == n_cases
    free = {(r.case_id, r.node) for r in nw.case_most_likely_states(spark, sf001).collect()}
    fixed = {(r.case_id, r.node) for r in nw.case_evidence(spark, sf001).collect()}
    assert not (free & fixed)
    prior = {(r.node, r.state): r.p for r in nw.prior_marginals(spark, sf001).collect()}
    assert sum(p for (n, _), p in prior.items() if n == "arrest") == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize("job,sql", [(nw.network_factors, nw.NETWORK_FACTORS_SQL), (nw.prior_marginals, nw.PRIOR_MARGINALS_SQL)],
                         ids=["network_factors", "prior_marginals"])
def test_factor_and_prior_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, digits=9)


@pytest.mark.parametrize("job,sql", [(nw.evidence_probability, nw.EVIDENCE_PROBABILITY_SQL),
                                     (nw.posterior_marginal, nw.POSTERIOR_MARGINAL_SQL)],
                         ids=["evidence_probability", "posterior_marginal"])
def test_case_scores_match_joint_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql, digits=9)


def test_joint_slicing_equals_elimination(spark, sf001):
    """Both scoring paths give the same numbers for several signatures."""
    defs = read_table(spark, sf001, "bn_nodes").filter("network = 'incident_net'")
    net = _network(defs)
    batches = [[{}], [{"arrest": "yes"}, {"arrest": "no"}],
               [{"weapon": "firearm", "weather": "snow"}, {"weapon": "none", "weather": "rain"}]]
    for pats in batches:
        a, pa = net.score(pats)
        saved, B.JOINT_TABLE_LIMIT = B.JOINT_TABLE_LIMIT, 0
        try:
            fresh = B.Network([r.asDict() for r in defs.collect()])
            b, pb = fresh.score(pats)
            assert fresh.joint() is None
        finally:
            B.JOINT_TABLE_LIMIT = saved
        assert np.allclose(pa, pb, rtol=1e-12, atol=0)
        for n in net.names:
            assert np.allclose(a[n], b[n], rtol=1e-12, atol=1e-18)


def test_long_chain_beside_another_network(spark):
    """A chain of 60 two-state nodes, every second one observed, against matrix products between neighbours."""
    draw = np.random.default_rng(3)
    first, steps = np.array([0.3, 0.7]), draw.dirichlet([1, 1], (59, 2))  # steps[i][a] = P(node i+1 | node i = a)
    rows = [("chain", "n0", 0, ["x", "y"], [], [2], first.tolist())]
    rows += [("chain", f"n{i + 1}", i + 1, ["x", "y"], [f"n{i}"], [2, 2], m.T.ravel().tolist()) for i, m in enumerate(steps)]
    defs = spark.createDataFrame(rows, _toy(spark).schema).union(_toy(spark))
    seen = {i: int(draw.integers(2)) for i in range(0, 60, 2)}
    pattern = B._ITEM.join(f"n{i}{B._PAIR}{'xy'[s]}" for i, s in seen.items())
    patterns = spark.createDataFrame([("chain", pattern), ("toy", ""), ("missing", "")], "network string, pattern string")
    got = {(r.network, r.node, r.state): r for r in B.score_patterns(patterns, defs).collect()}
    evidence = first[seen[0]]
    for i in range(1, 60, 2):
        weights = steps[i - 1][seen[i - 1]] * (steps[i][:, seen[i + 1]] if i < 59 else 1)
        evidence *= weights.sum()
        for k, state in enumerate("xy"):
            assert got["chain", f"n{i}", state].p == pytest.approx(weights[k] / weights.sum(), rel=1e-9)
    assert got["chain", "n1", "x"].p_evidence == pytest.approx(evidence, rel=1e-9)
    assert {n for n, _, _ in got} == {"chain", "toy"}


def test_scoring_chosen_nodes(spark, sf001):
    """Limiting the nodes changes neither their values nor the evidence's probability."""
    defs = spark.read.parquet(f"{sf001}/bn_nodes.parquet")
    cases = spark.read.parquet(f"{sf001}/bn_cases.parquet")
    patterns = B.case_patterns(cases, B.current_evidence(spark.read.parquet(f"{sf001}/bn_evidence.parquet"), cases, defs))
    patterns = patterns.select("network", "pattern").distinct()
    every = {(r.network, r.pattern, r.node, r.state): (r.p, r.p_evidence) for r in B.score_patterns(patterns, defs).collect()}
    for nodes in (["arrest"], [], ["no such node"]):
        got = {(r.network, r.pattern, r.node, r.state): (r.p, r.p_evidence)
               for r in B.score_patterns(patterns, defs, nodes=nodes).collect()}
        assert all(every[key] == pytest.approx(value, abs=1e-12, nan_ok=True) if value[0] is not None else every[key][0] is None
                   for key, value in got.items())
        if nodes == []:
            assert {key[:2] for key in got} == {key[:2] for key in every}
        else:
            assert set(got) == {key for key in every if key[2] in nodes}


@pytest.mark.parametrize("repeat", [False, True])
def test_most_likely_states_are_those_of_the_marginals(spark, sf001, tmp_path, repeat):
    """One state per case and open node, also where the case table repeats an id."""
    tables = {t: read_table(spark, sf001, t).toPandas() for t in ("bn_nodes", "bn_cases", "bn_evidence")}
    tables["bn_cases"] = tables["bn_cases"].head(200)
    if repeat:
        tables["bn_cases"] = pd.concat([tables["bn_cases"], tables["bn_cases"].head(5)])
    for name, table in tables.items():
        spark.createDataFrame(table, read_table(spark, sf001, name).schema).write.parquet(f"{tmp_path}/{name}.parquet")
    base = str(tmp_path)
    order = {(r.node, s): i for r in read_table(spark, base, "bn_nodes").where("network = 'incident_net'").collect() for i, s in enumerate(r.states)}
    fixed = {(r.case_id, r.node) for r in nw.case_evidence(spark, base).collect()}
    want = {}
    for r in nw.case_marginals(spark, base).where("p IS NOT NULL").collect():
        key, rank = (r.case_id, r.node), (round(r.p, 12), -order[r.node, r.state])
        if key not in fixed and (key not in want or rank > want[key][0]):
            want[key] = rank, r.state, r.p
    found = nw.case_most_likely_states(spark, base)
    assert repeat or "hashpartitioning(case_id" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == sorted((*key, state, p) for key, (_, state, p) in want.items())


def test_left_open(spark):
    rows = spark.createDataFrame([("", "a"), ("", ""), ("a\u0002x\u0001b\u0002y", "b"), ("a\u0002x\u0001b\u0002y", "x")], "pattern string, node string")
    assert [r[0] for r in rows.select(B.left_open(rows["pattern"], rows["node"])).collect()] == [True, True, False, True]
