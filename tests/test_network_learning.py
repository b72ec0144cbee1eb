"""Learned conditional tables against expectation maximisation by full enumeration."""

from __future__ import annotations

from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from civitas.plans import networks

# A made-up network; one entry is 0 and one evidence pattern below is impossible.
STATES = {"a": ["x", "y"], "b": ["p", "q", "r"], "c": ["t", "f"], "d": ["u", "v"]}
PARENTS = {"a": [], "b": ["a"], "c": ["a", "b"], "d": ["c"]}
ORDER = list(STATES)


def tables(seed=8):
    draw = np.random.default_rng(seed)
    out = {}
    for node in ORDER:
        for above in product(*(STATES[p] for p in PARENTS[node])):
            p = draw.dirichlet(np.ones(len(STATES[node])))
            if node == "d" and above == ("t",):
                p = np.array([0.0, 1.0])
            out |= {(node, s, above): float(v) for s, v in zip(STATES[node], p)}
    return out


def learned(start, cases, rounds=10):
    now = dict(start)
    for _ in range(rounds):
        counts = defaultdict(float)
        for evidence in cases:
            weights = {}
            for states in product(*(STATES[n] for n in ORDER)):
                one = dict(zip(ORDER, states))
                if all(one[n] == s for n, s in evidence.items()):
                    weights[states] = np.prod([now[n, one[n], tuple(one[p] for p in PARENTS[n])] for n in ORDER])
            total = sum(weights.values())
            for states, w in weights.items():
                one = dict(zip(ORDER, states))
                for n in ORDER:
                    counts[n, one[n], tuple(one[p] for p in PARENTS[n])] += w / total
        sums = defaultdict(float)
        for (n, _, above), v in counts.items():
            sums[n, above] += v
        now = {k: counts[k] / sums[k[0], k[2]] if sums[k[0], k[2]] > 0 else v for k, v in now.items()}
    return now


def test_matches_enumeration(spark, tmp_path):
    start, draw = tables(), np.random.default_rng(2)
    nodes = [("net", n, i, STATES[n], PARENTS[n], [len(STATES[m]) for m in [n, *PARENTS[n]]],
              [start[n, s, above] for s in STATES[n] for above in product(*(STATES[p] for p in PARENTS[n]))]) for i, n in enumerate(ORDER)]
    cases, log = [], []
    for case in range(60):
        seen = {n: STATES[n][draw.integers(len(STATES[n]))] for n in ORDER if n != "b" and draw.random() < 0.5}
        if case >= 50:
            seen = {"a": "x"}
        cases.append(seen)
        log += [(case, n, s) for n, s in seen.items()]
    spark.createDataFrame(nodes, "network string, node string, seq int, states array<string>, parents array<string>, shape array<int>, "
                          "probabilities array<double>").write.parquet(f"{tmp_path}/bn_nodes.parquet")
    spark.createDataFrame([(i, "net", None) for i in range(60)] + [(99, "other", None)],
                          "case_id long, network string, opened_at timestamp").write.parquet(f"{tmp_path}/bn_cases.parquet")
    spark.createDataFrame([(i, c, n, s, "set", None) for i, (c, n, s) in enumerate(log)],
                          "evidence_id long, case_id long, node string, state string, action string, logged_at timestamp"
                          ).write.parquet(f"{tmp_path}/bn_evidence.parquet")
    possible = [c for c in cases if c and not (c.get("c") == "t" and c.get("d") == "u")]
    assert len(possible) < len([c for c in cases if c])
    want = learned(start, possible)
    got = networks.learn_network_tables(spark, str(tmp_path), "net").collect()
    assert len(got) == len(want)
    for r in got:
        key = (r.node, r.state, tuple(r.parent_states))
        assert (r.p_stored, r.p) == (pytest.approx(start[key]), pytest.approx(want[key], rel=1e-7, abs=1e-12))


def test_whole_tables(spark, sf001):
    rows = networks.learn_network_tables(spark, sf001).collect()
    sums = defaultdict(float)
    for r in rows:
        assert r.p_stored > 0 or r.p == 0
        sums[r.node, tuple(r.parent_states)] += r.p
    assert rows and all(s == pytest.approx(1, abs=1e-4) for s in sums.values())
    assert any(abs(r.p - r.p_stored) > 0.001 for r in rows)
