"""Most probable joint states against full enumeration, ties included."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from civitas.operators import bayes as B
from civitas.operators.explanations import best_states
from civitas.plans import networks


def enumerated(net, evidence):
    """First assignment, in the order of nodes and states, within a billionth of the greatest probability; and the evidence's."""
    found = []
    for states in product(*(range(len(net.states[n])) for n in net.names)):
        if all(net.states[n][states[net.index[n]]] == s for n, s in evidence.items()):
            found.append((np.prod([table[tuple(states[a] for a in axes)] for axes, table in net.tables]), states))
    top = max(p for p, _ in found)
    return next((states, p) for p, states in found if p >= top * (1 - 1e-9)), sum(p for p, _ in found)


@pytest.mark.parametrize("seed", range(6))
def test_small_networks(seed):
    """Made-up networks; tables of halves and quarters give many ties."""
    draw = np.random.default_rng(seed)
    sizes, rows = draw.integers(2, 4, 6), []
    for i, k in enumerate(sizes):
        parents = sorted(draw.choice(i, min(i, int(draw.integers(0, 3))), replace=False).tolist())
        shape = [int(k), *(int(sizes[p]) for p in parents)]
        weights = draw.integers(0, 3, shape) + (np.arange(k) == 0).reshape(-1, *[1] * len(parents)) if seed % 2 else draw.random(shape)
        rows.append({"node": f"n{i}", "seq": i, "states": [f"s{j}" for j in range(k)], "parents": [f"n{p}" for p in parents], "shape": shape,
                     "probabilities": (weights / weights.sum(axis=0)).ravel().tolist()})
    net = B.Network(rows)
    for seen in ([], [2], [0, 5], [1, 3, 4]):
        patterns = [{f"n{i}": f"s{draw.integers(sizes[i])}" for i in seen} for _ in range(3)]
        states, p, p_evidence = best_states(net, patterns)
        for k, evidence in enumerate(patterns):
            (want, top), total = enumerated(net, evidence)
            assert p_evidence[k] == pytest.approx(total)
            if total > 0:
                assert tuple(states[k]) == want and p[k] == pytest.approx(top)


def test_cases(spark, sf001):
    rows = networks.case_best_explanation(spark, sf001).collect()
    evidence = {(r.case_id, r.node): r.state for r in networks.case_evidence(spark, sf001).collect()}
    possible = {r.case_id for r in networks.evidence_probability(spark, sf001).where("p_evidence > 0").collect()}
    assert {r.case_id for r in rows} == possible and len({(r.case_id, r.node) for r in rows}) == len(rows)
    assert all(evidence.get((r.case_id, r.node), r.state) == r.state and 0 < r.p <= 1 + 1e-9 for r in rows)
