"""The single most probable joint state of a network's nodes for each case.

Node by node, in declaration order, the state is fixed that still allows the greatest
joint probability; the greatest probabilities per state come from the clique tree with
maxima in place of sums.  Since every choice is held against the best assignment of all,
the outcome is the first of the tied assignments.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from civitas.operators.bayes import Network, by_signature

#: Probabilities that differ by less than this share are ties.
TIE = 1e-9
SCHEMA = "network string, pattern string, node string, state string, p double"


def best_states(net: Network, patterns: list[dict[str, str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State numbers (patterns x nodes) of each pattern's most probable assignment, its probability, and P(evidence).

    All ``patterns`` observe the same nodes.
    """
    n, observed_first = len(patterns), net.observed(patterns)
    chosen = dict(zip(*observed_first))
    p_evidence = np.broadcast_to(net.calibrated(*observed_first)[1][-1], n)
    best = None
    for i, name in enumerate(net.names):
        if i in chosen:
            continue
        observed = sorted(chosen)
        tree, beliefs = net.calibrated(observed, [chosen[o] for o in observed], most=True)
        home = tree.place[i]
        axes = tuple(1 + k for k, v in enumerate(tree.cliques[home]) if v != i)
        reach = np.broadcast_to(beliefs[home].max(axis=axes), (n, len(net.states[name])))
        if best is None:
            best = reach.max(axis=1)
        chosen[i] = (reach >= best[:, None] * (1 - TIE)).argmax(axis=1)
    states = np.stack([np.broadcast_to(chosen[i], n) for i in range(len(net.names))], axis=1)
    observed = sorted(chosen)
    return states, np.broadcast_to(net.calibrated(observed, [chosen[o] for o in observed])[1][-1], n), p_evidence


def best_explanations(patterns: DataFrame, defs: DataFrame) -> DataFrame:
    """Per distinct (network, pattern) row and node: its state in the most probable assignment, whose probability is ``p``.

    ``p`` is relative to that of the evidence.  Impossible evidence and unknown or invalid networks give no rows.
    """
    def explain(net: Network, network: str, texts: list[str], decoded: list[dict[str, str]]) -> pd.DataFrame:
        states, p, p_evidence = best_states(net, decoded)
        possible = np.flatnonzero(p_evidence > 0)
        # Without evidence its probability is 1, whatever the rounding of the stored tables.
        share = p[possible] / (p_evidence[possible] if decoded[0] else 1)
        names = [np.array(net.states[name], dtype=object)[states[possible, i]] for i, name in enumerate(net.names)]
        return pd.DataFrame({
            "network": network, "pattern": np.tile(np.array(texts, dtype=object)[possible], len(net.names)),
            "node": np.repeat(np.array(net.names, dtype=object), len(possible)),
            "state": np.concatenate(names), "p": np.tile(share, len(net.names))})

    return by_signature(patterns, defs, explain, SCHEMA)
