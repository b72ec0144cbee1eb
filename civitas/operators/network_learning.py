"""Learn a network's conditional tables from cases most of whose nodes are unobserved.

Expectation maximisation: each round takes, for every case, the joint posterior of
each node and its parents under the current tables and adds these up as expected
counts; the shares within the counts are the next tables.  Cases with equal evidence are
counted first and worked on once.  Spark spreads the evidence patterns; each task
sends one row of expected counts per table entry, so what reaches the driver every round has the size of
the network, however many cases there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitas.operators.bayes import Network, decode_pattern
from civitas.operators.clique_tree import summed


def expected_counts(net: Network, patterns: list[dict[str, str]], cases: np.ndarray) -> list[np.ndarray]:
    """Expected number of cases per entry of each node's table.

    All ``patterns`` observe the same nodes; ``cases`` says how many cases have each.  Patterns
    that are impossible under the network add nothing.
    """
    observed, picks = net.observed(patterns)
    tree, beliefs = net.calibrated(observed, picks)
    p_evidence = np.broadcast_to(beliefs[-1], len(patterns))
    weight = np.where(p_evidence > 0, cases / np.where(p_evidence > 0, p_evidence, 1), 0)
    pick, counts = dict(zip(observed, picks)), []
    for (axes, table), home in zip(net.tables, tree.home):
        free, fixed = [a for a in axes if a not in pick], [a for a in axes if a in pick]
        family = summed(tree.cliques[home], beliefs[home], free)
        family = np.broadcast_to(family, (len(patterns), *family.shape[1:])) * weight.reshape(-1, *[1] * len(free))
        total = np.zeros([table.shape[axes.index(a)] for a in fixed + free])
        if fixed:
            np.add.at(total, tuple(pick[a] for a in fixed), family)
        else:
            total += family.sum(axis=0)
        counts.append(total.transpose([(fixed + free).index(a) for a in axes]))
    return counts


def next_tables(tables: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """Counts as shares over the node's states; where the parents' states were never expected, the old table stays."""
    out = []
    for table, count in zip(tables, counts):
        total = count.sum(axis=0, keepdims=True)
        out.append(np.where(total > 0, count / np.where(total > 0, total, 1), table))
    return out


def learn_tables(definition: DataFrame, patterns: DataFrame, rounds: int = 10) -> list[dict]:
    """Definition rows of one valid network with the ``probabilities`` of ``rounds`` rounds.

    ``patterns`` holds ``pattern``, its ``signature`` (observed nodes) and ``cases``, written as a table,
    since every round reads it.
    """
    rows = sorted((r.asDict() for r in definition.collect()), key=lambda r: r["seq"])  # one network
    for _ in range(rounds):
        def partial(batches: Iterator[pd.DataFrame], rows=rows) -> Iterator[pd.DataFrame]:
            net = Network(rows)
            totals = [np.zeros(table.shape) for _, table in net.tables]
            for batch in batches:
                for _, group in batch.groupby("signature"):
                    found = expected_counts(net, [decode_pattern(p) for p in group["pattern"]], group["cases"].to_numpy(float))
                    for total, count in zip(totals, found):
                        total += count
            yield pd.DataFrame({"node": np.repeat(np.arange(len(totals), dtype="int32"), [t.size for t in totals]),
                                "entry": np.concatenate([np.arange(t.size, dtype="int32") for t in totals]),
                                "expected": np.concatenate([t.ravel() for t in totals])})

        expected = (patterns.select("pattern", "signature", "cases").mapInPandas(partial, "node int, entry int, expected double")
                    .groupBy("node", "entry").agg(F.sum("expected").alias("expected")).collect())
        net = Network(rows)
        counts = [np.zeros(table.size) for _, table in net.tables]
        for r in expected:
            counts[r.node][r.entry] = r.expected
        new = next_tables([table for _, table in net.tables], [c.reshape(t.shape) for c, (_, t) in zip(counts, net.tables)])
        rows = [{**row, "probabilities": table.ravel().tolist()} for row, table in zip(rows, new)]
    return rows
