"""Marginals of a product of tables from two passes of messages over a tree of cliques.

Variables are eliminated one by one, the cheapest first.  Each elimination leaves a
clique (the variable and those it still shares a table with), and the cliques form a tree.
Messages run up to the root and down again; then every clique knows the sum over
all variables outside it, so one calibration serves every variable and every table.

All tables carry a leading axis of cases (length 1 where a table is the same for all).
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

Table = tuple[list[int], np.ndarray]


def product(factors: list[Table], axes: list[int]) -> np.ndarray:
    """Product of tables over named ``axes``; the first axis of every table is the case."""
    out = np.ones([1] * (len(axes) + 1))
    for own, table in factors:
        order = sorted(range(len(own)), key=lambda i: axes.index(own[i]))
        shape = [table.shape[1 + own.index(a)] if a in own else 1 for a in axes]
        out = out * table.transpose([0, *(i + 1 for i in order)]).reshape([len(table), *shape])
    return out


def summed(axes: list[int], table: np.ndarray, wanted: list[int], reduce=np.sum) -> np.ndarray:
    """``table`` over ``axes`` with all but the ``wanted`` ones summed out (or their maximum taken), in the wanted order."""
    table = reduce(table, axis=tuple(1 + i for i, a in enumerate(axes) if a not in wanted))
    left = [a for a in axes if a in wanted]
    return table.transpose([0, *(1 + left.index(a) for a in wanted)])


class CliqueTree:
    """Cliques for tables with the given ``scopes`` (variables of each table); the last clique, the root, has no variables."""

    def __init__(self, scopes: tuple[tuple[int, ...], ...], sizes: dict[int, int]):
        near: dict[int, set[int]] = {v: set() for scope in scopes for v in scope}
        for scope in scopes:
            for v in scope:
                near[v] |= set(scope) - {v}
        self.cliques: list[list[int]] = []
        place: dict[int, int] = {}
        while near:
            variable = min(near, key=lambda v: (np.prod([float(sizes[w]) for w in near[v]]), v))
            around = near.pop(variable)
            for v in around:
                near[v] |= around - {v}
                near[v].discard(variable)
            place[variable] = len(self.cliques)
            self.cliques.append([variable, *sorted(around)])
        root = len(self.cliques)
        self.cliques.append([])
        #: The clique that each clique reports to: the next to lose one of the variables they share.
        self.above = [min((place[v] for v in clique[1:]), default=root) for clique in self.cliques[:-1]]
        self.home = [min((place[v] for v in scope), default=root) for scope in scopes]
        self.place = place

    def calibrate(self, tables: list[Table], reduce=np.sum) -> list[np.ndarray]:
        """For each clique, the product of all ``tables`` summed over the variables outside it (or its maximum over them)."""
        own: list[list[Table]] = [[] for _ in self.cliques]
        for home, table in zip(self.home, tables):
            own[home].append(table)
        below: list[dict[int, Table]] = [{} for _ in self.cliques]
        for i, above in enumerate(self.above):
            clique = self.cliques[i]
            message = reduce(product(own[i] + list(below[i].values()), clique), axis=1)
            below[above][i] = (clique[1:], message)
        beliefs: list[np.ndarray] = [np.empty(0)] * len(self.cliques)
        for i in reversed(range(len(self.cliques))):
            clique = self.cliques[i]
            beliefs[i] = product(own[i] + list(below[i].values()), clique)
            for child in below[i]:
                rest = own[i] + [message for other, message in below[i].items() if other != child]
                shared = self.cliques[child][1:]
                own[child].append((shared, summed(clique, product(rest, clique), shared, reduce)))
        return beliefs


@lru_cache(maxsize=4096)
def clique_tree(scopes: tuple[tuple[int, ...], ...], sizes: tuple[tuple[int, int], ...]) -> CliqueTree:
    return CliqueTree(scopes, dict(sizes))
