"""Discrete Bayesian networks: definition checks, factor tables and exact case scoring.

Definitions are rows ``(network, node, seq, states, parents, shape,
probabilities)`` where ``probabilities`` is the node's conditional table
flattened row-major over ``shape = [|node|, |parent 1|, ...]``.

Scoring a table of cases works on *evidence patterns*: every case is reduced
to the sorted list of its fixed ``node=state`` pairs, the distinct patterns are
scored once each, and the results are joined back to the cases.  Patterns are
grouped by *signature* (the set of observed nodes).  Small networks build their
joint table once per task and slice it; for larger ones the observed states
are picked out of every table first and one calibration of a clique tree gives the marginals of all other nodes.
Definitions travel to the patterns by a join on the network, so neither the number of networks nor
their size is bounded by the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitas.operators.clique_tree import CliqueTree, clique_tree, product, summed

JOINT_TABLE_LIMIT = 4_000_000  # networks whose full joint has at most this many entries score by slicing it


# ---------------------------------------------------------------- validation


def validate_network(defs: DataFrame) -> DataFrame:
    """One row per definition row and problem: network, node, seq, problem."""
    d = defs.select("network", "node", "seq", "states", "parents", "shape", "probabilities").distinct()
    decl = d.select("network", F.col("node").alias("pnode"), F.col("seq").alias("pseq"),
                    F.size("states").alias("pstates"))
    first = decl.groupBy("network", "pnode").agg(F.min_by("pstates", "pseq").alias("pstates"),
                                                 F.min("pseq").alias("pfirst"))
    dup = d.alias("a").join(decl.alias("b"), (F.col("a.network") == F.col("b.network")) &
                            (F.col("a.node") == F.col("b.pnode")) & (F.col("b.pseq") < F.col("a.seq")), "left_semi") \
        .select("network", "node", "seq", F.lit("duplicate_node").alias("problem"))
    # per parent position
    par = d.select("network", "node", "seq", "shape", F.posexplode("parents").alias("k", "parent"))
    par = par.join(first, (par["network"] == first["network"]) & (par["parent"] == first["pnode"]), "left") \
        .select(par["network"], "node", "seq", "shape", "k", "parent", "pstates", "pfirst")
    declared_before = F.col("pfirst").isNotNull() & (F.col("pfirst") < F.col("seq"))
    undeclared = par.filter((F.col("parent") != F.col("node")) & ~declared_before) \
        .select("network", "node", "seq", F.lit("undeclared_parent").alias("problem"))
    axis = par.filter(declared_before & (F.col("parent") != F.col("node")) &
                      ~F.coalesce(F.try_element_at("shape", (F.col("k") + 2).cast("int")) == F.col("pstates"), F.lit(False))) \
        .select("network", "node", "seq", F.lit("parent_axis").alias("problem"))
    scalar = d.select("network", "node", "seq", F.array(
        F.when(F.array_contains("parents", F.col("node")), F.lit("self_parent")),
        F.when(F.size(F.array_distinct("parents")) != F.size("parents"), F.lit("repeated_parent")),
        F.when(F.size("shape") != F.size("parents") + 1, F.lit("axis_count")),
        F.when(~F.coalesce(F.try_element_at("shape", F.lit(1)) == F.size("states"), F.lit(False)), F.lit("state_count")),
        F.when(F.size("probabilities") != F.aggregate("shape", F.lit(1).cast("long"), lambda acc, x: acc * x),
               F.lit("probability_count")),
    ).alias("ps")).select("network", "node", "seq", F.explode(F.filter("ps", lambda p: p.isNotNull())).alias("problem"))
    return dup.unionByName(undeclared).unionByName(axis).unionByName(scalar).distinct()


def valid_definitions(defs: DataFrame) -> DataFrame:
    """Definition rows of networks with no problem at all."""
    bad = validate_network(defs).select("network").distinct()
    return defs.join(bad, "network", "left_anti")


def node_states(defs: DataFrame) -> DataFrame:
    """(network, node, states) of each node's first declaration."""
    return defs.groupBy("network", "node").agg(F.min_by("states", "seq").alias("states"))


MAX_BROADCAST_NODES = 1_000_000  # declared (network, node) rows broadcast as a lookup


def node_lookup(defs: DataFrame) -> DataFrame:
    """(network, node, states), hinted for broadcast only when its row count is within the bound."""
    ns = node_states(defs)
    return F.broadcast(ns) if ns.count() <= MAX_BROADCAST_NODES else ns


def validate_evidence(evidence: DataFrame, cases: DataFrame, defs: DataFrame) -> DataFrame:
    """One row per evidence row and problem: unknown_case, unknown_node or unknown_state."""
    ev = evidence.select("evidence_id", "case_id", "node", "state", "action").distinct()
    c = cases.select("case_id", "network")
    j = ev.join(c, "case_id", "left")
    # One row per declared node: with only a handful of distinct keys a
    # shuffle join would crowd all evidence into a few tasks, so it is
    # broadcast when its counted size allows.
    ns = node_lookup(defs)
    j = j.join(ns, ["network", "node"], "left")
    problems = F.array(
        F.when(F.col("network").isNull(), F.lit("unknown_case")),
        F.when(F.col("network").isNotNull() & F.col("states").isNull(), F.lit("unknown_node")),
        F.when(F.col("network").isNotNull() & (F.col("action") == "set") &
               ~F.coalesce(F.array_contains(F.coalesce("states", F.array().cast("array<string>")), F.col("state")),
                           F.lit(False)), F.lit("unknown_state")),
    )
    return j.select("evidence_id", "case_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem")) \
        .distinct()


def current_evidence(evidence: DataFrame, cases: DataFrame, defs: DataFrame) -> DataFrame:
    """Evidence left after replaying each case's valid set/clear log in evidence_id order.

    The last operation on a (case, node) decides: a ``set`` leaves its state, a
    ``clear`` leaves nothing.  A grouped ``max_by`` on evidence_id, combined
    map-side.
    """
    bad = validate_evidence(evidence, cases, defs).select("evidence_id").distinct()
    ok = evidence.select("evidence_id", "case_id", "node", "state", "action").join(bad, "evidence_id", "left_anti")
    last = ok.groupBy("case_id", "node").agg(F.max_by(F.struct("action", "state"), "evidence_id").alias("op"))
    return last.filter(F.col("op.action") == "set").select("case_id", "node", F.col("op.state").alias("state"))


def set_evidence(evidence: DataFrame, updates: DataFrame) -> DataFrame:
    """Fix nodes to states: rows of ``updates`` (case_id, node, state) replace any earlier value."""
    keep = evidence.join(updates.select("case_id", "node"), ["case_id", "node"], "left_anti")
    return keep.unionByName(updates.select("case_id", "node", "state"))


def clear_evidence(evidence: DataFrame, removals: DataFrame) -> DataFrame:
    """Forget the nodes listed in ``removals`` (case_id, node), keeping the case's other evidence."""
    return evidence.join(removals.select("case_id", "node"), ["case_id", "node"], "left_anti")


# ---------------------------------------------------------------- factor tables


def network_factors(defs: DataFrame) -> DataFrame:
    """One row per node, state and parent-state assignment with its conditional probability."""
    d = defs.select("network", "node", "seq", "states", "parents", "shape", "probabilities")
    ns = node_states(d)
    par = d.select("network", "node", F.posexplode("parents").alias("k", "parent"))
    par = par.join(ns.select("network", F.col("node").alias("parent"), F.col("states").alias("pstates")),
                   ["network", "parent"])
    plists = par.groupBy("network", "node").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("k", "pstates"))), lambda s: s["pstates"]).alias("plists"))
    rows = d.join(plists, ["network", "node"], "left").select(
        "network", "node", "states", "shape", F.coalesce("plists", F.array().cast("array<array<string>>")).alias("plists"),
        F.posexplode("probabilities").alias("pos", "p"))

    def stride(axis):  # product of shape entries after ``axis`` (0-based)
        return F.aggregate(F.slice("shape", axis + 2, 1_000_000), F.lit(1).cast("long"), lambda acc, x: acc * x)

    state = F.element_at("states", (F.floor(F.col("pos") / stride(0)) % F.element_at("shape", 1) + 1).cast("int"))
    parent_states = F.transform("plists", lambda ps, k: F.element_at(
        ps, (F.floor(F.col("pos") / F.aggregate(F.slice("shape", k + 3, 1_000_000), F.lit(1).cast("long"),
                                                lambda acc, x: acc * x))
             % F.element_at("shape", k + 2) + 1).cast("int")))
    return rows.select("network", "node", state.alias("state"), parent_states.alias("parent_states"), "p")


# ---------------------------------------------------------------- inference kernel


class Network:
    """A validated network held as NumPy tables.

    Patterns that observe the same nodes are scored together.  When the whole
    joint table is small (``JOINT_TABLE_LIMIT`` entries) it is built once and
    sliced; otherwise messages over a tree of cliques give every node's marginal at once, which needs memory
    for the largest clique, not for the joint.  Both give the same result.
    """

    def __init__(self, nodes: list[dict]):
        nodes = sorted(nodes, key=lambda r: r["seq"])
        self.names = [r["node"] for r in nodes]
        self.states = {r["node"]: list(r["states"]) for r in nodes}
        self.index = {n: i for i, n in enumerate(self.names)}
        self.tables: list[tuple[list[int], np.ndarray]] = []
        for r in nodes:
            axes = [self.index[r["node"]]] + [self.index[p] for p in r["parents"]]
            self.tables.append((axes, np.asarray(r["probabilities"], dtype=float).reshape([int(s) for s in r["shape"]])))
        self._joint = None
        size = 1
        for n in self.names:
            size *= len(self.states[n])
        self.joint_size = size

    def joint(self) -> np.ndarray | None:
        """The full joint table (axes in declaration order) when within the size limit, else None."""
        if self._joint is None and self.joint_size <= JOINT_TABLE_LIMIT:
            everything = list(range(len(self.names)))
            self._joint = product([(axes, table[None]) for axes, table in self.tables], everything)[0]
        return self._joint

    def _score_from_joint(self, joint: np.ndarray, observed: list[int], picks: list[np.ndarray], b: int, nodes: list[str]):
        moved = np.moveaxis(joint, observed, list(range(len(observed)))) if observed else joint[None]
        sel = moved[tuple(picks)] if observed else moved
        rest = [i for i in range(len(self.names)) if i not in observed]
        pe = sel.reshape(sel.shape[0], -1).sum(axis=1)
        out = {}
        for y in nodes:
            yi, k = self.index[y], len(self.states[y])
            if yi in observed:
                onehot = np.zeros((b, k))
                onehot[np.arange(b), picks[observed.index(yi)]] = 1.0
                out[y] = onehot * np.broadcast_to(pe, (b,))[:, None]
            else:
                axes = tuple(1 + j for j, ax in enumerate(rest) if ax != yi)
                m = sel.sum(axis=axes) if axes else sel
                out[y] = np.broadcast_to(m, (b, k)).copy()
        return out, np.broadcast_to(pe, (b,)).copy()

    def observed(self, patterns: list[dict[str, str]]) -> tuple[list[int], list[np.ndarray]]:
        """Nodes that ``patterns`` (all of the same nodes) fix, and per node the states' numbers."""
        nodes = sorted({self.index[n] for n in patterns[0]}) if patterns else []
        return nodes, [np.array([self.states[self.names[i]].index(p[self.names[i]]) for p in patterns], dtype=np.int64)
                       for i in nodes]

    def calibrated(self, observed: list[int], picks: list[np.ndarray], most: bool = False) -> tuple[CliqueTree, list[np.ndarray]]:
        """Clique tree of the unobserved nodes and its beliefs, one case per pattern; the root's belief is P(evidence).

        With ``most``, beliefs are the greatest joint probabilities instead of sums.
        """
        pick, factors = dict(zip(observed, picks)), []
        for axes, table in self.tables:
            fixed = [i for i, axis in enumerate(axes) if axis in pick]
            table = np.moveaxis(table, fixed, range(len(fixed)))
            table = table[tuple(pick[axes[i]] for i in fixed)] if fixed else table[None]
            factors.append(([axis for axis in axes if axis not in pick], table))
        tree = clique_tree(tuple(tuple(axes) for axes, _ in factors),
                           tuple((i, len(self.states[n])) for i, n in enumerate(self.names)))
        return tree, tree.calibrate(factors, np.max if most else np.sum)

    def score(self, patterns: list[dict[str, str]], nodes: list[str] | None = None):
        """Unnormalised marginals of ``nodes`` (all by default), shape (B, |X|), and P(evidence) (B,) for
        patterns that all observe the same set of nodes."""
        nodes = nodes or self.names
        b = len(patterns)
        observed, picks = self.observed(patterns)
        joint = self.joint()
        if joint is not None:
            return self._score_from_joint(joint, observed, picks, b, nodes)
        tree, beliefs = self.calibrated(observed, picks)
        p_e = np.broadcast_to(beliefs[-1], (b,)).copy()
        out = {}
        for n in nodes:
            i, k = self.index[n], len(self.states[n])
            if i in observed:
                out[n] = np.eye(k)[picks[observed.index(i)]] * p_e[:, None]
            else:
                home = tree.place[i]
                out[n] = np.broadcast_to(summed(tree.cliques[home], beliefs[home], [i]), (b, k)).copy()
        return out, p_e


PATTERN_SCHEMA = "network string, pattern string, node string, state string, state_index int, p double, p_evidence double"
_PAIR, _ITEM = "\u0002", "\u0001"


def decode_pattern(pattern: str) -> dict[str, str]:
    if not pattern:
        return {}
    return dict(item.split(_PAIR, 1) for item in pattern.split(_ITEM))


def pattern_signature(pattern: Column) -> Column:
    """The observed nodes of a pattern."""
    return F.array_join(F.transform(F.split(pattern, _ITEM), lambda it: F.split(it, _PAIR)[0]), _ITEM)


def score_patterns(patterns: DataFrame, defs: DataFrame, partitions: int | None = None,
                   nodes: Sequence[str] | None = None) -> DataFrame:
    """Score distinct (network, pattern) rows; a pattern is ``node<2>state`` items joined by ``<1>``.

    Patterns are grouped by network and signature (their observed nodes), so
    each signature's tables are computed once.  Patterns of unknown or invalid networks have no rows.  Output:
    one row per pattern, node and state with the normalised posterior ``p``
    (null when the evidence is impossible) and ``p_evidence``.  ``nodes`` limits the
    work and the rows to those nodes; an empty list leaves one node per network, for its ``p_evidence``.
    """
    nodes = None if nodes is None else list(nodes)

    def score_signature(net: Network, net_name: str, pats: list[str], decoded: list[dict[str, str]]) -> pd.DataFrame:
        names = [n for n in net.names if nodes is None or n in nodes] if nodes != [] else net.names[:1]
        marg, p_e = net.score(decoded, names)
        cols = {k: [] for k in ("node", "state", "state_index", "p")}
        n_pat = len(pats)
        with np.errstate(all="ignore"):
            for n in names:
                k = len(net.states[n])
                p = np.where(p_e[:, None] > 0, marg[n] / p_e[:, None], np.nan)
                cols["node"].append(np.full(n_pat * k, n, dtype=object))
                cols["state"].append(np.tile(np.array(net.states[n], dtype=object), n_pat))
                cols["state_index"].append(np.tile(np.arange(k, dtype="int32"), n_pat))
                cols["p"].append(p.ravel())
        width = sum(len(net.states[n]) for n in names)
        pat_col = np.concatenate([np.repeat(np.array(pats, dtype=object), len(net.states[n])) for n in names])
        pe_col = np.concatenate([np.repeat(p_e, len(net.states[n])) for n in names])
        assert len(pat_col) == n_pat * width
        return pd.DataFrame({"network": net_name, "pattern": pat_col,
                             **{k: np.concatenate(v) for k, v in cols.items()}, "p_evidence": pe_col})

    return by_signature(patterns, defs, score_signature, PATTERN_SCHEMA, partitions, nodes)


def by_signature(patterns: DataFrame, defs: DataFrame, work, schema: str, partitions: int | None = None,
                 nodes: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``work(network, its name, patterns, decoded patterns)`` for all patterns that observe the same nodes.

    Signatures are hashed into a few buckets per core, so each Python call handles many of them, and each bucket gets
    its network's definition once.  Networks that are unknown, invalid or without any of the ``nodes`` have no rows.
    """
    spark = patterns.sparkSession
    parts = partitions or max(spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions", "1")))
    known = valid_definitions(defs).where(F.col("node").isin(nodes) if nodes else F.lit(True)).select("network").distinct()
    keyed = patterns.select("network", "pattern").join(known, "network", "left_semi").withColumn("signature", pattern_signature(F.col("pattern"))) \
        .withColumn("bucket", F.pmod(F.xxhash64("network", "signature"), F.lit(4 * parts)))
    # The input is small but each group is CPU-bound: spread the buckets over
    # all cores with an explicit partition count (not merged by AQE).
    keyed = keyed.repartition(parts, "network", "bucket")

    def run(definition: pd.DataFrame, pdf: pd.DataFrame) -> pd.DataFrame:
        net = Network(definition.to_dict("records"))
        frames = [work(net, pdf["network"].iloc[0], grp["pattern"].tolist(), [decode_pattern(p) for p in grp["pattern"]])
                  for _, grp in pdf.groupby("signature")]
        return pd.concat(frames, ignore_index=True)

    wanted = keyed.select(F.col("network").alias("for_network"), F.col("bucket").alias("for_bucket")).distinct()
    definitions = (valid_definitions(defs).select("network", "node", "seq", "states", "parents", "shape", "probabilities")
                   .join(wanted, F.col("network") == F.col("for_network")).drop("network"))
    return (definitions.groupBy("for_network", "for_bucket").cogroup(keyed.groupBy("network", "bucket"))
            .applyInPandas(run, schema))


def case_patterns(cases: DataFrame, evidence: DataFrame) -> DataFrame:
    """(case_id, network, pattern, n_evidence) for every case; no evidence gives the empty pattern."""
    per = evidence.groupBy("case_id").agg(
        F.array_sort(F.collect_list(F.struct("node", "state"))).alias("ev"))
    j = cases.select("case_id", "network").join(per, "case_id", "left")
    pattern = F.array_join(F.transform(F.coalesce("ev", F.array().cast("array<struct<node:string,state:string>>")),
                                       lambda s: F.concat(s["node"], F.lit(_PAIR), s["state"])), _ITEM)
    return j.select("case_id", "network", pattern.alias("pattern"),
                    F.coalesce(F.size("ev"), F.lit(0)).cast("int").alias("n_evidence"))


def left_open(pattern: Column, node: Column) -> Column:
    """Whether the evidence of ``pattern`` leaves ``node`` open."""
    return (pattern == "") | ~F.array_contains(F.split(pattern_signature(pattern), _ITEM), node)


def most_likely(marginals: DataFrame, fixed: DataFrame | None = None, keys: Sequence[str] = ("case_id",)) -> DataFrame:
    """Per case (or other ``keys``) and node not in ``fixed``: the state with the largest p (ties to the first listed state)."""
    free, keys = marginals.filter(F.col("p").isNotNull()), [*keys, "node"]
    if fixed is not None:
        free = free.join(fixed.select(*keys), keys, "left_anti")
    best = free.groupBy(*keys).agg(
        F.max_by(F.struct("state", "p"), F.struct(F.round("p", 12), -F.col("state_index"))).alias("b"))
    return best.select(*keys, "b.state", "b.p")
