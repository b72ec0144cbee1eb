"""Bayesian-network jobs: definition checks, factor tables and scoring every case.

Cases hold an evidence log of ``set`` and ``clear`` operations.  The jobs
validate the definitions and the log, replay the log to each case's current
evidence, and compute exact posterior distributions of every node for every
case (scoring each distinct evidence pattern once).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.operators import bayes as B
from civitas.operators import network_learning as L
from civitas.operators.explanations import best_explanations
from civitas.sources.tables import materialize, read_table

DEFAULT_NETWORK = "incident_net"


def _defs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bn_nodes")


def _inputs(spark: SparkSession, base: str):
    return _defs(spark, base), read_table(spark, base, "bn_cases"), read_table(spark, base, "bn_evidence")


def network_factors(spark: SparkSession, base: str, network: str = DEFAULT_NETWORK) -> DataFrame:
    """The conditional tables of a valid network, one row per state and parent assignment."""
    defs = B.valid_definitions(_defs(spark, base)).filter(F.col("network") == network)
    return B.network_factors(defs)


def validate_network(spark: SparkSession, base: str) -> DataFrame:
    """Mistakes in the network definitions, one row per definition row and problem."""
    return B.validate_network(_defs(spark, base))


def validate_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Evidence rows naming an unknown case, node or state."""
    defs, cases, ev = _inputs(spark, base)
    return B.validate_evidence(ev, cases, defs)


def case_evidence(spark: SparkSession, base: str) -> DataFrame:
    """Each case's evidence after replaying its valid log in order."""
    defs, cases, ev = _inputs(spark, base)
    return B.current_evidence(ev, cases, defs)


def _scored(spark: SparkSession, base: str, cases: DataFrame | None = None,
            evidence_now: DataFrame | None = None, nodes: Sequence[str] | None = None):
    """(per-case patterns, per-pattern scores); pattern scores are written once and reused."""
    defs, all_cases, ev = _inputs(spark, base)
    cases = all_cases if cases is None else cases
    current = B.current_evidence(ev, all_cases, defs) if evidence_now is None else evidence_now
    per_case = B.case_patterns(cases.join(B.valid_definitions(defs).select("network").distinct(), "network", "left_semi"), current)
    per_case = materialize(spark, per_case, "case_patterns")
    distinct = per_case.select("network", "pattern").distinct()
    scores = materialize(spark, B.score_patterns(distinct, defs, nodes=nodes), "pattern_scores")
    return per_case, scores, current


def case_marginals(spark: SparkSession, base: str) -> DataFrame:
    """Every node's posterior distribution for every case, written as a table."""
    per_case, scores, _ = _scored(spark, base)
    out = per_case.join(scores, ["network", "pattern"]).select("case_id", "node", "state", "p")
    return materialize(spark, out, "case_marginals")


def posterior_marginal(spark: SparkSession, base: str, node: str = "arrest") -> DataFrame:
    """For each case, the distribution of ``node`` given the case's evidence."""
    per_case, scores, _ = _scored(spark, base, nodes=[node])
    return per_case.join(scores, ["network", "pattern"]).select("case_id", "state", "p")


def prior_marginals(spark: SparkSession, base: str, network: str = DEFAULT_NETWORK) -> DataFrame:
    """Marginal distribution of every node of ``network`` with no evidence."""
    empty = _defs(spark, base).filter(F.col("network") == network).select("network").distinct() \
        .select("network", F.lit("").alias("pattern"))
    # The joint summed over the other variables, not renormalised: the stored
    # tables sum to 1 only within their rounding.
    return B.score_patterns(empty, _defs(spark, base)).select("node", "state", (F.col("p") * F.col("p_evidence")).alias("p"))


def evidence_probability(spark: SparkSession, base: str) -> DataFrame:
    """Probability of each case's current evidence under its network."""
    per_case, scores, _ = _scored(spark, base, nodes=[])
    pe = scores.groupBy("network", "pattern").agg(F.first("p_evidence").alias("p_evidence"))
    j = per_case.join(pe, ["network", "pattern"])
    # With nothing observed the probability is 1 by definition (the stored
    # tables only sum to 1 within their rounding).
    return j.select("case_id", "n_evidence",
                    F.when(F.col("n_evidence") == 0, F.lit(1.0)).otherwise(F.col("p_evidence")).alias("p_evidence"))


def case_most_likely_states(spark: SparkSession, base: str) -> DataFrame:
    """Most probable state of every node not fixed by evidence, for cases with possible evidence.

    Cases with the same evidence share their states, so these are chosen once per evidence pattern.  Only if
    the case table repeats an id, the marginals of all its rows are compared.
    """
    per_case, scores, current = _scored(spark, base)
    pattern = ["network", "pattern"]
    if not per_case.groupBy("case_id").count().where("count > 1").isEmpty():
        marg = per_case.join(scores, pattern).select("case_id", "node", "state", "state_index", "p")
        return B.most_likely(marg, current)
    best = B.most_likely(scores.where(B.left_open(F.col("pattern"), F.col("node"))), keys=pattern)
    return per_case.join(best, pattern).select("case_id", "node", "state", "p")


def case_best_explanation(spark: SparkSession, base: str) -> DataFrame:
    """For each case the one most probable joint state of all nodes given its evidence."""
    defs, cases, ev = _inputs(spark, base)
    per_case = materialize(spark, B.case_patterns(cases, B.current_evidence(ev, cases, defs)), "case_patterns")
    best = materialize(spark, best_explanations(per_case.select("network", "pattern").distinct(), defs), "best_explanations")
    return per_case.join(best, ["network", "pattern"]).select("case_id", "node", "state", "p")


def learn_network_tables(spark: SparkSession, base: str, network: str = DEFAULT_NETWORK, rounds: int = 10) -> DataFrame:
    """Conditional tables of ``network`` learned from the evidence of all its cases, next to the stored ones.

    Cases without evidence and those whose evidence is impossible are left out.  The
    learned tables are written as a table of their own.
    """
    defs, cases, ev = _inputs(spark, base)
    defs = B.valid_definitions(defs.distinct()).where(F.col("network") == network)
    known = B.case_patterns(cases.where(F.col("network") == network), B.current_evidence(ev, cases, _defs(spark, base)))
    signature = B.pattern_signature(F.col("pattern"))
    # Few rows, but each costs real work: one network's patterns are spread over all cores.
    patterns = (known.where("n_evidence > 0").groupBy("pattern").agg(F.count("*").alias("cases"))
                .withColumn("signature", signature).repartition(spark.sparkContext.defaultParallelism, "signature")
                .sortWithinPartitions("signature", "pattern"))
    rows = L.learn_tables(defs, materialize(spark, patterns, "evidence_patterns"), rounds)
    learned = B.network_factors(spark.createDataFrame(rows, defs.schema))
    key = ["network", "node", "state", "parent_states"]
    both = B.network_factors(defs).withColumnRenamed("p", "p_stored").join(learned, key)
    return materialize(spark, both.select(*key, "p_stored", "p"), "learned_network_tables")


# ---------------------------------------------------------------- reference SQL (DuckDB)

VALIDATE_EVIDENCE_SQL = """
WITH ev AS (SELECT DISTINCT evidence_id, case_id, node, state, action FROM bn_evidence),
ns AS (SELECT network, node, arg_min(states, seq) AS states FROM bn_nodes GROUP BY network, node),
j AS (SELECT ev.*, c.network, ns.states FROM ev LEFT JOIN bn_cases c USING (case_id)
      LEFT JOIN ns ON ns.network = c.network AND ns.node = ev.node)
SELECT DISTINCT evidence_id, case_id, problem FROM (
  SELECT evidence_id, case_id, 'unknown_case' AS problem FROM j WHERE network IS NULL
  UNION ALL SELECT evidence_id, case_id, 'unknown_node' FROM j WHERE network IS NOT NULL AND states IS NULL
  UNION ALL SELECT evidence_id, case_id, 'unknown_state' FROM j
   WHERE network IS NOT NULL AND action = 'set' AND NOT coalesce(list_contains(coalesce(states, []), state), false)
)
"""

CASE_EVIDENCE_SQL = f"""
WITH bad AS (SELECT DISTINCT evidence_id FROM ({VALIDATE_EVIDENCE_SQL})),
ok AS (SELECT DISTINCT evidence_id, case_id, node, state, action FROM bn_evidence
       WHERE evidence_id NOT IN (SELECT evidence_id FROM bad)),
l AS (SELECT case_id, node, arg_max(action, evidence_id) AS action, arg_max(state, evidence_id) AS state
      FROM ok GROUP BY case_id, node)
SELECT case_id, node, state FROM l WHERE action = 'set'
"""

VALIDATE_NETWORK_SQL = """
WITH d AS (SELECT DISTINCT network, node, seq, states, parents, shape, probabilities FROM bn_nodes),
first AS (SELECT network, node AS pnode, min(seq) AS pfirst, arg_min(len(states), seq) AS pstates
          FROM d GROUP BY network, node),
par AS (SELECT network, node, seq, shape, unnest(parents) AS parent, unnest(range(len(parents))) AS k FROM d),
pj AS (SELECT par.*, first.pfirst, first.pstates FROM par LEFT JOIN first
       ON par.network = first.network AND par.parent = first.pnode)
SELECT DISTINCT network, node, seq, problem FROM (
  SELECT a.network, a.node, a.seq, 'duplicate_node' AS problem FROM d a
   WHERE EXISTS (SELECT 1 FROM d b WHERE b.network = a.network AND b.node = a.node AND b.seq < a.seq)
  UNION ALL SELECT network, node, seq, 'self_parent' FROM d WHERE list_contains(parents, node)
  UNION ALL SELECT network, node, seq, 'repeated_parent' FROM d WHERE len(list_distinct(parents)) <> len(parents)
  UNION ALL SELECT network, node, seq, 'axis_count' FROM d WHERE len(shape) <> len(parents) + 1
  UNION ALL SELECT network, node, seq, 'state_count' FROM d WHERE NOT coalesce(shape[1] = len(states), false)
  UNION ALL SELECT network, node, seq, 'probability_count' FROM d
   WHERE len(probabilities) <> list_reduce(list_prepend(1, shape), lambda a, b: a * b)
  UNION ALL SELECT network, node, seq, 'undeclared_parent' FROM pj
   WHERE parent <> node AND NOT (pfirst IS NOT NULL AND pfirst < seq)
  UNION ALL SELECT network, node, seq, 'parent_axis' FROM pj
   WHERE parent <> node AND pfirst IS NOT NULL AND pfirst < seq AND NOT coalesce(shape[k + 2] = pstates, false)
)
"""

NETWORK_FACTORS_SQL = f"""
WITH bad AS (SELECT DISTINCT network FROM ({VALIDATE_NETWORK_SQL})),
d AS (SELECT * FROM bn_nodes WHERE network = 'incident_net' AND network NOT IN (SELECT network FROM bad)),
ns AS (SELECT network, node, arg_min(states, seq) AS states FROM d GROUP BY network, node),
e AS (SELECT network, node, states, parents, shape, unnest(probabilities) AS p,
             generate_subscripts(probabilities, 1) - 1 AS pos FROM d),
ps AS (
  SELECT e.network, e.node, e.pos, k.k,
         ns.states[CAST(floor(e.pos / list_reduce(list_prepend(1, e.shape[k.k + 3:]), lambda a, b: a * b))
                        AS BIGINT) % e.shape[k.k + 2] + 1] AS pstate
  FROM e CROSS JOIN (SELECT unnest(range(0, 64)) AS k) k
  JOIN ns ON ns.network = e.network AND ns.node = e.parents[k.k + 1]
  WHERE k.k < len(e.parents)
),
pl AS (SELECT network, node, pos, list(pstate ORDER BY k) AS parent_states FROM ps GROUP BY network, node, pos)
SELECT e.network, e.node,
       e.states[CAST(floor(e.pos / list_reduce(list_prepend(1, e.shape[2:]), lambda a, b: a * b)) AS BIGINT)
                % e.shape[1] + 1] AS state,
       coalesce(pl.parent_states, []::VARCHAR[]) AS parent_states, e.p
FROM e LEFT JOIN pl USING (network, node, pos)
"""

PRIOR_MARGINALS_SQL = f"""
WITH RECURSIVE f AS ({NETWORK_FACTORS_SQL}),
d AS (SELECT node, seq, parents FROM bn_nodes WHERE network = 'incident_net'),
names AS (SELECT list(node ORDER BY seq) AS nl FROM d),
n AS (SELECT d.node, row_number() OVER (ORDER BY d.seq) AS k,
             list_transform(d.parents, lambda x: list_position(names.nl, x)) AS ppos
      FROM d, names),
j AS (
  SELECT 1 AS k, [f.state] AS a, f.p AS p FROM f JOIN n ON f.node = n.node AND n.k = 1
  UNION ALL
  SELECT j.k + 1, list_append(j.a, f.state), j.p * f.p
  FROM j JOIN n ON n.k = j.k + 1 JOIN f ON f.node = n.node
  WHERE f.parent_states = list_transform(n.ppos, lambda i: j.a[i])
),
full_j AS (SELECT a, p FROM j WHERE k = (SELECT count(*) FROM n)),
u AS (SELECT unnest(a) AS state, generate_subscripts(a, 1) AS i, p FROM full_j)
SELECT names.nl[u.i] AS node, u.state, sum(u.p) AS p FROM u, names GROUP BY names.nl[u.i], u.state
"""


def _joint_sql() -> str:
    """The joint table of incident_net (rid, a = states in declaration order, p) and its long form."""
    head = PRIOR_MARGINALS_SQL.split("u AS (")[0].rstrip().rstrip(",")
    return head + """,
fj AS (SELECT row_number() OVER () AS rid, a, p FROM full_j),
ju AS (SELECT rid, unnest(a) AS state, unnest(names.nl) AS node FROM fj, names)"""


def _pattern_match_sql() -> str:
    return _joint_sql() + f""",
ev AS (SELECT * FROM ({CASE_EVIDENCE_SQL})),
cs AS (SELECT c.case_id, list(ev.node || '=' || ev.state ORDER BY ev.node) AS pat, count(ev.node) AS ne
       FROM bn_cases c LEFT JOIN ev USING (case_id) WHERE c.network = 'incident_net' GROUP BY c.case_id),
pats AS (SELECT pat, any_value(ne) AS ne, row_number() OVER () AS pid FROM cs WHERE ne > 0 GROUP BY pat),
ent AS (SELECT pid, ne, split_part(unnest(pat), '=', 1) AS node, split_part(unnest(pat), '=', 2) AS state FROM pats),
m AS (SELECT ent.pid, ju.rid FROM ent JOIN ju ON ent.node = ju.node AND ent.state = ju.state
      GROUP BY ent.pid, ju.rid HAVING count(*) = any_value(ent.ne)),
pe AS (SELECT pats.pid, coalesce(sum(fj.p), 0) AS pe FROM pats LEFT JOIN m USING (pid) LEFT JOIN fj USING (rid)
       GROUP BY pats.pid)"""


EVIDENCE_PROBABILITY_SQL = _pattern_match_sql() + """
SELECT cs.case_id, CAST(cs.ne AS INTEGER) AS n_evidence, CASE WHEN cs.ne = 0 THEN 1.0 ELSE pe.pe END AS p_evidence
FROM cs LEFT JOIN pats USING (pat) LEFT JOIN pe USING (pid)
"""

POSTERIOR_MARGINAL_SQL = _pattern_match_sql() + """,
arr AS (SELECT list_position(nl, 'arrest') AS ix, nl FROM names),
st AS (SELECT unnest(states) AS state FROM bn_nodes WHERE network = 'incident_net' AND node = 'arrest'),
pm AS (SELECT m.pid, fj.a[arr.ix] AS state, sum(fj.p) AS q FROM m JOIN fj USING (rid), arr GROUP BY m.pid, fj.a[arr.ix]),
prior AS (SELECT fj.a[arr.ix] AS state, sum(fj.p) AS q FROM fj, arr GROUP BY fj.a[arr.ix]),
tot AS (SELECT sum(q) AS t FROM prior)
SELECT cs.case_id, st.state,
       CASE WHEN cs.ne = 0 THEN (SELECT q FROM prior WHERE prior.state = st.state) / (SELECT t FROM tot)
            WHEN pe.pe > 0 THEN coalesce(pm.q, 0) / pe.pe END AS p
FROM cs CROSS JOIN st LEFT JOIN pats USING (pat) LEFT JOIN pe USING (pid)
LEFT JOIN pm ON pm.pid = pats.pid AND pm.state = st.state
"""
