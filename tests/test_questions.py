"""Question jobs: cleaning SQL, stemmer examples, and retrieval against a dense per-query calculation."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from civitas.functions.stem import stem
from civitas.functions.text import SNOWBALL_ENGLISH_STOPWORDS
from civitas.operators import retrieval as R
from civitas.plans import questions as qs
from tests.compare import assert_same


def test_normalize_matches_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same(qs.normalize_question_text(spark, base), base, qs.NORMALIZE_QUESTION_TEXT_SQL)


def test_stop_words_are_sparks_list_without_seven(spark):
    from pyspark.ml.feature import StopWordsRemover
    spark_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    assert len(SNOWBALL_ENGLISH_STOPWORDS) == 174
    assert spark_words - set(SNOWBALL_ENGLISH_STOPWORDS) == {"s", "t", "can", "will", "just", "don", "now"}


def test_cleaning_example(spark):
    df = spark.createDataFrame([(1, "Don't e-mail the 2 Cats!"), (2, None), (3, "  MIXED   case\tText ")],
                               "question_id long, text string")
    got = {r.question_id: list(r.tokens) for r in R.tokenize(df, "question_id").collect()}
    assert got == {1: ["dont", "email", "cats"], 2: [], 3: ["mixed", "case", "text"]}


@pytest.mark.parametrize("word,expect", [
    ("cats", "cat"), ("running", "run"), ("ponies", "poni"), ("generously", "generous"), ("skies", "sky"),
    ("caresses", "caress"), ("ties", "tie"), ("cries", "cri"), ("gaps", "gap"), ("gas", "gas"),
    ("hopping", "hop"), ("hoped", "hope"), ("luxuriated", "luxuri"), ("happy", "happi"), ("cry", "cri"),
    ("relational", "relat"), ("conditional", "condit"), ("rational", "ration"), ("valency", "valenc"),
    ("digitizer", "digit"), ("conformabli", "conform"), ("radically", "radic"), ("differently", "differ"),
    ("vilely", "vile"), ("analogously", "analog"), ("vietnamization", "vietnam"), ("predication", "predic"),
    ("operator", "oper"), ("feudalism", "feudal"), ("decisiveness", "decis"), ("hopefulness", "hope"),
    ("callousness", "callous"), ("formality", "formal"), ("sensitivity", "sensit"), ("sensibility", "sensibl"),
    ("triplicate", "triplic"), ("formative", "format"), ("formalize", "formal"), ("electricity", "electr"),
    ("electrical", "electr"), ("goodness", "good"), ("revival", "reviv"), ("allowance", "allow"),
    ("inference", "infer"), ("airliner", "airlin"), ("adjustable", "adjust"), ("defensible", "defens"),
    ("irritant", "irrit"), ("replacement", "replac"), ("adjustment", "adjust"), ("dependent", "depend"),
    ("adoption", "adopt"), ("communism", "communism"), ("activate", "activ"), ("angularity", "angular"),
    ("homologous", "homolog"), ("effective", "effect"), ("bowdlerize", "bowdler"), ("probate", "probat"),
    ("rate", "rate"), ("cease", "ceas"), ("controll", "control"), ("roll", "roll"), ("news", "news"),
    ("inning", "inning"), ("exceed", "exceed"), ("agreed", "agre"), ("feed", "feed"), ("fluently", "fluentli"),
    ("dying", "die"), ("yelling", "yell"), ("sayings", "say"), ("enjoying", "enjoy"), ("abeyance", "abey"),
    ("generate", "generat"), ("generation", "generat"), ("arsenal", "arsenal"), ("communication", "communic"),
])
def test_porter2_examples(word, expect):
    assert stem(word) == expect


# Small made-up bank: five questions, three topics with generic answers g1-g3.
BANK = [(1, "cat dog"), (2, "cat dog"), (3, "cat fish fish"), (4, "dog bird"), (5, "fish bird rare")]
ANSWERS = [(1, "a1", [1, 0, 0], 0), (2, "a2", [0, 0, 1], 1), (3, "a3", [0, 1, 0], 0), (4, "a4", [0, 0, 0], 0),
           (5, "a5", [0, 1, 0], 0)]
GENERIC = [(1, "t1", "g1"), (2, "t2", "g2"), (3, "t3", "g3")]
ASKED = [(10, "cat dog"), (11, "bird"), (12, "zebra"), (13, None)]


@pytest.fixture()
def small(spark):
    bank = spark.createDataFrame(BANK, "question_id long, text string")
    ans = spark.createDataFrame(ANSWERS, "question_id long, answer string, topic_flags array<int>, use_generic int")
    gen = spark.createDataFrame(GENERIC, "topic_id int, topic string, answer string")
    asked = spark.createDataFrame(ASKED, "ask_id long, text string")
    return bank, ans, gen, asked


def _dense(bank, query, min_df=3, max_df=300):
    """One query at a time: append it to the bank, weight, and compute cosine distances densely."""
    docs = [Counter(w for w in t.split() if len(w) >= 3) for _, t in bank] + [Counter(query.split())]
    n = len(docs)
    df = Counter(w for d in docs for w in d)
    kept = {w for w, c in df.items() if min_df <= c <= max_df}
    vecs = []
    for d in docs:
        tot = sum(c for w, c in d.items() if w in kept)
        vecs.append({w: c / tot * math.log2(n / df[w]) for w, c in d.items() if w in kept} if tot else {})
    q = vecs[-1]
    out = {}
    for (qid, _), v in zip(bank, vecs[:-1]):
        shared = set(q) & set(v)
        if not shared or not q:
            continue
        dot = sum(q[w] * v[w] for w in shared)
        out[qid] = 1 - dot / math.sqrt(sum(x * x for x in q.values()) * sum(x * x for x in v.values()))
    return out


def test_distances_match_dense(spark, small):
    bank, ans, gen, asked = small
    toks_b, toks_q = R.tokenize(bank, "question_id"), R.tokenize(asked, "ask_id")
    vocab = R.stem_vocabulary(toks_b, toks_q)
    n = bank.agg({"*": "count"}).withColumnRenamed("count(1)", "n")
    d = R.cosine_distances(R.term_counts(toks_b, "question_id", vocab), R.term_counts(toks_q, "ask_id", vocab), n)
    got = {(r.ask_id, r.question_id): r.distance for r in d.collect()}
    for aid, text in ASKED:
        if text is None:
            continue
        want = _dense([(i, " ".join(stem(w) for w in t.split())) for i, t in BANK], " ".join(stem(w) for w in text.split()))
        have = {q: v for (a, q), v in got.items() if a == aid}
        assert set(have) == set(want)
        for k in want:
            assert have[k] == pytest.approx(want[k], abs=1e-12)
    assert got[(10, 3)] == pytest.approx(0.292893, abs=1e-6)


def test_answers_small_bank(spark, small):
    bank, ans, gen, asked = small
    out = qs.answer_batch(qs.bank_index(bank), ans, gen, asked)
    got = sorted((r.ask_id, r.position, r.source, r.answer) for r in out.collect())
    assert got == [(10, 1, "generic", "g1"), (10, 2, "generic", "g3"), (11, 1, "bank", "a5"),
                   (12, 1, None, None), (13, 1, None, None)]
    why = {r.ask_id: r.reason for r in qs.unanswered(out).collect()}
    assert why == {12: "no_match", 13: "no_match"}


def test_batch_independence(spark, small):
    """A query's answers do not depend on which other queries are in the batch."""
    bank, ans, gen, asked = small
    both = {(r.ask_id, r.position, r.answer) for r in qs.answer_batch(qs.bank_index(bank), ans, gen, asked).collect()}
    alone = {(r.ask_id, r.position, r.answer) for r in qs.answer_batch(qs.bank_index(bank), ans, gen, asked.filter("ask_id = 11")).collect()}
    assert alone == {x for x in both if x[0] == 11}


def test_jobs_run_on_tables(spark, sf001):
    a = qs.answer_questions(spark, sf001)
    n_ask = spark.read.parquet(f"{sf001}/asked_questions.parquet").select("ask_id").distinct().count()
    assert a.select("ask_id").distinct().count() == n_ask
    acc = qs.qa_holdout_accuracy(spark, sf001).collect()[0]
    assert acc.n_test >= 0 and (acc.accuracy is None or 0 <= acc.accuracy <= 1)
    tf = qs.question_tfidf(spark, sf001)
    assert tf.filter("weight < 0").count() == 0


def test_near_duplicates_match_brute_force(spark, sf001):
    """Every pair at or above the threshold, compared with an all-pairs calculation."""
    import numpy as np
    got = {(r.question_id_a, r.question_id_b): r.similarity for r in qs.near_duplicate_questions_approx(spark, sf001).collect()}
    counts = qs.question_term_counts(spark, sf001).collect()
    n = spark.read.parquet(f"{sf001}/bank_questions.parquet").count()
    ids = sorted({r.question_id for r in counts})
    terms = sorted({r.term for r in counts})
    ix, tx = {q: i for i, q in enumerate(ids)}, {t: i for i, t in enumerate(terms)}
    m = np.zeros((len(ids), len(terms)))
    for r in counts:
        m[ix[r.question_id], tx[r.term]] = r["count"]
    df = (m > 0).sum(axis=0)
    w = m / m.sum(axis=1, keepdims=True) * np.log2(n / df)
    norms = np.linalg.norm(w, axis=1)
    ok = norms > 0
    u = np.where(ok[:, None], w / np.where(norms == 0, 1, norms)[:, None], 0)
    sim = u @ u.T
    want = {(ids[i], ids[j]): sim[i, j] for i in range(len(ids)) for j in range(i + 1, len(ids))
            if ok[i] and ok[j] and sim[i, j] >= 0.9 - 1e-12}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(min(v, 1.0), abs=1e-9)


def test_batched_distances_match_per_query_rebuild(spark, sf001):
    """On the real tables: rebuild the corpus for each asked question alone and compare every distance."""
    bank, asked = qs._bank(spark, sf001), qs._asked(spark, sf001)
    bc, qc = qs.counted_terms(bank, "question_id"), qs.counted_terms(asked, "ask_id")
    n_bank = bank.count()
    docs = {}
    for r in bc.collect():
        docs.setdefault(r.question_id, {})[r.term] = r["count"]
    queries = {}
    for r in qc.collect():
        queries.setdefault(r.ask_id, {})[r.term] = r["count"]
    bank_df = Counter(t for d in docs.values() for t in d)
    got = {(r.ask_id, r.question_id): r.distance for r in qs.question_cosine_distances(spark, sf001).collect()}
    want = {}
    n = n_bank + 1
    for aid, q in queries.items():
        df = Counter(bank_df)
        df.update(q.keys())
        kept = {t for t, c in df.items() if 3 <= c <= 300}
        qv = {t: c * math.log2(n / df[t]) for t, c in q.items() if t in kept}
        if not qv:
            continue
        qn = math.sqrt(sum(v * v for v in qv.values()))
        for qid, d in docs.items():
            shared = set(qv) & set(d)
            if not shared:
                continue
            dv = {t: c * math.log2(n / df[t]) for t, c in d.items() if t in kept}
            dn = math.sqrt(sum(v * v for v in dv.values()))
            want[(aid, qid)] = 1 - sum(qv[t] * dv[t] for t in shared) / (qn * dn)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_term_at_max_df_keeps_its_weight(spark):
    """A term in exactly max_df bank documents still counts in a non-sharing document's norm."""
    bank = spark.createDataFrame([(1, "alpha beta"), (2, "alpha gamma"), (3, "alpha delta"), (4, "beta gamma")],
                                 "question_id long, text string")
    asked = spark.createDataFrame([(9, "beta gamma")], "ask_id long, text string")
    toks_b, toks_q = R.tokenize(bank, "question_id"), R.tokenize(asked, "ask_id")
    vocab = R.stem_vocabulary(toks_b, toks_q)
    n = bank.agg({"*": "count"}).withColumnRenamed("count(1)", "n")
    got = {r.question_id: r.distance for r in R.cosine_distances(
        R.term_counts(toks_b, "question_id", vocab), R.term_counts(toks_q, "ask_id", vocab), n,
        min_df=1, max_df=3).collect()}
    want = _dense([(1, "alpha beta"), (2, "alpha gamma"), (3, "alpha delta"), (4, "beta gamma")],
                  "beta gamma", min_df=1, max_df=3)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-12)


@pytest.mark.parametrize("block", [1, 3, 1024])
def test_near_duplicates_with_copy_groups_match_all_pairs(spark, block):
    """Groups of identical vectors, near copies and lone vectors: every pair above the threshold, once."""
    import random

    import numpy as np
    rnd = random.Random(7)
    base = [{f"t{rnd.randrange(40)}": rnd.randrange(1, 4) for _ in range(rnd.randrange(1, 6))} for _ in range(12)]
    docs = []
    for copies, vec in zip([14, 5, 1, 1, 2, 1, 1, 1, 3, 1, 1, 1], base):
        docs += [dict(vec) for _ in range(copies)]
    near = dict(base[0])
    near["t99"] = 1
    docs += [near, dict(base[1], t98=1)]
    terms = sorted({t for d in docs for t in d})
    df = {t: sum(t in d for d in docs) for t in terms}
    ids = rnd.sample(range(1000, 9000), len(docs))
    m = np.array([[d.get(t, 0) * np.log2(len(docs) / df[t] + 1.0) for t in terms] for d in docs], dtype=float)
    u = m / np.linalg.norm(m, axis=1, keepdims=True)
    rows = [(ids[i], terms[j], df[terms[j]], float(u[i, j])) for i in range(len(docs)) for j in range(len(terms))
            if u[i, j] > 0]
    vectors = spark.createDataFrame(rows, "question_id long, term string, df long, w double")
    got = {(r.question_id_a, r.question_id_b): r.similarity
           for r in R.near_duplicates(vectors, "question_id", 0.9, block=block).collect()}
    sim = u @ u.T
    want = {(min(ids[i], ids[j]), max(ids[i], ids[j])): min(sim[i, j], 1.0)
            for i in range(len(docs)) for j in range(i + 1, len(docs)) if sim[i, j] >= 0.9 - 1e-12}
    assert len(want) > 91
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


@pytest.mark.parametrize("meeting", [1, 5])
def test_common_terms_lead_to_longer_keys(spark, monkeypatch, meeting):
    """However few documents may meet under a key, every close pair is found."""
    import numpy as np
    monkeypatch.setattr(R, "MEETING", meeting)
    draw = np.random.default_rng(3)
    u = np.where(draw.random((60, 7)) < 0.6, draw.integers(1, 4, (60, 7)), 0).astype(float) + np.eye(60, 7)
    u /= np.linalg.norm(u, axis=1, keepdims=True)
    df = (u > 0).sum(axis=0)
    rows = [(i, f"t{j}", int(df[j]), float(u[i, j])) for i in range(60) for j in range(7) if u[i, j] > 0]
    got = {(r.a, r.b): r.s for r in R._close_pairs(spark.createDataFrame(rows, "id long, term string, df long, w double"),
                                                   "id", 0.9).collect()}
    want = {(i, j): min((u @ u.T)[i, j], 1) for i in range(60) for j in range(i + 1, 60) if (u @ u.T)[i, j] >= 0.9}
    assert len(want) > 30 and got == pytest.approx(want)


def test_small_bank_meets_queries_in_place(spark):
    """With a small bank no pair of a query and a bank question is moved: all shuffles come before they meet."""
    bank = spark.createDataFrame([(i, f"t{i % 5}", 1) for i in range(20)], "question_id long, term string, count long")
    asked = spark.createDataFrame([(i, f"t{i % 5}", 1) for i in range(30)], "ask_id long, term string, count long")
    index = R.bank_index(bank, spark.createDataFrame([(20,)], "n long"))
    index = R.BankIndex(*(F.broadcast(t) for t in (index.postings, index.frequencies, index.norms)), index.size, 3, 300)
    near = R.nearest(R.query_distances(index, asked))
    plan = near._jdf.queryExecution().executedPlan().toString()
    ahead = plan[:plan.index("BroadcastHashJoin [term")]
    assert "Exchange hashpartitioning(ask_id" not in ahead
    assert near.count() == 30 * 4


def test_query_term_at_max_df_leaves_the_norm(spark):
    """An asked question holding a term in exactly max_df bank documents pushes it over the limit."""
    bank = {1: "alpha gamma", 2: "alpha beta beta", 3: "alpha delta", 4: "beta gamma delta"}
    counts = [(i, w, t.split().count(w)) for i, t in bank.items() for w in set(t.split())]
    got = {r.question_id: r.distance for r in R.cosine_distances(
        spark.createDataFrame(counts, "question_id long, term string, count long"),
        spark.createDataFrame([(1, "alpha", 1), (1, "beta", 1)], "ask_id long, term string, count long"),
        spark.createDataFrame([(4,)], "n long"), min_df=1, max_df=3).collect()}
    want = _dense(list(bank.items()), "alpha beta", min_df=1, max_df=3)
    assert set(got) == set(want) and all(abs(got[i] - want[i]) < 1e-9 for i in want)


def test_vocabulary_and_weights(spark, sf001, odd):
    """Kept terms and their weights against a direct calculation from the term counts."""
    for base in (sf001, odd):
        counts = {(r.question_id, r.term): r["count"] for r in qs.question_term_counts(spark, base).collect()}
        df = Counter(term for _, term in counts)
        kept = {t: n for t, n in df.items() if 3 <= n <= 300}
        assert {r.term: r.df for r in qs.question_vocabulary(spark, base).collect()} == kept
        totals = Counter()
        for (doc, term), n in counts.items():
            totals[doc] += n if term in kept else 0
        size = spark.read.parquet(f"{base}/bank_questions.parquet").count()
        want = {(d, t): n / totals[d] * math.log2(size / kept[t]) for (d, t), n in counts.items() if t in kept}
        got = {(r.question_id, r.term): r.weight for r in qs.question_tfidf(spark, base).collect()}
        assert set(got) == set(want) and all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)


def test_holdout_accuracy(spark, sf001):
    """Every held-out question answered one at a time from the earlier ones."""
    terms = {}
    for r in qs.question_term_counts(spark, sf001).collect():
        terms.setdefault(r.question_id, []).extend([r.term] * r["count"])
    ids = sorted(r.question_id for r in spark.read.parquet(f"{sf001}/bank_questions.parquet").collect())
    cutoff = ids[len(ids) * 4 // 5]
    bank = [(i, " ".join(terms.get(i, []))) for i in ids if i <= cutoff]
    stored = {r.question_id: r for r in spark.read.parquet(f"{sf001}/bank_answers.parquet").collect()}
    generic = {r.topic_id: r.answer for r in spark.read.parquet(f"{sf001}/generic_answers.parquet").collect()}
    answered = hits = 0
    for i in (i for i in ids if i > cutoff):
        far = {q: round(d, 9) for q, d in _dense(bank, " ".join(terms.get(i, []))).items()}
        near = [stored[q] for q in far if far[q] == min(far.values()) and q in stored]
        if any(r.use_generic for r in near):
            found = [generic.get(k + 1) for r in near for k, flag in enumerate(r.topic_flags) if flag]
        else:
            found = [r.answer for r in near]
        answered += any(a is not None for a in found)
        hits += i in stored and stored[i].answer is not None and stored[i].answer in found
    got = qs.qa_holdout_accuracy(spark, sf001, cutoff).collect()[0]
    assert (got.n_test, got.n_answered, got.hits) == (len([i for i in ids if i > cutoff]), answered, hits)
