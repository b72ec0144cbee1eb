"""TF-IDF question retrieval over a bank of stored questions.

Documents are ``(doc_id, tokens)``.  Terms are stems of at least three
characters.  Each incoming query is compared with the bank as if it had been
appended to it alone: its own terms raise those terms' document frequency by
one.  That is computed exactly for any batch of queries with two weights per
term (see :func:`query_distances`), so one job answers every query and no
query's result depends on the others.  Similarity is a join on the term:
with ``max_df`` bounding document frequency, each query term meets at most
``max_df`` bank documents, so the join is bounded per term whatever the bank
size - very common terms never reach it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitas.functions.stem import stem_column
from civitas.functions.text import tokens as token_expr
from civitas.functions.scalars import with_scalars
from civitas.sources.tables import materialize


def tokenize(df: DataFrame, id_col: str, text_col: str = "text") -> DataFrame:
    """(id, tokens) for each row: cleaned, split and stop-word filtered text."""
    return df.select(F.col(id_col), token_expr(F.col(text_col)).alias("tokens"))


def stem_vocabulary(*token_frames: DataFrame) -> DataFrame:
    """(token, stem) for every distinct token of the given ``(id, tokens)`` frames, each stemmed once."""
    words = None
    for tf in token_frames:
        w = tf.select(F.explode("tokens").alias("token"))
        words = w if words is None else words.unionByName(w)
    return words.distinct().select("token", stem_column(F.col("token")).alias("stem"))


def term_counts(token_frame: DataFrame, id_col: str, vocab: DataFrame, min_len: int = 3) -> DataFrame:
    """(id, term, count) of stems with at least ``min_len`` characters."""
    exploded = token_frame.select(id_col, F.explode("tokens").alias("token"))
    stems = exploded.join(vocab, "token")
    return stems.filter(F.length("stem") >= min_len).groupBy(id_col, F.col("stem").alias("term")) \
        .agg(F.count(F.lit(1)).alias("count"))


def document_frequency(counts: DataFrame, id_col: str) -> DataFrame:
    """(term, df): number of documents containing each term.

    ``counts`` has one row per document and term, so a plain count suffices;
    it combines map-side, so a very common term costs one partial row per
    partition.
    """
    return counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def drop_hot_terms(postings: DataFrame, dfs: DataFrame, max_df: int) -> DataFrame:
    """Postings of terms whose document frequency is at most ``max_df``.

    Terms above it weigh nothing anywhere, and they are exactly the ones that
    would skew a term-keyed join; every remaining posting list is bounded by ``max_df``.
    """
    return postings.join(dfs.filter(F.col("df") > max_df).select("term"), "term", "left_anti")


def bounded_vocabulary(counts: DataFrame, id_col: str, min_df: int = 3, max_df: int = 300) -> DataFrame:
    """Terms whose document frequency lies in [min_df, max_df]."""
    return document_frequency(counts, id_col).filter(F.col("df").between(min_df, max_df))


def tfidf(counts: DataFrame, vocab: DataFrame, id_col: str, n_docs: DataFrame) -> DataFrame:
    """(id, term, weight): count / (document's kept-term total) * log2(N / df).

    ``n_docs`` is a one-row frame with the corpus size ``n``.
    """
    kept = with_scalars(counts.join(vocab, "term"), n_docs)
    total = F.sum("count").over(Window.partitionBy(id_col))
    return kept.select(id_col, "term", (F.col("count") / total * F.log2(F.col("n") / F.col("df"))).alias("weight"))


def _w(n: Column, df: Column, min_df: int, max_df: int) -> Column:
    return F.when(df.between(min_df, max_df), F.log2(n / df)).otherwise(F.lit(0.0))


#: Postings that one task compares with its queries.
PAIRS_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class BankIndex:
    """What distances read of a bank; written once, it serves any number of batches of queries.

    ``postings`` (id, term, count) holds the terms of at most ``max_df`` documents,
    ``frequencies`` (term, df) all terms, ``norms`` (id, n0) each document's squared
    length while no query shares its terms, and ``size`` is one row with the number ``n`` of documents.
    """

    postings: DataFrame
    frequencies: DataFrame
    norms: DataFrame
    size: DataFrame
    min_df: int
    max_df: int


def _corpus_size() -> Column:
    """Documents of the bank (column ``n``) and the query itself."""
    return (F.col("n") + F.lit(1)).cast("double")


def bank_index(bank_counts: DataFrame, n_bank: DataFrame, bank_id: str = "question_id", min_df: int = 3,
               max_df: int = 300) -> BankIndex:
    """Index of a bank's term counts; ``n_bank`` is a one-row frame with the bank size ``n``."""
    dfs = document_frequency(bank_counts, bank_id)
    postings = drop_hot_terms(bank_counts, dfs, max_df)
    norms = postings.join(with_scalars(dfs, n_bank), "term").groupBy(bank_id).agg(
        F.sum(F.pow(F.col("count") * _w(_corpus_size(), F.col("df"), min_df, max_df), 2)).alias("n0"))
    return BankIndex(postings, dfs, norms, n_bank, min_df, max_df)


def query_distances(bank: BankIndex, query_counts: DataFrame, bank_id: str = "question_id",
                    query_id: str = "ask_id") -> DataFrame:
    """1 - cosine between each query and every bank document sharing a kept term.

    With N = bank size + 1 and bank frequency d of a term, a term weighs
    w0 = log2(N/d) in a document that does not share it with the query and
    w1 = log2(N/(d+1)) when the query holds it (each 0 outside [min_df, max_df]).
    Per-document scaling cancels in the cosine, so with raw counts c:
    dot = sum_shared c_q c_d w1^2, |q|^2 = sum_q c_q^2 w1^2 and
    |d|^2 = sum_d c_d^2 w0^2 + sum_shared c_d^2 (w1^2 - w0^2).
    """
    def weight(df: Column) -> Column:
        return _w(_corpus_size(), df, bank.min_df, bank.max_df)

    in_bank = F.coalesce(F.col("df"), F.lit(0))
    q = with_scalars(query_counts.join(bank.frequencies, "term", "left"), bank.size).select(
        query_id, "term", F.col("count").alias("cq"), weight(in_bank + 1).alias("w1"), weight(in_bank).alias("w0"))
    # A term at the upper limit weighs 0 once the query counts too, but still has to leave the document's norm.
    q = q.filter((F.col("w1") != 0) | (F.col("w0") != 0))
    # A query's rows stay together: a bank small enough for every task then meets them without moving a pair.
    q = q.repartition(_parts(bank, query_counts), query_id).withColumn(
        "nq", F.sum(F.pow(F.col("cq") * F.col("w1"), 2)).over(Window.partitionBy(query_id)))
    pairs = q.join(bank.postings.select(bank_id, "term", F.col("count").alias("cd")), "term")
    sums = pairs.groupBy(query_id, bank_id).agg(
        F.sum(F.col("cq") * F.col("cd") * F.col("w1") * F.col("w1")).alias("dot"),
        F.sum(F.pow(F.col("cd"), 2) * (F.pow(F.col("w1"), 2) - F.pow(F.col("w0"), 2))).alias("corr"),
        F.max("nq").alias("nq"), F.max(F.abs("w1")).alias("_shared")).filter(F.col("_shared") > 0)
    dist = F.lit(1.0) - F.col("dot") / F.sqrt(F.col("nq") * (F.col("n0") + F.col("corr")))
    return sums.join(bank.norms, bank_id).select(query_id, bank_id, dist.alias("distance"))


def _parts(bank: BankIndex, query_counts: DataFrame) -> int:
    """Partitions for the queries, so that a task meets about ``PAIRS_AT_ONCE`` postings."""
    spark = query_counts.sparkSession
    met = query_counts.join(bank.frequencies.where(F.col("df") <= bank.max_df), "term").agg(F.sum("df")).first()[0] or 0
    return max(spark.sparkContext.defaultParallelism, -(-met // PAIRS_AT_ONCE))


def cosine_distances(bank_counts: DataFrame, query_counts: DataFrame, n_bank: DataFrame, bank_id: str = "question_id",
                     query_id: str = "ask_id", min_df: int = 3, max_df: int = 300) -> DataFrame:
    """Distances of one batch of queries from a bank's term counts (see :func:`query_distances`)."""
    return query_distances(bank_index(bank_counts, n_bank, bank_id, min_df, max_df), query_counts, bank_id, query_id)


def nearest(distances: DataFrame, query_id: str = "ask_id", bank_id: str = "question_id", digits: int = 9) -> DataFrame:
    """Every bank document at the least distance (rounded to ``digits`` places) for each query; ties kept."""
    r = distances.withColumn("_r", F.round("distance", digits))
    best = F.min("_r").over(Window.partitionBy(query_id))
    return r.withColumn("_best", best).filter(F.col("_r") == F.col("_best")).select(query_id, bank_id, "distance")


def answers(queries: DataFrame, near: DataFrame, bank_answers: DataFrame, generic: DataFrame,
            query_id: str = "ask_id", bank_id: str = "question_id") -> DataFrame:
    """Answer sets: (query, position, source, answer).

    When a nearest document asks for generic answers, the answers are the
    generic answers of every topic flagged in any nearest document (by topic
    id); with no flagged topic, one null generic answer.  Otherwise the stored
    answers of the nearest documents, by document id.  A query with no nearest
    document gets one row with null source and answer.
    """
    m = near.select(query_id, bank_id).join(
        bank_answers.select(bank_id, "answer", "topic_flags", "use_generic"), bank_id, "left")
    mode = m.groupBy(query_id).agg(F.max(F.coalesce("use_generic", F.lit(0))).alias("_g"))
    m = m.join(mode, query_id)
    by_doc = Window.partitionBy(query_id).orderBy(bank_id)
    stored = m.filter(F.col("_g") != 1).select(
        query_id, F.row_number().over(by_doc).cast("int").alias("position"), F.lit("bank").alias("source"), "answer")
    gen = m.filter(F.col("_g") == 1)
    topics = gen.select(query_id, F.posexplode("topic_flags").alias("_k", "_flag")).filter(F.col("_flag") == 1) \
        .select(query_id, (F.col("_k") + 1).cast("int").alias("topic_id")).distinct()
    by_topic = Window.partitionBy(query_id).orderBy("topic_id")
    generic_rows = topics.join(generic.select("topic_id", "answer"), "topic_id").select(
        query_id, F.row_number().over(by_topic).cast("int").alias("position"), F.lit("generic").alias("source"), "answer")
    no_topic = gen.select(query_id).distinct().join(topics.select(query_id).distinct(), query_id, "left_anti").select(
        query_id, F.lit(1).alias("position"), F.lit("generic").alias("source"), F.lit(None).cast("string").alias("answer"))
    unmatched = queries.select(query_id).distinct().join(near.select(query_id).distinct(), query_id, "left_anti").select(
        query_id, F.lit(1).alias("position"), F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("answer"))
    return stored.unionByName(generic_rows).unionByName(no_topic).unionByName(unmatched)


def unit_tfidf(counts: DataFrame, id_col: str, n_docs: DataFrame) -> DataFrame:
    """(id, term, df, w): TF-IDF over every term (no frequency bounds), scaled to unit length per document.

    Terms in every document weigh 0 and are dropped; documents left with no
    weight have no rows.
    """
    dfs = document_frequency(counts, id_col)
    raw = with_scalars(counts.join(dfs, "term"), n_docs).select(
        id_col, "term", "df", (F.col("count") / F.sum("count").over(Window.partitionBy(id_col))
                               * F.log2(F.col("n") / F.col("df"))).alias("w"))
    raw = raw.filter(F.col("w") > 0)
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(id_col)))
    return raw.select(id_col, "term", "df", (F.col("w") / norm).alias("w"))


#: Documents that may meet under one key before the key takes a further term, and the most terms that a key takes.
MEETING, KEY_TERMS = 24, 4


def _close_pairs(vectors: DataFrame, id_col: str, threshold: float) -> DataFrame:
    """(a, b, s), a < b: every pair of unit vectors with cosine s >= threshold.

    By Cauchy-Schwarz the terms that such a pair shares hold at least threshold^2 of either
    vector's squared length, so each vector may lack at most the rest of its own.  With the terms in one
    order for all (rarest first), every document lists the terms that may come first among
    the shared ones: those before them are given up, as long as that rest allows.  A pair
    meets under its first shared term.  Where more than ``MEETING`` documents meet, each of them lists what may
    come next, and so on, until few are left, the shared terms are at an end or a key has ``KEY_TERMS`` terms; then
    all of them meet.  So common terms lead to longer keys, not to more pairs, and only pairs at the threshold
    leave the join.
    """
    spark = vectors.sparkSession
    order = Window.partitionBy(id_col).orderBy("df", "term")
    # A term is known by its hash; "before" is the squared length of the terms ahead of it.
    terms = vectors.select(F.col(id_col).alias("id"), F.xxhash64("term").alias("term"), "w", (
        F.sum(F.col("w") * F.col("w")).over(order) - F.col("w") * F.col("w")).alias("before"), F.row_number().over(order).alias("place"))
    documents = materialize(spark, terms.groupBy("id").agg(F.array_sort(F.collect_list(
        F.struct("place", "term", "w", "before"))).alias("terms")), "document_terms")
    keys = documents.select("id", F.lit(0).cast("long").alias("key"), F.lit(0).alias("place"),
                            F.lit(1 - threshold ** 2 + 1e-9).alias("spare"))
    settled = []
    for _ in range(KEY_TERMS):
        crowded = materialize(spark, keys.where("place >= 0").groupBy("key").count().where(F.col("count") > MEETING).select("key"),
                              "crowded_keys")
        settled.append(keys.join(crowded, "key", "left_anti"))
        if crowded.isEmpty():
            keys = keys.limit(0)
            break
        # The end of the terms (place -1) is a key of its own, for pairs that share no more.
        ahead = keys.where("place >= 0").join(crowded, "key", "left_semi").join(documents, "id").select(
            "id", "key", "spare", F.expr("slice(terms, place + 1, size(terms))").alias("rest")).select(
            "id", "key", "spare", F.coalesce(F.get("rest", F.lit(0))["before"], F.lit(1.0)).alias("start"), F.explode(F.concat(
                F.transform("rest", lambda x: F.struct(x["place"].alias("place"), x["term"].alias("term"), x["before"].alias("before"))),
                F.array(F.struct(F.lit(-1).alias("place"), F.lit(0).cast("long").alias("term"), F.lit(1.0).alias("before"))))).alias("next"))
        left = F.col("spare") - (F.col("next.before") - F.col("start"))
        keys = materialize(spark, ahead.where(left >= 0).select(
            "id", F.xxhash64("key", F.col("next.place") < 0, "next.term").alias("key"),
            F.col("next.place").alias("place"), left.alias("spare")), "document_keys")
    met = reduce(DataFrame.unionByName, settled, keys).select("id", "key").join(documents.select("id", F.map_from_arrays(
        "terms.term", "terms.w").alias("vector")), "id")
    a, b = (met.select(F.col("id").alias(side), "key", F.col("vector").alias(f"v{side}")) for side in "ab")
    pairs = a.join(b, "key").where("a < b").select("key", "a", "b", "vb", F.explode("va").alias("term", "w")).groupBy(
        "key", "a", "b").agg(F.sum(F.col("w") * F.try_element_at("vb", F.col("term"))).alias("s")).where(F.col("s") >= threshold - 1e-12)
    return materialize(spark, pairs.groupBy("a", "b").agg(F.least(F.max("s"), F.lit(1.0)).alias("s")), "close_pairs")


def near_duplicates(vectors: DataFrame, id_col: str, threshold: float = 0.9, block: int = 1024) -> DataFrame:
    """Pairs (a < b) of unit vectors with cosine >= threshold, and their exact cosine.

    Documents with the same vector (copies of one text) collapse to one
    representative, the smallest id, keyed by a SHA-256 of the rounded vector;
    the pair search runs over representatives only, so a text repeated many
    times is searched and scored once.  Pairs are then expanded to the members
    of both groups (copies pair with each other at similarity 1).  Every group
    is cut into hash blocks of about ``block`` members and each pair of blocks
    is joined on its own key, so a group holding a large share of the bank
    spreads its (necessarily many) output pairs over many tasks instead of one
    join key.
    """
    sig = vectors.groupBy(id_col).agg(F.sha2(F.to_json(F.array_sort(F.collect_list(
        F.struct("term", F.round("w", 9).alias("w"))))), 256).alias("_sig"))
    # Group ids and sizes are partial aggregates; joining them back on the hash
    # is a skewed join for a large group, which AQE splits across tasks.
    groups = sig.groupBy("_sig").agg(F.min(id_col).alias("rep"), F.count(F.lit(1)).alias("m")) \
        .withColumn("nblk", F.greatest(F.lit(1), F.ceil(F.col("m") / F.lit(block))).cast("int"))
    members = sig.join(groups, "_sig").select(
        "rep", F.col(id_col).alias("id"), F.pmod(F.xxhash64(id_col), F.col("nblk")).cast("int").alias("blk"))
    sizes = groups.select("rep", "m", "nblk")
    reps = vectors.join(sizes.select(F.col("rep").alias(id_col)), id_col, "left_semi")
    pairs = _close_pairs(reps, id_col, threshold).select(F.col("a").alias("r1"), F.col("b").alias("r2"), "s")
    within = sizes.filter(F.col("m") > 1).select(F.col("rep").alias("r1"), F.col("rep").alias("r2"), F.lit(1.0).alias("s"))
    rep_pairs = pairs.unionByName(within)
    nb = sizes.select("rep", "nblk")
    blocks = rep_pairs.join(nb.select(F.col("rep").alias("r1"), F.col("nblk").alias("n1")), "r1") \
        .join(nb.select(F.col("rep").alias("r2"), F.col("nblk").alias("n2")), "r2") \
        .select("r1", "r2", "s", F.explode(F.sequence(F.lit(0), F.col("n1") - 1)).alias("b1"), "n2") \
        .select("r1", "r2", "s", "b1", F.explode(F.sequence(F.lit(0), F.col("n2") - 1)).alias("b2")) \
        .filter((F.col("r1") != F.col("r2")) | (F.col("b1") <= F.col("b2")))
    side_a = blocks.join(members.select(F.col("rep").alias("r1"), F.col("blk").alias("b1"), F.col("id").alias("a")),
                         ["r1", "b1"])
    side_b = blocks.select("r1", "r2", "b1", "b2").join(
        members.select(F.col("rep").alias("r2"), F.col("blk").alias("b2"), F.col("id").alias("b")), ["r2", "b2"])
    out = side_a.join(side_b, ["r1", "r2", "b1", "b2"]) \
        .filter((F.col("r1") != F.col("r2")) | (F.col("b1") != F.col("b2")) | (F.col("a") < F.col("b")))
    return out.select(F.least("a", "b").alias(f"{id_col}_a"), F.greatest("a", "b").alias(f"{id_col}_b"),
                      F.col("s").alias("similarity"))
