"""Question-bank jobs: cleaning, stemming, TF-IDF, nearest questions and answers.

Incoming questions are answered from a bank of stored questions: the nearest
bank questions by TF-IDF cosine distance supply their stored answers, unless
one of them asks for generic topic answers instead.  The whole batch of
incoming questions is answered in one job.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.text import SNOWBALL_ENGLISH_STOPWORDS
from civitas.operators import retrieval as R
from civitas.sources.tables import materialize, read_table

BANK_ID = "question_id"
ASK_ID = "ask_id"
MIN_DF, MAX_DF = 3, 300
N_TOPICS = 18


def _bank(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "bank_questions").select(BANK_ID, "text")


def _asked(spark: SparkSession, base: str) -> DataFrame:
    """Incoming questions, one row per ask_id (repeated rows are copies)."""
    return read_table(spark, base, "asked_questions").select(ASK_ID, "text").dropDuplicates([ASK_ID])


def _n(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def asked_topics_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Questions asked per month and topic; those without a topic count under a null one.

    A question's topics are those flagged for any of its nearest bank questions.
    """
    near = materialize(spark, nearest_questions(spark, base).select(ASK_ID, BANK_ID), "nearest_questions")
    flags = read_table(spark, base, "bank_answers").select(BANK_ID, "topic_flags")
    generic = read_table(spark, base, "generic_answers").select("topic_id", "topic")
    topics = (near.join(flags, BANK_ID).select(ASK_ID, F.posexplode("topic_flags").alias("k", "flag")).where("flag = 1")
              .select(ASK_ID, (F.col("k") + 1).alias("topic_id")).distinct().join(generic, "topic_id"))
    asked = read_table(spark, base, "asked_questions").select(ASK_ID, F.trunc("asked_at", "month").alias("month")).distinct()
    return (asked.join(topics, ASK_ID, "left").groupBy("month", "topic_id", "topic")
            .agg(F.count("*").alias("questions")))


def read_question_bank(spark: SparkSession, questions: str, answers: str, generic: str) -> tuple[DataFrame, DataFrame]:
    """The question bank and the generic answers from their CSV files, by header.

    Files quote fields that hold commas, quotes or line breaks and double the quotes inside; an empty
    field is null and ``""`` an empty text.  The answers file has one ``topic_<id>`` column per topic, which
    become the elements of ``topic_flags`` in order of the id.
    """
    empty = "\x00empty\x00"  # stands for "" while reading, which Spark would otherwise take for a null

    def read(path: str, schema: str) -> DataFrame:
        rows = (spark.read.options(header=True, multiLine=True, escape='"', enforceSchema=False, mode="FAILFAST", emptyValue=empty,
                                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).schema(schema).csv(path))
        return rows.select(*[F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) if kind == "string" else c
                             for c, kind in rows.dtypes])

    topics = read(generic, "topic_id int, topic string, answer string")
    flags = [f"topic_{i}" for i in range(1, N_TOPICS + 1)]
    given = read(answers, f"{BANK_ID} long, answer string, {', '.join(f'{f} int' for f in flags)}, use_generic int")
    bank = read(questions, f"{BANK_ID} long, section string, text string, note string").join(
        given.select(BANK_ID, "answer", F.array(*flags).alias("topic_flags"), "use_generic"), BANK_ID, "left")
    return bank, topics


def counted_terms(docs: DataFrame, id_col: str) -> DataFrame:
    """Stemmed terms counted per question; each distinct token is stemmed once."""
    toks = R.tokenize(docs, id_col)
    return R.term_counts(toks, id_col, R.stem_vocabulary(toks))


def bank_index(bank: DataFrame) -> R.BankIndex:
    """The bank's index, written as tables so that every batch of questions reads it as it is."""
    spark = bank.sparkSession
    counts = materialize(spark, counted_terms(bank, BANK_ID), "bank_term_counts")
    index = R.bank_index(counts, materialize(spark, _n(bank), "bank_size"), BANK_ID, MIN_DF, MAX_DF)
    index = replace(index, frequencies=materialize(spark, index.frequencies, "bank_frequencies"))
    return replace(index, postings=materialize(spark, index.postings, "bank_postings"),
                   norms=materialize(spark, index.norms, "bank_norms"))


def distances(index: R.BankIndex, asked: DataFrame) -> DataFrame:
    counts = materialize(asked.sparkSession, counted_terms(asked, ASK_ID), "asked_term_counts")
    return R.query_distances(index, counts, BANK_ID, ASK_ID)


def answer_batch(index: R.BankIndex, bank_answers: DataFrame, generic: DataFrame, asked: DataFrame) -> DataFrame:
    """Answer sets (ask_id, position, source, answer) for every row of ``asked`` (ask_id, text)."""
    # The nearest table feeds four branches of the answer assembly: write it
    # once so the distance join (and the stemming UDF) runs a single time.
    near = materialize(asked.sparkSession, R.nearest(distances(index, asked), ASK_ID, BANK_ID), "nearest_questions")
    return R.answers(asked, near, bank_answers, generic, ASK_ID, BANK_ID)


# ---------------------------------------------------------------- jobs


def normalize_question_text(spark: SparkSession, base: str) -> DataFrame:
    """Each bank question as tokens: digits and punctuation removed, lower-cased, stop words dropped."""
    return R.tokenize(_bank(spark, base), BANK_ID)


def stem_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct token of the bank and incoming questions with its Porter2 stem."""
    return R.stem_vocabulary(R.tokenize(_bank(spark, base), BANK_ID), R.tokenize(_asked(spark, base), ASK_ID))


def question_term_counts(spark: SparkSession, base: str) -> DataFrame:
    """Stemmed terms of at least three characters counted per bank question."""
    return counted_terms(_bank(spark, base), BANK_ID)


def question_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Terms in 3 to 300 bank questions, with their document frequency."""
    return R.bounded_vocabulary(counted_terms(_bank(spark, base), BANK_ID), BANK_ID, MIN_DF, MAX_DF)


def question_tfidf(spark: SparkSession, base: str) -> DataFrame:
    """TF-IDF weight of each kept term in each bank question."""
    bank = _bank(spark, base)
    counts = counted_terms(bank, BANK_ID)
    return R.tfidf(counts, R.bounded_vocabulary(counts, BANK_ID, MIN_DF, MAX_DF), BANK_ID, _n(bank))


def question_cosine_distances(spark: SparkSession, base: str) -> DataFrame:
    """Distance from each incoming question to every bank question sharing a kept term."""
    return distances(bank_index(_bank(spark, base)), _asked(spark, base))


def nearest_questions(spark: SparkSession, base: str) -> DataFrame:
    """For each incoming question, every bank question at the least distance."""
    return R.nearest(question_cosine_distances(spark, base), ASK_ID, BANK_ID)


def answer_questions(spark: SparkSession, base: str) -> DataFrame:
    """Answer every incoming question and write the answer sets as a table."""
    out = answer_batch(bank_index(_bank(spark, base)), read_table(spark, base, "bank_answers"),
                       read_table(spark, base, "generic_answers"), _asked(spark, base))
    return materialize(spark, out, "answers")


def unanswered(answer_sets: DataFrame) -> DataFrame:
    """Queries whose every answer is null, with the reason."""
    g = answer_sets.groupBy(ASK_ID).agg(
        F.max(F.col("answer").isNotNull().cast("int")).alias("_any"), F.first("source", ignorenulls=True).alias("_src"))
    reason = F.when(F.col("_src").isNull(), F.lit("no_match")) \
        .when(F.col("_src") == "generic", F.lit("no_generic_topic")).otherwise(F.lit("no_stored_answer"))
    return g.filter(F.col("_any") == 0).select(ASK_ID, reason.alias("reason"))


def unanswered_questions(spark: SparkSession, base: str) -> DataFrame:
    """Incoming questions the bank cannot answer, and why."""
    return unanswered(answer_questions(spark, base))


def qa_holdout_accuracy(spark: SparkSession, base: str, cutoff: int = 1149) -> DataFrame:
    """Answer bank questions after ``cutoff`` from the earlier ones; share answered with their own answer."""
    bank = _bank(spark, base)
    train = bank.filter(F.col(BANK_ID) <= cutoff)
    test = bank.filter(F.col(BANK_ID) > cutoff).select(F.col(BANK_ID).alias(ASK_ID), "text")
    ans = read_table(spark, base, "bank_answers")
    got = answer_batch(bank_index(train), ans.filter(F.col(BANK_ID) <= cutoff), read_table(spark, base, "generic_answers"), test)
    own = ans.select(F.col(BANK_ID).alias(ASK_ID), F.col("answer").alias("own"))
    per = got.join(own, ASK_ID, "left").groupBy(ASK_ID).agg(
        F.max(F.col("answer").isNotNull().cast("int")).alias("answered"),
        F.max((F.col("answer").isNotNull() & (F.col("answer") == F.col("own"))).cast("int")).alias("hit"))
    per = test.select(ASK_ID).join(per, ASK_ID, "left")
    return per.agg(F.count(F.lit(1)).alias("n_test"), F.coalesce(F.sum("answered"), F.lit(0)).cast("long").alias("n_answered"),
                   F.coalesce(F.sum("hit"), F.lit(0)).cast("long").alias("hits")) \
        .withColumn("accuracy", F.when(F.col("n_test") > 0, F.col("hits") / F.col("n_test")))


def near_duplicate_questions_approx(spark: SparkSession, base: str, threshold: float = 0.9) -> DataFrame:
    """Pairs of bank questions whose TF-IDF vectors have cosine similarity of at least ``threshold``.

    Every term counts (no frequency bounds), so the bank can be cleaned of
    repeated questions; the candidate search finds every qualifying pair.
    """
    bank = _bank(spark, base)
    toks = R.tokenize(bank, BANK_ID)
    vocab = materialize(spark, R.stem_vocabulary(toks), "stem_vocabulary")
    counts = materialize(spark, R.term_counts(toks, BANK_ID, vocab), "bank_term_counts")
    vectors = materialize(spark, R.unit_tfidf(counts, BANK_ID, _n(bank)), "bank_unit_vectors")
    return R.near_duplicates(vectors, BANK_ID, threshold)


# ---------------------------------------------------------------- reference SQL (DuckDB)

NORMALIZE_QUESTION_TEXT_SQL = ("""
WITH c AS (
  SELECT question_id,
         lower(regexp_replace(regexp_replace(coalesce(text, ''), '[0-9]', '', 'g'),
                              '[!-/:-@\\[-`{-~]', '', 'g')) AS t
  FROM bank_questions
),
s AS (SELECT question_id, string_split_regex(trim(t), '\\s+') AS w FROM c)
SELECT question_id,
       list_filter(w, lambda x: x <> '' AND NOT list_contains(
         string_split('__STOPWORDS__', ' '), x)) AS tokens
FROM s
""").replace("__STOPWORDS__", " ".join(SNOWBALL_ENGLISH_STOPWORDS).replace("'", "''"))
