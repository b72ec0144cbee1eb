"""Prepare training text: from the documents table to token files, in five stages.

Each stage takes (spark, docs, sf_dir), works on all the rows the stage before it
kept, and returns the rows it keeps with the columns of ``docs``; the last one
writes the token files and returns their index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm import decontaminate, language, mixing, simhash, token_records
from civitas.sources.tables import materialize, read_table


#: A document stays if its language is this many times as likely as by chance.  In labelled documents kept from the
#: network, fewer than one in a thousand is below.
LEAST_LIKELY = 1.6


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language the network can tell.

    Null texts and texts without letters go, and so do texts in which no language
    stands out.  Without labels to learn from, all texts with letters stay.
    """
    net = language.learn_languages(docs.where(~language.held_out(F.col("doc_id"))))
    if not net.languages:
        return docs.where(language.has_letter(F.col("text")))
    # Only the prediction is written and joined back; the documents themselves don't wait for it in memory.
    row = F.xxhash64("doc_id", "text").alias("row_hash")
    told = materialize(spark, language.predict_languages(docs.select(row, "text"), net).drop("text"), "languages")
    unclear = (F.col("lang_pred") == language.UNKNOWN) | (F.col("score") < min(1, LEAST_LIKELY / len(net.languages)))
    rejected = told.where(unclear).select("row_hash").distinct()
    return docs.select(F.struct("*").alias("row"), row).join(rejected, "row_hash", "left_anti").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component, the one with the least id (rows without ids stay).

    Rows are told apart by id and text, so that a spare copy takes no other text of its id along.
    """
    text_hash = F.xxhash64("text").alias("text_hash")
    groups = simhash.near_duplicates(spark, docs.select("doc_id", "text", text_hash), keep=["text_hash"])
    spare = groups.where("doc_id <> component_id").select("doc_id", "text_hash").distinct()
    kept = docs.select(F.struct("*").alias("row"), "doc_id", text_hash).join(spare, ["doc_id", "text_hash"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("row.*")  # repeated rows


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of the benchmark."""
    return decontaminate.clean_documents(spark, docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the words: documents are left out, kept or repeated."""
    return mixing.mixed_documents(spark, docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every document's token ids to record files and return the index."""
    return token_records.encode_documents(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, each result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name)
    return docs
