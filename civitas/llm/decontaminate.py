"""Find benchmark passages in training documents with spaced seeds.

Texts become lists of words (runs of letters and digits, lower case).  Every
window of words is hashed once per mask, and a mask reads only some of the
window's words, so a passage with a replaced word still has seeds that match.
Documents and benchmark items that share a seed are then aligned at it and the
words around it are compared, which decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import materialize, read_table

#: Word positions that each mask reads from where its window begins.  In 16 aligned words of which any three
#: differ, one of the two masks still meets equal words only.
MASKS = ((0, 3, 6, 7, 8, 9), (0, 1, 2, 3, 7, 10))
#: Further masks for shorter items: the first one from 12 words on, all of them for 10 and 11 words.
SHORT_MASKS = ((0, 1, 2, 4, 5), (0, 1, 2, 3, 4), (0, 1, 2, 4, 6))
#: Items of fewer words count only where all their words occur in order: with one replaced, it is mostly another phrase.
TOLERANT_WORDS = 10
#: An overlap counts from so many aligned words (or the whole item, if shorter), of which so many must be equal.
OVERLAP_WORDS, OVERLAP_SHARE = 16, 0.8


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits; an empty array for null or none."""
    spaced = F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{M}\\p{N}]+", " "))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def item_masks(n_words: int) -> tuple[tuple[int, ...], ...]:
    """Masks for items of ``n_words``: whichever words may be replaced, one mask still meets equal words only."""
    if n_words < TOLERANT_WORDS:
        return (tuple(range(n_words)),)
    return MASKS + SHORT_MASKS[:0 if n_words >= OVERLAP_WORDS else 1 if n_words >= 12 else None]


def seed_table(texts: DataFrame, masks: Sequence[Sequence[int]], *keep: str) -> DataFrame:
    """``keep``, ``seed`` and ``at`` (first word of the window): one row per mask and window of ``tokens``.

    Windows have the words of the shortest mask; one that reads on past the end of a text takes what is there.
    """
    span = 1 + min(mask[-1] for mask in masks)
    hashed = texts.select(*keep, F.transform("tokens", lambda w: F.xxhash64(w)).alias("_hashes"))

    def windows(mask: Sequence[int]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size("_hashes") - span),
                           lambda at: F.xxhash64(F.lit(sum(1 << i for i in mask)), *[F.get("_hashes", at + i) for i in mask]))
    per_mask = F.when(F.size("_hashes") >= span, F.concat(*map(windows, masks)))
    # The outer form keeps Spark from testing the array before it is made, which would hash everything twice.
    return (hashed.select(*keep, (F.size("_hashes") - (span - 1)).alias("_n"), per_mask.alias("_seeds"))
            .select(*keep, "_n", F.posexplode_outer("_seeds").alias("_i", "seed")).where("seed is not null")
            .select(*keep, "seed", F.pmod("_i", "_n").alias("at")))


def contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages found in ``docs``: one row per document row and benchmark text.

    Returns ``row_key`` (a hash of id and text), ``doc_id``, ``item_id``, ``start`` (word at which
    the best stretch begins), ``n_words`` (its length) and ``n_equal``.  Items with equal words
    count as the one with the least id.  Items of fewer than ``TOLERANT_WORDS`` words match
    where they occur unchanged; texts without words match nothing.
    """
    row_key = F.xxhash64("doc_id", "text")
    items = materialize(spark, benchmark.select("item_id", words(F.col("text")).alias("tokens"))
                        .groupBy("tokens").agg(F.min("item_id").alias("item_id"))
                        .where(F.size("tokens") > 0), "benchmark_items")
    n_words = F.least(F.size("tokens"), F.lit(OVERLAP_WORDS))
    lengths = sorted(r["n"] for r in items.select(n_words.alias("n")).distinct().collect()) or [OVERLAP_WORDS]
    seeds = reduce(DataFrame.union, [seed_table(items.where(n_words == n), item_masks(n), "item_id") for n in lengths])
    tested = materialize(spark, seeds, "benchmark_seeds").withColumnRenamed("at", "item_at")
    # Documents are read with the masks that some item has.
    masks = sorted({mask for n in lengths for mask in item_masks(n)})
    trained = seed_table(docs.select(row_key.alias("row_key"), words(F.col("text")).alias("tokens")), masks, "row_key")
    # Narrow rows: where both sides are large, only hashes and positions are shuffled.
    hits = materialize(spark, trained.join(tested, "seed")
                       .select("row_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "benchmark_hits")
    hit_rows = materialize(spark, hits.select("row_key").distinct(), "benchmark_hit_rows")
    found = (docs.select(row_key.alias("row_key"), "doc_id", "text").join(hit_rows, "row_key", "left_semi").distinct()
             .select("row_key", "doc_id", words(F.col("text")).alias("tokens"))
             .join(hits, "row_key").join(items.withColumnRenamed("tokens", "item"), "item_id"))
    equal = F.transform("item", lambda w, i: F.coalesce((w == F.when(i + F.col("shift") >= 0, F.get("tokens", i + F.col("shift")))).cast("int"), F.lit(0)))
    stretch = F.least(F.size("item"), F.lit(OVERLAP_WORDS))
    best = F.array_max(F.transform(
        F.sequence(F.lit(0), F.size("item") - stretch),
        lambda i: F.struct(F.aggregate(F.slice("equal", i + 1, stretch), F.lit(0), lambda a, b: a + b).alias("n_equal"),
                           (i + F.col("shift")).alias("start"))))
    aligned = found.withColumn("equal", equal).select("row_key", "doc_id", "item_id", stretch.alias("n_words"), best.alias("best"))
    return (aligned.where(F.col("best.n_equal") >= OVERLAP_SHARE * F.col("n_words"))
            .groupBy("row_key", "doc_id", "item_id").agg(F.max(F.struct("best.n_equal", "best.start", "n_words")).alias("b"))
            .select("row_key", "doc_id", "item_id", F.col("b.start").alias("start"), F.col("b.n_words").alias("n_words"),
                    F.col("b.n_equal").alias("n_equal")))


def clean_documents(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    dirty = materialize(spark, contaminated(spark, docs, benchmark).select("row_key").distinct(), "contaminated_rows")
    return (docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
            .join(dirty, "row_key", "left_anti").select("row.*"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark passage, with the item and the place."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return contaminated(spark, docs, read_table(spark, sf_dir, "benchmark")).drop("row_key")
