"""Mix sources to target weights by hash thresholds, without sorting documents.

Each source gets a word target; a document is taken whole, as often as the
target holds its whole source, and once more if its hash lies below the source's
threshold.  The threshold comes from a histogram of words by source and hash
bucket: the bucket in which the budget ends is split again by the next bits of
the hash, level by level, so only the rows of one bucket are summed anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.sources.tables import materialize, read_table

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
#: Bits of a document's hash, and of it those that each level of the histogram reads.
HASH_BITS, LEVEL_BITS = 60, 12


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A never-null text that names the source, so that a null source is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Word target per source: ``share`` of all words by weight, at most ``most`` times the source.

    ``sizes`` has one row per source: ``source``, ``key``, ``source_size``.  What the
    bound cuts off is shared again by weight among the sources below theirs: with
    the sources in order of bound per weight, a source is at its bound while the
    words left, shared over the weights left, would exceed it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighted = sizes.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1),
        "bound": F.col("source_size") * float(most),
    })
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), "key")
    before = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    rest = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    per_weight = weighted.withColumn("level", rest / weight_left)
    open_ = F.col("level") * F.col("weight") < F.col("bound")
    # From the first source below its bound on, all share one level.
    level = F.min(F.when(open_, F.struct(F.col("bound") / F.col("weight"), "key", "level"))).over(everything)["level"]
    return per_weight.select(
        "key", "source_size", F.least("bound", F.coalesce(level * F.col("weight"), F.col("bound"))).alias("target"))


def hash_cuts(spark: SparkSession, sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source, the whole copies to take (``whole``) and the hash below which one more is taken.

    ``sized`` has ``key``, ``hash`` (0 to 2**HASH_BITS - 1) and ``size``.  Each level
    sums the rows of one bucket per source, 2**LEVEL_BITS buckets finer than before,
    until the bucket in which the budget ends holds a single document or hash.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    cuts = materialize(spark, targets.select(
        "*", whole.alias("whole"), (F.col("target") - whole * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("bucket")), "mix_cuts")
    for level in range(1, HASH_BITS // LEVEL_BITS + 1):
        shift = HASH_BITS - level * LEVEL_BITS
        inside = sized.select("key", "hash", "size")
        if level > 1:
            inside = (inside.join(cuts.select("key", "bucket"), "key")
                      .where(F.shiftright("hash", shift + LEVEL_BITS) == F.col("bucket")))
        running = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        ends = (inside.groupBy("key", F.shiftright("hash", shift).alias("bucket"))
                .agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
                .withColumn("upto", F.sum("words").over(running))
                .join(cuts.select("key", "budget"), "key")
                .where(F.col("upto") > F.col("budget"))
                .groupBy("key").agg(F.min(F.struct("bucket", "words", "rows", "upto")).alias("end")))
        # Without an end everything fits: the cut lies above all hashes.
        cuts = materialize(spark, cuts.drop("words", "rows").join(ends, "key", "left").select(
            "key", "source_size", "target", "whole",
            F.coalesce(F.col("budget") - (F.col("end.upto") - F.col("end.words")), F.lit(0.0)).alias("budget"),
            F.coalesce("end.bucket", F.lit(1 << (level * LEVEL_BITS)).cast("long")).alias("bucket"),
            F.coalesce("end.words", F.lit(0)).alias("words"),
            F.coalesce("end.rows", F.lit(0)).alias("rows")), "mix_cuts")
        if shift == 0 or cuts.where("rows > 1").isEmpty():
            break
    # The last document is taken if that brings the sum nearer to the target.
    last = (F.col("words") > 0) & (F.col("budget") * 2 >= F.col("words"))
    return cuts.select("key", "source_size", "target", "whole",
                       F.shiftleft(F.col("bucket") + last.cast("long"), shift).alias("threshold"))


def with_mix_columns(docs: DataFrame) -> DataFrame:
    """``docs`` with what the mix needs of each row: ``size`` in words, source ``key`` and ``hash``."""
    return docs.withColumns({
        "size": word_count(F.col("text")),
        "key": source_key(F.col("source")),
        "hash": F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS),
    })


def mix_sources(spark: SparkSession, sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: float = MOST_COPIES) -> DataFrame:
    """``sized`` (from ``with_mix_columns``) with ``source_size``, ``target`` and the ``copies`` to take of each row.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words; no source takes over ``most`` times its own.  Rows with
    equal id and text share a hash and are taken alike.  A null text has size 0.
    """
    narrow = materialize(spark, sized.select("source", "key", "hash", "size"), "mix_sizes")
    sizes = narrow.groupBy("source", "key").agg(F.sum("size").alias("source_size"))
    cuts = materialize(spark, hash_cuts(spark, narrow, source_targets(sizes, weights, share, most)), "mix_cuts")
    return (sized.join(cuts, "key")
            .withColumn("copies", F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int"))
            .drop("whole", "threshold"))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``docs``, each row as often as the mix takes it."""
    mixed = mix_sources(spark, with_mix_columns(docs.select(F.struct("*").alias("row"), "doc_id", "text", "source")))
    return (mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    sized = materialize(spark, with_mix_columns(docs).drop("text"), "mix_documents")
    return mix_sources(spark, sized).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
