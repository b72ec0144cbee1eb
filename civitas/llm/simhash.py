"""Near-duplicate documents by SimHash, with Golay-code fuzzy keys to find near fingerprints.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in
at most two bits, one segment is equal and the next one (in a ring) differs in at
most one bit.  A segment is decoded by the perfect binary Golay code, which puts
every 23-bit word within distance 3 of exactly one codeword; a word at distance 3
also takes the five codewords at distance 4, so that words one bit apart always
share a codeword.  An equal segment with such a codeword makes a key of 33 or 34
bits; fingerprints are joined on keys and verified by their distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.components import connected_components
from civitas.sources.tables import materialize, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Texts whose shingle hashes are held at once.
HASHED_TEXTS = 256
#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
GOLAY_GENERATOR = 0b110001110101
#: Keys with more fingerprints than this are resolved by shared one-bit neighbours instead of pairs.
PAIRED_KEY = 32


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """Hashes of the word shingles of a text, repeats included; all its words if there are fewer than ``size``."""
    words = text.lower().split()
    if not words:
        return []
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    return list(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles))


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per run of ``hashes``, the 64-bit number whose bits are set in over half of the run."""
    out = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out
    # Eight bits are counted at once, one in each byte of a sum; 255 summands fit a byte.
    blocks = -(-lengths[full] // 255)
    first = np.cumsum(blocks) - blocks
    begin = np.cumsum(lengths[full]) - lengths[full]
    inner = np.arange(blocks.sum()) - np.repeat(first, blocks)
    starts = np.repeat(begin, blocks) + 255 * inner
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
        counts = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        above = (2 * counts > lengths[full, None]).astype(np.uint64)
        out[full] |= (above << (np.arange(8, dtype=np.uint64) * np.uint64(8) + np.uint64(bit))).sum(axis=1, dtype=np.uint64)
    return out


def text_fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """SimHash of each text as a signed long."""
    runs = [np.fromiter(shingle_hashes(t or b"", shingle_words), np.uint64) for t in texts]
    return majority_bits(np.concatenate([np.zeros(0, np.uint64), *runs]), np.array([len(r) for r in runs], np.int64)).view(np.int64)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``fp`` (the SimHash as a signed long) and the long columns ``keep`` of every row of ``docs``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, HASHED_TEXTS) for at in range(0, batch.num_rows, HASHED_TEXTS)):
                fp = text_fingerprints(part.column("text").to_pylist(), shingle_words)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fp), *map(part.column, keep)], ["doc_id", "fp", *keep])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"), *keep)
            .mapInArrow(hashed, ", ".join(f"{name} long" for name in ("doc_id", "fp", *keep))))


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainder of the top 12 bits of a word, and per remainder the error patterns that lead to near codewords."""
    def remainder(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY_GENERATOR << bit - 11
        return word

    top = np.array([remainder(word << 11) for word in range(1 << 12)], np.int64)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            error = sum(1 << bit for bit in bits)
            found = patterns[remainder(error)]
            if weight < 4 or bin(found[0]).count("1") == 3:
                found.append(error)
    return top, np.array([found + found[:1] * (6 - len(found)) for found in patterns], np.int64)


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Six indices of codewords near each 23-bit word; words one bit apart share one.  Repeats fill up."""
    top, patterns = golay_tables()
    errors = patterns[(words & 0x7FF) ^ top[words >> 11]]
    return (words[:, None] ^ errors) >> 11


def fuzzy_keys(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in ``fp``, key): fingerprints that differ in at most two bits share a key."""
    bits = fp.view(np.uint64)
    parts = [((bits >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for i, part in enumerate(parts):
        near = near_codewords(parts[(i + 1) % 3])
        key = (i << 40 | part << 12)[:, None] | near
        new = np.ones(near.shape, bool)
        new[:, 1:] = near[:, 1:] != near[:, :1]
        rows.append(np.nonzero(new)[0])
        keys.append(key[new])
    return np.concatenate(rows), np.concatenate(keys)


def near_fingerprints(spark: SparkSession, distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints ``fp`` at most ``max_bits`` (0 to 2) bits apart."""
    if not 0 <= max_bits <= 2:
        raise ValueError("fuzzy keys find fingerprints that differ in at most two bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column("fp").to_numpy()
            rows, keys = fuzzy_keys(fp)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(fp[rows])], ["key", "fp"])

    keys = materialize(spark, distinct.select("fp").mapInArrow(keyed, "key long, fp long"), "simhash_keys")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = materialize(spark, keys.join(shared, "key"), "simhash_shared_keys")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    few = shared.where(F.col("n") <= PAIRED_KEY)
    pairs = (few.select("key", F.col("fp").alias("a"))
             .join(few.select("key", F.col("fp").alias("b")), "key").where((F.col("a") < F.col("b")) & near)
             .select("a", "b").distinct())
    # Two fingerprints are within two bits iff flipping at most one bit of each can make them equal.
    # At most 65 fingerprints meet at such a point, so large groups need no pairs of all members.
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)])
    points = (shared.where(F.col("n") > PAIRED_KEY).select("fp").distinct()
              .select("fp", F.explode(flips).alias("flip"))
              .groupBy(F.col("fp").bitwiseXOR(F.col("flip")).alias("point"))
              .agg(F.collect_list("fp").alias("met")).where(F.size("met") > 1))
    if max_bits == 2:
        linked = points.select(F.array_min("met").alias("a"), F.explode("met").alias("b")).where("a <> b")
    else:
        linked = (points.select(F.explode("met").alias("a"), "met").select("a", F.explode("met").alias("b"))
                  .where((F.col("a") < F.col("b")) & near))
    return pairs.union(linked.select("a", "b"))


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, keep: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex), ``component_id`` and the long columns ``keep`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the least id that links lead to.  Null and blank texts have
    fingerprint zero and are linked with each other.  A component of rows without
    ids has none.
    """
    prints = materialize(spark, fingerprints(docs, shingle_words, keep), "simhash_fingerprints")
    distinct = materialize(spark, prints.groupBy("fp").agg(F.min("doc_id").alias("least")), "simhash_distinct")
    roots = connected_components(spark, near_fingerprints(spark, distinct, max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    ends = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(ends, "root").select("fp", "component_id")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", *keep)


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(spark, read_table(spark, sf_dir, "documents").select("doc_id", "text"))
