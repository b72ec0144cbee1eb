"""Document fingerprints by locally consistent parsing.

A text is cut into phrases by deterministic coin tossing: each symbol gets a
label from the lowest bit in which it differs from the one before it, labels are
shortened the same way until few are left, and phrases begin where the label is
lower than both its neighbours'.  Phrases are named by a hash of their symbols and the
names are parsed again, level by level.  A cut depends only on a few symbols around it, so equal passages get equal
names inside, wherever they stand.  A fingerprint keeps, of the names of two
levels, the least hash in each of a fixed number of bins.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import read_table

#: Levels of phrases (about 3, 9, 27 bytes long) and those whose names are kept.
LEVELS, KEPT_FROM = 3, 2
FINGERPRINT_BINS = 128
COIN_ROUNDS = 4
#: Text bytes of one sorted block, and most blocks; bytes parsed at once.
BLOCK_BYTES, MOST_BLOCKS, PARSED_BYTES = 16 << 20, 10_000, 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers evenly."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Label of each symbol: place and value of the lowest bit that differs from its left neighbour.

    Neighbours that differ get labels that differ.  ``first`` marks where sequences begin.
    """
    other = np.empty_like(symbols)
    other[1:] = symbols[:-1]
    other[first] = ~symbols[first]
    changed = symbols ^ other
    lowest = changed & (~changed + symbols.dtype.type(1))
    place = np.bitwise_count(lowest - symbols.dtype.type(1))
    return (place << np.uint8(1)) | ((symbols & lowest) != 0)


def phrase_starts(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Positions at which phrases begin, for sequences without equal neighbours."""
    labels = symbols
    for _ in range(COIN_ROUNDS):
        labels = toss(labels, first)
    start = np.zeros(len(labels), bool)
    start[1:-1] = (labels[1:-1] < labels[:-2]) & (labels[1:-1] < labels[2:])
    # Neither the second nor the last symbol of a sequence begins a phrase: one of their neighbours is another text's.
    start[np.minimum(first + 1, len(start) - 1)] = False
    start[first - 1] = False
    start[first] = True
    return np.flatnonzero(start)


def named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A name for each run of symbols that begins at ``starts``: a hash of its symbols in order."""
    lengths = np.diff(starts, append=len(symbols))
    place = np.arange(len(symbols)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(mix(symbols.astype(np.uint64) + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)), starts))


def without_repeats(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one repeated symbol become one symbol that tells its count."""
    new = np.ones(len(symbols), bool)
    new[1:] = symbols[1:] != symbols[:-1]
    new[first] = True
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(symbols)).astype(np.uint64)
    kept = symbols[starts].astype(np.uint64)
    kept = np.where(counts > 1, mix(kept + counts * np.uint64(0xE7037ED1A0B428DB)), kept)
    return kept, np.searchsorted(starts, first)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of bins per text, 0 where no phrase fell into the bin."""
    out = np.zeros((len(texts), FINGERPRINT_BINS), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    owner = np.flatnonzero(sizes)
    if not len(owner):
        return out
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    first = (np.cumsum(sizes) - sizes)[owner]
    cells = []
    for level in range(1, LEVELS + 1):
        symbols, first = without_repeats(symbols, first)
        starts = phrase_starts(symbols, first)
        symbols, first = named(symbols, starts), np.searchsorted(starts, first)
        if level >= KEPT_FROM:
            document = np.repeat(owner, np.diff(first, append=len(symbols)))
            hashed = mix(symbols + np.uint64(level))
            cell = document.astype(np.uint64) * np.uint64(FINGERPRINT_BINS) + hashed % np.uint64(FINGERPRINT_BINS)
            cells.append(cell << np.uint64(32) | hashed >> np.uint64(32))
    ordered = np.sort(np.concatenate(cells))
    cell = (ordered >> np.uint64(32)).astype(np.int64)
    least = np.flatnonzero(np.diff(cell, prepend=-1))
    out.ravel()[cell[least]] = (ordered[least] & np.uint64(0xFFFFFFFF)) % np.uint64(255) + np.uint64(1)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of phrases that the texts of two fingerprints have in common, estimated row by row; 1 for two empty ones."""
    either = ((a > 0) | (b > 0)).sum(axis=1)
    equal = ((a == b) & (a > 0)).sum(axis=1)
    share = np.where(either > 0, equal / np.maximum(either, 1), 1.0)
    return np.clip((share - 1 / 255) / (1 - 1 / 255), 0, 1)  # one value in 255 agrees by chance


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many of the first characters of ``following``."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


def in_order_with_next(docs: DataFrame) -> DataFrame:
    """``docs`` in blocks of descending id, each block ending with a copy of the next block's first row.

    Adds ``block`` and ``copied``.  The last block ends with the first row of all.  So each row's
    successor is in its own block, and no task needs to see more than one block.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    keyed = docs.withColumn("order", order)
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(min(MOST_BLOCKS, size // BLOCK_BYTES + 1))
    cuts = keyed.agg(F.percentile_approx("order", [i / blocks for i in range(1, blocks)] or [0.5], 100_000)).first()[0] or []
    cuts = np.unique(np.array(cuts if blocks > 1 else [], np.int64))

    @F.pandas_udf("int")
    def block_of(ids: pd.Series) -> pd.Series:
        return pd.Series((len(cuts) - np.searchsorted(cuts, ids.to_numpy(np.int64))).astype(np.int32))

    heads = sorted(keyed.groupBy(block_of("order").alias("block")).agg(F.max("order").alias("head")).collect())
    before = {head: heads[i - 1]["block"] for i, (_, head) in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def blocks_of(ids: pd.Series) -> pd.Series:
        own = len(cuts) - np.searchsorted(cuts, ids.to_numpy(np.int64))
        return pd.Series([[int(b), before[i]] if i in before else [int(b)] for b, i in zip(own, ids)])

    spread = keyed.select("*", F.posexplode_outer(blocks_of("order")).alias("copied", "block"))
    return (spread.repartitionByRange(max(1, len(heads)), "block")
            .sortWithinPartitions("block", "copied", F.col("order").desc(), "text").drop("order"))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of ``docs`` and of its edited text, and their likeness.

    The edited text ends with the beginning of the next document in descending id (null ids last, equal
    ids by text), the first one following the last.  Null texts count as empty.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int | None, str, int]] = []
        size = 0
        for batch in batches:
            for row in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("copied").to_pylist()):
                rows.append((row[0], row[1] or "", row[2]))
                size += len(rows[-1][1])
                if size > PARSED_BYTES:
                    yield pairs(rows)
                    rows, size = rows[-1:], 0
        if rows:
            yield pairs(rows)

    def pairs(rows: list[tuple[int | None, str, int]]) -> pa.RecordBatch:
        texts = [text for _, text, _ in rows]
        changed = [edited(a, b).encode() for a, b in zip(texts, texts[1:])]
        own, new = fingerprints([t.encode() for t in texts]), fingerprints(changed)
        keep = [i for i, row in enumerate(rows[:-1]) if not row[2]]
        near_edited, near_next = likeness(own[:-1], new), likeness(own[:-1], own[1:])
        return pa.RecordBatch.from_arrays(
            [pa.array([rows[i][0] for i in keep], pa.int64()), pa.array([len(texts[i]) for i in keep], pa.int64()),
             pa.array([hashlib.sha256(changed[i]).hexdigest() for i in keep], pa.string()),
             pa.array([own[i].tobytes().hex() for i in keep], pa.string()), pa.array([new[i].tobytes().hex() for i in keep], pa.string()),
             pa.array(near_edited[keep], pa.float64()), pa.array(near_next[keep], pa.float64())],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    ordered = in_order_with_next(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    return ordered.select("doc_id", "text", "copied").mapInArrow(
        measured, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document and its likeness to an edited copy and to the next document."""
    return fingerprint_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
