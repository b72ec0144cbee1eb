"""Remove passages that repeat an earlier one, exactly and across all documents, with suffix arrays.

A start is a position at which ``SPAN`` bytes of a document begin.  The 32-byte
gram with the least hash inside those bytes is the start's anchor; equal strings
have equal anchors, and neighbouring starts mostly share theirs, so a document
falls into pieces: runs of starts with one anchor.  Then

1. anchors are counted, and only pieces whose anchor occurs again go on;
2. among equal pieces the earliest one stays, all starts of the others repeat it;
3. pieces of a very frequent anchor, such as one in a line that stands in every
   document, are cut again into blocks of ``BLOCK`` starts.  All strings of a block hold
   the same ``SPAN - BLOCK + 1`` bytes, its core, which takes the anchor's part from
   there on: blocks go on only if their core occurs in different surroundings;
4. different pieces with one anchor may still share strings: their texts are dealt
   to shards by anchor, and each shard sorts its suffixes (Larsson-Sadakane
   refinement) and takes what neighbours share (Kasai) to find equal strings;
5. where one core still has more blocks than a shard takes, several shards share them
   and their sorted strings are merged by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.llm.phrases import mix
from civitas.sources.tables import materialize, read_table

SPAN, GRAM = 100, 32
#: Starts of a block.
BLOCK = 8
#: Different pieces of one anchor in a shard at most (for blocks on average); text bytes that are sorted at once.
SHARD_PIECES, SORTED_BYTES = 4096, 1 << 20
#: Bytes hashed at once; the place of a byte among them takes this many bits.
HASHED_BYTES, PLACE_BITS = 1 << 20, 30
PIECES = "anchor long, piece long, doc long, start long, n long, ahead long"
REPEATS = "doc long, start long, n long"
SORTED = "anchor long, part long, doc array<long>, start array<long>, n array<long>, text binary"


def doubled(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of 2 * ``length`` bytes from those of ``length`` bytes."""
    return mix(hashes[:-length] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[length:])


def least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """Least of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def pieces(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text number, first start, number of starts, anchor, hash, bytes from the first start to the anchor) of each piece."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts) + bytes(SPAN), np.uint8)
    hashes = mix(data.astype(np.uint64) + np.uint64(1))
    for length in (1, 2, 4, 8, 16):
        hashes = doubled(hashes, length)
    place = np.uint64((1 << PLACE_BITS) - 1)
    packed = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
    anchor = (least_in_window(packed, SPAN - GRAM + 1) & place).astype(np.int64)
    ends = np.cumsum(sizes)
    valid = np.ones(len(data), np.int8)
    for k in np.flatnonzero(sizes):
        valid[max(ends[k] - sizes[k], ends[k] - SPAN + 1):ends[k]] = 0
    starts = np.flatnonzero(valid[:ends[-1] if len(ends) else 0])
    if not len(starts):
        return (np.zeros(0, np.int64),) * 6
    new = np.flatnonzero((np.diff(starts, prepend=-9) != 1) | (np.diff(anchor[starts], prepend=-1) != 0))
    first, n = starts[new], np.diff(new, append=len(starts))
    owner = np.searchsorted(ends, first, side="right")
    # Three strings of 64 bytes cover a piece of up to 168 bytes.
    long, size = doubled(hashes, GRAM), n + SPAN - 1
    whole = mix(long[first] + mix(long[first + (size - 64) // 2] + mix(long[first + size - 64] + size.astype(np.uint64))))
    return owner, first - (ends - sizes)[owner], n, hashes[anchor[first]].view(np.int64), whole.view(np.int64), anchor[first] - first


def find_pieces(docs: DataFrame) -> DataFrame:
    """All pieces of ``docs`` (``doc``, ``text`` as bytes)."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc").to_numpy(), batch.column("text").to_pylist()
            bounds = np.flatnonzero(np.diff(np.cumsum([len(t) for t in texts]) // HASHED_BYTES, prepend=-1))
            for a, b in zip(bounds, [*bounds[1:], len(texts)]):
                owner, start, n, anchor, piece, ahead = pieces(texts[a:b])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, piece, ids[a:b][owner], start, n, ahead)],
                                                 ["anchor", "piece", "doc", "start", "n", "ahead"])
    return docs.mapInArrow(found, PIECES)


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in order, rank of each suffix).

    Sorts by seven bytes, then doubles the length; suffixes whose place is settled are not touched again.
    """
    n, length = len(text), 7
    padded = np.concatenate([text.astype(np.int64) + 1, np.zeros(length, np.int64)])  # zero: past the end
    key = np.zeros(n, np.int64)
    for i in range(length):
        key = key << 9 | padded[i:n + i]
    order = np.argsort(key, kind="stable")
    key = key[order]
    new = np.ones(n, bool)
    new[1:] = key[1:] != key[:-1]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    while len(slots := np.flatnonzero(~(new & np.append(new[1:], True)))):
        suffixes = order[slots]
        key = rank[suffixes] * (n + 1) + np.append(rank + 1, np.zeros(length, np.int64))[suffixes + length]
        by_key = np.argsort(key, kind="stable")
        order[slots], key = suffixes[by_key], key[by_key]
        new[slots[1:]] = key[1:] != key[:-1]
        rank[order[slots]] = np.maximum.accumulate(np.where(new[slots], slots, 0))
        length *= 2
    return order, rank


def common_prefixes(text: np.ndarray, order: np.ndarray, rank: np.ndarray, most: int, lanes: int = 4096) -> np.ndarray:
    """Bytes (``most`` at most) that each suffix shares with the one before it in ``order``, a full sort.

    Kasai's walk: the suffix that starts one byte later shares at least one byte less, so only what lies
    beyond is compared.  The text is walked in many stretches at once.
    """
    n = len(text)
    shared = np.zeros(n, np.int64)
    step = max(1, -(-n // lanes))
    at = np.arange(0, n, step)
    end, known = np.minimum(at + step, n), np.zeros(len(at), np.int64)
    while len(at):
        mine = rank[at]
        before = order[mine - 1]
        same = (mine > 0) & (known < most) & (np.maximum(at, before) + known < n)
        same[same] = text[(at + known)[same]] == text[(before + known)[same]]
        done = ~same
        shared[mine[done]] = np.where(mine[done] > 0, known[done], 0)
        known = np.where(same, known + 1, np.maximum(known - 1, 0))
        at = at + done
        left = at < end
        at, end, known = at[left], end[left], known[left]
    return shared


def repeated_starts(texts: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, ...]:
    """(piece number, place in it, whether an earlier start has the same string) of all starts of the pieces' ``texts``.

    They come in the order of their strings.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    text = np.frombuffer(b"".join(texts), np.uint8)
    order, rank = suffix_array(text)
    equal = np.cumsum(common_prefixes(text, order, rank, SPAN) < SPAN)  # class of each rank
    piece = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(place + SPAN <= sizes[piece])
    piece, place, group = piece[whole], place[whole], equal[rank[whole]]
    by_string = np.lexsort((start[piece] + place, doc[piece], group))
    piece, place, group = piece[by_string], place[by_string], group[by_string]
    return piece, place, np.append(False, group[1:] == group[:-1])[:len(group)]


def groups_of(batches: Iterator[pa.RecordBatch], least_bytes: int) -> Iterator[list[tuple]]:
    """Whole groups of rows, told apart by their first two columns, gathered until their last column fills ``least_bytes``."""
    held, size, last = [], 0, None
    for row in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches):
        if size > least_bytes and row[:2] != last:
            yield held
            held, size = [], 0
        held.append(row)
        size, last = size + len(row[-1]), row[:2]
    if held:
        yield held


def sort_shards(rows: DataFrame) -> DataFrame:
    """Per shard, the runs of starts that repeat an earlier one; of shared anchors also the other strings, in order.

    ``rows`` (``anchor``, ``shard``, ``shards``, ``doc``, ``start``, ``text``) lie together by anchor and shard.
    Strings of a shared anchor are dealt to as many parts as it has shards, by their bytes; a part of a shard is one row.
    """
    weights = mix(np.arange(1, SPAN + 1, dtype=np.uint64))

    def row(anchor, part, doc, start, n, text):
        return {"anchor": anchor, "part": part, "doc": doc.tolist(), "start": start.tolist(), "n": n.tolist(), "text": text}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in groups_of(batches, SORTED_BYTES):
            anchor, shard, shards, doc, start, texts = zip(*held)
            shards, doc, start = np.array(shards), np.array(doc, np.int64), np.array(start, np.int64)
            piece, place, later = repeated_starts(texts, doc, start)
            p, at = piece[later], place[later]
            by_place = np.lexsort((at, p))
            p, at = p[by_place], at[by_place]
            new = np.flatnonzero((np.diff(p, prepend=-1) != 0) | (np.diff(at, prepend=-9) != 1))
            rows = [row(None, None, doc[p[new]], start[p[new]] + at[new], np.diff(new, append=len(p)), None)] if len(p) else []
            shared = ~later & (shards[piece] > 1)
            p, at = piece[shared], place[shared]
            if len(p):
                strings = np.frombuffer(b"".join(texts[i][a:a + SPAN] for i, a in zip(p, at)), np.uint8).reshape(-1, SPAN)
                part = (mix(strings.astype(np.uint64) @ weights) >> np.uint64(1)).astype(np.int64) % shards[p]
                owner = np.unique(np.array([anchor, shard]).T, axis=0, return_inverse=True)[1].ravel()[p]
                by_part = np.lexsort((part, owner))  # keeps the strings' order
                cuts = 1 + np.flatnonzero((np.diff(part[by_part]) != 0) | (np.diff(owner[by_part]) != 0))
                rows += [row(anchor[p[own[0]]], int(part[own[0]]), doc[p[own]], start[p[own]] + at[own], own[:0], strings[own].tobytes())
                         for own in np.split(by_part, cuts)]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    longs = pa.list_(pa.int64())
    schema = pa.schema([("anchor", pa.int64()), ("part", pa.int64()), ("doc", longs), ("start", longs), ("n", longs), ("text", pa.binary())])
    return rows.mapInArrow(found, SORTED)


def merge_sorted(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Merge two (sorted different strings, their places as rows of document and start).

    Each string of ``other`` is looked up in ``one`` by binary search.  Returns the merged pair, with the
    earlier place of strings that both have, and their later places.
    """
    (strings, places), (more, more_places) = one, other
    at = np.searchsorted(strings, more)
    same = np.flatnonzero(strings[np.minimum(at, len(strings) - 1)] == more)
    a, b = places[at[same]], more_places[same]
    first = ((a[:, 0] < b[:, 0]) | ((a[:, 0] == b[:, 0]) & (a[:, 1] < b[:, 1])))[:, None]
    places = places.copy()
    places[at[same]] = np.where(first, a, b)
    new = np.delete(np.arange(len(more)), same)
    merged = np.insert(strings, at[new], more[new]), np.insert(places, at[new], more_places[new], axis=0)
    return merged, np.where(first, b, a)


def merge_shards(parts: DataFrame) -> DataFrame:
    """Starts whose string another shard has at an earlier start; ``parts`` as :func:`sort_shards` gives them."""
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in groups_of(batches, 0):
            sorted_ = [(np.frombuffer(text, f"S{SPAN}"), np.array([doc, start], np.int64).T) for _, _, doc, start, text in held]
            while len(sorted_) > 1:
                pairs = [merge_sorted(a, b) for a, b in zip(sorted_[::2], sorted_[1::2])]
                later = np.concatenate([places for _, places in pairs])
                sorted_ = [pair for pair, _ in pairs] + sorted_[len(pairs) * 2:]
                yield pa.RecordBatch.from_arrays([pa.array(later[:, 0]), pa.array(later[:, 1]), pa.array(np.ones(len(later), np.int64))],
                                                 ["doc", "start", "n"])
    return (parts.select("anchor", "part", "doc", "start", "text").repartition("anchor", "part").sortWithinPartitions("anchor", "part")
            .mapInArrow(merged, REPEATS))


def first_pieces(spark: SparkSession, pieces: DataFrame, *more: str) -> tuple[DataFrame, DataFrame]:
    """(the earliest of equal ``pieces``, with the columns ``more`` and the number of different ones of its anchor; the other pieces)."""
    same = ["anchor", "piece", "n"]
    firsts = materialize(spark, pieces.groupBy(*same).agg(F.min(F.struct("doc", "start", *more)).alias("first")), "repeat_firsts")
    place = firsts.select(*same, F.struct("first.doc", "first.start").alias("place"))
    copies = pieces.join(place, same).where(F.struct("doc", "start") > F.col("place")).select("doc", "start", "n")
    variants = firsts.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    return firsts.join(variants, "anchor").select("anchor", "piece", "n", "variants", "first.*"), copies


def blocks(texts: DataFrame) -> DataFrame:
    """Cut pieces into blocks of ``BLOCK`` starts, counted from the anchor so that equal strings fall into like blocks."""
    block = F.col("block") * BLOCK
    first, last = F.greatest(F.lit(0), F.col("ahead") - block - BLOCK + 1), F.least(F.col("n") - 1, F.col("ahead") - block)
    part = lambda start, size: F.substring("text", (start + 1).cast("int"), size.cast("int"))
    cut = texts.select("*", F.explode(F.sequence(F.floor((F.col("ahead") - F.col("n") + 1) / BLOCK), F.floor(F.col("ahead") / BLOCK))).alias("block"))
    return cut.select(F.xxhash64("anchor", "block", part(F.col("ahead") - block, F.lit(SPAN - BLOCK + 1))).alias("anchor"), "doc",
                      (F.col("start") + first).alias("start"), (last - first + 1).alias("n"), part(first, last - first + SPAN).alias("text")
                      ).withColumn("piece", F.xxhash64("text"))


def repeated_runs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc``, ``start``, ``n``: all starts of ``docs`` (``doc``, ``text``) whose string starts earlier, as runs."""
    every = materialize(spark, find_pieces(docs), "repeat_all_pieces")
    # Written, so that the join may split the pieces of a frequent anchor over several tasks.
    again = materialize(spark, every.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor"),
                        "repeat_anchors")
    firsts, copies = first_pieces(spark, materialize(spark, every.join(again, "anchor"), "repeat_pieces"), "ahead")
    wanted = materialize(spark, firsts.groupBy("doc").agg(F.collect_list(F.struct("anchor", "variants", "start", "n", "ahead")).alias("wanted")),
                         "repeat_variants")
    texts = materialize(spark, docs.join(wanted, "doc").select("doc", "text", F.explode("wanted").alias("p")).select(
        "doc", "p.*", F.substring("text", (F.col("p.start") + 1).cast("int"), (F.col("p.n") + (SPAN - 1)).cast("int")).alias("text")), "repeat_texts")

    frequent = F.col("variants") > SHARD_PIECES
    cut, block_copies = first_pieces(spark, materialize(spark, blocks(texts.where(frequent)), "repeat_blocks"), "text")
    shards = F.ceil(F.col("variants") / SHARD_PIECES)
    shared = cut.select("anchor", F.pmod("piece", shards).alias("shard"), shards.alias("shards"), "doc", "start", "text")
    alone = texts.where(~frequent).select("anchor", F.lit(0).cast("long").alias("shard"), F.lit(1).cast("long").alias("shards"), "doc", "start", "text")
    found = materialize(spark, sort_shards(
        alone.union(shared).repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")), "repeat_shards")
    within = found.where("anchor is null").select(F.inline(F.arrays_zip("doc", "start", "n")))
    return copies.union(block_copies).union(within).union(merge_shards(found.where("anchor is not null")))


def remove_repeats(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``removed`` (runs of removed bytes) and ``kept`` (the other bytes) of every row of ``docs``.

    Removed is each byte covered by ``SPAN`` bytes that also start earlier: in a document of
    smaller id (null is the smallest) or earlier in the same one.  Null texts count as empty.  Rows
    with one id count as one document: equal ones are cut alike, and of different ones each is
    cut where any of them is.
    """
    keyed = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    runs = repeated_runs(spark, keyed.select("doc", "text"))
    runs = materialize(spark, runs.groupBy("doc").agg(F.collect_list(F.struct("start", "n")).alias("runs")), "repeat_runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                spans: list[list[int]] = []
                for start, end in sorted((r["start"], min(r["start"] + r["n"] + SPAN - 1, len(text))) for r in runs or ()):
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    elif start < end:
                        spans.append([start, end])
                edges = [0, *chain.from_iterable(spans), len(text)]
                rows.append({"doc_id": doc_id, "n_bytes": len(text), "removed": [{"start": a, "end": b} for a, b in spans],
                             "kept": b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()),
                        ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])
    return (keyed.join(runs, "doc", "left").select(F.col("doc_id").cast("long"), "text", "runs")
            .mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a checksum of the rest."""
    cut = remove_repeats(spark, read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
