"""Token ids in length-delimited binary files with checksums and an offset index.

A record is, all little-endian::

    length  uint32   bytes of the payload
    check   uint32   masked CRC-32 of the four length bytes
    payload          uint8 flags (1: has an id, 2: ids take 4 bytes), int64 document id, token ids
    check   uint32   masked CRC-32 of the payload
    end     0x0A

Ids take two bytes where the vocabulary allows.  Files are written in ascending
document order; the index, one row per record with its file, offset and length,
lets a loader read any record by itself for shuffled training.
"""

from __future__ import annotations

import codecs
import os
import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.session import fresh_dir
from civitas.sources.tables import materialize, read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FILE_TEXT_BYTES = 16 << 20
HAS_ID, WIDE = 1, 2
HEAD, WORD = "<Bq", "<I"
#: Stands between words that are encoded together; words that contain it are encoded alone.
MARK = "\x01"
CACHED_WORDS = 400_000
JOINED_WORDS = 200
#: Texts whose words are held at once.
SPLIT_TEXTS = 512
#: Letters that lower-case one by one and join no mark, then signs that the tokenizer takes as one piece.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
#: The character that stands for each byte in byte-level vocabularies: itself if it can be seen, else one from 256 on.
BYTE_LETTERS = "".join(chr(b if b in _SHOWN else 256 + b - sum(c < b for c in _SHOWN)) for b in range(256))
CONTROLS = "\x1c\x1d\x1e\x1f"
WHITE_SPACE = re.compile(r"[^\S\x1c-\x1f]+")


def masked(crc: int) -> int:
    """A CRC rotated right by 15 bits plus a constant, so that a CRC of data holding CRCs stays sound."""
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """The record that holds ``payload``."""
    length = struct.pack(WORD, len(payload))
    return b"".join((length, struct.pack(WORD, masked(zlib.crc32(length))), payload, struct.pack(WORD, masked(zlib.crc32(payload))), b"\n"))


def unframe(data: bytes) -> Iterator[tuple[int, int, memoryview]]:
    """(offset, record length, payload) of each record; raises ValueError where a checksum fails."""
    view, at = memoryview(data), 0
    while at < len(view):
        size, check = struct.unpack_from("<II", view, at)
        if masked(zlib.crc32(view[at:at + 4])) != check:
            raise ValueError(f"damaged record length at byte {at}")
        payload = view[at + 8:at + 8 + size]
        if len(payload) < size or masked(zlib.crc32(payload)) != struct.unpack_from(WORD, view, at + 8 + size)[0]:
            raise ValueError(f"damaged record at byte {at}")
        yield at, size + 13, payload
        at += size + 13


def words_of(text: str) -> list[str]:
    """Runs of anything but white space; four control characters that ``str.split`` also drops are kept."""
    if any(c in text for c in CONTROLS):
        return [w for w in WHITE_SPACE.split(text) if w]
    return text.split()


class Places(dict):
    """Numbers words from 0 in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        return place


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases them and treats words and signs one by one.

    Each distinct word is encoded once and its ids are kept for later texts, up to a
    bound on the number of words kept.  So are those of the letters and the signs of a
    word, which it shares with others.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        (self.mark,) = self.ids(MARK)
        self.forget()

    def forget(self) -> None:
        self.slots, self.units = Places(), {"": b""}
        self.pool = np.zeros(0, self.type)
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def ids(self, *texts: str) -> np.ndarray:
        """Ids of all ``texts``, one after the other."""
        return np.concatenate([np.zeros(0, self.type), *(
            np.array(e.ids, self.type) for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False))])

    def unit(self, text: str) -> bytes:
        """Ids of a text that the tokenizer would neither clean nor cut."""
        ids = self.units.get(text)
        if ids is None:
            letters, _ = codecs.charmap_decode(text.encode(), "strict", BYTE_LETTERS)
            ids = self.units[text] = np.array([token.id for token in self.tokenizer.model.tokenize(letters)], self.type).tobytes()
        return ids

    def whole(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word after all of the tokenizer's steps, many words at a time with a mark after each."""
        joined = [w for w in words if MARK not in w]
        ids = self.ids(*("".join(f"{w} {MARK} " for w in joined[i:i + JOINED_WORDS]) for i in range(0, len(joined), JOINED_WORDS)))
        ends = np.flatnonzero(ids == self.mark)
        if len(ends) != len(joined):
            raise ValueError("the tokenizer does not treat words one by one")
        data, size = ids.tobytes(), self.type.itemsize
        places = zip((np.r_[0, ends[:-1] + 1] * size).tolist(), (ends * size).tolist())
        for word in words:
            if MARK in word:
                yield self.ids(word).tobytes()
            else:
                start, end = next(places)
                yield data[start:end]

    def learn(self, words: list[str]) -> None:
        """Encode ``words``, the next in ``slots``, and keep their ids."""
        # Words of plain letters, with or without signs after them, need none of the tokenizer's text cleaning.
        plain = [*map(PLAIN_WORD.fullmatch, words)]
        others = self.whole([w for w, m in zip(words, plain) if not m])
        parts = [self.unit(m[1].lower()) + self.unit(m[2]) if m else next(others) for m in plain]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // self.type.itemsize
        self.starts = np.concatenate([self.starts, len(self.pool) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.pool = np.concatenate([self.pool, np.frombuffer(b"".join(parts), self.type)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.slots) > CACHED_WORDS:
            self.forget()
        find, out = self.slots.__getitem__, []
        found = [np.fromiter(map(find, words), np.int64, len(words)) for words in map(words_of, texts)]
        new = [*islice(self.slots, len(self.starts), None)]
        if new:
            self.learn(new)
        for slots in found:
            lengths = self.lengths[slots]
            ends = np.cumsum(lengths)
            at = np.repeat(self.starts[slots] - ends + lengths, lengths)
            out.append(self.pool[at + np.arange(len(at))])
        return out


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_records(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID,
                  file_text_bytes: int = FILE_TEXT_BYTES) -> None:
    """Write the token ids of ``docs`` (``doc_id``, ``text``) to record files below ``path``.

    Files ascend by document id, null ids first; rows with equal ids follow each other
    by text.  A null text gives the end id alone.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        end = np.array([end_id], encoder.type)
        flags = WIDE if encoder.type.itemsize == 4 else 0
        for batch in (whole.slice(at, SPLIT_TEXTS) for whole in batches for at in range(0, whole.num_rows, SPLIT_TEXTS)):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            rows = [frame(struct.pack(HEAD, flags | (HAS_ID if i is not None else 0), i or 0) + ids.tobytes() + end.tobytes())[:-1]
                    for i, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange(max(1, -(-total // file_text_bytes)), "doc_id").sortWithinPartitions("doc_id", "text"))
    # The text writer puts out the bytes as they are, and a line end after each: the last byte of the frame.
    (ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("compression", "none").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """What each record holds, in its place: ``file``, ``offset``, ``length``, ``doc_id``, ``n_tokens``,
    ``ids_crc32`` (of the ids as little-endian uint32) and ``before`` (ids of the records before it in its file)."""
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows, before = [], 0
                for offset, length, payload in unframe(content.as_buffer()):
                    flags, doc_id = struct.unpack_from(HEAD, payload)
                    ids = np.frombuffer(payload[struct.calcsize(HEAD):], "<u4" if flags & WIDE else "<u2")
                    rows.append((offset, length, doc_id if flags & HAS_ID else None, len(ids),
                                 zlib.crc32(ids.astype("<u4")), before))
                    before += len(ids)
                if rows:
                    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                    yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(rows)), *columns],
                                                     ["file", "offset", "length", "doc_id", "n_tokens", "ids_crc32", "before"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(parsed, "file string, offset long, length long, doc_id long, n_tokens long, ids_crc32 long, before long")


def part_number(file: Column) -> Column:
    """The number in ``part-00012-...``; names alone would put part 100000 before part 99999."""
    return F.regexp_extract(file, r"part-(\d+)[^/]*$", 1).cast("long")


def write_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the records below ``path`` once and write their index, with each record's place among all ids."""
    index = materialize(spark, read_records(spark, path), "token_index")
    # One row per file; the part numbers in their names ascend as their documents do.
    totals = index.groupBy("file").agg(F.sum("n_tokens").alias("ids"))
    earlier = Window.orderBy(part_number(F.col("file"))).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("file_start"))
    return index.join(starts, "file").withColumn("start", F.col("file_start") + F.col("before")).drop("file_start", "before")


def encode_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode ``docs`` into record files in the shared folder and return the index read back from them."""
    path = fresh_dir(spark, "token_records")
    write_records(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return write_index(spark, path)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place, count and checksum of every document's token ids, from the files written."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_documents(spark, docs).select("doc_id", "start", "n_tokens", "ids_crc32")
