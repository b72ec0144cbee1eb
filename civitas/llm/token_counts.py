"""Count the tokens of texts without keeping them: lengths of pre-tokens come from two tables.

A byte-level tokenizer first cuts a text into pre-tokens (words with their leading
space, numbers, signs, white space) and encodes each by itself, so a text's token
count is the sum over its pre-tokens.  The lengths of frequent ones, drawn from a
bounded sample of texts, travel to every task in one small hash table.  Those
outside it are encoded where they occur and kept in the Python worker's own
table for later texts.  Both tables only save work: the counts are the tokenizer's own.
No pre-token of the corpus is shuffled.
"""

from __future__ import annotations

import os
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
LIMIT = 512
#: How byte-level BPE cuts texts: contractions, letters, numbers, signs, white space.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SAMPLED_TEXTS, FREQUENT = 4096, 1 << 16
#: A worker's own table is emptied when it holds so many pre-tokens.
CACHED = 400_000


@lru_cache(maxsize=1)
def new_letters() -> frozenset[str]:
    """Letters and digits of recent Unicode versions, which a tokenizer may still take for signs."""
    letters = regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    return frozenset(c for c in letters if unicodedata.category(c) == "Cn")


class PreTokens(dict):
    """Lengths, in tokens, of the pre-tokens met by this Python worker."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def __missing__(self, piece: str) -> int:
        parts = self.tokenizer.pre_tokenizer.pre_tokenize_str(piece)
        length = self[piece] = sum(len(self.tokenizer.model.tokenize(part)) for part, _ in parts)
        return length

    def cut(self, text: str) -> list[str]:
        """Pre-tokens of a text without special tokens."""
        return PRE_TOKEN.findall(text)

    def count(self, text: str, frequent: dict[str, int]) -> int:
        """Tokens of ``text``; a special token's string counts as that token."""
        if not text.isascii() and not new_letters().isdisjoint(text):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self) > CACHED:
            self.clear()
        parts = self.special.split(text)
        total, known = len(parts) - 1, frequent.get
        for part in parts:
            for piece in self.cut(part):
                total += known(piece) or self[piece]
        return total


@lru_cache(maxsize=1)
def pre_tokens(path: str) -> PreTokens:
    return PreTokens(path)


def frequent_lengths(docs: DataFrame, tokenizer: str, texts: int = SAMPLED_TEXTS, most: int = FREQUENT) -> dict[str, int]:
    """Lengths of the ``most`` frequent pre-tokens in about ``texts`` rows, drawn by hash."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found = pre_tokens(tokenizer), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for part in table.special.split(text):
                    found.update(table.cut(part))
        top = found.most_common(most)
        yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64()),
                                          pa.array([table[p] for p, _ in top], pa.int64())], ["piece", "n", "length"])

    share = -(-docs.count() // texts) or 1
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(share)) == 0).select(F.col("text").cast("string")).where("text is not null")
    pieces = drawn.mapInArrow(counted, "piece string, n long, length long").groupBy("piece").agg(
        F.sum("n").alias("n"), F.max("length").alias("length"))
    return {r.piece: r.length for r in pieces.orderBy(F.desc("n"), "piece").limit(most).collect()}


def count_tokens(docs: DataFrame, tokenizer: str, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row of ``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole ``text``.

    A null text counts as empty: no bytes, no tokens.  Rows with equal or null ids
    are counted one by one; columns outside ``keep`` are not returned.
    """
    frequent = frequent_lengths(docs, tokenizer)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pre_tokens(tokenizer)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            columns = [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([table.count(t, frequent) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, range(len(keep))), *columns], names)

    kept = docs.select(*keep)
    names = [*keep, "n_bytes", "n_tokens"]
    schema = kept.schema.add("n_bytes", "long").add("n_tokens", "long")
    return docs.select(*keep, F.col("text").cast("string").alias("text")).mapInArrow(counted, schema)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(read_table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer)
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
