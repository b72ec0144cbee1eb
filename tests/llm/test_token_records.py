"""Token files: exact round trip against the tokenizer itself, damage detection, odd rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from civitas.llm import token_records as T

# Invented texts with odd white space, control characters and marks.
TEXTS = ["Plain words, don't split 42 times.", None, "", " \n\t ", "café CAFÉ ÜBER straße", "a\x1cb\x1d c\x01d \x01 e",
         "x y z　w", "<|endoftext|> tail", "word " * 3000, "Plain words, don't split 42 times."]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], T.TOKENIZER_FILE)


def test_encoder_agrees_with_tokenizer(tokenizer):
    plain = Tokenizer.from_file(tokenizer)
    texts = [t or "" for t in TEXTS]
    for got, text in zip(T.WordEncoder(tokenizer).encode(texts), texts):
        assert got.tolist() == plain.encode(text, add_special_tokens=False).ids, text[:40]


def test_accented_words_and_signs(tokenizer, monkeypatch):
    """Words of Latin letters with any signs after them are encoded from their pieces, each piece once."""
    plain, encoder = Tokenizer.from_file(tokenizer), T.WordEncoder(tokenizer)
    letters = [chr(c) for c in range(0x41, 0x100) if chr(c).isalpha()]
    signs = [chr(c) for c in range(0x21, 0x7F) if not chr(c).isalnum()]
    words = [f"{a}n{b}" for a in letters for b in "aÉß"] + [f"Être{a}{b}" for a in signs for b in signs]
    for got, word in zip(encoder.encode(words), words):
        assert got.tolist() == plain.encode(word, add_special_tokens=False).ids, word
    monkeypatch.setattr(encoder, "ids", lambda *texts: np.zeros(0, encoder.type) if not texts else pytest.fail(texts[0]))
    assert [len(ids) > 0 for ids in encoder.encode(["Größe&&& señor, ÉTÉ", "größe señor été***"])] == [True, True]


def test_files_hold_every_document_in_order(spark, tokenizer):
    rows = [(i * 7 % 10, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, "same id")]
    plain, start = Tokenizer.from_file(tokenizer), 0
    got = T.encode_documents(spark, spark.createDataFrame(rows, "doc_id long, text string")).orderBy("start").collect()
    assert len(got) == len(rows)
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_damage_is_found():
    data = bytearray(T.frame(b"abc") + T.frame(b""))
    assert [bytes(p) for _, _, p in T.unframe(bytes(data))] == [b"abc", b""]
    for at in (0, 9):
        broken = bytearray(data)
        broken[at] ^= 1
        with pytest.raises(ValueError):
            list(T.unframe(bytes(broken)))


def test_empty_table(spark):
    assert T.encode_documents(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_files_ascend_by_number(spark):
    names = [f"file:/a/part-1/part-{n:05d}-3f-c000.txt" for n in (99_999, 100_000, 7)]
    files = spark.createDataFrame([(n,) for n in names], "file string")
    assert [r.file for r in files.orderBy(T.part_number(files.file)).collect()] == [names[2], names[0], names[1]]
