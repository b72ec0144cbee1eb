"""Repeated passages against a direct search of every 100-byte string."""

from __future__ import annotations

import os
import random

import numpy as np

from civitas.llm import repeats as R


def expected(rows):
    """Kept bytes per row, by looking up every string in a dictionary of first places."""
    first, out = {}, {}
    docs = sorted((i if i is not None else -(1 << 63), (t or "").encode()) for i, t in rows)
    for doc, text in docs:
        for at in range(len(text) - R.SPAN + 1):
            first.setdefault(text[at:at + R.SPAN], (doc, at))
    for doc, text in docs:
        gone = bytearray(len(text))
        for at in range(len(text) - R.SPAN + 1):
            if first[text[at:at + R.SPAN]] < (doc, at):
                gone[at:at + R.SPAN] = b"\x01" * R.SPAN
        out[doc] = bytes(b for b, g in zip(text, gone) if not g)
    return out


def corpus(seed):
    """Made-up texts that share passages of all lengths around the limit, with runs, copies and edits."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    shared = [" ".join(word() for _ in range(n)) for n in (18, 24, 25, 60, 200)]
    rows = []
    for i in range(60):
        parts = [draw.choice(shared) if draw.random() < 0.5 else " ".join(word() for _ in range(draw.randint(1, 60)))
                 for _ in range(draw.randint(0, 5))]
        rows.append((i * 3 % 61 - 5, " ".join(parts)))
    copy = rows[4][1] + shared[4]
    return rows + [(100, "a" * 500), (101, "ab" * 300), (102, "a" * 120), (103, None), (104, ""), (105, copy),
                   (106, copy[:90] + "X" + copy[91:]), (107, "x" * 99), (None, shared[3]), (108, copy)]


def check(spark, rows):
    got = {r.doc_id if r.doc_id is not None else -(1 << 63): bytes(r.kept)
           for r in R.remove_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == expected(rows)


def test_agrees_with_direct_search(spark):
    check(spark, corpus(1))


def test_spread_anchors(spark, monkeypatch):
    monkeypatch.setattr(R, "SHARD_PIECES", 2)
    check(spark, corpus(2))


def test_common_line(spark, monkeypatch):
    """A line in every document, each time between other words, is cut into blocks."""
    monkeypatch.setattr(R, "SHARD_PIECES", 20)
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(5))
    line = " ".join(word() for _ in range(30))
    check(spark, [(i, " ".join([*(word() for _ in range(20)), line, *(word() for _ in range(20))])) for i in range(300)])


def test_suffix_order_and_common_prefixes():
    draw = random.Random(5)
    for text in (b"", b"a", b"\0" * 40, b"ab" * 50, bytes(draw.choice(b"\0ab") for _ in range(3000)), b"\0a\0\0a\0\0"):
        order, rank = R.suffix_array(np.frombuffer(text, np.uint8))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        assert rank[order].tolist() == list(range(len(text)))
        shared = R.common_prefixes(np.frombuffer(text, np.uint8), order, rank, 30, lanes=7)
        pairs = zip(order[1:], order)
        assert shared.tolist() == [0] * min(1, len(text)) + [len(os.path.commonprefix([text[a:], text[b:]])[:30]) for a, b in pairs]


def test_merge_by_binary_search():
    strings = lambda *s: np.array(s, "S100")
    one = strings(b"b", b"d"), np.array([[1, 5], [2, 0]])
    other = strings(b"a", b"b", b"d", b"e"), np.array([[9, 1], [1, 4], [3, 7], [0, 0]])
    (merged, places), later = R.merge_sorted(one, other)
    assert merged.tolist() == [b"a", b"b", b"d", b"e"] and places.tolist() == [[9, 1], [1, 4], [2, 0], [0, 0]]
    assert later.tolist() == [[1, 5], [3, 7]]


def test_empty_table(spark):
    assert R.remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_shared_beginnings():
    """Made-up variants of one passage that go on differently after 128 to 160 shared bytes, sorted in one batch."""
    draw = random.Random(3)
    letters = lambda n: bytes(draw.choice(b"ab") for _ in range(n))
    passage = letters(160)
    texts = [letters(draw.randint(0, 20)) + passage[:draw.randint(128, 160)] + letters(500) for _ in range(150)]
    first = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - R.SPAN + 1):
            first.setdefault(text[at:at + R.SPAN], (i, at))
    numbers = np.arange(len(texts))
    piece, place, later = R.repeated_starts(texts, numbers, 0 * numbers)
    assert sum(map(len, texts)) > 8 * 4096 and len(piece) == sum(len(t) - R.SPAN + 1 for t in texts)
    assert [first[texts[i][at:at + R.SPAN]] != (i, at) for i, at in zip(piece, place)] == later.tolist()
