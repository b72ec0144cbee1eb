"""Periodic runs against a direct search over every period."""

from __future__ import annotations

import random

from civitas.llm import periodic_runs as P


def direct(w):
    n, out = len(w), []
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and w[j] == w[j + q]:
                j += 1
            if j - i + q >= max(12, 2 * q) and not any(q % p == 0 and a <= i and j + q <= b for a, b, p in out):
                out.append((i, j + q, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_random_words():
    draw = random.Random(3)
    for _ in range(3000):
        n = draw.randint(0, 100)
        words = [b"%d" % draw.randrange(draw.choice([1, 2, 3, 5, 30])) for _ in range(n)]
        for _ in range(draw.randint(0, 3) if n else 0):  # loops inside loops
            start, end = draw.randrange(n), draw.randint(0, n)
            period = draw.randint(1, max(1, (n - start) // 2))
            words = [w if not start <= i < end else words[start + (i - start) % period] for i, w in enumerate(words)]
        assert P.find_runs(words) == direct(words), words


def test_long_texts():
    """Texts too long for a direct search, with runs that are known."""
    assert P.find_runs([b"a"] * 200_000) == [(0, 200_000, 1)]
    assert P.find_runs([b"%d" % (i % 30_000) for i in range(90_000)]) == [(0, 90_000, 30_000)]
    assert P.find_runs([b"%d" % i for i in range(50_000)]) == []


def test_rows(spark):
    """Nulls, empty and repeated rows, other white space, and columns named like the results."""
    loop = "x y z " * 5
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n", "c"), (4, f"start {loop}end", "d"), (4, f"start {loop}end", "d"), (None, loop, "e"),
            (5, "one word " * 12, "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in P.periodic_runs(docs).collect()), key=str)
    assert got == sorted([(1, [], ""), (2, [], ""), (3, [], ""), (4, [(1, 15, 3)], "start x y z end"), (4, [(1, 15, 3)], "start x y z end"),
                          (None, [(0, 15, 3)], "x y z"), (5, [(0, 12, 1)], "one word")], key=str)
    digests = {r.doc_id: r for r in P.run_digests(P.periodic_runs(docs)).collect()}
    assert digests[4][1:6] == (1, 1, 15, 3, 5000) and digests[1][1:6] == (0, None, None, None, None)
    assert P.periodic_runs(docs.limit(0)).count() == 0
