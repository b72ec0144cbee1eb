"""Operators on documents against direct calculations over small made-up tables with odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from civitas.llm import decontaminate, language, mixing, phrases, quality, secret_scan, sharding, simhash

DOCS = "doc_id long, text string, source string"


def made_up(seed=1, n=120):
    """Texts of invented words with exact copies, copies with one word changed, nulls, blanks and one long text."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abdeiklnorstu") for _ in range(draw.randint(2, 8))) for _ in range(400)]
    texts = [" ".join(draw.choice(vocabulary) for _ in range(draw.randint(1, 150))) for _ in range(n)]
    texts += texts[:10] + [None, "", "  \n", "One", "one TWO", " ".join(texts)]
    for text in texts[20:30]:
        words = text.split()
        for _ in range(6):
            words[draw.randrange(len(words))] = draw.choice(vocabulary)
            texts.append(" ".join(words))
    return [(i * 5 % 997, t, draw.choice(["a", "b", "Z", None, "a"])) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_shards(spark, docs, empty):
    rows = sharding.assign_shards(docs.withColumn("shard", docs.text)).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.size == len((r.text or "").encode()) + 1
        assert r.grown_shard in (r.shard, sharding.SHARDS)
    assert len(rows) == docs.count() and set(slots) <= set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(empty).count() == 0


def test_jump_hash_moves_only_to_new_shards():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    before = sharding.jump_hash(keys, 1)
    for n in range(2, 40):
        after = sharding.jump_hash(keys, n)
        assert set(after[after != before]) <= {n - 1}
        assert abs((after == n - 1).mean() - 1 / n) < 0.02
        before = after


def targets(sizes, weights=mixing.WEIGHTS, share=mixing.SHARE, most=mixing.MOST_COPIES):
    """Shares by weight, cut at the bound and shared again until none is above."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    total, full = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        got = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        above = {s for s in open_ if got[s] > most * sizes[s]}
        if not above:
            return got | {s: most * sizes[s] for s in full}
        full |= above


def test_mix(spark, docs, empty):
    sized = mixing.mix_sources(spark, mixing.with_mix_columns(docs)).collect()
    sizes, taken, largest = Counter(), Counter(), Counter()
    for r in sized:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        largest[r.source] = max(largest[r.source], r.size)
    want = targets(sizes)
    for r in sized:
        assert r.target == pytest.approx(want[r.source]) and r.source_size == sizes[r.source]
    assert all(abs(taken[s] - want[s]) <= largest[s] for s in sizes)
    mixed = Counter((r.doc_id, r.text) for r in mixing.mixed_documents(spark, docs).collect())
    assert mixed == Counter({(r.doc_id, r.text): r.copies for r in sized if r.copies})
    assert mixing.mix_sources(spark, mixing.with_mix_columns(empty)).count() == 0


def simhash_of(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("paired", [simhash.PAIRED_KEY, 1])
def test_near_duplicates(spark, docs, empty, monkeypatch, paired):
    monkeypatch.setattr(simhash, "PAIRED_KEY", paired)
    rows = [(r.doc_id, simhash_of(r.text)) for r in docs.collect()]
    group = {i: i for i, _ in rows}
    for _ in rows:
        changed = False
        for i, a in rows:
            for j, b in rows:
                if (a ^ b).bit_count() <= 2 and group[i] > group[j]:
                    group[i], changed = group[j], True
        if not changed:
            break
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark, docs).collect()}
    assert got == {i: (f"{fp:016x}", group[i]) for i, fp in rows}
    assert simhash.near_duplicates(spark, empty).count() == 0


def test_fuzzy_keys_meet_within_two_bits():
    draw = random.Random(2)
    a = [draw.getrandbits(64) for _ in range(3000)]
    b = [x ^ (1 << draw.randrange(64)) ^ (draw.randrange(2) << draw.randrange(64)) for x in a]
    keys = [defaultdict(set), defaultdict(set)]
    for side, values in zip(keys, (a, b)):
        for row, key in zip(*simhash.fuzzy_keys(np.array(values, np.uint64).view(np.int64))):
            side[row].add(key)
    assert all(keys[0][i] & keys[1][i] for i in range(len(a)))


def test_benchmark_leaks(spark, docs, empty):
    texts = {r.doc_id: r.text for r in docs.collect()}
    passage = next(t for t in texts.values() if t and len(t.split()) > 60).split()[10:40]
    other = [f"new{i}word" for i in range(40)]
    changed = [w if i % 13 else "swapped" for i, w in enumerate(other)]
    more = [(2000, " ".join(["before"] * 5 + other + ["after"]), "a"), (2001, " ".join(changed).upper(), "a"),
            (2002, " ".join(other[:6]), "a"), (None, " ".join(other), "a")]
    benchmark = spark.createDataFrame([(1, " ".join(other)), (2, " ".join(passage)), (3, None), (4, "short one"), (5, " ".join(other))],
                                      "item_id long, text string")
    every = docs.union(spark.createDataFrame(more, DOCS))
    want = {(i, 2) for i, t in texts.items() if t and " ".join(passage) in t} | {(2000, 1), (2001, 1), (None, 1)}
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(spark, every, benchmark).collect()} == want
    clean = decontaminate.clean_documents(spark, every, benchmark)
    assert clean.columns == every.columns and clean.count() == every.count() - len(want)
    assert decontaminate.contaminated(spark, empty, benchmark).count() == 0


def test_any_three_replaced_words(spark):
    """A passage of 16 words is found whichever three of its words are replaced, and not with five replaced."""
    passage = [f"word{i}" for i in range(16)]
    def changed(places):
        return " ".join(["before", "it", *("other" if i in places else w for i, w in enumerate(passage)), "after", "it"])
    texts = [changed(places) for places in itertools.combinations(range(16), 3)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, changed((0, 3, 6, 9, 12)))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.contaminated(spark, docs, benchmark).collect()} == set(range(len(texts)))


def test_short_benchmark_items(spark):
    """Items of 10 to 15 words are found whichever fifth of their words is replaced, shorter ones where they occur unchanged."""
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in range(1, 16)}
    texts, want = [], set()
    for n, item in items.items():
        for places in itertools.combinations(range(n), n // 5 if n >= 10 else 0):
            want.add((len(texts), n))
            texts.append(" ".join(["before", "it", *("other" if i in places else w for i, w in enumerate(item)), "after"]))
    want |= {(len(texts) + n, n) for n in items}
    texts += ["", *(" ".join(item) for item in items.values())]
    texts += [" ".join(["other", *item[1:]]) for n, item in items.items() if n < 10]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "?"), *((n, " ".join(item)) for n, item in items.items())], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(spark, docs, benchmark).collect()} == want


def test_network_gradients():
    """Backpropagation through time against differences of the loss."""
    draw = np.random.default_rng(5)
    net = language.ByteNetwork(["x", "y"], *(draw.normal(0, 0.5, s).astype(np.float32) for s in
                                            [(2, 6, 256), (2, 6, 2), (2, 2, 2), (2, 1)]))
    data, label = draw.integers(97, 100, (7, 5)).astype(np.uint8), np.array([0, 1, 1, 0, 1])
    _, slopes = language.gradients(net, data, label)
    for weight, slope in zip((net.inputs, net.hidden, net.output, net.bias), slopes):
        for at in [tuple(i) for i in np.argwhere(np.abs(slope) > 1e-3)[:6]]:
            old, losses = weight[at], []
            for step in (0.01, -0.01):
                weight[at] = old + step
                losses.append(language.gradients(net, data, label)[0])
            weight[at] = old
            assert slope[at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.05, abs=2e-4)


def test_languages(spark, data_root, docs, empty):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.document_languages(spark, f"{data_root}/sf0.01").join(table.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in found if r.held_out]
    assert len(found) == table.count() and np.mean([r.lang == r.lang_pred for r in held]) > 0.98
    net = language.train([b"abc abd " * 9, b"xyz xyy " * 9], ["p", "q"], steps=30)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34"), (4, "xyz " * 50_000), (4, "abc abd abc")], "doc_id long, text string")
    got = [(r.lang_pred, 0 <= r.score <= 1) for r in language.predict_languages(odd, net).collect()]
    assert got == [("und", True)] * 3 + [("q", True), ("p", True)]
    unlabelled = language.learn_languages(empty.withColumn("lang", empty.text))
    assert {r.lang_pred for r in language.predict_languages(docs, unlabelled).collect()} == {"und"}


def test_language_sample_counts_copies_once(spark):
    """Made-up texts of one language, most rows being copies of a few of them."""
    rows = [("p", f"text {i}") for i in range(1000)] + [("p", f"text {i % 50}") for i in range(20_000)] + [("q", "other")] * 500
    sample = language.labelled_sample(spark.createDataFrame(rows, "lang string, text string"), 200).collect()
    assert len(sample) == len(set(sample)) and [r.text for r in sample if r.lang == "q"] == ["other"]
    assert 150 < sum(r.lang == "p" for r in sample) < 250


def test_quality(spark, data_root, docs, empty):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    for value in (0, 1):
        assert np.mean([r.predicted == value for r in held if r.quality == value]) > 0.95
    none = quality.learn_quality(spark, docs, labels.limit(0))
    assert {r.score for r in quality.score_quality(docs, none).collect()} == {0.5}
    assert quality.score_quality(empty, none).count() == 0


# Made-up credentials.
SECRETS = ['x password = "hunter22" y', "API_KEY:abcdef Token=abc", "see AKIA" + "Q" * 16 + " and AKIAQ", "f" * 24 + " " + "0" * 23,
           "é token: '" + "ab12" * 10 + "'", None, "", "secretſ passſword=abcdefgh", "passwd:=abcdefgh",
           "k " + "q7Zr9XbV2mLs8KdWc4Tn6HyJ0pGf3AeU", "thethethethethethethethethethe nothing"]


def test_secrets(spark):
    patterns = {"assign": r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"assign": 6, "access": 20, "hex": 24}
    rows = secret_scan.find_secrets(spark, spark.createDataFrame(list(enumerate(SECRETS)), "doc_id long, text string")).collect()
    for r in rows:
        spans = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, SECRETS[r.doc_id] or "")
                 if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
        base = [f"{list(patterns)[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        assert r.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in r.spans.split(",") if s and not s.startswith("random")] == base
        assert ("random" in r.spans) == (r.doc_id == 9)


def test_phrase_fingerprints(spark, docs, empty):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), reverse=True)
    got = {r.doc_id: r for r in phrases.fingerprint_documents(docs).collect()}
    prints = defaultdict(set)
    for (i, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        changed = text[:len(text) - len(text) // 3] + following[:len(text) // 3]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        prints[text].add(got[i].fingerprint)
        prints[changed].add(got[i].edited_fingerprint)
    assert len(got) == len(rows) and all(len(p) == 1 for p in prints.values())
    long = [r for r in got.values() if r.n_chars > 400 and r.doc_id < 600]  # further on, neighbours are copies
    assert np.mean([r.near_edited for r in long]) > 0.4 > 0.1 > np.mean([r.near_next for r in long])
    assert phrases.fingerprint_documents(empty).count() == 0
