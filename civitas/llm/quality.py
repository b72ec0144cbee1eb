"""Text quality by histogram gradient-boosted trees over document statistics.

Statistics of a text (shares of kinds of characters, word and line shapes,
repetition) are put into quantile bins; trees of fixed depth are grown level by
level on the logistic loss from histograms of gradients.  All trees lie in three
flat arrays, so a batch of documents walks down all of them at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import materialize, read_table

#: Labelled documents to learn from at most, about.
SAMPLE_LABELS = 10_000
TREES, DEPTH, BINS, RATE, SHRINK, LEAST_WEIGHT = 80, 4, 64, 0.15, 1.0, 2.0
#: Byte kinds whose shares are statistics; each byte belongs to the first that names it.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?'\"()-",
         b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~", bytes(range(128, 256)))
STATISTICS = len(KINDS) + 10
KIND_OF = np.stack([np.isin(np.arange(256), np.frombuffer(kind, np.uint8)) for kind in KINDS]).T.astype(np.float64)


def statistics(text: bytes) -> list[float]:
    """The statistics of one text; all are 0 for an empty one."""
    if not text:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    shares = counts[counts > 0] / len(text)
    words, lines = text.split(), text.split(b"\n")
    seen = Counter(words)
    n = max(1, len(words))
    ends = Counter(w[-1] for w in words)
    return [*(counts @ KIND_OF / len(text)), math.log(len(text)), math.log(n), len(text) / n, len(seen) / n,
            max(seen.values(), default=0) / n, len(set(lines)) / len(lines), math.log(len(text) / len(lines)),
            -float(shares @ np.log(shares)), sum(c for b, c in ends.items() if b < 65) / n, sum(map(bytes.isupper, seen)) / n]


@dataclass
class Trees:
    """Boosted trees of equal depth: split feature and bound per inner node, value per leaf (first axis: tree)."""

    feature: np.ndarray
    bound: np.ndarray
    value: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        tree, row = np.arange(len(self.feature))[None], np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.feature)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.bound[tree, node])
        raw = self.start + self.value[tree, node - (2 ** DEPTH - 1)].sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def grow(x: np.ndarray, y: np.ndarray, trees: int = TREES) -> Trees:
    """Fit trees to the rows of ``x`` with labels ``y`` (0 or 1)."""
    start = math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    inner = 2 ** DEPTH - 1
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), start)
    if not 0 < y.sum() < len(y):
        return out
    features = x.shape[1]
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    # Bin b holds what lies above edge b - 1 and not above edge b.
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1) + np.arange(features) * BINS
    raw = np.full(len(y), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        slope, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (features * BINS) + binned).ravel()
            g, h = (np.bincount(cell, np.repeat(v, features), width * features * BINS)
                    .reshape(width, features, BINS).cumsum(axis=2) for v in (slope, weight))
            all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
            gain = g ** 2 / (h + SHRINK) + (all_g - g) ** 2 / (all_h - h + SHRINK) - all_g ** 2 / (all_h + SHRINK)
            gain[(h < LEAST_WEIGHT) | (all_h - h < LEAST_WEIGHT)] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, cut in enumerate(best):
                feature, at = divmod(int(cut), BINS)
                if gain[k, feature, at] > 1e-9 and at < len(edges[feature]):
                    out.feature[t, first + k], out.bound[t, first + k] = feature, edges[feature][at]
            node = 2 * node + 1 + (x[np.arange(len(y)), out.feature[t, node]] > out.bound[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, weight, inner + 1)
        out.value[t] = RATE * g / (h + SHRINK)
        raw += out.value[t][leaf]
    return out


def learn_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, most: int = SAMPLE_LABELS) -> Trees:
    """Fit trees to about ``most`` labelled documents, chosen by a hash of their id."""
    known = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, most / max(1, known.count()))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    # Written first, so that Spark knows the sample is small and sends it to the texts, not the texts to it.
    sample = materialize(spark, known.where(draw < share).dropDuplicates(["doc_id"]), "quality_sample")
    rows = with_statistics(docs.join(sample, "doc_id").select("text", "quality", "doc_id"), ("quality", "doc_id")).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["statistics"]))
    x = np.array([r["statistics"] for r in rows]).reshape(len(rows), STATISTICS)
    return grow(x, np.array([r["quality"] for r in rows], np.float64))


def with_statistics(docs: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` and ``statistics`` (array of double) of each ``text``."""
    measure = F.pandas_udf(lambda texts: texts.map(lambda t: statistics(t or b"")), "array<double>")
    return docs.select(*keep, measure(F.col("text").cast("binary")).alias("statistics"))


def score_quality(docs: DataFrame, trees: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; null texts count as empty."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([statistics(t or b"") for t in batch.column("text").to_pylist()]).reshape(batch.num_rows, STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(trees.scores(x))], ["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scored, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of the documents not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    trees = learn_quality(spark, docs, read_table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id"))))
    return score_quality(docs, trees).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
