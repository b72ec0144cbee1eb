"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in both directions and gives every position a
probability per language; a document's probabilities are the mean over all its
bytes.  It is trained in numpy by backpropagation through time on a bounded
sample of labelled rows.  Texts are cut into windows that start with an empty
state, so that long and short documents fill the same large batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import read_table

UNKNOWN = "und"
#: Labelled documents to learn from, for each language, and characters read of each.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 2000
HIDDEN, WINDOW, BATCH_WINDOWS = 8, 128, 2048
#: Texts read at once, so that a task holds few copies of them.
BATCH_TEXTS = 1024
TRAIN_STEPS, TRAIN_WINDOWS, TRAIN_BYTES, RATE = 300, 128, 48, 0.02


@dataclass
class ByteNetwork:
    """Weights of both directions (first axis): by byte, recurrent, and to the languages."""

    languages: list[str]
    inputs: np.ndarray   # (2, 3 * hidden, 256): update gate, reset gate, candidate
    hidden: np.ndarray   # (2, 3 * hidden, hidden)
    output: np.ndarray   # (2, languages, hidden)
    bias: np.ndarray     # (languages, 1)


def forward(net: ByteNetwork, data: np.ndarray) -> dict[str, np.ndarray]:
    """States and gates of both directions for ``data`` (bytes x windows), as training needs them."""
    size, (steps, width) = net.hidden.shape[2], data.shape
    both = np.stack([data, data[::-1]], axis=1)
    state = np.zeros((steps + 1, 2, size, width), np.float32)
    gates = np.empty((steps, 2, 2 * size, width), np.float32)
    candidate, recurrent = np.empty((2, steps, 2, size, width), np.float32)
    for t in range(steps):
        seen = np.stack([net.inputs[0][:, both[t, 0]], net.inputs[1][:, both[t, 1]]])
        past = net.hidden @ state[t]
        gates[t] = 0.5 + 0.5 * np.tanh(0.5 * (seen[:, :2 * size] + past[:, :2 * size]))
        recurrent[t] = past[:, 2 * size:]
        candidate[t] = np.tanh(seen[:, 2 * size:] + gates[t, :, size:] * recurrent[t])
        update = gates[t, :, :size]
        state[t + 1] = candidate[t] + update * (state[t] - candidate[t])
    return {"both": both, "state": state, "gates": gates, "candidate": candidate, "recurrent": recurrent}


def gradients(net: ByteNetwork, data: np.ndarray, label: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean loss over all positions and the gradient of each weight, by backpropagation through time."""
    run, size, (steps, width) = forward(net, data), net.hidden.shape[2], data.shape
    state = run["state"]
    logits = net.output[0] @ state[1:, 0] + (net.output[1] @ state[1:, 1])[::-1] + net.bias
    chance = np.exp(logits - logits.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    loss = -np.log(chance[:, label, np.arange(width)] + 1e-9).mean()
    error = chance
    error[:, label, np.arange(width)] -= 1
    error /= steps * width
    errors = np.stack([error, error[::-1]], axis=1)
    d_output = np.einsum("tdkn,tdhn->dkh", errors, state[1:], optimize=True)
    d_hidden = np.zeros_like(net.hidden)
    d_seen = np.empty((steps, 2, 3 * size, width), np.float32)
    carry = np.zeros((2, size, width), np.float32)
    back = net.hidden.transpose(0, 2, 1)
    for t in reversed(range(steps)):
        update, reset = run["gates"][t, :, :size], run["gates"][t, :, size:]
        candidate, recurrent = run["candidate"][t], run["recurrent"][t]
        d_state = carry + net.output.transpose(0, 2, 1) @ errors[t]
        d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
        d_seen[t, :, :size] = d_state * (state[t] - candidate) * update * (1 - update)
        d_seen[t, :, size:2 * size] = d_candidate * recurrent * reset * (1 - reset)
        d_seen[t, :, 2 * size:] = d_candidate
        d_past = d_seen[t].copy()
        d_past[:, 2 * size:] *= reset
        d_hidden += d_past @ state[t].transpose(0, 2, 1)
        carry = d_state * update + back @ d_past
    d_inputs = np.zeros_like(net.inputs)
    for way in range(2):
        rows = d_seen[:, way].transpose(1, 0, 2).reshape(3 * size, -1)
        which = run["both"][:, way].ravel()
        for unit in range(3 * size):
            d_inputs[way, unit] = np.bincount(which, rows[unit], 256)
    return float(loss), [d_inputs, d_hidden, d_output, error.sum(axis=(0, 2))[:, None]]


def train(texts: list[bytes], labels: list[str], steps: int = TRAIN_STEPS, seed: int = 7) -> ByteNetwork:
    """Fit the network to labelled texts, drawing languages equally often and windows at random places."""
    languages = sorted(set(labels))
    draw = np.random.default_rng(seed)
    size = HIDDEN
    net = ByteNetwork(languages, draw.normal(0, 0.3, (2, 3 * size, 256)).astype(np.float32),
                      draw.normal(0, 0.3, (2, 3 * size, size)).astype(np.float32),
                      np.zeros((2, len(languages), size), np.float32), np.zeros((len(languages), 1), np.float32))
    if len(languages) < 2:
        return net
    of = [[np.frombuffer(t, np.uint8) for t, own in zip(texts, labels) if own == language] for language in languages]
    weights = [net.inputs, net.hidden, net.output, net.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        label = draw.integers(0, len(languages), TRAIN_WINDOWS)
        data = np.full((TRAIN_BYTES, TRAIN_WINDOWS), ord(" "), np.uint8)
        for n, k in enumerate(label):
            text = of[k][draw.integers(len(of[k]))]
            at = draw.integers(max(1, len(text) - TRAIN_BYTES + 1))
            piece = text[at:at + TRAIN_BYTES]
            data[:len(piece), n] = piece
        _, slopes = gradients(net, data, label)
        rate = RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weight, slope, (mean, square) in zip(weights, slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return net


def window_chances(net: ByteNetwork, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum over positions of each language's probability, per window of ``data`` (bytes x windows).

    Windows are sorted by falling length; past the end of a window its state is no longer read.
    """
    size, (steps, width), kinds = net.hidden.shape[2], data.shape, len(net.languages)
    active = np.searchsorted(-lengths, -np.arange(steps))  # windows longer than t
    logits = np.zeros((steps, kinds, width), np.float32)
    # Gates are 0.5 + 0.5 * tanh(x / 2); the halves go into the weights.
    halve = np.repeat([0.5, 0.5, 1.0], size).astype(np.float32)[:, None]
    seen, past = np.empty((2, 3 * size, width), np.float32)
    for way in range(2):
        inputs, hidden, output = net.inputs[way] * halve, net.hidden[way] * halve, net.output[way]
        state = np.zeros((size, width), np.float32)
        columns = np.arange(width)
        for t in range(steps):
            n = active[t]
            if not n:
                break
            at = np.full(n, t) if way == 0 else lengths[:n] - 1 - t
            x, p, h = seen[:, :n], past[:, :n], state[:, :n]
            np.take(inputs, data[t, :n] if way == 0 else data[at, columns[:n]], axis=1, out=x, mode="clip")
            np.matmul(hidden, h, out=p)
            gates = p[:2 * size]
            gates += x[:2 * size]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = p[2 * size:]
            candidate *= gates[size:]
            candidate += x[2 * size:]
            np.tanh(candidate, out=candidate)
            h -= candidate
            h *= gates[:size]
            h += candidate
            if way == 0:
                logits[t, :, :n] = output @ h
            else:
                logits[at, :, columns[:n]] += (output @ h).T
    logits += net.bias
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=1, keepdims=True)
    logits *= (np.arange(steps)[:, None] < lengths)[:, None]
    return logits.sum(axis=0).T


def text_chances(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """Mean probability of each language over all bytes of each text (rows of zeros for empty texts)."""
    sizes = np.array([len(t) for t in texts], np.int64)
    out = np.zeros((len(texts), len(net.languages)))
    windows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(texts)), windows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    lengths = np.minimum(WINDOW, sizes[owner] - nth * WINDOW)
    starts = np.repeat(np.cumsum(sizes) - sizes, windows) + nth * WINDOW
    every = np.frombuffer(b"".join(texts) + bytes(WINDOW), np.uint8)
    order = np.argsort(-lengths, kind="stable")
    for part in (order[i:i + BATCH_WINDOWS] for i in range(0, len(order), BATCH_WINDOWS)):
        data = np.ascontiguousarray(every[starts[part][None] + np.arange(WINDOW)[:, None]])
        np.add.at(out, owner[part], window_chances(net, data, lengths[part]))
    return out / np.maximum(sizes, 1)[:, None]


def labelled_sample(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """``lang`` and ``text`` (its first ``SAMPLE_CHARS``): about so many different texts of each ``lang`` value.

    Texts are chosen by their hash.  Copies count once, so that they neither fill the sample nor make it longer.
    """
    known = labelled.where("lang is not null and text <> ''").select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"))
    texts = known.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()
    if not texts:
        return known
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / float(1 << 20)
    share = F.create_map(*[F.lit(x) for r in texts for x in (r["lang"], min(1.0, docs_per_language / r["n"]))])
    return known.where(draw < F.element_at(share, F.col("lang"))).distinct()


def learn_languages(labelled: DataFrame, docs_per_language: int = SAMPLE_DOCS) -> ByteNetwork:
    """Train on about ``docs_per_language`` different texts of each ``lang`` value.

    The rows that reach the driver are bounded by the number of languages, not by the table.
    """
    rows = labelled_sample(labelled, docs_per_language).collect()
    rows.sort(key=lambda r: (r["lang"], r["text"]))
    return train([r["text"].encode() for r in rows], [r["lang"] for r in rows])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike("\\p{L}"), F.lit(False))


def predict_languages(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the predicted language's mean probability.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd
        if not net.languages:
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
        parts = [texts.iloc[at:at + BATCH_TEXTS] for at in range(0, max(1, len(texts)), BATCH_TEXTS)]
        chances = np.concatenate([text_chances(net, [t or b"" for t in part]) for part in parts])
        return pd.DataFrame({"lang_pred": np.array(net.languages, object)[chances.argmax(axis=1)],
                             "score": np.clip(chances.max(axis=1), 0, 1)})

    readable = has_letter(F.col("text"))
    return (docs.withColumns({"_readable": readable, "_found": predict(F.when(readable, F.col("text").cast("binary")))})
            .withColumns({"lang_pred": F.when(F.col("_readable"), F.col("_found.lang_pred")).otherwise(UNKNOWN),
                          "score": F.when(F.col("_readable"), F.col("_found.score")).otherwise(0.0)})
            .drop("_readable", "_found"))


def held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that the model never learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labels of the documents not held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    net = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, net).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
