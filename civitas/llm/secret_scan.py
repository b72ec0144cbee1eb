"""Find secrets: known patterns, and strings that pass as random in a battery of tests.

Long unbroken strings are read in the smallest alphabet that holds them (digits,
hexadecimal, letters, base 32, base 64 ...).  Under the hypothesis that each
character is drawn evenly from that alphabet, three tests give p-values: evenness of
the counts (chi-squared), runs above and below the middle, and correlation of
neighbours.  Ordinary words and identifiers fail them.  How small a p-value must be
to dismiss a string is set for each class of lengths by the Benjamini-Hochberg rule over the whole
corpus, so that few of the dismissed strings are in truth random.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.sources.tables import materialize, read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
KINDS = ("assign", "access", "hex", "random")
ALPHABETS = ("0123456789", "0123456789abcdef", "0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
             "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_")
RANKS = [{c: i for i, c in enumerate(alphabet)} for alphabet in ALPHABETS]
#: Share of truly random strings among the dismissed ones; upper ends of the length classes; p-value classes per power of ten.
FALSE_SHARE, LENGTH_ENDS, STEPS, LEAST_POWER = 0.05, (24, 32, 48, 96), 10, 30
#: Strings that could hold less than this (length times bits per character) are too short to judge.
LEAST_BITS = 104
SCANNED = ("doc_id long, n_assign long, n_access long, n_hex long, base string, "
           "candidates array<struct<start: int, end: int, p: double>>")


def two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(text: str) -> float:
    """Combined p-value of the three tests for even, independent characters of the inferred alphabet.

    0 for strings that are too short to judge.
    """
    text = text.rstrip("=")
    ranks = next(r for r in RANKS if r.keys() >= set(text))
    codes, n, k = [ranks[c] for c in text], len(text), len(ranks)
    if n * math.log2(k) < LEAST_BITS:
        return 0.0
    counts = [0] * k
    for code in codes:
        counts[code] += 1
    spread = sum(c * c for c in counts) * k / n - n
    # The cube root of a chi-squared value over its degrees of freedom is nearly normal.
    near = 2 / (9 * (k - 1))
    even = math.erfc(((spread / (k - 1)) ** (1 / 3) - (1 - near)) / math.sqrt(2 * near)) / 2
    high = [2 * code >= k for code in codes]
    up, down = sum(high), n - sum(high)
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    mean = 1 + 2 * up * down / n
    scale = (mean - 1) * (mean - 2) / (n - 1)
    runs_p = two_sided((runs - mean) / math.sqrt(scale)) if scale > 0 else 0.5 ** (n - 1)
    centre = sum(codes) / n
    square = sum((c - centre) ** 2 for c in codes)
    serial = sum((a - centre) * (b - centre) for a, b in zip(codes, codes[1:])) / square if square else 1.0
    # Fisher's sum of logarithms is chi-squared with six degrees of freedom.
    half = -sum(math.log(max(p, 1e-300)) for p in (even, runs_p, two_sided(serial * math.sqrt(n))))
    return math.exp(-half) * (1 + half + half * half / 2)


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each match of the fixed patterns, in order."""
    found = []
    lower = text.lower() if text.isascii() else text.casefold()
    if any(word in lower for word in ASSIGN_WORDS):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)])


def scan(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, float]]]:
    """Known secrets, and (start, end, p-value) of the long strings that lie outside them."""
    known = known_secrets(text)
    long = [(m.start(), m.end()) for m in LONG.finditer(text)]
    return known, [(a, b, randomness(text[a:b])) for a, b in long if not any(s < b and a < e for s, _, e in known)]


def scan_documents(docs: DataFrame) -> DataFrame:
    """Known secrets and candidates of every row of ``docs``."""
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                known, others = scan(text or "")
                kinds = [kind for _, kind, _ in known]
                rows.append({"doc_id": doc_id, "n_assign": kinds.count(0), "n_access": kinds.count(1), "n_hex": kinds.count(2),
                             "base": ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in known),
                             "candidates": [{"start": a, "end": b, "p": p} for a, b, p in others]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)
    schema = pa.schema([("doc_id", pa.int64()), *((f"n_{kind}", pa.int64()) for kind in KINDS[:3]), ("base", pa.string()),
                        ("candidates", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("p", pa.float64())])))])
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scanned, SCANNED)


def length_class(candidate: Column) -> Column:
    length = candidate["end"] - candidate["start"]
    return sum((length > end).cast("int") for end in LENGTH_ENDS)


def dismissal_bounds(scanned: DataFrame, false_share: float = FALSE_SHARE) -> list[float]:
    """Per length class, the p-value up to which a string is dismissed as not random.

    Reads a histogram with a fixed number of cells, counted over the whole corpus.
    """
    one = scanned.select(F.explode_outer("candidates").alias("c")).where("c is not null")
    power = F.least(F.floor(-F.log10(F.greatest("c.p", F.lit(1e-300))) * STEPS), F.lit(LEAST_POWER * STEPS)).cast("int")
    cells = one.groupBy(length_class(F.col("c")).alias("length"), power.alias("power")).count().collect()
    bounds = []
    for length in range(len(LENGTH_ENDS) + 1):
        own = sorted((-r["power"], r["count"]) for r in cells if r["length"] == length)
        total, below, bound = sum(n for _, n in own), 0, 0.0
        for power, n in own:
            below += n
            upper = 10 ** (power / STEPS)  # of the cell
            if upper * total <= false_share * below:
                bound = upper
        bounds.append(bound)
    return bounds


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, counts and checksum of the known patterns, and ``spans`` of all secrets as kind:start:end.

    Places are in code points, the end excluded.  Null texts count as empty.
    """
    scanned = materialize(spark, scan_documents(docs), "secret_candidates")
    bounds = F.array(*[F.lit(b) for b in dismissal_bounds(scanned)])
    random = F.filter("candidates", lambda c: c["p"] > F.get(bounds, length_class(c)))
    known = F.transform(F.filter(F.split("base", ","), lambda s: s != ""),
                        lambda s: F.struct(F.split(s, ":")[1].cast("int").alias("start"), F.array_position(
                            F.array(*map(F.lit, KINDS)), F.split(s, ":")[0]).cast("int").alias("kind"), s.alias("span")))
    added = F.transform(random, lambda c: F.struct(c["start"].alias("start"), F.lit(len(KINDS)).alias("kind"),
                                                   F.concat_ws(":", F.lit("random"), c["start"], c["end"]).alias("span")))
    spans = F.transform(F.array_sort(F.concat(known, added)), lambda s: s["span"])
    return scanned.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"),
                          F.array_join(spans, ",").alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document."""
    return find_secrets(spark, read_table(spark, sf_dir, "documents").select("doc_id", "text"))
