"""Raw export lines: header removal and CSV field splitting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field after its comma: quoted up to the closing quote or, without one, the end of the line; else up to the next comma.
# Possessive loops never step back, so the time grows with the line's length only.
_FIELD = r',("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'


def read_lines(spark, path: str, drop_header_lines: bool = False) -> DataFrame:
    """Text files as (line_id, line) rows; ``line_id`` increases with file and line order.

    With ``drop_header_lines`` every line equal to the first line is dropped.
    """
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line"))
    return drop_header(lines) if drop_header_lines else lines


def first_line(lines: DataFrame, line: str = "line", order: str = "line_id") -> DataFrame:
    """One-row frame with the first line by ``order`` as ``_header`` (no row for no lines).

    Finds the least ``order`` first, so that only the files that may hold it are read for their text.
    """
    least = lines.agg(F.min(order)).first()[0]
    return lines.filter(F.col(order) == F.lit(least)).select(F.col(line).alias("_header")).limit(1)


def header_text(header: DataFrame) -> str | None:
    """The header line held by a one-row ``_header`` frame (None when there are no lines).

    One short string is fetched once per job and then used as a literal, so
    the filter on it reaches the file scan and the header is not recomputed
    for every write of the parsed lines.
    """
    row = header.first()
    return None if row is None else row["_header"]


def drop_header(lines: DataFrame, line: str = "line", order: str = "line_id", header: DataFrame | None = None) -> DataFrame:
    """Drop every line equal to the header (by default the first line by ``order``), repeats included."""
    text = header_text(first_line(lines, line, order) if header is None else header)
    if text is None:
        return lines
    return lines.filter(F.col(line) != F.lit(text))


def csv_fields(line: Column) -> Column:
    """The line's CSV fields: split on commas outside quotes, quotes removed, ``""`` read as ``"``.

    A quote that is never closed reaches to the end of the line.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"')).otherwise(f))


def split_fields(df: DataFrame, col: str, positions: dict[str, int], sep: str = ",") -> DataFrame:
    """Plain split on ``sep`` (quotes not honoured) with fields named by position; short rows give nulls."""
    parts = F.split(F.col(col), sep, -1)
    return df.select("*", *[F.try_element_at(parts, F.lit(i + 1)).alias(name) for name, i in positions.items()])


def field(fields: Column, i: int) -> Column:
    """Field ``i`` (from 0), null when the line is shorter."""
    return F.try_element_at(fields, F.lit(i + 1))
