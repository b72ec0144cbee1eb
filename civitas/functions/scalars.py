"""Scalar subqueries: the values of a one-row aggregate as columns of another DataFrame.

Totals, corpus sizes, global column statistics and export headers are
one-row results used by every row of a large table.  As a scalar subquery the
one-row side is computed once, ahead of the query that uses it, and enters it
as a constant: no join, no broadcast exchange, and the large side keeps its
partitioning and whole-stage code generation.  Spark merges the fields into a
single subquery and fails the query if the side ever holds more than one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_columns(one_row: DataFrame, names: Sequence[str] | None = None) -> list[Column]:
    """One column per field of the single row of ``one_row`` (null when it has no row)."""
    row = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return [row[c].alias(c) for c in (names or one_row.columns)]


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the fields of the one-row frame added to every row."""
    return df.select("*", *scalar_columns(one_row))
