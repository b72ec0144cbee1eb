"""Indicator expressions for incident records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six offence categories counted as violent (exact, case-sensitive names).
VIOLENT_CATEGORIES = ("ASSAULT", "BATTERY", "CRIM SEXUAL ASSAULT", "DOMESTIC VIOLENCE", "HOMICIDE", "KIDNAPPING")


def text_flag(col: Column, true_value: str = "true") -> Column:
    """1 when ``col`` equals ``true_value`` exactly (case-sensitive), else 0; null gives 0."""
    return F.when(col == F.lit(true_value), F.lit(1)).otherwise(F.lit(0))


def category_flag(col: Column, members=VIOLENT_CATEGORIES) -> Column:
    """1 when ``col`` is exactly one of ``members``, else 0; null gives 0."""
    return F.when(col.isin(*members), F.lit(1)).otherwise(F.lit(0))
