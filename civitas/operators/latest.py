"""Latest-version merge: keep one row per key, the one with the greatest order value.

This is the upsert rule of the current-state tables: a newer version replaces
an older one, an older version arriving late changes nothing, and exact repeats
collapse.  Written as a grouped ``max_by`` so the partial aggregate runs before
the shuffle: repeated versions of one key collapse map-side, and a hot key
sends at most one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: str, where=None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` (optionally among rows passing ``where``).

    Rows sharing the keys and ``order`` must be identical; any one is kept.
    Output columns and their order match the input.
    """
    cols = df.columns
    src = df if where is None else df.filter(where)
    rest = [c for c in cols if c not in keys]
    packed = (
        src.groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), F.col(order)).alias("_row"))
    )
    return packed.select(*[F.col(k) for k in keys], *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*cols)
