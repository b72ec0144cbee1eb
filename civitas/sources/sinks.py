"""Report sinks: one folder of JSON lines per result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_json_lines(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write one JSON object per result row as text part files under ``path``.

    Refuses an existing folder unless ``overwrite`` is set, so a report is
    never silently replaced.  Nulls are kept as explicit ``null`` fields.
    """
    lines = df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value"))
    lines.write.mode("overwrite" if overwrite else "errorifexists").text(path)
    return path
