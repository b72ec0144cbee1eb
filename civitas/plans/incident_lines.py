"""Jobs over the raw incident export lines: typed parsing with quarantine, and the arrest reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import export_timestamp, leading_date, month_text, weekday_monday0
from civitas.functions.flags import text_flag
from civitas.operators.aggregates import rate_by, share_by
from civitas.session import fresh_dir
from civitas.sources.lines import csv_fields, drop_header, field
from civitas.sources.sinks import write_json_lines
from civitas.sources.tables import materialize, read_table, write_table

N_FIELDS = 22
REPORT_SCHEMA = "report string, grp string, value double"


def parsed(lines: DataFrame, header: DataFrame | None = None) -> DataFrame:
    """Each non-header, non-blank line with its typed fields and the first failed check (null when valid).

    ``header`` (a one-row ``_header`` frame) defaults to the first line of ``lines``.
    """
    body = drop_header(lines, header=header).filter(F.col("line").rlike(r"\S"))
    f = body.select("line_id", csv_fields(F.col("line")).alias("f"))
    id_text = field(F.col("f"), 0)
    ts = export_timestamp(field(F.col("f"), 2))
    reason = F.when(F.size("f") != N_FIELDS, F.lit("field_count")) \
        .when(~F.coalesce(id_text.rlike(r"^-?[0-9]+\z"), F.lit(False)) | id_text.try_cast("long").isNull(),
              F.lit("bad_id")) \
        .when(ts.isNull(), F.lit("bad_date"))
    beat = field(F.col("f"), 10)
    return f.select(
        "line_id",
        id_text.try_cast("long").alias("incident_id"),
        ts.alias("occurred_at"),
        field(F.col("f"), 5).alias("primary_type"),
        (F.coalesce(field(F.col("f"), 8) == "true", F.lit(False))).alias("arrest"),
        F.when(beat != "", beat).alias("beat"),
        reason.alias("reason"),
    )


def valid_records(p: DataFrame) -> DataFrame:
    return p.filter(F.col("reason").isNull()).drop("reason")


def quarantined(p: DataFrame) -> DataFrame:
    return p.filter(F.col("reason").isNotNull()).select("line_id", "reason")


def parse_incident_lines(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Parse export lines into typed records; write valid records and quarantined lines as tables.

    Returns the valid records as read back from their table.
    """
    out_dir = out_dir or fresh_dir(spark, "incident_lines")
    lines = read_table(spark, base, "incident_lines").select("line_id", "line")
    p = parsed(lines)
    records = write_table(valid_records(p), f"{out_dir}/records")
    write_table(quarantined(p), f"{out_dir}/quarantine")
    return spark.read.parquet(records)


def incident_line_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Export lines rejected by parsing, with the first failed check (field_count, bad_id, bad_date).

    Written as a table and returned from it, for fixing the export at its source.
    """
    out_dir = out_dir or fresh_dir(spark, "incident_line_quarantine")
    lines = read_table(spark, base, "incident_lines").select("line_id", "line")
    return spark.read.parquet(write_table(quarantined(parsed(lines)), f"{out_dir}/quarantine"))


def line_facts(lines: DataFrame) -> DataFrame:
    """Every non-header line as one incident: arrest flag, crime 1, month text and weekday (null when undated)."""
    body = drop_header(lines)
    f = body.select(csv_fields(F.col("line")).alias("f"))
    day = leading_date(field(F.col("f"), 2))
    return f.select(text_flag(field(F.col("f"), 8)).alias("arrest"), F.lit(1).alias("crime"),
                    month_text(day).alias("month"), weekday_monday0(day).cast("string").alias("day"))


def reports(facts: DataFrame) -> dict[str, DataFrame]:
    return {
        "arrest_rate_by_month": rate_by(facts, ["month"], "arrest", "crime", "value").withColumnRenamed("month", "grp"),
        "arrest_share_by_month": share_by(facts, ["month"], "arrest", "value").withColumnRenamed("month", "grp"),
        "arrest_share_by_weekday": share_by(facts, ["day"], "arrest", "value").withColumnRenamed("day", "grp"),
    }


def incident_reports(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Arrest rate by month and arrest shares by month and weekday from raw lines.

    Each report is written as its own folder of JSON lines under ``out_dir``
    (an existing folder is refused, never overwritten); the result is the
    three reports read back from those folders.
    """
    out_dir = out_dir or fresh_dir(spark, "incident_reports")
    facts = line_facts(read_table(spark, base, "incident_lines").select("line_id", "line"))
    # The lines are parsed once; all reports add up this table of one row per month and weekday.
    counts = materialize(spark, facts.groupBy("month", "day").agg(F.sum("arrest").alias("arrest"), F.sum("crime").alias("crime")),
                         "incident_line_counts")
    out = None
    for name, df in reports(counts).items():
        path = write_json_lines(df.select("grp", "value"), f"{out_dir}/{name}")
        back = spark.read.schema("grp string, value double").json(path) \
            .select(F.lit(name).alias("report"), "grp", "value")
        out = back if out is None else out.unionByName(back)
    return out
