"""Incident jobs: the current incident table, per-incident facts and arrest reports.

The incident export holds one row per record *version*; every report here runs
over the current version of each incident (the greatest ``updated_on``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import iso_week, leading_date, month_text, weekday_monday0, year_text
from civitas.functions.flags import category_flag, text_flag
from civitas.operators.aggregates import rate_by, share_by
from civitas.operators.latest import latest_by
from civitas.session import fresh_dir
from civitas.sources.tables import read_table, register_view, upsert_latest

INCIDENT_KEY = "incident_id"
INCIDENT_ORDER = "updated_on"


def current_versions(incidents: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """One row per incident: its latest version, limited to ``cols`` (all when None).

    Narrowing first keeps the parquet scan and the shuffle to the columns used.
    """
    if cols is not None:
        keep = [INCIDENT_KEY, INCIDENT_ORDER] + [c for c in cols if c not in (INCIDENT_KEY, INCIDENT_ORDER)]
        incidents = incidents.select(*keep)
    return latest_by(incidents, [INCIDENT_KEY], INCIDENT_ORDER)


def facts(current: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per incident: arrest flag, crime count 1, month, year, weekday (Monday 0) and ISO week.

    Date parts are null for a date text that does not start with a real
    zero-padded ``MM/dd/yyyy`` day.  Columns named in ``keep`` are carried along.
    """
    day = leading_date(F.col("date_text"))
    return current.select(
        *keep,
        F.col(INCIDENT_KEY),
        text_flag(F.col("arrest")).alias("arrest"),
        F.lit(1).alias("crime"),
        month_text(day).alias("month"),
        year_text(day).alias("year"),
        weekday_monday0(day).alias("day"),
        iso_week(day).alias("week"),
    )


def _facts_from(spark: SparkSession, base: str, extra: list[str] | None = None) -> DataFrame:
    cur = current_versions(read_table(spark, base, "incidents"), ["date_text", "arrest"] + (extra or []))
    return facts(cur, tuple(extra or ()))


# ---------------------------------------------------------------- jobs


def current_incidents(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the incident export into the current-incidents table and return the table.

    ``table_dir`` names an existing table to merge into; by default a new
    table is started under the checkpoint root.  Older versions never replace
    newer ones, so the export can be merged in any split into batches.
    """
    table_dir = table_dir or fresh_dir(spark, "current_incidents")
    incidents = read_table(spark, base, "incidents")
    return upsert_latest(spark, table_dir, incidents, [INCIDENT_KEY], INCIDENT_ORDER)


def incident_facts(spark: SparkSession, base: str) -> DataFrame:
    """One fact row per current incident."""
    return _facts_from(spark, base)


def arrest_rate_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Share of current incidents ending in arrest per calendar month, all years pooled."""
    return rate_by(_facts_from(spark, base), ["month"], "arrest", "crime")


def arrest_rate_yearly_change(spark: SparkSession, base: str) -> DataFrame:
    """Arrest rate of every month and its change against the same month a year earlier, by SQL over the facts."""
    register_view(_facts_from(spark, base), "crimes")
    return spark.sql(YEARLY_CHANGE_REPORT)


YEARLY_CHANGE_REPORT = """
WITH months AS (
  SELECT year, month, sum(crime) AS incidents, sum(arrest) AS arrests, sum(arrest) / CAST(sum(crime) AS DOUBLE) AS rate
  FROM crimes WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month)
SELECT now.year, now.month, CAST(now.incidents AS BIGINT) AS incidents, CAST(now.arrests AS BIGINT) AS arrests, now.rate,
       before.rate AS rate_before, now.rate - before.rate AS change
FROM months now LEFT JOIN months before
  ON now.month = before.month AND CAST(now.year AS INT) = CAST(before.year AS INT) + 1
"""


def arrest_share_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Each month's share of all arrests."""
    return share_by(_facts_from(spark, base), ["month"], "arrest")


def arrest_share_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    """Each weekday's share of all arrests (0 Monday .. 6 Sunday)."""
    return share_by(_facts_from(spark, base), ["day"], "arrest")


def arrest_rate_by_beat_year(spark: SparkSession, base: str) -> DataFrame:
    """Incidents, arrests and arrest rate per beat and occurrence year."""
    f = _facts_from(spark, base, ["beat"])
    return f.groupBy("beat", "year").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum("arrest").cast("long").alias("arrests"),
    ).withColumn("rate", F.col("arrests") / F.col("incidents"))


def violent_share_by_beat(spark: SparkSession, base: str) -> DataFrame:
    """Per beat, the number and share of current incidents in the violent categories."""
    cur = current_versions(read_table(spark, base, "incidents"), ["beat", "primary_type"])
    return cur.groupBy("beat").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.sum(category_flag(F.col("primary_type"))).cast("long").alias("flagged"),
    ).withColumn("share", F.col("flagged") / F.col("incidents"))


def incident_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """One row per current incident and failed check (bad_date, bad_arrest, no_beat)."""
    cur = current_versions(read_table(spark, base, "incidents"), ["date_text", "arrest", "beat"])
    checks = F.array(
        F.when(leading_date(F.col("date_text")).isNull(), F.lit("bad_date")),
        F.when(~F.coalesce(F.col("arrest").isin("true", "false"), F.lit(False)), F.lit("bad_arrest")),
        F.when(~F.coalesce(F.col("beat").rlike(r"^[0-9]{4}\z"), F.lit(False)), F.lit("no_beat")),
    )
    return cur.select(INCIDENT_KEY, F.explode(F.filter(checks, lambda p: p.isNotNull())).alias("problem"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CURRENT_INCIDENTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY updated_on DESC) AS rn FROM incidents
) WHERE rn = 1
"""

INCIDENT_FACTS_SQL = f"""
WITH cur AS ({CURRENT_INCIDENTS_SQL}),
d AS (
  SELECT *, CASE WHEN regexp_matches(date_text, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                 THEN CAST(try_strptime(substr(date_text, 1, 10), '%m/%d/%Y') AS DATE) END AS d
  FROM cur
)
SELECT incident_id,
       CAST(CASE WHEN arrest = 'true' THEN 1 ELSE 0 END AS INTEGER) AS arrest,
       CAST(1 AS INTEGER) AS crime,
       strftime(d, '%m') AS month,
       strftime(d, '%Y') AS year,
       CAST(isodow(d) - 1 AS INTEGER) AS day,
       CAST(week(d) AS INTEGER) AS week
FROM d
"""

ARREST_RATE_BY_MONTH_SQL = f"""
WITH f AS ({INCIDENT_FACTS_SQL})
SELECT month, CAST(sum(arrest) AS DOUBLE) / CAST(sum(crime) AS DOUBLE) AS rate FROM f GROUP BY month
"""

ARREST_SHARE_BY_MONTH_SQL = f"""
WITH f AS ({INCIDENT_FACTS_SQL}),
g AS (SELECT month, CAST(sum(arrest) AS DOUBLE) AS a FROM f GROUP BY month)
SELECT month, CASE WHEN (SELECT sum(a) FROM g) <> 0 THEN a / (SELECT sum(a) FROM g) END AS share FROM g
"""

ARREST_SHARE_BY_WEEKDAY_SQL = f"""
WITH f AS ({INCIDENT_FACTS_SQL}),
g AS (SELECT day, CAST(sum(arrest) AS DOUBLE) AS a FROM f GROUP BY day)
SELECT day, CASE WHEN (SELECT sum(a) FROM g) <> 0 THEN a / (SELECT sum(a) FROM g) END AS share FROM g
"""

ARREST_RATE_BY_BEAT_YEAR_SQL = f"""
WITH f AS ({INCIDENT_FACTS_SQL}),
b AS (SELECT incident_id, beat FROM ({CURRENT_INCIDENTS_SQL}))
SELECT beat, year, count(*) AS incidents, CAST(sum(arrest) AS BIGINT) AS arrests,
       CAST(sum(arrest) AS DOUBLE) / count(*) AS rate
FROM f JOIN b USING (incident_id) GROUP BY beat, year
"""

VIOLENT_SHARE_BY_BEAT_SQL = f"""
WITH c AS ({CURRENT_INCIDENTS_SQL})
SELECT beat, count(*) AS incidents,
       CAST(sum(CASE WHEN primary_type IN ('ASSAULT', 'BATTERY', 'CRIM SEXUAL ASSAULT', 'DOMESTIC VIOLENCE',
                                           'HOMICIDE', 'KIDNAPPING') THEN 1 ELSE 0 END) AS BIGINT) AS flagged,
       CAST(sum(CASE WHEN primary_type IN ('ASSAULT', 'BATTERY', 'CRIM SEXUAL ASSAULT', 'DOMESTIC VIOLENCE',
                                           'HOMICIDE', 'KIDNAPPING') THEN 1 ELSE 0 END) AS DOUBLE) / count(*) AS share
FROM c GROUP BY beat
"""

INCIDENT_QUARANTINE_SQL = f"""
WITH c AS ({CURRENT_INCIDENTS_SQL})
SELECT incident_id, 'bad_date' AS problem FROM c
 WHERE NOT coalesce(regexp_matches(date_text, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                    AND try_strptime(substr(date_text, 1, 10), '%m/%d/%Y') IS NOT NULL, false)
UNION ALL
SELECT incident_id, 'bad_arrest' FROM c WHERE NOT coalesce(arrest IN ('true', 'false'), false)
UNION ALL
SELECT incident_id, 'no_beat' FROM c WHERE NOT coalesce(regexp_matches(beat, '^[0-9]{{4}}$'), false)
"""
