"""Monthly incident counts per offence type as regular series, with seasonality and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.functions.dates import leading_date
from civitas.operators import series as S
from civitas.operators import smoothing as SM
from civitas.operators import smoothing_search as SE
from civitas.plans.incidents import CURRENT_INCIDENTS_SQL, current_versions
from civitas.plans.routes import MULTIPLICATIVE_CONSTANTS, _hw_fit_select, _holt_winters_sql, _seasonality_choice_sql
from civitas.sources.tables import materialize, read_table
from civitas.functions.scalars import with_scalars

PERIOD = 12


def type_key(col):
    """Offence type as a series key: surrounding white space removed, letters upper-cased."""
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def monthly_counts(current: DataFrame) -> DataFrame:
    """Gap-free monthly counts per type: series_id, month, t, y (0 for months without incidents).

    Each series runs from its first month to the latest month of any valid
    date in the table.
    """
    dated = current.select(type_key(F.col("primary_type")).alias("series_id"),
                           F.trunc(leading_date(F.col("date_text")), "month").alias("month")) \
        .filter(F.col("month").isNotNull())
    counts = dated.groupBy("series_id", "month").agg(F.count(F.lit(1)).alias("n"))
    end = counts.agg(F.max("month").alias("_end"))
    bounds = with_scalars(counts.groupBy("series_id").agg(F.min("month").alias("_first")), end)
    cal = bounds.select("series_id", F.posexplode(F.sequence("_first", "_end", F.expr("INTERVAL 1 MONTH"))).alias("_pos", "month"))
    out = cal.join(counts, ["series_id", "month"], "left")
    return out.select("series_id", "month", (F.col("_pos") + 1).cast("int").alias("t"),
                      F.coalesce(F.col("n").cast("double"), F.lit(0.0)).alias("y"))


def _counts(spark: SparkSession, base: str) -> DataFrame:
    cur = current_versions(read_table(spark, base, "incidents"), ["date_text", "primary_type"])
    return monthly_counts(cur)


def _shifted(spark: SparkSession, base: str) -> DataFrame:
    """Counts plus one, so no month is zero and multiplicative models apply."""
    return _counts(spark, base).select("series_id", "t", (F.col("y") + 1).alias("y"))


def incident_monthly_counts(spark: SparkSession, base: str) -> DataFrame:
    """Monthly counts of current incidents per type as gap-free regular series."""
    return _counts(spark, base)


def incident_seasonality_choice(spark: SparkSession, base: str) -> DataFrame:
    """Additive or multiplicative seasonality for each type's monthly counts (plus one)."""
    s = _shifted(spark, base)
    fit = S.decomposition_fit(S.decompose(s, "additive", PERIOD), S.decompose(s, "multiplicative", PERIOD))
    return S.seasonality_choice(fit).select("series_id", "kind", "mse", "is_best")


def incident_type_forecast(spark: SparkSession, base: str, k: int = 12) -> DataFrame:
    """Next ``k`` months per type from a multiplicative Holt-Winters fit with searched constants."""
    s = materialize(spark, _shifted(spark, base), "incident_monthly_series")
    consts = SE.search_constants(s, ["multiplicative"], PERIOD)
    return SM.forecast_with_bounds(s, consts, k, PERIOD).select("series_id", "h", "fit")


def unusual_incident_months(spark: SparkSession, base: str) -> DataFrame:
    """Months with more or fewer incidents of a type than trend and season led one to expect.

    The bounds hold 95% of a normal distribution around the one-step fit.  All
    figures are numbers of incidents; ``unusual`` is ``high``, ``low`` or null.
    """
    counts = materialize(spark, _counts(spark, base), "incident_monthly_counts")
    fitted = SM.fit(counts.withColumn("y", F.col("y") + 1), "multiplicative", *MULTIPLICATIVE_CONSTANTS, PERIOD)
    width = SM.Z95 * F.stddev_samp(F.col("y") - F.col("yhat")).over(Window.partitionBy("series_id"))
    bounds = fitted.select("series_id", "t", *((F.col(c) - 1).alias(c) for c in ("y", "yhat")), width.alias("width"))
    lwr, upr = F.col("yhat") - F.col("width"), F.col("yhat") + F.col("width")
    return bounds.join(counts.select("series_id", "t", "month"), ["series_id", "t"]).select(
        "series_id", "month", "y", "yhat", lwr.alias("lwr"), upr.alias("upr"),
        F.when(F.col("y") > upr, "high").when(F.col("y") < lwr, "low").alias("unusual"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

INCIDENT_MONTHLY_COUNTS_SQL = f"""
WITH c AS ({CURRENT_INCIDENTS_SQL}),
d AS (
  SELECT upper(regexp_replace(primary_type, '^\\s+|\\s+$', '', 'g')) AS series_id,
         date_trunc('month', CASE WHEN regexp_matches(date_text, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(substr(date_text, 1, 10), '%m/%d/%Y') AS DATE) END) AS month
  FROM c
),
n AS (SELECT series_id, CAST(month AS DATE) AS month, count(*) AS n FROM d WHERE month IS NOT NULL GROUP BY 1, 2),
b AS (SELECT series_id, min(month) AS lo, (SELECT max(month) FROM n) AS hi FROM n GROUP BY series_id),
cal AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT cal.series_id, cal.month,
       CAST(row_number() OVER (PARTITION BY cal.series_id ORDER BY cal.month) AS INTEGER) AS t,
       CAST(coalesce(n.n, 0) AS DOUBLE) AS y
FROM cal LEFT JOIN n ON cal.series_id = n.series_id AND cal.month = n.month
"""

INCIDENT_SEASONALITY_CHOICE_SQL = _seasonality_choice_sql(
    f"SELECT series_id, t, y + 1 AS y FROM ({INCIDENT_MONTHLY_COUNTS_SQL})")

UNUSUAL_INCIDENT_MONTHS_SQL = f"""
WITH c AS ({INCIDENT_MONTHLY_COUNTS_SQL}),
f AS ({_holt_winters_sql("multiplicative", *MULTIPLICATIVE_CONSTANTS, f"SELECT series_id, t, y + 1 AS y FROM ({INCIDENT_MONTHLY_COUNTS_SQL})")
       + _hw_fit_select()}),
b AS (SELECT series_id, t, y, yhat, 1.959964 * stddev_samp(y - yhat) OVER (PARTITION BY series_id) AS width FROM f)
SELECT b.series_id, c.month, b.y - 1 AS y, b.yhat - 1 AS yhat, b.yhat - b.width - 1 AS lwr, b.yhat + b.width - 1 AS upr,
       CASE WHEN b.y > b.yhat + b.width THEN 'high' WHEN b.y < b.yhat - b.width THEN 'low' END AS unusual
FROM b JOIN c ON c.series_id = b.series_id AND c.t = b.t
"""
