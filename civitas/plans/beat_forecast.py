"""Per-beat incident forecast: weekly panel, global standardization, per-beat trend fits.

The pipeline counts current incidents per patrol beat and ISO week of one
calendar year, standardizes the panel with statistics over all of it, fits
each beat's other and flagged counts on the week through the origin using
weeks up to 20, and predicts the total at week 21 (or week 20 when a beat has
no week 21).  Every beat is fitted in the same grouped aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitas.functions.dates import iso_week, leading_date, year_text
from civitas.functions.flags import category_flag
from civitas.operators.aggregates import column_stats
from civitas.operators.regression import (as_of_row, fit_through_origin, fit_with_intercept, standardize, stats_row,
                                          unscale, zscore)
from civitas.plans.incidents import CURRENT_INCIDENTS_SQL, current_versions
from civitas.sources.tables import materialize, read_table
from civitas.functions.scalars import with_scalars

PANEL_COLS = ["week", "total", "n_other", "n_flagged"]
Z_NAMES = {"week": "z_week", "total": "z_total", "n_other": "z_other", "n_flagged": "z_flagged"}
TARGETS = {"n_other": "z_other", "n_flagged": "z_flagged"}
TRAIN_END = 20
TEST_AT = 21


def weekly_panel(current: DataFrame, year: int = 2015) -> DataFrame:
    """Counts per beat and ISO week of calendar ``year``: key, week, total, n_other, n_flagged.

    Only incidents with a beat and a valid date count; weeks without
    incidents have no row.
    """
    day = leading_date(F.col("date_text"))
    rows = current.select(
        F.col("beat").alias("key"), year_text(day).alias("_year"), iso_week(day).alias("week"),
        category_flag(F.col("primary_type")).alias("_flag"),
    ).filter(F.col("key").isNotNull() & (F.col("_year") == F.lit(f"{year:04d}")))
    counts = rows.groupBy("key", "week").agg(F.count(F.lit(1)).alias("total"), F.sum("_flag").cast("long").alias("n_flagged"))
    return counts.select("key", "week", "total", (F.col("total") - F.col("n_flagged")).alias("n_other"), "n_flagged")


def panel_from(spark: SparkSession, base: str, year: int = 2015) -> DataFrame:
    cur = current_versions(read_table(spark, base, "incidents"), ["beat", "date_text", "primary_type"])
    return weekly_panel(cur, year)


def standardized(panel: DataFrame, stats: DataFrame) -> DataFrame:
    wide = stats_row(stats, PANEL_COLS)
    z = standardize(panel, PANEL_COLS, wide, Z_NAMES)
    return z.select("key", "week", "z_week", "z_total", "z_other", "z_flagged")


def trend_models(std: DataFrame, train_end: int = TRAIN_END) -> DataFrame:
    train = std.filter(F.col("week") <= train_end)
    return fit_through_origin(train, "key", "z_week", TARGETS)


def evaluation_rows(panel: DataFrame, test_at: int = TEST_AT, fallback: int = TRAIN_END) -> DataFrame:
    return as_of_row(panel, "key", "week", test_at, fallback, ["total", "n_other", "n_flagged"])


def forecast(panel: DataFrame, stats: DataFrame, models: DataFrame, rows: DataFrame) -> DataFrame:
    """Per beat with an evaluation row and a fitted model: key, week_used, actual, predicted."""
    wide = stats_row(stats, PANEL_COLS)
    slopes = models.groupBy("key").agg(
        F.max(F.when(F.col("target") == "n_other", F.col("slope"))).alias("b_other"),
        F.max(F.when(F.col("target") == "n_flagged", F.col("slope"))).alias("b_flagged"))
    j = with_scalars(rows.join(slopes, "key"), wide)
    zw = zscore(F.col("week_used"), F.col("week__mean"), F.col("week__sd"))
    other = unscale(F.col("b_other") * zw, F.col("n_other__mean"), F.col("n_other__sd"))
    flagged = unscale(F.col("b_flagged") * zw, F.col("n_flagged__mean"), F.col("n_flagged__sd"))
    return j.select("key", "week_used", (F.col("n_other") + F.col("n_flagged")).cast("double").alias("actual"),
                    (other + flagged).alias("predicted"))


def forecast_with_intercept(panel: DataFrame, stats: DataFrame, train_end: int = TRAIN_END) -> DataFrame:
    """As :func:`forecast`, with an ordinary least-squares line (slope and intercept) per beat and target."""
    wide = stats_row(stats, PANEL_COLS)
    std = standardized(panel, stats).filter(F.col("week") <= train_end)
    models = fit_with_intercept(std, "key", "z_week", TARGETS)
    coef = models.groupBy("key").agg(
        *[F.max(F.when(F.col("target") == t, F.col(c))).alias(f"{c}_{t}")
          for t in TARGETS for c in ("slope", "intercept")])
    j = with_scalars(evaluation_rows(panel).join(coef, "key"), wide)
    zw = zscore(F.col("week_used"), F.col("week__mean"), F.col("week__sd"))
    parts = [unscale(F.col(f"intercept_{t}") + F.col(f"slope_{t}") * zw, F.col(f"{t}__mean"), F.col(f"{t}__sd"))
             for t in TARGETS]
    return j.select("key", "week_used", (F.col("n_other") + F.col("n_flagged")).cast("double").alias("actual"),
                    (parts[0] + parts[1]).alias("predicted"))


def mse(predictions: DataFrame) -> DataFrame:
    ok = predictions.filter(F.col("predicted").isNotNull())
    return ok.agg(F.avg(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("mse"),
                  F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- jobs


def weekly_beat_panel(spark: SparkSession, base: str) -> DataFrame:
    """Current incidents per beat and ISO week of 2015, split into flagged and other."""
    return panel_from(spark, base)


def panel_column_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, sample variance and sample deviation of the panel's four columns."""
    return column_stats(panel_from(spark, base), PANEL_COLS)


def standardized_panel(spark: SparkSession, base: str) -> DataFrame:
    """Every panel row standardized with the global column statistics."""
    panel = panel_from(spark, base)
    return standardized(panel, column_stats(panel, PANEL_COLS))


def beat_trend_models(spark: SparkSession, base: str) -> DataFrame:
    """Per beat and target, the no-intercept slope on the standardized week (weeks <= 20)."""
    panel = panel_from(spark, base)
    return trend_models(standardized(panel, column_stats(panel, PANEL_COLS)))


def beat_evaluation_rows(spark: SparkSession, base: str) -> DataFrame:
    """Each beat's week-21 row, or its week-20 row when it has no week 21."""
    return evaluation_rows(panel_from(spark, base))


def beat_trend_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The whole forecast, written as a predictions table and returned from it.

    The panel is written once and read back, so its statistics, the fits and
    the evaluation rows all start from the same small table rather than
    re-deriving it from the raw export.
    """
    panel = materialize(spark, panel_from(spark, base), "weekly_beat_panel")
    stats = column_stats(panel, PANEL_COLS)
    models = trend_models(standardized(panel, stats))
    out = forecast(panel, stats, models, evaluation_rows(panel))
    return materialize(spark, out, "beat_trend_forecast")


def beat_trend_forecast_intercept(spark: SparkSession, base: str) -> DataFrame:
    """The per-beat forecast with an intercept in each beat's lines, to compare with the fit through the origin."""
    panel = materialize(spark, panel_from(spark, base), "weekly_beat_panel")
    return materialize(spark, forecast_with_intercept(panel, column_stats(panel, PANEL_COLS)),
                       "beat_trend_forecast_intercept")


def beat_forecast_mse(spark: SparkSession, base: str) -> DataFrame:
    """Mean squared error of the per-beat forecasts and the number of beats averaged."""
    return mse(beat_trend_forecast(spark, base))


# ---------------------------------------------------------------- reference SQL (DuckDB)

WEEKLY_BEAT_PANEL_SQL = f"""
WITH c AS ({CURRENT_INCIDENTS_SQL}),
d AS (
  SELECT beat, primary_type,
         CASE WHEN regexp_matches(date_text, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
              THEN CAST(try_strptime(substr(date_text, 1, 10), '%m/%d/%Y') AS DATE) END AS d
  FROM c
)
SELECT beat AS key, CAST(week(d) AS INTEGER) AS week, count(*) AS total,
       count(*) - CAST(sum(CASE WHEN primary_type IN ('ASSAULT', 'BATTERY', 'CRIM SEXUAL ASSAULT',
            'DOMESTIC VIOLENCE', 'HOMICIDE', 'KIDNAPPING') THEN 1 ELSE 0 END) AS BIGINT) AS n_other,
       CAST(sum(CASE WHEN primary_type IN ('ASSAULT', 'BATTERY', 'CRIM SEXUAL ASSAULT',
            'DOMESTIC VIOLENCE', 'HOMICIDE', 'KIDNAPPING') THEN 1 ELSE 0 END) AS BIGINT) AS n_flagged
FROM d WHERE beat IS NOT NULL AND year(d) = 2015
GROUP BY beat, week(d)
"""

PANEL_COLUMN_STATS_SQL = f"""
WITH p AS ({WEEKLY_BEAT_PANEL_SQL})
SELECT 'week' AS column, avg(week) AS mean, var_samp(week) AS variance, stddev_samp(week) AS stddev FROM p
UNION ALL SELECT 'total', avg(total), var_samp(total), stddev_samp(total) FROM p
UNION ALL SELECT 'n_other', avg(n_other), var_samp(n_other), stddev_samp(n_other) FROM p
UNION ALL SELECT 'n_flagged', avg(n_flagged), var_samp(n_flagged), stddev_samp(n_flagged) FROM p
"""

STANDARDIZED_PANEL_SQL = f"""
WITH p AS ({WEEKLY_BEAT_PANEL_SQL}),
s AS (SELECT avg(week) mw, stddev_samp(week) sw, avg(total) mt, stddev_samp(total) st,
             avg(n_other) mo, stddev_samp(n_other) so, avg(n_flagged) mf, stddev_samp(n_flagged) sf FROM p)
SELECT key, week,
       CASE WHEN sw <> 0 THEN (week - mw) / sw END AS z_week,
       CASE WHEN st <> 0 THEN (total - mt) / st END AS z_total,
       CASE WHEN so <> 0 THEN (n_other - mo) / so END AS z_other,
       CASE WHEN sf <> 0 THEN (n_flagged - mf) / sf END AS z_flagged
FROM p, s
"""

BEAT_TREND_MODELS_SQL = f"""
WITH z AS ({STANDARDIZED_PANEL_SQL}),
t AS (SELECT * FROM z WHERE week <= 20),
g AS (
  SELECT key, count(*) AS n, sum(z_week * z_week) AS sxx,
         sum(z_week * z_other) AS sxo, sum(z_week * z_flagged) AS sxf,
         max(CASE WHEN z_week IS NULL THEN 1 ELSE 0 END) AS xn,
         max(CASE WHEN z_other IS NULL THEN 1 ELSE 0 END) AS onull,
         max(CASE WHEN z_flagged IS NULL THEN 1 ELSE 0 END) AS fnull
  FROM t GROUP BY key
)
SELECT key, 'n_other' AS target, CASE WHEN xn = 0 AND onull = 0 AND sxx <> 0 THEN sxo / sxx END AS slope, n AS n_train FROM g
UNION ALL
SELECT key, 'n_flagged', CASE WHEN xn = 0 AND fnull = 0 AND sxx <> 0 THEN sxf / sxx END, n FROM g
"""

BEAT_EVALUATION_ROWS_SQL = f"""
WITH p AS ({WEEKLY_BEAT_PANEL_SQL})
SELECT key, week AS week_used, total, n_other, n_flagged FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY week DESC) AS rn FROM p WHERE week IN (20, 21)
) WHERE rn = 1
"""

BEAT_TREND_FORECAST_SQL = f"""
WITH p AS ({WEEKLY_BEAT_PANEL_SQL}),
s AS (SELECT avg(week) mw, stddev_samp(week) sw, avg(n_other) mo, stddev_samp(n_other) so,
             avg(n_flagged) mf, stddev_samp(n_flagged) sf FROM p),
m AS ({BEAT_TREND_MODELS_SQL}),
e AS ({BEAT_EVALUATION_ROWS_SQL}),
b AS (SELECT key, max(CASE WHEN target = 'n_other' THEN slope END) AS bo,
             max(CASE WHEN target = 'n_flagged' THEN slope END) AS bf FROM m GROUP BY key),
zz AS (SELECT e.*, b.bo, b.bf, s.*, CASE WHEN s.sw <> 0 THEN (e.week_used - s.mw) / s.sw END AS zw
       FROM e JOIN b USING (key), s)
SELECT key, week_used, CAST(n_other + n_flagged AS DOUBLE) AS actual,
       (bo * zw * so + mo) + (bf * zw * sf + mf) AS predicted
FROM zz
"""

BEAT_FORECAST_MSE_SQL = f"""
WITH f AS ({BEAT_TREND_FORECAST_SQL})
SELECT avg((actual - predicted) * (actual - predicted)) AS mse, count(*) AS n FROM f WHERE predicted IS NOT NULL
"""

BEAT_TREND_FORECAST_INTERCEPT_SQL = f"""
WITH z AS ({STANDARDIZED_PANEL_SQL}),
p AS ({WEEKLY_BEAT_PANEL_SQL}),
s AS (SELECT avg(week) mw, stddev_samp(week) sw, avg(n_other) mo, stddev_samp(n_other) so,
             avg(n_flagged) mf, stddev_samp(n_flagged) sf FROM p),
m AS (SELECT key, regr_slope(z_other, z_week) AS bo, regr_intercept(z_other, z_week) AS ao,
             regr_slope(z_flagged, z_week) AS bf, regr_intercept(z_flagged, z_week) AS af
      FROM z WHERE week <= 20 GROUP BY key),
e AS ({BEAT_EVALUATION_ROWS_SQL}),
zz AS (SELECT e.*, m.bo, m.ao, m.bf, m.af, s.*, CASE WHEN s.sw <> 0 THEN (e.week_used - s.mw) / s.sw END AS zw
       FROM e JOIN m USING (key), s)
SELECT key, week_used, CAST(n_other + n_flagged AS DOUBLE) AS actual,
       ((ao + bo * zw) * so + mo) + ((af + bf * zw) * sf + mf) AS predicted
FROM zz
"""
