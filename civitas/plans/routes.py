"""Route passenger series: current figures, regular monthly series, smoothing and forecasts.

``series_points`` holds monthly passenger counts per route with restatements
(a later ``recorded_at`` corrects a figure).  The jobs merge it to current
figures, regularize every route to a gap-free monthly series and run the
smoothing, decomposition and forecasting operators over all routes at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from civitas.operators import series as S
from civitas.operators import smoothing as SM
from civitas.operators import smoothing_search as SE
from civitas.operators.latest import latest_by
from civitas.session import fresh_dir
from civitas.sources.tables import materialize, read_table, upsert_latest, write_table

POINT_KEYS = ["series_id", "period"]
PERIOD = 12

# Default constants of the fixed-constant fits.
HOLT_CONSTANTS = (0.3, 0.1, None)
ADDITIVE_CONSTANTS = (0.25, 0.035, 1.0)
MULTIPLICATIVE_CONSTANTS = (0.28, 0.033, 0.87)
DEFAULT_CONSTANTS = {"holt": HOLT_CONSTANTS, "additive": ADDITIVE_CONSTANTS,
                     "multiplicative": MULTIPLICATIVE_CONSTANTS}


def current_figures(points: DataFrame) -> DataFrame:
    """Per route and month, the latest recorded non-null count."""
    pts = points.select("series_id", "period", "passengers", "recorded_at")
    return latest_by(pts, POINT_KEYS, "recorded_at", where=F.col("passengers").isNotNull())


def regular_from_figures(figures: DataFrame) -> DataFrame:
    return S.regular_monthly(figures, "series_id", "period", "passengers")


def _series(spark: SparkSession, base: str) -> DataFrame:
    return regular_from_figures(current_figures(read_table(spark, base, "series_points")))


def _sty(spark: SparkSession, base: str) -> DataFrame:
    return _series(spark, base).select("series_id", "t", "y")


def _smoothing_input(spark: SparkSession, base: str) -> DataFrame:
    """The regular series written once, so the CPU-bound smoothing kernels can be spread over every core.

    (Straight out of the window plan the series would stay in the window's
    few coalesced partitions.)
    """
    return materialize(spark, _sty(spark, base), "regular_monthly_series")


# ---------------------------------------------------------------- jobs


def latest_series_points(spark: SparkSession, base: str, table_dir: str | None = None) -> DataFrame:
    """Upsert route observations into the current-figures table keyed by route and month."""
    table_dir = table_dir or fresh_dir(spark, "latest_series_points")
    pts = read_table(spark, base, "series_points").select("series_id", "period", "passengers", "recorded_at") \
        .filter(F.col("passengers").isNotNull())
    return upsert_latest(spark, table_dir, pts, POINT_KEYS, "recorded_at")


def regular_monthly_series(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free monthly series per route, t = 1, 2, ...; a missing month repeats the previous figure."""
    return _series(spark, base)


def moving_average(spark: SparkSession, base: str, m: int = 10) -> DataFrame:
    return S.moving_average(_sty(spark, base), m)


def moving_average_forecast(spark: SparkSession, base: str, m: int = 10, k: int = 20) -> DataFrame:
    return S.moving_average_forecast(_sty(spark, base), m, k).drop("h")


def ewma(spark: SparkSession, base: str, alpha: float = 0.25) -> DataFrame:
    return S.ewma(_sty(spark, base), alpha)


def ewma_forecast(spark: SparkSession, base: str, alpha: float = 0.25, k: int = 20) -> DataFrame:
    return S.ewma_forecast(_sty(spark, base), alpha, k).drop("h")


def ewma_alpha_sweep(spark: SparkSession, base: str, alphas=(0.25, 1.0, 0.2, 0.05)) -> DataFrame:
    return S.ewma_sweep(_sty(spark, base), alphas)


def decompose_additive(spark: SparkSession, base: str) -> DataFrame:
    return S.decompose(_sty(spark, base), "additive", PERIOD)


def decompose_multiplicative(spark: SparkSession, base: str) -> DataFrame:
    return S.decompose(_sty(spark, base), "multiplicative", PERIOD)


def decomposition_fit(spark: SparkSession, base: str) -> DataFrame:
    s = _sty(spark, base)
    return S.decomposition_fit(S.decompose(s, "additive", PERIOD), S.decompose(s, "multiplicative", PERIOD))


def seasonality_choice(spark: SparkSession, base: str) -> DataFrame:
    s = _sty(spark, base)
    return S.seasonality_choice(S.decomposition_fit(S.decompose(s, "additive", PERIOD),
                                                    S.decompose(s, "multiplicative", PERIOD)))


def holt_fit(spark: SparkSession, base: str, alpha: float = 0.3, beta: float = 0.1) -> DataFrame:
    return SM.fit(_smoothing_input(spark, base), "holt", alpha, beta)


def holt_winters_additive_fit(spark: SparkSession, base: str, alpha: float = 0.25, beta: float = 0.035,
                              gamma: float = 1.0) -> DataFrame:
    return SM.fit(_smoothing_input(spark, base), "additive", alpha, beta, gamma, PERIOD)


def holt_winters_multiplicative_fit(spark: SparkSession, base: str, alpha: float = 0.28, beta: float = 0.033,
                                    gamma: float = 0.87) -> DataFrame:
    return SM.fit(_smoothing_input(spark, base), "multiplicative", alpha, beta, gamma, PERIOD)


def smoothing_parameter_search(spark: SparkSession, base: str) -> DataFrame:
    """Per route and kind, constants minimising the one-step squared error."""
    return SE.search_constants(_smoothing_input(spark, base), SM.KINDS, PERIOD)


def best_smoothing_fit(spark: SparkSession, base: str) -> DataFrame:
    """Fitted path of every route under Holt and both Holt-Winters models with its best constants."""
    return SE.best_fit(_smoothing_input(spark, base), SM.KINDS, PERIOD)


def _given(spark, base, kind, constants):
    a, b, g = constants or DEFAULT_CONSTANTS[kind]
    s = _smoothing_input(spark, base)
    return SM.forecast_with_bounds(s, SM.constants_frame(s, kind, a, b, g), 24, PERIOD)


def smoothing_forecast(spark: SparkSession, base: str, kind: str = "multiplicative", constants=None,
                       k: int = 24) -> DataFrame:
    """Forecast h = 1..k from the final state of a fit with given constants."""
    return _given(spark, base, kind, constants).filter(F.col("h") <= k).select("series_id", "h", "fit")


def smoothing_prediction_intervals(spark: SparkSession, base: str, kind: str = "multiplicative",
                                   constants=None) -> DataFrame:
    """95% normal bounds around each forecast of a fit with given constants."""
    return _given(spark, base, kind, constants).select("series_id", "h", "fit", "lwr", "upr")


def series_forecast_suite(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every route's moving-average, EWMA, Holt and Holt-Winters forecasts with 95% bounds.

    Writes the forecast table, both decompositions and the seasonality choice
    under ``out_dir`` and returns the forecast table.
    """
    out_dir = out_dir or fresh_dir(spark, "series_forecast_suite")
    s = _smoothing_input(spark, base)
    add, mul = (spark.read.parquet(write_table(S.decompose(s, kind, PERIOD), f"{out_dir}/decompose_{kind}"))
                for kind in ("additive", "multiplicative"))
    write_table(S.seasonality_choice(S.decomposition_fit(add, mul)), f"{out_dir}/seasonality_choice")

    flat = []
    for model, fc in (("moving_average", S.moving_average_forecast(s, 10, 20)), ("ewma", S.ewma_forecast(s, 0.25, 20))):
        flat.append(fc.where("h IS NOT NULL AND series_id IS NOT NULL").select(
            "series_id", F.lit(model).alias("model"), "h",
            F.col("yhat").alias("fit"), F.lit(None).cast("double").alias("lwr"), F.lit(None).cast("double").alias("upr")))
    consts = SE.search_constants(s, SM.KINDS, PERIOD)
    smooth = SM.forecast_with_bounds(s, consts, 24, PERIOD).withColumnRenamed("kind", "model") \
        .select("series_id", "model", "h", "fit", "lwr", "upr")
    out = flat[0].unionByName(flat[1]).unionByName(smooth)
    path = write_table(out, f"{out_dir}/forecasts")
    return spark.read.parquet(path)


def series_forecast_backtest(spark: SparkSession, base: str, held_out: int = 24, least: int = 48) -> DataFrame:
    """How far each model's forecasts are from the last ``held_out`` months of every route, and which model is nearest.

    Everything a model uses, searched constants included, comes from the months before.
    """
    s = _smoothing_input(spark, base)
    length = s.groupBy("series_id").agg((F.max("t") - held_out).alias("seen")).where(F.col("seen") + held_out >= least)
    s = materialize(spark, s.join(length, "series_id"), "backtest_series")
    train = s.where("t <= seen")
    constants = materialize(spark, SE.search_constants(train, SM.KINDS, PERIOD), "backtest_constants")
    smooth = SM.forecast_with_bounds(train, constants, held_out, PERIOD).select(
        "series_id", F.col("kind").alias("model"), "h", "fit")
    flat = [fits.where("h IS NOT NULL").select("series_id", F.lit(model).alias("model"), "h", F.col("yhat").alias("fit"))
        for model, fits in (("moving_average", S.moving_average_forecast(train.select("series_id", "t", "y"), 10, held_out)),
                            ("ewma", S.ewma_forecast(train.select("series_id", "t", "y"), 0.25, held_out)))]
    actual = s.where("t > seen").select("series_id", (F.col("t") - F.col("seen")).cast("int").alias("h"), "y")
    errors = (smooth.unionByName(flat[0]).unionByName(flat[1]).join(actual, ["series_id", "h"])
              .groupBy("series_id", "model").agg(F.sqrt(F.avg((F.col("y") - F.col("fit")) ** 2)).alias("rmse")))
    used = constants.select("series_id", F.col("kind").alias("model"), "alpha", "beta", "gamma")
    alpha = F.when(F.col("model") == "ewma", 0.25).otherwise(F.col("alpha"))
    nine_digits = F.format_string("%.8e", "rmse").cast("double")
    return errors.join(used, ["series_id", "model"], "left").select(
        "series_id", "model", alpha.alias("alpha"), "beta", "gamma", "rmse",
        (nine_digits == F.min(nine_digits).over(Window.partitionBy("series_id"))).alias("is_best"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

LATEST_SERIES_POINTS_SQL = """
SELECT series_id, period, passengers, recorded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY series_id, period ORDER BY recorded_at DESC) AS rn
  FROM series_points WHERE passengers IS NOT NULL
) WHERE rn = 1
"""

REGULAR_MONTHLY_SERIES_SQL = f"""
WITH f AS ({LATEST_SERIES_POINTS_SQL}),
b AS (SELECT series_id, min(period) AS lo, max(period) AS hi FROM f GROUP BY series_id),
cal AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS period FROM b),
j AS (SELECT cal.series_id, cal.period, CAST(f.passengers AS DOUBLE) AS v FROM cal
      LEFT JOIN f ON cal.series_id = f.series_id AND cal.period = f.period)
SELECT series_id, period,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY period) AS INTEGER) AS t,
       last_value(v IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY period
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS y
FROM j
"""

MOVING_AVERAGE_SQL = f"""
WITH s AS ({REGULAR_MONTHLY_SERIES_SQL})
SELECT series_id, t, y,
       CASE WHEN count(y) OVER w = 10 THEN avg(y) OVER w END AS ma
FROM s WINDOW w AS (PARTITION BY series_id ORDER BY t ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
"""

MOVING_AVERAGE_FORECAST_SQL = f"""
WITH m AS ({MOVING_AVERAGE_SQL}),
n AS (SELECT series_id, max(t) AS n, arg_max(ma, t) AS last FROM m GROUP BY series_id)
SELECT series_id, t, y, lag(ma) OVER (PARTITION BY series_id ORDER BY t) AS yhat FROM m
UNION ALL
SELECT series_id, CAST(unnest(range(n + 1, n + 21)) AS INTEGER), CAST(NULL AS DOUBLE), last FROM n
"""

EWMA_SQL = f"""
WITH RECURSIVE s AS ({REGULAR_MONTHLY_SERIES_SQL}),
r AS (
  SELECT series_id, t, y, y AS ewma FROM s WHERE t = 1
  UNION ALL
  SELECT s.series_id, s.t, s.y, 0.25 * s.y + 0.75 * r.ewma FROM r JOIN s ON s.series_id = r.series_id AND s.t = r.t + 1
)
SELECT series_id, t, y, ewma FROM r
"""

EWMA_FORECAST_SQL = f"""
WITH e AS ({EWMA_SQL}),
n AS (SELECT series_id, max(t) AS n, arg_max(ewma, t) AS last FROM e GROUP BY series_id)
SELECT series_id, t, y, lag(ewma) OVER (PARTITION BY series_id ORDER BY t) AS yhat FROM e
UNION ALL
SELECT series_id, CAST(unnest(range(n + 1, n + 21)) AS INTEGER), CAST(NULL AS DOUBLE), last FROM n
"""

EWMA_ALPHA_SWEEP_SQL = f"""
WITH RECURSIVE s AS ({REGULAR_MONTHLY_SERIES_SQL}),
a AS (SELECT unnest([0.25, 1.0, 0.2, 0.05])::DOUBLE AS alpha),
r AS (
  SELECT s.series_id, a.alpha, s.t, s.y AS lvl, 0.0::DOUBLE AS sse FROM s, a WHERE s.t = 1
  UNION ALL
  SELECT s.series_id, r.alpha, s.t, r.alpha * s.y + (1 - r.alpha) * r.lvl, r.sse + (s.y - r.lvl) * (s.y - r.lvl)
  FROM r JOIN s ON s.series_id = r.series_id AND s.t = r.t + 1
),
f AS (SELECT series_id, alpha, arg_max(sse, t) AS sse FROM r GROUP BY series_id, alpha),
g AS (SELECT *, CASE WHEN sse = 0 THEN 0.0 ELSE round(sse, 8 - CAST(floor(log10(abs(sse))) AS INTEGER)) END AS rs FROM f)
SELECT series_id, alpha, sse, rs = min(rs) OVER (PARTITION BY series_id) AS is_best FROM g
"""


def _decompose_sql(kind: str, series_sql: str) -> str:
    mult = kind == "multiplicative"
    detr = "y / trend" if mult else "y - trend"
    norm = "f / avg(f) OVER (PARTITION BY series_id)" if mult else "f - avg(f) OVER (PARTITION BY series_id)"
    rem = "y / (trend * seasonal)" if mult else "y - trend - seasonal"
    keep = "count(*) >= 24 AND min(y) > 0" if mult else "count(*) >= 24"
    return f"""
WITH s0 AS ({series_sql}),
ok AS (SELECT series_id FROM s0 GROUP BY series_id HAVING {keep}),
s AS (SELECT series_id, t, y FROM s0 WHERE series_id IN (SELECT series_id FROM ok)),
tr AS (
  SELECT series_id, t, y, (t - 1) % 12 AS phase,
         CASE WHEN count(y) OVER w13 = 13
              THEN (sum(y) OVER w13 - 0.5 * lag(y, 6) OVER w - 0.5 * lead(y, 6) OVER w) / 12 END AS trend
  FROM s WINDOW w AS (PARTITION BY series_id ORDER BY t),
                w13 AS (PARTITION BY series_id ORDER BY t ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
),
fg AS (SELECT series_id, phase, avg({detr}) AS f FROM tr GROUP BY series_id, phase),
fn AS (SELECT series_id, phase, {norm} AS seasonal FROM fg)
SELECT tr.series_id, CAST(tr.t AS INTEGER) AS t, tr.y, tr.trend, fn.seasonal, {rem} AS remainder
FROM tr JOIN fn USING (series_id, phase)
"""


DECOMPOSE_ADDITIVE_SQL = _decompose_sql("additive", REGULAR_MONTHLY_SERIES_SQL)
DECOMPOSE_MULTIPLICATIVE_SQL = _decompose_sql("multiplicative", REGULAR_MONTHLY_SERIES_SQL)


def _decomposition_fit_sql(series_sql: str) -> str:
    return f"""
SELECT 'additive' AS kind, series_id, t, y, trend + seasonal AS yhat FROM ({_decompose_sql("additive", series_sql)})
UNION ALL
SELECT 'multiplicative', series_id, t, y, trend * seasonal FROM ({_decompose_sql("multiplicative", series_sql)})
"""


def _seasonality_choice_sql(series_sql: str) -> str:
    return f"""
WITH f AS ({_decomposition_fit_sql(series_sql)}),
m AS (SELECT series_id, kind, avg((y - yhat) * (y - yhat)) AS mse FROM f WHERE yhat IS NOT NULL GROUP BY series_id, kind),
r AS (SELECT *, CASE WHEN mse = 0 THEN 0.0 ELSE round(mse, 8 - CAST(floor(log10(abs(mse))) AS INTEGER)) END AS rm FROM m)
SELECT series_id, kind, mse, rm = min(rm) OVER (PARTITION BY series_id) AS is_best FROM r
"""


DECOMPOSITION_FIT_SQL = _decomposition_fit_sql(REGULAR_MONTHLY_SERIES_SQL)
SEASONALITY_CHOICE_SQL = _seasonality_choice_sql(REGULAR_MONTHLY_SERIES_SQL)

HOLT_FIT_SQL = f"""
WITH RECURSIVE s AS ({REGULAR_MONTHLY_SERIES_SQL}),
ok AS (SELECT series_id FROM s GROUP BY series_id HAVING count(*) >= 3),
st AS (
  SELECT a.series_id, 2 AS t, b.y AS lvl, b.y - a.y AS trd, CAST(NULL AS DOUBLE) AS yhat, b.y AS y
  FROM s a JOIN s b ON a.series_id = b.series_id AND a.t = 1 AND b.t = 2
  WHERE a.series_id IN (SELECT series_id FROM ok)
),
r AS (
  SELECT * FROM st
  UNION ALL
  SELECT s.series_id, s.t,
         0.3 * s.y + 0.7 * (r.lvl + r.trd),
         0.1 * ((0.3 * s.y + 0.7 * (r.lvl + r.trd)) - r.lvl) + 0.9 * r.trd,
         r.lvl + r.trd, s.y
  FROM r JOIN s ON s.series_id = r.series_id AND s.t = r.t + 1
)
SELECT series_id, CAST(t AS INTEGER) AS t, y, yhat, lvl AS level, trd AS trend FROM r WHERE t >= 3
"""


def _holt_winters_sql(kind: str, alpha: float, beta: float, gamma: float, series_sql: str) -> str:
    """Recursive reference for a seasonal fit; the state carries the last 12 seasons as a list."""
    mult = kind == "multiplicative"
    dec = _decompose_sql(kind, f"SELECT series_id, t, y FROM ({series_sql}) WHERE t <= 24")
    keep = "count(*) >= 24 AND min(y) > 0" if mult else "count(*) >= 24"
    yhat = "(r.lvl + r.trd) * r.seas[1]" if mult else "r.lvl + r.trd + r.seas[1]"
    new_l = (f"{alpha} * (s.y / r.seas[1]) + {1 - alpha} * (r.lvl + r.trd)" if mult
             else f"{alpha} * (s.y - r.seas[1]) + {1 - alpha} * (r.lvl + r.trd)")
    new_s = (f"{gamma} * (s.y / ({new_l})) + {1 - gamma} * r.seas[1]" if mult
             else f"{gamma} * (s.y - ({new_l})) + {1 - gamma} * r.seas[1]")
    return f"""
WITH RECURSIVE s AS ({series_sql}),
ok AS (SELECT series_id FROM s GROUP BY series_id HAVING {keep}),
d AS (SELECT * FROM ({dec}) WHERE series_id IN (SELECT series_id FROM ok)),
lt AS (
  SELECT series_id, regr_intercept(trend, rk) AS l0, regr_slope(trend, rk) AS b0
  FROM (SELECT series_id, trend, row_number() OVER (PARTITION BY series_id ORDER BY t) AS rk
        FROM d WHERE trend IS NOT NULL)
  GROUP BY series_id
),
fig AS (SELECT series_id, list(seasonal ORDER BY t) AS seas FROM d WHERE t <= 12 GROUP BY series_id),
r AS (
  SELECT lt.series_id, 12 AS t, lt.l0 AS lvl, lt.b0 AS trd, fig.seas AS seas,
         CAST(NULL AS DOUBLE) AS yhat, CAST(NULL AS DOUBLE) AS y, CAST(NULL AS DOUBLE) AS season
  FROM lt JOIN fig USING (series_id)
  UNION ALL
  SELECT s.series_id, s.t,
         {new_l},
         {beta} * (({new_l}) - r.lvl) + {1 - beta} * r.trd,
         list_append(r.seas[2:], {new_s}),
         {yhat}, s.y, {new_s}
  FROM r JOIN s ON s.series_id = r.series_id AND s.t = r.t + 1
)
"""


def _hw_fit_select() -> str:
    return "SELECT series_id, CAST(t AS INTEGER) AS t, y, yhat, lvl AS level, trd AS trend, season FROM r WHERE t > 12"


HOLT_WINTERS_ADDITIVE_FIT_SQL = _holt_winters_sql("additive", 0.25, 0.035, 1.0, REGULAR_MONTHLY_SERIES_SQL) + _hw_fit_select()
HOLT_WINTERS_MULTIPLICATIVE_FIT_SQL = (_holt_winters_sql("multiplicative", 0.28, 0.033, 0.87, REGULAR_MONTHLY_SERIES_SQL)
                                       + _hw_fit_select())

SMOOTHING_PREDICTION_INTERVALS_SQL = _holt_winters_sql(
    "multiplicative", 0.28, 0.033, 0.87, REGULAR_MONTHLY_SERIES_SQL) + """,
fin AS (SELECT series_id, arg_max(lvl, t) AS ln, arg_max(trd, t) AS bn, arg_max(seas, t) AS seas FROM r GROUP BY series_id),
sig AS (SELECT series_id, var_samp(y - yhat) AS s2 FROM r WHERE t > 12 GROUP BY series_id),
hh AS (SELECT series_id, CAST(unnest(range(1, 25)) AS INTEGER) AS h FROM fin),
v AS (
  SELECT hh.series_id, hh.h,
         1 + coalesce(sum(CASE WHEN j IS NULL THEN 0 ELSE
             power((0.28 * (1 + j * 0.033) + CASE WHEN j % 12 = 0 THEN 0.87 * 0.72 ELSE 0 END)
                   * fin.seas[((hh.h - 1) % 12) + 1] / fin.seas[((hh.h - j - 1) % 12) + 1], 2) END), 0) AS vh
  FROM hh JOIN fin USING (series_id)
  LEFT JOIN (SELECT unnest(range(1, 24)) AS j) js ON js.j < hh.h
  GROUP BY hh.series_id, hh.h
)
SELECT v.series_id, v.h, (fin.ln + v.h * fin.bn) * fin.seas[((v.h - 1) % 12) + 1] AS fit,
       (fin.ln + v.h * fin.bn) * fin.seas[((v.h - 1) % 12) + 1] - 1.959964 * sqrt(sig.s2 * v.vh) AS lwr,
       (fin.ln + v.h * fin.bn) * fin.seas[((v.h - 1) % 12) + 1] + 1.959964 * sqrt(sig.s2 * v.vh) AS upr
FROM v JOIN fin USING (series_id) JOIN sig USING (series_id)
"""

SMOOTHING_FORECAST_SQL = f"SELECT series_id, h, fit FROM ({SMOOTHING_PREDICTION_INTERVALS_SQL})"
