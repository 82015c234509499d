"""Feature-table, training-table and scoring jobs over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.jobs import settings
from nowcast.plans import features as plan
from nowcast.plans import python_models
from nowcast.plans.scoring import load_linear_model, scale_prediction, score
from nowcast.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "traffic_daily"),
        read_table(spark, data_dir, "traffic_mtd"),
        read_table(spark, data_dir, "traffic_monthly"),
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live variant's 94-column feature table for the published network, one row per date."""
    daily, mtd, monthly = _inputs(spark, data_dir)
    return plan.feature_table(daily, mtd, monthly, keys=[], allowed=settings.LIVE_ALLOW_LIST)


def feature_table_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older variants' 40-column feature table (no month-to-date input)."""
    daily, _, monthly = _inputs(spark, data_dir)
    return plan.feature_table_basic(daily, monthly, keys=[], allowed=settings.LIVE_ALLOW_LIST)


def feature_table_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 94-column feature table for every stored label at once, each an independent series."""
    daily, mtd, monthly = _inputs(spark, data_dir)
    return plan.feature_table(daily, mtd, monthly, keys=["origin"], allowed=None)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feature table plus each month's total users ``y`` and change ``y_diff``."""
    _, _, monthly = _inputs(spark, data_dir)
    return plan.training_table(feature_table(spark, data_dir), monthly, keys=[], allowed=settings.LIVE_ALLOW_LIST)


def training_table_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows for every stored label, to fit one model across many series."""
    _, _, monthly = _inputs(spark, data_dir)
    return plan.training_table(feature_table_by_origin(spark, data_dir), monthly, keys=["origin"], allowed=None)


def model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each date of the published network with the saved linear model.

    Only the features the model names are computed: the feature plan is restricted to them,
    and the optimizer prunes every other window expression and join.
    """
    model = load_linear_model(read_table(spark, data_dir, "model_terms"), settings.LIVE_MODEL)
    daily, mtd, monthly = _inputs(spark, data_dir)
    wanted = ["users", *[f for f in model.features if f != "users"]]
    feats = plan.feature_table(daily, mtd, monthly, keys=[], allowed=settings.LIVE_ALLOW_LIST, columns=wanted)
    return score(feats, model).select("date", "year_month", *wanted, "prediction")


MODEL_SCORE_SQL = """
WITH s AS (
  SELECT date, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users
  FROM traffic_daily WHERE origin = 'RED Ondas' GROUP BY 1, 2),
p AS (
  SELECT date, CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users
  FROM traffic_mtd WHERE origin = 'RED Ondas' GROUP BY 1),
mt AS (
  SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users_total
  FROM traffic_monthly WHERE origin = 'RED Ondas' GROUP BY 1),
f AS (
  SELECT s.date, s.year_month, s.users, p.users AS users_partial, mt.users_total AS users_d1,
         CAST(SUM(s.users) OVER (PARTITION BY s.year_month ORDER BY s.date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_sum_users,
         round(day(s.date) / day(last_day(s.date + INTERVAL 1 DAY)), 2) AS frac_of_month,
         stddev_samp(s.users) OVER w7 / NULLIF(avg(s.users) OVER w7, 0) AS users_cv_window_7d
  FROM s
  LEFT JOIN p ON p.date = s.date
  LEFT JOIN mt ON mt.year_month = CAST(strftime(date_trunc('month', s.date) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
  WINDOW w7 AS (PARTITION BY s.year_month ORDER BY s.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
u AS (
  UNPIVOT (SELECT date, CAST(users AS DOUBLE) AS users, CAST(users_partial AS DOUBLE) AS users_partial,
                  CAST(users_d1 AS DOUBLE) AS users_d1, CAST(cum_sum_users AS DOUBLE) AS cum_sum_users,
                  CAST(frac_of_month AS DOUBLE) AS frac_of_month, users_cv_window_7d FROM f)
  ON users, users_partial, users_d1, cum_sum_users, frac_of_month, users_cv_window_7d
  INTO NAME feature VALUE v),
sc AS (
  SELECT u.date, SUM(m.weight * u.v) AS total
  FROM u JOIN model_terms m ON m.model_name = 'delta_live' AND m.feature = u.feature
  GROUP BY u.date)
SELECT f.date, f.year_month, f.users, f.users_partial, f.users_d1, f.cum_sum_users, f.frac_of_month,
       f.users_cv_window_7d,
       (SELECT SUM(weight) FROM model_terms WHERE model_name = 'delta_live' AND feature IS NULL)
         + COALESCE(sc.total, 0) AS prediction
FROM f LEFT JOIN sc ON sc.date = f.date
"""


def score_python_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Every label's month estimate, day by day, from a Python model saved at ``model_path``.

    The estimate is last month's users plus the change that the model predicts.
    """
    model = python_models.load(spark, model_path)
    wanted = list(dict.fromkeys([*model.features, "users_d1"]))
    table = plan.feature_table(*_inputs(spark, data_dir), keys=["origin"], allowed=None, columns=wanted)
    scored = score(table, model).withColumn("predicted_users", F.col("users_d1") + F.col("prediction"))
    return scored.select(*dict.fromkeys(["origin", "date", *wanted, "prediction", "predicted_users"]))


def model_score_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the published network's 40-column table with the older variants' saved model.

    The older variants publish half the prediction as the month total, with no baseline.
    """
    model = load_linear_model(read_table(spark, data_dir, "model_terms"), settings.BASIC_MODEL)
    daily, _, monthly = _inputs(spark, data_dir)
    table = plan.feature_table_basic(daily, monthly, keys=[], allowed=settings.LIVE_ALLOW_LIST)
    scored = scale_prediction(score(table, model), settings.OLDER_VARIANT_SCALE, output="month_total")
    return scored.select("date", "year_month", *model.features, "prediction", "month_total")


MODEL_SCORE_BASIC_SQL = """
WITH s AS (
  SELECT date, CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users
  FROM traffic_daily WHERE origin = 'RED Ondas' GROUP BY 1, 2),
mt AS (
  SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users_total
  FROM traffic_monthly WHERE origin = 'RED Ondas' GROUP BY 1),
f AS (
  SELECT s.date, s.year_month,
         CASE WHEN count(s.users) OVER w7 = 7 THEN CAST(quantile_cont(s.users, 0.5) OVER w7 AS DOUBLE) END
           AS users_median_window7d,
         m1.users_total AS users_d1,
         m1.users_total - m2.users_total AS delta_d1_d2,
         CASE WHEN count(s.users) OVER w3 = 3 THEN stddev_samp(s.users) OVER w3 / NULLIF(avg(s.users) OVER w3, 0) END
           AS users_cv_window3d,
         CAST(datediff('day', s.date, last_day(s.date)) AS INTEGER) AS days_end_month
  FROM s
  LEFT JOIN mt m1 ON m1.year_month = CAST(strftime(date_trunc('month', s.date) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
  LEFT JOIN mt m2 ON m2.year_month = CAST(strftime(date_trunc('month', s.date) - INTERVAL 2 MONTH, '%Y%m') AS INTEGER)
  WINDOW w3 AS (PARTITION BY s.year_month ORDER BY s.date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
         w7 AS (PARTITION BY s.year_month ORDER BY s.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
u AS (
  UNPIVOT (SELECT date, users_median_window7d, CAST(users_d1 AS DOUBLE) AS users_d1,
                  CAST(delta_d1_d2 AS DOUBLE) AS delta_d1_d2, users_cv_window3d,
                  CAST(days_end_month AS DOUBLE) AS days_end_month FROM f)
  ON users_median_window7d, users_d1, delta_d1_d2, users_cv_window3d, days_end_month
  INTO NAME feature VALUE v),
sc AS (
  SELECT u.date, SUM(m.weight * u.v) AS total
  FROM u JOIN model_terms m ON m.model_name = 'basic_v1' AND m.feature = u.feature
  GROUP BY u.date),
p AS (
  SELECT f.*, (SELECT SUM(weight) FROM model_terms WHERE model_name = 'basic_v1' AND feature IS NULL)
                + COALESCE(sc.total, 0) AS prediction
  FROM f LEFT JOIN sc ON sc.date = f.date)
SELECT date, year_month, users_median_window7d, users_d1, delta_d1_d2, users_cv_window3d, days_end_month,
       prediction, prediction * 0.5 AS month_total
FROM p
"""


def _feature_sql(keys: list[str], allowed: tuple[str, ...] | None, with_targets: bool) -> str:
    """The feature table (and optionally its labels) as one SQL statement over the raw tables."""
    label_filter = (
        "origin IN (" + ", ".join("'" + a.replace("'", "''") + "'" for a in allowed) + ")"
        if allowed is not None
        else "origin IS NOT NULL"
    )
    k = ", ".join(keys)
    kc = k + ", " if keys else ""
    by = "PARTITION BY " + kc + "year_month ORDER BY date"

    def on(a: str, b: str) -> str:
        return "".join(f"{a}.{c} = {b}.{c} AND " for c in keys)

    def rollup(table: str) -> str:
        return f"""
  SELECT {kc}CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month, date,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users,
         CAST(COALESCE(SUM(CAST(trunc(sessions) AS BIGINT)), 0) AS BIGINT) AS sessions,
         CAST(quantile_cont(CAST(trunc(sessions) AS BIGINT), 0.5) AS DOUBLE) AS sessions_median,
         CAST(COALESCE(SUM(CAST(trunc(pageviews) AS BIGINT)), 0) AS BIGINT) AS pageviews,
         COUNT(DISTINCT origin) AS origins
  FROM {table} WHERE {label_filter} GROUP BY ALL"""

    def rolling(suffix: str) -> str:
        cols = []
        for m in ("users", "sessions", "sessions_median", "pageviews"):
            for n in (7, 3, 1):
                cols.append(f"{m} - lag({m}, {n}) OVER w AS {m}_diff_{n}d{suffix}")
            for n in (7, 3):
                cols.append(
                    f"CASE WHEN count({m}) OVER w{n} = {n} THEN CAST(quantile_cont({m}, 0.5) OVER w{n} AS DOUBLE) END"
                    f" AS {m}_median_window_{n}d{suffix}"
                )
                cols.append(f"stddev_samp({m}) OVER w{n} / NULLIF(avg({m}) OVER w{n}, 0) AS {m}_cv_window_{n}d{suffix}")
        return ",\n         ".join(cols)

    windows = (
        f"WINDOW w AS ({by}), w3 AS ({by} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), "
        f"w7 AS ({by} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), "
        f"wu AS ({by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    lags = "".join(
        f"\n  LEFT JOIN mt m{i} ON {on(f'm{i}', 'd')}m{i}.year_month = "
        f"CAST(strftime(date_trunc('month', d.date) - INTERVAL {i} MONTH, '%Y%m') AS INTEGER)"
        for i in (1, 2, 3)
    )
    partial_cols = ", ".join(
        f"pr.{c}_partial" for c in ("users", "sessions", "sessions_median", "pageviews", "origins")
    ) + ", " + ", ".join(f"pr.{n}_partial" for n in plan.rolling_names())
    versus = []
    for c in ("users", "sessions", "sessions_median", "pageviews", "origins"):
        versus.append(f"{c} - {c}_partial AS {c}_daily_vs_partial")
        versus.append(f"CAST({c} - {c}_partial AS DOUBLE) / NULLIF({c}_partial + 1, 0) AS {c}_daily_vs_partial_div")
    output = ", ".join(([k] if keys else []) + plan.feature_names())
    targets = ""
    tail = f"SELECT {output} FROM f"
    if with_targets:
        targets = f""",
t AS (SELECT {kc}year_month, users_total AS y,
             users_total - lag(users_total) OVER ({'PARTITION BY ' + k + ' ' if keys else ''}ORDER BY year_month) AS y_diff
      FROM mt)"""
        tail = (
            f"SELECT {', '.join('f.' + c for c in ([*keys] + plan.feature_names()))}, t.y, t.y_diff FROM f "
            f"LEFT JOIN t ON {on('t', 'f')}t.year_month = f.year_month"
        )
    return f"""
WITH d AS ({rollup('traffic_daily')}),
p AS ({rollup('traffic_mtd')}),
mt AS (
  SELECT {kc}CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users_total
  FROM traffic_monthly WHERE {label_filter} GROUP BY ALL){targets},
x AS (
  SELECT d.*, m1.users_total AS users_d1, m2.users_total AS users_d2, m3.users_total AS users_d3
  FROM d{lags}),
xr AS (
  SELECT {kc}year_month, date, users, sessions, sessions_median, pageviews, origins, users_d1, users_d2, users_d3,
         round(day(date) / day(last_day(date + INTERVAL 1 DAY)), 2) AS frac_of_month,
         CAST(SUM(users) OVER wu AS BIGINT) AS cum_sum_users,
         CAST(SUM(sessions) OVER wu AS BIGINT) AS cum_sum_sessions,
         CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(month(date) AS INTEGER) AS month,
         CAST(datediff('day', date, last_day(date)) AS INTEGER) AS days_end_month,
         {rolling('')},
         users_d1 - users_d2 AS delta_d1_d2, users_d2 - users_d3 AS delta_d2_d3,
         CAST(users_d1 AS DOUBLE) / NULLIF(users_d2, 0) AS r_delta_d1_d2,
         CAST(users_d2 AS DOUBLE) / NULLIF(users_d3, 0) AS r_delta_d2_d3
  FROM x {windows}),
pr AS (
  SELECT {kc}year_month, date, users AS users_partial, sessions AS sessions_partial,
         sessions_median AS sessions_median_partial, pageviews AS pageviews_partial, origins AS origins_partial,
         {rolling('_partial')}
  FROM p {windows}),
j AS (
  SELECT xr.*, {partial_cols}
  FROM xr LEFT JOIN pr ON {on('pr', 'xr')}pr.date = xr.date AND pr.year_month = xr.year_month),
v AS (SELECT *, {', '.join(versus)} FROM j),
f AS (
  SELECT a.*, b.users_partial - a.users_partial AS partial_today_vs_lastmonth,
         CAST(a.users_partial AS DOUBLE) / NULLIF(b.users_partial - a.users_partial, 0)
           AS partial_today_vs_lastmonth_ratio,
         CAST(a.users_partial AS DOUBLE) / NULLIF(a.users_d1, 0) AS total_m0_vs_partial
  FROM v a LEFT JOIN v b ON {on('b', 'a')}b.date = CAST(a.date - INTERVAL 1 MONTH AS DATE))
{tail}
"""


FEATURE_TABLE_SQL = _feature_sql([], settings.LIVE_ALLOW_LIST, with_targets=False)
FEATURE_TABLE_BY_ORIGIN_SQL = _feature_sql(["origin"], None, with_targets=False)
TRAINING_TABLE_SQL = _feature_sql([], settings.LIVE_ALLOW_LIST, with_targets=True)
TRAINING_TABLE_BY_ORIGIN_SQL = _feature_sql(["origin"], None, with_targets=True)


def _basic_feature_sql(allowed: tuple[str, ...]) -> str:
    """The older variants' 40-column table of one series as one SQL statement."""
    label_filter = "origin IN (" + ", ".join("'" + a.replace("'", "''") + "'" for a in allowed) + ")"
    by = "PARTITION BY year_month ORDER BY date"
    metrics = ("users", "sessions", "sessions_median", "pageviews")

    def full(kind: str, m: str, n: int) -> str:
        frame = f"w{n}"
        if kind == "median":
            return f"CASE WHEN count({m}) OVER {frame} = {n} THEN CAST(quantile_cont({m}, 0.5) OVER {frame} AS DOUBLE) END"
        return f"CASE WHEN count({m}) OVER {frame} = {n} THEN stddev_samp({m}) OVER {frame} / NULLIF(avg({m}) OVER {frame}, 0) END"

    cols = []
    for m in metrics:
        cols += [f"{m} - lag({m}, 3) OVER w AS {m}_diff", f"{full('median', m, 7)} AS {m}_median_window7d",
                 f"{full('cv', m, 7)} AS {m}_cv_window7d"]
    for m in metrics:
        cols += [f"{full('median', m, 3)} AS {m}_median_window3d", f"{full('cv', m, 3)} AS {m}_cv_window3d"]
    lags = "".join(
        f"\n  LEFT JOIN mt m{i} ON m{i}.year_month = "
        f"CAST(strftime(date_trunc('month', d.date) - INTERVAL {i} MONTH, '%Y%m') AS INTEGER)"
        for i in (1, 2, 3)
    )
    return f"""
WITH d AS (
  SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month, date,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users,
         CAST(COALESCE(SUM(CAST(trunc(sessions) AS BIGINT)), 0) AS BIGINT) AS sessions,
         CAST(quantile_cont(CAST(trunc(sessions) AS BIGINT), 0.5) AS DOUBLE) AS sessions_median,
         CAST(COALESCE(SUM(CAST(trunc(pageviews) AS BIGINT)), 0) AS BIGINT) AS pageviews,
         COUNT(DISTINCT origin) AS origins
  FROM traffic_daily WHERE {label_filter} GROUP BY ALL),
mt AS (
  SELECT CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(CAST(trunc(users) AS BIGINT)), 0) AS BIGINT) AS users_total
  FROM traffic_monthly WHERE {label_filter} GROUP BY ALL),
x AS (
  SELECT d.*, m1.users_total AS users_d1, m2.users_total AS users_d2, m3.users_total AS users_d3
  FROM d{lags})
SELECT year_month, date, users, sessions, sessions_median, pageviews, origins, users_d1, users_d2, users_d3,
       round(day(date) / day(last_day(date + INTERVAL 1 DAY)), 2) AS frac_of_month,
       CAST(SUM(users) OVER wu AS BIGINT) AS cum_sum_users,
       CAST(SUM(sessions) OVER wu AS BIGINT) AS cum_sum_sessions,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday, CAST(month(date) AS INTEGER) AS month,
       CAST(datediff('day', date, last_day(date)) AS INTEGER) AS days_end_month,
       {", ".join(cols)},
       users_d1 - users_d2 AS delta_d1_d2, users_d2 - users_d3 AS delta_d2_d3,
       CAST(users_d1 AS DOUBLE) / NULLIF(users_d2, 0) AS r_delta_d1_d2,
       CAST(users_d2 AS DOUBLE) / NULLIF(users_d3, 0) AS r_delta_d2_d3
FROM x
WINDOW w AS ({by}), w3 AS ({by} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
       w7 AS ({by} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       wu AS ({by} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


FEATURE_TABLE_BASIC_SQL = _basic_feature_sql(settings.LIVE_ALLOW_LIST)
