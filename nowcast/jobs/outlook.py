"""How good the month estimates are: every network's outlook, the live model's error by day of
the month, and past runs repeated on the data they saw."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nowcast.jobs import settings
from nowcast.operators.aggregates import monthly_total
from nowcast.operators.windows import first_n_per_month
from nowcast.plans import backfill as past_runs
from nowcast.plans import features as plan
from nowcast.plans.scoring import first_n_mean, load_linear_model, scale_prediction, score
from nowcast.sources.tables import TRAFFIC_TABLES, read_table


def _scored_sql(key: str) -> str:
    """Tables ``mt`` (month totals) and ``sc`` (a live-model prediction per date) for every value
    of ``key``, from views ``daily``, ``mtd`` and ``monthly`` with that column and whole users."""
    features = ("users_partial", "users_d1", "cum_sum_users", "frac_of_month", "users_cv_window_7d")
    terms = "".join(
        f"\n         + COALESCE(f.{name}, 0) * (SELECT COALESCE(SUM(weight), 0) FROM model_terms"
        f" WHERE model_name = 'delta_live' AND feature = '{name}')"
        for name in ("users", *features)
    )
    return f"""
s AS (
  SELECT {key}, date, CAST(strftime(date, '%Y%m') AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(users), 0) AS BIGINT) AS users
  FROM daily GROUP BY ALL),
p AS (SELECT {key}, date, CAST(COALESCE(SUM(users), 0) AS BIGINT) AS users_partial FROM mtd GROUP BY ALL),
mt AS (
  SELECT {key}, CAST(strftime(date, '%Y%m') AS INTEGER) AS year_month,
         CAST(COALESCE(SUM(users), 0) AS BIGINT) AS users_total
  FROM monthly GROUP BY ALL),
f AS (
  SELECT s.*, p.users_partial, mt.users_total AS users_d1,
         SUM(s.users) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_sum_users,
         round(day(s.date) / day(last_day(s.date + INTERVAL 1 DAY)), 2) AS frac_of_month,
         stddev_samp(s.users) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
           / NULLIF(avg(s.users) OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW), 0) AS users_cv_window_7d,
         row_number() OVER w AS place
  FROM s
  LEFT JOIN p ON p.{key} = s.{key} AND p.date = s.date
  LEFT JOIN mt ON mt.{key} = s.{key}
    AND mt.year_month = CAST(strftime(date_trunc('month', s.date) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
  WINDOW w AS (PARTITION BY s.{key}, s.year_month ORDER BY s.date)),
sc AS (
  SELECT f.*, (SELECT SUM(weight) FROM model_terms WHERE model_name = 'delta_live' AND feature IS NULL){terms}
           AS prediction
  FROM f)"""


def _whole_users(table: str) -> str:
    return f"SELECT origin, date, CAST(trunc(users) AS BIGINT) AS users FROM {table} WHERE origin IS NOT NULL"


def _estimates(spark: SparkSession, data_dir: str, keys: list[str], allowed) -> tuple[DataFrame, DataFrame]:
    """Each date's ``estimate`` (last month's total plus the predicted change), and month totals."""
    model = load_linear_model(read_table(spark, data_dir, "model_terms"), settings.LIVE_MODEL)
    daily, mtd, monthly = (read_table(spark, data_dir, name) for name in TRAFFIC_TABLES)
    wanted = sorted({*model.features, "users_d1"})
    features = plan.feature_table(daily, mtd, monthly, keys=keys, allowed=allowed, columns=wanted)
    scored = score(features, model).withColumn("estimate", F.col("users_d1") + F.col("prediction"))
    totals = monthly_total(plan.clean_input(monthly, allowed, keys=keys), keys)
    return scored, totals.select(*keys, "year_month", F.col("users_total").alias("actual_users"))


def _running_month() -> int:
    return settings.AS_OF.year * 100 + settings.AS_OF.month


def audience_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month estimate of every stored label beside last month's total and the actual one.

    The estimate is the truncated mean over the month's first seven dates present.
    """
    scored, totals = _estimates(spark, data_dir, ["origin"], None)
    months = first_n_per_month(scored, ["origin"], settings.FIRST_DAYS).groupBy("origin", "year_month").agg(
        F.max("users_d1").alias("last_month_users"), F.avg("estimate").cast("long").alias("predicted_users")
    )
    return months.join(totals, ["origin", "year_month"], "left")


_LABEL_INPUTS = f"""daily AS ({_whole_users('traffic_daily')}),
mtd AS ({_whole_users('traffic_mtd')}),
monthly AS ({_whole_users('traffic_monthly')}),{_scored_sql('origin')}"""

AUDIENCE_OUTLOOK_SQL = f"""
WITH {_LABEL_INPUTS},
m AS (
  SELECT origin, year_month, max(users_d1) AS last_month_users,
         CAST(trunc(avg(users_d1 + prediction)) AS BIGINT) AS predicted_users
  FROM sc WHERE place <= 7 GROUP BY ALL)
SELECT m.*, mt.users_total AS actual_users FROM m LEFT JOIN mt USING (origin, year_month)
"""


def published_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the live model's day figures against their month's real total, by day of the month.

    Only closed months with a known total above zero count.
    """
    scored, totals = _estimates(spark, data_dir, [], settings.LIVE_ALLOW_LIST)
    known = scored.join(totals, "year_month").where(
        (F.col("year_month") < _running_month()) & F.col("estimate").isNotNull() & (F.col("actual_users") > 0)
    )
    error = F.col("estimate") - F.col("actual_users")
    return known.groupBy(F.dayofmonth("date").alias("day_of_month")).agg(
        F.count("*").alias("days"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(F.abs(error) / F.col("actual_users")).alias("mean_abs_share"),
    )


PUBLISHED_ACCURACY_SQL = f"""
WITH {_LABEL_INPUTS},
e AS (
  SELECT date, users_d1 + prediction - users_total AS error, users_total
  FROM sc JOIN mt USING (origin, year_month)
  WHERE origin = 'RED Ondas' AND year_month < 202409 AND users_d1 IS NOT NULL AND users_total > 0)
SELECT CAST(day(date) AS INTEGER) AS day_of_month, count(*) AS days, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error, avg(abs(error) / users_total) AS mean_abs_share
FROM e GROUP BY 1
"""


def estimate_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's month estimate with the range that past estimates of the same day of the month suggest.

    The range runs from the 10% to the 90% quantile of how the actual totals of earlier months compared
    with their estimates, so it never knows the month it is for.
    """
    scored, totals = _estimates(spark, data_dir, ["origin"], None)
    days = scored.join(totals, ["origin", "year_month"], "left")
    ratio = F.when((F.col("actual_users") > 0) & (F.col("estimate") > 0), F.col("actual_users") / F.col("estimate"))
    # One row per month at most, so a frame is as long as the history.
    earlier = Window.partitionBy("origin", F.dayofmonth("date")).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    known = days.withColumn("ratio", ratio).withColumns({
        "past": F.count("ratio").over(earlier), **{f"q{q}": F.percentile("ratio", q / 100).over(earlier) for q in (10, 90)},
    })
    usable = (F.col("past") >= settings.LEAST_PAST_MONTHS) & (F.col("estimate") > 0)
    ranged = known.withColumns({"low": F.when(usable, F.col("estimate") * F.col("q10")), "high": F.when(usable, F.col("estimate") * F.col("q90"))})
    inside = F.when(F.col("year_month") < _running_month(), F.col("actual_users").between(F.col("low"), F.col("high")))
    return ranged.select("origin", "date", "estimate", "past", "low", "high", "actual_users", inside.alias("inside"))


ESTIMATE_RANGE_SQL = f"""
WITH {_LABEL_INPUTS},
e AS (
  SELECT sc.origin, sc.date, sc.year_month, users_d1 + prediction AS estimate, users_total AS actual_users
  FROM sc LEFT JOIN mt ON mt.origin = sc.origin AND mt.year_month = sc.year_month),
r AS (SELECT *, CASE WHEN actual_users > 0 AND estimate > 0 THEN actual_users / estimate END AS ratio FROM e),
q AS (
  SELECT *, count(ratio) OVER w AS past, quantile_cont(ratio, 0.1) OVER w AS q10, quantile_cont(ratio, 0.9) OVER w AS q90
  FROM r WINDOW w AS (PARTITION BY origin, day(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
b AS (
  SELECT *, CASE WHEN past >= 5 AND estimate > 0 THEN estimate * q10 END AS low,
         CASE WHEN past >= 5 AND estimate > 0 THEN estimate * q90 END AS high FROM q)
SELECT origin, date, estimate, past, low, high, actual_users,
       CASE WHEN year_month < 202409 THEN actual_users BETWEEN low AND high END AS inside
FROM b
"""


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of both saved models and of repeating last month, for every label over the same closed months."""
    closed = audience_outlook(spark, data_dir).where(
        (F.col("year_month") < _running_month()) & F.col("last_month_users").isNotNull() & (F.col("actual_users") > 0)
    )
    model = load_linear_model(read_table(spark, data_dir, "model_terms"), settings.BASIC_MODEL)
    daily, _, monthly = (read_table(spark, data_dir, name) for name in TRAFFIC_TABLES)
    scored = score(plan.feature_table_basic(daily, monthly, keys=["origin"]), model)
    older = first_n_mean(scale_prediction(scored, settings.OLDER_VARIANT_SCALE, output="figure"), ["origin"], "figure", settings.FIRST_DAYS)
    estimates = closed.join(older, ["origin", "year_month"], "left").select("origin", "actual_users", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col(value).alias("value"))
        for name, value in ((settings.LIVE_MODEL, "predicted_users"), ("last_month", "last_month_users"), (settings.BASIC_MODEL, "first_n_mean"))
    ])))
    error = F.abs(F.col("value") - F.col("actual_users"))
    errors = estimates.groupBy("origin", "model").agg(
        F.count("*").alias("months"), F.avg(error).alias("mean_abs_error"), F.avg(error / F.col("actual_users")).alias("mean_abs_share")
    )
    return errors.withColumn("place", F.rank().over(Window.partitionBy("origin").orderBy("mean_abs_error")))


def _older_model_sql() -> str:
    """The older model's prediction from table ``g``, whatever features it names."""
    names = ("users_d1", "users_d2", "users_d3", "delta_d1_d2", "delta_d2_d3", "r_delta_d1_d2", "r_delta_d2_d3", "frac_of_month",
             "weekday", "month", "days_end_month", "users", "users_cv_window7d", "users_cv_window3d", "users_median_window7d")
    weight = "(SELECT COALESCE(SUM(weight), 0) FROM model_terms WHERE model_name = 'basic_v1' AND feature {})"
    return " + ".join([weight.format("IS NULL"), *(f"COALESCE({name}, 0) * {weight.format(f"= '{name}'")}" for name in names)])


COMPARE_MODELS_SQL = f"""
WITH {_LABEL_INPUTS},
m AS (
  SELECT origin, year_month, max(users_d1) AS last_month_users, CAST(trunc(avg(users_d1 + prediction)) AS BIGINT) AS predicted_users
  FROM sc WHERE place <= 7 GROUP BY ALL),
o AS (
  SELECT m.*, mt.users_total AS actual_users FROM m JOIN mt USING (origin, year_month)
  WHERE year_month < 202409 AND last_month_users IS NOT NULL AND mt.users_total > 0),
lagged AS (
  SELECT s.*, a.users_total AS users_d1, b.users_total AS users_d2, c.users_total AS users_d3, row_number() OVER w AS place,
         CASE WHEN count(*) OVER w7 = 7 THEN stddev_samp(s.users) OVER w7 / NULLIF(avg(s.users) OVER w7, 0) END AS users_cv_window7d,
         CASE WHEN count(*) OVER w3 = 3 THEN stddev_samp(s.users) OVER w3 / NULLIF(avg(s.users) OVER w3, 0) END AS users_cv_window3d,
         CASE WHEN count(*) OVER w7 = 7 THEN median(s.users) OVER w7 END AS users_median_window7d
  FROM (SELECT *, date_trunc('month', date) AS start FROM s) s
  LEFT JOIN mt a ON a.origin = s.origin AND a.year_month = CAST(strftime(start - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
  LEFT JOIN mt b ON b.origin = s.origin AND b.year_month = CAST(strftime(start - INTERVAL 2 MONTH, '%Y%m') AS INTEGER)
  LEFT JOIN mt c ON c.origin = s.origin AND c.year_month = CAST(strftime(start - INTERVAL 3 MONTH, '%Y%m') AS INTEGER)
  WINDOW w AS (PARTITION BY s.origin, s.year_month ORDER BY s.date),
         w7 AS (PARTITION BY s.origin, s.year_month ORDER BY s.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w3 AS (PARTITION BY s.origin, s.year_month ORDER BY s.date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)),
g AS (
  SELECT *, users_d1 - users_d2 AS delta_d1_d2, users_d2 - users_d3 AS delta_d2_d3, users_d1 / NULLIF(users_d2, 0) AS r_delta_d1_d2,
         users_d2 / NULLIF(users_d3, 0) AS r_delta_d2_d3, round(day(date) / day(last_day(date + INTERVAL 1 DAY)), 2) AS frac_of_month,
         isodow(date) - 1 AS weekday, month(date) AS month, day(last_day(date)) - day(date) AS days_end_month
  FROM lagged),
old AS (
  SELECT origin, year_month, CAST(trunc(avg(0.5 * ({_older_model_sql()}))) AS BIGINT) AS value FROM g WHERE place <= 7 GROUP BY ALL),
x AS (
  SELECT origin, 'delta_live' AS model, predicted_users AS value, actual_users FROM o
  UNION ALL SELECT origin, 'last_month', last_month_users, actual_users FROM o
  UNION ALL SELECT origin, 'basic_v1', old.value, actual_users FROM o JOIN old USING (origin, year_month)),
r AS (
  SELECT origin, model, count(*) AS months, avg(abs(value - actual_users)) AS mean_abs_error,
         avg(abs(value - actual_users) / actual_users) AS mean_abs_share FROM x GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY origin ORDER BY mean_abs_error) AS INTEGER) AS place FROM r
"""


def backfill_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live run repeated for every past run date, and how far each figure drifted from the
    one finally published."""
    return past_runs.backfill(
        *(read_table(spark, data_dir, name) for name in TRAFFIC_TABLES),
        load_linear_model(read_table(spark, data_dir, "model_terms"), settings.LIVE_MODEL),
        source_name=settings.SOURCE_ORIGIN_NAME,
        allowed=settings.LIVE_ALLOW_LIST,
        first=settings.BACKFILL_START,
        last=settings.AS_OF - dt.timedelta(days=1),
        history_start=settings.HISTORY_START,
        run_hour=settings.RUN_HOUR,
    )


def _run_rows(table: str, earliest: str) -> str:
    """Rows that each past run reads from a table, from the given first date on."""
    return f"""
  SELECT run_date, origin, date, CAST(trunc(users) AS BIGINT) AS users,
         users IS NULL OR isnan(users) OR sessions IS NULL OR isnan(sessions) OR pageviews IS NULL OR isnan(pageviews)
           AS missing
  FROM runs JOIN {table} ON loaded_at <= run_date + INTERVAL 6 HOUR AND date >= {earliest} AND date < run_date
  WHERE lower(rtrim(origin)) = 'red ondas'"""


BACKFILL_PUBLISH_SQL = f"""
WITH runs AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-09-20', INTERVAL 1 DAY)) AS DATE) AS run_date),
all_daily AS ({_run_rows('traffic_daily', "date_trunc('month', run_date)")}),
all_mtd AS ({_run_rows('traffic_mtd', 'run_date - INTERVAL 3 MONTH')}),
all_monthly AS ({_run_rows('traffic_monthly', "DATE '2021-01-01'")}),
failed AS (
  SELECT run_date FROM all_daily WHERE missing UNION SELECT run_date FROM all_mtd WHERE missing
  UNION SELECT run_date FROM all_monthly WHERE missing),
daily AS (FROM all_daily WHERE origin = 'RED Ondas' AND run_date NOT IN (FROM failed)),
mtd AS (FROM all_mtd WHERE origin = 'RED Ondas'),
monthly AS (FROM all_monthly WHERE origin = 'RED Ondas'),{_scored_sql('run_date')},
b AS (
  SELECT run_date, SUM(users) AS baseline FROM monthly
  JOIN (SELECT run_date, max(date) AS date FROM monthly GROUP BY 1) USING (run_date, date) GROUP BY 1),
r AS (SELECT run_date, date, baseline + prediction AS predicted_users FROM sc LEFT JOIN b USING (run_date)),
o AS (
  SELECT *, last_value(predicted_users) OVER (
    PARTITION BY date ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS published_users
  FROM r)
SELECT *, predicted_users - published_users AS drift FROM o
UNION ALL SELECT run_date, NULL, NULL, NULL, NULL FROM failed
"""
