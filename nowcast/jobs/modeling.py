"""Model jobs for the published network: fit and hold out, walk-forward backtest, tuning.

All three start from the live training table (features plus ``y`` and ``y_diff``), fit Spark ML
pipelines on the cluster and save the chosen model at ``model_path``, from where a scoring run
loads it with :func:`nowcast.plans.modeling.load`. Without a path, a new folder under the
session's shared checkpoint folder is used.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.jobs import features, settings
from nowcast.plans import modeling
from nowcast.session import reliable_checkpoint, scratch_path

# Least squares on the month's pace (month-to-date users over last month's total, per share of
# the month elapsed), predicting the change as a fraction of last month's total.
DEFAULT_MODEL = modeling.DEFAULT_GRID[1]


def holdout_months() -> list[int]:
    start, end = settings.HOLDOUT_START, settings.HOLDOUT_END
    months, current = [], start
    while current <= end:
        months.append(current)
        year, month = divmod(current, 100)
        current = year * 100 + month + 1 if month < 12 else (year + 1) * 100 + 1
    return months


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return reliable_checkpoint(features.training_table(spark, data_dir))


def train_delta_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit on months before the hold-out period, save the model with its feature list, and
    report each held-out month's true change and mean predicted change."""
    training = _training(spark, data_dir)
    names = modeling.feature_columns(training)
    model = modeling.fit(training.where(F.col("year_month") < F.lit(settings.HOLDOUT_START)), names, DEFAULT_MODEL)
    modeling.save(model, names, model_path or scratch_path(spark, "delta-model"), DEFAULT_MODEL)
    held_out = training.where(F.col("year_month").between(settings.HOLDOUT_START, settings.HOLDOUT_END))
    report = modeling.monthly_report(modeling.predict(model, held_out))
    return report.select("year_month", "y_diff", "predicted_y_diff")


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hold-out month, refit on earlier months only and predict that month's days."""
    training = _training(spark, data_dir)
    names = modeling.feature_columns(training)
    predicted = modeling.walk_forward(training, names, holdout_months(), DEFAULT_MODEL)
    return predicted.select("year_month", "date", "y_diff", "prediction")


def tune_delta_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Walk-forward error of each candidate setting over the hold-out months; the best one is
    refitted on every labelled month and saved. One row per candidate, plus the error of
    predicting no change as a yardstick."""
    training = _training(spark, data_dir)
    names = modeling.feature_columns(training)
    months = holdout_months()

    def evaluate(candidate):
        report = reliable_checkpoint(modeling.monthly_report(modeling.walk_forward(training, names, months, candidate)))
        return candidate, modeling.mean_absolute_error(report), report

    with ThreadPoolExecutor(max_workers=len(modeling.DEFAULT_GRID)) as pool:
        results = list(pool.map(evaluate, modeling.DEFAULT_GRID))
    zero = modeling.mean_absolute_error(results[0][2].withColumn("predicted_y_diff", F.lit(0.0)))
    best = min(results, key=lambda r: r[1])[0]
    model = modeling.fit(training, names, best)
    modeling.save(model, names, model_path or scratch_path(spark, "delta-model-tuned"), best)
    rows = [(c.label(), c.kind, float(mae), c == best) for c, mae, _ in results]
    rows.append(("no change", "baseline", float(zero), False))
    return spark.createDataFrame(rows, "setting string, kind string, walk_forward_mae double, chosen boolean")


def train_delta_model_by_origin(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit one model across every label's series on months before the hold-out period, save it,
    and report each label's held-out months: the true change and the mean predicted change.

    The training table grows with the number of labels; the fit runs distributed in Spark ML.
    """
    training = reliable_checkpoint(features.training_table_by_origin(spark, data_dir))
    names = modeling.feature_columns(training, keys=["origin"])
    fitted = training.where(F.col("year_month") < F.lit(settings.HOLDOUT_START))
    model = modeling.fit(fitted, names, modeling.CROSS_SERIES)
    modeling.save(model, names, model_path or scratch_path(spark, "delta-model-by-origin"), modeling.CROSS_SERIES)
    held_out = training.where(F.col("year_month").between(settings.HOLDOUT_START, settings.HOLDOUT_END))
    report = modeling.monthly_report(modeling.predict(model, held_out), keys=["origin"])
    return report.select("origin", "year_month", "y_diff", "predicted_y_diff")


def score_fitted_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the month-change model on months before the hold-out period, save it at
    ``model_path``, load it from there and predict the total of every later month, day by day."""
    path = model_path or scratch_path(spark, "delta-model")
    training = _training(spark, data_dir)
    names = modeling.feature_columns(training)
    chosen = modeling.DEFAULT_GRID[2]  # boosted trees on the pace of the month
    fitted = modeling.fit(training.where(F.col("year_month") < F.lit(settings.HOLDOUT_START)), names, chosen)
    modeling.save(fitted, names, path, chosen)
    model, _ = modeling.load(spark, path)
    later = training.where(F.col("year_month").between(settings.HOLDOUT_START, settings.HOLDOUT_END))
    return modeling.predict(model, later).select(
        "date", "year_month", F.col("users_d1").alias("last_month_users"), F.col("prediction").alias("predicted_change"),
        (F.col("users_d1") + F.col("prediction")).alias("predicted_users"), "y",
    )
