"""Scoring: a saved model applied to feature rows, the baseline it adds to, and the monthly and
daily outputs derived from the scored rows.

A linear model stored as terms (intercept + weight per named feature) is compiled into one
Column expression, so scoring is a projection inside whole-stage code generation and the
feature plan computes only the columns the model names. A fitted Spark ML pipeline is applied
with ``transform``, and any other saved Python model in batches of rows. All run on the
executors, and nothing is collected except the model's own parameters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nowcast.operators.windows import first_n_per_month
from nowcast.plans.python_models import PythonModel


@dataclass(frozen=True)
class LinearModel:
    """Prediction = intercept + sum of weight x feature, a NULL feature counting as 0."""

    name: str
    intercept: float
    terms: tuple[tuple[str, float], ...]

    @property
    def features(self) -> list[str]:
        """The model's feature names, in its own order."""
        return [f for f, _ in self.terms]

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for feature, weight in self.terms:
            expr = expr + F.lit(float(weight)) * F.coalesce(F.col(feature).cast("double"), F.lit(0.0))
        return expr


def load_linear_model(model_terms: DataFrame, name: str) -> LinearModel:
    """Read one model's terms (position 0 is the intercept, NULL feature) ordered by position.

    A model names at most the columns of one feature table, so its terms fit on the driver.
    """
    rows = (
        model_terms.where(F.col("model_name") == F.lit(name))
        .select("position", "feature", "weight")
        .orderBy("position")
        .collect()
    )
    if not rows:
        raise ValueError(f"model {name!r} has no terms")
    intercept = sum(r["weight"] for r in rows if r["feature"] is None)
    terms = tuple((r["feature"], r["weight"]) for r in rows if r["feature"] is not None)
    return LinearModel(name=name, intercept=intercept, terms=terms)


def score(features: DataFrame, model, output: str = "prediction") -> DataFrame:
    """Add the model's prediction to every feature row.

    ``model`` is a :class:`LinearModel`, a :class:`~nowcast.plans.python_models.PythonModel` or a
    fitted Spark ML model whose ``transform`` writes a ``prediction`` column (see
    :mod:`nowcast.plans.modeling`).
    """
    if isinstance(model, (LinearModel, PythonModel)):
        unknown = [name for name in model.features if name not in features.columns]
        if unknown:
            raise ValueError(f"model {model.name!r} needs columns that the features lack: {', '.join(unknown)}")
        return features.withColumn(output, model.prediction())
    scored = model.transform(features)
    if output != "prediction":
        scored = scored.withColumnRenamed("prediction", output)
    keep = [*features.columns, output]
    return scored.select(*keep)


def add_baseline(scored: DataFrame, prediction: str = "prediction", output: str = "nowcast") -> DataFrame:
    """The month total: baseline (last known monthly users) plus the predicted change."""
    return scored.withColumn(output, F.col("baseline") + F.col(prediction))


def scale_prediction(scored: DataFrame, factor: float, prediction: str = "prediction",
                     output: str = "nowcast") -> DataFrame:
    """The oldest variant's month total: the prediction times a factor, with no baseline."""
    return scored.withColumn(output, F.col(prediction) * F.lit(float(factor)))


def first_n_mean(daily: DataFrame, keys: Sequence[str], value: str, n: int = 7) -> DataFrame:
    """Per series and month: the mean of ``value`` over the month's first ``n`` rows present,
    truncated toward zero, and how many rows were used. Later rows never change it."""
    first = first_n_per_month(daily, keys, n)
    return first.groupBy(*keys, "year_month").agg(
        F.avg(value).cast("long").alias("first_n_mean"),
        F.count(F.lit(1)).cast("int").alias("n_dates"),
    )


def latest_period_rows(daily: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of each series' newest month present.

    A window maximum over each series' rolled-up rows (one per date, so a window partition is
    bounded by the length of the history), instead of a semi-join whose second branch would
    read the raw table again.
    """
    newest = F.max("year_month").over(Window.partitionBy(*keys))
    return daily.withColumn("_newest", newest).where(F.col("year_month") == F.col("_newest")).drop("_newest")


def predict_outputs(scored: DataFrame, keys: Sequence[str], value: str = "nowcast", n: int = 7):
    """The two published outputs of a scored feature table.

    * month: per series and month, the truncated mean of the first ``n`` days' values;
    * day: the date and value of every row in each series' newest month.
    """
    month = first_n_mean(scored, keys, value, n).select(*keys, "year_month", F.col("first_n_mean").alias(value))
    day = latest_period_rows(scored, keys).select(*keys, "date", value)
    return month, day
