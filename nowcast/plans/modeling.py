"""Fitting, evaluating and tuning the month-change model.

The model predicts ``y_diff`` (a month's total users minus the previous present month's) from
a day's features, so that a score plus the baseline gives the month total. It is a Spark ML
``Pipeline`` whose first stage turns every feature into a value (NULL read as 0) and a
missing-value flag, so NULL features are allowed both when fitting and when scoring and the
saved model carries its own handling. The assembler's input columns are the model's ordered
feature list.

Days of one month share a label, so data is always split by month: a model evaluated on month
``m`` is fitted only on rows of months before ``m``.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, ShortType


LABEL = "y_diff"
TARGET = "scaled_y_diff"
NON_FEATURES = ("y", "y_diff", "date", "year_month")
NUMERIC = (DoubleType, FloatType, IntegerType, LongType, ShortType)


def feature_columns(training: DataFrame, keys: Sequence[str] = ()) -> list[str]:
    """Numeric columns usable as features: everything but labels, dates, month key and keys."""
    excluded = set(NON_FEATURES) | set(keys)
    return [f.name for f in training.schema.fields if f.name not in excluded and isinstance(f.dataType, NUMERIC)]


@dataclass(frozen=True)
class ModelSettings:
    """One candidate model.

    ``kind`` is ``"linear"`` (elastic net) or ``"gbt"`` (boosted trees). With ``scale`` set to
    a feature name the regressor learns ``y_diff / scale`` and the pipeline multiplies its
    output back, so months of very different size share one relation. ``derived`` adds
    features as ``(name, SQL expression)`` pairs computed inside the pipeline; ``only``
    restricts the table's own features to the named ones (an empty tuple keeps none).
    """

    kind: str = "linear"
    params: dict = field(default_factory=dict)
    scale: str | None = None
    derived: tuple = ()
    only: tuple | None = None

    def label(self) -> str:
        inner = ", ".join(f"{k}={v}" for k, v in sorted(self.params.items()))
        extra = f", scale={self.scale}" if self.scale else ""
        extra += f", derived={len(self.derived)}" if self.derived else ""
        extra += f", only={len(self.only)}" if self.only is not None else ""
        return f"{self.kind}({inner}{extra})"


# Month-to-date users relative to last month's total, and that ratio stretched by the share
# of the month elapsed: the signal a mid-month day carries about the month's change.
PROGRESS_FEATURES = (
    ("progress_ratio", "users_partial / NULLIF(CAST(users_d1 AS DOUBLE), 0)"),
    ("progress_ratio_by_elapsed", "users_partial / NULLIF(CAST(users_d1 AS DOUBLE) * frac_of_month, 0)"),
    ("progress_ratio_x_elapsed", "frac_of_month * users_partial / NULLIF(CAST(users_d1 AS DOUBLE), 0)"),
)


def _null_handling(features: Sequence[str], derived: Sequence[tuple[str, str]] = ()) -> SQLTransformer:
    parts = []
    source = "__THIS__"
    if derived:
        source = "(SELECT *, " + ", ".join(f"{expr} AS `{name}`" for name, expr in derived) + " FROM __THIS__)"
    for f in [*features, *[name for name, _ in derived]]:
        parts.append(f"COALESCE(CAST(`{f}` AS DOUBLE), 0D) AS `{f}__value`")
        parts.append(f"CAST(`{f}` IS NULL AS DOUBLE) AS `{f}__missing`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(parts) + f" FROM {source}")


def _usable_scale(scale: str, typical: float) -> str:
    """SQL for the scale of a row: its own, or a typical one where it is NULL or zero."""
    return f"COALESCE(NULLIF(CAST(`{scale}` AS DOUBLE), 0D), {float(typical)!r}D)"


def build_pipeline(
    features: Sequence[str], settings: ModelSettings = ModelSettings(), typical_scale: float = 1.0
) -> Pipeline:
    """Unfitted pipeline: NULL handling, assembly in the given feature order, regressor."""
    if settings.only is not None:
        features = [f for f in features if f in settings.only]
    names = [*features, *[name for name, _ in settings.derived]]
    inputs = [c for f in names for c in (f"{f}__value", f"{f}__missing")]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    label = TARGET if settings.scale else LABEL
    output = "scaled_prediction" if settings.scale else "prediction"
    common = {"featuresCol": "features", "labelCol": label, "predictionCol": output}
    if settings.kind == "linear":
        regressor = LinearRegression(standardization=True, **common, **settings.params)
    elif settings.kind == "gbt":
        regressor = GBTRegressor(seed=7, **common, **settings.params)
    else:
        raise ValueError(f"unknown model kind {settings.kind!r}")
    stages = [_null_handling(features, settings.derived), assembler, regressor]
    if settings.scale:
        stages.append(
            SQLTransformer(
                statement=f"SELECT *, scaled_prediction * {_usable_scale(settings.scale, typical_scale)} AS prediction FROM __THIS__"
            )
        )
    return Pipeline(stages=stages)


def trainable(training: DataFrame, scale: str | None = None, typical_scale: float = 1.0) -> DataFrame:
    """Rows with a known label, which is divided by the row's scale if one is named."""
    rows = training.where(F.col(LABEL).isNotNull())
    if scale:
        rows = rows.withColumn(TARGET, F.col(LABEL) / F.expr(_usable_scale(scale, typical_scale)))
    return rows


def fit(training: DataFrame, features: Sequence[str], settings: ModelSettings = ModelSettings()) -> PipelineModel:
    """Fit on the rows with a known label; one without a usable scale takes the mean of the others."""
    typical = 1.0
    if settings.scale:
        known = F.col(settings.scale).cast("double")
        typical = training.where(known != 0).agg(F.avg(known)).first()[0] or 1.0
    return build_pipeline(features, settings, typical).fit(trainable(training, settings.scale, typical))


def model_features(features: Sequence[str], settings: ModelSettings) -> list[tuple[str, str | None]]:
    """The features a model consumes, in assembler order: table columns (expression ``None``)
    then derived features with their SQL expressions."""
    base = [f for f in features if settings.only is None or f in settings.only]
    return [(f, None) for f in base] + [(name, expr) for name, expr in settings.derived]


def save(model: PipelineModel, features: Sequence[str], path: str, settings: ModelSettings | None = None) -> None:
    """Save the fitted pipeline and, beside it, its ordered feature list as a small table, in a
    new folder (an existing one is an error, never replaced).

    With ``settings`` the list holds exactly the features the model consumes (table columns,
    then derived features with their expressions); otherwise the given columns.
    """
    model.write().save(f"{path}/pipeline")
    spark = SparkSession.getActiveSession()
    used = model_features(features, settings) if settings is not None else [(f, None) for f in features]
    rows = [(i, name, expr) for i, (name, expr) in enumerate(used, start=1)]
    table = spark.createDataFrame(rows, "position int, feature string, expression string")
    table.coalesce(1).write.mode("errorifexists").parquet(f"{path}/features")


def load(spark: SparkSession, path: str) -> tuple[PipelineModel, list[str]]:
    """Load a saved pipeline and its ordered feature list."""
    features = [r["feature"] for r in spark.read.parquet(f"{path}/features").orderBy("position").collect()]
    return PipelineModel.load(f"{path}/pipeline"), features


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with a ``prediction`` column; the helper columns of the pipeline are dropped."""
    return model.transform(rows).select(*rows.columns, "prediction")


def monthly_report(predicted: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per series and month: the true ``y_diff`` and the mean prediction over the month's days."""
    return predicted.groupBy(*keys, "year_month").agg(
        F.first(LABEL, ignorenulls=True).alias(LABEL), F.avg("prediction").alias("predicted_y_diff")
    )


def walk_forward(
    training: DataFrame,
    features: Sequence[str],
    test_months: Sequence[int],
    settings: ModelSettings = ModelSettings(),
    parallelism: int = 4,
) -> DataFrame:
    """For each test month, fit on strictly earlier months and predict that month's rows.

    Pass a checkpointed training table, so every fit reads materialised rows instead of
    recomputing the feature plan. Fits are independent Spark jobs submitted from a small pool
    of driver threads, so the cluster runs several at once.
    """
    base = training

    def one(month: int) -> DataFrame:
        model = fit(base.where(F.col("year_month") < F.lit(month)), features, settings)
        return predict(model, base.where(F.col("year_month") == F.lit(month)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        parts = list(pool.map(one, test_months))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def mean_absolute_error(report: DataFrame, prediction: str = "predicted_y_diff") -> float:
    """MAE of monthly predictions over months with a known label (one small aggregate)."""
    row = report.where(F.col(LABEL).isNotNull()).agg(F.avg(F.abs(F.col(prediction) - F.col(LABEL)))).first()
    return float(row[0]) if row[0] is not None else float("nan")


# Month-to-date users over last month's total, divided by the share of the month elapsed:
# an estimate of this month's total relative to last month's.
PACE = (("progress_ratio_by_elapsed", PROGRESS_FEATURES[1][1]),)

# The month's change implied by its pace: month-to-date users stretched to the whole month by
# the share elapsed, minus last month's total. Unscaled, so series of any size share one model.
PACE_CHANGE = (("pace_change", "users_partial / NULLIF(frac_of_month, 0) - users_d1"),)

# One model across many series: boosted trees on the implied change and its inputs.
CROSS_SERIES = ModelSettings(
    "gbt", {"maxDepth": 3, "maxIter": 30}, derived=PACE_CHANGE, only=("frac_of_month", "users_d1", "users_partial")
)

DEFAULT_GRID = (
    ModelSettings("linear", {"regParam": 0.0}, scale="users_d1", derived=PACE, only=()),
    ModelSettings("linear", {"regParam": 0.0}, scale="users_d1", derived=PROGRESS_FEATURES, only=("frac_of_month",)),
    ModelSettings("gbt", {"maxDepth": 2, "maxIter": 20}, scale="users_d1", derived=PACE, only=("frac_of_month",)),
    ModelSettings("linear", {"regParam": 0.1, "elasticNetParam": 1.0}, scale="users_d1", derived=PROGRESS_FEATURES),
)


def grid(kinds: dict[str, dict[str, Sequence]]) -> list[ModelSettings]:
    """Cartesian product of parameter values per model kind."""
    out = []
    for kind, params in kinds.items():
        names = sorted(params)
        for values in itertools.product(*[params[n] for n in names]):
            out.append(ModelSettings(kind, dict(zip(names, values))))
    return out
