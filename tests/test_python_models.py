"""Saved Python models: what they receive, and that any object with the two members can score."""

from __future__ import annotations

import pickle

import pytest
from pyspark import cloudpickle

from nowcast.plans import publish, python_models, scoring
from test_golden import D, DAILY, MONTHLY, MTD, traffic


def rounded():
    """A model whose class only this process knows: it rounds its last feature, -1 where that is missing."""

    class Rounded:
        feature_name_ = ["b", "a b"]

        def predict(self, X):
            assert list(X.columns) == self.feature_name_ and set(map(str, X.dtypes)) == {"float64"}
            return [-1.0 if value != value else round(value) for value in X["a b"]]

    return Rounded()


def saved(spark, tmp_path, model):
    path = str(tmp_path / "model.pkl")
    python_models.save(spark, model, path)
    return python_models.load(spark, path)


def test_features_arrive_in_order_as_numbers_and_null_as_nan(spark, tmp_path):
    rows = spark.createDataFrame([(1.4, 2.6, 7, "x"), (None, None, 8, "y"), (3.0, 4.2, None, None)], "`a b` double, b double, c int, d string")
    for size in ("1", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
        try:
            scored = scoring.score(rows, saved(spark, tmp_path / size, rounded())).collect()
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        assert [(row.c, row.d, row.prediction) for row in scored] == [(7, "x", 1.0), (8, "y", -1.0), (None, None, 3.0)]


def test_files_in_other_formats_need_only_a_reader(spark, tmp_path):
    path = tmp_path / "model.bin"
    path.write_bytes(b"header" + cloudpickle.dumps(rounded()))
    model = python_models.load(spark, str(path), read=lambda content: pickle.loads(content[6:]))
    rows = spark.createDataFrame([(2.2, 0.0)], "`a b` double, b double")
    assert scoring.score(rows, model, "figure").first().figure == 2.0


def test_unsuited_objects_and_unknown_columns_are_refused(spark, tmp_path):
    with pytest.raises(TypeError, match="feature_name_"):
        saved(spark, tmp_path / "text", "no model")
    model = saved(spark, tmp_path / "model", rounded())
    with pytest.raises(ValueError, match="lack: b"):
        scoring.score(spark.createDataFrame([(1.0,)], "`a b` double"), model)
    with pytest.raises(Exception, match="already exists"):
        python_models.save(spark, rounded(), str(tmp_path / "model" / "model.pkl"))


def test_live_run_with_a_python_model_equals_the_linear_one(spark, tmp_path):
    class Linear:
        feature_name_ = ["users", "users_diff_7d"]

        def predict(self, X):
            return (X["users"] * 9 / 64 + X["users_diff_7d"].fillna(0)).to_numpy()

    tables = [traffic(spark, [(d, "A", u) for d, u in rows]) for rows in (DAILY, MTD, MONTHLY)]
    models = [saved(spark, tmp_path, Linear()), scoring.LinearModel("same", 0.0, (("users", 9 / 64), ("users_diff_7d", 1.0)))]
    results = [
        publish.run(*tables, model, as_of=D(2023, 3, 9), run_ts="2023-03-09 06:00:00", source_name="a", allowed=["A"], value_column="v")
        for model in models
    ]
    assert [[sorted(map(tuple, part.collect())) for part in result] for result in results[:1]] == [
        [sorted(map(tuple, part.collect())) for part in result] for result in results[1:]
    ]
