"""Saved Python models applied to feature rows on the executors.

Any object with ``feature_name_`` (the columns it was trained on, in order) and ``predict`` can
score a feature table, whatever library it comes from. The file's content is broadcast, so each
worker receives it once, and the model sees only its own columns, in batches of rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PythonModel:
    """A saved model: the features it names and the broadcast content of its file."""

    name: str
    features: list[str]
    content: Broadcast
    read: Callable[[bytes], object]

    def prediction(self) -> Column:
        """What the model returns for each row. Features arrive as floating-point numbers, NULL as NaN."""
        content, read = self.content, self.read

        @F.pandas_udf("double")
        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            model = read(content.value)
            for batch in batches:
                yield pd.Series(model.predict(batch) if len(batch) else [], dtype="float64")

        return predict(F.struct(*[F.col(f"`{name}`").cast("double").alias(name) for name in self.features]))


def load(spark: SparkSession, path: str, read: Callable[[bytes], object] = pickle.loads) -> PythonModel:
    """Load a saved model from any storage that Spark reads.

    ``read`` turns the file's content into the object, for files that are not plain pickles. A
    pickle can run code when it is loaded, so load only files from a source you trust.
    """
    content = bytes(spark.read.format("binaryFile").load(path).select("content").first()[0])
    model = read(content)
    for member in ("feature_name_", "predict"):
        if not hasattr(model, member):
            raise TypeError(f"the model saved at {path} has no {member}")
    return PythonModel(path, [str(name) for name in model.feature_name_], spark.sparkContext.broadcast(content), read)


def save(spark: SparkSession, model: object, path: str) -> None:
    """Save a model to one new file on any storage that Spark writes; an existing file is an error.

    Classes defined in a script or notebook are saved along with the model.
    """
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    file = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    try:
        file.write(cloudpickle.dumps(model))
    finally:
        file.close()
