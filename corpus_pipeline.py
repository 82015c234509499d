"""From raw documents to packed training sequences, in five stages.

Each stage works on all that the one before it kept; its result is written to the shared
folder and read again, so lost executors never cost more than one stage. Rejected documents
are gone for good, and all stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm import mixing, packing, quality, secrets, simhash
from nowcast.session import scratch_path


#: Shares of all tokens that the mixed documents have.
MIX = {"clean": 0.95, "toxic": 0.05}


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no rule of the base and current policies rejects."""
    return quality.keep(docs, ["base", "v1"])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return simhash.keep_one(docs)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with every credential in their texts replaced by a mark."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def target_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that domains reach their target shares; none is repeated.

    The quality rules have left next to no poor documents, so the mix has no share for them.
    """
    return mixing.choose(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), MIX)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents' tokens, each with its place in a sequence of 2048."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("target mix", target_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
