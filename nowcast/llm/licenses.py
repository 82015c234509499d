"""Recognise licence texts by the digest of their canonical wording.

A text is brought to one form - case, punctuation, copyright lines and equivalent spellings
no longer matter - and its digest is looked up among those of known licences. Whole documents
are matched against whole licences, and each line and paragraph against the notices that refer to one.

Defined results: a null text counts as an empty one and matches nothing; repeated rows of a
document give one row; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.license_texts import NOTICES, TEXTS, wordings

#: Spellings that licence matching treats as equal: each left form becomes the right one.
EQUIVALENT = {
    "licence": "license",
    "sub-license": "sublicense",
    "non-commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "organisation": "organization",
    "favour": "favor",
    "whilst": "while",
    "https:": "http:",
}
COPYRIGHT_LINE = r"(?m)^[^\p{L}\p{N}\n©(]*(copyright[ \t]*(\(c\)|©|[<\[]?(\d{4}|year))|\(c\)[ \t]*\d{4}|©|all rights reserved)[^\n]*$"


def canonical(text: Column) -> Column:
    """Canonical wording, lines kept: words in lower case with single spaces between them."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    for spelling, common in EQUIVALENT.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(common))
    return F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")


def _digest(words: Column) -> Column:
    return F.sha2(F.btrim(words), 256)


def _whole(canonical_text: Column) -> Column:
    return F.regexp_replace(canonical_text, r"\s+", " ")


def known_digests(spark: SparkSession, texts: dict[str, str] = TEXTS, notices: dict[str, str] = NOTICES) -> DataFrame:
    """``digest``, ``license`` and ``scope`` (text or notice) of known wordings."""
    table = pa.Table.from_pylist(
        [{"wording": wording, "license": name, "scope": "text"} for name, text in texts.items() for wording in wordings(text)]
        + [{"wording": text, "license": name, "scope": "notice"} for text, name in notices.items()]
    )
    known = spark.createDataFrame(table)
    return known.select(_digest(_whole(canonical(F.col("wording")))).alias("digest"), "license", "scope").distinct()


def find_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: digest of its canonical text, the licence it is, and those its lines and paragraphs name."""
    lines = docs.select(F.col(id_col).alias("doc_id"), canonical(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    # Lines that hold no word part paragraphs; one of a single line is looked up as that line.
    paragraphs = F.filter(F.split("words", r"\n *\n[ \n]*"), lambda paragraph: F.btrim(paragraph, F.lit(" \n")).contains("\n"))
    notices = F.transform(
        F.filter(F.array_distinct(F.concat(F.split("words", "\n"), F.transform(paragraphs, _whole))), lambda unit: F.btrim(unit) != ""),
        lambda unit: F.struct(_digest(unit).alias("digest"), F.lit("notice").alias("scope")),
    )
    whole = F.array(F.struct(_digest(_whole(F.col("words"))).alias("digest"), F.lit("text").alias("scope")))
    units = lines.select("doc_id", F.inline(F.concat(whole, notices)))
    return (
        units.join(known, ["digest", "scope"], "left")
        .groupBy("doc_id")
        .agg(
            F.max(F.when(F.col("scope") == "text", F.col("digest"))).alias("text_digest"),
            F.max(F.when(F.col("scope") == "text", F.col("license"))).alias("license"),
            F.array_join(F.sort_array(F.collect_set(F.when(F.col("scope") == "notice", F.col("license")))), ",").alias("notices"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence of every document: by its whole text, and by the notices in its lines."""
    return find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"), known_digests(spark))
