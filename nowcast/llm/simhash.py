"""Near-duplicate documents by SimHash, compared through pivot distance tables.

A document's fingerprint is the majority vote, bit by bit, of the hashes of its word
shingles. Two fingerprints are linked when at most ``MAX_BITS`` bits differ.

Defined results: a null or blank text has fingerprint zero and links like any other;
repeated rows share a component; an empty table gives an empty result; other columns of the
input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.components import connected_components
from nowcast.session import reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 1 << 16

#: Reference fingerprints whose Hamming distances are tabled for every document. On a range of 28
#: bits, twelve distances tell random fingerprints apart nearly as well as the bits themselves.
PIVOTS = [xxhash.xxh64_intdigest(f"pivot {i}") for i in range(12)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text, from words in ASCII lower case; shingles count as often as they occur."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles, count = iter([b" ".join(words)]), 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, count, BLOCK):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, min(BLOCK, count - start))
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and 64-bit ``fingerprint`` of every row."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(text, shingle_words) for text in batch], dtype="int64")

    return docs.select(F.col(id_col).alias("doc_id"), of(F.col(text_col)).alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _masks(max_bits: int) -> list[int]:
    """Bit ranges of which two fingerprints within ``max_bits`` must agree on at least one.

    The 64 bits are cut into ``max_bits + 1`` blocks, one of which must be equal; the bits
    outside it are cut again in the same way. Each mask joins an outer and an inner block.
    """
    def blocks(places: list[int]) -> list[list[int]]:
        return [list(part) for part in np.array_split(places, max_bits + 1)]

    masks = []
    for outer in blocks(list(range(64))):
        rest = [place for place in range(64) if place not in set(outer)]
        masks += [_signed(sum(1 << int(place) for place in [*outer, *inner])) for inner in blocks(rest)]
    return masks


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of distinct fingerprints at most ``max_bits`` apart, each pair once.

    ``prints`` has one row for each distinct ``fingerprint``. Distances to the pivots are tabled
    once for the whole fingerprint and once for each bit range. A close pair is equal on some
    range, so all its pivot distances there are equal too: candidates are the rows with the same
    distances on a range. They are discarded if any distance of the whole fingerprints differs by
    more than ``max_bits`` (by the triangle inequality they can't be close), and only survivors
    are compared bit by bit. A pair that meets on several ranges counts at the first equal one.
    """
    masks = [F.lit(mask) for mask in _masks(max_bits)]

    def distances(bits: Column) -> list[Column]:
        return [F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(_signed(p))).bitwiseAND(bits)).cast("byte") for p in PIVOTS]

    table = prints.select("fingerprint", F.array(*distances(F.lit(-1))).alias("distances"))
    keyed = table.select("*", F.posexplode(F.array(*masks)).alias("range", "bits")).select(
        "fingerprint", "distances", "range", F.xxhash64(*distances(F.col("bits"))).alias("range_distances")
    )
    a, b = keyed.alias("a"), keyed.alias("b")
    difference = F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))
    first_range = F.coalesce(*[F.when(difference.bitwiseAND(mask) == 0, F.lit(i)) for i, mask in enumerate(masks)])
    near_pivots = F.lit(True)
    for i in range(len(PIVOTS)):
        near_pivots &= F.abs(F.col("a.distances")[i] - F.col("b.distances")[i]) <= max_bits
    return a.join(
        b,
        (F.col("a.range") == F.col("b.range")) & (F.col("a.range_distances") == F.col("b.range_distances"))
        & (F.col("a.fingerprint") < F.col("b.fingerprint"))
        & near_pivots
        & (F.bit_count(difference) <= max_bits)
        & (first_range == F.col("a.range")),
    ).select(F.col("a.fingerprint").alias("left"), F.col("b.fingerprint").alias("right"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and component of every row: ``doc_id``, ``fingerprint``, ``component_id``.

    The component is named by its smallest document id. Equal fingerprints are merged before
    any comparison, so thousands of copies cost one row.
    """
    prints = reliable_checkpoint(fingerprints(docs, id_col, text_col, shingle_words))
    classes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(classes, max_bits))
    merged = classes.join(groups, classes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = merged.join(named, "component").select("fingerprint", "component_id")
    return prints.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group of near copies: that with the smallest id; a null id comes last.

    Rows are told apart by id and text together, so ids that are null or shared by different
    texts never cost a group its only document.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.sha2(F.col(text_col), 256).alias("digest"))
    rows = docs.select(key.alias("key"), F.col(text_col).alias("text"), F.struct("*").alias("row"))
    first = near_duplicates(rows, "key").where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    # Both steps need the rows parted by the same key, so the texts are shuffled once.
    return rows.select("key", "row").join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def hex_digits(value: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", hex_digits(F.col("fingerprint")))
