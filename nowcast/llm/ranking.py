"""Rank documents for many queries at once by searching in reverse.

The queries (items) are indexed instead of the documents: an inverted index over the items' terms
is broadcast, and each document's term counts are streamed through it. Every task keeps a bounded
heap of the best documents per item, and the heaps are merged at the end. Items are taken in blocks
of bounded size, so any number of them can be searched.

A document's score for an item sums, over the item's terms, the term's weight (rare terms weigh
more) times a share that grows with the term's count in the document and levels off, sooner in short
documents. Weights are floored, and all else is whole-number arithmetic, so results are the same on
every machine.

Defined results: a null text counts as an empty one, which has no terms; documents without an id
count in the statistics but are never returned; repeated documents are ranked one by one, repeated items
once; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BEST = 10
#: Terms, repeats included, of the items that one pass over the documents serves.
BLOCK_TERMS = 1_000_000
#: Share in percent by which a document's length counts.
LENGTH_SHARE = 75
#: Heaps of an item that are first merged with each other; then the results are.
MERGE_GROUPS = 64

#: ASCII letters (made small), digits and all bytes of other characters stay; the rest parts terms.
FOLDED = bytes(byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


class ItemIndex:
    """Inverted index over items: for each term, the items that hold it and how often."""

    def __init__(self, items: list[list[bytes]]):
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for number, words in enumerate(items):
            for term, count in Counter(words).items():
                postings.setdefault(term, []).append((number, count))
        self.size = len(items)
        self.place = {term: i for i, term in enumerate(postings)}
        self.begin = np.cumsum([0, *map(len, postings.values())])
        flat = [posting for found in postings.values() for posting in found]
        self.item = np.array([number for number, _ in flat], np.int64)
        self.weight = np.array([count for _, count in flat], np.int64)

    def weigh(self, documents: int, holding: np.ndarray) -> None:
        """Turn counts into weights, given the number of documents and of those holding each term."""
        rarity = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holding]
        self.weight = self.weight * np.repeat(np.array(rarity, np.int64), np.diff(self.begin))

    def scores(self, counts: Counter, length_part: int) -> np.ndarray:
        """A document's score for every item."""
        found = [(self.place[term], count) for term, count in counts.items() if term in self.place]
        total = np.zeros(self.size, np.int64)
        if found:
            places, tf = np.array(found, np.int64).T
            share = 1_000_000_000 * tf // (1000 * tf + 8 * length_part)
            many = self.begin[places + 1] - self.begin[places]
            at = np.arange(many.sum()) + np.repeat(self.begin[places] - np.cumsum(many) + many, many)
            np.add.at(total, self.item[at], self.weight[at] * np.repeat(share, many))
        return total


def _statistics(docs: DataFrame, index: ItemIndex) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all their terms, and the documents that hold each term of the index."""
    shared = docs.sparkSession.sparkContext.broadcast(index.place)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, holding, documents, length = shared.value, Counter(), 0, 0
        for batch in batches:
            for text in batch["text"]:
                words = terms(text)
                documents, length = documents + bool(words), length + len(words)
                holding.update(place.keys() & words)
        found = [(place[term], n) for term, n in holding.items()]
        yield pd.DataFrame([(-1, documents), (-2, length), *found], columns=["place", "n"])

    totals = docs.select("text").mapInPandas(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    by_place = dict(zip(totals["place"], totals["n"]))
    return int(by_place.get(-1, 0)), int(by_place.get(-2, 0)), np.array([by_place.get(i, 0) for i in range(len(index.place))])


def _best(docs: DataFrame, index: ItemIndex, documents: int, length: int, best: int) -> DataFrame:
    """Each task's ``best`` documents per item: ``item``, ``doc_id``, ``score``."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def rank(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.size)]
        # The worst place of each full heap: only documents that beat it are looked at.
        least, its_id = np.zeros(index.size, np.int64), np.full(index.size, np.iinfo(np.int64).min)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = terms(text)
                if not words:
                    continue
                doc_id = int(doc_id)
                scores = index.scores(Counter(words), 100 - LENGTH_SHARE + LENGTH_SHARE * len(words) * documents // length)
                for item in np.flatnonzero((scores > least) | (scores == least) & (doc_id < its_id)):
                    heap, entry = heaps[item], (int(scores[item]), -doc_id)
                    if len(heap) < best:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heapreplace(heap, entry)
                    if len(heap) == best:
                        least[item], its_id[item] = heap[0][0], -heap[0][1]
        rows = [(item, -key, score) for item, heap in enumerate(heaps) for score, key in heap]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    return docs.where("doc_id IS NOT NULL").mapInPandas(rank, "item long, doc_id long, score long")


def _merged(heaps: DataFrame, best: int) -> DataFrame:
    """The ``best`` documents of each item over all tasks, with their ``rank``."""
    order = [F.desc("score"), "doc_id"]
    place = F.row_number().over(Window.partitionBy("item", "part").orderBy(*order))
    heaps = heaps.withColumn("part", F.spark_partition_id() % MERGE_GROUPS).withColumn("place", place).where(F.col("place") <= best)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(*order))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= best).select("item", "rank", "doc_id", "score")


def search(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", best: int = BEST, block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """The ``best`` documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` (above 0).

    Equal scores are ranked by document id. Statistics cover all documents, whatever the items.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    schema = items.select(F.lit(0).cast("long").alias("item"), "item_id").schema

    def searched(block: list[tuple]) -> DataFrame:
        index = ItemIndex([words for _, words in block])
        documents, length, holding = _statistics(docs, index)
        index.weigh(documents, holding)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], schema)
        found = _merged(_best(docs, index, documents, length, best), best)
        return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")

    results, block, held = [], [], 0
    for item_id, text in items.distinct().toLocalIterator():
        block.append((item_id, terms(text)))
        held += len(block[-1][1]) + 1
        if held >= block_terms:
            results.append(searched(block))
            block, held = [], 0
    return reduce(DataFrame.union, [*results, searched(block)])


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
