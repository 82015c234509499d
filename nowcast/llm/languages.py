"""Language identification by the nearest centroid of character n-grams.

A text becomes a vector of its n-grams of one to three letters, weighted by TF-IDF and normalised.
The labelled texts of each language are clustered (a language may be written in several ways), and a
text gets the language of the centroid with the greatest cosine. If even that is further away than
nearly all texts the centroid was made from, the text is predicted but not ``accepted``.

Defined results: a text that is null or has no letter is ``und`` with score 0, as are all texts if
none is labelled; labelled texts without a language are not learned from; repeated rows get equal
results; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.session import reliable_checkpoint

UNKNOWN = "und"
#: Texts of each language that are learned from, at random: about so many, or all if there are fewer.
LEARNED_TEXTS = 1000
#: Centroids of each language at most.
CENTROIDS = 4
#: Dimensions that n-grams are hashed to (a power of two).
DIMENSIONS = 1 << 13
LONGEST = 3
#: Characters that are counted at a time, and texts that are compared at a time.
BLOCK_CHARS, BLOCK_TEXTS = 1 << 20, 256
#: Share of a centroid's own texts that may be further away than an accepted one.
OUTLIERS = 0.01


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each character's code if it is a letter, else that of a blank."""
    return np.array([code if chr(code).isalpha() else 32 for code in range(0x110000)], np.uint64)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often each dimension's n-grams occur in a text; None without a letter.

    Case doesn't matter, and all that stands between two words counts as one blank.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[codes]
    blank = codes == 32
    if blank.all():
        return None
    between = np.append(False, blank[1:] & blank[:-1])
    codes = np.concatenate([[np.uint64(32)], codes[~between], [np.uint64(32)]])
    counts = np.zeros(DIMENSIONS, np.int64)
    for start in range(0, len(codes), BLOCK_CHARS):
        part = codes[start : start + BLOCK_CHARS + LONGEST - 1]
        grams = part
        for length in range(1, LONGEST + 1):
            if length > 1:
                grams = grams[: len(part) - length + 1] * np.uint64(0x110001) + part[length - 1 :]
            # An n-gram belongs to the block that it starts in.
            mixed = (grams[:BLOCK_CHARS] + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((mixed >> np.uint64(64 - DIMENSIONS.bit_length() + 1)).astype(np.int64), minlength=DIMENSIONS)
    return counts


def _vectors(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts, dtype=np.float32) * rarity
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _clustered(vectors: np.ndarray, most: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Centroids of unit vectors by cosine, and the least cosine at which each accepts a text.

    Clustering starts from the mean's nearest vector and then always adds the furthest one.
    """
    chosen = [int((vectors @ vectors.mean(axis=0)).argmax())]
    while len(chosen) < min(most, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) for i in range(len(centroids))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    cosines = vectors @ centroids.T
    own = cosines.argmax(axis=1)
    least = [np.quantile(cosines[own == i, i], OUTLIERS) if (own == i).any() else 1.0 for i in range(len(centroids))]
    return centroids, np.array(least)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with the language of each, the least cosine each accepts, and the n-grams' rarity."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    rarity: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, bool]]:
        """Language, cosine and whether the text is near enough, for each text."""
        texts = list(texts)
        for start in range(0, len(texts), BLOCK_TEXTS):
            block = [gram_counts(text) for text in texts[start : start + BLOCK_TEXTS]]
            known = [counts for counts in block if counts is not None and self.languages]
            cosines = iter(_vectors(np.stack(known), self.rarity) @ self.centroids.T if known else [])
            for counts in block:
                if counts is None or not self.languages:
                    yield UNKNOWN, 0.0, False
                    continue
                near = next(cosines)
                best = int(near.argmax())
                yield self.languages[best], float(min(max(near[best], 0.0), 1.0)), bool(near[best] >= self.least[best])


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts: int = LEARNED_TEXTS) -> LanguageModel:
    """Learn centroids from about ``texts`` texts of each language, whatever the table's size.

    Each language is clustered in one task; only its centroids return to the driver.
    """
    known = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.rand(seed=11).alias("draw")
    )
    shares = known.groupBy("lang").agg((F.lit(float(texts)) / F.count("*")).alias("share"))
    sample = reliable_checkpoint(known.join(shares, "lang").where("draw < share").select("lang", "text"))

    def counted(group: pd.DataFrame) -> np.ndarray:
        found = [counts for counts in map(gram_counts, group["text"]) if counts is not None]
        return np.stack(found).astype(np.float32) if found else np.zeros((0, DIMENSIONS), np.float32)

    def holding(group: pd.DataFrame) -> pd.DataFrame:
        counts = counted(group)
        return pd.DataFrame({"texts": [len(counts)], "holding": [(counts > 0).sum(axis=0).astype(np.int64)]})

    totals = sample.groupBy("lang").applyInPandas(holding, "texts long, holding array<long>").toPandas()
    if not totals["texts"].sum():
        return LanguageModel([], np.zeros((0, DIMENSIONS)), np.zeros(0), np.ones(DIMENSIONS))
    rarity = np.log((1 + totals["texts"].sum()) / (1 + np.sum(totals["holding"].tolist(), axis=0))).astype(np.float32) + 1

    def cluster(group: pd.DataFrame) -> pd.DataFrame:
        counts = counted(group)
        if not len(counts):
            return pd.DataFrame({"lang": [], "centroid": [], "least": []})
        centroids, least = _clustered(_vectors(counts, rarity), CENTROIDS)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": list(centroids), "least": least})

    found = sample.groupBy("lang").applyInPandas(cluster, "lang string, centroid array<float>, least double").toPandas()
    found = found.sort_values("lang", kind="stable")
    return LanguageModel(found["lang"].tolist(), np.stack(found["centroid"].tolist()), found["least"].to_numpy(), rarity)


def identify(text: Column, model: LanguageModel) -> Column:
    """A text's ``lang``, its cosine with the nearest centroid as ``score``, and ``accepted``."""
    @F.pandas_udf("lang string, score double, accepted boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(model.predict(batch), columns=["lang", "score", "accepted"])

    return predicted(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", held_out.alias("held_out"), "text", "lang")
    found = identify(F.col("text"), learn(docs.where("NOT held_out")))
    return docs.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted"
    )
