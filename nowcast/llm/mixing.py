"""Mix documents to target weights over domains they belong to only in part.

A classifier fitted on a labelled table gives every document a probability for each domain.
Nonnegative rates are then fitted by projected-gradient least squares, so that the expected
tokens of each domain match the targets. Each step is one aggregation over all documents;
only one number per domain returns to the driver.

Defined results: a null text counts as an empty one, which has no tokens; documents of no
label are still scored; without labels every domain is equally likely; repeated rows are
rated alike; an empty table gives an empty result; other columns stay untouched.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nowcast.session import reliable_checkpoint

#: Domains in the order of their class numbers, each with its target share of all tokens.
TARGETS = {"clean": 0.9, "toxic": 0.05, "poor": 0.05}
#: Labelled documents that the classifier is fitted on at most.
LABELLED_ROWS = 5000
#: Words kept for each domain as its signs.
SIGNS = 40
#: Gradient steps at most; fitting ends earlier once the targets are met to ``TOLERANCE`` of all
#: tokens, or when a step no longer brings them a fiftieth closer and a smaller mix wouldn't either.
STEPS = 30
TOLERANCE = 1e-3
REPORTED_MISS = 0.01

LOG = logging.getLogger(__name__)


def label_domain() -> Column:
    """Class number of a labelled document; toxic comes before poor."""
    return F.when(F.col("toxic") == 1, 1).when(F.col("quality") == 0, 2).otherwise(0)


def _words(text: Column) -> Column:
    """Words between blanks, tabs and line breaks; splitting at one plain character is fast."""
    spaced = F.coalesce(text, F.lit(""))
    for blank in "\n\t\r":
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    return F.filter(F.split(spaced, " "), lambda word: word != "")


def _signs(labelled: DataFrame) -> list[list[str]]:
    """For each domain the words that the largest surplus of its documents holds."""
    sizes = {row[0]: row[1] for row in labelled.groupBy("domain").count().collect()}
    counts = labelled.select("domain", F.explode(F.array_distinct(_words(F.col("text")))).alias("word")).groupBy("word").agg(
        *[F.count_if(F.col("domain") == k).alias(f"in{k}") for k in range(len(TARGETS))]
    )
    surpluses = []
    for k in range(len(TARGETS)):
        rest = sum(n for domain, n in sizes.items() if domain != k)
        others = sum((F.col(f"in{j}") for j in range(len(TARGETS)) if j != k), F.lit(0))
        surplus = F.col(f"in{k}") / max(sizes.get(k, 0), 1) - 3 * others / max(rest, 1)
        surpluses.append(F.struct(F.lit(k).alias("domain"), surplus.alias("surplus")))
    ranked = counts.select("word", F.inline(F.array(*surpluses))).where("surplus > 0.02").withColumn(
        "place", F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("surplus"), "word"))
    )
    signs: list[list[str]] = [[] for _ in TARGETS]
    for row in ranked.where(F.col("place") <= SIGNS).orderBy("domain", "place").collect():
        signs[row.domain].append(row.word)
    return signs


def _features(docs: DataFrame, text_col: str, signs: list[list[str]]) -> DataFrame:
    """Add ``tokens`` (words) and ``features``: each domain's signs found, and shares that mark junk."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        "*", _words(text).alias("all_words"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>!]+", "")).alias("symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("capitals"), F.length(text).alias("chars"),
    ).withColumn("different", F.array_distinct("all_words"))
    n = F.greatest(F.size("all_words"), F.lit(1))
    found = [F.size(F.array_intersect("different", F.array(*map(F.lit, words)).cast("array<string>"))) for words in signs]
    features = [
        *[F.least(count, F.lit(5)) for count in found],
        F.least(F.col("symbols") / n, F.lit(1.0)), F.col("capitals") / F.greatest("chars", F.lit(1)),
        F.size("different") / n, F.log1p(n),
    ]
    return counted.withColumns({
        "tokens": F.size("all_words").cast("long"), "features": F.array(*[feature.cast("double") for feature in features]),
    }).drop("all_words", "different", "symbols", "capitals", "chars")


def _add_posteriors(featured: DataFrame, weights: np.ndarray, intercepts: np.ndarray) -> DataFrame:
    """Replace ``features`` by ``posteriors``, the class probabilities of a multinomial logistic model."""
    def literal(row) -> Column:
        return F.array(*[F.lit(float(value)) for value in row])

    def score(row, bias) -> Column:
        terms = F.zip_with("features", literal(row), lambda x, w: x * w)
        return F.aggregate(terms, F.lit(max(-50.0, min(50.0, float(bias)))), lambda total, term: total + term)

    return (
        featured.withColumn("scores", F.array(*[score(row, bias) for row, bias in zip(weights, intercepts)]))
        .withColumn("raised", F.transform("scores", lambda value: F.exp(value - F.array_max("scores"))))
        .withColumn("whole", F.aggregate("raised", F.lit(0.0), lambda total, value: total + value))
        .withColumn("posteriors", F.transform("raised", lambda value: value / F.col("whole")))
        .drop("features", "scores", "raised", "whole")
    )


class DomainClassifier:
    """Domain probabilities learned from a labelled table (doc_id, quality, toxic).

    Fitted on the ``LABELLED_ROWS`` labelled documents whose ids have the smallest hashes.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS):
        chosen = labels.select("doc_id", label_domain().alias("domain")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        labelled = reliable_checkpoint(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
        self.signs = _signs(labelled)
        width = len(TARGETS) + 4
        self.weights, self.intercepts = np.zeros((len(TARGETS), width)), np.zeros(len(TARGETS))
        known = _features(labelled, "text", self.signs)
        rows = known.select("domain", *[F.col("features")[i].alias(f"f{i}") for i in range(width)])
        rows = VectorAssembler(inputCols=[f"f{i}" for i in range(width)], outputCol="x").transform(rows)
        rows = reliable_checkpoint(rows.select(F.col("domain").cast("double").alias("y"), "x"))
        if not rows.isEmpty():
            model = LogisticRegression(featuresCol="x", labelCol="y", family="multinomial", regParam=1e-3, maxIter=25).fit(rows.coalesce(4))
            count = model.numClasses
            self.weights[:count], self.intercepts[:count] = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
            self.intercepts[count:] = -math.inf

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``tokens`` and ``posteriors``, one probability per domain."""
        return _add_posteriors(_features(docs, text_col, self.signs), self.weights, self.intercepts)


def _rate(steps: list[np.ndarray], most: float) -> Column:
    """A document's rate after the given steps, from 1 on; each step is projected to [0, most]."""
    rate = F.lit(1.0)
    if not steps:
        return rate
    taken = F.array(*[F.array(*[F.lit(float(value)) for value in step]) for step in steps])

    def move(rate, step):
        change = sum((step[k] * F.col("posteriors")[k] for k in range(len(TARGETS))), F.lit(0.0))
        return F.greatest(F.lit(0.0), F.least(F.lit(float(most)), rate - change))

    return F.aggregate(taken, rate, move)


def fit_rates(
    scored: DataFrame, most: float = math.inf, total: float | None = None, targets: Mapping[str, float] = TARGETS
) -> Column:
    """Rate column over ``tokens`` and ``posteriors`` whose expected domain totals match the targets.

    A rate says how often a document is used. ``total`` is the size of the mix in tokens, by
    default that of the input, or, if no document may repeat, what its scarcest domain allows.
    Gradients are scaled by the domains' token covariance, so few steps are needed. Each step
    reads ``scored`` again, so it should be a checkpoint or a written table. Shares that miss their
    targets by more than ``REPORTED_MISS`` are logged as a warning.
    """
    domains = range(len(TARGETS))
    p = [F.col("posteriors")[k] for k in domains]
    row = scored.agg(*[F.sum(F.col("tokens") * p[i]) for i in domains], *[F.sum(F.col("tokens") * p[i] * p[j]) for i in domains for j in domains]).first()
    if row[0] is None:
        return F.lit(1.0)
    have, spread = np.array(row[: len(TARGETS)]), np.array(row[len(TARGETS) :]).reshape(len(TARGETS), -1)
    shares = np.array([targets.get(name, 0.0) for name in TARGETS])
    if total is None:
        total = have.sum() if most == math.inf else most * min(have[k] / shares[k] for k in domains if shares[k] > 0)
    wanted = total * shares
    scale = np.linalg.pinv(spread + np.eye(len(TARGETS)) * 1e-9 * max(have.sum(), 1))
    steps: list[np.ndarray] = []
    before = math.inf
    for _ in range(STEPS):
        surplus = have - wanted
        distance = float(np.linalg.norm(surplus))
        if distance <= TOLERANCE * max(total, 1):
            break
        if distance > 0.98 * before:
            # A domain that can't fill its part also lost what it had in documents left out: mix less.
            filled = min(have[k] / wanted[k] for k in domains if wanted[k] > 0)
            if most == math.inf or filled > 1 - REPORTED_MISS:
                break
            total, distance = total * filled, math.inf
            wanted = total * shares
            surplus = have - wanted
        before = distance
        steps.append(scale @ surplus)
        have = np.array(scored.select("*", _rate(steps, most).alias("rate")).agg(*[F.sum(F.col("rate") * F.col("tokens") * p[k]) for k in domains]).first())
    reached = have / max(have.sum(), 1e-9)
    if np.abs(reached - shares).max() > REPORTED_MISS:
        LOG.warning("the mix has shares %s instead of %s", dict(zip(TARGETS, reached.round(3).tolist())), dict(targets))
    return _rate(steps, most)


def choose(docs: DataFrame, labels: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """Documents drawn by their rates, none repeated; a document's draw follows from its id.

    The mix is as large as its scarcest domain allows, so a target should not ask for more of a
    domain than the documents hold.
    """
    packed = docs.select(F.struct("*").alias("row"), "text")
    classifier = DomainClassifier(docs, labels)
    # Counting here also keeps the optimiser from repeating the scores inside the filter.
    scored = classifier.score(packed).observe(f"scored_documents_{uuid.uuid4().hex}", F.count("*").alias("rows"))
    drawn = F.pmod(F.xxhash64("row.doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    rate = fit_rates(reliable_checkpoint(scored.select("tokens", "posteriors")), most=1.0, targets=targets)
    return scored.where(drawn < rate).select("row.*")


def document_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens, domain probabilities and mixing rate of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    classifier = DomainClassifier(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = reliable_checkpoint(classifier.score(docs).drop("text"))
    rate = fit_rates(scored)
    return scored.select(
        "doc_id", "tokens", *[F.col("posteriors")[k].alias(f"p_{name}") for k, name in enumerate(TARGETS)], rate.alias("rate")
    )
