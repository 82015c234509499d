"""Exact near-duplicate embeddings: a metric range join partitioned by pivots.

On unit vectors a cosine of at least ``c`` is a distance of at most ``sqrt(2 - 2c)``. Every
vector belongs to the cell of its nearest pivot. The triangle inequality tells into which
other cells a vector within that distance may fall; the vector visits those, and each cell
is joined on its own, in blocks of bounded size.

Defined results: vectors that are null, zero, or hold null or non-finite components, and those
without a label or an id, link with nothing; equal vectors link with each other; repeated ids share
one result; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nowcast.llm.components import connected_components
from nowcast.session import reliable_checkpoint

LEAST_COSINE = 0.98
#: Pivots in all; their number is fixed, so they always fit in every task.
PIVOTS = 16
#: Vectors of a cell, and visitors to it, that one block holds on average.
BLOCK_ROWS = 1024


def _unit(vectors: Iterable) -> np.ndarray:
    stacked = np.stack([np.asarray(vector, dtype=np.float64) for vector in vectors])
    stacked /= np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def _cells(classes: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """Each vector once in its own cell (``home``) and once in each cell it must visit.

    With x in the cell of pivot i and y in the cell of pivot j, y is at least as near to j as to
    i; if x and y are within ``radius``, then d(x, j) <= d(x, i) + 2 * radius. The distance of x
    from the plane halfway between the pivots bounds it more closely, and both must hold.
    """
    between = np.linalg.norm(pivots[:, None] - pivots[None, :], axis=2)

    def assign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            far = np.sqrt(np.maximum(0, 2 - 2 * _unit(batch["vector"]) @ pivots.T))
            home = far.argmin(axis=1)
            near = far[np.arange(len(far)), home][:, None]
            beyond = (far**2 - near**2) / np.maximum(2 * between[home], 1e-12)
            visits = (far <= near + 2 * radius) & (beyond <= radius) & (np.arange(len(pivots)) != home[:, None])
            rows, cells = np.nonzero(visits)
            own = batch.assign(cell=home, home=True)
            yield pd.concat([own, batch.iloc[rows].assign(cell=cells, home=False)], ignore_index=True)

    fields = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in classes.schema)
    return classes.mapInPandas(assign, f"{fields}, cell int, home boolean")


def _link_block(least_cosine: float):
    """Compare a block of visitors with a block of a cell's own vectors.

    Returns each visitor's number of links and, instead of all pairs, one link from every
    linked vector to the smallest id its links lead to within the block.
    """
    def links(block: pd.DataFrame) -> pd.DataFrame:
        own, visitors = block[block["own"]], block[~block["own"]]
        if own.empty or visitors.empty:
            return pd.DataFrame({"vec_id": [], "n_links": [], "linked_to": []})
        close = _unit(visitors["vector"]) @ _unit(own["vector"]).T >= least_cosine
        theirs, ours = visitors["vec_id"].to_numpy(), own["vec_id"].to_numpy()
        close &= theirs[:, None] != ours[None, :]
        counts = close @ own["copies"].to_numpy()
        top = np.iinfo(np.int64).max
        a, b = theirs.copy(), ours.copy()
        while close.any():
            low_a = np.minimum(a, np.where(close, b[None, :], top).min(axis=1))
            low_b = np.minimum(b, np.where(close, low_a[:, None], top).min(axis=0))
            if (low_a == a).all() and (low_b == b).all():
                break
            a, b = low_a, low_b
        found = pd.DataFrame({
            "vec_id": np.concatenate([theirs, ours]),
            "n_links": np.concatenate([counts, np.zeros(len(ours), dtype=np.int64)]),
            "linked_to": np.concatenate([a, b]),
        })
        return found[(found["n_links"] > 0) | (found["vec_id"] != found["linked_to"])]

    return links


def near_duplicates(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    least_cosine: float = LEAST_COSINE, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Per row: ``vec_id``, ``n_links``, ``component_id`` (smallest id reachable) and ``kept``."""
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    largest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & (largest > 0) & (largest < float("inf"))
    classes = reliable_checkpoint(
        rows.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    chosen = classes.orderBy(F.xxhash64("vec_id", "label"), "vec_id").limit(pivots).select("vector").collect()
    if not chosen:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    # Rounding must not lose a link that lies on the boundary, hence the small allowance.
    placed = reliable_checkpoint(_cells(classes, _unit(row[0] for row in chosen), np.sqrt(2 - 2 * least_cosine) + 1e-6))
    sizes = placed.groupBy("label", "cell").agg(
        F.ceil(F.count_if("home") / block_rows).cast("int").alias("own_blocks"),
        F.ceil(F.count("*") / block_rows).cast("int").alias("visitor_blocks"),
    ).where("own_blocks > 0")
    dealt = placed.join(sizes, ["label", "cell"])

    def block(count: str):
        return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    own = dealt.where("home").select(
        "label", "cell", block("own_blocks").alias("own_block"), every("visitor_blocks").alias("visitor_block"),
        "vec_id", "vector", "copies", F.lit(True).alias("own"),
    )
    visitors = dealt.select(
        "label", "cell", every("own_blocks").alias("own_block"), block("visitor_blocks").alias("visitor_block"),
        "vec_id", "vector", "copies", F.lit(False).alias("own"),
    )
    links = reliable_checkpoint(
        own.union(visitors).groupBy("label", "cell", "own_block", "visitor_block")
        .applyInPandas(_link_block(least_cosine), "vec_id long, n_links long, linked_to long")
    )
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    groups = connected_components(links.select("vec_id", "linked_to"))
    found = (
        classes.join(counts, "vec_id", "left")
        .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    )
    return (
        rows.join(found, ["label", "vector"], "left")
        .select("vec_id", *[F.when(F.col("vec_id").isNotNull(), F.col(name)).alias(name) for name in ("n_links", "component_id")])
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, within its label."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
