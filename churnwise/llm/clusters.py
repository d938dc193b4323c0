"""Cluster vectors around centroids, finding the nearest one in a vantage-point tree.

Each round builds a tree over the centroids and sends it to every task.  A node holds one centroid, its
vantage point, and parts the others by their distance from it.  A vector takes the node that may hold
the nearest centroid first, and leaves out a node only if all in it are farther than the best so far,
so equally near ones are still seen.  Components are integers, so distances and means are exact and
reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import make_importable
from .corpus import read_table, stored

CLUSTERS, ROUNDS, WIDTH = 40, 5, 64
#: Components are stored in steps of 1/256.
STEPS = 256
#: Larger components have no exact squared distance in 64 bits.
LARGEST = 2**27
#: Centroids in a leaf.
LEAF = 4


@dataclass
class Node:
    """Centroids to compare with, and child nodes with the range of their distances from the first."""

    points: list[int]
    children: list[tuple[float, float, int]] = field(default_factory=list)


def build_tree(centroids: np.ndarray) -> list[Node]:
    """A vantage-point tree over the centroids, its root first."""
    nodes: list[Node] = []

    def add(points: list[int]) -> int:
        place = len(nodes)
        nodes.append(Node(points if len(points) <= LEAF else points[:1]))
        if len(points) > LEAF:
            rest = np.array(points[1:])
            away = np.sqrt(((centroids[rest] - centroids[points[0]]) ** 2).sum(axis=1))
            order = np.argsort(away, kind="stable")
            for part in np.array_split(order, 2):
                nodes[place].children.append((away[part].min(), away[part].max(), add(rest[part].tolist())))
        return place

    add(list(range(len(centroids))))
    return nodes


def nearest(vectors: np.ndarray, centroids: np.ndarray, tree: list[Node]) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the smaller number on ties.

    Each vector goes on with its most promising node; vectors at the same node are compared together.
    """
    rows = np.arange(len(vectors))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    chosen = np.zeros(len(vectors), dtype=np.int32)
    bounds = np.full((len(vectors), len(tree)), np.inf)
    bounds[:, 0] = 0
    while len(rows):
        at = bounds[rows].argmin(axis=1)
        # Roots are rounded; the margin keeps a node whose bound equals the best distance.
        alive = bounds[rows, at] <= np.sqrt(best[rows].astype(np.float64)) * (1 + 1e-12) + 1e-6
        rows, at = rows[alive], at[alive]
        for place in np.unique(at):
            here, node = rows[at == place], tree[place]
            low = bounds[here, place]
            bounds[here, place] = np.inf
            first = None
            for point in node.points:
                away = ((vectors[here] - centroids[point]) ** 2).sum(axis=1)
                first = away if first is None else first
                closer = (away < best[here]) | ((away == best[here]) & (point < chosen[here]))
                best[here[closer]], chosen[here[closer]] = away[closer], point
            for least, most, child in node.children:
                far = np.sqrt(first.astype(np.float64))
                bounds[here, child] = np.maximum(low, np.maximum(least - far, far - most) - 1e-6)
    return chosen, best


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, v``: vectors of 64 finite components, each turned into ``floor(256 x)``.

    Vectors that are null, of another length, or with a component that is null, not finite or beyond
    2^27 steps are left out.
    """
    steps = F.transform("embedding", lambda x: F.floor(F.lit(float(STEPS)) * x.cast("double")))
    good = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST / STEPS, F.lit(False)))
    # A condition before the conversion, which has no result for values that aren't finite.
    return embeddings.select("vec_id", F.when((F.size("embedding") == WIDTH) & good, steps).cast("array<int>").alias("v")).where("v IS NOT NULL")


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids hash lowest, which is as good as a random choice and the same each time."""
    key = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([r.v for r in vectors.select("v", key.alias("key")).orderBy("key", "v").limit(clusters).collect()], dtype=np.int64)


def matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["v"].to_numpy()).astype(np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the exact floor of the mean of the vectors nearest to each.

    A task returns one sum per centroid, so no cluster meets in one task.
    """
    tree = build_tree(centroids)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64)
        for rows in batches:
            if len(rows):
                own = matrix(rows)
                np.add.at(total, nearest(own, centroids, tree)[0], np.hstack([own, np.ones((len(own), 1), dtype=np.int64)]))
        yield pd.DataFrame({"cluster": np.arange(len(total)), "total": list(total)})

    parts = vectors.select("v").mapInPandas(sums, "cluster int, total array<long>")
    # Sums over all tasks may not fit 64 bits; they are exact decimals, and few.
    flat = parts.select("cluster", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("sum"))
    found = {(r.cluster, r.pos): int(r["sum"]) for r in flat.collect()}
    after = centroids.copy()
    for c in range(len(centroids)):
        count = found.get((c, centroids.shape[1]), 0)
        if count:
            after[c] = [found[c, i] // count for i in range(centroids.shape[1])]
    return after


def cluster_vectors(embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """Cluster and squared distance of every whole vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    The inertias sum the distances over the vector's cluster and over all; the hash names the final
    centroid.  A centroid without vectors stays where it is.  Fewer vectors than ``clusters`` are all
    centroids; repeated rows count as often as they occur.
    """
    spark = embeddings.sparkSession
    make_importable(spark)
    vectors = stored(whole_vectors(embeddings), "vectors")
    centroids = first_centroids(vectors, clusters)
    if len(centroids):
        for _ in range(rounds):
            centroids = moved(vectors, centroids)
    tree = build_tree(centroids)

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                chosen, away = nearest(matrix(rows), centroids, tree)
                yield pd.DataFrame({"vec_id": rows["vec_id"], "cluster": chosen, "distance": away})

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    found = stored(vectors.mapInPandas(placed, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    names = spark.createDataFrame([(i, sha256(",".join(map(str, c.tolist())).encode()).hexdigest()) for i, c in enumerate(centroids)], "cluster int, centroid_sha256 string")
    totals = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")
    everything = totals.agg(F.sum("cluster_inertia").alias("inertia")).first()[0]
    # One row per centroid.
    totals = F.broadcast(totals.withColumn("inertia", F.lit(everything).cast("long")))
    return found.join(totals, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Cluster the stored embeddings around 40 centroids; see ``cluster_vectors``."""
    return cluster_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
