"""Approximate nearest neighbours with a navigable small-world graph per shard.

Vectors are spread over shards by a hash.  A shard's graph is hierarchical: every level holds a
sixteenth of the level below, and a vector's links on a level go to near vectors in different
directions.  The graph is stored as flat arrays of neighbours.  A search walks down the
levels and explores the lowest one with a beam; all queries of a block walk together, one NumPy
step for all.  The best of every shard are merged with their exact inner products.

Equal vectors are one vector in the graph and in the search.  A group of copies larger than a
vector's links would otherwise link only to itself.  Their rows come back in after the search.

Inner products are not distances.  For the graph alone, vectors get one more component that
gives all of them the same length, which makes nearest and largest product the same thing.
"""

from __future__ import annotations

import io

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.ranking import number_rows
from ..session import make_importable
from .corpus import read_table, small_side, stored

SHARD = 8192
#: Queries that search a shard together.
BLOCK = 2048
LINKS = 32
BEAM = 100
LEVEL_RATIO = 16


def spread_links(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of each vector: near ones that are closer to it than to a nearer neighbour.

    Places left free are filled with links back and then with the nearest passed over.
    """
    n = len(vectors)
    k = min(2 * links, n - 1)
    out = np.full((n, links), -1, dtype=np.int32)
    if k < 1:
        return out
    taken = np.zeros(n, dtype=np.int64)
    skipped = np.full((n, links), -1, dtype=np.int32)
    for a in range(0, n, 1024):
        own = vectors[a : a + 1024]
        rows = np.arange(len(own))
        near = own @ vectors.T
        near[rows, a + rows] = -np.inf
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        best = np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, axis=1), axis=1, kind="stable"), axis=1)
        close = np.take_along_axis(near, best, axis=1)
        among = np.einsum("qid,qjd->qij", vectors[best], vectors[best])
        kept = np.zeros((len(own), k), dtype=bool)
        for i in range(k):
            hidden = (among[:, i, :] > close[:, i, None]) & kept
            kept[:, i] = ~hidden.any(axis=1) & (kept.sum(axis=1) < links // 2)
        order = np.argsort(~kept, axis=1, kind="stable")
        ranked = np.take_along_axis(best, order, axis=1)
        count = kept.sum(axis=1)
        for j in range(min(links, k)):
            first = j < count
            out[a + rows[first], j] = ranked[first, j]
            later = np.minimum(count + j, k - 1)
            fits = count + j < k
            skipped[a + rows[fits], j] = ranked[rows[fits], later[fits]]
        taken[a : a + len(own)] = count
    source, target = np.repeat(np.arange(n), links), out.ravel()
    real = target >= 0
    for s, t in zip(source[real].tolist(), target[real].tolist(), strict=True):
        if taken[t] < links and s not in out[t, : taken[t]]:
            out[t, taken[t]] = s
            taken[t] += 1
    for j in range(links):
        free = (taken < links) & (skipped[:, j] >= 0)
        at = np.flatnonzero(free)
        out[at, taken[at]] = skipped[at, j]
        taken[at] += 1
    return out


def build(vectors: np.ndarray, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels of a graph from the lowest: members and, per member, its neighbours in ``vectors``."""
    members = np.arange(len(vectors))
    rng = np.random.default_rng(seed)
    levels = []
    while True:
        links = spread_links(vectors[members], LINKS)
        levels.append((members, np.where(links >= 0, members[links], -1)))
        if len(members) <= 2 * LINKS:
            return levels
        members = np.sort(rng.choice(members, len(members) // LEVEL_RATIO, replace=False))


def search(levels: list[tuple[np.ndarray, np.ndarray]], vectors: np.ndarray, queries: np.ndarray, beam: int) -> np.ndarray:
    """For each query the ``beam`` best vectors found, best first, -1 where there are fewer."""
    q = np.arange(len(queries))
    members, _ = levels[-1]
    at = members[(queries @ vectors[members].T).argmax(axis=1)]
    row_of = np.full(len(vectors), -1, dtype=np.int64)
    for members, links in levels[-2:0:-1]:
        row_of[members] = np.arange(len(members))
        while True:
            near = np.column_stack([at, links[row_of[at]]])
            score = np.where(near >= 0, np.einsum("qd,qkd->qk", queries, vectors[near]), -np.inf)
            after = near[q, score.argmax(axis=1)]
            if (after == at).all():
                break
            at = after
    links = levels[0][1]
    found = np.full((len(queries), beam), -1, dtype=np.int64)
    scores = np.full((len(queries), beam), -np.inf, dtype=vectors.dtype)
    open_ = np.zeros((len(queries), beam), dtype=bool)
    found[:, 0], scores[:, 0], open_[:, 0] = at, np.einsum("qd,qd->q", queries, vectors[at]), True
    seen = np.zeros((len(queries), len(vectors) + 1), dtype=bool)
    seen[q, at] = True
    seen[:, -1] = True
    active = q
    while len(active):
        step = np.where(open_[active], scores[active], -np.inf).argmax(axis=1)
        near = links[found[active, step]]
        open_[active, step] = False
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        score = np.where(new, np.einsum("qd,qkd->qk", queries[active], vectors[near]), -np.inf)
        all_scores = np.hstack([scores[active], score])
        best = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
        scores[active] = np.take_along_axis(all_scores, best, axis=1)
        found[active] = np.take_along_axis(np.hstack([found[active], near]), best, axis=1)
        open_[active] = np.take_along_axis(np.hstack([open_[active], new]), best, axis=1)
        active = active[open_[active].any(axis=1)]
    found[scores == -np.inf] = -1
    order = np.argsort(-scores, axis=1, kind="stable")
    return np.take_along_axis(found, order, axis=1)


def same_length(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more component that makes them equally long, scaled to at most 1."""
    top = np.abs(vectors).max() or 1.0
    scaled = vectors / top
    squares = (scaled**2).sum(axis=1)
    longest = squares.max() or 1.0
    return (np.column_stack([scaled, np.sqrt(np.maximum(0, longest - squares))]) / np.sqrt(longest)).astype(np.float32)


def index_shard(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["vec_id", "key"])
    vectors = np.vstack(rows["embedding"].to_numpy()).astype(np.float64)
    flat = {"ids": rows["vec_id"].to_numpy(), "keys": rows["key"].to_numpy(), "vectors": vectors}
    for k, (members, links) in enumerate(build(same_length(vectors))):
        flat |= {f"members_{k}": members, f"links_{k}": links}
    out = io.BytesIO()
    np.savez(out, **flat)
    return pd.DataFrame({"shard": [key[0]], "graph": [out.getvalue()]})


FOUND = "query long, vec_id long, key long, score double"


def search_shard(k: int):
    def searched(graph: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(graph) or not len(queries):
            return pd.DataFrame(columns=[c.split()[0] for c in FOUND.split(", ")])
        with np.load(io.BytesIO(graph["graph"].iloc[0])) as stored_graph:
            flat = dict(stored_graph)
        levels = [(flat[f"members_{i}"], flat[f"links_{i}"]) for i in range(sum(n.startswith("links_") for n in flat))]
        vectors, own = flat["vectors"], np.vstack(queries["embedding"].to_numpy()).astype(np.float64)
        scale = np.abs(own).max(axis=1, keepdims=True)
        wide = np.column_stack([own / scale, np.zeros(len(own))]).astype(np.float32)
        near = search(levels, same_length(vectors), wide, min(max(BEAM, 2 * k), len(vectors)))
        score = np.where(near >= 0, np.einsum("qd,qkd->qk", own, vectors[near]), -np.inf)
        order = np.lexsort((flat["ids"][near], -score), axis=1)[:, :k]
        near, score = np.take_along_axis(near, order, axis=1), np.take_along_axis(score, order, axis=1)
        real = score > -np.inf
        of = np.repeat(np.arange(len(own)), near.shape[1])[real.ravel()]
        near = near[real]
        return pd.DataFrame(
            {
                "query": queries["key"].to_numpy()[of],
                "vec_id": flat["ids"][near],
                "key": flat["keys"][near],
                "score": score[real],
            }
        )

    return searched


def first_rows(usable: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of each distinct vector by id: ``key, rows``."""
    several = usable.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    copied = usable.select("key", "vec_id", "row").join(several, "key")
    ranked = number_rows(copied, ["vec_id", "row"], ["key"], "place", dtype="long").where(F.col("place") <= n)
    single = usable.select("key", "vec_id", "row").join(several, "key", "left_anti")
    kept = single.unionByName(ranked.drop("place"))
    return kept.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("vec_id", "row"))).alias("rows"))


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """The ``k`` nearest of all other rows for every row that meets the condition ``is_query``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Vectors that are null, all zero, or hold a null,
    infinite or NaN component take no part, nor do rows without an id.  A row repeated in
    the table is a vector like others, for its copies too.  Only vectors of equal length are compared.
    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.
    """
    make_importable(vectors.sparkSession)
    sound = "vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(embedding, x -> x <> 0)"
    usable = vectors.where(sound).select("vec_id", "embedding", F.xxhash64("embedding").alias("key"), F.monotonically_increasing_id().alias("row"))
    usable = stored(usable, "vectors")
    distinct = stored(usable.groupBy("key").agg(F.min("vec_id").alias("vec_id"), F.first("embedding").alias("embedding")), "distinct")
    shards = -(-distinct.count() // SHARD) or 1
    # Vectors of each length have shards of their own.
    offset = F.size("embedding").cast("long") * shards
    graphs = distinct.withColumn("shard", offset + F.pmod(F.xxhash64("key"), F.lit(shards))).groupBy("shard").applyInPandas(index_shard, "shard long, graph binary")
    graphs = stored(graphs, "graphs")
    queries = stored(usable.where(is_query).select("key", F.col("vec_id").alias("query_id"), F.col("row").alias("query_row")), "queries")
    wanted = stored(distinct.join(queries.select("key").distinct(), "key", "left_semi"), "wanted")
    blocks = -(-wanted.count() // BLOCK) or 1
    # Every block of queries meets every shard.
    asked = wanted.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks))).withColumn("shard", F.explode(F.sequence(offset, offset + (shards - 1))))
    ready = graphs.withColumn("block", F.expr(f"explode(sequence(0L, {blocks - 1}L))"))
    # One more than asked for, as a row is not its own neighbour.
    found = ready.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(search_shard(k + 1), FOUND)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "key")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).select("query", "key", "score")
    each = found.join(first_rows(usable, k + 1), "key").select("query", "score", F.explode("rows").alias("r"))
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "r.vec_id", "r.row", "score")))
    answers = stored(each.groupBy(F.col("query").alias("key")).agg(F.slice(ordered, 1, k + 1).alias("near")), "answers")
    others = F.slice(F.filter("near", lambda r: r["row"] != F.col("query_row")), 1, k)
    ranked = queries.join(small_side(answers), "key").select("query_id", F.posexplode(others).alias("at", "r"))
    return ranked.select("query_id", (F.col("at") + 1).alias("rank"), "r.vec_id", "r.score")


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors for every twentieth vector of the stored table."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")
