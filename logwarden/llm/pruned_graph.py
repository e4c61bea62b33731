"""Nearest vectors by beam search over robust-pruned directed graphs, one for each shard."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.sources.storage import materialize

SHARD_ROWS = 4096
QUERY_ROWS = 512
# Edges of a node. A candidate is pruned if RELAX times its distance to a chosen neighbour is no more than to the node.
DEGREE = 32
RELAX = 1.2
CANDIDATES = 96
# Nodes opened in one step of a search.
WIDE = 4
AUDITED = 32
MOST_TASKS = 20_000
RECALL = 0.98


def _squares(vectors: np.ndarray, at: np.ndarray, queries: np.ndarray, of: np.ndarray) -> np.ndarray:
    apart = vectors[at] - queries[of]
    return np.einsum("id,id->i", apart, apart)


def beam_search(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, start: int,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search from ``start`` for all queries at once: the ``beam`` nearest nodes met, and their squared distances.

    Each step opens the WIDE nearest nodes not opened yet and looks at their edges, until
    every node in the beam was opened. Free places hold -1 at infinite distance.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [start, -1]] = True
    nodes = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, vectors.dtype)
    nodes[:, 0] = start
    far[:, 0] = _squares(vectors, nodes[:, 0], queries, rows[:, 0])
    opened = nodes < 0
    while not opened.all():
        live = np.flatnonzero(~opened.all(1))[:, None]
        best = np.argsort(np.where(opened[live[:, 0]], np.inf, far[live[:, 0]]), axis=1)[:, :WIDE]
        near = np.where(opened[live, best][:, :, None], -1, links[nodes[live, best]]).reshape(len(live), -1)
        opened[live, best] = True
        near.sort(axis=1)
        fresh = ~seen[live, near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[live, near] = True
        i, k = np.nonzero(fresh)
        found = np.full(near.shape, np.inf, vectors.dtype)
        found[i, k] = _squares(vectors, near[i, k], queries, live[i, 0])
        every, reach = np.c_[nodes[live[:, 0]], np.where(fresh, near, -1)], np.c_[far[live[:, 0]], found]
        done = np.c_[opened[live[:, 0]], ~fresh]
        top = np.argpartition(reach, beam - 1, axis=1)[:, :beam]
        line = np.arange(len(live))[:, None]
        nodes[live[:, 0]], far[live[:, 0]], opened[live[:, 0]] = every[line, top], reach[line, top], done[line, top]
    order = np.argsort(far, axis=1)
    return nodes[rows, order], far[rows, order]


def prune(nodes: np.ndarray, candidates: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The edges of each node: its nearest candidates, less those that a chosen one already leads to."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == nodes[:, None]] = -1
    i, k = np.nonzero(candidates >= 0)
    far = np.full(candidates.shape, np.inf, vectors.dtype)
    far[i, k] = _squares(vectors, candidates[i, k], vectors, nodes[i])
    order = np.argsort(far, axis=1)[:, :CANDIDATES]
    line = np.arange(len(nodes))[:, None]
    candidates, far = candidates[line, order], far[line, order]
    points = vectors[candidates]
    norms = np.einsum("ncd,ncd->nc", points, points)
    between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    open_, chosen = np.isfinite(far), np.zeros(far.shape, bool)
    for c in range(far.shape[1]):
        chosen[:, c] = open_[:, c] & (chosen.sum(1) < DEGREE)
        open_ &= ~(chosen[:, c:c + 1] & (RELAX ** 2 * between[:, c] <= far))
        open_[:, c] = False
    kept = np.where(chosen, candidates, -1)
    kept = kept[line, np.argsort(~chosen, axis=1, kind="stable")][:, :DEGREE]
    return np.pad(kept, ((0, 0), (0, DEGREE - kept.shape[1])), constant_values=-1)


def build(vectors: np.ndarray) -> np.ndarray:
    """The edges of all nodes, padded with -1; searches start at node 0.

    Nodes join in batches that double in size. Greedy searches over the graph so far
    propose their neighbours, and each edge also leads back.
    """
    links = np.full((len(vectors), DEGREE), -1)
    done = min(len(vectors), 64)
    links[:done] = prune(np.arange(done), np.tile(np.arange(done), (done, 1)), vectors)
    while done < len(vectors):
        new = np.arange(done, min(len(vectors), 2 * done, done + 512))
        found, _ = beam_search(vectors[new], vectors, links, 0, 2 * DEGREE)
        links[new] = prune(new, found, vectors)
        source, target = np.repeat(new, DEGREE), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.lexsort((_squares(vectors, source, vectors, target), target))
        source, target = source[order], target[order]
        ends, at, size = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(at, size)
        back = np.full((len(ends), min(int(size.max()), CANDIDATES)), -1)
        near = place < CANDIDATES
        back[np.repeat(np.arange(len(ends)), size)[near], place[near]] = source[near]
        joined = np.c_[links[ends], back]
        over = (joined >= 0).sum(1) > DEGREE
        if over.any():
            links[ends[over]] = prune(ends[over], joined[over], vectors)
        packed = np.take_along_axis(joined, np.argsort(joined < 0, axis=1, kind="stable"), 1)[:, :DEGREE]
        links[ends[~over]] = packed[~over]
        done = int(new[-1]) + 1
    return links


def _exhaustive(queries: np.ndarray, vectors: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest nodes of each query, ties included in any order."""
    far = np.stack([((vectors - q) ** 2).sum(1) for q in queries])
    return np.argpartition(far, min(count, len(vectors)) - 1, axis=1)[:, :count]


def nearest_nodes(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, count: int) -> np.ndarray:
    """About the ``count`` nearest nodes of each query, padded with -1.

    An audit compares some queries with the whole shard. The beam doubles until it finds
    RECALL of their neighbours; a beam of half the shard gives way to comparing with all of it.
    """
    middle = vectors.mean(0)
    small, nodes = (queries - middle).astype(np.float32), (vectors - middle).astype(np.float32)
    audit = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    beam = 4 * count
    if 2 * beam < len(vectors):
        true = _exhaustive(queries[audit], vectors, count)
    while 2 * beam < len(vectors):
        found, _ = beam_search(small[audit], nodes, links, 0, beam)
        if np.mean([np.isin(t, f).mean() for t, f in zip(true, found)]) >= RECALL:
            return np.concatenate([beam_search(small[i:i + 256], nodes, links, 0, beam)[0] for i in range(0, len(small), 256)])
        beam *= 2
    return _exhaustive(queries, vectors, count)


def nearest_neighbours(queries: DataFrame, rows: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest vectors in ``rows`` found for each query, by Euclidean distance.

    Both tables hold ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1;
    ties go to the smaller id), ``vec_id`` and ``score``, the distance in double precision.
    A query never finds its own id. Vectors that are null, zero, or hold null or non-finite
    entries take no part, nor do rows without id; only vectors of equal length are compared.
    An id that repeats counts once, with its smallest vector. Other columns are not kept.

    Every row is indexed, in shards of about SHARD_ROWS. Each block of queries searches the
    graph of every shard, in a task of its own, and returns ``count`` rows for each query.
    """
    sound = ("vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and "
             "abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")

    def dealt(df: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
        """The sound vectors with their length and a shard number by id, one partition for each shard or so."""
        df = df.where(sound).select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
        df = df.withColumn("dim", F.size("v"))
        sizes = df.groupBy("dim").agg(F.ceil(F.count("*") / size).alias("parts"))
        total = int(sizes.agg(F.sum("parts")).first()[0] or 1)
        part = F.pmod(F.xxhash64("id"), "parts").alias(name)
        return df.join(F.broadcast(sizes), "dim").select("dim", part, "id", "v").repartition(min(total, MOST_TASKS), "dim", name), total

    def distinct(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        ids, v = group["id"].to_numpy(), np.stack(group["v"])
        order = np.lexsort((*v.T[::-1], ids))
        first = np.r_[True, np.diff(ids[order]) != 0]
        return ids[order][first], v[order][first]

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        ids, v = distinct(group)
        return pd.DataFrame({"dim": [v.shape[1]], "block": group["block"].iloc[0], "asked": [ids], "points": [v.tobytes()]})

    def graph(group: pd.DataFrame) -> pd.DataFrame:
        # Equal vectors share a node. Their ids stay in order, after those of the nodes before.
        ids, v = distinct(group)
        v, node = np.unique(v, axis=0, return_inverse=True)
        small = (v - v.mean(0)).astype(np.float32)
        mixed = np.random.default_rng(1).permutation(len(v))
        middle = int(np.einsum("nd,nd->n", small, small)[mixed].argmin())
        mixed[[0, middle]] = mixed[[middle, 0]]
        place = np.argsort(mixed)[node.ravel()]
        return pd.DataFrame({"dim": [v.shape[1]], "shard": group["shard"].iloc[0], "ids": [ids[np.argsort(place, kind="stable")]],
                             "copies": [np.bincount(place)], "vectors": [v[mixed].tobytes()],
                             "links": [build(small[mixed]).astype(np.int32).tobytes()]})

    asked, n_blocks = dealt(queries, QUERY_ROWS, "block")
    asked = materialize(asked.groupBy("dim", "block").applyInPandas(
        packed, "dim int, block long, asked array<long>, points binary"), "query-blocks")
    shards, n_shards = dealt(rows, SHARD_ROWS, "shard")
    shards = materialize(shards.groupBy("dim", "shard").applyInPandas(
        graph, "dim int, shard long, ids array<long>, copies array<long>, vectors binary, links binary"), "pruned-graphs")

    def search(group: pd.DataFrame) -> pd.DataFrame:
        r = group.iloc[0]
        points, vectors = (np.frombuffer(x).reshape(-1, r.dim) for x in (r.points, r.vectors))
        ids, copies, own = np.asarray(r.ids), np.asarray(r.copies), np.asarray(r.asked)
        starts = np.cumsum(copies) - copies
        # One more than asked for, as the query's own vector may be among them.
        near = nearest_nodes(points, vectors, np.frombuffer(r.links, np.int32).reshape(-1, DEGREE), count + 1)
        out = []
        for q, found in enumerate(near):
            found = found[found >= 0]
            far = np.sqrt(((vectors[found] - points[q]) ** 2).sum(1))
            most = np.minimum(copies[found], count + 1)
            of = np.repeat(np.arange(len(found)), most)
            at = ids[starts[found][of] + np.arange(len(of)) - np.repeat(np.cumsum(most) - most, most)]
            other = at != own[q]
            at, far = at[other], far[of][other]
            best = np.lexsort((at, far))[:count]
            out.append(pd.DataFrame({"query_id": own[q], "vec_id": at[best], "score": far[best]}))
        return pd.concat(out)

    keys = asked.select("dim", "block").join(shards.select("dim", "shard"), "dim")
    pairs = keys.join(asked, ["dim", "block"]).join(shards, ["dim", "shard"])
    pairs = pairs.repartition(min(n_blocks * n_shards, MOST_TASKS), "dim", "block", "shard")
    found = materialize(pairs.groupBy("dim", "block", "shard").applyInPandas(
        search, "query_id long, vec_id long, score double"), "shard-neighbours")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
