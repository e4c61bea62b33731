"""Near-duplicate vectors by hierarchical navigable small-world graphs, one for each shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.common import components
from logwarden.sources.storage import materialize

SHARD_ROWS = 2048
DEGREE = 16
FAN = 16  # each layer holds one in FAN of the nodes below
AUDITED = 64
RECALL = 0.99
QUERIES_AT_ONCE = 512


def beam_search(queries: np.ndarray, vectors: np.ndarray, links: np.ndarray, entries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Walks one layer for all queries at once; returns the ``beam`` best nodes of each and their cosines."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True  # the number -1 pads short neighbour lists
    seen[rows, entries] = True
    nodes = np.full((len(queries), beam), -1)
    score = np.full((len(queries), beam), -2.0, np.float32)
    width = min(beam, entries.shape[1])
    nodes[:, :width] = entries[:, :width]
    score[:, :width] = np.einsum("qd,qkd->qk", queries, vectors[entries[:, :width]])
    done = nodes < 0
    while not done.all():
        best = np.where(done, -3.0, score).argmax(1)[:, None]
        idle = done[rows, best]
        done[rows, best] = True
        near = np.where(idle, -1, links[nodes[rows, best][:, 0]])
        fresh = ~seen[rows, near]
        seen[rows, near] = True
        cosine = np.where(fresh, np.einsum("qd,qkd->qk", queries, vectors[near]), -2.0)
        score, nodes = np.c_[score, cosine], np.c_[nodes, np.where(fresh, near, -1)]
        done = np.c_[done, ~fresh]
        top = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
        score, nodes, done = score[rows, top], nodes[rows, top], done[rows, top]
    return nodes, score


def _connect(links: np.ndarray, vectors: np.ndarray, node: int, found: np.ndarray) -> None:
    """Links a node to near nodes that are not closer to each other, then to the nearest of the rest."""
    found = np.unique(found[(found >= 0) & (found != node)])
    found = found[np.argsort(-(vectors[found] @ vectors[node]), kind="stable")][:3 * DEGREE]
    among, own = vectors[found] @ vectors[found].T, vectors[found] @ vectors[node]
    chosen: list[int] = []
    for i in range(len(found)):
        if len(chosen) < DEGREE and (not chosen or among[i, chosen].max() < own[i]):
            chosen.append(i)
    chosen += [i for i in range(len(found)) if i not in chosen][:DEGREE - len(chosen)]
    links[node] = -1
    links[node, :len(chosen)] = found[chosen]


def build(vectors: np.ndarray) -> list[np.ndarray]:
    """The neighbour lists of every layer, lowest first; layer k holds the first n / FAN**k nodes."""
    layers: list[np.ndarray] = []
    sizes = [len(vectors)]
    while sizes[-1] > 4 * FAN:
        sizes.append(-(-sizes[-1] // FAN))
    for size in reversed(sizes):
        links = np.full((size, DEGREE), -1)
        start = min(size, 4 * FAN)
        for i in range(start):
            _connect(links, vectors, i, np.arange(start))
        while start < size:
            end = min(size, 2 * start)
            entries = np.argsort(-(vectors[start:end] @ vectors[:4 * FAN].T), axis=1)[:, :8]
            found, _ = beam_search(vectors[start:end], vectors[:start], links[:start], entries, 2 * DEGREE)
            back: dict[int, list[int]] = {}
            for i, near in zip(range(start, end), found):
                _connect(links, vectors, i, near)
                for j in links[i][links[i] >= 0]:
                    back.setdefault(int(j), []).append(i)
            for j, new in back.items():
                _connect(links, vectors, j, np.r_[links[j], new])
            start = end
        layers.insert(0, links)
    return layers


def search(queries: np.ndarray, vectors: np.ndarray, layers: list[np.ndarray], beam: int) -> np.ndarray:
    """The ``beam`` nearest nodes found for each query, from the top layer down."""
    top = len(layers[-1])
    nodes = np.argsort(-(queries @ vectors[:top].T), axis=1)[:, :8]
    for links in reversed(layers[1:-1]):
        nodes, _ = beam_search(queries, vectors[:len(links)], links, nodes, 8)
        nodes = np.where(nodes < 0, nodes[:, :1], nodes)
    return beam_search(queries, vectors, layers[0], nodes, beam)[0]


def linked(queries: np.ndarray, vectors: np.ndarray, layers: list[np.ndarray], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) with a cosine of ``least`` or more, checked in double precision.

    The beam doubles until an audit of some queries against the whole shard finds
    RECALL of their links. Queries whose whole beam is linked search on with a wider
    one; beams of half the shard are replaced by comparing with all of it.
    """
    small, nodes32 = queries.astype(np.float32), vectors.astype(np.float32)

    def found(at: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if 2 * beam >= len(vectors):
            q, node = np.nonzero(queries[at] @ vectors.T >= least)
            return at[q], node, at[:0]
        near = search(small[at], nodes32, layers, beam)
        cosine = np.where(near >= 0, np.einsum("qd,qkd->qk", queries[at], vectors[near]), -2.0)
        hit = cosine >= least
        q, k = np.nonzero(hit)
        full = hit.all(1)
        keep = ~full[q]
        return at[q[keep]], near[q, k][keep], at[full]

    audit = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
    true = int((queries[audit] @ vectors.T >= least).sum())
    beam = 16
    while 2 * beam < len(vectors):
        _, node, full = found(audit, beam)
        if len(node) + int((queries[full] @ vectors.T >= least).sum()) >= RECALL * true:
            break
        beam *= 2
    left, right = [], []
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        at, now = np.arange(start, min(start + QUERIES_AT_ONCE, len(queries))), beam
        while len(at):
            q, node, at = found(at, now)
            left.append(q)
            right.append(node)
            now *= 4
    return np.concatenate(left), np.concatenate(right)


def near_duplicate_vectors(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """Links vectors of equal label by cosine; one row for each ``vec_id``.

    Returns ``n_links`` (other vectors linked directly), ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is the vector itself). Vectors that are null,
    zero, or hold null or non-finite components, and those without label, link with
    nothing; neither do vectors of different length. Equal vectors are merged first.
    Each label is dealt into shards of about SHARD_ROWS distinct vectors; each two
    shards of a label search each other's graphs, and a link found from either side counts
    at both ends. Tasks return counts and one tree for each group that they link,
    never all pairs.
    """
    sound = ("label is not null and vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0) and "
             "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    valid = rows.where(sound).select("vec_id", "label", "embedding")
    unique = valid.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")).withColumn(
        "dim", F.size("embedding"))
    unique = materialize(unique, "distinct-vectors")
    sizes = unique.groupBy("label", "dim").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("shards"))
    dealt = unique.join(sizes, ["label", "dim"]).withColumn("shard", F.expr("pmod(xxhash64(id), shards)"))

    def graph(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id").sample(frac=1, random_state=1)
        v = np.stack(group["embedding"]).astype(np.float64)
        v /= np.abs(v).max(1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        layers = build(v.astype(np.float32))
        return pd.DataFrame({"label": group["label"].iloc[:1].to_numpy(), "dim": v.shape[1], "shard": group["shard"].iloc[0],
                             "ids": [group["id"].to_numpy()], "copies": [group["copies"].to_numpy()], "vectors": [v.tobytes()],
                             "sizes": [[len(x) for x in layers]],
                             "links": [np.concatenate(layers).astype(np.int32).tobytes()]})

    kind = dict(rows.dtypes)["label"]
    shards = materialize(dealt.groupBy("label", "dim", "shard").applyInPandas(
        graph, f"label {kind}, dim int, shard long, ids array<long>, copies array<long>, vectors binary, "
               "sizes array<int>, links binary"), "vector-graphs")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for r in b.itertuples(index=False):
                left, vectors = (np.frombuffer(x).reshape(-1, r.dim) for x in (r.left_vectors, r.vectors))
                left_layers, layers = (np.split(np.frombuffer(x, np.int32).reshape(-1, DEGREE), np.cumsum(n)[:-1])
                                       for x, n in ((r.left_links, r.left_sizes), (r.links, r.sizes)))
                # A search can miss a link in one direction, so each side searches the other.
                q, node = linked(left, vectors, layers, least)
                back, to = linked(vectors, left, left_layers, least)
                q, node = np.divmod(np.unique(np.r_[q * len(vectors) + node, to * len(vectors) + back]), len(vectors))
                a, c = np.asarray(r.left_ids), np.asarray(r.ids)
                other = a[q] != c[node]
                q, node = q[other], node[other]
                count = np.bincount(q, np.asarray(r.copies)[node], len(a)).astype(np.int64)
                if r.shard != r.left_shard:
                    met = np.bincount(node, np.asarray(r.left_copies)[q], len(c)).astype(np.int64)
                    yield pd.DataFrame({"id": c, "n": met, "to": c}).loc[met > 0]
                names, at = np.unique(np.r_[a, c], return_inverse=True)
                x, y, low = at[q], at[len(a) + node], np.arange(len(names))
                while len(x) and (low[x] != low[y]).any():
                    both = np.minimum(low[x], low[y])
                    np.minimum.at(low, x, both)
                    np.minimum.at(low, y, both)
                    low = low[low]
                tied = np.flatnonzero(low != np.arange(len(names)))
                yield pd.DataFrame({"id": a, "n": count, "to": a}).loc[count > 0]
                yield pd.DataFrame({"id": names[tied], "n": 0, "to": names[low[tied]]})

    left = shards.select("label", "dim", *(F.col(c).alias(f"left_{c}") for c in shards.columns if c not in ("label", "dim")))
    pairs = left.join(shards, ["label", "dim"]).where("left_shard <= shard").drop("label")
    conf, key = rows.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(key)
    conf.set(key, "4")  # each row holds two whole shards
    try:
        found = materialize(pairs.mapInPandas(compare, "id long, n long, to long"), "vector-links")
    finally:
        conf.set(key, before)
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    classes = components(found.where("id <> to").select(F.col("id").alias("a"), F.col("to").alias("b")), "vector-classes")
    merged = unique.join(counts, "id", "left").join(classes, "id", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    joined = valid.join(merged, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(f"not coalesce({sound}, false)").select("vec_id", F.lit(0).cast("long"), "vec_id")
    return joined.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
