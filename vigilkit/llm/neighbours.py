"""Nearest vectors by navigable small-world graphs, one for each shard of the vectors.

A graph has layers. The lowest links every vector to near ones in different
directions, the upper ones do the same for ever fewer vectors. A search
starts at the top, walks to the nearest vectors it finds, and goes on from them
one layer down. Links are stored as flat arrays, one row of the index table to a shard, and
the results of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vigilkit.llm.storage import stored

# Different vectors in a shard, on average; the memory of a task grows with it.
SHARD_VECTORS = 6000
# Links of a vector in each direction, near vectors they are chosen from, and one in how many rises a layer.
LINKS, CHOICE, RISE = 16, 48, 16
# Vectors that a search keeps in view, queries that are searched together, and queries for which a graph is copied once.
IN_VIEW, QUERIES_AT_ONCE, QUERIES_OF_BLOCK = 128, 256, 1024


def _nearest(vectors: np.ndarray, choice: int) -> np.ndarray:
    """The nearest others of each vector, nearest first."""
    squares, found = (vectors ** 2).sum(axis=1), []
    for i in range(0, len(vectors), 512):
        far = squares - 2 * vectors[i:i + 512] @ vectors.T
        far[np.arange(len(far)), np.arange(i, i + len(far))] = np.inf
        near = np.argpartition(far, choice - 1, axis=1)[:, :choice]
        found.append(np.take_along_axis(near, np.take_along_axis(far, near, 1).argsort(axis=1), 1))
    return np.concatenate(found)


def link(vectors: np.ndarray) -> np.ndarray:
    """Two times ``LINKS`` neighbours of each vector, -1 where there are fewer.

    A near vector is linked unless a linked one is nearer to it: so links lead in
    different directions. Each link is also added backwards where there is room.
    """
    count = len(vectors)
    out = np.full((count, 2 * LINKS), -1, np.int32)
    if count < 2:
        return out
    near = _nearest(vectors, min(CHOICE, count - 1))
    chosen = np.zeros(near.shape, bool)
    for i in range(0, count, 256):
        part = near[i:i + 256]
        there = vectors[part]
        own = ((there - vectors[i:i + 256, None]) ** 2).sum(axis=2)
        squares = (there ** 2).sum(axis=2)
        between = squares[:, :, None] + squares[:, None] - 2 * there @ there.transpose(0, 2, 1)
        for j in range(part.shape[1]):
            hidden = ((between[:, j] < own[:, j, None]) & chosen[i:i + 256]).any(axis=1)
            chosen[i:i + 256, j] = ~hidden & (chosen[i:i + 256].sum(axis=1) < LINKS)
    chosen[:, :2] = True  # the nearest always
    source, at = np.nonzero(chosen)
    target = near[source, at]
    pairs = np.unique(np.concatenate([np.stack([source, target], 1), np.stack([target, source], 1)]), axis=0)
    far = ((vectors[pairs[:, 0]] - vectors[pairs[:, 1]]) ** 2).sum(axis=1)
    forward = np.isin(pairs[:, 0] * count + pairs[:, 1], source * count + target)
    pairs = pairs[np.lexsort([far, ~forward, pairs[:, 0]])]
    place = np.arange(len(pairs)) - np.searchsorted(pairs[:, 0], pairs[:, 0])
    fits = place < 2 * LINKS
    out[pairs[fits, 0], place[fits]] = pairs[fits, 1]
    return out


def build(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The layers of a graph, lowest first: the vectors in it and their neighbours, both as numbers of vectors."""
    nodes, layers, random = np.arange(len(vectors)), [], np.random.default_rng(11)
    while True:
        links = link(vectors[nodes])
        layers.append((nodes.astype(np.int32), np.where(links < 0, -1, nodes[links]).astype(np.int32)))
        if len(nodes) <= 2 * RISE:
            return layers
        nodes = np.sort(random.permutation(nodes)[:len(nodes) // RISE])


def search(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest vectors found for each query, as numbers (-1: none) and squared distances."""
    rows = np.arange(len(queries))[:, None]
    measure = lambda found: ((vectors[found] - queries[:, None]) ** 2).sum(axis=2)
    view = np.tile(layers[-1][0][:IN_VIEW], (len(queries), 1))
    for depth, (nodes, links) in reversed(list(enumerate(layers))):
        size = max(IN_VIEW, 2 * k) if depth == 0 else RISE
        place = np.full(len(vectors), -1)
        place[nodes] = np.arange(len(nodes))
        far = np.where(view < 0, np.inf, measure(view))
        seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column takes the missing links
        seen[:, -1] = True
        seen[rows, view] = True
        done = view < 0
        while True:
            waiting = np.where(done, np.inf, far)
            step = waiting.argmin(axis=1)[:, None]
            if np.isinf(waiting[rows, step]).all():
                break
            new = links[place[view[rows, step][:, 0]]]
            new = np.where(seen[rows, new] | done[rows, step], -1, new)
            done[rows, step] = True
            seen[rows, new] = True
            view, far = np.concatenate([view, new], 1), np.concatenate([far, np.where(new < 0, np.inf, measure(new))], 1)
            done = np.concatenate([done, new < 0], 1)
            best = far.argsort(axis=1, kind="stable")[:, :size]
            view, far, done = view[rows, best], far[rows, best], done[rows, best]
    return np.where(np.isinf(far), -1, view)[:, :k], far[:, :k]


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of all rows with an id and finite components that aren't all zero."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).withColumn(
        "vector", F.transform("vector", lambda x: x + F.lit(0.0)))


def index(vectors: DataFrame, k: int) -> DataFrame:
    """The graphs of all shards, stored. ``vectors`` has ``id`` and ``vector``.

    Equal vectors are one node with the ``k + 1`` smallest ids, more can't be among ``k`` results.
    """
    same = Window.partitionBy("vector").orderBy("id")
    nodes = vectors.distinct().withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1)
    nodes = stored(nodes.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    shards = nodes.count() // SHARD_VECTORS + 1
    nodes = nodes.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"))

    def graph(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        values = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        layers = build(values)
        columns = {"width": (width, pa.int32()), "ids": (table["ids"].to_pylist(), pa.list_(pa.list_(pa.int64()))),
                   "vectors": (values.tobytes(), pa.binary()), "nodes": ([n.tobytes() for n, _ in layers], pa.list_(pa.binary())),
                   "links": ([links.tobytes() for _, links in layers], pa.list_(pa.binary()))}
        return pa.table({name: pa.array([value], kind) for name, (value, kind) in columns.items()})

    return stored(nodes.groupBy("width", "shard").applyInArrow(
        graph, "width int, ids array<array<long>>, vectors binary, nodes array<binary>, links array<binary>"), "graphs")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``id`` and ``vector``, see ``usable``. ``score`` is the Euclidean distance
    of the vectors in double precision; ties go to the smaller id. A query is no
    result of its own, other rows with an equal vector are. Only vectors with
    equally many components are compared. Queries are searched in blocks, each in every shard.
    """
    blocks = F.pmod(F.xxhash64("id"), F.lit(queries.count() // QUERIES_OF_BLOCK + 1)).alias("block")
    grouped = queries.select(F.size("vector").alias("width"), blocks, F.struct("id", "vector").alias("query"))
    grouped = grouped.groupBy("width", "block").agg(F.collect_list("query").alias("queries"))

    def found(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                values = np.frombuffer(one["vectors"], np.float64).reshape(-1, one["width"])
                layers = [(np.frombuffer(n, np.int32), np.frombuffer(l, np.int32).reshape(-1, 2 * LINKS))
                          for n, l in zip(one["nodes"], one["links"])]
                asked = np.array([q["vector"] for q in one["queries"]])
                parts = [search(values, layers, asked[i:i + QUERIES_AT_ONCE], k + 1) for i in range(0, len(asked), QUERIES_AT_ONCE)]
                near, far = (np.concatenate(part) for part in zip(*parts))
                out = [(query["id"], other, distance) for query, nodes, distances in zip(one["queries"], near, np.sqrt(far))
                       for other, distance in sorted(((i, d) for node, d in zip(nodes, distances) if node >= 0
                                                      for i in one["ids"][node] if i != query["id"]), key=lambda x: (x[1], x[0]))[:k]]
                columns = list(zip(*out)) or [[]] * 3
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                                  pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    graphs = index(vectors, k)
    pairs = graphs.join(grouped, "width").repartition("width", "block", F.xxhash64("vectors"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = pairs.mapInArrow(found, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
