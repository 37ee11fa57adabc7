"""Approximate nearest neighbours with navigable small-world graphs.

Distinct vectors are dealt to shards of a few thousand. Each shard gets its
own layered graph: every layer holds a fraction of the nodes of the one
below, links point to near nodes in different directions, and a search walks
down from the top layer, keeping the best nodes seen. Links are stored as
flat arrays with a fixed number of places per node. Queries are
sent to every shard, and the shards' results are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from slicewise.sources.store import cut_lineage

SHARD_VECTORS = 4_000
#: Queries that search a graph side by side, and that follow one copy of it in a task.
QUERY_BLOCK, LANE_QUERIES = 500, 50_000
#: Links a new node makes per layer; a node holds up to twice as many.
LINKS = 16
#: Nodes looked at while linking, and kept while searching.
WIDTH = 64


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of matching rows of vectors (broadcast over leading axes)."""
    return np.einsum("...i,...i->...", x - y, x - y)


def _spread(vectors: np.ndarray, near: np.ndarray, gaps: np.ndarray, most: int) -> np.ndarray:
    """Of each node's candidates (nearest first, -1: none) keep those nearer to it than to a kept one.

    This gives links in different directions; free places go to the nearest others.
    """
    count, width = near.shape
    kept = np.zeros((count, width), bool)
    nearest = np.full((count, width), np.inf, vectors.dtype)  # from each candidate to a kept one
    points = vectors[near]
    for i in range(width):
        kept[:, i] = (near[:, i] >= 0) & (gaps[:, i] < nearest[:, i]) & (kept.sum(1) < most)
        own = _distances(points, points[:, i : i + 1])
        nearest = np.where(kept[:, i : i + 1], np.minimum(nearest, own), nearest)
    order = np.argsort(~kept * 2 + (near < 0), axis=1, kind="stable")[:, :most]
    links = np.full((count, most), -1)
    links[:, : order.shape[1]] = np.take_along_axis(near, order, 1)
    return links


class SmallWorld:
    """A layered graph over the rows of ``vectors``; the first nodes form the upper layers."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, links: int = LINKS, width: int = WIDTH) -> SmallWorld:
        """Link nodes in their order, each to near nodes before it, and back.

        The order must be random. Distances within a shard are cheap to get all
        at once, so the nodes before a node are searched exactly.
        """
        layers, count = [], len(vectors)
        while True:
            layers.append(cls._layer(vectors[:count], links, width))
            if count <= 4 * links:
                return cls(vectors, layers[::-1])
            count //= links

    @staticmethod
    def _layer(vectors: np.ndarray, links: int, width: int) -> np.ndarray:
        count = len(vectors)
        width = min(width, count)
        squares = np.einsum("ij,ij->i", vectors, vectors)
        forward = np.full((count, links), -1)
        for start in range(0, count, 500):
            rows = np.arange(start, min(start + 500, count))
            gaps = squares[rows, None] + squares - 2 * vectors[rows] @ vectors.T
            gaps[np.arange(count) >= rows[:, None]] = np.inf
            near = np.argpartition(gaps, width - 1, axis=1)[:, :width]
            gaps = np.take_along_axis(gaps, near, 1)
            order = np.argsort(gaps, axis=1, kind="stable")
            near, gaps = np.take_along_axis(near, order, 1), np.take_along_axis(gaps, order, 1)
            forward[rows] = _spread(vectors, np.where(np.isfinite(gaps), near, -1), gaps, links)
        # Both directions; a node linked by many keeps the nearest of them to choose from.
        a, b = np.repeat(np.arange(count), links), forward.ravel()
        a, b = np.concatenate((a[b >= 0], b[b >= 0])), np.concatenate((b[b >= 0], a[b >= 0]))
        gaps = _distances(vectors[a], vectors[b])
        order = np.lexsort((gaps, a))
        a, b, gaps = a[order], b[order], gaps[order]
        place = np.arange(len(a)) - np.searchsorted(a, a)
        room = place < width
        near, distance = np.full((count, width), -1), np.full((count, width), np.inf, vectors.dtype)
        near[a[room], place[room]], distance[a[room], place[room]] = b[room], gaps[room]
        return np.concatenate([
            _spread(vectors, near[i : i + 500], distance[i : i + 500], 2 * links) for i in range(0, count, 500)
        ]).astype(np.int32) if count else np.zeros((0, 2 * links), np.int32)

    def search(self, queries: np.ndarray, most: int, width: int = WIDTH) -> np.ndarray:
        """Rows of about the ``most`` nearest vectors of each query (-1: none)."""
        start = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:-1]:
            start = self._walk(queries, links, start, 4)[:, :1]
        return self._walk(queries, self.layers[-1], start, max(width, most))[:, :most]

    def _walk(self, queries: np.ndarray, links: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
        count = len(queries)
        all_rows = np.arange(count)
        seen = np.zeros((count, len(links) + 1), bool)  # the last place stands for "no node"
        seen[:, -1] = True
        nodes, gaps = np.full((count, width), -1), np.full((count, width), np.inf)
        nodes[:, :1], gaps[:, :1] = start, _distances(self.vectors[start], queries[:, None])
        seen[all_rows, start[:, 0]] = True
        done = np.zeros((count, width), bool)
        active = all_rows
        while len(active):
            waiting = np.where(done[active] | (nodes[active] < 0), np.inf, gaps[active])
            best = waiting.argmin(1)
            going = np.isfinite(waiting[np.arange(len(active)), best])
            active, best = active[going], best[going]
            if not len(active):
                break
            done[active, best] = True
            new = links[nodes[active, best]].astype(np.int64)
            fresh = ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            reach = np.where(fresh, _distances(self.vectors[new], queries[active][:, None]), np.inf)
            every = np.concatenate((gaps[active], reach), 1)
            order = np.argsort(every, axis=1, kind="stable")[:, :width]
            gaps[active] = np.take_along_axis(every, order, 1)
            nodes[active] = np.take_along_axis(np.concatenate((nodes[active], np.where(fresh, new, -1)), 1), order, 1)
            done[active] = np.take_along_axis(np.concatenate((done[active], np.zeros_like(fresh)), 1), order, 1)
        return nodes


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64)


def _build(table: pa.Table) -> pa.Table:
    """One shard's graph as a row of flat arrays."""
    table = table.combine_chunks().sort_by([("place", "ascending"), ("node", "ascending")])
    vectors = _matrix(table.column("vector"))
    graph = SmallWorld.build(vectors.astype(np.float32))
    row = {
        "shard": table.column("shard")[:1],
        "size": [vectors.shape[1]],
        "nodes": [table.column("node").to_numpy().tobytes()],
        "vectors": [vectors.tobytes()],
        "layers": [[layer.tobytes() for layer in graph.layers]],
    }
    return pa.table({k: pa.array(v.to_pylist() if hasattr(v, "to_pylist") else v, t) for (k, v), t in zip(
        row.items(), (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.binary())), strict=True
    )})


def _search(most: int):
    """Searches graphs that are each followed by their queries, as :func:`nearest` sorts them."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = graph = nodes = vectors = None
        for batch in batches:
            rows = batch.to_pylist()
            for own, group in groupby(rows, lambda r: (r["shard"], r["lane"])):
                group = list(group)
                if own != key:
                    key, first = own, group[0]
                    graph = None
                    if first["nodes"] is not None:
                        vectors = np.frombuffer(first["vectors"], np.float64).reshape(-1, first["size"])
                        nodes = np.frombuffer(first["nodes"], np.int64)
                        graph = SmallWorld(vectors, [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in first["layers"]])
                        group = group[1:]
                for start in range(0, len(group) if graph else 0, QUERY_BLOCK):
                    asked = group[start : start + QUERY_BLOCK]
                    queries = np.array([q["query"] for q in asked], np.float64)
                    near = graph.search(queries, most)
                    gaps = np.sqrt(_distances(vectors[near], queries[:, None]))
                    which, at = np.nonzero(near >= 0)
                    ids = np.array([q["query_id"] for q in asked], np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[which]), pa.array(nodes[near[which, at]]), pa.array(gaps[which, at])], ["query_id", "node", "score"]
                    )

    return found


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, vector`` (double) of the rows that can be compared: not null, not all zero, every component finite."""
    vector = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    return rows.filter("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long"), vector.alias("vector")).filter(
        ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)
    )


def _shard(size: Column, number: Column) -> Column:
    """Vectors of different lengths aren't comparable and never share a shard."""
    return size * F.lit(1 << 32) + number


def build_graphs(vectors: DataFrame, most: int) -> tuple[DataFrame, DataFrame, int]:
    """Graphs per shard, the ids behind each of their nodes, and the number of shards per vector length.

    Equal vectors are one node, named by its smallest id; of its ids the
    smallest ``most + 1`` are listed, as further ones can't be among the
    nearest ``most``.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    listed = vectors.distinct().withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= most + 1)
    listed = cut_lineage(listed.withColumn("node", F.min("vec_id").over(Window.partitionBy("vector"))))
    nodes = listed.filter("vec_id = node").select("node", "vector")
    shards = max(1, -(-nodes.count() // SHARD_VECTORS))
    place = F.xxhash64("node")
    dealt = nodes.select("node", "vector", place.alias("place"), _shard(F.size("vector"), F.pmod(place, F.lit(shards))).alias("shard"))
    graphs = dealt.groupBy("shard").applyInArrow(_build, "shard long, size int, nodes binary, vectors binary, layers array<binary>")
    return cut_lineage(graphs), listed.select("node", "vec_id"), shards


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` nearest vectors of each query by Euclidean distance: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id, vector`` as from :func:`usable_vectors`. A
    query never finds its own id; ties go to the smaller id. Results are
    approximate in which vectors are found; distances are exact.
    """
    graphs, ids, shards = build_graphs(vectors, most)
    # Every query visits every shard. A lane is a share of the queries: each graph is loaded once per lane.
    lanes = max(1, -(-queries.count() // LANE_QUERIES))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = queries.distinct().select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), every(shards).alias("number"),
        F.pmod(F.xxhash64("vec_id"), F.lit(lanes)).cast("int").alias("lane"),
    )
    asked = asked.withColumn("shard", _shard(F.size("query"), F.col("number"))).drop("number")
    both = graphs.withColumn("lane", every(lanes)).unionByName(asked, allowMissingColumns=True)
    found = (
        both.repartition("shard", "lane")
        .sortWithinPartitions("shard", "lane", F.col("query_id").asc_nulls_first())
        .mapInArrow(_search(most + 1), "query_id long, node long, score double")
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    # Nodes first, so that few are expanded to their ids.
    best = found.withColumn("n", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "node"))).filter(F.col("n") <= most + 1)
    return (
        best.join(ids, "node").filter("vec_id != query_id")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among the whole ``embeddings`` table."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
