"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised separately, each with its own list of
centroids. A pair of centroids is a cell, so a few dozen centroids give thousands
of cells, and every vector is listed under its cell. A query visits cells by
summed distance of its halves to the two centroids, taken from a heap, until
they hold the share of all vectors that the index needs for its recall; the
vectors listed there are then ranked by their exact distance.

Centroids and that share come from a bounded sample; all vectors are indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.llm.tables import stored

# Numbers in the sample (vectors times components), most centroids of a half, and steps that move them.
SAMPLE_VALUES, CODES, STEPS = 1 << 20, 64, 12
# Sampled vectors that are searched to find how much of the index must be visited, and the part of their neighbours wanted.
TRIALS, RECALL = 200, 0.97
# About as many vectors under one centroid of the first half are ranked by one task.
SHARD = 4096


class Codes(NamedTuple):
    """Centroids of the two halves of vectors of one length, and the share of vectors that a query visits."""
    first: np.ndarray
    second: np.ndarray
    share: float


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids ** 2).sum(axis=1)


def _centroids(points: np.ndarray, count: int) -> np.ndarray:
    """Means of ``count`` clusters, from evenly spaced points on."""
    means = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(STEPS):
        nearest = squared_distances(points, means).argmin(axis=1)
        for code in np.unique(nearest):
            means[code] = points[nearest == code].mean(axis=0)
    return means


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of positions, smallest sum of their two distances first."""
    a, b = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    first, second = first.tolist(), second.tolist()
    heap = [(first[a[0]] + second[b[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield a[i], b[j]
        # A row of the table of sums is entered once its predecessor has given its smallest sum.
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[0]], i + 1, 0))
        if j + 1 < len(b):
            heapq.heappush(heap, (first[a[i]] + second[b[j + 1]], i, j + 1))


def fit(sample: np.ndarray, k: int) -> Codes:
    """Centroids for vectors like those of a sample, and how much a search for ``k`` neighbours must visit."""
    n, half = len(sample), (sample.shape[1] + 1) // 2
    count = max(1, min(CODES, int(n ** 0.5 / 2)))
    first, second = _centroids(sample[:, :half], count), _centroids(sample[:, half:], count)
    to_first, to_second = squared_distances(sample[:, :half], first), squared_distances(sample[:, half:], second)
    cell = to_first.argmin(axis=1) * count + to_second.argmin(axis=1)
    sizes = np.bincount(cell, minlength=count * count)
    needed = []
    for trial in np.linspace(0, n - 1, min(n, TRIALS)).astype(int):
        away = ((sample - sample[trial]) ** 2).sum(axis=1)
        away[trial] = np.inf
        near = np.argsort(away)[:min(k, n - 1)]
        order = np.argsort((to_first[trial][:, None] + to_second[trial]).ravel(), kind="stable")
        visited = np.empty(len(order))
        visited[order] = np.cumsum(sizes[order])
        needed.extend(visited[cell[near]] / n)
    return Codes(first, second, float(np.quantile(needed, RECALL)) if needed else 1.0)


def _by_length(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, matrix) for the vectors of each length."""
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield int(length), rows, vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)


def _codes(index: dict[int, Codes], length: int) -> Codes:
    """The codes of a length; vectors of a length that the sample lacks share one cell and are all visited."""
    return index.get(length) or Codes(np.zeros((1, (length + 1) // 2)), np.zeros((1, length // 2)), 1.0)


def _distances(codes: Codes, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    half = codes.first.shape[1]
    return squared_distances(matrix[:, :half], codes.first), squared_distances(matrix[:, half:], codes.second)


def _usable(vectors: DataFrame, id_col: str, vector_col: str, is_query: Column) -> DataFrame:
    vector = F.col(vector_col).cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(F.col("id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)))


def build_index(entries: DataFrame, k: int) -> dict[int, Codes]:
    """Codes per vector length, from a sample of about ``SAMPLE_VALUES`` numbers drawn by a hash of the ids."""
    values = entries.agg(F.sum(F.size("vector").cast("long"))).first()[0] or 0
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(2 ** 30 * min(1.0, SAMPLE_VALUES / max(1, values)))
    sample = entries.where(drawn).select("id", "vector").toArrow().sort_by("id").column("vector").combine_chunks()
    return {length: fit(matrix, k) for length, _, matrix in _by_length(sample)}


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors found for each query row, ties to the smaller id.

    ``score`` is the exact Euclidean distance. Rows without an id and vectors that
    are null, empty, zero or hold null or non-finite components take no part. A
    query is compared with rows of its length but those with its own id; rows
    that repeat an id count as often as they occur. A query finds ``k`` rows
    whenever there are as many.
    """
    rows = stored(_usable(vectors, id_col, vector_col, is_query), "vectors")
    # Among equal vectors only those with the smallest ids can be found; one more stands in for the query itself.
    equal = Window.partitionBy("vector").orderBy("id")
    entries = stored(rows.select("id", "vector").withColumn("copy", F.dense_rank().over(equal)).where(F.col("copy") <= k + 1), "entries")
    index = build_index(entries, k)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, at, matrix in _by_length(batch.column("vector")):
                first, second = (x.argmin(axis=1).astype(np.int32) for x in _distances(_codes(index, length), matrix))
                found = batch.select(["id", "vector"]).take(pa.array(at))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(np.full(len(at), length, np.int32)), pa.array(first), pa.array(second)],
                                                 ["id", "vector", "length", "first", "second"])

    placed = stored(entries.select("id", "vector").mapInArrow(place, "id long, vector array<double>, length int, first int, second int"), "cells")
    # At most CODES x CODES counts per length.
    sizes: dict[int, np.ndarray] = {}
    for length, first, second, n in placed.groupBy("length", "first", "second").count().collect():
        codes = _codes(index, length)
        sizes.setdefault(length, np.zeros((len(codes.first), len(codes.second)), np.int64))[first, second] = n

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each query and centroid of the first half, the centroids of the second half whose cells it visits."""
        for batch in batches:
            for length, at, matrix in _by_length(batch.column("vector")):
                codes, held = _codes(index, length), sizes[length]
                wanted = max(codes.share * held.sum(), k + 1)
                source, firsts, seconds = [], [], []
                for row, first, second in zip(at, *_distances(codes, matrix)):
                    cells: dict[int, list[int]] = {}
                    seen = 0
                    for i, j in cells_by_distance(first, second):
                        if held[i, j]:
                            cells.setdefault(i, []).append(j)
                            seen += held[i, j]
                            if seen >= wanted:
                                break
                    source += [row] * len(cells)
                    firsts += cells
                    seconds += cells.values()
                found = batch.select(["id", "vector"]).take(pa.array(source, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*found.columns, pa.array(np.full(len(source), length, np.int32)), pa.array(firsts, pa.int32()), pa.array(seconds, pa.list_(pa.int32()))],
                    ["id", "vector", "length", "first", "cells"])

    # Vectors under one centroid are dealt into shards; a visit goes to each of them.
    shards = placed.groupBy("length", "first").agg(F.ceil(F.count("id") / SHARD).cast("int").alias("shards"))
    listed = placed.join(shards, ["length", "first"]).select(
        "length", "first", F.pmod(F.xxhash64("id"), "shards").cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "vector",
        F.array("second").alias("cells"))
    visits = (rows.where("asks").select("id", "vector").repartition(rows.sparkSession.sparkContext.defaultParallelism)
              .mapInArrow(visit, "id long, vector array<double>, length int, first int, cells array<int>")
              .join(shards, ["length", "first"])
              .select("length", "first", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"), F.lit(True).alias("asks"), "id", "vector", "cells"))
    ranked = (listed.unionByName(visits).repartition("length", "first", "shard")
              .sortWithinPartitions("length", "first", "shard", "asks")
              .mapInArrow(lambda batches: _rank(batches, k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _rank(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` nearest vectors of a shard in the cells that each query visits; a shard's vectors come before its queries."""
    shard, parts, held = None, [], None
    for batch in batches:
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "first", "shard", "asks")], axis=1)
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)]) if len(keys) else []
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            run = batch.slice(start, end - start)
            ids, cells = run.column("id").to_numpy(), run.column("cells")
            matrix = run.column("vector").flatten().to_numpy().reshape(len(ids), keys[start, 0])
            if tuple(keys[start, :3]) != shard:
                shard, parts, held = tuple(keys[start, :3]), [], None
            if not keys[start, 3]:
                parts.append((ids, matrix, cells.flatten().to_numpy()))
                continue
            if held is None:
                held, parts = [np.concatenate(x) for x in zip(*parts)], []
            out = [_nearest_in(held, id_, vector, visited.values.to_numpy(), k) for id_, vector, visited in zip(ids, matrix, cells)]
            found, away = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, [len(x) for x, _ in out])), pa.array(found), pa.array(away)],
                                             ["query_id", "vec_id", "score"])


def _nearest_in(held: list[np.ndarray], query_id: int, query: np.ndarray, visited: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    ids, matrix, second = held
    rows = np.flatnonzero(np.isin(second, visited) & (ids != query_id))
    away = np.sqrt(((matrix[rows] - query) ** 2).sum(axis=1))
    if len(rows) > k:
        close = away <= np.partition(away, k - 1)[k - 1]
        rows, away = rows[close], away[close]
    order = np.lexsort((ids[rows], away))[:k]
    return ids[rows[order]], away[order]
