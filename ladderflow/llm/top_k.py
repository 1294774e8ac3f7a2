"""Exact top-k search by inner product, reading sorted lists without random access.

Candidates are kept in blocks. In a block each component is a list sorted by
value, read from its upper end for queries with a positive weight there and from
its lower end for negative ones. What has been read bounds every score from both
sides: an unread value lies between where the list stands and its far end. Reading
goes on until no candidate outside the best k of a query can still enter; the
scores of those that can are then resolved exactly.

Queries are a stated set, also in blocks; every query block meets every candidate
block once, and the best k of all blocks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.llm.tables import stored

# Vectors in a block.
BLOCK = 4096
# Candidate blocks up to which there are as many groups as blocks, and blocks to a group in large tables.
SHARDS = 64
GROUPED = 16
# Shares of each list that have been read when the bounds are compared.
DEPTHS = (0.25, 0.5, 1.0)


def scaled(vector: Column, factor: int = 256) -> Column:
    """Whole-number components floor(factor * x); null for a vector that is null, empty or holds a null or non-finite component."""
    whole = F.transform(vector, lambda x: F.floor(F.lit(factor) * x.cast("double")))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when((F.size(vector) > 0) & ~bad, whole)


def _narrow(matrix: np.ndarray) -> np.ndarray:
    """Whole numbers in the fewest bytes that hold all of them."""
    return matrix.astype(np.result_type(np.min_scalar_type(min(matrix.min(), -1)), np.min_scalar_type(-1 - max(matrix.max(), 0))))


def _matrix(packed: bytes, rows: int, length: int) -> np.ndarray:
    return np.frombuffer(packed, f"i{len(packed) // (rows * length)}").reshape(rows, length).astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of vectors of one length: ids and components as bytes."""
    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False).astype(np.int64)
        vectors = batch.column("vector")
        lengths = np.diff(vectors.offsets.to_numpy())
        values, starts = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()[:-1]
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            for part in np.split(rows, range(BLOCK, len(rows), BLOCK)):
                matrix = values[starts[part][:, None] + np.arange(length)].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(length)], pa.int32()), pa.array([ids[part].tobytes()], pa.binary()),
                     pa.array([_narrow(matrix).tobytes()], pa.binary())], ["length", "ids", "matrix"])


def _product(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact: in single or double precision where sums fit, else in integers."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float32 if most < 2 ** 24 else np.float64 if most < 2 ** 53 else np.int64
    return queries.astype(kind) @ candidates.astype(kind).T


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, candidate id, score) of at least the best ``k`` candidates of each query in a block."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    weights = np.concatenate([up, down], axis=1)
    lists = np.sort(candidates, axis=0)
    n = len(ids)
    own = query_ids[:, None] == ids[None, :]
    open_rows = np.arange(len(queries))
    found = []
    for depth in DEPTHS:
        read = max(1, int(np.ceil(n * depth)))
        upper_end, lower_end = lists[n - read], lists[read - 1]
        # Unread values lie beyond where the lists stand, up to their far ends.
        highest = np.concatenate([np.maximum(candidates, upper_end), np.minimum(candidates, lower_end)], axis=1)
        lowest = np.concatenate([np.where(candidates >= upper_end, candidates, lists[0]),
                                 np.where(candidates <= lower_end, candidates, lists[-1])], axis=1)
        most = np.where(own[open_rows], -np.inf, _product(weights[open_rows], highest))
        least = most if read == n else np.where(own[open_rows], -np.inf, _product(weights[open_rows], lowest))
        bar = np.partition(least, max(0, n - k), axis=1)[:, max(0, n - k)]
        able = (most >= bar[:, None]) & (most > -np.inf)
        # Few enough are left to resolve their scores, or everything has been read.
        settled = (able.sum(axis=1) <= 4 * k) | (read == n)
        row, column = np.nonzero(able & settled[:, None])
        found.append((open_rows[row], column))
        open_rows = open_rows[~settled]
        if not len(open_rows):
            break
    row, column = (np.concatenate(x) for x in zip(*found))
    return query_ids[row], ids[column], (queries[row] * candidates[column]).sum(axis=1)


def shards(blocks: int) -> int:
    """Groups into which candidate blocks are dealt; every query block is sent to each of them once."""
    return max(1, min(blocks, SHARDS), blocks // GROUPED)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          factor: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best partners of each query row, ties to the smaller id.

    Components become floor(factor * x); rows without an id and vectors that are
    null, empty or hold null or non-finite components take no part. A query is compared
    with all rows of its length but those with its own id; rows that repeat an
    id count as often as they occur. Without partners a query has no rows.
    """
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), scaled(F.col(vector_col), factor).alias("vector"),
                           is_query.alias("asks"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull()))
    schema = "length int, ids binary, matrix binary"
    blocks = stored(rows.select("id", "vector").mapInArrow(_packed, schema), "vectors")
    groups = shards(blocks.count())
    # Few tasks fill the query blocks; the shuffle leaves the search for queries to all tasks of the scan.
    asked = stored(rows.where("asks").select("id", "vector").repartition(max(4, groups // 4)).mapInArrow(_packed, schema), "queries")
    asked = asked.select("length", F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("shard"))
    blocks = blocks.withColumn("shard", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids, query_ids = (np.frombuffer(one[c], np.int64) for c in ("ids", "q_ids"))
                matrix, queries = (_matrix(one[c], len(n), one["length"]) for c, n in (("matrix", ids), ("q_matrix", query_ids)))
                yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in search_block(query_ids, queries, ids, matrix, k)],
                                                 ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    # There is a copy of every query block per group, too much to broadcast in large tables.
    # The merge join keeps only the few candidate blocks of a group in memory.
    return (asked.hint("merge").join(blocks, ["length", "shard"])
            .mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
