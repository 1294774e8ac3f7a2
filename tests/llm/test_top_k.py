import math
import random

import numpy as np
from pyspark.sql import functions as F

from ladderflow.llm import top_k as module
from ladderflow.llm.tables import stored
from ladderflow.llm.top_k import top_k


def brute_force(rows, k):
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and v is not None
             and all(x is not None and math.isfinite(x) for x in v)}
    out = {}
    for q in (i for i in whole if i % 7 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def check(spark, rows, k=5):
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 7 == 0, k).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == brute_force(rows, k) and len(got) == len(brute_force(rows, k))


def test_equals_brute_force(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)]) for i in range(600)]
    rows += [(1000 + i, [round(rng.random()) / 4 for _ in range(16)]) for i in range(200)]  # many ties
    check(spark, rows)


def test_odd_vectors(spark):
    check(spark, [(0, [1.0, 0.5]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]),
                  (5, [1e6, -1e6]), (7, [1e6, 1e6]), (8, [0.0, 0.0]), (14, [1.0]), (None, [1.0, 1.0])])
    check(spark, [(0, [1.0])])
    check(spark, [(0, [0.0, 0.0]), *((i, [0.0, 0.0]) for i in range(1, 40))])
    assert top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()


def test_empty_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.5]), (1, [0.5, 0.5]), (7, []), (8, []), (14, [1.0, 1.0])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 7 == 0).collect()
    assert {(r.query_id, r.vec_id) for r in got} == {(0, 1), (0, 14), (14, 0), (14, 1)}


def test_tasks_grow_with_the_table(spark, monkeypatch):
    plans = {}

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return stored(df, label)

    monkeypatch.setattr(module, "stored", noted)
    check(spark, [(i, [float(i), 1.0]) for i in range(50)])
    assert "Repartition 4, true" in plans["queries"]  # true: with a shuffle, so that the scan keeps its tasks
    assert [module.shards(n) for n in (0, 1, 40, 500, 16_000)] == [1, 1, 40, 64, 1000]


def test_query_blocks_are_not_broadcast(spark):
    rows = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(50)], "vec_id long, embedding array<double>")
    plan = top_k(rows, F.col("vec_id") % 7 == 0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_blocks_take_few_bytes():
    for most, size in ((127, 1), (128, 2), (-129, 2), (40_000, 4), (2 ** 40, 8)):
        matrix = np.array([[most, 0], [-1, 1]])
        packed = module._narrow(matrix).tobytes()
        assert len(packed) == 4 * size and (module._matrix(packed, 2, 2) == matrix).all()
