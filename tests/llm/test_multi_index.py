import math
import random

import numpy as np
from pyspark.sql import functions as F

from ladderflow.llm import multi_index
from ladderflow.llm.multi_index import cells_by_distance, nearest


def brute_force(rows, k):
    """{query id: [(distance, id)]} of the k nearest."""
    good = [(i, v) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    return {q: sorted((math.dist(w, v), i) for i, v in good if i != q and len(v) == len(w))[:k] for q, w in good if q % 7 == 0}


def search(spark, rows, k=10):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, rank string")
    out = {}
    for r in sorted(nearest(df, F.col("vec_id") % 7 == 0, k).collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(out[r.query_id])
    return out


def recall(got, expected):
    return np.mean([len({i for _, i in got[q]} & {i for _, i in near}) / len(near) for q, near in expected.items() if near])


def test_recall_against_brute_force(spark, monkeypatch):
    """Clustered and random made-up vectors, with an index fitted on a part of them and split into several shards."""
    monkeypatch.setattr(multi_index, "SAMPLE_VALUES", 16 * 1500)
    monkeypatch.setattr(multi_index, "SHARD", 50)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    rows = [(i, (centres[i % 30] + 0.2 * rng.normal(size=16)).tolist()) for i in range(2000)]
    rows += [(i, rng.normal(size=16).tolist()) for i in range(2000, 3000)]
    got, expected = search(spark, rows), brute_force(rows, 10)
    assert recall(got, expected) >= 0.9
    vectors = dict(rows)
    for q, found in got.items():
        assert len(found) == 10 and found == sorted(found)
        assert all(math.isclose(s, math.dist(vectors[q], vectors[i]), rel_tol=1e-12) for s, i in found)


def test_copies_of_one_vector(spark):
    """A third of the vectors are equal: the smallest ids are found, each query's own left out."""
    rng = random.Random(5)
    rows = [(i, [1.0, 2.0, 0.0, 1.0]) for i in range(100)] + [(i, [rng.random() for _ in range(4)]) for i in range(100, 300)]
    got = search(spark, rows)
    assert [i for _, i in got[0]] == list(range(1, 11)) and [i for _, i in got[7]] == [0, 1, 2, 3, 4, 5, 6, 8, 9, 10]
    assert [i for _, i in got[98]] == list(range(10)) and {s for s, _ in got[98]} == {0.0}


def test_odd_vectors(spark):
    rows = [(0, [1.0, 0.5]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]), (4, [float("inf"), 1.0]), (5, [1e6, -1e6]), (6, []),
            (7, [0.5, 1.0]), (8, [0.0, 0.0]), (14, [1.0]), (15, [2.0]), (21, [1.0, 2.0, 3.0]), (None, [1.0, 1.0])]
    expected = brute_force(rows, 10)
    got = search(spark, rows)
    assert {q: [i for _, i in near] for q, near in got.items()} == {q: [i for _, i in near] for q, near in expected.items() if near}
    assert nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()


def test_repeated_rows(spark):
    rows = [(7, [1.0, 1.0])] * 30 + [(8, [1.0, 1.0]), (9, [1.0, 2.0])]
    got = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 8, 3).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == {(8, 1, 7, 0.0), (8, 2, 7, 0.0), (8, 3, 7, 0.0)}


def test_cells_come_in_order_of_their_summed_distance():
    rng = np.random.default_rng(1)
    first, second = rng.random(9), rng.random(7)
    sums = [first[i] + second[j] for i, j in cells_by_distance(first, second)]
    assert len(sums) == 63 and sums == sorted(sums)
