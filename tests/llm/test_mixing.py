import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ladderflow.llm import mixing


def reshared(sizes, most=3):
    """Targets by cutting off and sharing anew until no source is above its limit."""
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    total, target, free = sum(sizes.values()), {}, set(sizes)
    while free:
        left = total - sum(target.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return target | share
        target |= {s: most * sizes[s] for s in above}
        free -= above
    return target


def test_targets_match_repeated_resharing(spark, documents):
    rows = [(1, "a b c", "z"), (2, "a " * 700, "b"), (3, "one", "é"), (4, None, "n"), (5, "x y z\x0bq", None), (6, "w " * 90, "c"), (7, "", None)]
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    got = mixing.repetitions(documents(rows)).select("doc.source", "target", "source_size").distinct().collect()
    expected = reshared(sizes)
    assert {r.source: r.source_size for r in got} == dict(sizes)
    assert {r.source: r.target for r in got} == pytest.approx(expected)


def test_mix_reaches_its_targets_and_agrees_on_a_rerun(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some five words of text").alias("text"),
                                      F.concat(F.lit("s"), (F.col("id") % 4)).alias("source"), F.lit("mine").alias("size"))
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.first().size == "mine"
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    targets = {r.source: r.target for r in mixing.repetitions(docs).select("doc.source", "target").distinct().collect()}
    for source, target in targets.items():
        assert 5 * counts[source] == pytest.approx(target, rel=0.05)
    again = mixing.mix(docs.repartition(3))
    assert again.groupBy("doc_id").count().exceptAll(mixed.groupBy("doc_id").count()).isEmpty()
    assert mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3


def test_an_empty_table_and_one_without_words(spark, documents):
    assert mixing.mix(documents([(1, "a")]).limit(0)).isEmpty()
    assert mixing.mix(documents([(1, None), (2, " ")])).isEmpty()
