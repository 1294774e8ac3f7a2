import random
import re

import pytest
from pyspark.sql import functions as F

from ladderflow.llm.near_duplicates import _postings, _sifted, _signed, groups, near_duplicates


def word_sets(rows, width):
    out = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[j:j + width]) for j in range(len(words) - width + 1)} or ({tuple(words)} if words else set())
        out[i] = runs
    return out


def brute_force(rows, width, percent=80):
    sets = word_sets(rows, width)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small >= percent * large:
                common = len(sets[a] & sets[b])
                if 100 * common >= percent * (small + large - common):
                    x, y = sorted((find(a), find(b)))
                    root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_all_pairs(spark, small_documents, width):
    rows = [(r.doc_id, r.text) for r in small_documents.collect()]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(small_documents, words=width).collect()}
    assert got == brute_force(rows, width)


def test_large_groups_of_copies_and_chains(spark, documents):
    """Made-up texts: a family of edited copies, chains that drift apart, and documents with a long common passage."""
    rng = random.Random(4)
    word = lambda: "w%d" % rng.randrange(5000)
    base, rows = [word() for _ in range(120)], []
    for i in range(250):
        text = list(base)
        for _ in range(rng.randrange(6)):
            text[rng.randrange(120)] = word()
        rows.append((i, " ".join(text)))
    drift = [word() for _ in range(100)]
    for i in range(250, 330):
        drift[rng.randrange(100)] = word()
        drift[rng.randrange(100)] = word()
        rows.append((i, " ".join(drift)))
    shared = " ".join(base[:60])
    rows += [(i, shared + " " + " ".join(word() for _ in range(60))) for i in range(330, 450)]
    rng.shuffle(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(rows), words=2).collect()}
    assert got == brute_force(rows, 2)


def test_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "two words"), (7, "two  words"), (8, "É é"), (9, "é é"),
            (None, "two words"), (10, "x " * 50_000), (11, "x x")]
    got = near_duplicates(documents(rows), words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id} == brute_force([r for r in rows if r[0]], 2)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]
    assert near_duplicates(documents([(1, "a")]).limit(0)).isEmpty()


def test_groups_of_links(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (95, 100), (90, 90), (200, 199), (199, 200)]
    got = dict(map(tuple, groups(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(61)} | {90: 90, 95: 90, 100: 90, 199: 199, 200: 199}


def test_texts_with_little_in_common_are_not_joined(spark, documents):
    """Made-up texts of which any two share a fifth of their words, and one pair that is nearly the same."""
    rng = random.Random(7)
    shared = " ".join("s%d" % i for i in range(40))
    rows = [(i, shared + " " + " ".join("w%d" % rng.randrange(10 ** 9) for _ in range(80))) for i in range(400)]
    rows.append((400, rows[0][1] + " more"))
    sets = documents(rows).select(F.col("doc_id").alias("node"), _signed(F.col("text"), 2, 0.8).alias("set")).select("node", "set.*")
    posted = _postings(sets).groupBy("node").count().collect()
    assert {0, 400} <= {r.node for r in posted}
    assert sum(r["count"] for r in posted) < 1000


def test_sifted_rows_hold_all_that_are_wanted(spark):
    rows = spark.range(-5000, 15_000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    wanted = spark.range(-5000, 15_000, 100).withColumnRenamed("id", "doc_id")
    found = _sifted(rows, wanted)
    assert found.columns == rows.columns and found.join(wanted, "doc_id").count() == wanted.count()
    assert found.count() < 2 * wanted.count()
