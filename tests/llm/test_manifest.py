import random
from hashlib import sha256

from pyspark.sql import functions as F

from ladderflow.llm import manifest
from ladderflow.llm.manifest import Tree, missing, prove, row_digest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def prove_one(leaves, at):
    """(root, siblings from the leaf up) with the whole tree at hand."""
    siblings = []
    while len(leaves) > 1:
        start = at // 3 * 3
        siblings += [x for i, x in enumerate(leaves[start:start + 3], start) if i != at]
        leaves, at = [h(*leaves[i:i + 3]) for i in range(0, len(leaves), 3)], at // 3
    return leaves[0], siblings


def fold(leaves, at, leaf):
    return prove_one([*leaves[:at], leaf, *leaves[at + 1:]], at)[0]


def brute_force(rows):
    """rows (group, id, leaf, claimed)."""
    first = lambda x: (x is not None, x if not isinstance(x, str) else x.encode())
    groups = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (first(r[1]), r[2])) for g in sorted({r[0] for r in rows}, key=first)}
    subroots = [prove_one([r[2] for r in group], 0)[0] for group in groups.values()]
    out = []
    for n, group in enumerate(groups.values()):
        root, above = prove_one(subroots, n)
        for at, (_, doc_id, leaf, claimed) in enumerate(group):
            _, siblings = prove_one([r[2] for r in group], at)
            folded = fold(subroots, n, fold([r[2] for r in group], at, claimed))
            out.append((doc_id, leaf, subroots[n], root, h(*siblings, *above), folded, folded == root))
    return out


def check(spark, rows):
    got = prove(spark.createDataFrame(rows, "group string, doc_id long, leaf string, claimed string").repartition(5)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(rows), key=key)


def test_equals_a_tree_built_in_memory(spark, monkeypatch):
    """Small blocks, so that the largest group needs several rounds and many blocks."""
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 9)
    rng = random.Random(3)
    rows = [(g, i, h(g, str(i)), h(g, str(i if rng.random() < 0.5 else -1))) for g, n in (("big", 300), ("é", 82), ("Z", 27), ("a", 9), ("one", 1), ("", 4)) for i in range(n)]
    check(spark, rows)


def test_odd_rows(spark):
    check(spark, [("a", 1, h("x"), h("x"))])
    check(spark, [(None, 1, h("x"), h("x")), ("", 1, h("x"), h("y")), (None, None, h("z"), h("z")), ("a", 5, h("q"), h("q")), ("a", 5, h("q"), h("q")), ("a", 5, h("p"), h("p"))])
    assert prove(spark.createDataFrame([], "group string, doc_id long, leaf string, claimed string")).isEmpty()


def test_row_digest(spark):
    row = spark.createDataFrame([(12, None, "é\n", "")], "a long, b string, c string, d string").select(row_digest(*map(F.col, "abcd"))).first()[0]
    assert row == h("2:12", "-", "3:é\n", "0:")


def test_multiproof_of_some_leaves_names_each_missing_node_once():
    leaves = [h(str(i)) for i in range(50)]
    some = [0, 1, 7, 30, 49]
    nodes, level, row = {}, 0, leaves
    while row:
        nodes |= {(level, i): x for i, x in enumerate(row)}
        row, level = [h(*row[i:i + 3]) for i in range(0, len(row), 3)] if len(row) > 1 else [], level + 1
    wanted = missing(some, 50)
    assert len(wanted) == len(set(wanted)) < sum(len(prove_one(leaves, i)[1]) for i in some)
    tree = Tree(50, {i: leaves[i] for i in some}, {at: nodes[at] for at in wanted})
    for i in some:
        root, siblings = prove_one(leaves, i)
        assert (tree.root, tree.siblings(i), tree.fold(leaves[i], i)) == (root, "".join(siblings), root)
