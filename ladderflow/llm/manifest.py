"""A Merkle tree over a dataset, and proofs that single rows belong to it.

The rows of each group (a source, say) are the leaves of a tree in which every
run of three consecutive nodes has a common parent; the groups' roots are the
leaves of one more tree, whose root stands for the dataset. All hashes are
lower-case hexadecimal SHA-256, of other hashes as text.

Trees are built in blocks of neighbouring leaves, several levels at a time, so
the largest group is spread over many tasks. A block of leaves is proved in one
go: it lists the nodes that it cannot derive from its own leaves (a multiproof
names each of them once), fetches them together, derives all shared nodes above its
leaves, and reads the proof of each leaf off them.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderflow.llm.tables import stored
from ladderflow.operators.common import row_positions

RUN = 3
# Levels that a task adds at a time, and so leaves in a block.
LEVELS = 7
BLOCK = RUN ** LEVELS
# The tree whose leaves are the roots of all others; theirs are numbered from 1.
TOP = 0


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """Hash of a row's values, each as its size in bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def width(leaves: int, level: int) -> int:
    """Number of nodes on a level of a tree."""
    return -(-leaves // RUN ** level)


def missing(leaves: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The (level, position) of all nodes that proofs of some leaves need and that cannot be derived from these leaves."""
    known, level, out = set(leaves), 0, []
    while width(size, level) > 1:
        above = {at // RUN for at in known}
        out += [(level, at) for up in sorted(above) for at in range(RUN * up, min(RUN * up + RUN, width(size, level))) if at not in known]
        known, level = above, level + 1
    return out


class Tree:
    """What a block knows of a tree of ``size`` leaves: some leaves, and fetched nodes by (level, position)."""

    def __init__(self, size: int, leaves: dict[int, str], fetched: dict[tuple[int, int], str]):
        self.size, self.nodes = size, fetched | {(0, at): leaf for at, leaf in leaves.items()}
        self.above: dict[tuple[int, int], str] = {}
        known, self.height = set(leaves), 0
        while width(size, self.height) > 1:
            known = {at // RUN for at in known}
            for at in known:
                self.nodes[self.height + 1, at] = digest(*self.run(self.height, at))
            self.height += 1
        self.root = self.nodes[self.height, 0]

    def run(self, level: int, parent: int) -> list[str]:
        return [self.nodes[level, at] for at in range(RUN * parent, min(RUN * parent + RUN, width(self.size, level)))]

    def siblings(self, at: int, level: int = 0) -> str:
        """Hashes of all siblings on the way from a node to the root, from left to right on each level."""
        if level == self.height:
            return ""
        if (level, at) not in self.above:
            run = self.run(level, at // RUN)
            del run[at % RUN]
            self.above[level, at] = "".join(run) + self.siblings(at // RUN, level + 1)
        return self.above[level, at]

    def fold(self, leaf: str, at: int) -> str:
        """The root that follows if the leaf at a position were ``leaf``."""
        for level in range(self.height):
            run = self.run(level, at // RUN)
            run[at % RUN] = leaf
            leaf, at = digest(*run), at // RUN
        return leaf


_NODE = "tree long, size long, level int, at long, hash string"


def _parents(key: tuple, block: pa.Table) -> pa.Table:
    """The next ``LEVELS`` levels over a block of neighbouring nodes."""
    block = block.sort_by("at")
    (tree, size, level), first, hashes = (block.column(c)[0].as_py() for c in ("tree", "size", "level")), block.column("at")[0].as_py(), block.column("hash").to_pylist()
    out = []
    for level in range(level + 1, level + 1 + LEVELS):
        if width(size, level - 1) == 1:
            break
        first, hashes = first // RUN, [digest(*hashes[i:i + RUN]) for i in range(0, len(hashes), RUN)]
        out += [(tree, size, level, first + i, h) for i, h in enumerate(hashes)]
    columns = zip(*out) if out else [[]] * 5
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()))],
                    ["tree", "size", "level", "at", "hash"])


def build(leaves: DataFrame, largest: int) -> DataFrame:
    """All nodes (tree, size, level, at, hash) of trees whose leaves have these columns, leaves included.

    ``size`` is the number of a tree's leaves, ``largest`` that of the largest tree.
    """
    nodes, level = leaves, 0
    lowest = leaves
    while width(largest, level) > 1:
        lowest = stored(lowest.groupBy("tree", F.floor(F.col("at") / BLOCK)).applyInArrow(_parents, _NODE), "nodes")
        nodes, level = nodes.unionByName(lowest), level + LEVELS
        lowest = lowest.where((F.col("level") == level) & (F.col("size") > RUN ** level))
    return nodes


def numbered(leaves: DataFrame) -> tuple[DataFrame, int, int]:
    """Leaves with their tree, its size and their position (at), the number of trees, and the size of the largest.

    ``leaves`` have group, doc_id and leaf. Groups and ids are in ascending order,
    nulls first; rows that share an id are in order of their hashes.
    """
    # Null comes before every text, also before the empty one.
    keyed = stored(leaves.withColumn("group", F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))), "digests")
    order = ["group", "doc_id", "leaf"]
    # A row's number holds its partition in the upper bits and its place there in the lower ones.
    rows = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()), "ordered")
    rows = rows.withColumn("part", F.shiftright("number", 33))
    # One row for each group and partition that has some of it.
    runs = rows.groupBy("group", "part").agg(F.min("number").alias("first"), F.count("number").alias("n"))
    group = Window.partitionBy("group")
    before = F.sum("n").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = stored(runs.select("group", "part", F.sum("n").over(group).alias("size"), (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift")), "runs")
    trees = row_positions(runs.select("group").distinct(), [F.col("group")], "tree")
    placed = (rows.join(runs.join(trees, "group"), ["group", "part"])
              .withColumn("tree", F.col("tree").cast("long")).withColumn("at", F.col("number") + F.col("shift"))
              .drop("group", "part", "number", "shift"))
    count, largest = runs.agg(F.count_distinct("group"), F.max("size")).first()
    return stored(placed, "leaves"), count, largest or 0


def prove(leaves: DataFrame) -> DataFrame:
    """Per leaf: doc_id, leaf, subroot, root, proof_sha256, folded_root and verified.

    ``leaves`` have group, doc_id, leaf and claimed: the hash that somebody
    presents for the row. ``folded_root`` is the root that follows from it and the
    siblings in the tree, ``proof_sha256`` a hash of these siblings. Rows that are
    alike are leaves of their own; an empty table has no rows.
    """
    placed, trees, largest = numbered(leaves)
    level = F.lit(0).alias("level")
    nodes = build(placed.select("tree", "size", level, "at", F.col("leaf").alias("hash")), largest)
    roots = nodes.where((F.col("at") == 0) & (F.pow(F.lit(float(RUN)), "level") >= F.col("size"))).groupBy("tree").agg(F.min_by("hash", "level").alias("hash"))
    top = build(stored(roots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), level,
                                    (F.col("tree") - 1).alias("at"), "hash"), "subroots"), trees)

    @F.udf("array<struct<tree: long, level: int, at: long>>")
    def needed(tree, size, positions):
        return [(tree, *node) for node in missing(positions, size)] + [(TOP, *node) for node in missing([tree - 1], trees)]

    block = F.floor(F.col("at") / BLOCK).alias("block")
    wanted = (placed.groupBy(F.col("tree").alias("of"), "size", block).agg(F.collect_list("at").alias("positions"))
              .select("of", "block", F.explode(needed("of", "size", "positions")).alias("node")).select("of", "block", "node.*"))
    fetched = wanted.join(nodes.unionByName(top).drop("size"), ["tree", "level", "at"])

    def expand(key: tuple, own: pa.Table, nodes: pa.Table) -> pa.Table:
        tree, size = own.column("tree")[0].as_py(), own.column("size")[0].as_py()
        hashes: dict[bool, dict] = {True: {}, False: {}}
        for one in nodes.to_pylist():
            hashes[one["tree"] == TOP][one["level"], one["at"]] = one["hash"]
        at, leaf, claimed = (own.column(c).to_pylist() for c in ("at", "leaf", "claimed"))
        group = Tree(size, dict(zip(at, leaf)), hashes[False])
        whole = Tree(trees, {tree - 1: group.root}, hashes[True])
        rest = whole.siblings(tree - 1)
        folded = [whole.fold(group.fold(c, i), tree - 1) for i, c in zip(at, claimed)]
        return pa.table({"doc_id": own.column("doc_id"), "leaf": own.column("leaf"), "subroot": [group.root] * len(at), "root": [whole.root] * len(at),
                         "proof_sha256": [digest(group.siblings(i), rest) for i in at], "folded_root": folded,
                         "verified": [f == whole.root for f in folded]})

    return (placed.groupBy("tree", block).cogroup(fetched.groupBy("of", "block"))
            .applyInArrow(expand, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"))
