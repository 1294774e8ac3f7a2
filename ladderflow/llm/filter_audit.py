"""What each of several text filters removes, in every order of applying them.

Four filters look at one text alone; the fifth finds texts that an earlier
document already has. For it, texts meet in compressed tries: texts are dealt
into ranges by prefixes that are as long as it takes to tell them apart, every
range is one trie of full texts, and where a text ends the trie holds the smallest
id that has it. Each scan task first puts its own texts into a trie, so a text
that is copied many times moves once per task.

All five verdicts of a document form one set of letters. Counts per set are all
that the filter orders need, whatever the number of documents.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, permutations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ladderflow.llm.tables import stored, text_slices

FILTERS = "ABCDE"
_CAPITALS, _SYMBOLS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"#$%&*|"
# Ranges of texts for each shuffle partition, and sampled texts for each range.
RANGES, SAMPLED = 8, 4
_FLAGGED = "doc_id long, part string, fails string, n long"


class _Node:
    __slots__ = ("label", "children", "least")

    def __init__(self, label: bytes):
        self.label, self.children, self.least = label, {}, None


def _common(label: bytes, text: bytes, at: int) -> int:
    """Length of the common start of a label and the text from ``at`` on."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low:at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """A compressed trie of texts; ``least`` of the node where a text ends is the smallest id put there."""

    def __init__(self):
        self.root = _Node(b"")

    def put(self, text: bytes, doc_id: int) -> _Node:
        """Insert a text and return the node where it ends."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
            elif not text.startswith(child.label, at):
                shared = _common(child.label, text, at)
                branch = node.children[text[at]] = _Node(child.label[:shared])
                branch.children[child.label[shared]] = child
                child.label = child.label[shared:]
                child = branch
            node, at = child, at + len(child.label)
        if node.least is None or doc_id < node.least:
            node.least = doc_id
        return node


def failures(text: bytes, characters: int) -> str:
    """Letters of the filters that a text fails by itself.

    A: under 100 words. B: fewer than 80 % of its words are distinct. C: over
    10 % of its characters are capitals. D: it has one of ``#$%&*|``.
    """
    words = text.split()
    return (("A" if len(words) < 100 else "") + ("B" if 100 * len(set(words)) < 80 * len(words) else "")
            + ("C" if 100 * (len(text) - len(text.translate(None, _CAPITALS))) > 10 * characters else "")
            + ("D" if len(text.translate(None, _SYMBOLS)) < len(text) else ""))


def text_ranges(texts: DataFrame, ranges: int) -> list[bytes]:
    """Up to ``ranges`` - 1 prefixes that cut texts (columns id, text) into ranges of similar size.

    Taken from about ``SAMPLED`` texts a range. Prefixes grow until no range's worth of
    different texts shares one. They only balance the work: any cut keeps equal texts together.
    """
    drawn = int(2 ** 30 * min(1.0, SAMPLED * ranges / max(1, texts.count())))
    sample = stored(texts.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) <= drawn).select("text").distinct(), "sample")
    length = 16
    while True:
        prefixes = sample.groupBy(F.substring("text", 1, length).alias("prefix")).agg(
            F.sum(F.octet_length("text") + 1).alias("size"), F.count_if(F.char_length("text") > length).alias("longer")).collect()
        share = sum(p["size"] for p in prefixes) / ranges
        if all(p.longer < 2 or p["size"] <= 2 * share for p in prefixes):
            break
        length *= 2
    found = sorted((p.prefix.encode(), p["size"]) for p in prefixes)
    ends = [int(size // share) for size in accumulate(size for _, size in found)]
    return [prefix for (prefix, _), before, end in zip(found[1:], ends, ends[1:]) if end > before]


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], [name for name, _ in fields])


def flagged(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """(doc_id, part, fails, n): the letters of all filters that documents fail; n rows that are alike count as one.

    E: a document with a smaller id has the same text. Null texts count as empty,
    a null part as the empty string; a row without an id neither fails E nor makes others fail it.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = text_ranges(texts, RANGES * tasks)
    schema = f"{_FLAGGED}, text binary, range int"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verdicts on each text; rows that may be the first with their text carry it on."""
        for batch in text_slices(batches, "text"):
            trie, first, done = Trie(), {}, []
            for doc_id, text, part in zip(*(c.to_pylist() for c in batch.select(["id", "text", "part"]).columns)):
                data = text.encode()
                fails = failures(data, len(text))
                if doc_id is None:
                    done.append((None, part, fails, 1, None, len(done) % (RANGES * tasks)))
                else:
                    ends = trie.put(data, doc_id)
                    row = first.setdefault((doc_id, part, id(ends)), [ends, data, fails, 0])
                    row[3] += 1
            for (doc_id, part, _), (ends, data, fails, n) in first.items():
                if doc_id > ends.least:
                    done.append((doc_id, part, fails + "E", n, None, doc_id % (RANGES * tasks)))
                else:
                    done.append((doc_id, part, fails, n, data, bisect_right(cuts, data)))
            yield _rows(done, schema)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One trie for each range of texts, whose rows come together."""
        trie, at, waiting = Trie(), None, []
        for batch in batches:
            done = []
            for doc_id, part, fails, n, text, place in zip(*(c.to_pylist() for c in batch.columns)):
                if place != at:
                    done += [(i, p, f + "E" * (i > ends.least), m) for i, p, f, m, ends in waiting]
                    trie, at, waiting = Trie(), place, []
                if text is None:
                    done.append((doc_id, part, fails, n))
                else:
                    waiting.append((doc_id, part, fails, n, trie.put(text, doc_id)))
            yield _rows(done, _FLAGGED)
        yield _rows([(i, p, f + "E" * (i > ends.least), m) for i, p, f, m, ends in waiting], _FLAGGED)

    return (texts.mapInArrow(scan, schema).repartitionById(tasks, F.floor(F.col("range") / RANGES).cast("int"))
            .sortWithinPartitions("range").mapInArrow(meet, _FLAGGED))


def audit(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """Per part, filter order and step: what the step's filter removes and what it costs.

    Documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
    filter, removed earlier), ``unique_fails`` (failing only its filter), ``good_lost`` and
    ``toxic_lost`` (removed, labelled quality 1 or toxic 1), and ``shapley``: its filter's
    removals summed over all orders. Every part has a row for each order and step; an
    empty table has no parts. ``columns`` are passed to ``flagged``.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    sets = (flagged(docs, **columns).join(marks, "doc_id", "left").groupBy("part", "fails")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.coalesce("good", F.lit(0))).alias("good"),
                 F.sum(F.col("n") * F.coalesce("toxic", F.lit(0))).alias("toxic")))
    orders = ["".join(order) for order in permutations(FILTERS)]
    steps = (sets.withColumn("filter_order", F.explode(F.lit(orders)))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
             .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
             .withColumn("earlier", F.substring("filter_order", F.lit(1), F.col("step") - 1)))
    failing = F.contains("fails", "filter")
    passed = F.call_function("translate", "fails", "earlier", F.lit("")) == F.col("fails")
    count = lambda condition, of="n": F.sum(F.when(condition, F.col(of)).otherwise(0))
    return steps.groupBy("part", "filter_order", "step").agg(
        count(passed & ~failing).alias("kept"), count(passed & failing).alias("removed"), count(~passed & failing).alias("redundant"),
        count(F.col("fails") == F.col("filter")).alias("unique_fails"),
        count(passed & failing, "good").alias("good_lost"), count(passed & failing, "toxic").alias("toxic_lost"),
        # Of the filters that a document fails, each comes first in the same number of orders.
        F.sum(F.when(failing, F.expr(f"n * {len(orders)} div length(fails)")).otherwise(0)).alias("shapley"))
