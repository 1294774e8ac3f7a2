import random
import re
from collections import Counter, defaultdict
from itertools import permutations

from ladderflow.llm import filter_audit
from ladderflow.llm.filter_audit import Trie, audit, text_ranges


def brute_force(rows, labels):
    """rows (id, text, lang), labels {id: (quality, toxic)}: every order applied to every document."""
    fails = []
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in rows)}
        fails.append((lang or "", {f for f, bad in found.items() if bad}, *labels.get(i, (0, 0))))
    out, shapley = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {f[0] for f in fails}:
            left = [f for f in fails if f[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                failing = [f for f in fails if f[0] == part and letter in f[1]]
                shapley[part, letter] += len(gone)
                out[part, order, step] = [len(left), len(gone), len(failing) - len(gone), sum(f[1] == {letter} for f in failing),
                                          sum(f[2] == 1 for f in gone), sum(f[3] == 1 for f in gone)]
    return {(part, order, step): (*v, shapley[part, order[step - 1]]) for (part, order, step), v in out.items()}


def check(spark, rows, labels):
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, lang string, n long")
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    got = audit(docs, marks).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == brute_force(rows, labels) and len(got) == len(brute_force(rows, labels))


def test_equals_brute_force(spark, monkeypatch):
    """Made-up texts with a third of the rows copies of one, and many that share a long start."""
    monkeypatch.setattr(filter_audit, "text_slices", lambda batches, column: (b.slice(i, 40) for b in batches for i in range(0, b.num_rows, 40)))
    rng = random.Random(7)
    word = lambda: rng.choice(["a", "Bc", "DEF", "x%", "é", "long"]) + str(rng.randrange(200))
    start = " ".join(word().lower() for _ in range(95))
    rows = [(i, start, rng.choice("ab")) for i in range(150)]
    rows += [(i, start + " " + " ".join(str(rng.randrange(9)) for _ in range(rng.randrange(9))), "a") for i in range(150, 300)]
    rows += [(i, " ".join(word() for _ in range(rng.choice([5, 60, 100, 130]))), rng.choice(["a", "b", None])) for i in range(300, 450)]
    rng.shuffle(rows)
    check(spark, rows, {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 450, 3)})


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "", "en"), (3, "", ""), (None, "", "en"), (None, "x", "en"), (4, "x", "en"), (4, "x", "en"), (4, "x", "de"), (5, "x", "en"),
            (6, "\xa0 \x1f", "en"), (7, "word " * 50_000, "en"), (-8, "x\n", "en"), (9, "x\n", "en")]
    check(spark, rows, {4: (1, 1), 5: (None, 1)})
    assert audit(spark.createDataFrame([], "doc_id long, text string, lang string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()


def test_trie_holds_the_smallest_id_of_each_text():
    rng = random.Random(2)
    texts = [bytes(rng.choice(b"ab") for _ in range(rng.randrange(9))) for _ in range(500)]
    trie, least, ends = Trie(), defaultdict(lambda: 10 ** 9), {}
    for i, text in sorted(enumerate(texts), key=lambda _: rng.random()):
        ends[text], least[text] = trie.put(text, i), min(i, least[text])
    assert {text: node.least for text, node in ends.items()} == dict(least)


def test_ranges_grow_until_they_part_texts(spark):
    """Texts that differ only after a long common start still fall into several ranges."""
    rows = [(i, "same " * 200 + str(i)) for i in range(400)]
    cuts = text_ranges(spark.createDataFrame(rows, "id long, text string"), 16)
    assert len(cuts) >= 8 and cuts == sorted(set(cuts))
