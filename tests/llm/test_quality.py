import re

from ladderflow.llm.quality import quality

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    twice = {w for w in windows if windows.count(w) > 1} if len(windows) < 3000 else None
    covered = {i + j for i, w in enumerate(windows) if w in twice for j in range(3)} if twice is not None else None
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered) if covered is not None else None)


def test_measures_match_plain_counting(spark, documents, small_documents):
    odd = [None, "", "\n\n", "a b c a b c", "a a a a a", "x y\nx y\n x y\n\n", "# $5 <b> é|é " * 9, "one word\x0btwo", "a b c d a b c"]
    docs = documents([(10_000 + i, t) for i, t in enumerate(odd)]).unionByName(small_documents)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = quality(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = measures(texts[r.doc_id])
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words if expected[4] is not None else None)
        assert got == expected, texts[r.doc_id]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) and (r.kept <= (not r.base_failed))


def test_documents_made_of_common_lines_are_rejected(spark, documents):
    """Made-up documents: all share a long line, only some have text of their own; copies of one text count once."""
    common = " ".join(f"common{i}" for i in range(60))
    letters = lambda n: "".join(chr(97 + int(c)) for c in str(n))
    own = lambda i: " ".join(f"own-{letters(i)}-{letters(j)}" for j in range(80))
    rows = [(i, f"{common.upper() if i % 2 else common}\n{own(i) if i % 5 else i}", "host") for i in range(30)]
    rows += [(100 + i, "\n".join(own(500 + j) for j in range(2)), None) for i in range(40)]
    kept = {r.doc_id: r.kept for r in quality(documents(rows), most=20).collect()}
    assert kept == {i: i % 5 != 0 for i in range(30)} | {100 + i: True for i in range(40)}


def test_common_lines_are_removed_at_every_host_size(spark, documents):
    """Made-up documents: a tenth of each host's texts hold its notice, a fiftieth another line."""
    letters = lambda n: "".join(chr(97 + int(c)) for c in str(n))
    notice, rare = "Example notice  of 2024", "seldom seen"
    rows, expected = [], {}
    for size in (100, 1000):
        for i in range(size):
            own = [f"{size} own {letters(i)} {letters(j)}" for j in range(3)]
            lines = [own[0], *[notice.upper() if i % 20 else notice] * (i % 10 == 0), "", own[1], *[rare] * (i % 50 == 0), own[2], ""]
            rows.append((size * 10 + i, "\n".join(lines), f"host{size}"))
            expected[size * 10 + i] = ("\n".join(x for x in lines if x.lower() != notice.lower()), 4 * (i % 10 == 0))
    assert {r.doc_id: (r.text, r.n_boilerplate_words) for r in quality(documents(rows)).collect()} == expected


def test_empty_table(spark, documents):
    assert quality(documents([(1, "x")]).limit(0)).isEmpty()
