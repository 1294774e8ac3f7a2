"""The queries' own columns (counts and digests) over whole tables, against plain versions and the tokenizer libraries."""

import base64
import math
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from tokenizers import Tokenizer

from ladderflow.llm import queries
from ladderflow.llm.toxicity import SENTENCE, TOKEN, features, score_text
from tests.conftest import folder
from tests.llm.conftest import tokenizer
from tests.llm.test_tokens import PATTERN, RANKS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    f = folder(request.param)
    return f, [(r.doc_id, r.text) for r in spark.read.parquet(f"{f}/documents.parquet").collect()]


def _same(got, expected):
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def _digest(spans):
    return sha256(",".join(f"{kind}:{start}:{end}" for start, end, kind in spans).encode()).hexdigest()


def _counts(spans, kinds):
    found = Counter(kind for _, _, kind in spans)
    return [found[kind] for kind in kinds]


def test_token_digests_and_counts(spark, tables):
    f, docs = tables
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(tokenizer(RANKS), "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for i, text in docs:
        ids = library.encode_ordinary(text or "")
        expected.append((i, len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest()))
    _same(queries.token_digests(spark, f).collect(), expected)
    counted = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    counts = [(i, len((t or "").encode()), len(counted.encode(t or "", add_special_tokens=False).ids)) for i, t in docs]
    _same(queries.count_tokens(spark, f).collect(), [(*c, c[2] > 512) for c in counts])


def test_mixed_words(spark, tables):
    f, docs = tables
    sizes = {i: len((t or "").encode().split()) for i, t in docs}
    rows = queries.mix_sources(spark, f).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in docs)
    assert all(r.taken == r.copies * r["size"] and r.taken <= 3 * r["size"] for r in rows)
    if len(sizes) == len(docs):
        assert all(r["size"] == sizes[r.doc_id] for r in rows)


def test_toxicity_is_a_noisy_or_over_sentences(spark, tables):
    """The score equals 1 - prod(1 - p) of the sentences, with what the bias alone gives taken out."""
    f, docs = tables
    model = queries.toxicity_model(*(spark.read.parquet(f"{f}/{t}.parquet") for t in ("documents", "labels")))
    chance = lambda logit: 1 / (1 + math.exp(-logit))
    for _, text in docs:
        clean = 1.0
        for sentence in SENTENCE.findall((text or "").lower()):
            known = {w for word in TOKEN.findall(sentence) for w in features(word) if w in model}
            alone = 1 - chance(model[""]) if model[""] < 0 else 1.0
            clean *= min(1.0, (1 - chance(model[""] + sum(model[w] for w in known))) / alone)
        assert math.isclose(score_text(text, model)[0], 1 - clean, abs_tol=1e-9)


def test_every_query_runs_on_tables_with_odd_rows(spark):
    f = folder("odd")
    for query in (queries.nearest_neighbours, queries.filter_interactions, queries.dataset_manifest, queries.duplicate_groups,
                  queries.document_quality, queries.page_texts, queries.nearest_vectors, queries.score_toxicity):
        assert query(spark, f).collect()
