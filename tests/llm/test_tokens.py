import base64
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ladderflow.llm import byte_pairs
from ladderflow.llm.byte_pairs import BytePairs, decoded, encoded, round_trip
from ladderflow.llm.pieces import pieces
from ladderflow.llm.token_counts import PrefixCounts, token_count, truncated
from tests.llm.conftest import tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
TEXTS = st.text(st.sampled_from("'sltrevmd L \t\n1²Ⅷé한!_x　😀́\x1c\x85"), max_size=25) | st.text(st.characters(exclude_categories=["Cn", "Cs"]), max_size=25)
ODD = [None, "", " ", "it's we'll 'tis", "a" * 5000, "<|endoftext|>", "x <|endoftext|> y", "\x00\x1c", "漢字 " * 30]


@pytest.fixture(scope="module")
def library():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(tokenizer(RANKS), "rb"))}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def counts():
    return PrefixCounts(open(tokenizer("byte_bpe_50k.json"), encoding="utf-8").read())


@pytest.fixture(scope="module")
def counted():
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    return lambda text: len(library.encode(text, add_special_tokens=False).ids)


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_pieces_are_the_pattern_s_matches(text):
    assert pieces(text) == regex.findall(PATTERN, text)


def test_encoding_equals_the_library_and_round_trips(library, small_documents):
    coder = BytePairs(open(tokenizer(RANKS), "rb").read())
    texts = [t or "" for t in ODD] + [r.text for r in small_documents.collect()]
    ids, sizes = coder.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
        assert own.tolist() == library.encode_ordinary(text)
    assert coder.decode(pa.array(ids), sizes).to_pylist() == [text.encode() for text in texts]


def test_encoding_columns(spark, documents, library):
    docs = documents(list(enumerate(ODD))).withColumn("ids", encoded(F.col("text"), tokenizer(RANKS)))
    for row in docs.withColumn("raw", decoded(F.col("ids"), tokenizer(RANKS))).collect():
        assert row.ids == library.encode_ordinary(row.text or "") and bytes(row.raw) == (row.text or "").encode()
    assert docs.limit(0).isEmpty()


def test_round_trip_keeps_rows_and_other_columns(spark, documents, library):
    docs = documents([*enumerate(ODD), (None, "no id"), (3, "id again")])
    rows = round_trip(docs, tokenizer(RANKS))
    assert rows.columns == ["doc_id", "lang", "source", "n_chars", "ids", "decoded"]
    found = sorted((str(r.doc_id), r.n_chars, r.ids, bytes(r.decoded)) for r in rows.collect())
    assert found == sorted((str(r.doc_id), r.n_chars, library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in docs.collect())
    assert round_trip(docs.limit(0), tokenizer(RANKS)).isEmpty()


def test_a_large_batch_is_handed_on_in_parts():
    """However many texts come in one batch, tokens are held for few of them at a time."""
    coder = BytePairs(open(tokenizer(RANKS), "rb").read())
    texts = [f"{i} " * 20_000 for i in range(200)]
    parts = list(coder.round_trips(iter([pa.record_batch({"id": range(200), "text": texts})]), "text"))
    assert [i for part in parts for i in part.column("id").to_pylist()] == list(range(200))
    assert [raw.decode() for part in parts for raw in part.column("decoded").to_pylist()] == texts
    assert max(part.column("decoded").nbytes for part in parts) < 2 * byte_pairs.TOGETHER


def test_counts_equal_the_library(counts, counted, small_documents):
    for text in [t or "" for t in ODD] + [r.text for r in small_documents.limit(300).collect()]:
        assert counts.count(text) == counted(text)


@settings(max_examples=300, deadline=None)
@given(TEXTS, st.sampled_from(["", "<|endoftext|>"]), TEXTS)
def test_every_prefix_has_its_own_count(counts, counted, before, special, after):
    text = before + special + after
    assert counts.prefixes(text).tolist() == [counted(text[:i]) for i in range(len(text) + 1)]


def test_counting_and_truncating_columns(spark, documents, counted):
    path = tokenizer("byte_bpe_50k.json")
    rows = documents(list(enumerate(ODD))).select("text", token_count(F.col("text"), path).alias("n"), truncated(F.col("text"), path, 4).alias("cut"))
    for row in rows.collect():
        assert row.n == counted(row.text or "")
        assert row.cut is None if row.text is None else row.text.startswith(row.cut) and counted(row.cut) <= 4


def test_a_very_long_word_takes_seconds(library):
    """One made-up word of a million letters, and shorter ones around the length where matrices end."""
    rng = random.Random(8)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(n)) for n in (1_000_000, byte_pairs.LONGEST, byte_pairs.LONGEST + 1, 20_000)]
    words += ["a" * 5000, "ab" * 3000 + "é" * 999]
    started = time.process_time()
    coder = BytePairs(open(tokenizer(RANKS), "rb").read())
    ids, sizes = coder.encode(words)
    assert time.process_time() - started < 60
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode_ordinary(word) for word in words]


def test_forgetting_pieces_changes_nothing(monkeypatch, library):
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 50)
    rng = random.Random(9)
    one = BytePairs(open(tokenizer(RANKS), "rb").read())
    for _ in range(30):
        texts = [" ".join(rng.choice("abc") * rng.randrange(1, 9) + str(rng.randrange(60)) for _ in range(20)) for _ in range(3)]
        ids, _ = one.encode(texts)
        assert ids.tolist() == [i for text in texts for i in library.encode_ordinary(text)]
    assert len(one.known) < 500
