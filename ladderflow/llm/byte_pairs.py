"""Byte-level BPE encoding and decoding on padded numpy matrices.

The distinct pieces of a slice of texts are laid out in matrices, one row per
piece, in buckets of similar length. In every round each row merges its leftmost
pair of lowest rank, found in a hash table of all mergeable pairs; the rest of
the row moves up, and finished rows leave the matrix. A piece too long for a row
merges by the same rule, with its pairs in a heap. Decoding gathers the bytes of
all tokens of a slice in one step.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from ladderflow.llm.pieces import all_pieces
from ladderflow.llm.tables import text_slices, texts_of

NO_RANK = np.iinfo(np.int32).max
_MIX = np.uint64(0x9E3779B97F4A7C15)
# Pieces that a worker remembers, bytes of text whose pieces are merged together, and of the longest piece in a matrix.
REMEMBERED, TOGETHER, LONGEST = 200_000, 1 << 20, 1024


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices start, start + 1, ... of each run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class PairTable:
    """Rank of the token that two tokens merge into, by open addressing."""

    def __init__(self, tokens: dict[bytes, int]):
        pairs = {(tokens[t[:i]] << 32) | tokens[t[i:]]: rank for t, rank in tokens.items()
                 for i in range(1, len(t)) if t[:i] in tokens and t[i:] in tokens}
        keys = np.fromiter(pairs, np.uint64, len(pairs))
        ranks = np.fromiter(pairs.values(), np.int32, len(pairs))
        bits = max(4, int(4 * len(pairs) + 1).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, 2 ** 64 - 1, np.uint64)
        self.ranks = np.full(1 << bits, NO_RANK, np.int32)
        at = self._slot(keys)
        while len(keys):
            free = self.keys[at] == 2 ** 64 - 1
            taken, first = np.unique(at[free], return_index=True)
            chosen = np.flatnonzero(free)[first]
            self.keys[taken], self.ranks[taken] = keys[chosen], ranks[chosen]
            left = np.ones(len(keys), bool)
            left[chosen] = False
            keys, ranks, at = keys[left], ranks[left], (at[left] + 1) & self.mask

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * _MIX) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs, ``NO_RANK`` where two tokens do not merge; negative tokens are padding."""
        keys = (left.astype(np.uint64) << np.uint64(32)) | (right.astype(np.uint64) & np.uint64(0xFFFFFFFF))
        at = self._slot(keys)
        out = self.ranks[at]
        missed = np.flatnonzero(self.keys[at] != keys)
        while len(missed):
            slots = at.flat[missed]
            stored = self.keys[slots]
            hit, empty = stored == keys.flat[missed], stored == 2 ** 64 - 1
            out.flat[missed[hit]] = self.ranks[slots[hit]]
            out.flat[missed[empty]] = NO_RANK
            missed = missed[~hit & ~empty]
            at.flat[missed] = (at.flat[missed] + 1) & self.mask
        return np.where((left < 0) | (right < 0), NO_RANK, out)


class BytePairs:
    """Encoder and decoder for a vocabulary given as lines of base64 token and rank."""

    def __init__(self, vocabulary: bytes):
        self.tokens = {base64.b64decode(t): int(rank) for t, rank in (line.split() for line in vocabulary.splitlines() if line)}
        self.pair_rank = PairTable(self.tokens)
        self.byte_token = np.array([self.tokens.get(bytes([b]), -1) for b in range(256)], np.int32)
        by_rank = [b""] * (max(self.tokens.values()) + 1)
        for token, rank in self.tokens.items():
            by_rank[rank] = token
        self.by_rank = pa.array(by_rank, pa.large_binary())
        self.known: dict[bytes, int] = {}
        self.held, self.sizes, self.uses = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def merge(self, rows: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokens of all pieces in one run, and of each piece in the run its place in ``rows`` and its number of tokens."""
        whole = np.fromiter((self.tokens.get(row, -1) for row in rows), np.int32, len(rows))
        sizes = np.where(whole < 0, np.fromiter(map(len, rows), np.int64, len(rows)), 0)
        known = np.flatnonzero(whole >= 0)
        out = [(whole[known], known, np.ones(len(known), np.int64))]
        for i in np.flatnonzero(sizes > LONGEST):
            tokens = self._merge_long(rows[i])
            out.append((tokens, np.array([i]), np.array([len(tokens)])))
        buckets = np.where(sizes > LONGEST, 0, np.ceil(np.log2(np.maximum(sizes, 1)) * 2).astype(int) + (sizes > 0))
        for bucket in np.unique(buckets[buckets > 0]):
            members = np.flatnonzero(buckets == bucket)
            width = int(sizes[members].max())
            for part in range(0, len(members), max(1, (1 << 18) // width)):
                self._merge_bucket(rows, members[part:part + max(1, (1 << 18) // width)], sizes, width, out)
        return tuple(np.concatenate(x) for x in zip(*out))

    def _merge_long(self, row: bytes) -> np.ndarray:
        """Tokens of one long piece: the lowest rank first, of equal ones the leftmost."""
        following, before = list(range(1, len(row) + 2)), list(range(-1, len(row)))
        rank = self.tokens.get
        heap = [(found, i, i + 2) for i in range(len(row) - 1) if (found := rank(row[i:i + 2])) is not None]
        heapq.heapify(heap)
        end = len(row)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = following[i]
            # Either part has merged with another one meanwhile.
            if middle < 0 or middle >= end or following[middle] != stop:
                continue
            following[i], following[middle] = stop, -1
            if stop < end:
                before[stop] = i
                if (found := rank(row[i:following[stop]])) is not None:
                    heapq.heappush(heap, (found, i, following[stop]))
            if i and (found := rank(row[before[i]:stop])) is not None:
                heapq.heappush(heap, (found, before[i], stop))
        out, i = [], 0
        while i < end:
            out.append(rank(row[i:following[i]]))
            i = following[i]
        return np.array(out, np.int32)

    def _merge_bucket(self, rows, members, sizes, width, out) -> None:
        length = sizes[members]
        ids = np.full((len(members), width + 1), -1, np.int32)  # the last column stays padding
        inside = np.arange(width + 1) < length[:, None]
        ids[inside] = self.byte_token[np.frombuffer(b"".join(rows[i] for i in members), np.uint8)]
        rank = self.pair_rank(ids[:, :-1], ids[:, 1:])
        while len(members):
            at = rank.argmin(axis=1)
            row = np.arange(len(members))
            best = rank[row, at]
            done = best == NO_RANK
            if done.any():
                ended = np.flatnonzero(done)
                out.append((ids[ended][np.arange(width + 1) < length[ended, None]], members[ended], length[ended]))
                keep = ~done
                members, length, at, best = members[keep], length[keep], at[keep], best[keep]
                if not len(members):
                    return
                width = int(length.max())
                ids, rank, row = ids[keep, :width + 1], rank[keep, :width], np.arange(len(members))
            columns = np.arange(width)
            ids[:, :-1] = np.where(columns > at[:, None], ids[:, 1:], ids[:, :-1])
            rank[:, :-1] = np.where(columns[:-1] > at[:, None], rank[:, 1:], rank[:, :-1])
            ids[row, at] = best
            length = length - 1
            ids[row, length], rank[:, -1] = -1, NO_RANK
            rank[row, at] = self.pair_rank(ids[row, at], ids[row, at + 1])
            before = np.flatnonzero(at > 0)
            rank[before, at[before] - 1] = self.pair_rank(ids[before, at[before] - 1], ids[before, at[before]])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one run, and how many belong to each."""
        cut, counts = all_pieces(texts)
        cut = cut.dictionary_encode()
        distinct = cut.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [piece for piece in distinct if piece not in self.known]
        if new:
            merged, order, sizes = self.merge(new)
            self.known.update(zip(map(new.__getitem__, order.tolist()), range(len(self.known), len(self.known) + len(new))))
            self.sizes, self.held = np.concatenate([self.sizes, sizes]), np.concatenate([self.held, merged])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        at = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))[cut.indices.to_numpy()]
        self.uses += np.bincount(at, minlength=len(self.uses))
        sizes = self.sizes[at]
        ids = self.held[_ragged((np.cumsum(self.sizes) - self.sizes)[at], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(ends)

    def _forget(self) -> None:
        """Drop pieces met once since the last time, or all if most of them were met again.

        ``held`` has the tokens of the known pieces, ``sizes`` how many each and ``uses`` how often it was met.
        """
        kept = np.flatnonzero(self.uses > 1)
        if len(kept) > REMEMBERED // 2:
            kept = kept[:0]
        self.held = self.held[_ragged((np.cumsum(self.sizes) - self.sizes)[kept], self.sizes[kept])]
        pieces = list(self.known)
        self.known = {pieces[i]: n for n, i in enumerate(kept.tolist())}
        self.sizes, self.uses = self.sizes[kept], np.zeros(len(kept), np.int64)

    def decode(self, ids: pa.Array, counts: np.ndarray) -> pa.Array:
        """Bytes of texts, given the tokens of all in one run and how many belong to each."""
        _, starts, data = self.by_rank.take(ids).buffers()
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        offsets = np.frombuffer(starts, np.int64)[ends] if len(ids) else np.zeros(len(ends), np.int64)
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), data])

    def round_trips(self, batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
        """The rows with ``ids`` and ``decoded`` instead of their text, handed on after about ``TOGETHER`` bytes of text."""
        for rows in text_slices(batches, text_col, TOGETHER):
            ids, sizes = self.encode(texts_of(rows, text_col))
            ids, offsets = pa.array(ids, pa.int32()), pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            others = [name for name in rows.schema.names if name != text_col]
            yield pa.RecordBatch.from_arrays(
                [*map(rows.column, others), pa.ListArray.from_arrays(offsets, ids), self.decode(ids, sizes)], [*others, "ids", "decoded"])


@lru_cache(maxsize=2)
def _coder(vocabulary: bytes) -> BytePairs:
    return BytePairs(vocabulary)


def _together(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of about ``TOGETHER`` bytes; null counts as empty."""
    held, size = [], 0
    for one in texts:
        text = one.as_py() or ""
        held.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    yield held


def encoded(text: Column, vocabulary: str) -> Column:
    """Array of token ids for a text column, without special tokens; null and empty texts have none.

    ``vocabulary`` is the path of a rank file on the driver; its content, under
    a few MB for any published vocabulary, is sent to the workers.
    """
    content = _shared(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(content.value)
        ids, sizes = zip(*(coder.encode(some) for some in _together(texts)))
        offsets = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids), pa.int32()))
    return encode(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """The bytes that a column of token ids stands for; null and empty rows give no bytes."""
    content = _shared(vocabulary)

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        coder = _coder(content.value)
        return coder.decode(rows.flatten(), pc.fill_null(pc.list_value_length(rows), 0).to_numpy(zero_copy_only=False))
    return decode(ids)


def round_trip(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``ids`` and ``decoded`` instead of their text: its tokens, and the bytes decoded from these.

    Gives what ``encoded`` and ``decoded`` give, but encodes every text only
    once, and a task never holds the tokens of a whole Arrow batch.
    """
    content = _shared(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coder(content.value).round_trips(batches, text_col)
    others = [field for field in docs.schema if field.name != text_col]
    return docs.mapInArrow(run, StructType([*others, StructField("ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())]))


def _shared(path: str):
    with open(path, "rb") as file:
        return SparkSession.getActiveSession().sparkContext.broadcast(file.read())
