"""Exact token counts of every prefix of a text, by dynamic programming.

In byte-level BPE each prefix of a piece has one last token, and it is the only
token that ends there and stands next to the last token of what remains. So

    count[end] = count[end - len(token)] + 1

gives the count at every prefix in one pass, and a whole text is counted,
truncated or held to a budget without encoding anything again. Pieces and their
beginnings recur, so the count of each distinct prefix is kept.
"""

from __future__ import annotations

import json
import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ladderflow.llm.pieces import pieces

# Prefixes, pieces and neighbouring tokens that a worker remembers, and the longest prefix in bytes.
REMEMBERED, LONGEST = 200_000, 32


class _Memo(dict):
    """Remembers a function's results, up to ``REMEMBERED`` of them at a time."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file: printable Latin-1 for itself, the rest from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PrefixCounts:
    """Token counts for a byte-level BPE tokenizer file (JSON with merges and added tokens)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        letters = _byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.rank = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        # How each token came about: its halves and when they merged. Single bytes were there before.
        self.made = {a + b: (a, b, i) for (a, b), i in reversed(self.rank.items())} | {bytes([b]): (b"", b"", -1) for b in range(256)}
        # A token counts only if merging its own bytes leads to it.
        self.tokens = {t for t, (a, b, _) in self.made.items() if not a or self._apart((a, b), self.made[t][2])}
        self.longest = max(map(len, self.tokens))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.apart, self.last, self.known = _Memo(self._apart), _Memo(self._last), _Memo(self.of_piece)

    def _apart(self, pair: tuple[bytes, bytes], until: float = math.inf) -> bool:
        """Whether two neighbouring tokens stay apart, up to merge number ``until``, when their bytes are merged.

        Goes back in time: while the two facing parts stood side by side, they
        would have merged if that came before either was merged into a larger one.
        """
        left, right = pair
        left_until = right_until = until
        while True:
            rank = self.rank.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            (_, left_end, left_made), (right_start, _, right_made) = self.made[left], self.made[right]
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left, left_until = left_end, left_made
            else:
                right, right_until = right_start, right_made

    def _last(self, data: bytes) -> tuple[int, bytes]:
        """Token count and last token of a prefix."""
        for start in range(max(0, len(data) - self.longest), len(data)):
            token = data[start:]
            if token in self.tokens:
                if not start:
                    return 1, token
                count, before = self.last[data[:start]]
                if self.apart[before, token]:
                    return count + 1, token
        return 0, b""

    def of_bytes(self, data: bytes) -> list[int]:
        """Token counts of the prefixes of a piece, by length in bytes, from the empty one on."""
        counts, last = [0] * (len(data) + 1), [b""] * (len(data) + 1)
        for end in range(1, len(data) + 1):
            if end <= LONGEST:
                counts[end], last[end] = self.last[data[:end]]
                continue
            for start in range(end - min(end, self.longest), end):
                token = data[start:end]
                if token in self.tokens and (not start or self.apart[last[start], token]):
                    counts[end], last[end] = counts[start] + 1, token
                    break
        return counts

    def of_piece(self, piece: str) -> int:
        """Tokens of a whole piece."""
        data = piece.encode()
        return self.last[data][0] if len(data) <= LONGEST else self.of_bytes(data)[-1]

    def _parts(self, text: str) -> list[tuple[str, bool]]:
        """The text cut at special tokens, each part with whether it is one; the leftmost special token counts first."""
        parts = [(text, False)]
        for special in sorted(self.special, key=len, reverse=True):
            parts = [x for part, found in parts for x in ([(part, found)] if found or special not in part else
                     [y for i, p in enumerate(part.split(special)) for y in ([(special, True)] * (i > 0) + [(p, False)])])]
        return parts

    def count(self, text: str) -> int:
        """Tokens of a whole text; special tokens in it count as one each."""
        return sum(1 if special else self._plain(part) for part, special in self._parts(text))

    def _plain(self, text: str) -> int:
        return sum(map(self.known.__getitem__, pieces(text)))

    def prefixes(self, text: str) -> np.ndarray:
        """Token counts of the prefixes of a text, by length in code points, from the empty one on.

        Each prefix is counted as a text of its own. Inside a run of letters or
        the like that is the count of the piece's prefix; where the cut changes
        the pieces (after white space, apostrophes or inside a special token), the
        last two pieces and what follows are cut anew.
        """
        counts, done, recent = [0], 0, ["", ""]
        for part, special in self._parts(text):
            for piece in [part] if special else pieces(part):
                again = special or recent[-1][-1:].isspace() or piece[0].isspace() or piece[0] == "'"
                if again:
                    tail = "".join(recent)
                    start = done - self._plain(recent[0]) - self._plain(recent[1])
                    counts += [start + self._plain(tail + piece[:i]) for i in range(1, len(piece))]
                    done += 1 if special else self.known[piece]
                    counts.append(done if special else start + self._plain(tail + piece))
                else:
                    table = self.of_bytes(piece.encode())
                    ends = np.cumsum([len(letter.encode()) for letter in piece])
                    counts += [done + table[end] for end in ends]
                    done += table[-1]
                recent = ["", ""] if special else [recent[1], piece]
        return np.array(counts)

    def truncated(self, text: str, budget: int) -> str:
        """The longest prefix of a text with at most ``budget`` tokens."""
        return text[:int(np.flatnonzero(self.prefixes(text) <= budget)[-1])]


@lru_cache(maxsize=2)
def _counter(content: str) -> PrefixCounts:
    return PrefixCounts(content)


def _shared(path: str):
    """The tokenizer file, a few MB for any published vocabulary, for the workers."""
    with open(path, encoding="utf-8") as file:
        return SparkSession.getActiveSession().sparkContext.broadcast(file.read())


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of a text column (null: 0) by the tokenizer file at path ``tokenizer``."""
    content = _shared(tokenizer)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(content.value)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())
    return count(text)


def truncated(text: Column, tokenizer: str, budget: int) -> Column:
    """The longest prefix of each text with at most ``budget`` tokens; null stays null."""
    content = _shared(tokenizer)

    @F.arrow_udf("string")
    def cut(texts: pa.Array) -> pa.Array:
        counter = _counter(content.value)
        return pa.array([None if not t.is_valid else counter.truncated(t.as_py(), budget) for t in texts], pa.string())
    return cut(text)
