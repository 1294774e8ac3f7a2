"""Cutting texts into the pieces that byte-level BPE encodes one by one.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

found for all characters of a text at once: a piece is a run of letters, numbers
or other characters, with a plain space before it if there is one. Of a longer
run of white space the rest is a piece of its own.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa

OTHER, LETTER, NUMBER, SPACE = range(4)
# The characters with the White_Space property.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
APOSTROPHE, BLANK = 0x27, 0x20
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
_FIRST_OF_ENDING = np.isin(np.arange(128), [ord(e[0]) for e in ENDINGS])


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every code point."""
    kind = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kind[list(WHITE_SPACE)] = SPACE
    return kind


def piece_starts(text: str) -> np.ndarray:
    """Where each piece of a text starts, in code points."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(codes):
        return np.zeros(0, np.int64)
    kind = _kinds()[codes]
    begins = np.ones(len(codes), bool)
    begins[1:] = kind[1:] != kind[:-1]
    space = kind == SPACE
    last = np.flatnonzero(space[:-1] & ~space[1:])
    begins[last] = True
    begins[last + 1] = codes[last] != BLANK
    quotes = np.flatnonzero((codes == APOSTROPHE) & begins)
    for at in quotes[_FIRST_OF_ENDING[np.minimum(codes[np.minimum(quotes + 1, len(codes) - 1)], 127)]]:
        ending = next((e for e in ENDINGS if text.startswith(e, at + 1)), None)
        if ending:
            begins[at + 1] = False
            if at + 1 + len(ending) < len(codes):
                begins[at + 1 + len(ending)] = True
    return np.flatnonzero(begins)


def pieces(text: str) -> list[str]:
    """The pieces of a text; together they are the text."""
    cuts = piece_starts(text).tolist()
    return [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]


def all_pieces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all texts as one array of bytes, and how many belong to each text."""
    parts, starts, base = [], [], 0
    for text in texts:
        data, begins = text.encode(), piece_starts(text)
        if len(data) > len(text):  # from code points to bytes
            first_bytes = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            begins = first_bytes[begins]
        parts.append(data)
        starts.append(begins + base)
        base += len(data)
    offsets = np.concatenate([*starts, [base]]).astype(np.int64)
    return (pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(parts))]),
            np.fromiter(map(len, starts), np.int64, len(starts)))
