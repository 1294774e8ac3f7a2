"""Secrets in text: keyword search first, anchored patterns at its hits, checksums last.

One Aho-Corasick pass finds every keyword; the patterns of credentials run
only where a keyword begins. Tokens that carry a checksum count only when it
is right. Runs of hexadecimal digits have no keyword and are matched directly.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "signed")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
# Access tokens of code hosts: a prefix, 30 characters and the CRC-32 of these in 6 base-62 digits.
SIGNED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
LEAST_VALUE, LEAST_ACCESS = 12, 18

KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "signed": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def checksum(payload: str) -> str:
    """CRC-32 of a token's payload in six base-62 digits."""
    value, digits = zlib.crc32(payload.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets of a text in code points, by start and then kind.

    Matches of a kind do not overlap, and one that is too short still takes its place.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    done = dict.fromkeys(KEYWORDS, 0)
    # The only letter that grows in lower case is replaced, so that positions hold.
    for last, (kind, length) in _automaton().iter(text.replace("İ", "i").lower()):
        start = last + 1 - length
        if start < done[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "signed": SIGNED}[kind].match(text, start)
        if match is None:
            continue
        done[kind] = match.end()
        if (kind == "assign" and len(match[1]) >= LEAST_VALUE or kind == "access" and len(match[0]) >= LEAST_ACCESS
                or kind == "signed" and checksum(match[1]) == match[2]):
            found.append((start, match.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def mask(text: str | None, by: str = "[secret]") -> str | None:
    """The text with every secret replaced; overlapping secrets are replaced as one."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, end = [], 0
    for start, stop, _ in spans:
        if start >= end:
            parts += [text[end:start], by]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def secrets(text: Column) -> Column:
    """Array of (start, end, kind) for a text column; null and empty texts have none."""
    @F.arrow_udf("array<struct<start: int, end: int, kind: string>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [[{"start": s, "end": e, "kind": k} for s, e, k in find_secrets(t.as_py())] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))
    return find(text)


def masked(text: Column) -> Column:
    """The text column with its secrets masked; null stays null."""
    def changed(text: str | None) -> str | None:
        new = mask(text)
        return None if new is text else new

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        # Only texts with secrets are held as Python strings; the others are taken from the batch.
        return pc.coalesce(pa.array([changed(t.as_py()) for t in texts], pa.string()), texts)
    return replace(text)
